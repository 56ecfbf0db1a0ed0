"""String column expressions shared by the word, roster and report jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and work the same on batch and streaming DataFrames.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer text: optional minus sign and ASCII digits, nothing else (no spaces,
# no plus sign). \A and \z anchor the whole string; `$` would also match
# before a final line break.
INT_TEXT = r"\A-?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(c: Column | str, delimiter: str) -> Column:
    """Split at every occurrence of a literal delimiter, the way a JVM string
    split does it: empty fields at the end are dropped, leading and inner ones
    kept; an empty string gives one empty field, a string made only of
    delimiters gives none, and null gives null.
    """
    c = _col(c)
    quoted = re.escape(delimiter)
    if len(delimiter) == 1:
        stripped = F.rtrim(c, F.lit(delimiter))
    else:  # possessive, and only tried where a run begins, so time stays linear
        stripped = F.regexp_replace(c, f"(?<!{quoted})(?:{quoted})++\\z", "")
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, quoted, -1))
    )


def split_all(c: Column | str, delimiter: str) -> Column:
    """Split at every occurrence of a literal delimiter, keeping all fields,
    empty ones at the end included."""
    return F.split(_col(c), re.escape(delimiter), -1)


def split_tokens(c: Column | str) -> Column:
    """Word tokens of a line: split at single spaces, see ``split_fields``."""
    return split_fields(c, " ")


def strict_int(c: Column | str) -> Column:
    """Text to INT when it is a plain base-10 integer in INT range, else null."""
    c = _col(c)
    return F.when(c.rlike(INT_TEXT), c.try_cast("int"))


def strict_long(c: Column | str) -> Column:
    """Text to BIGINT when it is a plain base-10 integer in range, else null."""
    c = _col(c)
    return F.when(c.rlike(INT_TEXT), c.try_cast("bigint"))


def strip_one_cr(c: Column | str) -> Column:
    """Remove one trailing carriage return, as line readers do for CRLF files."""
    return F.regexp_replace(_col(c), "\r\\z", "")


def text_or_null(c: Column | str) -> Column:
    """A value as text, with null printed as 'null'."""
    return F.coalesce(_col(c).cast("string"), F.lit("null"))


def render_record(name: str, *cols: Column | str) -> Column:
    """Render a row as ``Name(a,b,...)``; null fields print as 'null'."""
    parts = [F.lit(f"{name}(")]
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(","))
        parts.append(text_or_null(c))
    parts.append(F.lit(")"))
    return F.concat(*parts)


def join_fields(separator: str, *cols: Column | str) -> Column:
    """Join fields with a separator, printing nulls as 'null' so no column
    shifts (``concat_ws`` would skip them)."""
    return F.concat_ws(separator, *[text_or_null(c) for c in cols])


def format_time(c: Column | str, pattern: str) -> Column:
    """Format a timestamp in the session time zone (UTC in these jobs)."""
    return F.date_format(_col(c), pattern)
