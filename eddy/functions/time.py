"""Event-time window arithmetic for batch jobs.

Spark's ``window()`` builds a struct of start and end per row, which costs
far more than the arithmetic when the rows come out of an aggregation (as
they do after de-duplication). Batch jobs therefore compute window starts
as plain timestamps: ``start = t - (t mod size)`` in microseconds since the
epoch (windows aligned to the epoch, like ``window()``). Streaming jobs keep
``window()``, which Structured Streaming needs to tie windows to the
watermark.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNITS_US = {"microsecond": 1, "millisecond": 1_000, "second": 1_000_000, "minute": 60_000_000,
             "hour": 3_600_000_000, "day": 86_400_000_000}


def duration_us(text: str) -> int:
    """'10 seconds', '3500 milliseconds', '1 hour' to microseconds."""
    m = re.fullmatch(r"\s*(\d+)\s*([a-z]+?)s?\s*", text.lower())
    if not m or m.group(2) not in _UNITS_US:
        raise ValueError(f"unsupported duration: {text!r}")
    return int(m.group(1)) * _UNITS_US[m.group(2)]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tumbling_start(ts: Column | str, size: str) -> Column:
    """Start of the tumbling window of ``size`` holding ``ts``."""
    us = F.unix_micros(_col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(duration_us(size))))


def sliding_starts(ts: Column | str, size: str, slide: str) -> Column:
    """Array of the starts of every window of ``size`` every ``slide`` that
    holds ``ts`` (starts are multiples of ``slide`` since the epoch)."""
    size_us, slide_us = duration_us(size), duration_us(slide)
    us = F.unix_micros(_col(ts))
    base = us - F.pmod(us, F.lit(slide_us))
    n = math.ceil(size_us / slide_us)
    starts = [base - F.lit(i * slide_us) for i in range(n)]
    covering = [F.when(s > us - F.lit(size_us), F.timestamp_micros(s)) for s in starts]
    return F.filter(F.array(*covering), lambda x: x.isNotNull())
