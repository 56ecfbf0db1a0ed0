"""Message parsing expressions for the order and vehicle topics.

Order messages come in two formats on one topic: ``user@product@amount``
lines and JSON objects. Vehicle messages are JSON objects. Both parsers are
plain column expressions (``from_json`` plus strict integer checks), so they
run vectorised in the JVM and work on batch and streaming input alike.

A parser is a list of steps, each a list of columns made from those of the
step before, and an expression that derives the record from the last one.
``eddy.operators.topics.compute_once`` evaluates every step once per row;
callers then split valid rows from the quarantine on the ``ok`` flag.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

from eddy.functions.text import split_fields, strict_int, strict_long

# Closes a parsed text. It is drawn anew in each process, so no message can hold it.
SEAL = uuid.uuid4().hex

# Fields are read as text and typed afterwards: from_json would turn a quoted
# number in an INT field into null, and the text form lets us reject 3.5.
ORDER_JSON_SCHEMA = "user: STRING, product: STRING, amount: STRING, rowtime: STRING"
VEHICLE_JSON_SCHEMA = "carKind: STRING, timeStamp: STRING, carSum: STRING"

# Epoch milliseconds of the first and last moment of the years 1 to 9999.
EPOCH_MS_RANGE = (-62135596800000, 253402300799999)

_JSON_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}
_JSON_SPACE = " \t\r\n"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def json_pieces(value: Column | str, fields: str) -> list[Column]:
    """The costly half of reading a JSON object: ``j_raw``, the parse, and
    ``j_whole``, whether the text is delimited by braces.

    The parser stops after the first value and ignores what follows. The text
    is therefore parsed as the first element of a list that ends with a sealed
    one: anything after the value breaks the list, lengthens it or closes it
    before the seal. The braces are looked up at both ends only, since a pattern
    that matches the whole text takes longer than the parse."""
    v = _col(value)
    trimmed = F.btrim(v, F.lit(_JSON_SPACE))
    return [
        F.from_json(F.concat(F.lit("["), v, F.lit(f',{{"seal":"{SEAL}"}}]')), f"ARRAY<STRUCT<{fields}, seal: STRING>>", _JSON_OPTIONS).alias("j_raw"),
        (trimmed.startswith("{") & trimmed.endswith("}")).alias("j_whole"),
    ]


def json_from_pieces() -> Column:
    """The JSON object of ``json_pieces``, or null when the text is not exactly
    one JSON object (arrays, scalars, cut text, single quotes and trailing junk
    give null)."""
    raw = F.col("j_raw")
    one = F.col("j_whole") & (F.size(raw) == 2) & (F.get(raw, 1)["seal"] == SEAL)
    return F.when(F.coalesce(one, F.lit(False)), F.get(raw, 0))


def epoch_ms(text: Column) -> Column:
    """Epoch milliseconds within the years 1 to 9999 as a timestamp, else null."""
    ms = strict_long(text)
    return F.when(ms.between(*EPOCH_MS_RANGE), F.timestamp_millis(F.when(ms.between(*EPOCH_MS_RANGE), ms)))


def order_message_steps(value: Column | str) -> list[list[Column]]:
    """The steps of order parsing: the fields of a delimited message or the JSON
    parse, the JSON object, the fields of either as text, and their numbers."""
    v = _col(value)
    delim = F.coalesce(v.contains("@"), F.lit(False))
    p, j, d = F.col("parts"), F.col("j"), F.col("parts").isNotNull()
    either = lambda at, name: F.when(d, F.get(p, at)).otherwise(j[name])
    return [
        [F.when(delim, split_fields(v, "@")).alias("parts"), *(F.when(~delim, c).alias(n) for c, n in zip(json_pieces(v, ORDER_JSON_SCHEMA), ("j_raw", "j_whole")))],
        [p, json_from_pieces().alias("j")],
        [F.when(d, F.size(p) >= 3).otherwise(j.isNotNull()).alias("formed"), either(0, "user").alias("user"),
         either(1, "product").alias("product"), either(2, "amount").alias("amount"), F.when(~d, j["rowtime"]).alias("rowtime")],
        [(F.col("formed") & F.col("user").isNull()).alias("no_user"), (F.col("formed") & F.col("amount").isNull()).alias("no_amount"),
         F.when(F.col("formed"), strict_int("user")).alias("user_id"), F.col("product"), strict_int("amount").alias("amount"), epoch_ms(F.col("rowtime")).alias("rowtime")],
    ]


def order_from_steps(arrival: Column | str) -> Column:
    """Turn the last of the ``order_message_steps`` into
    ``struct(ok, user_id INT, product STRING, amount INT, event_time TIMESTAMP)``.

    - A value containing '@' is delimited: split at '@' with trailing empty
      fields dropped; it needs at least three fields, an integer user (field 0)
      and amount (field 2); product is field 1 verbatim; later fields are
      ignored; the event time is the arrival time.
    - Any other value must be a JSON object. user and amount may be numbers or
      quoted integers; a missing user or product is null, a missing amount 0;
      the event time is ``rowtime`` (epoch ms) or, when that is absent or no
      time in the years 1 to 9999, the arrival.
    - Anything else is malformed (``ok`` false).
    """
    user, amount = F.col("user_id"), F.col("amount")
    return F.struct(
        ((user.isNotNull() | F.col("no_user")) & (amount.isNotNull() | F.col("no_amount"))).alias("ok"),
        user,
        F.col("product"),
        F.coalesce(amount, F.lit(0)).alias("amount"),
        F.coalesce(F.col("rowtime"), _col(arrival)).alias("event_time"),
    )


def vehicle_message_steps(value: Column | str) -> list[list[Column]]:
    """The steps of vehicle parsing: the JSON parse, the object, its numbers."""
    j = F.col("j")
    return [
        json_pieces(value, VEHICLE_JSON_SCHEMA),
        [json_from_pieces().alias("j")],
        [j["carKind"].alias("car_kind"), epoch_ms(j["timeStamp"]).alias("event_time"), strict_int(j["carSum"]).alias("car_sum")],
    ]


def vehicle_from_steps() -> Column:
    """Turn the last of the ``vehicle_message_steps`` into
    ``struct(ok, car_kind STRING, event_time TIMESTAMP, car_sum INT)``.

    Valid when the value is a JSON object whose ``timeStamp`` is an integer or
    quoted integer (epoch ms). ``carKind`` is kept verbatim (null when absent);
    ``carSum`` is an INT, null when absent, null or not an integer.
    """
    return F.struct(F.col("event_time").isNotNull().alias("ok"), "car_kind", "event_time", "car_sum")
