"""Topic records: identity and de-duplication.

A topic record is identified by ``(topic, kafka_partition, kafka_offset)``.
A replayed record is an exact copy under the same identity, so keeping one
row per identity restores the topic as written. A producer retry carries a
new offset and is a record of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RECORD_KEY = ("topic", "kafka_partition", "kafka_offset")


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per record identity.

    Copies of a record are equal in every column (the topic tables promise
    it, and parsing is deterministic), so ``distinct`` over the remaining
    columns keeps exactly one row per identity. It plans as a hash
    aggregation with the columns as grouping keys: copies within an input
    partition collapse before the shuffle, and the shuffle spreads by the
    whole row, so a hot user or product does not skew it. (Keeping "first"
    values per key instead would need a sort-based aggregation as soon as a
    string column is carried.) Drop wide columns before calling it; the key
    columns must be among the columns.
    """
    missing = [c for c in RECORD_KEY if c not in records.columns]
    if missing:
        raise ValueError(f"record identity columns missing: {missing}")
    return records.distinct()


def compute_once(df: DataFrame, keep: tuple[str, ...] | list[str], *steps: list[Column]) -> DataFrame:
    """Evaluate costly expressions exactly once per row and keep them as
    columns next to ``keep``. Of several steps, each is computed from the
    columns of the one before, which it replaces.

    Later filters on values derived from the columns would otherwise be pushed
    below the projections that compute them, re-evaluating (for example) a
    JSON parse once for the filter and again for every output field. A
    one-element generator is a boundary such filters do not cross. It only takes
    finished columns: a generator that holds a JSON parse is interpreted row by
    row, while a projection stays compiled around it."""
    for columns in steps:
        df = df.select(*keep, *columns)
    return df.select(*keep, F.inline(F.array(F.struct(*df.columns[len(keep):]))))
