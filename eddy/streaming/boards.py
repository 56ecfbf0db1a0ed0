"""Live order boards: any SQL statement over the order stream as a named table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.operators.orders import orders_of
from eddy.operators.topics import RECORD_KEY
from eddy.sources.topic import read_topic_replay
from eddy.streaming.runner import overwrite_batch, per_batch, read_batches, run_until_done

PRODUCT_BOARD_STATEMENT = """
SELECT product, count(*) AS n_orders, sum(amount) AS total_amount, max(amount) AS largest_amount,
       max(event_time) AS last_order
FROM order_stream GROUP BY product
"""


def register_order_stream(records: DataFrame, name: str = "order_stream") -> str:
    """Name the valid orders of a topic stream as a table for SQL statements.

    Orders count however late they arrive, so the state remembers the identity
    of every record; keep it on disk for long topics (``run_until_done``)."""
    orders_of(records, dedupe=False).dropDuplicates(list(RECORD_KEY)).createOrReplaceTempView(name)
    return name


def order_board_job(spark: SparkSession, source: str, work: str, statement: str = PRODUCT_BOARD_STATEMENT,
                    keys: tuple[str, ...] = ("product",), files_per_batch: int | None = None) -> DataFrame:
    """Run an aggregating statement over ``order_stream``, a recorded topic.

    The rows that changed are written after each micro-batch, in a partition of
    its own that a repeated batch replaces; a later run with the same ``work``
    folder goes on from the saved state. Returns the latest row for each value
    of ``keys``, the columns by which the statement groups."""
    out = os.path.join(work, "out")
    register_order_stream(read_topic_replay(spark, source, files_per_batch=files_per_batch))
    changed = spark.sql(statement)

    def sink(batch: DataFrame, batch_id: int) -> None:
        overwrite_batch(batch, out, batch_id)

    run_until_done(per_batch(changed, sink, os.path.join(work, "checkpoint"), "update", "order_board"), state_on_disk=True)
    latest = read_batches(spark, out, changed.schema).groupBy(*keys).agg(F.max_by(F.struct(*[c for c in changed.columns if c not in keys]), "batch_id").alias("row"))
    return latest.select(*keys, "row.*").select(*changed.columns)
