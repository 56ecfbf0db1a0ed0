"""Order totals that account for every record: what they leave out, because it
is malformed or came too late, is kept in a table beside them."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.functions.time import duration_us
from eddy.operators.orders import TUMBLE, tumble_totals, with_orders
from eddy.operators.topics import RECORD_KEY
from eddy.sources.topic import read_topic_replay
from eddy.streaming.orders import WATERMARK_DELAY_MS
from eddy.streaming.runner import overwrite_batch, per_batch, read_batches, run_until_done

SEEN = "topic STRING, kafka_partition INT, kafka_offset BIGINT"
PROGRESS = "greatest TIMESTAMP"
TOTALS = "user_id INT, product STRING, w_start TIMESTAMP, sum_amount BIGINT"
SET_ASIDE = "kafka_partition INT, kafka_offset BIGINT, kafka_ts TIMESTAMP, value STRING, reason STRING"

# Offsets that are looked up together among those of earlier records.
BLOCK = 1_000_000


def near_offsets(batch: DataFrame) -> Column:
    """Whether an offset lies within the offsets of a batch, taken block by block,
    so that the replay of an old record adds its own block, not all since."""
    offset = F.col("kafka_offset")
    blocks = batch.where(offset.isNotNull()).groupBy(offset - F.pmod(offset, F.lit(BLOCK))).agg(F.min(offset), F.max(offset)).collect()
    return reduce(lambda a, b: a | b, [offset.between(least, greatest) for _, least, greatest in blocks], F.lit(False))


def account_for_batch(batch: DataFrame, batch_id: int, work: str, delay_ms: int, size: str) -> None:
    """Add a micro-batch of topic records to the tables in ``work``.

    ``totals`` has its share of each window, ``set_aside`` the records left out,
    ``seen`` the identities of all new records and ``progress`` the greatest
    event time. All are partitioned by micro-batch and only read up to the one
    before, so a batch that runs again replaces what it wrote and decides the
    same."""
    spark = batch.sparkSession
    table = lambda name: os.path.join(work, name)
    # The file statistics of the sorted identities narrow down what is read.
    seen = read_batches(spark, table("seen"), SEEN, batch_id).where(near_offsets(batch)).select(*RECORD_KEY)
    greatest = read_batches(spark, table("progress"), PROGRESS, batch_id).agg(F.unix_micros(F.max("greatest"))).first()[0]
    new = with_orders(batch.dropDuplicates(list(RECORD_KEY)).join(seen, list(RECORD_KEY), "left_anti")).persist()
    try:
        time = F.unix_micros("o.event_time")
        closes = time - F.pmod(time, F.lit(duration_us(size))) + duration_us(size)
        late = F.lit(False) if greatest is None else closes <= greatest - 1000 * delay_ms
        reason = F.when(~F.col("o.ok"), "malformed").when(late, "late")
        overwrite_batch(new.where(reason.isNotNull()).select("kafka_partition", "kafka_offset", "kafka_ts", "value", reason.alias("reason")),
                        table("set_aside"), batch_id)
        overwrite_batch(tumble_totals(new.where(reason.isNull()).select("o.*"), size), table("totals"), batch_id)
        overwrite_batch(new.where("o.ok").agg(F.max("o.event_time").alias("greatest")), table("progress"), batch_id)
        # Last, since writing to a table that persisted rows were made from discards them.
        overwrite_batch(new.select(*RECORD_KEY).sortWithinPartitions("kafka_offset"), table("seen"), batch_id)
    finally:
        new.unpersist()


def accounted_totals_job(spark: SparkSession, source: str, work: str, delay_ms: int = WATERMARK_DELAY_MS, size: str = TUMBLE,
                         files_per_batch: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Window totals of a recorded order topic, and the records missing from
    them with the ``reason``: ``malformed``, or ``late`` if the window had closed
    before the record's micro-batch. Each record is in exactly one of the two;
    a later run with the same ``work`` folder goes on where this one stopped."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            account_for_batch(batch, batch_id, work, delay_ms, size)

    records = read_topic_replay(spark, source, files_per_batch=files_per_batch)
    run_until_done(per_batch(records, sink, os.path.join(work, "checkpoint"), "append", "accounted_order_totals"))
    parts = read_batches(spark, os.path.join(work, "totals"), TOTALS)
    totals = parts.groupBy("user_id", "product", "w_start").agg(F.sum("sum_amount").alias("sum_amount"))
    return totals, read_batches(spark, os.path.join(work, "set_aside"), SET_ASIDE).drop("batch_id")
