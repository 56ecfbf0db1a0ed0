"""Landing a raw topic in a table, each record exactly once.

Every micro-batch is appended to a Parquet table partitioned by topic and
topic partition. A record is stored once per identity ``(topic,
kafka_partition, kafka_offset)``:

- copies inside one micro-batch collapse with ``dropDuplicates``;
- copies of records stored by earlier batches (replays, or a batch that ran
  again after a failure) are removed with an anti-join against the stored
  table. That is also partitioned by blocks of offsets, and only the blocks
  that this batch has records of are read: usually the newest, and for the
  replay of an old record its own, not all since.

No streaming state is kept, so nothing grows with the topic except the table
itself, and restarts resume from the checkpointed source offsets.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.operators.topics import RECORD_KEY
from eddy.sources.topic import TOPIC_SCHEMA, read_topic_replay
from eddy.streaming.runner import per_batch, run_until_done


# Offsets that share a partition folder of the archive.
BLOCK = 10_000_000
BLOCK_OF = f"kafka_offset div {BLOCK}"


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def append_new_records(batch: DataFrame, path: str, schema: str) -> None:
    """Append the records of ``batch`` that ``path`` does not hold yet."""
    spark = batch.sparkSession
    fresh = batch.dropDuplicates(list(RECORD_KEY)).persist()
    try:
        # A few rows for each topic partition, however large the batch.
        blocks = (fresh.groupBy("topic", "kafka_partition").agg(F.collect_set(F.expr(BLOCK_OF)).alias("blocks")).collect())
        if not blocks:
            return
        stored = _stored(spark, path, f"{schema}, block BIGINT")
        if stored is not None:
            conds = [(F.col("topic") == r["topic"]) & (F.col("kafka_partition") == r["kafka_partition"])
                     & F.col("block").isin(r["blocks"]) for r in blocks]
            seen = stored.where(reduce(lambda a, b: a | b, conds)).select(*RECORD_KEY)
            fresh_rows = fresh.join(seen, list(RECORD_KEY), "left_anti")
        else:
            fresh_rows = fresh
        cols = [c.split()[0] for c in schema.split(", ")]
        (fresh_rows.select(*cols, F.expr(BLOCK_OF).alias("block")).write.mode("append")
         .partitionBy("topic", "kafka_partition", "block").parquet(path))
    finally:
        fresh.unpersist()


def archive_stream(records: DataFrame, path: str, checkpoint: str, schema: str = TOPIC_SCHEMA,
                   name: str | None = None):
    """A stream writer that lands ``records`` in the archive at ``path``."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        append_new_records(batch, path, schema)

    return per_batch(records, sink, checkpoint, "append", name)


def archive_job(spark: SparkSession, source: str, work: str, schema: str = TOPIC_SCHEMA,
                name: str = "topic_archive", files_per_batch: int | None = None) -> DataFrame:
    """Land a recorded topic folder in ``<work>/archive``; returns the archive."""
    path, ckpt = os.path.join(work, "archive"), os.path.join(work, "checkpoint")
    run_until_done(archive_stream(read_topic_replay(spark, source, schema, files_per_batch), path, ckpt, schema, name))
    cols = [c.split()[0] for c in schema.split(", ")]
    return spark.read.schema(schema).parquet(path).select(*cols)
