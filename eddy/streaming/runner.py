"""Running streaming jobs to completion, and ending bounded replays.

A streaming job here is a function that builds a ``DataStreamWriter``; the
runner starts it with ``availableNow`` (process everything available, then
stop), waits, and surfaces any failure. Restarting the same job with the same
checkpoint folder resumes from its saved offsets and state.

Event-time jobs in append mode only emit a window once the watermark passes
its end. When a bounded input is finished, nothing moves the watermark any
further, so the last windows would never be emitted. ``EndOfInput`` solves
that with a control stream: every event-time job unions its input with a
small control folder it owns. ``EndOfInput.signal`` drops one record far in
the future there; it passes the watermark operator (pushing the watermark past
every window) and is filtered out right after, before any aggregation.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable
from contextlib import ExitStack

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from eddy.session import setting

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# State that grows with the topic is kept on disk, with only recent parts in memory;
# a micro-batch then saves its changes instead of whole files of the store.
STATE_STORE = "spark.sql.streaming.stateStore."
STATE_ON_DISK = {
    f"{STATE_STORE}providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{STATE_STORE}rocksdb.changelogCheckpointing.enabled": "true",
    f"{STATE_STORE}rocksdb.trackTotalNumberOfRows": "false",
    f"{STATE_STORE}rocksdb.boundedMemoryUsage": "true",
}

# Event time carried by the end-of-input record. Any real event time is
# earlier; the filter that removes the record refers to the event-time column,
# which keeps Catalyst from pushing it below the watermark operator.
END_OF_INPUT_TIME = dt.datetime(9000, 1, 1)


def run_until_done(writer: DataStreamWriter, timeout_s: float | None = None, state_on_disk: bool = False) -> StreamingQuery:
    """Start a stream with the ``availableNow`` trigger and wait until it has
    processed all available input (raising if the query failed).

    Every micro-batch loads and saves all partitions of the state, however few
    rows it has, so a new stream gets one for each core at most. With
    ``state_on_disk`` the state may outgrow memory. A restarted stream keeps the
    number of partitions and the kind of store it began with."""
    spark = SparkSession.active()
    partitions = min(int(spark.conf.get(SHUFFLE_PARTITIONS)), spark.sparkContext.defaultParallelism)
    with ExitStack() as settings:
        for name, value in {SHUFFLE_PARTITIONS: str(partitions), **(STATE_ON_DISK if state_on_disk else {})}.items():
            settings.enter_context(setting(spark, name, value))
        query = writer.trigger(availableNow=True).start()
    finished = query.awaitTermination(timeout_s) if timeout_s else query.awaitTermination()
    if finished is False:
        query.stop()
        raise TimeoutError(f"stream {query.name or query.id} did not finish in {timeout_s} s")
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {err}")
    return query


class EndOfInput:
    """Control stream that tells an event-time job its input has ended.

    ``time_col`` is the event-time column of the job's rows. Use ``attach``
    on the stream *before* ``withWatermark`` and ``drop`` right after it.

    Catalyst may push filters that do not mention the event time below the
    watermark operator, where they also see the control record. ``fill``
    gives the record inert values that pass such filters (for example an
    empty line for a filter on tokens); all other columns are null.
    """

    def __init__(self, spark: SparkSession, folder: str, time_col: str = "event_time",
                 fill: dict[str, str] | None = None):
        self.spark = spark
        self.folder = folder
        self.time_col = time_col
        self.fill = dict(fill or {})
        self.schema = ", ".join([f"{time_col} TIMESTAMP"] + [f"{c} STRING" for c in self.fill])
        # An empty write creates the folder on any file system.
        spark.createDataFrame([], self.schema).write.mode("append").json(folder)

    def attach(self, rows: DataFrame) -> DataFrame:
        """Union the control stream into ``rows`` (missing columns null)."""
        control = self.spark.readStream.schema(self.schema).json(self.folder)
        return rows.unionByName(control, allowMissingColumns=True)

    def drop(self, rows: DataFrame) -> DataFrame:
        """Remove the control record again (after the watermark operator)."""
        return rows.where(F.col(self.time_col) < F.lit(END_OF_INPUT_TIME))

    def signalled(self) -> bool:
        """Whether the end of input was signalled before."""
        return bool(self.spark.read.schema(self.schema).json(self.folder).take(1))

    def signal(self) -> None:
        """Write the end-of-input record; the next run flushes every window."""
        marker = self.spark.createDataFrame([(END_OF_INPUT_TIME, *self.fill.values())], self.schema)
        marker.write.mode("append").json(self.folder)


def run_recorded(spark: SparkSession, build: Callable[[EndOfInput], DataFrame], work: str, name: str, end_input: bool = False,
                 time_col: str = "event_time", fill: dict[str, str] | None = None, keep_batch: bool = False) -> DataFrame:
    """Run an event-time stream until its recorded input is used up and return
    all rows emitted so far.

    Windows that the watermark has not passed stay open: running again with
    the same ``work`` folder goes on from the saved state with what was added
    since. With ``end_input`` the input is declared complete, so the last
    windows are emitted too; a later run could only lose its new rows and is
    refused. With ``keep_batch`` the rows tell in ``batch_id`` which micro-batch
    emitted them."""
    end = EndOfInput(spark, os.path.join(work, "control"), time_col, fill)
    if end.signalled():
        raise RuntimeError(f"the input of {name} was ended in {work}; use a new work folder")
    out, checkpoint = os.path.join(work, "out"), os.path.join(work, "checkpoint")
    schema = build(end).schema

    def run() -> None:
        if keep_batch:
            run_until_done(per_batch(build(end), lambda rows, batch_id: overwrite_batch(rows, out, batch_id), checkpoint, "append", name))
        else:
            run_until_done(write_append_table(build(end), out, checkpoint, name))

    run()
    if end_input:
        end.signal()
        run()
    return read_batches(spark, out, schema) if keep_batch else spark.read.schema(schema).parquet(out)


def watermark_delay(delay_ms: int) -> str:
    """Spark delay for a job watermark of "greatest event time minus
    ``delay_ms``" under which a row exactly ``delay_ms`` behind still counts.

    Spark treats a row as late when its event time is *at or below* the
    watermark, so the delay gets one extra millisecond (event times have
    millisecond precision); windows then close one millisecond later."""
    return f"{delay_ms + 1} milliseconds"


def watermarked(rows: DataFrame, end: EndOfInput | None, time_col: str, delay: str) -> DataFrame:
    """``withWatermark`` with the optional end-of-input control around it."""
    if end is None:
        return rows.withWatermark(time_col, delay)
    return end.drop(end.attach(rows).withWatermark(time_col, delay))


def write_append_table(stream: DataFrame, path: str, checkpoint: str, name: str | None = None,
                       partition_by: list[str] | None = None) -> DataStreamWriter:
    """Append-mode Parquet file sink: exactly-once through the sink's own
    commit log, so readers of ``path`` never see a batch twice."""
    w = (stream.writeStream.format("parquet").outputMode("append")
         .option("path", path).option("checkpointLocation", checkpoint))
    if partition_by:
        w = w.partitionBy(*partition_by)
    return w.queryName(name) if name else w


def per_batch(stream: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str,
              mode: str = "update", name: str | None = None) -> DataStreamWriter:
    """``foreachBatch`` sink; ``fn`` must be idempotent per batch id so a
    re-run batch after a failure replaces, not repeats, its output."""
    w = (stream.writeStream.outputMode(mode).foreachBatch(fn)
         .option("checkpointLocation", checkpoint))
    return w.queryName(name) if name else w


def overwrite_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows as partition ``batch_id`` of a table,
    replacing that partition if the batch runs again."""
    (df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


def read_stored(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """A Parquet table with a declared schema, without rows if nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_batches(spark: SparkSession, path: str, schema: StructType | str, before: int | None = None) -> DataFrame:
    """The rows that ``overwrite_batch`` wrote, with their ``batch_id``: those of
    all micro-batches, or of the ones before a given one. A table that no
    micro-batch wrote to has none."""
    fields = spark.createDataFrame([], schema).schema if isinstance(schema, str) else schema
    rows = read_stored(spark, path, StructType([*fields.fields]).add("batch_id", "long"))
    return rows if before is None else rows.where(F.col("batch_id") < before)


def numbered_on(rows: DataFrame, start: int, name: str = "seq") -> DataFrame:
    """Number all rows from ``start`` without gaps. The rows must give the same
    order when computed again, as persisted ones do; only the number of rows of
    each partition is gathered."""
    part = F.spark_partition_id()
    before, total = [], start
    for _, n in sorted(rows.groupBy(part.alias("part")).count().collect()):
        before.append((_, total))
        total += n
    offsets = rows.sparkSession.createDataFrame(before, "part INT, before BIGINT")
    placed = rows.withColumn("part", part).withColumn("row", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1))
    return placed.join(F.broadcast(offsets), "part").select(*rows.columns, (F.col("row") + F.col("before")).alias(name))
