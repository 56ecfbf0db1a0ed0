"""Hand orders to another system as text files that close with control totals."""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from eddy.operators.orders import orders_of
from eddy.operators.topics import RECORD_KEY, compute_once
from eddy.sinks.writers import TaskWriter, closing_lines, listed_lines, write_through
from eddy.sources.topic import read_topic_replay
from eddy.streaming.runner import run_until_done

ORDER = "kafka_partition INT, kafka_offset BIGINT, user_id INT, product STRING, amount INT, event_us BIGINT"
CONTROL = "file_orders BIGINT, file_amount BIGINT"
ENCODER = json.JSONEncoder(ensure_ascii=False)


class OrderFile(TaskWriter):
    """One order a line as JSON, then a line with their number and total amount."""

    def open(self, path: str) -> None:
        self.file, self.orders, self.amount = open(path, "w", encoding="utf-8", newline="\n"), 0, 0

    def write(self, row: Row) -> None:
        self.file.write(ENCODER.encode(row.asDict()) + "\n")
        self.orders += 1
        self.amount += row.amount

    def close(self) -> None:
        self.file.write(json.dumps({"file_orders": self.orders, "file_amount": self.amount}) + "\n")
        self.file.close()


def order_files_job(spark: SparkSession, source: str, work: str, files_per_batch: int | None = None, make=OrderFile) -> DataFrame:
    """Write the valid orders of a recorded topic to files under ``<work>/handoff``
    and read all of them back. A later run with the same ``work`` folder adds what
    is new. Orders count however late they arrive, so the state remembers the
    identity of every record, on disk."""
    folder = os.path.join(work, "handoff")
    orders = orders_of(read_topic_replay(spark, source, files_per_batch=files_per_batch), dedupe=False).dropDuplicates(list(RECORD_KEY))
    rows = orders.select("kafka_partition", "kafka_offset", "user_id", "product", "amount", F.unix_micros("event_time").alias("event_us"))
    run_until_done(write_through(rows, folder, make, os.path.join(work, "checkpoint"), "order_handoff_files"), state_on_disk=True)
    return read_order_files(spark, folder)


def read_order_files(spark: SparkSession, folder: str) -> DataFrame:
    """The orders of all finished files with the name of their file and the two
    figures of its control line."""
    parsed = lambda rows, schema: compute_once(rows, ("file",), [F.from_json("value", schema).alias("o")]).select("file", "o.*")
    control = parsed(closing_lines(spark, folder), CONTROL).where("file_orders IS NOT NULL")
    orders = parsed(listed_lines(spark, folder), ORDER).where("kafka_offset IS NOT NULL")
    return orders.join(control, "file").select("kafka_partition", "kafka_offset", "user_id", "product", "amount",
                                               F.timestamp_micros("event_us").alias("event_time"), "file", "file_orders", "file_amount")
