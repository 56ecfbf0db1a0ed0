"""Write a stream through code of one's own, each row exactly once.

A ``TaskWriter`` is opened, given rows and closed in every task. What it has
written only counts once its micro-batch is committed: the files of all tasks
are then listed in one small file per micro-batch. Files of failed or repeated
attempts are in no list, and readers look up the lists first.
"""

from __future__ import annotations

import json
import os
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamWriter, WriterCommitMessage
from pyspark.sql.streaming import DataStreamWriter

from eddy.session import ship_package

LISTED = "file STRING"


class TaskWriter(ABC):
    """Writes the rows of one task to one file."""

    @abstractmethod
    def open(self, path: str) -> None:
        """Begin a new file."""

    @abstractmethod
    def write(self, row: Row) -> None:
        """Take the next row."""

    @abstractmethod
    def close(self) -> None:
        """Finish the file. Not called if a row could not be written."""


@dataclass
class Written(WriterCommitMessage):
    file: str | None


class ListedFilesWriter(DataSourceStreamWriter):
    """Runs a ``TaskWriter`` in each task and lists its files at the commit."""

    def __init__(self, folder: str, make: Callable[[], TaskWriter]):
        self.folder, self.make = folder, make

    def write(self, iterator: Iterator[Row]) -> Written:
        writer, name = None, f"{uuid.uuid4().hex}.txt"
        for row in iterator:
            if writer is None:
                os.makedirs(os.path.join(self.folder, "files"), exist_ok=True)
                writer = self.make()
                writer.open(os.path.join(self.folder, "files", name))
            writer.write(row)
        if writer:
            writer.close()
        return Written(name if writer else None)

    def commit(self, messages: list[Written | None], batchId: int) -> None:
        """List the files of a micro-batch; one that runs again replaces its list."""
        lists = os.path.join(self.folder, "lists")
        os.makedirs(lists, exist_ok=True)
        unfinished = os.path.join(lists, f".{uuid.uuid4().hex}")
        with open(unfinished, "w", encoding="utf-8") as file:
            file.writelines(json.dumps({"file": m.file}) + "\n" for m in messages if m and m.file)
        os.replace(unfinished, os.path.join(lists, f"batch-{batchId:012d}.json"))

    def abort(self, messages: list[Written | None], batchId: int) -> None:
        """Nothing to undo: files in no list do not count."""


def write_through(rows: DataFrame, folder: str, make: Callable[[], TaskWriter], checkpoint: str, name: str) -> DataStreamWriter:
    """A stream writer that hands ``rows`` to the writers that ``make`` gives.
    The folder must be visible to all executors under the same name."""
    class Sink(DataSource):
        @classmethod
        def name(cls) -> str:
            return "task_writers"

        def streamWriter(self, schema, overwrite) -> ListedFilesWriter:
            return ListedFilesWriter(self.options["path"], make)

    ship_package(rows.sparkSession)
    rows.sparkSession.dataSource.register(Sink)
    return (rows.writeStream.format("task_writers").outputMode("append").option("path", folder)
            .option("checkpointLocation", checkpoint).queryName(name))


def listed_files(spark: SparkSession, folder: str) -> DataFrame:
    """The names (``file``) of all files that count."""
    return spark.read.schema(LISTED).json(os.path.join(folder, "lists"))


def listed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines (``value``) of all files that count, with the ``file`` name."""
    if not os.path.isdir(os.path.join(folder, "files")):
        return spark.createDataFrame([], "file STRING, value STRING")
    lines = spark.read.option("lineSep", "\n").text(os.path.join(folder, "files")).select(
        F.element_at(F.split("_metadata.file_path", "/"), -1).alias("file"), "value")
    return lines.join(listed_files(spark, folder), "file", "left_semi")


def closing_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The last line (``value``) of each file that counts, with the ``file`` name.
    Only the ends of the files are read."""
    if not os.path.isdir(os.path.join(folder, "files")):
        return spark.createDataFrame([], "file STRING, value STRING")
    ship_package(spark)
    closing = F.udf(lambda name: last_line(os.path.join(folder, "files", name)), "string")
    return listed_files(spark, folder).select("file", closing("file").alias("value"))


def last_line(path: str) -> str:
    """The last line of a text file, looked up from its end."""
    with open(path, "rb") as file:
        size, back, tail = file.seek(0, os.SEEK_END), 4096, b""
        while len(tail) < size and b"\n" not in tail[:-1]:
            file.seek(max(0, size - back))
            tail, back = file.read(), 2 * back
    return tail.removesuffix(b"\n").rpartition(b"\n")[2].decode("utf-8")
