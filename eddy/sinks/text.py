"""Delimited text export.

Lines are written raw (no header, quoting or trimming) with Spark's text
writer, which replaces earlier output in overwrite mode and commits all files
of a job together. The number of files is capped by repartitioning to at most
``max_files`` writer tasks; the work before the writer stays fully parallel
because ``repartition`` shuffles instead of narrowing the upstream stages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def write_lines(df: DataFrame, path: str, line: str | Column = "line", max_files: int | None = None,
                order_by: list[Column] | None = None, line_sep: str = "\n") -> None:
    """Write one column as text lines, each ended by ``line_sep``.

    ``order_by`` writes the lines sorted across files (file ``part-00000``
    first) by range partitioning on the sort key and sorting each range;
    otherwise the line order is open."""
    col = F.col(line) if isinstance(line, str) else line
    if order_by:
        n = max_files or df.sparkSession.sparkContext.defaultParallelism
        out = df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by).select(col.alias("value"))
    else:
        out = df.select(col.alias("value"))
        if max_files:
            out = out.repartition(max_files)
    out.write.mode("overwrite").option("lineSep", line_sep).text(path)


def read_lines(spark: SparkSession, path: str, line_sep: str = "\n") -> DataFrame:
    """Read back text lines split only at ``line_sep`` (a carriage return
    inside a line stays part of it)."""
    return spark.read.option("lineSep", line_sep).text(path)


def count_files(spark: SparkSession, path: str) -> int:
    """Number of data files in an output folder (for export checks)."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
            .select("path").distinct().count())
