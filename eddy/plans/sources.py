"""Source jobs that read the tables of a data folder directly."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from eddy.plans.students import student_jdbc_snapshot_from
from eddy.session import read_table, use_utc
from eddy.sources import formats, jdbc

STUDENT_JDBC_SNAPSHOT_SQL = """
SELECT id, name, sex, age, department FROM student_db
"""


def input_format_scan(spark: SparkSession, root: str, fmt: str = "parquet",
                      table: str = "order_feed") -> DataFrame:
    """Scan a table of the folder through the caller-chosen data source."""
    use_utc(spark)
    return formats.scan(spark, os.path.join(root, f"{table}.parquet"), fmt)


def student_jdbc_snapshot(spark: SparkSession, root: str,
                          jdbc_options: dict[str, str] | None = None) -> DataFrame:
    """Snapshot of the five student columns. With ``jdbc_options`` (see
    ``eddy.sources.jdbc.snapshot_options``) the table is read over JDBC in
    parallel; without, from the folder's copy of the table."""
    use_utc(spark)
    if jdbc_options:
        snapshot = jdbc.read_snapshot(spark, jdbc_options)
    else:
        snapshot = read_table(spark, root, "student_db").select(*jdbc.STUDENT_COLUMNS)
    return student_jdbc_snapshot_from(spark, snapshot)
