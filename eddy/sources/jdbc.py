"""One-off snapshot of a database table over JDBC, read in parallel.

The read is split into ``num_partitions`` ranges of a numeric column, each
range one task with its own connection, so a large table is read by many
executors at once. Connection settings are parameters; SQL nulls stay null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

STUDENT_COLUMNS = ("id", "name", "sex", "age", "department")


def snapshot_options(url: str, table: str, columns: tuple[str, ...], partition_column: str,
                     lower_bound: int, upper_bound: int, num_partitions: int,
                     user: str | None = None, password: str | None = None,
                     driver: str | None = None, fetch_size: int = 10_000) -> dict[str, str]:
    """Reader options for a partitioned snapshot of ``columns`` of ``table``."""
    opts = {
        "url": url,
        "dbtable": f"(SELECT {', '.join(columns)} FROM {table}) snapshot",
        "partitionColumn": partition_column,
        "lowerBound": str(lower_bound),
        "upperBound": str(upper_bound),
        "numPartitions": str(num_partitions),
        "fetchsize": str(fetch_size),
    }
    if user is not None:
        opts["user"] = user
    if password is not None:
        opts["password"] = password
    if driver is not None:
        opts["driver"] = driver
    return opts


def read_snapshot(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """Read the table once with the options of ``snapshot_options``."""
    return spark.read.format("jdbc").options(**options).load()
