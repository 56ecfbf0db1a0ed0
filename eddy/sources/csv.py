"""Delimited files with a declared schema.

``read_delimited`` uses Spark's CSV reader with a fixed schema (never
inferred), strict by default: quoting off and a malformed row fails the job.
``register_csv_table`` names such a file set as a SQL table. For rosters the
jobs parse lines themselves (``eddy.operators.students``), which keeps empty
fields as '' and reports bad lines with file and line number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_delimited(spark: SparkSession, path: str, schema: StructType | str, sep: str = ",",
                   line_sep: str | None = "\n", header: bool = False, mode: str = "FAILFAST",
                   quote: str = "", comment: str | None = None) -> DataFrame:
    """Typed scan of delimited text files. ``mode`` is FAILFAST (fail on a
    malformed row), DROPMALFORMED or PERMISSIVE; ``quote=''`` turns quoting
    off; ``sep`` may be several characters."""
    reader = (spark.read.schema(schema).option("sep", sep).option("header", header)
              .option("mode", mode).option("quote", quote if quote else "\u0000")
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    if line_sep:
        reader = reader.option("lineSep", line_sep)
    if comment:
        reader = reader.option("comment", comment)
    return reader.csv(path)


def register_csv_table(spark: SparkSession, name: str, path: str, schema: StructType | str,
                       **options) -> DataFrame:
    """Register a delimited file set as a temporary SQL table ``name``."""
    df = read_delimited(spark, path, schema, **options)
    df.createOrReplaceTempView(name)
    return df
