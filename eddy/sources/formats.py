"""Scans through a pluggable input format chosen by the caller.

``scan`` reads any Spark data source by name (built-in ones such as parquet,
orc, json, csv, text, binaryFile, or a registered Python data source);
``scan_hadoop`` reads through any Hadoop ``InputFormat`` class on the
classpath, converting its Writables to a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def scan(spark: SparkSession, path: str | list[str], fmt: str, schema: str | None = None,
         **options: str) -> DataFrame:
    """Read ``path`` with the data source ``fmt``; a schema skips inference."""
    reader = spark.read.format(fmt).options(**options)
    if schema:
        reader = reader.schema(schema)
    return reader.load(path)


def scan_hadoop(spark: SparkSession, path: str, input_format: str, key_class: str, value_class: str,
                schema: str, conf: dict[str, str] | None = None) -> DataFrame:
    """Read ``path`` through a Hadoop (new API) ``InputFormat``."""
    rdd = spark.sparkContext.newAPIHadoopFile(path, input_format, key_class, value_class, conf=conf)
    return spark.createDataFrame(rdd, schema)
