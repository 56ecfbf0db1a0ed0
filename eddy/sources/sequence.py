"""Hadoop SequenceFiles of (key, value) pairs.

PySpark has no DataFrame reader for this container, so the scan goes through
``SparkContext.sequenceFile`` (one task per file split, Writables converted
to Python values) and is turned into a DataFrame with a declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

WRITABLES = {
    "bigint": "org.apache.hadoop.io.LongWritable",
    "int": "org.apache.hadoop.io.IntWritable",
    "string": "org.apache.hadoop.io.Text",
}


def read_sequence_file(spark: SparkSession, path: str, key_type: str = "bigint",
                       value_type: str = "string", min_partitions: int | None = None) -> DataFrame:
    """Rows (key, value) of the SequenceFiles at ``path``."""
    rdd = spark.sparkContext.sequenceFile(path, WRITABLES[key_type], WRITABLES[value_type],
                                          minSplits=min_partitions)
    return spark.createDataFrame(rdd, f"key {key_type.upper()}, value {value_type.upper()}")
