"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes (spark, docs, data folder) and
returns a DataFrame that is written as Parquet and read again as the next
one's docs; all but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eddy.llm import exact, mixing, packing, plans, quality, simhash
from eddy.session import read_table, work_dir


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality.good_documents(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each text."""
    return exact.without_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents to give each source its weight."""
    return mixing.mix(docs)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Where each piece of each document goes in the training sequences."""
    return packing.packed(docs, plans.tokenizer_file())


STAGES = [
    ("quality classifier", keep_good),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over ``documents``; intermediate tables go to a new folder
    under the shared checkpoint folder."""
    docs, folder = read_table(spark, root, "documents"), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
