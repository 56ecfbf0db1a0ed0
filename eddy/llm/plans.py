"""Corpus jobs over a data folder with the tables ``documents``, ``pages``
and ``benchmark``.

The tokenizer is the byte-level BPE file in the folder that the environment
variable TOKENIZER_DIR names, unless a path is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from eddy.llm import exact, jaccard, mixing, packing, quality, rules, search, secrets, simhash, tokens, warc
from eddy.session import read_table


def tokenizer_file(path: str | None = None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def page_archive_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page as WARC records and read all of them back."""
    return warc.archived_pages(read_table(spark, root, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "intact")


def exact_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Which document stands for each group of equal texts."""
    marked = exact.exact_duplicates(read_table(spark, root, "documents").select("doc_id", "text"))
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """The rule ledger of all documents with the verdicts of both policies."""
    ledger = rules.rule_ledger(read_table(spark, root, "documents").select("doc_id", "text"))
    return ledger.select("doc_id", *rules.MEASURES, "failures", (~rules.passes(1)).alias("base_failed"), rules.passes(2).alias("kept"))


def document_tokens(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Bytes and tokens of every document."""
    counted = tokens.token_counts(read_table(spark, root, "documents").select("doc_id", "text"), tokenizer_file(tokenizer))
    return counted.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How often the mix of all sources takes each document."""
    return mixing.mixed(read_table(spark, root, "documents"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, root, "documents"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """The quality of every document, learned from heuristic labellers."""
    return quality.quality_scores(read_table(spark, root, "documents").select("doc_id", "text")).select("doc_id", "quality", "kept")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """The secrets in every document."""
    return secrets.secret_scan(read_table(spark, root, "documents").select("doc_id", "text")).drop("text")


def packed_sequences(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens."""
    return packing.packed(read_table(spark, root, "documents"), tokenizer_file(tokenizer))


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents closest to each benchmark item."""
    return search.ranked_search(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def similar_document_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of documents with at least 80% of their five-word shingles in common."""
    return jaccard.jaccard_groups(read_table(spark, root, "documents"))
