"""Streaming word jobs over a stream of text lines.

- ``running_counts``: count per word over the whole stream, built-in
  stateful aggregation in update mode (partial counts before the shuffle,
  so a very frequent word is one row per input partition).
- ``count_changes``: the same counts with the ones they replace, to be sent as
  add/retract messages.
- ``sliding_*``: unkeyed and per-word totals over sliding arrival-time
  windows, emitted once per window in append mode.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.functions.text import split_tokens
from eddy.operators import changelog, words
from eddy.session import ship_package
from eddy.sources.topic import read_topic_replay
from eddy.streaming.runner import (
    EndOfInput,
    numbered_on,
    overwrite_batch,
    per_batch,
    read_batches,
    run_recorded,
    run_until_done,
    watermark_delay,
    watermarked,
)

LINE_SCHEMA = "line_id BIGINT, path STRING, line_no INT, value STRING, arrival TIMESTAMP"
SLIDE_SIZE, SLIDE_STEP = "5 seconds", "2 seconds"
COUNTS = "word STRING, cnt BIGINT"
MESSAGES = "seq BIGINT, is_add BOOLEAN, word STRING, cnt BIGINT"


def read_line_replay(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream recorded text lines (Parquet, ``LINE_SCHEMA``) from a folder: all
    new files in one micro-batch, or at most ``files_per_batch``."""
    return read_topic_replay(spark, folder, LINE_SCHEMA, files_per_batch)


def running_counts(lines: DataFrame) -> DataFrame:
    """(word, cnt) over everything seen so far; use with update output mode."""
    return words.word_count(lines)


def _combined(batches: Iterator[pd.DataFrame], most: int | None) -> Iterator[pd.DataFrame]:
    """Add up ``n`` for each word. With ``most``, counts are passed on whenever
    so many words are held, and a word can come out several times."""
    counts: dict[str, int] = {}
    for pdf in batches:
        for w, n in pdf.groupby("word", sort=False)["n"].sum().items():
            counts[w] = counts.get(w, 0) + int(n)
        if most and len(counts) >= most:
            yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})
            counts = {}
    if counts:
        yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})


def count_changes(lines: DataFrame, held_words: int = 100_000) -> DataFrame:
    """Per micro-batch and changed word: (word, old_cnt, new_cnt); old_cnt is
    null for a word seen for the first time. Use with update output mode.

    Spark's aggregation keeps one count per word and emits the changed ones.
    Which part of it is new is told by the share of the latest micro-batch, so
    each micro-batch must bring one row for each word: tokens are counted in
    each input partition, the counts are brought together by word and added up.
    So a frequent word is one row per input partition, and work and memory
    depend on the words of the micro-batch, not on all words ever seen."""
    ship_package(lines.sparkSession)
    toks = lines.select(F.explode(split_tokens("value")).alias("word"), F.lit(1).cast("bigint").alias("n"))
    parts = toks.mapInPandas(lambda b: _combined(b, held_words), "word STRING, n BIGINT")
    added = parts.repartition("word").mapInPandas(lambda b: _combined(b, None), "word STRING, n BIGINT")
    # The time is the same for all rows of a micro-batch, also if it runs again.
    counts = added.withColumn("at", F.current_timestamp()).groupBy("word").agg(F.sum("n").alias("new_cnt"), F.max_by("n", "at").alias("added"))
    return counts.select("word", F.nullif(F.col("new_cnt") - F.col("added"), F.lit(0)).alias("old_cnt"), "new_cnt")


def changes_to_messages(changes: DataFrame, start: int) -> DataFrame:
    """Expand (word, old_cnt, new_cnt) into add/retract messages, numbered by
    ``seq`` from ``start``: the retraction of the old count (if any) comes just
    before the add of the new. ``changes`` must be persisted."""
    return numbered_on(changes, 0, "pair").select("word", "pair", F.explode(F.array(
        F.struct(F.lit(False).alias("is_add"), F.col("old_cnt").alias("cnt")),
        F.struct(F.lit(True).alias("is_add"), F.col("new_cnt").alias("cnt")))).alias("m")).where("m.cnt IS NOT NULL").select(
        (start + 2 * F.col("pair") + F.col("m.is_add").cast("bigint")).alias("seq"), "m.is_add", "word", "m.cnt")


def next_seq(spark: SparkSession, path: str, batch_id: int) -> int:
    """The first free number after the messages of earlier micro-batches. Reads
    the numbers of the last of them only."""
    if batch_id == 0:
        return 0
    before = read_batches(spark, path, MESSAGES, batch_id)
    last = before.agg(F.max("batch_id")).first()[0]
    return 0 if last is None else before.where(F.col("batch_id") == last).agg(F.max("seq")).first()[0] + 1


def sliding_totals_stream(lines: DataFrame, end: EndOfInput | None = None) -> DataFrame:
    """Unkeyed sliding-window token totals labelled with the first word."""
    timed = watermarked(lines, end, "arrival", watermark_delay(0))
    return words.sliding_word_totals(timed, "arrival", SLIDE_SIZE, SLIDE_STEP)


def sliding_counts_stream(lines: DataFrame, end: EndOfInput | None = None) -> DataFrame:
    """Per-word sliding-window counts."""
    timed = watermarked(lines, end, "arrival", watermark_delay(0))
    return words.sliding_word_counts(timed, "arrival", SLIDE_SIZE, SLIDE_STEP)


def _paths(work: str) -> tuple[str, str]:
    return os.path.join(work, "out"), os.path.join(work, "checkpoint")


def running_count_job(spark: SparkSession, source: str, work: str, files_per_batch: int | None = None) -> DataFrame:
    """Run the running count over a recorded line folder. Every micro-batch
    appends its changed counts (partition ``batch_id``, replaced if the batch
    runs again); the result is each word's latest count."""
    out, ckpt = _paths(work)

    def sink(batch: DataFrame, batch_id: int) -> None:
        overwrite_batch(batch, out, batch_id)

    run_until_done(per_batch(running_counts(read_line_replay(spark, source, files_per_batch)), sink, ckpt,
                             "update", "running_word_count_stream"))
    updates = read_batches(spark, out, COUNTS)
    return updates.groupBy("word").agg(F.max("cnt").alias("cnt"))


def changelog_job(spark: SparkSession, source: str, work: str, files_per_batch: int | None = None) -> DataFrame:
    """Run the changelog over a recorded line folder; returns all messages."""
    out, ckpt = _paths(work)

    def sink(batch: DataFrame, batch_id: int) -> None:
        changes = batch.persist()
        overwrite_batch(changes_to_messages(changes, next_seq(spark, out, batch_id)), out, batch_id)
        changes.unpersist()

    run_until_done(per_batch(count_changes(read_line_replay(spark, source, files_per_batch)), sink, ckpt,
                             "update", "word_count_changelog"))
    return read_batches(spark, out, MESSAGES).drop("batch_id")


def retract_sink_job(spark: SparkSession, source: str, work: str, files_per_batch: int | None = None) -> DataFrame:
    """Whole continuous word count: changelog appended to a table, and the
    current (word, cnt) set materialised from it."""
    return changelog.apply_retractions(changelog_job(spark, source, work, files_per_batch))


def _windowed(spark: SparkSession, build, source: str, work: str, name: str, end_input: bool, files_per_batch: int | None) -> DataFrame:
    # The control record is an empty line, so token filters let it through.
    return run_recorded(spark, lambda end: build(read_line_replay(spark, source, files_per_batch), end), work, name, end_input, "arrival", {"value": ""})


def sliding_total_job(spark: SparkSession, source: str, work: str, end_input: bool = False, files_per_batch: int | None = None) -> DataFrame:
    """Unkeyed sliding totals over a recorded line folder."""
    return _windowed(spark, sliding_totals_stream, source, work, "sliding_word_total_stream", end_input, files_per_batch)


def sliding_count_job(spark: SparkSession, source: str, work: str, end_input: bool = False, files_per_batch: int | None = None) -> DataFrame:
    """Per-word sliding counts over a recorded line folder."""
    return _windowed(spark, sliding_counts_stream, source, work, "sliding_word_count_stream", end_input, files_per_batch)
