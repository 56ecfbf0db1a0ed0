"""Mix the sources of a corpus to target weights by systematic sampling."""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddy.llm.frames import WORD, fresh_names, kept, ranked


def word_count(text: str) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("bigint")


def share_out(sizes: dict[str | None, int], weights: tuple[float, ...], most_repeats: float) -> dict[str | None, float]:
    """How many words the mix should take from each source.

    Sources ordered by name (null last) weigh ``weights`` in turn and share the
    sum of all sizes. No source gives more than ``most_repeats`` times its
    size; what is left over goes to the others by weight, until none is above.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, rest, open_ = {}, float(sum(sizes.values())), order
    while open_:
        unit = rest / sum(weight[s] for s in open_)
        full = [s for s in open_ if weight[s] * unit > most_repeats * sizes[s]]
        if not full:
            return target | {s: weight[s] * unit for s in open_}
        target |= {s: most_repeats * sizes[s] for s in full}
        rest -= sum(target[s] for s in full)
        open_ = [s for s in open_ if s not in target]
    return target


def mixed(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most_repeats: int = 3, seed: int = 7,
          id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How often the mix takes each document.

    Returns one row for each row of ``docs`` with its id, ``source``, ``size``
    in words (null text: 0), ``source_size``, ``target`` (words wanted from its
    source), ``copies`` and ``taken`` (size times copies). Only the id, text
    and source are read, so other columns cannot clash. A null source is a
    source of its own; an empty table gives an empty result.

    Every document of a source is expected target / source_size times. These
    expectations are summed up over the documents ordered by size, shifted by
    one random offset for each source, and a document is emitted once for each
    whole number that its step crosses. Its copies thus differ from the
    expectation by less than one, and so does the sum of copies of any run of
    documents of like size, which keeps the words taken close to the target.

    Only the size of each source goes to the driver. The seed fixes the offset,
    so reruns agree.
    """
    rows = docs.select(F.col(id_col).alias("doc"), F.col(source_col).cast("string").alias("source"), word_count(text_col).alias("size"))
    return (drawn_copies(rows, ["size", "doc"], weights, most_repeats, seed)
            .select(F.col("doc").alias(id_col), "source", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken")))


def drawn_copies(rows: DataFrame, order: list[str], weights: tuple[float, ...], most_repeats: int, seed: int) -> DataFrame:
    """``rows`` (``source``, ``size`` and others), taken in the given order
    within each source, with ``source_size``, ``target`` and ``copies``."""
    spark = rows.sparkSession
    rows = ranked(rows, "source", order, "place")
    sizes = {r["source"]: r["size"] for r in rows.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    targets = share_out(sizes, weights, most_repeats)
    table = spark.createDataFrame(
        [(s, sizes[s], float(t), t / sizes[s] if sizes[s] else 0.0, random.Random(f"{seed}:{s}").random()) for s, t in targets.items()],
        "of string, source_size bigint, target double, rate double, shift double")
    crossed = lambda n: F.floor(n * F.col("rate") + F.col("shift"))
    copies = F.least(crossed(F.col("place") + 1) - crossed(F.col("place")), F.lit(most_repeats))
    return (rows.join(F.broadcast(table), F.col("source").eqNullSafe(F.col("of")))
            .withColumn("copies", copies))


def mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most_repeats: int = 3, seed: int = 7,
        id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mixed corpus: each document as often as ``mixed`` takes it, with the
    columns of ``docs``. Every row has its own number of copies, also if it
    shares its id with others or has none: rows are numbered as they are written
    once to the checkpoint folder, and joined by that number."""
    copies, row, key = fresh_names(docs, "copies", "row", "key")
    held = kept(docs.withColumn(row, F.monotonically_increasing_id()))
    sizes = held.select(F.col(id_col).alias("doc"), F.col(row).alias("row"), F.col(source_col).cast("string").alias("source"), word_count(text_col).alias("size"))
    taken = (drawn_copies(sizes, ["size", "doc", "row"], weights, most_repeats, seed)
             .where("copies > 0").select(F.col("row").alias(key), F.col("copies").alias(copies)))
    rows = held.join(taken, held[row] == taken[key])
    return rows.withColumn(copies, F.explode(F.sequence(F.lit(1).cast("bigint"), F.col(copies)))).select(*docs.columns)
