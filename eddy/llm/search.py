"""Ranked search for the documents that share most with each of many texts."""

from __future__ import annotations

import math
from collections import Counter
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eddy.llm.frames import kept
from eddy.session import ship_package

#: ASCII letters and digits and all bytes of other characters form terms.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in UTF-8: runs of ASCII letters, digits and other
    than ASCII characters, with A to Z lower-cased."""
    return (text or "").encode().translate(TERM_BYTES).split()


class Items:
    """The texts to search for: their terms, and for each term the items that
    have it and how often."""

    def __init__(self, rows: list[tuple[int, str | None]]):
        self.numbers = np.array([number for number, _ in rows], np.int64)
        self.vocabulary: dict[bytes, int] = {}
        found = sorted((self.vocabulary.setdefault(term, len(self.vocabulary)), item, times)
                       for item, (_, text) in enumerate(rows) for term, times in Counter(terms(text)).items())
        of, self.item, self.times = np.array(found, np.int64).reshape(-1, 3).T
        self.starts = np.searchsorted(of, np.arange(len(self.vocabulary) + 1))

    def scores(self, rows: np.ndarray, of: np.ndarray, gains: np.ndarray, size: int) -> np.ndarray:
        """A table of ``size`` rows and a column for each item: the summed gains
        of the terms ``of`` at ``rows``, in whole numbers."""
        first, many = self.starts[of], self.starts[of + 1] - self.starts[of]
        at = np.repeat(first - np.cumsum(many) + many, many) + np.arange(many.sum())
        table = np.zeros(size * len(self.numbers), np.int64)
        np.add.at(table, np.repeat(rows, many) * len(self.numbers) + self.item[at], np.repeat(gains, many) * self.times[at])
        return table.reshape(size, -1)


def _bags(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc``, its number of terms ``n``, and which ``terms`` of the vocabulary
    it holds how many ``times``."""
    def count(batches):
        for batch in batches:
            sizes, ends, held, times = [], [0], [], []
            for text in batch.column(1):
                found = terms(text.as_py())
                bag = sorted(Counter(vocabulary[t] for t in found if t in vocabulary).items())
                sizes.append(len(found))
                ends.append(ends[-1] + len(bag))
                held += [term for term, _ in bag]
                times += [n for _, n in bag]
            lists = (pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(v, pa.int32())) for v in (held, times))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), *lists], ["doc", "n", "terms", "times"])

    return docs.mapInArrow(count, f"doc {docs.schema['doc'].dataType.simpleString()}, n bigint, terms array<int>, times array<int>")


def _best_classes(classes: DataFrame, items: Items, weights: np.ndarray, top: int, step: int = 256) -> DataFrame:
    """The ``top`` classes for each item in each partition, as (``item``, ``score``,
    ``docs``). The classes of a partition must be sorted by their first document,
    so that of equal scores the earlier one wins."""
    def score(batches):
        place, item, points = (np.zeros(0, np.int64) for _ in range(3))
        bar, members, seen = np.zeros(len(items.numbers), np.int64), {}, 0
        for whole in batches:
            for start in range(0, len(whole), step):
                batch = whole.slice(start, step)
                held, times = (batch.column(i).flatten().to_numpy().astype(np.int64) for i in (0, 1))
                rows = np.repeat(np.arange(len(batch)), batch.column(0).value_lengths().to_numpy())
                length = batch.column(2).to_numpy()[rows]
                gains = weights[held] * (1_000_000_000 * times // (1000 * times + 8 * length))
                table = items.scores(rows, held, gains, len(batch))
                row, col = np.nonzero(table > bar)
                place, item, points = (np.concatenate(p) for p in ((place, row + seen), (item, col), (points, table[row, col])))
                order = np.lexsort((place, -points, item))
                place, item, points = place[order], item[order], points[order]
                rank = np.arange(len(item)) - np.searchsorted(item, item)
                bar[item[rank == top - 1]] = points[rank == top - 1]
                place, item, points = (a[rank < top] for a in (place, item, points))
                members = {int(p): members[p] if p < seen else batch.column(3)[int(p) - seen] for p in np.unique(place)}
                seen += len(batch)
        if len(item):
            docs = pa.array([members[p].as_py() for p in place.tolist()], members[int(place[0])].type)
            yield pa.RecordBatch.from_arrays([pa.array(items.numbers[item]), pa.array(points), docs], ["item", "score", "docs"])

    return classes.mapInArrow(score, f"item bigint, score bigint, docs {classes.schema['docs'].dataType.simpleString()}")


def _search(docs: DataFrame, items: Items, top: int) -> DataFrame:
    """The best documents for one block of items: ``item``, ``rank``, ``doc``, ``score``."""
    bags = kept(_bags(docs, items.vocabulary))
    filled, total = bags.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = dict(bags.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([math.floor(1000 * math.log((2 * filled + 2) / (2 * holding.get(t, 0) + 1))) for t in range(len(items.vocabulary))], np.int64)
    length = F.expr(f"100 - 75 + (75 * n * {filled}L) div {max(total, 1)}L")
    same = [F.xxhash64("terms", "times", "length").alias("same"), F.col("terms"), F.col("times"), F.col("length")]
    late = F.struct(F.col("doc").isNull().alias("late"), F.col("doc"))
    bags = bags.where("size(terms) > 0").select(late.alias("doc"), "terms", "times", length.alias("length")).select(*same, "doc")
    # No item can have more than its first documents of one class.
    first = F.row_number().over(Window.partitionBy("same", "terms", "times", "length").orderBy("doc"))
    classes = (bags.withColumn("place", first).where(F.col("place") <= top).groupBy("same", "terms", "times", "length")
               .agg(F.sort_array(F.collect_list("doc")).alias("docs")).select("terms", "times", "length", "docs")
               .sortWithinPartitions(F.get("docs", F.lit(0))))
    found = _best_classes(classes, items, weights, top).select("item", "score", F.explode("docs").alias("doc"))
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc"))
    return found.withColumn("rank", rank).where(F.col("rank") <= top).select("item", "rank", F.col("doc.doc").alias("doc"), "score")


def ranked_search(docs: DataFrame, items: DataFrame, top: int = 10, block_bytes: int = 4 << 20, id_col: str = "doc_id",
                  text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``top`` documents for each item by BM25 score in whole numbers.

    A term that ``df`` of ``N`` documents hold weighs
    ``floor(1000 * ln((2N + 2) / (2df + 1)))``; its score in a document that has
    it ``tf`` times grows towards a million times that weight, more slowly in
    documents longer than the mean. Repeated terms of an item count each time.
    Documents without terms are not counted in ``N``.

    Returns the item's id, ``rank`` from 1, the document's id and ``score``, which
    is above 0; equal scores go by ascending id, rows without an id last. Null
    texts have no terms. Each row of ``items`` and of ``docs`` counts by itself,
    repeated ones too. Only ids and texts are read, so other columns cannot
    clash.

    Of a document only the terms of the items matter. Documents equal in these
    terms, their numbers and the length measure form a class, found by hash and
    compared in full; a class is scored once and stands for its first ``top``
    documents. Items are searched in blocks of about ``block_bytes`` of text,
    since each task holds the items of a block; each block reads all documents.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    items = kept(items.select(F.monotonically_increasing_id().alias("item"), F.col(item_col).alias("id"), F.col(item_text_col).alias("text")))
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes
    found = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).select("item", "text").collect()
        found.append(_search(docs, Items([tuple(r) for r in rows]), top))
    return (reduce(DataFrame.union, found).join(items.drop("text"), "item")
            .select(F.col("id").alias(item_col), "rank", F.col("doc").alias(id_col), "score"))
