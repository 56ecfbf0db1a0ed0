"""Near-duplicates by 64-bit SimHash fingerprints."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.llm.components import connected
from eddy.llm.frames import fresh_names, kept
from eddy.session import ship_package


def fingerprint(text: str | None, shingle: int) -> int:
    """The SimHash of a text as a signed 64-bit number.

    Words are split at ASCII white space after lower-casing A to Z; a shingle
    is so many words joined by spaces, or all words if there are fewer. A bit
    is set if more than half of the shingles' XXH64 values (seed 42) have it.
    Null and wordless texts have fingerprint 0.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    parts = zip(*(words[i:] for i in range(shingle))) if len(words) > shingle else [words]
    hashes = np.fromiter((xxh64_intdigest(b" ".join(p), 42) for p in parts), np.uint64)
    # How often each byte value stands at each place gives the count of each bit.
    places = hashes.view(np.uint8).reshape(-1, 8)
    if len(hashes) < 256:
        ones = np.unpackbits(places, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    else:
        bits = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
        ones = np.concatenate([np.bincount(places[:, i], minlength=256) @ bits for i in range(8)])
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int, text_col: str, name: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of each text in a column ``name``."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("bigint")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return docs.withColumn(name, of(F.col(text_col)))


def linked_fingerprints(nodes: DataFrame, max_bits: int) -> DataFrame:
    """Pairs ``a``, ``b`` of ``node`` whose ``fingerprint`` differ in at most
    ``max_bits`` bits; the fingerprints must be distinct.

    So many differing bits touch at most as many of the eight bytes, so a pair
    shares at least ``8 - max_bits`` bytes at their places. The index lists the
    fingerprints by bytes and places. A list for one byte would hold a 256th of
    the corpus, and its pairs would grow with the square of it, so an entry
    takes several bytes at once: the eight places form ``max_bits + 2`` parts,
    two of which any linked pair has in common. For a pair that meets in a list
    the shared bytes are tallied; those short of the minimum go, and the rest
    are verified by counting differing bits. A pair comes only from the first
    list in which it meets.
    """
    if not 0 <= max_bits <= 6:
        raise ValueError("max_bits must lie between 0 and 6")
    parts = [[int(p) for p in part] for part in np.array_split(np.arange(8), max_bits + 2)]
    mask = lambda part: sum(0xFF << 8 * p for p in part)
    signed = lambda n: F.lit(n - (1 << 64) if n >> 63 else n).cast("bigint")
    lists = [(i, j, signed(mask(parts[i] + parts[j]))) for i, j in combinations(range(len(parts)), 2)]
    entries = F.array(*[F.struct(F.lit(k).alias("list"), F.col("fingerprint").bitwiseAND(m).alias("bytes"))
                        for k, (_, _, m) in enumerate(lists)])
    index = nodes.select("node", "fingerprint", F.inline(entries))
    x, y = index.alias("x"), index.alias("y")
    met = x.join(y, (F.col("x.list") == F.col("y.list")) & (F.col("x.bytes") == F.col("y.bytes")) & (F.col("x.fingerprint") < F.col("y.fingerprint")))
    differ = F.col("x.fingerprint").bitwiseXOR(F.col("y.fingerprint"))
    tally = sum((F.when(differ.bitwiseAND(signed(0xFF << 8 * p)) == 0, 1).otherwise(0) for p in range(8)), F.lit(0))
    first = F.coalesce(*[F.when(differ.bitwiseAND(m) == 0, F.lit(k)) for k, (_, _, m) in enumerate(lists)])
    return (met.where((F.col("x.list") == first) & (tally >= 8 - max_bits) & (F.bit_count(differ) <= max_bits))
            .select(F.col("x.node").alias("a"), F.col("y.node").alias("b")))


def _grouped(docs: DataFrame, shingle: int, max_bits: int, id_col: str, text_col: str) -> DataFrame:
    """``doc``, ``fingerprint`` and ``group`` of each row. A fingerprint is one
    node of the graph and names its group if it is the least in it, so neither
    copies nor missing or repeated ids touch the links."""
    marks = kept(fingerprints(docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")), shingle, "text").drop("text"))
    nodes = marks.select("fingerprint", F.col("fingerprint").alias("node")).distinct()
    groups = connected(linked_fingerprints(nodes, max_bits))
    return marks.join(groups, F.col("fingerprint") == F.col("node"), "left").select("doc", "fingerprint", F.coalesce("component", "fingerprint").alias("group"))


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The near-duplicate group of each document.

    Returns the id, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest id reachable over links between fingerprints that differ in at
    most ``max_bits`` bits. Every row of ``docs`` gives one row; only id and
    text are read, so other columns cannot clash. Rows without an id link like
    any other; their group is null if none of its rows has an id. Rows that
    share an id are grouped by their own texts.
    """
    marks = _grouped(docs, shingle, max_bits, id_col, text_col)
    least = marks.groupBy("group").agg(F.min("doc").alias("component_id")).withColumnRenamed("group", "of")
    return (marks.join(least, F.col("group") == F.col("of"))
            .select(F.col("doc").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))


def without_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each near-duplicate group, with the columns of ``docs``:
    that with the smallest id, or, among equal or missing ids, the smallest
    fingerprint. Rows equal in both stay together; ``without_exact_duplicates``
    removes repeated rows."""
    marks = _grouped(docs, shingle, max_bits, id_col, text_col)
    order = F.struct(F.col("doc").isNull().alias("late"), F.col("doc"), F.col("fingerprint"))
    least = marks.groupBy("group").agg(F.min(order).alias("least")).withColumnRenamed("group", "of")
    mark, gone, gone_id = fresh_names(docs, "mark", "gone", "gone_id")
    others = (marks.join(least, F.col("group") == F.col("of")).where(order != F.col("least"))
              .select(F.col("fingerprint").alias(gone), F.col("doc").alias(gone_id)).distinct())
    marked = fingerprints(docs, shingle, text_col, mark)
    return marked.join(others, (F.col(mark) == F.col(gone)) & F.col(id_col).eqNullSafe(F.col(gone_id)), "left_anti").drop(mark)
