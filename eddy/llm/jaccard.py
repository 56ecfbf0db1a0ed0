"""Near-duplicates by the Jaccard similarity of their word shingles."""

from __future__ import annotations

from bisect import bisect_right

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eddy.llm.components import connected
from eddy.llm.frames import kept
from eddy.session import ship_package

#: Odd multipliers that spread hashes over all 64 bits.
SPREAD, MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xFF51AFD7ED558CCD)
#: A part of the features is split into so many pieces; a signature leaves out one.
PIECES = 3
#: Longs in the sketch of a set.
SKETCH = 8
#: Bits of the table that tells which sets to read again: 4 MB at most.
FILTER_BITS = 1 << 25
#: A task passes on its rows once they hold so many numbers.
OUTPUT = 1 << 20


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(33))) * MIX
    return values ^ (values >> np.uint64(29))


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """The distinct shingles of so many words as sorted 64-bit hashes. A to Z are
    lower-cased and words end at ASCII white space; a text of fewer words is one
    shingle, one without words has none."""
    from xxhash import xxh64_intdigest

    found = (text or "").encode().lower().split()
    if not found:
        return np.zeros(0, np.uint64)
    if len(found) < words:
        found, words = [b" ".join(found)], 1
    hashes = np.fromiter(map(xxh64_intdigest, found), np.uint64, len(found))
    many = len(hashes) - words + 1
    together = hashes[:many].copy()
    for i in range(1, words):
        together = together * SPREAD + hashes[i:i + many]
    together = np.sort(mixed(together))
    return together[np.append(True, together[1:] != together[:-1])]


class Bands:
    """Sizes of sets in bands so wide that similar sets lie in one band or in
    neighbouring ones, and how the signatures of each band are made.

    Band ``i`` joins its own sets with each other and with those of band
    ``i + 1``, so a set signs for its own band and the one below. Sets that are
    similar enough differ in at most ``differ[i]`` features there."""

    def __init__(self, percent: int, largest: int):
        self.low, self.differ, self.parts, self.spare = [], [], [], []
        low = 1
        while low <= largest:
            high = 100 * low // percent
            differ = (high + 100 * high // percent) * (100 - percent) // (100 + percent)
            # Parts with two differing features are at most half as many as those features.
            needed = differ // 2 + 1
            self.low.append(low)
            self.differ.append(differ)
            self.spare.append(needed // 8)
            self.parts.append(needed + needed // 8)
            low = high + 1

    def of(self, size: int) -> range:
        """The bands that a set of this size signs for; where no difference is
        allowed, only equal sets match and none is needed."""
        own = bisect_right(self.low, size) - 1
        return range(max(own - 1, 0), own + 1)

    def signatures(self, features: np.ndarray) -> np.ndarray:
        """The signatures of a set.

        The feature domain falls into parts and each part into pieces, all by
        hash. Of two similar sets, more parts than ``spare`` differ in one
        feature at most, so they agree in all pieces but one; a signature stands
        for a part without one piece. Signatures of nothing would be shared by
        unrelated sets and are left out. A set with more than ``spare`` parts
        that have one could lose a partner so, and signs with each feature too:
        its similar sets do the same or share another signature with it."""
        out = []
        for band in self.of(len(features)):
            if not self.differ[band]:
                continue
            parts, seed = self.parts[band], np.uint64((band + 1) * int(SPREAD) % (1 << 64))
            spread = mixed(features + seed)
            piece = (spread >> np.uint64(32)) % np.uint64(parts * PIECES)
            sums, filled = np.zeros(parts * PIECES, np.uint64), np.zeros(parts * PIECES, bool)
            np.add.at(sums, piece, spread)
            filled[piece] = True
            sums, filled = sums.reshape(parts, PIECES), filled.reshape(parts, PIECES)
            any_left = filled.sum(axis=1, keepdims=True) - filled > 0
            left = sums.sum(axis=1, dtype=np.uint64, keepdims=True) - sums
            place = np.arange(parts * PIECES, dtype=np.uint64).reshape(parts, PIECES)
            out.append(mixed(left + seed ^ place * MIX)[any_left])
            if (~any_left).any(axis=1).sum() > self.spare[band]:
                out.append(spread)
        return np.concatenate(out) if out else np.zeros(0, np.uint64)


def sketch(features: np.ndarray) -> np.ndarray:
    """Whether each of some hundred groups of features has an odd number of them
    in the set. Two sets differ in at least as many features as sketch bits."""
    counts = np.bincount((features % np.uint64(64 * SKETCH)).astype(np.int64), minlength=64 * SKETCH)
    return np.packbits((counts & 1).astype(np.uint8), bitorder="little").view(np.int64)


def _name(data: bytes | np.ndarray) -> int:
    """The 64-bit name of a text or a set."""
    from xxhash import xxh64_intdigest

    value = xxh64_intdigest(data)
    return value - (1 << 64) if value >> 63 else value


def _marks(docs: DataFrame, words: int) -> DataFrame:
    """``doc`` with the name of its text and the ``size``, the name (``node``) and
    the sketch (``s0`` and on) of its set; the empty set has no name."""
    names = ["doc", "source", "size", "node", *(f"s{i}" for i in range(SKETCH))]

    def mark(batches):
        for batch in batches:
            texts, sizes, nodes, sketches = [], [], [], np.zeros((len(batch), SKETCH), np.int64)
            for i, text in enumerate(batch.column(1).to_pylist()):
                features = shingle_set(text, words)
                texts.append(_name((text or "").encode()))
                sizes.append(len(features))
                nodes.append(_name(features) if len(features) else None)
                sketches[i] = sketch(features)
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, pa.int64()) for c in (texts, sizes, nodes)),
                                              *(pa.array(np.ascontiguousarray(s)) for s in sketches.T)], names)

    return docs.mapInArrow(mark, f"doc {docs.schema['doc'].dataType.simpleString()}, " + ", ".join(f"{n} bigint" for n in names[1:]))


def _signatures(docs: DataFrame, words: int, bands: Bands) -> DataFrame:
    """The ``signature``s of each ``node``; texts repeated in a batch sign once."""
    def rows(found):
        signatures, nodes = ([f[i] for f in found] for i in (0, 1))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(signatures).view(np.int64)), pa.array(np.concatenate(nodes))], ["signature", "node"])

    def sign(batches):
        for batch in batches:
            found, size = [], 0
            for text in batch.column(0).unique().to_pylist():
                features = shingle_set(text, words)
                if len(features):
                    signatures = bands.signatures(features)
                    found.append((signatures, np.full(len(signatures), _name(features))))
                    size += len(signatures)
                if size > OUTPUT:
                    yield rows(found)
                    found, size = [], 0
            if found:
                yield rows(found)

    return docs.select("text").mapInArrow(sign, "signature bigint, node bigint")


def _similar(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) of nodes whose sets are similar, compared in full.

    Sets are made again from one text of each node in the pairs. A bit table of
    fixed size tells the tasks which texts these are, with few others; the join
    is exact."""
    members = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(nodes.select("node", "source"), "node")
    bits, slot = np.zeros(FILTER_BITS // 8, np.uint8), F.pmod("source", F.lit(FILTER_BITS)) + 1
    for bucket, bitmap in (members.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("bucket"))
                           .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot"))).collect()):
        bits[(bucket - 1) * len(bitmap):bucket * len(bitmap)] = np.frombuffer(bytes(bitmap), np.uint8)
    table = docs.sparkSession.sparkContext.broadcast(bits)

    def rows(found):
        return pa.RecordBatch.from_arrays([pa.array([n for n, _ in found], pa.int64()), pa.array([f for _, f in found], pa.list_(pa.int64()))],
                                          ["node", "features"])

    def read(batches):
        for batch in batches:
            found, size = [], 0
            for text in batch.column(0).unique().to_pylist():
                at = _name((text or "").encode()) % FILTER_BITS
                if table.value[at >> 3] >> (at & 7) & 1:
                    features = shingle_set(text, words)
                    found.append((_name(features), features.view(np.int64)))
                    size += len(features)
                if size > OUTPUT:
                    yield rows(found)
                    found, size = [], 0
            if found:
                yield rows(found)

    # Copies of a text can come from several batches.
    copy = F.row_number().over(Window.partitionBy("node").orderBy("node"))
    sets = docs.select("text").mapInArrow(read, "node bigint, features array<bigint>").withColumn("copy", copy).where("copy = 1").drop("copy")
    both = (pairs.join(sets.withColumnsRenamed({"node": "a", "features": "x"}), "a")
            .join(sets.withColumnsRenamed({"node": "b", "features": "y"}), "b"))

    def compare(batches):
        for batch in batches:
            good = []
            for x, y in zip(batch.column(2), batch.column(3)):
                both = np.sort(np.concatenate((x.values.to_numpy(), y.values.to_numpy())))
                shared = np.count_nonzero(both[1:] == both[:-1])
                good.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select([0, 1]).filter(pa.array(good, pa.bool_()))

    return both.select("a", "b", "x", "y").mapInArrow(compare, "a bigint, b bigint")


def jaccard_groups(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The group of each document under links between texts whose sets of
    distinct word shingles are similar: a hundred times their intersection is at
    least ``percent`` times their union.

    Returns the id, ``n_shingles`` and ``component_id``, the smallest id
    reachable over links. Every row gives one row. Texts without words, null
    ones included, have no shingle and link with nothing: their group is their
    own id. Rows without an id get the group of their text, null if no row of the
    group has one. Only id and text are read, so other columns cannot clash.

    Documents with equal sets are one node of the graph, named by the set. No
    link between groups is missed, but not every pair in a group is compared:
    first each set with the least one that has a signature in common with it,
    then, under each signature, only sets of groups still apart, if their
    sketches allow it.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    marks = kept(_marks(docs, words))
    bits = [f"s{i}" for i in range(SKETCH)]
    nodes = kept(marks.where("node IS NOT NULL").groupBy("node", "size", *bits).agg(F.min("doc").alias("doc"), F.min("source").alias("source")))
    bands = Bands(percent, nodes.agg(F.max("size")).first()[0] or 0)
    under = Window.partitionBy("signature").orderBy("node")
    shared = kept(_signatures(docs, words, bands).select("signature", "node", F.first("node").over(under).alias("least"), F.lead("node").over(under).alias("next"))
                  .where("node != least OR next != node").select("signature", "node", "least"))

    x, y = (nodes.select("node", "size", *bits).withColumnsRenamed({c: f"{side}_{c}" for c in ("node", "size", *bits)}) for side in "xy")
    apart = sum((F.bit_count(F.col(f"x_{b}").bitwiseXOR(F.col(f"y_{b}"))) for b in bits), F.lit(0))
    allowed = apart * (100 + percent) <= (F.col("x_size") + F.col("y_size")) * (100 - percent)
    ends = F.col("x_node").alias("a"), F.col("y_node").alias("b")

    first = shared.where("node != least").select(F.col("least").alias("x_node"), F.col("node").alias("y_node")).distinct()
    near = kept(_similar(kept(first.join(x, "x_node").join(y, "y_node").where(allowed).select(*ends)), nodes, docs, words, percent))
    groups = connected(near).withColumnRenamed("node", "member")

    within = Window.partitionBy("signature")
    rest = (shared.join(groups, F.col("node") == F.col("member"), "left").select("signature", "node", F.coalesce("component", "node").alias("group"))
            .withColumn("lowest", F.min("group").over(within)).withColumn("highest", F.max("group").over(within))
            .where("lowest != highest").select("signature", "node", "group"))
    sides = (rest.join(s, F.col("node") == F.col(f"{n}_node")).drop("node").withColumnRenamed("group", f"{n}_group") for n, s in (("x", x), ("y", y)))
    more = next(sides).join(next(sides), "signature").where((F.col("x_group") < F.col("y_group")) & allowed).select(*ends).distinct()
    links = near.union(_similar(kept(more), nodes, docs, words, percent))

    groups = connected(links).withColumnRenamed("node", "member")
    named = nodes.join(groups, F.col("node") == F.col("member"), "left").select("node", "doc", F.coalesce("component", "node").alias("group"))
    least = named.groupBy("group").agg(F.min("doc").alias("component_id"))
    named = named.join(least, "group").select(F.col("node").alias("of"), "component_id")
    return (marks.join(named, F.col("node") == F.col("of"), "left")
            .select(F.col("doc").alias(id_col), F.col("size").alias("n_shingles"),
                    F.when(F.col("node").isNull(), F.col("doc")).otherwise(F.col("component_id")).alias("component_id")))
