"""Pack tokenized documents into sequences of fixed length."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eddy.llm.frames import kept, ranked
from eddy.llm.patterns import fill_patterns
from eddy.llm.tokens import transducer
from eddy.session import setting, ship_package

#: Rows that Spark hands to a Python worker at once. Texts are long, and both sides hold them.
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"

PIECE = "doc bigint, start bigint, length int, ids_crc32 bigint, doc_tokens bigint"


def pieces(docs: DataFrame, tokenizer: str, room: int, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """The tokens of each document, ended by ``end_id``, cut into pieces: as
    many whole sequences as they fill, half a sequence if that much is left,
    and the rest. Without pieces between a half and a whole sequence, nearly
    every sequence can be filled up. A piece carries the CRC-32 of its ids as
    little-endian 32-bit numbers; the ids are not kept."""
    ship_package(docs.sparkSession)

    def cut(batches):
        machine = transducer(tokenizer)
        for batch in batches:
            out = []
            for doc, ids in zip(batch.column(0).to_pylist(), machine.encode(batch.column(1).to_pylist())):
                data = memoryview(np.append(ids, end_id).astype("<u4").tobytes())
                size = len(data) // 4
                cuts = [*range(0, size, room), size]
                if room // 2 < size - cuts[-2] < room:
                    cuts.insert(-1, cuts[-2] + room // 2)
                out += [(doc, at, to - at, zlib.crc32(data[4 * at:4 * to]), size) for at, to in zip(cuts, cuts[1:])]
            columns = zip(*out) if out else [[]] * 5
            types = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["doc", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select(F.col(id_col).cast("bigint"), F.col(text_col)).mapInArrow(cut, PIECE)


def packed(docs: DataFrame, tokenizer: str, room: int = 1024, end_id: int = 0, grain: int = 4, tolerance: float = 0.0005,
           rounds: int = 3000, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Where each piece of each document goes.

    Returns one row for each piece: the document's id, ``start`` (tokens of
    the document before it), ``length``, ``ids_crc32``, ``doc_tokens``,
    ``sequence_id`` and ``offset`` in that sequence. A null text is empty and
    gives one piece, the end token alone. Repeated rows are packed one by one.
    Only id and text are read, so other columns cannot clash. ``room`` must be
    a multiple of ``grain``, the unit in which lengths are planned.

    Only the histogram of lengths in units goes to the driver, at most
    ``room / grain`` numbers. ``fill_patterns`` turns it into fillings; each
    place of a filling takes as many pieces of one length as the filling is
    used. The pieces of each length are ranked by document, and their ranks look
    up the place. The table of places is bounded by the sequence length, so it
    is broadcast.
    """
    spark = docs.sparkSession
    cut = pieces(docs, tokenizer, room, end_id, id_col, text_col).withColumn("units", F.ceil(F.col("length") / grain).cast("int"))
    with setting(spark, BATCH_ROWS, "1000"):
        cut = kept(cut)
    ranks = ranked(cut, "units", ["doc", "start"], "place")
    histogram = dict(ranks.groupBy("units").count().collect())
    units = np.array(sorted(histogram), np.int64)
    counts = np.array([histogram[int(u)] for u in units], np.int64)
    used, places, sequence = dict.fromkeys(histogram, 0), [], 0
    for items, times in fill_patterns(units, counts, room // grain, tolerance, rounds) if histogram else []:
        for slot, size in enumerate(sorted(units[items].tolist(), reverse=True)):
            places.append((size, used[size], used[size] + times, sequence, slot))
            used[size] += times
        sequence += times
    table = F.broadcast(spark.createDataFrame(places, "size int, first bigint, past bigint, sequence bigint, slot int"))
    before = Window.partitionBy("sequence_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    return (ranks.join(table, (F.col("units") == F.col("size")) & (F.col("place") >= F.col("first")) & (F.col("place") < F.col("past")))
            .withColumn("sequence_id", F.col("sequence") + F.col("place") - F.col("first"))
            .select(F.col("doc").alias(id_col), "start", F.col("length").cast("bigint").alias("length"), "ids_crc32", "doc_tokens",
                    "sequence_id", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset")))
