"""Exact duplicates by sorting the corpus on its content."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eddy.llm.frames import BLANKS, fresh_names, with_results


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Mark the documents whose text equals that of another one.

    Texts are equal when they are identical after replacing each run of ASCII
    white space by one space; a null text counts as empty. Returns all rows and
    columns of ``docs`` with

    - ``keep_id``: the smallest id among the equal texts,
    - ``group_size``: how many rows have this text,
    - ``kept``: true for exactly one row of each group, one with ``keep_id``,
    - ``text_sha256``: the digest of the normalised text, in lower-case hex.

    Null ids come after all others; columns of ``docs`` with these names are
    replaced; an empty table gives an empty result.

    The rows are range-partitioned on the start and digest of the normalised
    text with splitters that Spark samples, and sorted on the whole text, which
    puts equal texts next to each other; Spark's window operator then compares
    each text with its neighbour in full. Copies of one text that would fill
    more than a quarter of a partition are sorted in several buckets, by the hash
    of their ids. What the buckets found is then put together, one row for each
    text and bucket, whose texts are compared in full as well. At most four
    texts for each partition are spread like this.
    """
    norm, sha, hot, head, bucket, number, first_id, many = fresh_names(
        docs, "norm", "sha", "hot", "head", "bucket", "number", "first_id", "many")
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = (docs.withColumn(norm, F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), BLANKS, " "))
            .withColumn(sha, F.sha2(F.col(norm), 256)))
    limit = docs.count() / (4 * partitions)
    often = rows.groupBy(sha).agg(F.count("*").alias(hot)).where(F.col(hot) > F.lit(max(limit, 1)))
    rows = (rows.join(F.broadcast(often), sha, "left")
            .withColumn(head, F.left(F.col(norm), F.lit(24)))
            .withColumn(bucket, F.when(F.col(hot).isNotNull(), F.pmod(F.xxhash64(id_col), F.lit(partitions))).otherwise(-1))
            .repartitionByRange(partitions, head, sha, bucket))
    equal = Window.partitionBy(head, sha, bucket, norm)
    first = equal.orderBy(F.col(id_col).asc_nulls_last())
    rows = (rows.withColumn(number, F.row_number().over(first)).withColumn(first_id, F.first(id_col).over(first))
            .withColumn(many, F.count("*").over(equal)))
    same = Window.partitionBy("of", "text")
    found = (rows.where((F.col(bucket) >= 0) & (F.col(number) == 1))
             .select(F.col(sha).alias("of"), F.col(norm).alias("text"), F.col(bucket).alias("part"), F.col(first_id).alias("own"), F.col(many).alias("n"))
             .select("of", "part", "own", F.min("own").over(same).alias("least"), F.sum("n").over(same).alias("total")))
    rows = rows.join(F.broadcast(found), (F.col(sha) == F.col("of")) & (F.col(bucket) == F.col("part")) & F.col(first_id).eqNullSafe(F.col("own")), "left")
    keep = F.when(F.col("of").isNull(), F.col(first_id)).otherwise(F.col("least"))
    return rows.select(*with_results(docs, {
        "keep_id": keep,
        "group_size": F.coalesce("total", many),
        "kept": (F.col(number) == 1) & F.col(first_id).eqNullSafe(keep),
        "text_sha256": F.col(sha),
    }))


def without_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each distinct text, see ``exact_duplicates``; the columns are
    those of ``docs``."""
    kept, = fresh_names(docs, "kept_row")
    marked = exact_duplicates(docs.withColumn(kept, F.lit(True)), id_col, text_col)
    return marked.where("kept").select(*docs.columns)
