"""Small helpers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eddy.session import ensure_checkpoint_dir, setting

#: Spark removes the shuffle files of a query as soon as it has run.
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: White space as the corpus operators see it: the ASCII blanks.
BLANKS = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def fresh_names(df: DataFrame, *names: str) -> list[str]:
    """Column names for intermediate values that no column of ``df`` has."""
    taken = {c.lower() for c in df.columns}
    out = []
    for name in names:
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        out.append(name)
    return out


def with_results(df: DataFrame, results: dict[str, Column]) -> list[Column]:
    """What to select for all columns of ``df`` and the results; a column with
    the name of a result gives way to it."""
    names = {n.lower() for n in results}
    return [df[f"`{c}`"] for c in df.columns if c.lower() not in names] + [v.alias(n) for n, v in results.items()]


def let(value: Column, body) -> Column:
    """``body(value)`` with the value computed once for each row, however often
    the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def kept(df: DataFrame) -> DataFrame:
    """The rows, written once to the shared checkpoint folder, so that neither
    later uses nor lost executors compute them again. The shuffle files that led
    to them are of no more use and removed, so a job of many steps takes the disk
    of one."""
    ensure_checkpoint_dir(df.sparkSession)
    with setting(df.sparkSession, DROP_SHUFFLES, "true"):
        return df.select("*").checkpoint()


def drawn(df: DataFrame, about: int, total: int, id_col: str, text_col: str) -> DataFrame:
    """About ``about`` of the ``total`` rows as (``draw``, ``text``), chosen by
    the hash of id and text. Rows equal in both, or without either, are drawn as
    one. Callers take the first ``about`` by ``draw``."""
    rows = df.select(F.xxhash64(id_col, text_col).alias("draw"), F.col(text_col).alias("text"))
    return rows.where(F.pmod("draw", F.lit(max(total, 1))) < about).groupBy("draw").agg(F.any_value("text").alias("text"))


def ranked(df: DataFrame, group: str, order: list[str], name: str = "rank") -> DataFrame:
    """Number the rows of each group from 0 in the given order.

    The rows are range-partitioned on group and order, so a group that holds
    much of the table is spread over many tasks. The position of a row is its
    place in its partition plus the rows its group has in earlier partitions;
    only those counts, at most one row for each group and partition, are
    broadcast. Ties are numbered in any order; null is a group as well.
    """
    at, part, first, before = fresh_names(df, "row_at", "part", "first_at", "rows_before")
    keys = [F.col(c).asc_nulls_first() for c in [group, *order]]
    rows = kept(df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn(at, F.monotonically_increasing_id()))
    rows = rows.withColumn(part, F.shiftright(at, 33))
    earlier = Window.partitionBy(group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    counts = (rows.groupBy(group, part).agg(F.min(at).alias(first), F.count("*").alias("n"))
              .withColumn(before, F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
              .withColumnsRenamed({group: f"{group}__", part: f"{part}__"}))
    joined = rows.join(F.broadcast(counts), rows[group].eqNullSafe(counts[f"{group}__"]) & (rows[part] == counts[f"{part}__"]))
    return joined.select(*df.columns, (F.col(at) - F.col(first) + F.col(before)).alias(name))
