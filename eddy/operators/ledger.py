"""A stored table of order totals per product and hour that loads are added to."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.functions.time import tumbling_start
from eddy.session import ensure_checkpoint_dir
from eddy.streaming.runner import read_stored

ENTRIES = "product STRING, loads ARRAY<STRUCT<load: TIMESTAMP, n_orders: BIGINT, total_amount: BIGINT>>, hour TIMESTAMP"


def apply_load(orders: DataFrame, path: str, load: dt.datetime) -> None:
    """Add the orders of one load to the table at ``path``.

    Only the hours that the orders fall in are read and written again, each as a
    partition of its own. A row keeps what each load brought to it, so a load
    that is repeated, or was cut off, replaces its own share."""
    spark = orders.sparkSession
    ensure_checkpoint_dir(spark)
    share = F.struct(F.lit(load).cast("timestamp").alias("load"), F.count("*").alias("n_orders"), F.sum("amount").cast("bigint").alias("total_amount"))
    new = orders.groupBy("product", tumbling_start("event_time", "1 hour").alias("hour")).agg(F.array(share).alias("loads")).checkpoint()
    hours = [r.hour for r in new.select("hour").distinct().collect()]
    stored = read_stored(spark, path, ENTRIES).where(F.col("hour").isin(hours))
    kept = stored.withColumn("loads", F.filter("loads", lambda entry: entry["load"] != F.lit(load).cast("timestamp")))
    merged = kept.unionByName(new).groupBy("product", "hour").agg(F.flatten(F.collect_list("loads")).alias("loads")).where("size(loads) > 0")
    # Written before the partitions it was read from are replaced.
    (merged.checkpoint().write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("hour").parquet(path))


def hourly_totals(spark: SparkSession, path: str) -> DataFrame:
    """The stored totals: product, hour, n_orders, total_amount, n_loads and
    last_load, the latest load that brought an order."""
    total = lambda field: F.aggregate(f"loads.{field}", F.lit(0).cast("bigint"), lambda a, b: a + b)
    return read_stored(spark, path, ENTRIES).select("product", "hour", total("n_orders").alias("n_orders"), total("total_amount").alias("total_amount"),
                                                    F.size("loads").cast("bigint").alias("n_loads"), F.array_max("loads.load").alias("last_load"))
