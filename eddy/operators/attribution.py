"""Which earlier event led to a later one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eddy.functions.time import duration_us
from eddy.operators.users import log_time


def order_requests(orders: DataFrame, log: DataFrame, stretch: str = "1 hour") -> DataFrame:
    """The buyer's last web request before each order, and how long they took.

    Of several requests at one time the greatest id counts; copies of a request
    and requests without a readable time change nothing.
    Columns: kafka_partition, kafka_offset, user_id, event_time, request_id,
    wait_ms; the last two are null without an earlier request.

    Orders and requests of a user are put in order within stretches of time, so
    a busy user is spread over many tasks; only the last request of each stretch
    is carried on to later ones."""
    # Orders without a user come under '', which no request does. The key is then never
    # null, so the join below adds no filter on it and both uses of the rows share the
    # shuffles of orders and requests.
    user = F.coalesce(F.col("user_id").cast("string"), F.lit(""))
    request = F.struct(F.unix_micros("made").alias("at"), F.col("id"))
    made = (log.select("id", "user_id", log_time("log_time").alias("made")).distinct().where("made IS NOT NULL AND user_id != ''")
            .select(F.col("user_id").alias("user"), F.col("made").alias("event_time"), request.alias("request")))
    bought = orders.select("kafka_partition", "kafka_offset", "user_id", "event_time", user.alias("user"))
    rows = bought.unionByName(made, allowMissingColumns=True).withColumn("stretch", F.floor(F.unix_micros("event_time") / duration_us(stretch)))
    last = rows.groupBy("user", "stretch").agg(F.max("request").alias("last"))
    earlier = Window.partitionBy("user").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select("user", "stretch", F.max("last").over(earlier).alias("carried")).where("carried IS NOT NULL")
    # Requests at the time of the order are within the default range of the window.
    found = rows.withColumn("found", F.max("request").over(Window.partitionBy("user", "stretch").orderBy("event_time"))).where("request IS NULL")
    found = found.join(carried, ["user", "stretch"], "left").withColumn("found", F.coalesce("found", "carried"))
    return found.select("kafka_partition", "kafka_offset", "user_id", "event_time", F.col("found.id").alias("request_id"),
                        F.expr("(unix_micros(event_time) - found.at) div 1000").alias("wait_ms"))
