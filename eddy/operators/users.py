"""User export, access log and billing jobs."""

from __future__ import annotations

from collections.abc import Callable, Generator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from eddy.functions.text import join_fields, render_record
from eddy.functions.time import tumbling_start
from eddy.operators.extensions import partition_table_function

USER_COLUMNS = ("user_id", "gender", "age", "occupation", "zipcode")
ACCESS_LOG_SCHEMA = StructType([StructField(n, StringType(), True)
                                for n in ("id", "user_id", "user_ip", "log_time", "user_nm")])
INVOICE = ("account STRING, invoice_no BIGINT, first_time TIMESTAMP, last_time TIMESTAMP, n_readings BIGINT, amount BIGINT, "
           "closed BOOLEAN")
# The forms of times in the access log.
EPOCH_FIELD = r"\A[0-9]{13}\z"
DASHED_FIELD = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}|T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z)\z"
SLASHED_FIELD = r"\A([0-9]{2})/([0-9]{2})/([0-9]{4}):([0-9]{2}:[0-9]{2}:[0-9]{2}) \+0000\z"


def occupation_counts(users: DataFrame) -> DataFrame:
    """User records per occupation (repeats count again): occupation, total."""
    return users.groupBy("occupation").agg(F.count("user_id").alias("total"))


def users_of_genders(users: DataFrame, genders: tuple[str, ...] = ("M", "F")) -> DataFrame:
    """Distinct (user_id, gender, age, occupation) of the given genders."""
    return users.where(F.col("gender").isin(*genders)).select("user_id", "gender", "age", "occupation").distinct()


def users_by_age_desc(users: DataFrame, genders: tuple[str, ...] = ("M", "F")) -> DataFrame:
    """``users_of_genders`` by descending age."""
    return users_of_genders(users, genders).orderBy(F.col("age").desc())


def distinct_users(users: DataFrame) -> DataFrame:
    """One row per distinct user record (all five columns)."""
    return users.select(*USER_COLUMNS).distinct()


def two_space_line(df: DataFrame, cols: tuple[str, ...]) -> DataFrame:
    """Add ``line``: the columns joined by two spaces, nulls as 'null'."""
    return df.withColumn("line", join_fields("  ", *cols))


def log_time(c: str) -> Column:
    """The UTC time that an access log field states: ``yyyy-MM-dd HH:mm:ss``,
    ``yyyy-MM-ddTHH:mm:ss.SSSZ``, ``dd/MM/yyyy:HH:mm:ss +0000`` or epoch
    milliseconds in 13 digits. Null for other text and for dates that do not
    exist."""
    text = F.col(c)
    return (F.when(text.rlike(EPOCH_FIELD), F.timestamp_millis(F.when(text.rlike(EPOCH_FIELD), text).cast("bigint")))
            .when(text.rlike(SLASHED_FIELD), F.regexp_replace(text, SLASHED_FIELD, "$3-$2-$1 $4").try_cast("timestamp"))
            .when(text.rlike(DASHED_FIELD), text.try_cast("timestamp")))


def hourly_traffic(log: DataFrame) -> DataFrame:
    """Requests and distinct users per hour; requests without a readable time
    come under a null hour. Copies of a request count once, and ``''`` and
    ``-`` are no users. Summed up by hour and user first, so that neither a
    busy hour nor a busy user is one task's work.
    Columns: hour, n_requests, n_users."""
    requests = log.select("id", "user_id", "log_time").distinct()
    by_user = requests.groupBy(tumbling_start(log_time("log_time"), "1 hour").alias("hour"), "user_id").agg(F.count("*").alias("n"))
    return by_user.groupBy("hour").agg(F.sum("n").alias("n_requests"), F.count_if(~F.col("user_id").isin("", "-")).alias("n_users"))


def access_log_lines(log: DataFrame) -> DataFrame:
    """Render every access log record as ``Users(id,user_id,user_ip,log_time,user_nm)``,
    after conforming it to the five-string schema."""
    typed = log.select(*[F.col(f.name).cast("string").alias(f.name) for f in ACCESS_LOG_SCHEMA.fields])
    return typed.select(render_record("Users", *ACCESS_LOG_SCHEMA.names).alias("line"))


def account_readings(readings: DataFrame) -> DataFrame:
    """Complete billing readings, each once, with their lower-cased account."""
    complete = readings.where(F.col("a").isNotNull() & F.col("b").isNotNull() & F.col("c").isNotNull())
    return complete.select(F.lower("a").alias("account"), "rowtime", "reading_id", "b").distinct()


def invoice_steps(threshold: int) -> Callable[[], Generator]:
    """Collects the readings of one account in order and answers the last reading
    of each invoice with it; the end is answered with what is still unpaid."""
    def steps():
        number, held, answer = 1, [], None
        while (row := (yield answer)) is not None:
            if not held:
                held = [row.account, number, row.rowtime, row.rowtime, 0, 0]
            held[3:] = row.rowtime, held[4] + 1, held[5] + row.b
            answer = None
            if held[5] >= threshold:
                answer, held, number = (*held, True), [], number + 1
        yield (*held, False) if held else None

    return steps


def threshold_invoices(readings: DataFrame, threshold: int = 500) -> DataFrame:
    """An invoice for each account whenever its unpaid amounts add up to the
    threshold; the next one starts again from zero, so an invoice depends on all
    before it and no running total can tell where it ends.
    Columns: account, invoice_no, first_time, last_time, n_readings, amount,
    closed (false for what is unpaid at the end)."""
    invoices = partition_table_function(readings.sparkSession, "threshold_invoices", invoice_steps(threshold), INVOICE)
    return invoices(account_readings(readings).asTable().partitionBy("account").orderBy("rowtime", "reading_id"))


def billing_hourly_avg(readings: DataFrame, size: str = "1 hour") -> DataFrame:
    """Mean amount per lower-cased account and hour, over complete rows,
    labelled with the window end: a, hour, avg_amount."""
    complete = readings.where(F.col("a").isNotNull() & F.col("b").isNotNull() & F.col("c").isNotNull())
    if not readings.isStreaming:
        return (complete.groupBy(F.lower("a").alias("a"), tumbling_start("rowtime", size).alias("start"))
                .agg(F.avg("b").alias("avg_amount"))
                .select("a", (F.col("start") + F.expr(f"INTERVAL {size}")).alias("hour"), "avg_amount"))
    return (complete.groupBy(F.lower("a").alias("a"), F.window("rowtime", size).alias("w"))
            .agg(F.avg("b").alias("avg_amount"))
            .select("a", F.col("w.end").alias("hour"), "avg_amount"))
