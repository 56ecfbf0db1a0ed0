"""Batch jobs over ``user_profiles``, ``access_log``, ``billing_readings`` and
``word_changes``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.operators import changelog, users
from eddy.operators.students import count_line
from eddy.session import ensure_checkpoint_dir, read_table, use_utc, work_dir
from eddy.sinks.text import read_lines, write_lines

OCCUPATION_USER_COUNT_SQL = """
SELECT occupation, count(user_id)::BIGINT AS total FROM user_profiles GROUP BY occupation
"""

USERS_BY_AGE_DESC_SQL = """
SELECT DISTINCT user_id, gender, age, occupation FROM user_profiles WHERE gender IN ('M', 'F')
"""

USER_PROFILES_DISTINCT_SQL = """
SELECT DISTINCT user_id, gender, age, occupation, zipcode FROM user_profiles
"""

ACCESS_LOG_TEXT_COPY_SQL = """
SELECT 'Users(' || coalesce(id, 'null') || ',' || coalesce(user_id, 'null') || ','
       || coalesce(user_ip, 'null') || ',' || coalesce(log_time, 'null') || ','
       || coalesce(user_nm, 'null') || ')' AS line
FROM access_log
"""

REQUEST_TIMES_SQL = r"""
SELECT id, user_id, CASE
    WHEN regexp_full_match(t, '[0-9]{13}') THEN epoch_ms(TRY_CAST(t AS BIGINT))
    WHEN regexp_full_match(t, '[0-9]{4}(-[0-9]{2}){2} [0-9]{2}(:[0-9]{2}){2}') THEN try_strptime(t, '%Y-%m-%d %H:%M:%S')
    WHEN regexp_full_match(t, '[0-9]{4}(-[0-9]{2}){2}T[0-9]{2}(:[0-9]{2}){2}[.][0-9]{3}Z') THEN try_strptime(t, '%Y-%m-%dT%H:%M:%S.%gZ')
    WHEN regexp_full_match(t, '([0-9]{2}/){2}[0-9]{4}(:[0-9]{2}){3} [+]0000') THEN try_strptime(t, '%d/%m/%Y:%H:%M:%S +0000')
  END AS made
FROM (SELECT DISTINCT ON (id) id, user_id, log_time AS t FROM access_log)
"""

ACCESS_LOG_HOURLY_TRAFFIC_SQL = f"""
SELECT date_trunc('hour', made) AS hour, count(*)::BIGINT AS n_requests,
       (count(DISTINCT user_id) FILTER (user_id NOT IN ('', '-')))::BIGINT AS n_users
FROM ({REQUEST_TIMES_SQL}) GROUP BY ALL
"""

BILLING_HOURLY_AVG_SQL = """
SELECT lower(a) AS a, time_bucket(INTERVAL 1 HOUR, rowtime::TIMESTAMP) + INTERVAL 1 HOUR AS hour,
       avg(b)::DOUBLE AS avg_amount
FROM billing_readings WHERE a IS NOT NULL AND b IS NOT NULL AND c IS NOT NULL
GROUP BY ALL
"""

RETRACT_SET_APPLY_SQL = """
SELECT word, cnt FROM word_changes GROUP BY word, cnt HAVING arg_max(is_add, seq)
"""

OCCUPATION_FILES = 2
USER_EXPORT_FILES = 3
ACCESS_LOG_FILES = 2


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, name)


def occupation_user_count(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """User records per occupation, exported as ``occupation--total`` lines
    in at most two files under an output folder of its own."""
    ensure_checkpoint_dir(spark)
    counts = users.occupation_counts(_table(spark, root, "user_profiles")).checkpoint()
    out = out or os.path.join(work_dir(spark, "occupation_user_count"), "out")
    write_lines(counts.select(count_line("occupation", "total").alias("line")), out,
                max_files=OCCUPATION_FILES)
    return counts


def users_by_age_desc(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Distinct male and female users by descending age, exported as
    two-space separated lines in the same order (at most three files)."""
    ensure_checkpoint_dir(spark)
    rows = users.users_of_genders(_table(spark, root, "user_profiles")).checkpoint()
    out = out or os.path.join(work_dir(spark, "users_by_age_desc"), "out")
    cols = ("user_id", "gender", "age", "occupation")
    write_lines(users.two_space_line(rows, cols), out, max_files=USER_EXPORT_FILES,
                order_by=[F.col("age").desc()])
    return rows.orderBy(F.col("age").desc())


def user_profiles_distinct(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct user record."""
    return users.distinct_users(_table(spark, root, "user_profiles"))


def access_log_text_copy(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Copy the access log to ``Users(...)`` text lines (at most two files) and
    return the lines as read back from the copy."""
    out = out or os.path.join(work_dir(spark, "access_log_text_copy"), "out")
    write_lines(users.access_log_lines(_table(spark, root, "access_log")), out,
                max_files=ACCESS_LOG_FILES)
    return read_lines(spark, out).select(F.col("value").alias("line"))


def access_log_hourly_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Requests and distinct users per hour."""
    return users.hourly_traffic(_table(spark, root, "access_log"))


def billing_hourly_avg(spark: SparkSession, root: str) -> DataFrame:
    """Hourly mean billing amount per lower-cased account."""
    return users.billing_hourly_avg(_table(spark, root, "billing_readings"))


def billing_threshold_invoices(spark: SparkSession, root: str) -> DataFrame:
    """An invoice for each account whenever 500 are unpaid."""
    return users.threshold_invoices(_table(spark, root, "billing_readings"))


def retract_set_apply(spark: SparkSession, root: str) -> DataFrame:
    """The (word, cnt) set left after applying the stored changelog."""
    return changelog.apply_retractions(_table(spark, root, "word_changes"))
