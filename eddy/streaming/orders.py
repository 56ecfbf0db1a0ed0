"""Streaming order totals: the topic job.

Order records are parsed on arrival, stamped with their event time, held back
by a 3.5 s watermark, de-duplicated by record identity within the watermark
(a replayed copy shares its original's event time), and summed per user,
product and window. Append mode emits each window once, when the watermark
passes its end; state for the window is then dropped, so state stays bounded
by the open windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.operators import orders
from eddy.operators.topics import RECORD_KEY
from eddy.session import setting
from eddy.sources.topic import read_topic_replay
from eddy.streaming.runner import (
    EndOfInput,
    run_recorded,
    watermark_delay,
    watermarked,
)

# Event times may trail the greatest one seen by up to 3.5 s.
WATERMARK_DELAY_MS = 3500

MERGE_BEFORE_SHUFFLE = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"

WINDOW_JOBS = {
    "tumble": orders.tumble_totals,
    "hop": orders.hop_totals,
    "session": orders.session_totals,
}


def order_stream(records: DataFrame, end: EndOfInput | None = None,
                 delay_ms: int = WATERMARK_DELAY_MS) -> DataFrame:
    """Valid orders of a topic stream with an event-time watermark, each
    record once."""
    parsed = orders.orders_of(records, dedupe=False).select(
        *RECORD_KEY, "user_id", "product", "amount", "event_time")
    return (watermarked(parsed, end, "event_time", watermark_delay(delay_ms))
            .dropDuplicatesWithinWatermark(list(RECORD_KEY)))


def window_totals_stream(records: DataFrame, kind: str, end: EndOfInput | None = None) -> DataFrame:
    """Streaming ``tumble``, ``hop`` or ``session`` totals per user and product."""
    return WINDOW_JOBS[kind](order_stream(records, end))


def report_stream(records: DataFrame, end: EndOfInput | None = None) -> DataFrame:
    """Tumbling totals as change messages with report lines. A window is
    emitted once, after it closed, so every message is an addition."""
    totals = window_totals_stream(records, "tumble", end)
    return orders.tumble_report(totals).select(
        F.lit(True).alias("is_add"), "user_id", "product", "w_start", "sum_amount", "line")


def order_window_job(spark: SparkSession, source: str, work: str, kind: str, end_input: bool = False,
                     files_per_batch: int | None = None) -> DataFrame:
    """Window totals of a recorded order topic (``kind``: tumble, hop, session);
    see ``run_recorded`` for resuming and ending the input.

    Orders of one session are merged in each input partition before the shuffle,
    so a (user, product) pair with most of the orders is no task's own work."""
    with setting(spark, MERGE_BEFORE_SHUFFLE, "true"):
        return run_recorded(spark, lambda end: window_totals_stream(read_topic_replay(spark, source, files_per_batch=files_per_batch), kind, end),
                            work, f"order_{kind}_stream", end_input)


def order_report_job(spark: SparkSession, source: str, work: str, end_input: bool = False,
                     files_per_batch: int | None = None) -> DataFrame:
    """Report-line change messages of a recorded order topic."""
    return run_recorded(spark, lambda end: report_stream(read_topic_replay(spark, source, files_per_batch=files_per_batch), end), work,
                        "order_window_stream_report", end_input)
