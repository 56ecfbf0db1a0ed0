"""Streaming vehicle windows with allowed lateness.

Two forms of the 3-second vehicle window job:

- ``final_windows_stream``: each window once, when the watermark (greatest
  event time minus delay plus lateness, 8.5 s) passes its end. Built-in
  aggregation in append mode; cheapest, but a window is only reported after
  its lateness has run out.
- ``lateness_stream``: a window fires as soon as the watermark (greatest
  event time minus 3.5 s) passes its end, fires again with full totals for
  every later micro-batch that brings late rows, and is dropped, with any
  later rows, once the watermark is 5 s past its end. Spark has one watermark
  per stream, so this keeps per-window state with ``applyInPandasWithState``:

  * Spark's own watermark delay is set to delay + lateness + window size, so
    Spark never discards a row whose window may still be revised.
  * The function shifts Spark's watermark back by lateness + window size to
    get the job's watermark, and schedules event-time timeouts for the firing
    and the clean-up thresholds.

State is kept per (kind, group of 2,400 consecutive windows): an array of the
group's open windows, each a fixed-size record, so it stays bounded by the windows
within their lateness period whatever the rate of rows, and one function call
serves all windows of the group. Before the shuffle every task adds up its rows
by window, chunk by chunk, so a kind with most of the traffic sends one record
per window and chunk to its state, not its rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from eddy.operators import vehicles
from eddy.operators.extensions import stream_window_apply
from eddy.operators.topics import RECORD_KEY
from eddy.session import ship_package
from eddy.sources.topic import VEHICLE_TOPIC_SCHEMA, read_topic_replay
from eddy.streaming.runner import (
    EndOfInput,
    run_recorded,
    watermark_delay,
    watermarked,
)

DELAY_MS = 3500
LATENESS_MS = 5000
WINDOW_MS = 3000
# Windows are kept in state groups of one kind and this many consecutive
# windows (two hours for 3 s windows): one state call serves all of them. A call
# has a fixed cost, however few windows it serves, so groups must not be small.
GROUP_WINDOWS = 2400

OUTPUT_SCHEMA = ("car_kind STRING, window_start TIMESTAMP, window_end TIMESTAMP, n_rows BIGINT, "
                 "first_time TIMESTAMP, last_time TIMESTAMP, car_sum BIGINT, revision INT")
STATE_SCHEMA = "windows BINARY"
PARTIAL_SCHEMA = "car_kind STRING, group_ms BIGINT, event_time TIMESTAMP, partial BINARY"
HEADWAY_SCHEMA = "car_kind STRING, window_start TIMESTAMP, n_times BIGINT, shortest_ms BIGINT, longest_ms BIGINT"
# One record per open window of a state group.
WINDOW_DTYPE = np.dtype([("end", "i8"), ("n", "i8"), ("total", "i8"),
                         ("f_ts", "i8"), ("f_part", "i4"), ("f_off", "i8"), ("f_time", "i8"),
                         ("l_ts", "i8"), ("l_part", "i4"), ("l_off", "i8"), ("l_time", "i8"),
                         ("fired", "?"), ("rev", "i4")])


def _us(s: pd.Series) -> np.ndarray:
    """Timestamps to epoch microseconds, whatever unit pandas keeps them in."""
    return pd.to_datetime(s, utc=True).dt.as_unit("us").astype("int64").to_numpy(dtype="int64")


def vehicle_stream(records: DataFrame, end: EndOfInput | None, delay_ms: int) -> DataFrame:
    """Valid vehicle rows of a topic stream with a watermark, each record once."""
    parsed = vehicles.vehicles_of(records, dedupe=False)
    return (watermarked(parsed, end, "event_time", watermark_delay(delay_ms))
            .dropDuplicatesWithinWatermark(list(RECORD_KEY)))


def final_windows_stream(records: DataFrame, end: EndOfInput | None = None,
                         delay_ms: int = DELAY_MS + LATENESS_MS) -> DataFrame:
    """Each window once, after its lateness period (built-in aggregation)."""
    return vehicles.window_summary(vehicle_stream(records, end, delay_ms))


def headways(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """The gaps between passing vehicles of one kind and window, in milliseconds."""
    times = np.unique(_us(rows["event_time"]) // 1000)
    gaps = np.diff(times)
    least, greatest = (int(gaps.min()), int(gaps.max())) if len(gaps) else (None, None)
    return pd.DataFrame({"car_kind": [key[0]], "window_start": [key[1]], "n_times": [len(times)],
                         "shortest_ms": pd.array([least], "Int64"), "longest_ms": pd.array([greatest], "Int64")})


def window_function_stream(records: DataFrame, end: EndOfInput | None = None, fn: Callable[[tuple, pd.DataFrame], pd.DataFrame] = headways,
                           schema: str = HEADWAY_SCHEMA, delay_ms: int = DELAY_MS + LATENESS_MS) -> DataFrame:
    """What ``fn`` makes of the rows of each kind and window, once it has closed."""
    rows = vehicle_stream(records, end, delay_ms).select("car_kind", "event_time", "car_sum")
    return stream_window_apply(rows, ["car_kind"], "event_time", vehicles.WINDOW, fn, schema)


def _rows_as_windows(pdf: pd.DataFrame, window_ms: int) -> np.ndarray:
    """Each row as a one-row window record (count 1, its car sum, and itself
    as first and last arrival)."""
    t = _us(pdf["event_time"]) // 1000
    ts = _us(pdf["kafka_ts"])
    part = pdf["kafka_partition"].to_numpy(dtype="int32")
    off = pdf["kafka_offset"].to_numpy(dtype="int64")
    rec = np.zeros(len(pdf), dtype=WINDOW_DTYPE)
    rec["end"] = t - np.mod(t, window_ms) + window_ms
    rec["n"] = 1
    rec["total"] = pdf["car_sum"].fillna(0).to_numpy(dtype="int64")
    rec["f_ts"], rec["f_part"], rec["f_off"], rec["f_time"] = ts, part, off, t
    rec["l_ts"], rec["l_part"], rec["l_off"], rec["l_time"] = ts, part, off, t
    return rec


def _fold(win: np.ndarray, touched: np.ndarray, new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge window records with the same end: counts and sums add up, the
    earliest first arrival and the latest last arrival win. Returns the merged
    records (sorted by end) and which of them received ``new`` records."""
    allw = np.concatenate([win, new])
    is_new = np.concatenate([touched, np.ones(len(new), dtype=bool)])
    by_first = np.lexsort((allw["f_off"], allw["f_part"], allw["f_ts"], allw["end"]))
    ends = allw["end"][by_first]
    starts = np.flatnonzero(np.r_[True, ends[1:] != ends[:-1]])
    by_last = np.lexsort((allw["l_off"], allw["l_part"], allw["l_ts"], allw["end"]))
    ends_l = allw["end"][by_last]
    lasts = by_last[np.flatnonzero(np.r_[ends_l[1:] != ends_l[:-1], True])]
    firsts = by_first[starts]
    out = np.zeros(len(starts), dtype=WINDOW_DTYPE)
    out["end"] = ends[starts]
    out["n"] = np.add.reduceat(allw["n"][by_first], starts)
    out["total"] = np.add.reduceat(allw["total"][by_first], starts)
    for f in ("f_ts", "f_part", "f_off", "f_time"):
        out[f] = allw[f][firsts]
    for f in ("l_ts", "l_part", "l_off", "l_time"):
        out[f] = allw[f][lasts]
    out["fired"] = np.logical_or.reduceat(allw["fired"][by_first], starts)
    out["rev"] = np.maximum.reduceat(allw["rev"][by_first], starts)
    return out, np.logical_or.reduceat(is_new[by_first], starts)


def partial_windows(batches: Iterator[pd.DataFrame], window_ms: int, group_ms: int) -> Iterator[pd.DataFrame]:
    """Each batch of rows added up by kind and window: the window record as
    bytes, and the latest event time in it."""
    for pdf in batches:
        out = []
        for kind, rows in pdf.groupby("car_kind", dropna=False, sort=False):
            windows, _ = _fold(np.zeros(0, dtype=WINDOW_DTYPE), np.zeros(0, dtype=bool), _rows_as_windows(rows, window_ms))
            latest = pd.Series(_us(rows["event_time"]) // 1000)
            latest = latest.groupby(latest // window_ms).max()  # in the order of the windows
            start = windows["end"] - window_ms
            out.append(pd.DataFrame({"car_kind": None if pd.isna(kind) else kind, "group_ms": start - np.mod(start, group_ms),
                                     "event_time": pd.to_datetime(latest.to_numpy(), unit="ms"),
                                     "partial": [w.tobytes() for w in windows]}))
        if out:
            yield pd.concat(out)


def make_lateness_function(delay_ms: int = DELAY_MS, lateness_ms: int = LATENESS_MS,
                           window_ms: int = WINDOW_MS):
    """The state function for ``lateness_stream``: one call per (kind,
    window group) with new rows or a due timeout."""
    offset = lateness_ms + window_ms

    def fn(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        spark_wm = state.getCurrentWatermarkMs() or 0
        # Spark starts at 0 before any watermark exists; its delay carries one
        # extra millisecond (see ``watermark_delay``).
        w = spark_wm + offset + 1 if spark_wm > 0 else None
        win = (np.frombuffer(state.get[0], dtype=WINDOW_DTYPE).copy() if state.exists
               else np.zeros(0, dtype=WINDOW_DTYPE))
        touched = np.zeros(len(win), dtype=bool)
        if not state.hasTimedOut:
            # Fold every chunk of partial windows in as it comes, so memory is
            # bounded by the group's windows.
            for pdf in pdfs:
                if not len(pdf):
                    continue
                rec = np.frombuffer(b"".join(pdf["partial"]), dtype=WINDOW_DTYPE)
                if w is not None:
                    # Windows past their lateness take no more rows.
                    rec = rec[~(w > rec["end"] - 1 + lateness_ms)]
                if len(rec):
                    win, touched = _fold(win, touched, rec)
        if w is not None and len(win):
            due = (w >= win["end"] - 1) & (touched | ~win["fired"])
            if due.any():
                win["rev"][due] += 1
                win["fired"][due] = True
                e = win[due]
                yield pd.DataFrame({
                    "car_kind": [key[0]] * len(e),
                    "window_start": pd.to_datetime(e["end"] - window_ms, unit="ms"),
                    "window_end": pd.to_datetime(e["end"], unit="ms"),
                    "n_rows": e["n"], "first_time": pd.to_datetime(e["f_time"], unit="ms"),
                    "last_time": pd.to_datetime(e["l_time"], unit="ms"), "car_sum": e["total"],
                    "revision": e["rev"].astype("int32"),
                })
            win = win[~(w > win["end"] - 1 + lateness_ms)]
        if len(win) == 0:
            if state.exists:
                state.remove()
            return
        state.update((win.tobytes(),))
        # Next due time in Spark's watermark: firing (job watermark reaches
        # end - 1) for open windows, clean-up (passes end - 1 + lateness) for
        # fired ones; a timeout fires once Spark's watermark exceeds it.
        last = win["end"] - 1
        due_at = np.where(win["fired"], last + lateness_ms - offset - 1, last - offset - 2)
        state.setTimeoutTimestamp(int(max(due_at.min(), spark_wm)))

    return fn


def lateness_stream(records: DataFrame, end: EndOfInput | None = None, delay_ms: int = DELAY_MS,
                    lateness_ms: int = LATENESS_MS, window_ms: int = WINDOW_MS) -> DataFrame:
    """Window revisions: one row per firing, numbered by ``revision``."""
    ship_package(records.sparkSession)
    spark_delay = delay_ms + lateness_ms + window_ms
    group = window_ms * GROUP_WINDOWS
    rows = vehicle_stream(records, end, spark_delay).select("car_kind", "event_time", "car_sum", "kafka_ts", "kafka_partition", "kafka_offset")
    # Python output loses the mark of the event-time column, which state timeouts need.
    mark = rows.schema["event_time"].metadata
    rows = (rows.mapInPandas(lambda batches: partial_windows(batches, window_ms, group), PARTIAL_SCHEMA)
            .withColumn("event_time", F.col("event_time").alias("event_time", metadata=mark)))
    return rows.groupBy("car_kind", "group_ms").applyInPandasWithState(
        make_lateness_function(delay_ms, lateness_ms, window_ms),
        OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout)


def latest_revisions(revisions: DataFrame) -> DataFrame:
    """The latest revision of every window."""
    cols = [c for c in revisions.columns if c not in ("car_kind", "window_start")]
    latest = revisions.groupBy("car_kind", "window_start").agg(
        F.max_by(F.struct(*cols), "revision").alias("r"))
    return latest.select("car_kind", "window_start", "r.*")


def _run(spark: SparkSession, build, source: str, work: str, name: str, end_input: bool, files_per_batch: int | None) -> DataFrame:
    return run_recorded(spark, lambda end: build(read_topic_replay(spark, source, VEHICLE_TOPIC_SCHEMA, files_per_batch), end), work, name, end_input)


def vehicle_lateness_job(spark: SparkSession, source: str, work: str, end_input: bool = False,
                         files_per_batch: int | None = None) -> DataFrame:
    """Run the lateness job over a recorded vehicle topic; latest revisions."""
    return latest_revisions(_run(spark, lateness_stream, source, work, "vehicle_lateness_stream", end_input, files_per_batch))


def vehicle_revisions_job(spark: SparkSession, source: str, work: str, end_input: bool = False,
                          files_per_batch: int | None = None) -> DataFrame:
    """Run the lateness job and return every emission, first firings and
    revisions alike, with the number of its micro-batch as ``batch_id``."""
    return run_recorded(spark, lambda end: lateness_stream(read_topic_replay(spark, source, VEHICLE_TOPIC_SCHEMA, files_per_batch), end),
                        work, "vehicle_window_revisions", end_input, keep_batch=True)


def vehicle_final_job(spark: SparkSession, source: str, work: str, end_input: bool = False,
                         files_per_batch: int | None = None) -> DataFrame:
    """Run the final-only window job over a recorded vehicle topic."""
    return _run(spark, final_windows_stream, source, work, "vehicle_window_final_stream", end_input, files_per_batch)


def vehicle_headway_job(spark: SparkSession, source: str, work: str, end_input: bool = False, files_per_batch: int | None = None,
                        fn: Callable[[tuple, pd.DataFrame], pd.DataFrame] = headways, schema: str = HEADWAY_SCHEMA) -> DataFrame:
    """Run a function over the rows of each closed window of a recorded vehicle topic."""
    return _run(spark, lambda records, end: window_function_stream(records, end, fn, schema), source, work, "vehicle_headway_stream", end_input,
                files_per_batch)
