"""Helpers that write small recorded streams for the streaming tests: one
Parquet file per micro-batch, picked up in file order."""

from __future__ import annotations

import datetime as dt
import json
import os

import pandas as pd

BASE = dt.datetime(2024, 1, 1)


def at(ms: int) -> dt.datetime:
    return BASE + dt.timedelta(milliseconds=ms)


def epoch_ms(ms: int) -> int:
    return int((at(ms) - dt.datetime(1970, 1, 1)).total_seconds() * 1000)


def write_batch(folder: str, index: int, rows: list[dict], columns: list[str]) -> None:
    """Write one micro-batch file with a modification time after the others."""
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, f"batch-{index:05d}.parquet")
    pdf = pd.DataFrame(rows, columns=columns)
    for c in pdf.columns:
        if c in ("kafka_partition", "line_no"):
            pdf[c] = pdf[c].astype("int32")
        if c in ("msg_key", "value", "path", "topic"):
            pdf[c] = pdf[c].astype("string")
        if c in ("kafka_ts", "arrival"):
            pdf[c] = pd.to_datetime(pdf[c]).dt.tz_localize("UTC").astype("datetime64[us, UTC]")
    pdf.to_parquet(path, index=False)
    t = 1_700_000_000 + index
    os.utime(path, (t, t))


TOPIC_COLUMNS = ["topic", "kafka_partition", "kafka_offset", "kafka_ts", "msg_key", "value"]
VEHICLE_COLUMNS = ["topic", "kafka_partition", "kafka_offset", "kafka_ts", "value"]
LINE_COLUMNS = ["line_id", "path", "line_no", "value", "arrival"]


def vehicle_record(offset: int, arrival_ms: int, kind: str, time_ms: int, count: int) -> dict:
    value = json.dumps({"carKind": kind, "timeStamp": epoch_ms(time_ms), "carSum": count})
    return {"topic": "car_counts", "kafka_partition": 0, "kafka_offset": offset,
            "kafka_ts": at(arrival_ms), "value": value}


def order_record(offset: int, arrival_ms: int, value: str, partition: int = 0) -> dict:
    return {"topic": "order_events", "kafka_partition": partition, "kafka_offset": offset,
            "kafka_ts": at(arrival_ms), "msg_key": None, "value": value}


def line_record(line_id: int, arrival_ms: int, value: str) -> dict:
    return {"line_id": line_id, "path": "f.txt", "line_no": line_id, "value": value,
            "arrival": at(arrival_ms)}
