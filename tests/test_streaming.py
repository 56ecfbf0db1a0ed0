"""Streaming jobs on small recorded streams, one file per micro-batch."""

from __future__ import annotations

import os
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from eddy.operators import changelog
from eddy.session import setting
from eddy.sources.topic import TOPIC_SCHEMA
from eddy.streaming import accounts, archive, boards, handoff, orders, vehicles, words
from streams import (
    LINE_COLUMNS, TOPIC_COLUMNS, VEHICLE_COLUMNS, at, epoch_ms, line_record, order_record,
    vehicle_record, write_batch,
)

# Vehicle rows as (kind, event time ms, count), one per micro-batch; the
# arrival time grows with the batch.
LATE_TRACE = [("suv", 1000, 2), ("suv", 2000, 3), ("van", 4000, 1), ("suv", 7000, 4),
              ("suv", 7100, 1), ("suv", 500, 5), ("van", 12000, 1), ("suv", 2500, 7),
              ("van", 3000, 2)]


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def _vehicle_source(folder, trace, start=0):
    for i, (kind, t, n) in enumerate(trace, start):
        write_batch(folder, i, [vehicle_record(i, 100_000 + i * 1000, kind, t, n)], VEHICLE_COLUMNS)


def test_allowed_lateness_revises_and_drops(spark, scratch):
    src, work = os.path.join(scratch, "src"), os.path.join(scratch, "work")
    _vehicle_source(src, LATE_TRACE)
    vehicles.vehicle_lateness_job(spark, src, work, end_input=True, files_per_batch=1)
    emitted = spark.read.parquet(os.path.join(work, "out"))
    cols = ["car_kind", "window_start", "revision", "n_rows", "first_time", "last_time", "car_sum"]
    assert _rows(emitted, cols) == sorted([
        ("suv", at(0), 1, 2, at(1000), at(2000), 5),
        ("suv", at(0), 2, 3, at(1000), at(500), 10),
        ("van", at(3000), 1, 1, at(4000), at(4000), 1),
        ("van", at(3000), 2, 2, at(4000), at(3000), 3),
        ("suv", at(6000), 1, 2, at(7000), at(7100), 5),
        ("van", at(12000), 1, 1, at(12000), at(12000), 1),
    ])


def test_hot_kind_is_added_up_before_the_shuffle():
    draw = random.Random(2)
    rows = [("suv" if draw.random() < 0.95 else None, pd.Timestamp(draw.randrange(-4000, 20_000), unit="ms"), draw.choice([None, 1, 5]),
             pd.Timestamp(draw.randrange(9), unit="s"), draw.randrange(3), offset) for offset in range(4000)]
    columns = ["car_kind", "event_time", "car_sum", "kafka_ts", "kafka_partition", "kafka_offset"]
    batches = [pd.DataFrame(rows[i:i + 1000], columns=columns) for i in range(0, 4000, 1000)]
    sent = pd.concat(vehicles.partial_windows(iter(batches), 3000, 600_000))
    assert len(sent) <= 4 * 2 * 9
    for kind in ("suv", None):
        own = [r for r in rows if r[0] == kind]
        found = sent[sent["car_kind"].isna() if kind is None else sent["car_kind"] == kind]
        windows = np.frombuffer(b"".join(found["partial"]), dtype=vehicles.WINDOW_DTYPE)
        assert windows["n"].sum() == len(own) and windows["total"].sum() == sum(r[2] or 0 for r in own)
        for (_, part), window in zip(found.iterrows(), windows):
            latest = part["event_time"].value // 1_000_000
            assert window["end"] - 3000 <= latest < window["end"] and part["group_ms"] == (window["end"] - 3000) // 600_000 * 600_000


def test_windows_of_an_hour_share_a_state_group(spark, scratch):
    from eddy.sources.topic import VEHICLE_TOPIC_SCHEMA, read_topic_replay
    from eddy.streaming.runner import run_until_done, write_append_table

    src, work = os.path.join(scratch, "in"), os.path.join(scratch, "w")
    _vehicle_source(src, [("suv", minute * 60_000, 1) for minute in range(0, 60, 12)])
    stream = vehicles.lateness_stream(read_topic_replay(spark, src, VEHICLE_TOPIC_SCHEMA))
    query = run_until_done(write_append_table(stream, os.path.join(work, "out"), os.path.join(work, "checkpoint")))
    states = [s for p in query.recentProgress for s in p.stateOperators if s.operatorName == "applyInPandasWithState"]
    assert states[0].numRowsTotal == 1


def test_allowed_lateness_survives_restart(spark, scratch):
    src, work = os.path.join(scratch, "src"), os.path.join(scratch, "work")
    from eddy.sources.topic import VEHICLE_TOPIC_SCHEMA, read_topic_replay
    from eddy.streaming.runner import EndOfInput, run_until_done, write_append_table

    out, ckpt = os.path.join(work, "out"), os.path.join(work, "checkpoint")
    end = EndOfInput(spark, os.path.join(work, "control"))
    _vehicle_source(src, LATE_TRACE[:5])

    def run():
        stream = vehicles.lateness_stream(read_topic_replay(spark, src, VEHICLE_TOPIC_SCHEMA, 1), end)
        run_until_done(write_append_table(stream, out, ckpt))

    run()
    _vehicle_source(src, LATE_TRACE[5:], start=5)
    run()
    end.signal()
    run()
    latest = vehicles.latest_revisions(spark.read.parquet(out))
    assert _rows(latest, ["car_kind", "window_start", "n_rows", "car_sum", "revision"]) == sorted([
        ("suv", at(0), 3, 10, 2), ("van", at(3000), 2, 3, 2),
        ("suv", at(6000), 2, 5, 1), ("van", at(12000), 1, 1, 1)])


def test_final_window_stream_emits_once(spark, scratch):
    src, work = os.path.join(scratch, "src"), os.path.join(scratch, "work")
    _vehicle_source(src, LATE_TRACE)
    out = vehicles.vehicle_final_job(spark, src, work, end_input=True, files_per_batch=1)
    rows = _rows(out, ["car_kind", "window_start", "n_rows", "car_sum"])
    # With an 8.5 s watermark the suv rows at 500 and 2500 still count. The
    # van row at 3000 trails 12000 by 9 s, is late, and is dropped on arrival.
    assert rows == sorted([("suv", at(0), 4, 17), ("van", at(3000), 1, 1),
                           ("suv", at(6000), 2, 5), ("van", at(12000), 1, 1)])


def _order_source(folder):
    # Made-up order messages; batch 3 holds a replayed copy and a late order.
    batches = [
        [order_record(0, 1000, "1@pen@2"), order_record(1, 1100, "2@ink@7")],
        [order_record(2, 9999, "1@pen@3"), order_record(3, 10000, "1@pen@5")],
        [order_record(4, 22000, "1@pen@1"), order_record(2, 9999, "1@pen@3")],
        [order_record(6, 34001, "1@pen@4"),
         order_record(5, 34002, '{"user":1,"product":"pen","amount":9,"rowtime":%d}' % epoch_ms(2000))],
    ]
    for i, rows in enumerate(batches):
        write_batch(folder, i, rows, TOPIC_COLUMNS)


def test_order_tumble_stream(spark, scratch):
    src, work = os.path.join(scratch, "src"), os.path.join(scratch, "work")
    _order_source(src)
    out = orders.order_window_job(spark, src, work, "tumble", end_input=True, files_per_batch=1)
    rows = _rows(out, ["user_id", "product", "w_start", "sum_amount"])
    # The order stamped 2000 arrives after the watermark passed 18500: its
    # window [0, 10 s) is closed, so it is dropped. The replayed copy counts once.
    assert rows == sorted([(1, "pen", at(0), 5), (1, "pen", at(10000), 5), (1, "pen", at(20000), 1),
                           (1, "pen", at(30000), 4), (2, "ink", at(0), 7)])


def test_order_session_and_hop_streams(spark, scratch):
    src = os.path.join(scratch, "src")
    _order_source(src)
    sess = orders.order_window_job(spark, src, os.path.join(scratch, "s"), "session", end_input=True, files_per_batch=1)
    assert _rows(sess, ["user_id", "w_start", "w_end", "sum_amount"]) == sorted([
        (1, at(1000), at(34000), 11), (1, at(34001), at(46001), 4), (2, at(1100), at(13100), 7)])
    hop = orders.order_window_job(spark, src, os.path.join(scratch, "h"), "hop", end_input=True, files_per_batch=1)
    total = hop.agg(F.sum("sum_amount")).first()[0]
    assert total == 2 * (2 + 7 + 3 + 5 + 1 + 4)


def test_sessions_of_one_busy_pair(spark, scratch):
    src = os.path.join(scratch, "src")
    for batch in range(3):
        write_batch(src, batch, [order_record(1000 * batch + i, 20_000 * batch + i, "1@lamp@1") for i in range(900)]
                    + [order_record(1000 * batch + 900, 20_000 * batch + 900, "2@pen@1")], TOPIC_COLUMNS)
    rows = orders.order_window_job(spark, src, os.path.join(scratch, "s"), "session", end_input=True, files_per_batch=1)
    assert _rows(rows.where("user_id = 1"), ["w_start", "w_end", "sum_amount"]) == [(at(20_000 * b), at(20_000 * b + 12_899), 900) for b in range(3)]
    assert rows.count() == 6


def test_report_stream_messages_are_adds(spark, scratch):
    src = os.path.join(scratch, "src")
    _order_source(src)
    out = orders.order_report_job(spark, src, os.path.join(scratch, "w"), end_input=True, files_per_batch=1)
    rows = out.where(F.col("user_id") == 2).collect()
    assert [r.is_add for r in out.collect()] == [True] * out.count()
    assert rows[0].line == "user:2  product:ink   amount:7    wStart:2024-01-01 00:00:00.0"


def test_archive_exactly_once_across_restarts(spark, scratch):
    src, work = os.path.join(scratch, "src"), os.path.join(scratch, "work")
    write_batch(src, 0, [order_record(0, 1, "a"), order_record(1, 2, "b"), order_record(0, 1, "a")],
                TOPIC_COLUMNS)
    archive.archive_job(spark, src, work, files_per_batch=1)
    # A replay of offset 1 and a new record, then a retry with a new offset.
    write_batch(src, 1, [order_record(1, 2, "b"), order_record(2, 3, "c")], TOPIC_COLUMNS)
    write_batch(src, 2, [order_record(3, 4, "c", partition=0), order_record(0, 5, "z", partition=1)],
                TOPIC_COLUMNS)
    out = archive.archive_job(spark, src, work, files_per_batch=1)
    assert _rows(out, ["kafka_partition", "kafka_offset", "value"]) == [
        (0, 0, "a"), (0, 1, "b"), (0, 2, "c"), (0, 3, "c"), (1, 0, "z")]


def _line_source(folder, batches):
    line_id = 0
    for i, texts in enumerate(batches):
        rows = []
        for t in texts:
            rows.append(line_record(line_id, i * 1000, t))
            line_id += 1
        write_batch(folder, i, rows, LINE_COLUMNS)


def test_changelog_retracts_then_adds(spark, scratch):
    src = os.path.join(scratch, "src")
    _line_source(src, [["x x"], ["x y"]])
    msgs = words.changelog_job(spark, src, os.path.join(scratch, "w"), files_per_batch=1).orderBy("seq").collect()
    assert [(m.is_add, m.word, m.cnt) for m in msgs if m.word == "x"] == [
        (True, "x", 2), (False, "x", 2), (True, "x", 3)]
    assert [(m.is_add, m.word, m.cnt) for m in msgs if m.word == "y"] == [(True, "y", 1)]
    assert len({m.seq for m in msgs}) == len(msgs)


def test_retract_sink_equals_word_count(spark, scratch):
    src = os.path.join(scratch, "src")
    texts = [["hello a", "hello"], ["b  hello", ""], ["   ", "a b c "]]
    _line_source(src, texts)
    current = words.retract_sink_job(spark, src, os.path.join(scratch, "w"), files_per_batch=1)
    running = words.running_count_job(spark, src, os.path.join(scratch, "r"), files_per_batch=1)
    expected = sorted([("hello", 3), ("a", 2), ("b", 2), ("c", 1), ("", 2)])
    assert _rows(current, ["word", "cnt"]) == expected
    assert _rows(running, ["word", "cnt"]) == expected


def test_retract_set_semantics(spark):
    changes = spark.createDataFrame(
        [(1, True, "x", 1), (2, True, "x", 1), (3, False, "x", 1), (4, False, "y", 1), (5, True, "y", 1)],
        "seq bigint, is_add boolean, word string, cnt bigint")
    assert _rows(changelog.apply_retractions(changes), ["word", "cnt"]) == [("y", 1)]


def test_sliding_windows(spark, scratch):
    src = os.path.join(scratch, "src")
    write_batch(src, 0, [line_record(0, 0, "a b")], LINE_COLUMNS)
    write_batch(src, 1, [line_record(1, 3000, "b c c")], LINE_COLUMNS)
    totals = words.sliding_total_job(spark, src, os.path.join(scratch, "t"), end_input=True, files_per_batch=1)
    assert _rows(totals, ["window_start", "first_word", "total"]) == [
        (at(-4000), "a", 2), (at(-2000), "a", 2), (at(0), "a", 5), (at(2000), "b", 3)]
    counts = words.sliding_count_job(spark, src, os.path.join(scratch, "c"), end_input=True, files_per_batch=1)
    per_window = {r.window_start: r.n for r in counts.groupBy("window_start").agg(F.sum("cnt").alias("n")).collect()}
    assert per_window == {at(-4000): 2, at(-2000): 2, at(0): 5, at(2000): 3}


def test_order_stream_restart_matches_one_run(spark, scratch):
    from eddy.sources.topic import read_topic_replay
    from eddy.streaming.runner import EndOfInput, run_until_done, write_append_table

    full, part = os.path.join(scratch, "full"), os.path.join(scratch, "part")
    _order_source(full)
    one_run = orders.order_window_job(spark, full, os.path.join(scratch, "one"), "tumble", end_input=True, files_per_batch=1)
    # The same input, fed in two runs of one query that stops in between.
    work = os.path.join(scratch, "two")
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "checkpoint")
    end = EndOfInput(spark, os.path.join(work, "control"))
    names = sorted(os.listdir(full))

    def run():
        stream = orders.window_totals_stream(read_topic_replay(spark, part, files_per_batch=1), "tumble", end)
        run_until_done(write_append_table(stream, out, ckpt))

    os.makedirs(part)
    for i, name in enumerate(names):
        os.link(os.path.join(full, name), os.path.join(part, name))
        if i == 1:
            run()
    run()
    end.signal()
    run()
    cols = ["user_id", "product", "w_start", "sum_amount"]
    assert _rows(spark.read.parquet(out), cols) == _rows(one_run, cols)


def test_changelog_restart_neither_repeats_nor_loses(spark, scratch):
    src = os.path.join(scratch, "src")
    work = os.path.join(scratch, "w")
    _line_source(src, [["x x", "y"]])
    words.changelog_job(spark, src, work, files_per_batch=1)
    write_batch(src, 5, [line_record(100, 5000, "x z")], LINE_COLUMNS)
    msgs = words.changelog_job(spark, src, work, files_per_batch=1).orderBy("seq").collect()
    assert [(m.is_add, m.word, m.cnt) for m in msgs if m.word == "x"] == [
        (True, "x", 2), (False, "x", 2), (True, "x", 3)]
    assert len({m.seq for m in msgs}) == len(msgs)
    current = {}
    for m in msgs:
        if m.is_add:
            current[m.word] = m.cnt
        else:
            assert current.pop(m.word) == m.cnt
    assert current == {"x": 3, "y": 1, "z": 1}


def test_running_count_restart(spark, scratch):
    src, work = os.path.join(scratch, "src"), os.path.join(scratch, "w")
    _line_source(src, [["a b", "a"]])
    first = words.running_count_job(spark, src, work, files_per_batch=1)
    assert _rows(first, ["word", "cnt"]) == [("a", 2), ("b", 1)]
    write_batch(src, 7, [line_record(50, 9000, "b c  ")], LINE_COLUMNS)
    again = words.running_count_job(spark, src, work, files_per_batch=1)
    assert _rows(again, ["word", "cnt"]) == [("a", 2), ("b", 2), ("c", 1)]


def test_jobs_resume_until_their_input_is_ended(spark, scratch):
    src, work = os.path.join(scratch, "src"), os.path.join(scratch, "work")
    _vehicle_source(src, [("suv", 0, 1), ("suv", 60_000, 2)])
    first = vehicles.vehicle_final_job(spark, src, work, files_per_batch=1)
    assert _rows(first, ["window_start", "car_sum"]) == [(at(0), 1)]
    _vehicle_source(src, [("suv", 90_000, 4)], start=2)
    both = vehicles.vehicle_final_job(spark, src, work, end_input=True, files_per_batch=1)
    assert _rows(both, ["window_start", "car_sum"]) == [(at(0), 1), (at(60_000), 2), (at(90_000), 4)]
    with pytest.raises(RuntimeError, match="ended"):
        vehicles.vehicle_final_job(spark, src, work, files_per_batch=1)


def test_totals_and_records_set_aside_account_for_all_input(spark, scratch):
    # Made-up order messages; offset 9 is no order.
    src, work = os.path.join(scratch, "src"), os.path.join(scratch, "work")
    _order_source(src)
    accounts.accounted_totals_job(spark, src, work, files_per_batch=1)
    write_batch(src, 9, [order_record(9, 40_000, "ping"), order_record(0, 1000, "1@pen@2")], TOPIC_COLUMNS)
    totals, aside = accounts.accounted_totals_job(spark, src, work, files_per_batch=1)
    assert _rows(aside, ["kafka_offset", "value", "reason"]) == [
        (5, '{"user":1,"product":"pen","amount":9,"rowtime":%d}' % epoch_ms(2000), "late"), (9, "ping", "malformed")]
    assert _rows(totals, ["user_id", "product", "w_start", "sum_amount"]) == sorted([
        (1, "pen", at(0), 5), (1, "pen", at(10000), 5), (1, "pen", at(20000), 1), (1, "pen", at(30000), 4), (2, "ink", at(0), 7)])


def test_each_record_of_a_micro_batch_is_accounted_for_in_one_pass(spark, scratch):
    reads = spark.sparkContext.accumulator(0)

    def read(value):
        reads.add(1)
        return value

    for batch_id in range(2):
        rows = [tuple(order_record(2 * batch_id + i, 1000, "1@pen@2").values()) for i in range(2)]
        batch = spark.createDataFrame(rows, TOPIC_SCHEMA).withColumn("value", F.udf(read, "string")("value"))
        accounts.account_for_batch(batch, batch_id, scratch, 3500, "10 seconds")
    assert reads.value == 4


def test_sql_over_the_order_stream(spark, scratch):
    src, work = os.path.join(scratch, "src"), os.path.join(scratch, "work")
    _order_source(src)
    cols = ["product", "n_orders", "total_amount", "largest_amount", "last_order"]
    assert _rows(boards.order_board_job(spark, src, work, files_per_batch=1), cols) == [
        ("ink", 1, 7, 7, at(1100)), ("pen", 6, 24, 9, at(34001))]
    write_batch(src, 9, [order_record(9, 50_000, "3@ink@8"), order_record(0, 1000, "1@pen@2")], TOPIC_COLUMNS)
    assert _rows(boards.order_board_job(spark, src, work), cols) == [
        ("ink", 2, 15, 8, at(50_000)), ("pen", 6, 24, 9, at(34001))]
    by_user = boards.order_board_job(spark, src, os.path.join(scratch, "users"), "SELECT user_id, count(*) AS n FROM order_stream GROUP BY user_id", ("user_id",))
    assert _rows(by_user, ["user_id", "n"]) == [(1, 6), (2, 1), (3, 1)]


def test_replay_of_an_old_record_reads_only_its_block(spark, scratch):
    path, far = os.path.join(scratch, "archive"), 5 * archive.BLOCK
    store = lambda *rows: archive.append_new_records(spark.createDataFrame(
        [(r["topic"], r["kafka_partition"], r["kafka_offset"], r["kafka_ts"], None, r["value"]) for r in rows], TOPIC_SCHEMA), path, TOPIC_SCHEMA)
    store(order_record(0, 1, "a"), order_record(archive.BLOCK, 2, "b"), order_record(far, 3, "c"))
    # A block that the replay has no part in may even be unreadable; this damage is made up for the test.
    middle = os.path.join(path, "topic=order_events", "kafka_partition=0", "block=1")
    for name in os.listdir(middle):
        if name.startswith("part-"):
            with open(os.path.join(middle, name), "wb") as f:
                f.write(b"damaged")
        elif name.startswith(".part-"):
            with open(os.path.join(middle, name), "wb") as f:
                f.write(b"")
    store(order_record(0, 1, "a"), order_record(far + 1, 4, "d"))
    rows = spark.read.schema(TOPIC_SCHEMA + ", block BIGINT").parquet(path).where("block != 1")
    assert _rows(rows, ["kafka_offset", "value"]) == [(0, "a"), (far, "c"), (far + 1, "d")]


def test_state_has_one_partition_for_each_core_at_most(spark, scratch):
    src, work = os.path.join(scratch, "src"), os.path.join(scratch, "work")
    _vehicle_source(src, LATE_TRACE[:2])
    with setting(spark, "spark.sql.shuffle.partitions", "40"):
        vehicles.vehicle_revisions_job(spark, src, work, files_per_batch=1)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    for operator in "01":
        partitions = [n for n in os.listdir(os.path.join(work, "checkpoint", "state", operator)) if n.isdigit()]
        assert 0 < len(partitions) <= spark.sparkContext.defaultParallelism


def _state_stores(work):
    with open(os.path.join(work, "checkpoint", "offsets", "0"), encoding="utf-8") as file:
        return file.read()


def test_board_remembers_records_on_disk(spark, scratch):
    src, work = os.path.join(scratch, "src"), os.path.join(scratch, "work")
    _order_source(src)
    boards.order_board_job(spark, src, work)
    assert "RocksDBStateStoreProvider" in _state_stores(work)
    assert "RocksDB" not in spark.conf.get("spark.sql.streaming.stateStore.providerClass")


def test_handed_off_orders_are_remembered_on_disk(spark, scratch):
    src, work = os.path.join(scratch, "src"), os.path.join(scratch, "work")
    _order_source(src)
    # A product made up to look like part of a control line.
    write_batch(src, 9, [order_record(9, 50_000, '3@"file_orders": 5@8'), order_record(0, 1000, "1@pen@2")], TOPIC_COLUMNS)
    rows = handoff.order_files_job(spark, src, work)
    assert "RocksDBStateStoreProvider" in _state_stores(work)
    assert rows.where("kafka_offset = 9").first().product == '"file_orders": 5'
    assert rows.groupBy("file", "file_orders").count().where("count != file_orders").count() == 0
    assert rows.count() == rows.select("kafka_offset").distinct().count()
