"""Column expressions: splitting, strict integers, rendering, message parsing."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from eddy.functions.text import render_record, split_fields, split_tokens, strict_int, strip_one_cr
from eddy.operators import attribution, orders


def test_tokens_follow_jvm_split(spark):
    rows = [("a b ",), (" a  b",), ("",), ("  ",), (None,), ("x\r",), ("a\tb  c",)]
    df = spark.createDataFrame(rows, "v string").select(split_tokens("v").alias("t"))
    got = [r.t for r in df.collect()]
    assert got == [["a", "b"], ["", "a", "", "b"], [""], [], None, ["x\r"], ["a\tb", "", "c"]]


def test_split_fields_other_delimiters(spark):
    df = spark.createDataFrame([("1@pen@3@",), ("12@@",), ("a.b.c",)], "v string")
    got = [r.p for r in df.select(split_fields("v", "@").alias("p")).collect()]
    assert got == [["1", "pen", "3"], ["12"], ["a.b.c"]]
    dots = df.select(split_fields("v", ".").alias("p")).collect()[2].p
    assert dots == ["a", "b", "c"]


def test_strict_int(spark):
    vals = ["12", "-7", "007", " 1", "1 ", "+3", "3.5", "2147483647", "2147483648", "", "1\n", None]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r.i for r in df.select(strict_int("v").alias("i")).collect()]
    assert got == [12, -7, 7, None, None, None, None, 2147483647, None, None, None, None]


def test_strip_one_cr_and_render(spark):
    df = spark.createDataFrame([("a\r\r", "x", None)], "a string, b string, c string")
    r = df.select(strip_one_cr("a").alias("s"), render_record("Name", "b", "c").alias("r")).first()
    assert r.s == "a\r" and r.r == "Name(x,null)"


def _feed(spark, values):
    t0 = dt.datetime(2024, 1, 1, 0, 0, 5)
    rows = [("t", 0, i, t0, None, v) for i, v in enumerate(values)]
    return spark.createDataFrame(
        rows, "topic string, kafka_partition int, kafka_offset bigint, kafka_ts timestamp, "
              "msg_key string, value string")


def test_order_messages(spark):
    # Made-up order messages covering each parsing rule.
    values = [
        "1@pen@3",
        "6@cup@2@extra",
        '{"user":2,"product":"ink","amount":4,"rowtime":1704067201000}',
        '{"user":"3","product":"pad"}',
        '{"user":4,"product":"a@b","amount":1}',
        "5@cap",
        "junk",
        " 7@pen@1",
        "8@pen@1.5",
        '{"User":9,"product":"x","amount":1}',
        '{"user":10,"amount":"2","rowtime":null}',
        '{"user":11}xyz',
        "null",
        "{}",
        '{ "user": 12, "product": "Pen", "amount": 3 }',
        None,
        "1@@3",
    ]
    feed = _feed(spark, values)
    good = {r.kafka_offset: r for r in orders.parse_orders(feed).collect()}
    bad = {r.kafka_offset for r in orders.malformed_orders(feed).collect()}
    arrival = dt.datetime(2024, 1, 1, 0, 0, 5)
    assert (good[0].user_id, good[0].product, good[0].amount, good[0].event_time) == (1, "pen", 3, arrival)
    assert (good[1].user_id, good[1].product, good[1].amount) == (6, "cup", 2)
    assert good[2].event_time == dt.datetime(2024, 1, 1, 0, 0, 1)
    assert (good[3].user_id, good[3].product, good[3].amount, good[3].event_time) == (3, "pad", 0, arrival)
    assert (good[9].user_id, good[9].product) == (None, "x")
    assert (good[10].amount, good[10].event_time) == (2, arrival)
    assert (good[13].user_id, good[13].product, good[13].amount) == (None, None, 0)
    assert good[14].product == "Pen"
    assert (good[16].product, good[16].amount) == ("", 3)
    assert bad == {4, 5, 6, 7, 8, 11, 12, 15}
    assert set(good) | bad == set(range(len(values)))


def test_replayed_copies_count_once(spark):
    feed = _feed(spark, ["1@pen@3", "2@ink@1"])
    doubled = feed.unionByName(feed).unionByName(feed.where(F.col("kafka_offset") == 0))
    assert orders.parse_orders(doubled).count() == 2


def test_window_arithmetic_matches_window(spark):
    from eddy.functions.time import duration_us, sliding_starts, tumbling_start

    assert duration_us("3500 milliseconds") == 3_500_000 and duration_us("1 hour") == 3_600_000_000
    rows = [(dt.datetime(2024, 1, 1) + dt.timedelta(milliseconds=ms),) for ms in (0, 1, 4999, 5000, 9999, 12345)]
    rows.append((dt.datetime(1969, 12, 31, 23, 59, 58),))
    df = spark.createDataFrame(rows, "t timestamp")
    got = df.select(tumbling_start("t", "10 seconds").alias("a"), F.window("t", "10 seconds").start.alias("b"))
    assert all(r.a == r.b for r in got.collect())
    hop = df.select("t", F.explode(sliding_starts("t", "5 seconds", "2 seconds")).alias("s"))
    ref = df.select("t", F.window("t", "5 seconds", "2 seconds").start.alias("s"))
    assert sorted(tuple(r) for r in hop.collect()) == sorted(tuple(r) for r in ref.collect())


@pytest.mark.parametrize("size, slide, shuffles", [("10 seconds", "5 seconds", 1), ("25 seconds", "5 seconds", 1), ("5 seconds", "5 seconds", 1),
                                                   ("2 seconds", "4 seconds", 1), ("7 seconds", "3 seconds", 2), ("1 minute", "1 second", 2)])
def test_hopping_totals_match_their_windows(spark, capsys, size, slide, shuffles):
    from eddy.functions.time import duration_us

    draw = random.Random(size)
    times = [dt.datetime(1969, 12, 31, 23, 59, 30) + dt.timedelta(milliseconds=500 * draw.randrange(300)) for _ in range(200)]
    rows = [(draw.choice([1, 2, None]), draw.choice(["pen", "", None]), draw.randint(-2**31, 2**31 - 1) if i % 9 else 0, t) for i, t in enumerate(times)]
    df = spark.createDataFrame(rows, "user_id int, product string, amount int, event_time timestamp")
    totals = orders.hop_totals(df, size, slide)
    # Every order is compared with every window.
    step, length = duration_us(slide), duration_us(size)
    start, at = F.col("start"), F.unix_micros("event_time")
    expected = (df.crossJoin(spark.range(-600, 600).select((F.col("id") * step).alias("start"))).where((at >= start) & (at < start + length))
                .groupBy("user_id", "product", "start").agg(F.sum("amount").alias("sum_amount"))
                .select("user_id", "product", F.timestamp_micros("start").alias("w_start"), F.timestamp_micros(start + length).alias("w_end"), "sum_amount"))
    assert sorted(map(str, totals.collect())) == sorted(map(str, expected.collect()))
    totals.explain()
    assert capsys.readouterr().out.partition("Initial Plan")[0].count("Exchange hashpartitioning") == shuffles


def test_sessions_merge_across_buckets(spark):
    from eddy.operators.orders import session_totals

    t0 = dt.datetime(2024, 1, 1, 0, 59, 40)
    # Orders every 5 s across an hour edge form one session; a 13 s gap splits.
    times = [t0 + dt.timedelta(seconds=5 * i) for i in range(10)]
    times.append(times[-1] + dt.timedelta(seconds=13))
    times.append(times[-1] + dt.timedelta(seconds=12))
    rows = [(1, "pen", 1, t) for t in times] + [(None, None, 2, t0)]
    df = spark.createDataFrame(rows, "user_id int, product string, amount int, event_time timestamp")
    got = sorted((r.user_id or 0, r.w_start, r.w_end, r.sum_amount) for r in session_totals(df).collect())
    gap = dt.timedelta(seconds=12)
    assert got == sorted([(1, times[0], times[9] + gap, 10), (1, times[10], times[11] + gap, 2),
                          (0, t0, t0 + gap, 2)])


@pytest.mark.parametrize("value", ["{'user':1,'amount':1}", '{"user":1} {"user":2}', '{"user":1}}', '{"user":1},{"user":2}', "[{}]", "5", "",
                                   '{"user":1}],"v":[{"user":2}', '{"user":1},{"seal":"x"}] [{"user":2}', '{"user":1', '{"user":1}]'])
def test_more_or_less_than_one_json_object_is_malformed(spark, value):
    from eddy.functions.records import ORDER_JSON_SCHEMA, json_from_pieces, json_pieces

    rows = spark.createDataFrame([(value,), ('{"user":7} ',)], "value string")
    users = rows.select(*json_pieces("value", ORDER_JSON_SCHEMA)).select(json_from_pieces().alias("j")).select("j.user").collect()
    assert [r.user for r in users] == [None, "7"]


def test_no_pattern_runs_over_a_whole_message(spark, capsys):
    from eddy.functions.records import ORDER_JSON_SCHEMA, json_pieces

    rows = spark.createDataFrame([(' {"user":7}\r\n',), ('{"user":7}\f',), ("{",), ("}",)], "value string")
    pieces = rows.select(*json_pieces("value", ORDER_JSON_SCHEMA))
    assert [r.j_whole for r in pieces.collect()] == [True, False, False, False]
    pieces.explain()
    assert "RLIKE" not in capsys.readouterr().out


def test_extreme_epoch_times_do_not_fail(spark):
    from eddy.functions.records import epoch_ms

    texts = ["9223372036854775807", "-9223372036854775808", "253402300800000", "0", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(epoch_ms(F.col("t")).isNotNull().alias("ok")).collect()
    assert [r.ok for r in rows] == [False, False, False, True, False]


def test_long_runs_of_delimiters_split_quickly(spark):
    import time

    from eddy.functions.text import split_fields

    line = "a" + " " * 100_000 + "b" + " " * 100_000
    rows = spark.createDataFrame([(line, line.replace(" ", "--"))], "one string, two string")
    began = time.monotonic()
    sizes = rows.select(F.size(split_fields("one", " ")).alias("a"), F.size(split_fields("two", "--")).alias("b")).first()
    assert tuple(sizes) == (100_001, 100_001) and time.monotonic() - began < 20


def test_orders_and_requests_are_shuffled_once_to_be_matched(spark, capsys):
    feed = _feed(spark, ["1@pen@3", "2@cup@1", '{"amount":5}', "3@ink@2"])
    # Made-up requests: one made twice, two at the same time, one without a user, one after the orders.
    log = spark.createDataFrame([("a", "1", "2020-01-01 00:00:00"), ("a", "1", "2020-01-01 00:00:00"), ("b", "1", "2020-01-01 00:00:00"),
                                 ("c", "", "2020-01-01 00:00:00"), ("d", "2", "2999-01-01 00:00:00"), ("e", "2", "no time"), ("f", "03", "2020-01-01 00:00:00")],
                                "id string, user_id string, log_time string")
    rows = attribution.order_requests(orders.orders_of(feed), log)
    assert sorted((r.user_id or 0, r.request_id) for r in rows.collect()) == [(0, None), (1, "b"), (2, None), (3, None)]
    rows.explain()
    plan = capsys.readouterr().out.partition("Initial Plan")[0]
    assert plan.count("from_json(") == 1 and plan.count("ReusedExchange") == 2
