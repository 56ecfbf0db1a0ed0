"""Sources, sinks and functions that a user writes, and files with quoted line breaks."""

from __future__ import annotations

import os
import random
import re
from collections import defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from eddy.operators import users
from eddy.sinks import writers
from eddy.streaming import accounts, boards, handoff, vehicles, words
from streams import LINE_COLUMNS, TOPIC_COLUMNS, VEHICLE_COLUMNS, at, line_record, order_record, vehicle_record, write_batch


def test_unfinished_files_do_not_count(spark, scratch):
    src, work, marker = (os.path.join(scratch, n) for n in ("in", "work", "marker"))
    values = ['1@pen@3', '2@"a\\b@4', '{"user":3,"amount":5}', '4@@6', "junk", '5@null@7', '6@ü x@8']
    write_batch(src, 0, [order_record(i, i, v) for i, v in enumerate(values)], TOPIC_COLUMNS)

    class FailsOnce(handoff.OrderFile):
        def write(self, row):
            super().write(row)
            if self.orders == 2 and not os.path.exists(marker):
                self.file.flush()
                raise OSError("disk full")

    with pytest.raises(Exception, match="disk full"):
        handoff.order_files_job(spark, src, work, make=FailsOnce)
    assert os.listdir(os.path.join(work, "handoff", "files"))
    open(marker, "w").close()
    for batch in (1, 2):
        rows = handoff.order_files_job(spark, src, work, make=FailsOnce).collect()
        assert len(rows) == 5 + batch
        write_batch(src, batch, [order_record(0, 0, values[0]), order_record(100 + batch, 50, "9@cup@1")], TOPIC_COLUMNS)
    assert {(r.user_id, r.product) for r in rows} == {(1, "pen"), (2, '"a\\b'), (3, None), (4, ""), (5, "null"), (6, "ü x"), (9, "cup")}
    totals = defaultdict(lambda: [0, 0])
    for r in rows:
        totals[r.file][0] += 1
        totals[r.file][1] += r.amount
    assert all([r.file_orders, r.file_amount] == totals[r.file] for r in rows)


def test_orders_are_read_back_in_one_scan(spark, scratch, capsys):
    src, work = os.path.join(scratch, "in"), os.path.join(scratch, "work")
    write_batch(src, 0, [order_record(i, i, f"{i}@pen@{i}") for i in range(50)], TOPIC_COLUMNS)
    rows = handoff.order_files_job(spark, src, work)
    rows.explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan text") == 1
    assert "SortMergeJoin" not in plan
    assert rows.agg(F.sum("amount")).first()[0] == sum(range(50))


@pytest.mark.parametrize("text, last", [("a\nü\n", "ü"), ("only\n", "only"), ("a\n\n", ""), ("a\nopen", "open"), ("", ""),
                                        ("a\n" + "é" * 9000 + "\n", "é" * 9000), ("x" * 4094 + "\nb\n", "b"), ("x" * 9000, "x" * 9000)])
def test_last_line_is_found_from_the_end(scratch, text, last):
    path = os.path.join(scratch, "f")
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write(text)
    assert writers.last_line(path) == last


def plain_records(text: str) -> list[str]:
    """Records by reading one character after the other."""
    out, at_ = [], 0
    while at_ < len(text):
        end = at_
        if text[at_] == "#":
            at_ = text.index("\n", at_) + 1
            continue
        while end < len(text) and (text[end] != "\n" or text[at_:end].count('"') % 2):
            end += 1
        if end == len(text):
            break
        out.append(text[at_:end])
        at_ = end + 1
    return out


def test_invoices_start_again_at_zero(spark):
    draw = random.Random(1)
    rows = [(i, draw.choice(["A", "a", "b", None]), draw.choice([None, -50, 10, 60, 300]), "", at(draw.randrange(50))) for i in range(3000)]
    readings = spark.createDataFrame(rows + rows[:100], "reading_id bigint, a string, b bigint, c string, rowtime timestamp")
    held, expected, number = defaultdict(list), [], defaultdict(lambda: 1)
    invoice = lambda a, closed: (a, number[a], held[a][0][4], held[a][-1][4], len(held[a]), sum(r[2] for r in held[a]), closed)
    for r in sorted((r for r in rows if r[1] and r[2] is not None), key=lambda r: (r[4], r[0])):
        a = r[1].lower()
        held[a].append(r)
        if sum(x[2] for x in held[a]) >= 200:
            expected.append(invoice(a, True))
            held[a], number[a] = [], number[a] + 1
    expected += [invoice(a, False) for a in held if held[a]]
    assert sorted(map(tuple, users.threshold_invoices(readings, 200).collect())) == sorted(expected)


def test_function_gets_each_closed_window_once(spark, scratch):
    src, work = os.path.join(scratch, "in"), os.path.join(scratch, "work")
    count_rows = lambda key, rows: pd.DataFrame({"kind": [key[0]], "began": [key[1]], "n": [len(rows)], "cars": [int(rows["car_sum"].sum())]})
    run = lambda **more: vehicles.vehicle_headway_job(spark, src, work, fn=count_rows, schema="kind string, began timestamp, n bigint, cars bigint", **more)
    write_batch(src, 0, [vehicle_record(i, i, "van", 100 * i, 1) for i in range(5)] + [vehicle_record(5, 5, "bus", 2999, 7)], VEHICLE_COLUMNS)
    write_batch(src, 1, [vehicle_record(10, 10, "van", 20_000, 1)], VEHICLE_COLUMNS)
    assert run(files_per_batch=1).count() == 2
    write_batch(src, 2, [vehicle_record(11, 11, "van", 200, 1), vehicle_record(12, 12, "van", 20_001, 4)], VEHICLE_COLUMNS)
    rows = {(r.kind, r.began): (r.n, r.cars) for r in run(end_input=True).collect()}
    assert rows == {("van", at(0)): (5, 5), ("bus", at(0)): (1, 7), ("van", at(18_000)): (2, 5)}


def test_headways_of_equal_times():
    rows = pd.DataFrame({"event_time": [at(5), at(5), at(9), at(30)]})
    assert vehicles.headways(("van", at(0), at(3000)), rows).iloc[0].tolist()[2:] == [3, 4, 21]
    assert pd.isna(vehicles.headways(("van", at(0), at(3000)), rows[:2]).iloc[0]["shortest_ms"])


def test_streams_may_write_nothing(spark, scratch):
    clean, junk, blank = (os.path.join(scratch, n) for n in ("clean", "junk", "blank"))
    write_batch(clean, 0, [order_record(0, 0, "1@pen@3")], TOPIC_COLUMNS)
    write_batch(junk, 0, [order_record(0, 0, "junk")], TOPIC_COLUMNS)
    write_batch(blank, 0, [line_record(0, 0, "   ")], LINE_COLUMNS)
    work = iter(os.path.join(scratch, f"work-{i}") for i in range(9))
    totals, aside = accounts.accounted_totals_job(spark, clean, next(work))
    assert (totals.count(), aside.count()) == (1, 0)
    totals, aside = accounts.accounted_totals_job(spark, junk, next(work))
    assert (totals.count(), aside.count()) == (0, 1)
    assert boards.order_board_job(spark, junk, next(work)).count() == 0
    assert words.running_count_job(spark, blank, next(work)).count() == 0
    assert words.changelog_job(spark, blank, next(work)).count() == 0
    assert words.retract_sink_job(spark, blank, next(work)).count() == 0


def test_word_changes_with_one_very_frequent_word(spark, scratch):
    src = os.path.join(scratch, "in")
    for i in range(3):
        write_batch(src, i, [line_record(10 * i + j, j, "hot " * 3000 + f"w{i}") for j in range(3)], LINE_COLUMNS)
    messages = words.changelog_job(spark, src, os.path.join(scratch, "work"), files_per_batch=1).orderBy("seq").collect()
    assert [(m.is_add, m.cnt) for m in messages if m.word == "hot"] == [(True, 9000), (False, 9000), (True, 18000), (False, 18000), (True, 27000)]
    assert all(re.fullmatch(r"w\d|hot", m.word) for m in messages) and len(messages) == 8
