"""User-code extension points."""

from __future__ import annotations

import datetime as dt

import pandas as pd

from eddy.operators import extensions


def test_map_rows(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "n int, s string")
    out = extensions.map_rows(df, lambda p: p.assign(n=p.n * 10), "n int, s string")
    assert sorted((r.n, r.s) for r in out.collect()) == [(10, "a"), (20, "b")]


def test_window_apply(spark):
    t0 = dt.datetime(2024, 1, 1)
    rows = [("suv", t0 + dt.timedelta(seconds=s), n) for s, n in [(0, 1), (1, 2), (4, 3)]]
    df = spark.createDataFrame(rows, "kind string, ts timestamp, n int")

    def spread(key, pdf):
        return pd.DataFrame({"kind": [key[0]], "window_start": [key[1]],
                             "spread": [int(pdf.n.max() - pdf.n.min())]})

    out = extensions.window_apply(df, ["kind"], "ts", "3 seconds", spread,
                                  "kind string, window_start timestamp, spread int")
    assert sorted((r.window_start, r.spread) for r in out.collect()) == [
        (t0, 1), (t0 + dt.timedelta(seconds=3), 0)]
