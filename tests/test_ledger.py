"""The stored order totals: repeated, late and cut-off loads."""

from __future__ import annotations

import datetime as dt
import os

from eddy.operators import ledger

HOUR = dt.timedelta(hours=1)
DAY = dt.datetime(2024, 1, 1)


def test_loads_restate_the_hours_they_touch(spark, scratch):
    path = os.path.join(scratch, "table")
    load = lambda n, *rows: ledger.apply_load(spark.createDataFrame([(p, a, DAY + h * HOUR) for p, a, h in rows],
                                                                    "product string, amount int, event_time timestamp"), path, DAY + n * HOUR)
    totals = lambda: {(r.product, (r.hour - DAY) // HOUR): (r.n_orders, r.total_amount, r.n_loads, (r.last_load - DAY) // HOUR)
                      for r in ledger.hourly_totals(spark, path).collect()}
    assert totals() == {}
    load(0, ("pen", 2, 0), ("pen", 3, 0.5), (None, 1, 0))
    first = os.listdir(path)
    load(1, ("pen", 5, 0.9), ("Pen", 1, 1), ("pen", -2, 30))
    expected = {("pen", 0): (3, 10, 2, 1), (None, 0): (1, 1, 1, 0), ("Pen", 1): (1, 1, 1, 1), ("pen", 30): (1, -2, 1, 1)}
    assert totals() == expected and set(first) & set(os.listdir(path))
    load(1, ("pen", 5, 0.9), ("Pen", 1, 1), ("pen", -2, 30))
    load(0, ("pen", 2, 0), ("pen", 3, 0.5), (None, 1, 0))
    assert totals() == expected
    # A load that comes again with more orders replaces its own share.
    load(1, ("pen", 5, 0.9), ("pen", 1, 0.9))
    assert totals()["pen", 0] == (4, 11, 2, 1)
