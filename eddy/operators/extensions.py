"""Extension points for user code that the built-in operators cannot express.

These run Python in the executors, batched through Arrow, so they are the
slow path: the library's own jobs never route built-in work through them.

- ``map_rows``: a function over pandas batches of rows (one row in, one out,
  or any reshaping within a batch), via ``mapInPandas``.
- ``flat_map``: a per-row generator registered as a Python table function
  (UDTF), usable from SQL with ``LATERAL``.
- ``window_apply``: a function over all rows of one key and one tumbling
  event-time window, via ``groupBy(...).applyInPandas``.
- ``stream_window_apply``: the same on a stream; each window is given to the
  function once, when it closes.
- ``partition_table_function``: a function over the rows of each partition of a
  table in a given order, called from SQL with ``TABLE(...) PARTITION BY``.
- ``batch_sink``: a function applied to every micro-batch of a stream
  (``foreachBatch``); see ``eddy.streaming.runner.per_batch``.
"""

from __future__ import annotations

from collections.abc import Callable, Generator, Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import udtf

from eddy.session import ship_package


def map_rows(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Apply ``fn`` to every Arrow batch of rows as a pandas DataFrame."""
    ship_package(df.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield fn(pdf)

    return df.mapInPandas(run, schema)


def flat_map(spark: SparkSession, name: str, fn: Callable[..., Iterable[tuple]], schema: str):
    """Register ``fn`` (one input row's values in, any number of output
    tuples out) as the SQL table function ``name`` and return it."""
    ship_package(spark)

    class FlatMap:
        def eval(self, *args):
            yield from fn(*args)

    table_fn = udtf(FlatMap, returnType=schema)
    spark.udtf.register(name, table_fn)
    return table_fn


def window_apply(df: DataFrame, keys: list[str], time_col: str, size: str,
                 fn: Callable[[tuple, pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Apply ``fn(key, rows)`` to all rows of each key and tumbling window.

    The key passed to ``fn`` ends with the window start and end. Rows of one
    group are shuffled to one task, so use this only where a built-in
    aggregate cannot state the computation."""
    ship_package(df.sparkSession)
    w = F.window(time_col, size)
    framed = df.select(*keys, w.start.alias("window_start"), w.end.alias("window_end"), *[
        c for c in df.columns if c not in keys])
    return framed.groupBy(*keys, "window_start", "window_end").applyInPandas(fn, schema)


def stream_window_apply(stream: DataFrame, keys: list[str], time_col: str, size: str,
                        fn: Callable[[tuple, pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Apply ``fn(key, rows)`` to all rows of each key and tumbling window of a
    stream with a watermark on ``time_col``, once, when the watermark has passed
    the window's end; use with append output mode.

    Until then Spark's aggregation state holds the rows, so a restart goes on
    where the job stopped. The key ends with the window's start and end. A window
    of one key must fit in the memory of a task."""
    ship_package(stream.sparkSession)
    columns = [c for c in stream.columns if c not in keys]
    closed = (stream.groupBy(*keys, F.window(time_col, size).alias("w")).agg(F.collect_list(F.struct(*columns)).alias("held"))
              .select(*keys, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "held"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for *key, held in pdf.itertuples(index=False):
                yield fn(tuple(key), pd.DataFrame(list(held), columns=columns))

    return closed.mapInPandas(run, schema)


def partition_table_function(spark: SparkSession, name: str, fn: Callable[[], Generator], schema: str):
    """Register ``fn`` as the SQL table function ``name`` and return it.

    It takes ``TABLE(...) PARTITION BY ... ORDER BY ...``. For each partition
    ``fn`` makes a generator that receives the rows in order through ``yield``, then
    None, and answers each with an output tuple or None. Rows pass one by one, so a partition may have any size."""
    ship_package(spark)

    class PartitionFunction:
        def __init__(self):
            self.steps = fn()
            next(self.steps)

        def eval(self, row):
            answer = self.steps.send(row)
            if answer is not None:
                yield answer

        def terminate(self):
            answer = self.steps.send(None)
            if answer is not None:
                yield answer

    table_fn = udtf(PartitionFunction, returnType=schema)
    spark.udtf.register(name, table_fn)
    return table_fn
