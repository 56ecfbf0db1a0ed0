"""Order jobs: parse the mixed-format order topic, quarantine bad messages,
and total amounts per user and product over event-time windows.

Every job parses first and de-duplicates second, so the shuffle that removes
replayed copies carries the compact parsed columns rather than the raw
message text (which can hold kilobytes of unused JSON).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eddy.functions.records import order_from_steps, order_message_steps
from eddy.functions.text import format_time, text_or_null
from eddy.functions.time import duration_us, sliding_starts, tumbling_start
from eddy.operators.topics import RECORD_KEY, compute_once, distinct_records

ORDER_COLUMNS = ("kafka_partition", "kafka_offset", "user_id", "product", "amount", "event_time")
ORDER_KEYS = ("user_id", "product")

TUMBLE = "10 seconds"
HOP_SIZE, HOP_SLIDE = "10 seconds", "5 seconds"
# Successive hopping windows that are summed up in one row, and the most panes of such a row.
HOPS_IN_ROW, PANES_IN_ROW = 4, 8
SESSION_GAP = "12 seconds"

REPORT_TIME = "yyyy-MM-dd HH:mm:ss.S"


def with_orders(feed: DataFrame) -> DataFrame:
    """Topic records with the order they state as ``o``; ``o.ok`` is false for
    malformed ones."""
    parsed = compute_once(feed, (*RECORD_KEY, "kafka_ts", "value"), *order_message_steps("value"))
    return parsed.select(*RECORD_KEY, "kafka_ts", "value", order_from_steps("kafka_ts").alias("o"))


def orders_of(feed: DataFrame, dedupe: bool = True) -> DataFrame:
    """Valid orders of a raw order topic, one row per record.

    Columns: kafka_partition, kafka_offset, user_id, product, amount,
    event_time (plus ``topic`` and ``kafka_ts`` for the streaming jobs, which
    select what they need)."""
    parsed = (with_orders(feed).where(F.col("o.ok"))
              .select(*RECORD_KEY, "kafka_ts", "o.user_id", "o.product", "o.amount", "o.event_time"))
    return distinct_records(parsed) if dedupe else parsed


def parse_orders(feed: DataFrame) -> DataFrame:
    """Valid orders in the published column order."""
    return orders_of(feed).select(*ORDER_COLUMNS)


def malformed_orders(feed: DataFrame) -> DataFrame:
    """Records that are not orders: kafka_partition, kafka_offset, kafka_ts
    and the value as stored, one row per record."""
    bad = (with_orders(feed).where(~F.col("o.ok"))
           .select(*RECORD_KEY, "kafka_ts", "value"))
    return distinct_records(bad).select("kafka_partition", "kafka_offset", "kafka_ts", "value")


def strict_orders(feed: DataFrame) -> DataFrame:
    """Like ``parse_orders``, but the first malformed record fails the job with
    an error naming its partition and offset. Nothing is produced for a
    failing run, since the error is raised while the rows are computed."""
    o = F.col("o")
    failure = F.raise_error(F.concat(
        F.lit("malformed order message: topic "), text_or_null("topic"),
        F.lit(" partition "), text_or_null("kafka_partition"),
        F.lit(" offset "), text_or_null("kafka_offset")))
    # In a filter, since column pruning would drop an unused checked column.
    checked = with_orders(feed).where(F.when(o["ok"], F.lit(True)).otherwise(failure.cast("boolean")))
    rows = checked.select(*RECORD_KEY, "o.user_id", "o.product", "o.amount", "o.event_time")
    return distinct_records(rows).select(*ORDER_COLUMNS)


def tumble_totals(orders: DataFrame, size: str = TUMBLE) -> DataFrame:
    """Sum of amount per user, product and tumbling window.
    Columns: user_id, product, w_start, sum_amount."""
    if not orders.isStreaming:
        return (orders.groupBy(*ORDER_KEYS, tumbling_start("event_time", size).alias("w_start"))
                .agg(F.sum("amount").cast("bigint").alias("sum_amount")))
    return (orders.groupBy(*ORDER_KEYS, F.window("event_time", size).alias("w"))
            .agg(F.sum("amount").cast("bigint").alias("sum_amount"))
            .select(*ORDER_KEYS, F.col("w.start").alias("w_start"), "sum_amount"))


def hop_totals(orders: DataFrame, size: str = HOP_SIZE, slide: str = HOP_SLIDE) -> DataFrame:
    """Sum of amount per user, product and hopping window.
    Columns: user_id, product, w_start, w_end, sum_amount.

    Orders are summed up once by panes, the stretches of time that no window
    boundary cuts; windows then add up their panes. If windows have few panes, those
    of several successive windows are put in one row, which saves a shuffle."""
    pane_us = math.gcd(duration_us(size), duration_us(slide))
    pane = f"{pane_us} microseconds"
    if not orders.isStreaming:
        if duration_us(size) + (HOPS_IN_ROW - 1) * duration_us(slide) <= PANES_IN_ROW * pane_us:
            totals = _hops_in_rows(orders, duration_us(size), duration_us(slide), pane_us)
        else:
            panes = (orders.groupBy(*ORDER_KEYS, tumbling_start("event_time", pane).alias("pane"))
                     .agg(F.sum("amount").alias("amount")))
            starts = panes.select(*ORDER_KEYS, "amount", F.explode(sliding_starts("pane", size, slide)).alias("w_start"))
            totals = starts.groupBy(*ORDER_KEYS, "w_start").agg(F.sum("amount").cast("bigint").alias("sum_amount"))
        return totals.select(*ORDER_KEYS, "w_start", (F.col("w_start") + F.expr(f"INTERVAL {size}")).alias("w_end"), "sum_amount")
    panes = (orders.groupBy(*ORDER_KEYS, F.window("event_time", pane).alias("pane"))
             .agg(F.sum("amount").alias("amount")).withColumn("at", F.window_time("pane")))
    return (panes.groupBy(*ORDER_KEYS, F.window("at", size, slide).alias("w"))
            .agg(F.sum("amount").cast("bigint").alias("sum_amount"))
            .select(*ORDER_KEYS, F.col("w.start").alias("w_start"), F.col("w.end").alias("w_end"),
                    "sum_amount"))


def _hops_in_rows(orders: DataFrame, size_us: int, slide_us: int, pane_us: int) -> DataFrame:
    """Hopping window totals with a single shuffle: a row holds the panes of
    ``HOPS_IN_ROW`` windows of a user and product, the first of which starts at
    ``first``. Only orders in panes that two such rows need are copied."""
    span_us = size_us + (HOPS_IN_ROW - 1) * slide_us
    firsts = sliding_starts("event_time", f"{span_us} microseconds", f"{HOPS_IN_ROW * slide_us} microseconds")
    placed = (orders.select(*ORDER_KEYS, "amount", "event_time", F.explode(firsts).alias("first"))
              .withColumn("pane", F.expr(f"(unix_micros(event_time) - unix_micros(first)) div {pane_us}")))
    rows = placed.groupBy(*ORDER_KEYS, "first").agg(
        *[F.sum(F.when(F.col("pane") == i, F.col("amount"))).alias(f"pane_{i}") for i in range(span_us // pane_us)])
    windows = []
    for start_us in range(0, HOPS_IN_ROW * slide_us, slide_us):
        panes = [F.col(f"pane_{i}") for i in range(start_us // pane_us, (start_us + size_us) // pane_us)]
        total = sum((F.coalesce(p, F.lit(0)) for p in panes), F.lit(0))
        # Every order has an amount, so only windows without orders have no total.
        windows += [F.timestamp_micros(F.unix_micros("first") + start_us), F.when(F.coalesce(*panes).isNotNull(), total)]
    return rows.select(*ORDER_KEYS, F.stack(F.lit(HOPS_IN_ROW), *windows).alias("w_start", "sum_amount")).where("sum_amount IS NOT NULL")


def session_totals(orders: DataFrame, gap: str = SESSION_GAP) -> DataFrame:
    """Sum of amount per user, product and session. A session runs from its
    first order to its last order plus the gap; an order at most ``gap``
    after the previous one joins it.
    Columns: user_id, product, w_start, w_end, sum_amount.

    Orders of a key within one gap-long stretch of time always share a session.
    Batch input is therefore summed up by key and stretch first, partly before
    the shuffle; only one row for each stretch is then put in order and merged,
    so no task sorts the orders of a busy (user, product) pair."""
    if not orders.isStreaming:
        gap_us, keys = F.lit(duration_us(gap)), list(ORDER_KEYS)
        stretches = (orders.groupBy(*keys, tumbling_start("event_time", gap).alias("stretch"))
                     .agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"), F.sum("amount").alias("amount")))
        by_time = Window.partitionBy(*keys).orderBy("stretch")
        pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(by_time))
        sessions = (stretches.withColumn("begins", F.coalesce(pause > gap_us, F.lit(True)).cast("int"))
                    .withColumn("session", F.sum("begins").over(by_time)))
        return (sessions.groupBy(*keys, "session")
                .agg(F.min("first").alias("w_start"),
                     F.timestamp_micros(F.unix_micros(F.max("last")) + gap_us).alias("w_end"),
                     F.sum("amount").cast("bigint").alias("sum_amount"))
                .select(*keys, "w_start", "w_end", "sum_amount"))
    return (orders.groupBy(*ORDER_KEYS, F.session_window("event_time", gap).alias("w"))
            .agg(F.sum("amount").cast("bigint").alias("sum_amount"))
            .select(*ORDER_KEYS, F.col("w.start").alias("w_start"), F.col("w.end").alias("w_end"),
                    "sum_amount"))


def report_line(user_id: str = "user_id", product: str = "product",
                amount: str = "sum_amount", w_start: str = "w_start"):
    """The order report layout:
    ``user:<u>  product:<p>   amount:<a>    wStart:<yyyy-MM-dd HH:mm:ss.S>``."""
    return F.concat(
        F.lit("user:"), text_or_null(user_id),
        F.lit("  product:"), text_or_null(product),
        F.lit("   amount:"), text_or_null(amount),
        F.lit("    wStart:"), text_or_null(format_time(w_start, REPORT_TIME)),
    )


def tumble_report(totals: DataFrame) -> DataFrame:
    """Window totals with their printable report line."""
    return totals.withColumn("line", report_line())


def amount_by_user(orders: DataFrame) -> DataFrame:
    """Total amount per user over all orders: user_id, total_amount."""
    return orders.groupBy("user_id").agg(F.sum("amount").cast("bigint").alias("total_amount"))


def count_by_product(orders: DataFrame) -> DataFrame:
    """Number of orders per product: product, n_orders."""
    return orders.groupBy("product").agg(F.count(F.lit(1)).alias("n_orders"))


def spend_by_occupation(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Orders, buyers and amount per occupation of the buyer.

    A user's occupation is the only one among their profile rows; without a
    profile, or with several different occupations, it is null. Orders are
    summed up by user before the join, so neither a busy user nor repeated
    profile rows multiply them.
    Columns: occupation, n_orders, n_users, total_amount."""
    spent = orders.groupBy("user_id").agg(F.count("*").alias("orders"), F.sum("amount").alias("amount"))
    jobs = (users.select("user_id", "occupation").where("user_id IS NOT NULL AND occupation IS NOT NULL").distinct()
            .groupBy("user_id").agg(F.count("*").alias("jobs"), F.min("occupation").alias("occupation")).where("jobs = 1"))
    return (spent.join(jobs, "user_id", "left").groupBy("occupation")
            .agg(F.sum("orders").alias("n_orders"), F.count("user_id").alias("n_users"), F.sum("amount").alias("total_amount")))


def lateness_profile(orders: DataFrame, stretch: str = "1 minute") -> DataFrame:
    """How many orders arrive how many whole seconds late, to choose a watermark
    delay by. An order is as late as its event time lies behind the greatest one
    that arrived before it (broker time, partition, offset).
    Columns: late_s, n_orders, total_amount.

    The greatest earlier event time is found within stretches of arrival time
    in parallel; only one row for each stretch, whatever the number of orders,
    is put in order as a whole."""
    arrival = ["kafka_ts", "kafka_partition", "kafka_offset"]
    timed = orders.select(*arrival, "amount", F.unix_micros("event_time").alias("time"), tumbling_start("kafka_ts", stretch).alias("stretch"))
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    greatest = (timed.groupBy("stretch").agg(F.max("time").alias("top"))
                .select("stretch", F.max("top").over(before(Window.orderBy("stretch"))).alias("earlier")))
    within = F.max("time").over(before(Window.partitionBy("stretch").orderBy(*arrival)))
    behind = timed.withColumn("within", within).join(greatest, "stretch").select(
        "amount", F.greatest("within", "earlier", "time").alias("top"), "time")
    return (behind.groupBy(F.expr("(top - time) div 1000000").alias("late_s"))
            .agg(F.count("*").alias("n_orders"), F.sum("amount").alias("total_amount")))


def bought_together(orders: DataFrame) -> DataFrame:
    """How many users ordered both products of a pair, and how much more often
    than if users chose them independently. Orders without user or product are
    left out; a pair appears once, the lesser product first.
    Columns: product_a, product_b, n_both, n_a, n_b, lift.

    Users with the same products are counted as one first, so pairs are formed
    for each set of products, not for each user."""
    chosen = orders.where(F.col("user_id").isNotNull() & F.col("product").isNotNull()).select("user_id", "product").distinct()
    baskets = (chosen.groupBy("user_id").agg(F.sort_array(F.collect_list("product")).alias("basket"))
               .groupBy("basket").agg(F.count("*").alias("n")))
    buyers = baskets.select(F.explode("basket").alias("product"), "n").groupBy("product").agg(F.sum("n").alias("n"))
    pairs = (baskets.select("n", "basket", F.posexplode("basket").alias("at", "product_a"))
             .select("n", "product_a", F.explode(F.expr("slice(basket, at + 2, size(basket))")).alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.sum("n").alias("n_both")))
    sides = [buyers.withColumnsRenamed({"product": f"product_{s}", "n": f"n_{s}"}) for s in "ab"]
    lift = F.col("n_both").cast("double") * baskets.agg(F.sum("n")).scalar() / (F.col("n_a").cast("double") * F.col("n_b"))
    return (pairs.join(sides[0], "product_a").join(sides[1], "product_b")
            .select("product_a", "product_b", "n_both", "n_a", "n_b", lift.alias("lift")))
