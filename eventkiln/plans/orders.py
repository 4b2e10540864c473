"""Jobs over the order log: day-to-date totals, windows, ranking, count windows, running sums."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventkiln.functions.time import MICROS, duration_us, floor_to, from_micros, micros, zone_offset_us
from eventkiln.operators.ingest import Parsed, ingest_orders
from eventkiln.operators.relational import range_partition, sorted_limit, top_n_per_group
from eventkiln.operators.sequences import keyed_prefix_scan, order_buckets
from eventkiln.operators.watermark import bounded_watermark, is_late
from eventkiln.plans import sqlparts as sq
from eventkiln.sources.tables import read_table

DEFAULT_TZ = "UTC+08:00"


def cents(c: Column | str) -> Column:
    """Money rounded half-up to cents, wide enough to add up.

    A total that DECIMAL(18,2) cannot hold is reported as null, never as a smaller number. Amounts from 1e20 on, of
    either sign, therefore count as 1e25: any total with one of them is too large as well.
    """
    col = (F.col(c) if isinstance(c, str) else c).cast("double")
    return F.when(F.abs(col) >= 1e20, F.lit(1e25)).otherwise(col).cast("decimal(28,2)")


def parse_orders(spark: SparkSession, base_dir: str, tz: str = DEFAULT_TZ) -> Parsed:
    return ingest_orders(read_table(spark, base_dir, "order_lines"), tz)


def order_log_ingest(spark: SparkSession, base_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Typed orders with local day (rejects: ``parse_orders(...).rejects``)."""
    return parse_orders(spark, base_dir, tz).valid


def day_to_date(
    orders: DataFrame,
    every: str,
    value: Column,
    name: str,
    tz: str = DEFAULT_TZ,
    delay: str = "10 s",
    stats_from: DataFrame | None = None,
) -> DataFrame:
    """Day-to-date running ``sum(value)`` per local day, one row per tick of ``every`` that saw orders.

    Orders whose day window had closed (day end minus 1 ms at or below the
    watermark) are dropped.  Each tick's row covers orders with ``ts < as_of``.
    Rows are first aggregated per (day, tick), so the running sum runs over a
    table bounded by the number of ticks in a day, not by the number of orders.
    """
    off = zone_offset_us(tz)
    day_us, tick_us = MICROS["d"], duration_us(every)
    wm = bounded_watermark(orders.select("seq", "ts", "day", value.alias("_v")), "ts", "seq", duration_us(delay), stats_from=stats_from)
    day_end = from_micros(floor_to(micros("ts"), day_us, -off) + F.lit(day_us))
    kept = wm.where(~is_late(day_end, F.col("watermark")))
    ticks = kept.groupBy("day", (floor_to(micros("ts"), tick_us) + F.lit(tick_us)).alias("_tick")).agg(F.sum("_v").alias("_v"))
    w = Window.partitionBy("day").orderBy("_tick").rowsBetween(Window.unboundedPreceding, 0)
    return ticks.select("day", from_micros(F.col("_tick")).alias("as_of"), F.sum("_v").over(w).alias(name))


def daily_order_count(spark: SparkSession, base_dir: str, every: str = "5 s", tz: str = DEFAULT_TZ) -> DataFrame:
    """Day-to-date order count per local day at every five-second tick that saw orders."""
    raw = read_table(spark, base_dir, "order_lines").select("seq")
    return day_to_date(order_log_ingest(spark, base_dir, tz), every, F.lit(1).cast("long"), "orders", tz, stats_from=raw)


def daily_order_amount(spark: SparkSession, base_dir: str, every: str = "10 s", tz: str = DEFAULT_TZ) -> DataFrame:
    """Day-to-date order amount (cents-rounded, decimal) per local day at every ten-second tick."""
    raw = read_table(spark, base_dir, "order_lines").select("seq")
    out = day_to_date(order_log_ingest(spark, base_dir, tz), every, cents("amount"), "amount", tz, stats_from=raw)
    return out.withColumn("amount", F.col("amount").try_cast("decimal(18,2)"))


def local_day_order_totals(spark: SparkSession, base_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Final order count and amount per local day (day windows offset from UTC midnight)."""
    o = order_log_ingest(spark, base_dir, tz)
    return o.groupBy("day").agg(
        F.count(F.lit(1)).alias("orders"), F.sum(cents("amount")).try_cast("decimal(18,2)").alias("amount")
    )


def _tumbling(orders: DataFrame, size: str) -> Column:
    s = duration_us(size)
    return from_micros(floor_to(micros("ts"), s) + F.lit(s)).alias("window_end")


def order_amount_tumbling_sum(spark: SparkSession, base_dir: str, size: str = "5 s") -> DataFrame:
    """Order count and cents-rounded amount per tumbling window of order time."""
    o = order_log_ingest(spark, base_dir)
    return o.groupBy(_tumbling(o, size)).agg(
        F.count(F.lit(1)).alias("orders"), F.sum(cents("amount")).try_cast("decimal(18,2)").alias("amount")
    )


def exact_mean(c: str) -> Column:
    """Mean of a DOUBLE column summed exactly (as decimal), so the result does not depend on row order.

    Groups with amounts that a decimal cannot hold fall back to the mean of doubles.
    """
    exact = F.sum(F.col(c).try_cast("decimal(28,10)")) / F.count(c)
    return F.when(F.max(F.abs(c)) < 1e17, exact.cast("double")).otherwise(F.avg(c))


def exact_sum(c: str) -> Column:
    """Sum of a DOUBLE column that does not depend on row order, unless amounts are too large for a decimal."""
    exact = F.sum(F.col(c).try_cast("decimal(28,10)"))
    return F.when(F.max(F.abs(c)) < 1e17, exact.cast("double")).otherwise(F.sum(c))


def order_amount_window_avg(spark: SparkSession, base_dir: str, size: str = "5 s") -> DataFrame:
    """Order count and mean amount (DOUBLE) per tumbling window of order time."""
    o = order_log_ingest(spark, base_dir)
    return o.groupBy(_tumbling(o, size)).agg(F.count(F.lit(1)).alias("orders"), exact_mean("amount").alias("avg_amount"))


def _user_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return order_log_ingest(spark, base_dir).where(F.col("user_id").isNotNull())


def smallest_orders_per_user(spark: SparkSession, base_dir: str, n: int = 2) -> DataFrame:
    """Per user, the ``n`` orders with the smallest amounts (ties by seq)."""
    o = _user_orders(spark, base_dir)
    top = top_n_per_group(o, ["user_id"], [F.col("amount").asc(), F.col("seq").asc()], n, rank="pos")
    return top.select("user_id", F.col("pos").cast("int"), "seq", "order_id", "amount")


def sorted_order_limit(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """Globally the first ``n`` orders by user ascending, amount descending, seq ascending."""
    o = _user_orders(spark, base_dir).select("seq", "user_id", "amount")
    top = sorted_limit(o, [F.col("user_id").asc(), F.col("amount").desc(), F.col("seq").asc()], n)
    return top.select(F.col("pos").cast("int"), "seq", "user_id", "amount")


def order_range_partition(spark: SparkSession, base_dir: str, n: int = 4) -> DataFrame:
    """Valid orders split into ``n`` contiguous amount ranges."""
    o = order_log_ingest(spark, base_dir).select("seq", "amount")
    return range_partition(o, n, ["amount"]).select("seq", "amount", F.col("partition").cast("int"))


def numbered_user_orders(spark: SparkSession, base_dir: str, **bucket_kw) -> DataFrame:
    """Orders with a user, numbered ``rn`` per user in seq order, with a running cents total ``total``.

    Users are split into seq buckets, so a user with a large share of orders
    does not end up in one task.
    """
    o = _user_orders(spark, base_dir).select("seq", "user_id", cents("amount").alias("cents"), "amount")
    bucket_kw.setdefault("stats_from", read_table(spark, base_dir, "order_lines").select("seq"))
    bucket = order_buckets(o, F.col("seq"), **bucket_kw)
    return keyed_prefix_scan(
        o, ["user_id"], [F.col("seq")],
        {"rn": ("sum", F.lit(1).cast("long")), "total": ("sum", F.col("cents"))},
        bucket,
    )


def order_running_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running total of each user's cents-rounded amounts, one row per order."""
    o = numbered_user_orders(spark, base_dir)
    return o.select("user_id", "seq", "rn", F.col("total").try_cast("decimal(18,2)").alias("amount"))


def order_cumulative_every_n(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """At every ``n``-th order of a user, the user's total so far (nothing is purged)."""
    o = numbered_user_orders(spark, base_dir).where(F.col("rn") % n == 0)
    return o.select("user_id", "seq", "rn", F.col("total").try_cast("decimal(18,2)").alias("amount"))


def _count_groups(spark: SparkSession, base_dir: str, n: int) -> DataFrame:
    o = numbered_user_orders(spark, base_dir)
    g = o.groupBy("user_id", (F.floor((F.col("rn") - 1) / n) + 1).cast("long").alias("group_no")).agg(
        F.count(F.lit(1)).alias("_size"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.sum("cents").try_cast("decimal(18,2)").alias("amount"),
        exact_mean("amount").alias("avg_amount"),
    )
    return g.where(F.col("_size") == n)


def order_count_window_sum(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """Per user, the cents-rounded sum of each full group of ``n`` consecutive orders."""
    return _count_groups(spark, base_dir, n).select("user_id", "group_no", "first_seq", "last_seq", "amount")


def order_count_window_avg(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """Per user, the mean amount of each full group of ``n`` consecutive orders."""
    return _count_groups(spark, base_dir, n).select("user_id", "group_no", "last_seq", "avg_amount")


def order_sliding_count_sum(spark: SparkSession, base_dir: str, size: int = 3, slide: int = 2) -> DataFrame:
    """At every ``slide``-th order of a user, the sum of the user's last ``size`` orders.

    Computed as ``total(rn) - total(rn - size)`` from the running totals, with
    an equi-join on (user, row number): unique keys, so no skew.
    """
    o = numbered_user_orders(spark, base_dir)
    fire = o.where(F.col("rn") % slide == 0).select("user_id", "seq", "rn", "total")
    back = o.select("user_id", (F.col("rn") + size).alias("rn"), F.col("total").alias("_before"))
    out = fire.join(back, ["user_id", "rn"], "left")
    amount = (F.col("total") - F.coalesce(F.col("_before"), F.lit(0))).try_cast("decimal(18,2)")
    return out.select("user_id", "seq", "rn", amount.alias("amount"))


# Expected results stated in SQL (DuckDB dialect over the raw tables); the tests compare each job with its SQL.

ORDER_LOG_INGEST_SQL = sq.with_ctes(sq.ORDERS) + " SELECT * FROM orders"

DAILY_ORDER_COUNT_SQL = sq.with_ctes(sq.ORDERS, """
        w AS (SELECT *, epoch_us(ts) AS t,
              max(epoch_us(ts)) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 10000000 AS wm FROM orders)""", """
        k AS (SELECT day, t - (t % 5000000) + 5000000 AS tick, count(*) AS c FROM w
              WHERE wm IS NULL OR epoch_us(CAST(day AS TIMESTAMP)) + 86400000000 - 28800000000 - 1000 > wm GROUP BY 1, 2)""") + """
        SELECT day, make_timestamp(tick) AS as_of, sum(c) OVER (PARTITION BY day ORDER BY tick) AS orders FROM k"""

DAILY_ORDER_AMOUNT_SQL = sq.with_ctes(sq.ORDERS, """
        w AS (SELECT *, epoch_us(ts) AS t,
              max(epoch_us(ts)) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 10000000 AS wm FROM orders)""", """
        k AS (SELECT day, t - (t % 10000000) + 10000000 AS tick, sum(CAST(amount AS DECIMAL(18,2))) AS a FROM w
              WHERE wm IS NULL OR epoch_us(CAST(day AS TIMESTAMP)) + 86400000000 - 28800000000 - 1000 > wm GROUP BY 1, 2)""") + """
        SELECT day, make_timestamp(tick) AS as_of, CAST(sum(a) OVER (PARTITION BY day ORDER BY tick) AS DECIMAL(18,2)) AS amount FROM k"""

LOCAL_DAY_ORDER_TOTALS_SQL = sq.with_ctes(sq.ORDERS) + """
        SELECT day, count(*) AS orders, CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS amount FROM orders GROUP BY day"""

ORDER_AMOUNT_TUMBLING_SUM_SQL = sq.with_ctes(sq.ORDERS) + """
        SELECT make_timestamp(epoch_us(ts) - (epoch_us(ts) % 5000000) + 5000000) AS window_end, count(*) AS orders,
               CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS amount FROM orders GROUP BY 1"""

ORDER_AMOUNT_WINDOW_AVG_SQL = sq.with_ctes(sq.ORDERS) + """
        SELECT make_timestamp(epoch_us(ts) - (epoch_us(ts) % 5000000) + 5000000) AS window_end, count(*) AS orders,
               sum(amount) / count(*) AS avg_amount FROM orders GROUP BY 1"""

SMALLEST_ORDERS_PER_USER_SQL = sq.with_ctes(sq.ORDERS) + """
        SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY amount, seq) AS INTEGER) AS pos, seq, order_id, amount
        FROM orders WHERE user_id IS NOT NULL QUALIFY pos <= 2"""

SORTED_ORDER_LIMIT_SQL = sq.with_ctes(sq.ORDERS) + """
        SELECT CAST(row_number() OVER (ORDER BY user_id, amount DESC, seq) AS INTEGER) AS pos, seq, user_id, amount
        FROM orders WHERE user_id IS NOT NULL QUALIFY pos <= 3"""

ORDER_RUNNING_SUM_SQL = sq.with_ctes(sq.ORDERS) + """
        SELECT user_id, seq, row_number() OVER w AS rn, CAST(sum(CAST(amount AS DECIMAL(18,2))) OVER w AS DECIMAL(18,2)) AS amount
        FROM orders WHERE user_id IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY seq ROWS UNBOUNDED PRECEDING)"""

ORDER_CUMULATIVE_EVERY_N_SQL = sq.with_ctes(sq.ORDERS, """
        r AS (SELECT user_id, seq, row_number() OVER w AS rn, CAST(sum(CAST(amount AS DECIMAL(18,2))) OVER w AS DECIMAL(18,2)) AS amount
              FROM orders WHERE user_id IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY seq ROWS UNBOUNDED PRECEDING))""") + """
        SELECT * FROM r WHERE rn % 3 = 0"""

ORDER_COUNT_WINDOW_SUM_SQL = sq.with_ctes(sq.ORDERS, """
        r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY seq) AS rn FROM orders WHERE user_id IS NOT NULL)""") + """
        SELECT user_id, CAST((rn - 1) // 3 + 1 AS BIGINT) AS group_no, min(seq) AS first_seq, max(seq) AS last_seq,
               CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS amount
        FROM r GROUP BY 1, 2 HAVING count(*) = 3"""

ORDER_COUNT_WINDOW_AVG_SQL = sq.with_ctes(sq.ORDERS, """
        r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY seq) AS rn FROM orders WHERE user_id IS NOT NULL)""") + """
        SELECT user_id, CAST((rn - 1) // 3 + 1 AS BIGINT) AS group_no, max(seq) AS last_seq, avg(amount) AS avg_amount
        FROM r GROUP BY 1, 2 HAVING count(*) = 3"""

ORDER_SLIDING_COUNT_SUM_SQL = sq.with_ctes(sq.ORDERS, """
        r AS (SELECT user_id, seq, row_number() OVER w AS rn,
              CAST(sum(CAST(amount AS DECIMAL(18,2))) OVER (PARTITION BY user_id ORDER BY seq ROWS 2 PRECEDING) AS DECIMAL(18,2)) AS amount
              FROM orders WHERE user_id IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY seq))""") + """
        SELECT user_id, seq, rn, amount FROM r WHERE rn % 2 = 0"""
