"""Jobs over the ad click feed: daily cap with alerts, province counts and rankings, dedup, first clicks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventkiln.functions.time import duration_us, micros, utc_date
from eventkiln.operators.ingest import Parsed, ingest_ad_clicks
from eventkiln.operators.relational import top_n_per_group
from eventkiln.operators.sequences import keyed_prefix_scan, latest_before, order_buckets
from eventkiln.operators.watermark import bounded_watermark
from eventkiln.operators.windows import sliding_count, tumbling_window
from eventkiln.plans import sqlparts as sq
from eventkiln.plans.orders import exact_sum, order_log_ingest
from eventkiln.sources.tables import read_table
from eventkiln.streaming.common import run_folder


def parse_clicks(spark: SparkSession, base_dir: str) -> Parsed:
    return ingest_ad_clicks(read_table(spark, base_dir, "ad_click_lines"))


def ad_click_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed ad clicks (rejects: ``parse_clicks(...).rejects``)."""
    return parse_clicks(spark, base_dir).valid


def daily_cap(clicks: DataFrame, keys: list[str], limit: int = 100, **bucket_kw) -> DataFrame:
    """Number clicks per (keys, UTC day) in seq order and tag them.

    Adds ``day``, ``rn`` and ``outcome``: ``pass`` for the first ``limit``,
    ``alert`` for the next one (the group's single alert), ``drop`` after.
    Groups are split into seq buckets, so one burst-clicking user does not
    land in one task.
    """
    with_day = clicks.withColumn("day", utc_date("ts"))
    bucket = order_buckets(with_day, F.col("seq"), **bucket_kw)
    numbered = keyed_prefix_scan(with_day, [*keys, "day"], [F.col("seq")], {"rn": ("sum", F.lit(1).cast("long"))}, bucket)
    outcome = F.when(F.col("rn") <= limit, "pass").when(F.col("rn") == limit + 1, "alert").otherwise("drop")
    return numbered.withColumn("outcome", outcome)


def ad_click_blacklist(spark: SparkSession, base_dir: str, limit: int = 100) -> DataFrame:
    """One alert per (user, ad, UTC day) with more than ``limit`` clicks; ``clicks`` counts all of them."""
    clicks = ad_click_ingest(spark, base_dir).select("seq", "user_id", "ad_id", "ts")
    raw = read_table(spark, base_dir, "ad_click_lines").select("seq")
    capped = daily_cap(clicks, ["user_id", "ad_id"], limit, stats_from=raw)
    alert_seq = F.max(F.when(F.col("outcome") == "alert", F.col("seq"))).alias("alert_seq")
    return capped.groupBy("user_id", "ad_id", "day").agg(alert_seq, F.count(F.lit(1)).alias("clicks")).where("alert_seq IS NOT NULL")


def ad_click_province_counts(spark: SparkSession, base_dir: str, limit: int = 100, size: str = "1 h",
                             slide: str = "5 s", delay: str = "10 s", panes: bool = True) -> DataFrame:
    """Capped clicks per province per sliding window, late clicks dropped."""
    clicks = ad_click_ingest(spark, base_dir).select("seq", "user_id", "ad_id", "province", "ts")
    raw = read_table(spark, base_dir, "ad_click_lines").select("seq")
    wm = bounded_watermark(clicks, "ts", "seq", duration_us(delay), stats_from=raw)
    passed = daily_cap(wm, ["user_id", "ad_id"], limit, stats_from=raw).where(F.col("outcome") == "pass")
    counts = sliding_count(passed, ["province"], "ts", duration_us(size), duration_us(slide),
                           end_after=micros("watermark") + F.lit(1000), panes=panes, name="clicks")
    return counts.select("window_end", "province", "clicks")


def province_top_ads(spark: SparkSession, base_dir: str, limit: int = 100, n: int = 3) -> DataFrame:
    """Top ``n`` ads per province and UTC hour by capped clicks (ties by ad id)."""
    clicks = ad_click_ingest(spark, base_dir).select("seq", "user_id", "ad_id", "province", "ts")
    raw = read_table(spark, base_dir, "ad_click_lines").select("seq")
    passed = daily_cap(clicks, ["user_id", "ad_id"], limit, stats_from=raw).where(F.col("outcome") == "pass")
    hourly = tumbling_window(passed, "ts", duration_us("1 h")).groupBy("window_end", "province", "ad_id").agg(
        F.count(F.lit(1)).alias("clicks")
    )
    top = top_n_per_group(hourly, ["window_end", "province"], [F.col("clicks").desc(), F.col("ad_id").asc()], n)
    return top.select("window_end", "province", F.col("rank").cast("int"), "ad_id", "clicks")


def credit_orders(orders: DataFrame, clicks: DataFrame, lookback: str = "24 h", **bucket_kw) -> DataFrame:
    """Every order with ``click_seq`` and ``ad_id`` of the last ad its user clicked within ``lookback`` before it, or nulls."""
    found = latest_before(orders, clicks.select("user_id", "ts", "seq", "ad_id"), ["user_id"], "ts", "seq", duration_us(lookback), "_click", **bucket_kw)
    return found.select(*orders.columns, F.col("_click.seq").alias("click_seq"), F.col("_click.ad_id").alias("ad_id"))


def ad_revenue_attribution(spark: SparkSession, base_dir: str, lookback: str = "24 h") -> DataFrame:
    """Clicks, credited orders and their revenue per ad; orders without a click stand under a null ad.

    The orders with their credited clicks are written to a table of their own first.
    """
    clicks = ad_click_ingest(spark, base_dir)
    path = run_folder(spark, "credited-orders")
    credit_orders(order_log_ingest(spark, base_dir), clicks, lookback).write.parquet(path)
    earned = spark.read.parquet(path).groupBy("ad_id").agg(F.count("*").alias("orders"), exact_sum("amount").alias("amount"))
    shown = clicks.groupBy("ad_id").agg(F.count("*").alias("clicks"))
    both = shown.join(earned, "ad_id", "full")
    return both.select("ad_id", *[F.coalesce(c, F.lit(0)).cast(t).alias(c) for c, t in (("clicks", "long"), ("orders", "long"), ("amount", "double"))])


def distinct_ad_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct parsed click (user, ad, province, city, ts) once."""
    return ad_click_ingest(spark, base_dir).select("user_id", "ad_id", "province", "city", "ts").distinct()


def first_clicks_per_ad(spark: SparkSession, base_dir: str, n: int = 2) -> DataFrame:
    """The first ``n`` valid clicks of every ad in arrival order."""
    clicks = ad_click_ingest(spark, base_dir).select("seq", "ad_id", "user_id", "ts")
    top = top_n_per_group(clicks, ["ad_id"], [F.col("seq").asc()], n, rank="pos")
    return top.select("ad_id", F.col("pos").cast("int"), "seq", "user_id", "ts")


# Expected results stated in SQL (DuckDB dialect over the raw tables); the tests compare each job with its SQL.

AD_CLICK_INGEST_SQL = sq.with_ctes(sq.CLICKS) + " SELECT seq, arrival_ts, user_id, ad_id, province, city, ts FROM clicks"

AD_CLICK_BLACKLIST_SQL = sq.with_ctes(sq.CLICKS, sq.CAPPED) + """
        SELECT user_id, ad_id, day, max(CASE WHEN rn = 101 THEN seq END) AS alert_seq, count(*) AS clicks
        FROM capped GROUP BY 1, 2, 3 HAVING count(*) > 100"""

AD_CLICK_PROVINCE_COUNTS_SQL = sq.with_ctes(sq.CLICKS, """
        cw AS (SELECT *, max(epoch_us(ts)) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 10000000 AS wm
               FROM clicks)""", """
        cc AS (SELECT *, epoch_us(ts) AS t,
               row_number() OVER (PARTITION BY user_id, ad_id, CAST(ts AS DATE) ORDER BY seq) AS rn FROM cw)""",
        "passed AS (SELECT province, t, wm FROM cc WHERE rn <= 100)") + f"""
        SELECT make_timestamp(s + 3600000000) AS window_end, province, count(*) AS clicks
        FROM {sq.sliding_starts('passed', 'province', 't', 3600000000, 5000000, 'wm + 1000')} x GROUP BY s, province"""

PROVINCE_TOP_ADS_SQL = sq.with_ctes(sq.CLICKS, sq.CAPPED, """
        h AS (SELECT epoch_us(ts) - (epoch_us(ts) % 3600000000) + 3600000000 AS e, province, ad_id, count(*) AS clicks
              FROM capped WHERE rn <= 100 GROUP BY 1, 2, 3)""") + """
        SELECT make_timestamp(e) AS window_end, province,
               CAST(row_number() OVER (PARTITION BY e, province ORDER BY clicks DESC, ad_id) AS INTEGER) AS rank, ad_id, clicks
        FROM h QUALIFY rank <= 3"""

AD_REVENUE_ATTRIBUTION_SQL = sq.with_ctes(sq.CLICKS, sq.ORDERS, """
        credited AS (SELECT o.seq, any_value(o.amount) AS amount, arg_max(c.ad_id, (c.ts, c.seq)) AS ad_id
                     FROM orders o LEFT JOIN clicks c ON c.user_id = o.user_id AND c.ts BETWEEN o.ts - INTERVAL 24 HOUR AND o.ts GROUP BY o.seq)""", """
        shown AS (SELECT ad_id, count(*) AS clicks FROM clicks GROUP BY 1)""", """
        earned AS (SELECT ad_id, count(*) AS orders, sum(amount) AS amount FROM credited GROUP BY 1)""") + """
        SELECT coalesce(s.ad_id, e.ad_id) AS ad_id, coalesce(clicks, 0) AS clicks, coalesce(orders, 0) AS orders, coalesce(amount, 0) AS amount
        FROM shown s FULL JOIN earned e ON e.ad_id = s.ad_id"""

DISTINCT_AD_CLICKS_SQL = sq.with_ctes(sq.CLICKS) + " SELECT DISTINCT user_id, ad_id, province, city, ts FROM clicks"

FIRST_CLICKS_PER_AD_SQL = sq.with_ctes(sq.CLICKS) + """
        SELECT ad_id, CAST(row_number() OVER (PARTITION BY ad_id ORDER BY seq) AS INTEGER) AS pos, seq, user_id, ts
        FROM clicks QUALIFY pos <= 2"""
