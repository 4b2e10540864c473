"""Jobs that bring several feeds together by user."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventkiln.plans import sqlparts as sq
from eventkiln.plans.behavior import behavior_ingest, is_behavior
from eventkiln.plans.clicks import ad_click_ingest
from eventkiln.plans.orders import exact_sum, order_log_ingest


def _records(rows: DataFrame) -> DataFrame:
    """Each record once, however often it was delivered."""
    return rows.drop("seq", "arrival_ts").distinct()


def profile_users(clicks: DataFrame, events: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per user of any feed: when seen, how active, the category viewed most and the money spent.

    Shop events are first counted per user and category. All feeds then meet in one grouping by user, so no feed is
    joined to another, and a busy user is summed up before the shuffle.
    """
    seen = [F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")]
    by_category = _records(events).groupBy("user_id", "category_id").agg(*seen, F.count_if(is_behavior("P")).alias("views"))
    likes = F.when(F.col("views") > 0, F.struct((-F.col("views")).alias("rank"), "category_id"))
    one, moment = F.lit(1).cast("long"), [F.col("ts").alias("first_ts"), F.col("ts").alias("last_ts")]
    feeds = by_category.select("user_id", "first_ts", "last_ts", "views", likes.alias("likes"))
    feeds = feeds.unionByName(_records(clicks).select("user_id", *moment, one.alias("ad_clicks")), allowMissingColumns=True)
    bought = _records(orders).where("user_id IS NOT NULL").select("user_id", *moment, one.alias("orders"), "amount")
    feeds = feeds.unionByName(bought, allowMissingColumns=True)

    def total(name: str):
        return F.coalesce(F.sum(name), F.lit(0)).alias(name)

    return feeds.groupBy("user_id").agg(
        F.min("first_ts").alias("first_seen"), F.max("last_ts").alias("last_seen"), total("ad_clicks"), total("views"),
        F.min("likes")["category_id"].alias("favourite_category"), total("orders"),
        F.coalesce(exact_sum("amount"), F.lit(0.0)).alias("amount"),
    )


def user_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profiles of all users seen in ad clicks, shop behaviour or orders."""
    return profile_users(ad_click_ingest(spark, base_dir), behavior_ingest(spark, base_dir), order_log_ingest(spark, base_dir))


# Expected results stated in SQL (DuckDB dialect over the raw tables); the tests compare each job with its SQL.

USER_PROFILES_SQL = sq.with_ctes(sq.CLICKS, sq.BEHAVIOR, sq.ORDERS, """
        c AS (SELECT DISTINCT user_id, ad_id, province, city, ts FROM clicks)""", """
        b AS (SELECT DISTINCT user_id, product_id, category_id, behavior, ts, session_id FROM behavior)""", """
        o AS (SELECT DISTINCT order_id, user_id, amount, ts FROM orders WHERE user_id IS NOT NULL)""", """
        u AS (SELECT user_id, min(ts) AS first_seen, max(ts) AS last_seen
              FROM (SELECT user_id, ts FROM c UNION ALL SELECT user_id, ts FROM b UNION ALL SELECT user_id, ts FROM o) GROUP BY 1)""", """
        nc AS (SELECT user_id, count(*) AS ad_clicks FROM c GROUP BY 1)""", """
        nv AS (SELECT user_id, category_id, count(*) AS n FROM b WHERE upper(behavior) = 'P' GROUP BY 1, 2)""", """
        v AS (SELECT user_id, sum(n) AS views, first(category_id ORDER BY n DESC, category_id) AS favourite FROM nv GROUP BY 1)""", """
        p AS (SELECT user_id, count(*) AS orders, sum(amount) AS amount FROM o GROUP BY 1)""") + """
        SELECT user_id, first_seen, last_seen, coalesce(ad_clicks, 0) AS ad_clicks, coalesce(views, 0) AS views,
               favourite AS favourite_category, coalesce(orders, 0) AS orders, coalesce(amount, 0) AS amount
        FROM u LEFT JOIN nc USING (user_id) LEFT JOIN v USING (user_id) LEFT JOIN p USING (user_id)"""
