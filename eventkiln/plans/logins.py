"""Jobs over login attempts: repeated-failure detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventkiln.functions.time import duration_us, micros, utc_date
from eventkiln.operators.graph import connected_components
from eventkiln.operators.sequences import match_sequence, order_buckets
from eventkiln.operators.watermark import bounded_watermark
from eventkiln.plans import sqlparts as sq
from eventkiln.sources.tables import read_table
from eventkiln.streaming.common import written


def on_time_logins(logins: DataFrame, delay: str = "3 s") -> DataFrame:
    """Logins with a time that are not behind the watermark (greatest earlier time minus ``delay``)."""
    timed = logins.where(F.col("ts").isNotNull())
    wm = bounded_watermark(timed, "ts", "seq", duration_us(delay))
    return wm.where(F.col("watermark").isNull() | (micros("ts") >= micros("watermark"))).drop("watermark")


def failure_runs(logins: DataFrame, k: int = 3, delay: str = "3 s") -> DataFrame:
    """Every ``k`` adjacent failed logins of one user in (ts, seq) order; matches overlap."""
    kept = on_time_logins(logins.select("seq", "user_id", "event_type", "ts"), delay)
    fail = F.coalesce(F.col("event_type") == "fail", F.lit(False))
    bucket = order_buckets(kept, micros("ts"))
    return match_sequence(kept, ["user_id"], ["ts", "seq"], [fail] * k, bucket, ["user_id", "ts", "seq"])


def login_failure_alerts(spark: SparkSession, base_dir: str, delay: str = "3 s") -> DataFrame:
    """Three consecutive failed logins of one user in event-time order, late rows ignored."""
    m = failure_runs(read_table(spark, base_dir, "login_events"), 3, delay)
    return m.select(
        F.col("step0_user_id").alias("user_id"),
        F.col("step0_ts").alias("first_ts"),
        F.col("step1_ts").alias("second_ts"),
        F.col("step2_ts").alias("third_ts"),
        F.col("step0_seq").alias("first_seq"),
        F.col("step1_seq").alias("second_seq"),
        F.col("step2_seq").alias("third_seq"),
    )


def linked_accounts(logins: DataFrame) -> DataFrame:
    """Groups of accounts joined by logins from one address on one UTC day, directly or through others.

    Returns ``user_id, group_id, accounts`` for accounts with a link; a group is named by its smallest account. Accounts
    of an address and day are linked to the smallest of them only, which joins the same groups with far fewer links.
    """
    place = ["ip", "day"]
    seen = written(logins.where("ip IS NOT NULL AND ts IS NOT NULL").select("user_id", "ip", utc_date("ts").alias("day")).distinct(), "logins")
    links = seen.join(seen.groupBy(*place).agg(F.min("user_id").alias("b")), place).select(F.col("user_id").alias("a"), "b")
    groups = connected_components(links).toDF("user_id", "group_id")
    return groups.join(groups.groupBy("group_id").agg(F.count("*").alias("accounts")), "group_id").select("user_id", "group_id", "accounts")


def linked_login_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Connected accounts of the login log, for fraud review."""
    return linked_accounts(read_table(spark, base_dir, "login_events"))


# Expected results stated in SQL (DuckDB dialect over the raw tables); the tests compare each job with its SQL.

LOGIN_FAILURE_ALERTS_SQL = """
        WITH t AS (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 3 SECOND AS wm
                   FROM login_events WHERE ts IS NOT NULL),
        k AS (SELECT * FROM t WHERE wm IS NULL OR ts >= wm),
        l AS (SELECT user_id, ts, seq, coalesce(event_type = 'fail', false) AS f,
              lag(ts, 2) OVER w AS ts0, lag(seq, 2) OVER w AS seq0, coalesce(lag(event_type = 'fail', 2) OVER w, false) AS f0,
              lag(ts, 1) OVER w AS ts1, lag(seq, 1) OVER w AS seq1, coalesce(lag(event_type = 'fail', 1) OVER w, false) AS f1
              FROM k WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq))
        SELECT user_id, make_timestamp(epoch_us(ts0)) AS first_ts, make_timestamp(epoch_us(ts1)) AS second_ts,
               make_timestamp(epoch_us(ts)) AS third_ts, seq0 AS first_seq, seq1 AS second_seq, seq AS third_seq
        FROM l WHERE f AND f0 AND f1"""

LINKED_LOGIN_ACCOUNTS_SQL = """
        WITH RECURSIVE s AS (SELECT DISTINCT user_id, ip, CAST(ts AS DATE) AS day FROM login_events WHERE ip IS NOT NULL AND ts IS NOT NULL),
        e AS (SELECT user_id AS a, min(user_id) OVER (PARTITION BY ip, day) AS b FROM s),
        b AS (SELECT a, b FROM e UNION SELECT b, a FROM e),
        reach AS (SELECT a, b FROM b UNION SELECT r.a, b.b FROM reach r JOIN b ON r.b = b.a)
        SELECT a AS user_id, min(b) AS group_id, count(*) AS accounts FROM reach GROUP BY a HAVING count(*) > 1"""
