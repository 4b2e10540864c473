"""Jobs over keyed readings (``key,epoch_millis`` lines from several lanes): lateness in all its forms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventkiln.functions.time import duration_us, from_micros, micros
from eventkiln.operators.ingest import Parsed, ingest_keyed_times
from eventkiln.operators.sequences import keyed_prefix_scan, order_buckets
from eventkiln.operators.watermark import bounded_watermark, is_late, lane_watermark
from eventkiln.operators.windows import sliding_count, tumbling_window
from eventkiln.plans import sqlparts as sq
from eventkiln.plans.behavior import gap_sessions
from eventkiln.sources.tables import read_table


def parse_readings(spark: SparkSession, base_dir: str) -> Parsed:
    return ingest_keyed_times(read_table(spark, base_dir, "key_time_lines"))


def key_time_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed keyed readings (rejects: ``parse_readings(...).rejects``)."""
    return parse_readings(spark, base_dir).valid


def audited_readings(spark: SparkSession, base_dir: str, size: str = "3 s", delay: str = "10 s") -> DataFrame:
    """Valid readings with their watermark, tumbling window and late flag."""
    r = key_time_ingest(spark, base_dir).select("seq", "key", "ts")
    raw = read_table(spark, base_dir, "key_time_lines").select("seq")
    wm = bounded_watermark(r, "ts", "seq", duration_us(delay), stats_from=raw)
    w = tumbling_window(wm, "ts", duration_us(size))
    return w.withColumn("late", is_late(F.col("window_end"), F.col("watermark")))


def key_time_watermarks(spark: SparkSession, base_dir: str, delay: str = "10 s") -> DataFrame:
    """The bounded-delay watermark seen by every valid reading."""
    r = key_time_ingest(spark, base_dir).select("seq", "ts")
    raw = read_table(spark, base_dir, "key_time_lines").select("seq")
    return bounded_watermark(r, "ts", "seq", duration_us(delay), stats_from=raw).select("seq", "ts", "watermark")


def on_time_window_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings per key and 3 s window, rows whose window had closed left out."""
    a = audited_readings(spark, base_dir).where(~F.col("late"))
    return a.groupBy("key", "window_end").agg(F.count(F.lit(1)).alias("n"))


def late_key_time_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The side output of the window counts: readings that arrived after their window closed."""
    a = audited_readings(spark, base_dir).where(F.col("late"))
    return a.select("seq", "key", "ts", "window_end", "watermark")


def grace_window_updates(spark: SparkSession, base_dir: str, grace: str = "2 s") -> DataFrame:
    """Label readings on-time, late update (within ``grace``) or dropped; updates carry the new count."""
    a = audited_readings(spark, base_dir)
    within = F.coalesce(micros("window_end") - F.lit(1000) + F.lit(duration_us(grace)) > micros("watermark"), F.lit(True))
    label = F.when(~F.col("late"), "on_time").when(within, "update").otherwise("dropped")
    labelled = a.withColumn("label", label)
    kept = F.when(F.col("label") != "dropped", 1).otherwise(0).cast("long")
    bucket = order_buckets(labelled, F.col("seq"), stats_from=read_table(spark, base_dir, "key_time_lines").select("seq"))
    counted = keyed_prefix_scan(labelled, ["key", "window_end"], [F.col("seq")], {"_n": ("sum", kept)}, bucket)
    return counted.select(
        "seq", "key", "window_end", "label", F.when(F.col("label") == "update", F.col("_n")).alias("count_after")
    )


def clock_watermark_counts(spark: SparkSession, base_dir: str, lag: str = "5 s", size: str = "10 s",
                           slide: str = "5 s") -> DataFrame:
    """Sliding window counts whose watermark is the arrival clock minus ``lag``."""
    r = key_time_ingest(spark, base_dir).select("key", "ts", "arrival_ts")
    cut = micros("arrival_ts") - F.lit(duration_us(lag)) + F.lit(1000)
    c = sliding_count(r, ["key"], "ts", duration_us(size), duration_us(slide), end_after=cut)
    return c.select("key", "window_end", "n")


def lane_watermarks(spark: SparkSession, base_dir: str, delay: str = "10 s", idle: str = "2 s") -> DataFrame:
    """Combined watermark over lanes: slowest active lane, idle lanes left out."""
    r = key_time_ingest(spark, base_dir).select("seq", "lane", "ts", "arrival_ts")
    w = lane_watermark(r, "lane", "ts", "arrival_ts", "seq", duration_us(delay), duration_us(idle))
    return w.select("seq", "lane", "watermark")


def key_time_window_lists(spark: SparkSession, base_dir: str, size: str = "3 s") -> DataFrame:
    """Reading times (epoch ms, ascending, ties kept) of every key per tumbling window."""
    r = tumbling_window(key_time_ingest(spark, base_dir).select("key", "ts"), "ts", duration_us(size))
    return r.groupBy("key", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_list(F.unix_millis("ts"))).alias("times")
    )


def arrival_time_counts(spark: SparkSession, base_dir: str, size: str = "10 s", slide: str = "5 s") -> DataFrame:
    """Readings per key in sliding windows of arrival time (event time ignored)."""
    r = key_time_ingest(spark, base_dir).select("key", "arrival_ts")
    c = sliding_count(r, ["key"], "arrival_ts", duration_us(size), duration_us(slide))
    return c.select("key", "window_end", "n")


def key_inactivity_counts(spark: SparkSession, base_dir: str, timeout: str = "5 s") -> DataFrame:
    """Per key, runs of readings each arriving less than ``timeout`` after the previous; emitted at last + timeout."""
    t_us = duration_us(timeout)
    r = key_time_ingest(spark, base_dir).select("seq", "key", "arrival_ts")
    s = gap_sessions(r, ["key"], "arrival_ts", "seq", t_us, inclusive_gap=False)
    out = s.groupBy("key", "session_no").agg(
        F.min_by("seq", F.struct("arrival_ts", "seq")).alias("first_seq"),
        F.count(F.lit(1)).alias("n"),
        F.max("arrival_ts").alias("_last"),
    )
    return out.select("key", "first_seq", "n", from_micros(micros("_last") + F.lit(t_us)).alias("emitted_at"))


# Expected results stated in SQL (DuckDB dialect over the raw tables); the tests compare each job with its SQL.

KEY_TIME_INGEST_SQL = sq.with_ctes(sq.READINGS) + " SELECT * FROM readings"

KEY_TIME_WATERMARKS_SQL = sq.with_ctes(sq.READINGS, sq.AUDIT) + " SELECT seq, ts, make_timestamp(wm) AS watermark FROM audit"

ON_TIME_WINDOW_COUNTS_SQL = sq.with_ctes(sq.READINGS, sq.AUDIT) + """
        SELECT key, make_timestamp(e) AS window_end, count(*) AS n FROM audit WHERE NOT late GROUP BY 1, 2"""

LATE_KEY_TIME_ROWS_SQL = sq.with_ctes(sq.READINGS, sq.AUDIT) + """
        SELECT seq, key, ts, make_timestamp(e) AS window_end, make_timestamp(wm) AS watermark FROM audit WHERE late"""

GRACE_WINDOW_UPDATES_SQL = sq.with_ctes(sq.READINGS, sq.AUDIT, """
        lab AS (SELECT *, CASE WHEN NOT late THEN 'on_time' WHEN e - 1000 + 2000000 > wm THEN 'update' ELSE 'dropped' END AS label
                FROM audit)""") + """
        SELECT seq, key, make_timestamp(e) AS window_end, label,
               CASE WHEN label = 'update' THEN sum(CASE WHEN label <> 'dropped' THEN 1 ELSE 0 END)
                    OVER (PARTITION BY key, e ORDER BY seq ROWS UNBOUNDED PRECEDING) END AS count_after FROM lab"""

CLOCK_WATERMARK_COUNTS_SQL = sq.with_ctes(sq.READINGS, """
        r AS (SELECT key, epoch_us(ts) AS t, epoch_us(arrival_ts) - 5000000 + 1000 AS cut FROM readings)""") + f"""
        SELECT key, make_timestamp(s + 10000000) AS window_end, count(*) AS n
        FROM {sq.sliding_starts('r', 'key', 't', 10000000, 5000000, 'cut')} x GROUP BY key, s"""

LANE_WATERMARKS_SQL = sq.with_ctes(sq.READINGS, """
        r AS (SELECT seq, lane, epoch_us(ts) AS t, epoch_us(arrival_ts) AS a FROM readings)""", """
        p AS (SELECT seq, lane, a,
              max(t) FILTER (WHERE lane = 0) OVER w AS m0, arg_max(a, seq) FILTER (WHERE lane = 0) OVER w AS l0,
              max(t) FILTER (WHERE lane = 1) OVER w AS m1, arg_max(a, seq) FILTER (WHERE lane = 1) OVER w AS l1,
              max(t) FILTER (WHERE lane = 2) OVER w AS m2, arg_max(a, seq) FILTER (WHERE lane = 2) OVER w AS l2,
              max(t) FILTER (WHERE lane = 3) OVER w AS m3, arg_max(a, seq) FILTER (WHERE lane = 3) OVER w AS l3
              FROM r WINDOW w AS (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))""") + """
        SELECT seq, lane, make_timestamp(least(
            CASE WHEN l0 >= a - 2000000 THEN m0 - 10000000 END, CASE WHEN l1 >= a - 2000000 THEN m1 - 10000000 END,
            CASE WHEN l2 >= a - 2000000 THEN m2 - 10000000 END, CASE WHEN l3 >= a - 2000000 THEN m3 - 10000000 END)) AS watermark
        FROM p"""

KEY_TIME_WINDOW_LISTS_SQL = sq.with_ctes(sq.READINGS) + """
        SELECT key, make_timestamp(epoch_us(ts) - (epoch_us(ts) % 3000000)) AS window_start,
               make_timestamp(epoch_us(ts) - (epoch_us(ts) % 3000000) + 3000000) AS window_end, count(*) AS n,
               list(epoch_ms(ts) ORDER BY ts) AS times FROM readings GROUP BY 1, 2, 3"""

ARRIVAL_TIME_COUNTS_SQL = sq.with_ctes(sq.READINGS, "r AS (SELECT key, epoch_us(arrival_ts) AS t FROM readings)") + f"""
        SELECT key, make_timestamp(s + 10000000) AS window_end, count(*) AS n
        FROM {sq.sliding_starts('r', 'key', 't', 10000000, 5000000, None)} x GROUP BY key, s"""

KEY_INACTIVITY_COUNTS_SQL = sq.with_ctes(sq.READINGS, """
        l AS (SELECT *, epoch_us(arrival_ts) AS a, lag(epoch_us(arrival_ts)) OVER (PARTITION BY key ORDER BY arrival_ts, seq) AS p
              FROM readings)""", """
        s AS (SELECT *, sum(CASE WHEN p IS NULL OR a - p >= 5000000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY key ORDER BY arrival_ts, seq ROWS UNBOUNDED PRECEDING) AS sn FROM l)""", """
        f AS (SELECT *, first_value(seq) OVER (PARTITION BY key, sn ORDER BY arrival_ts, seq) AS fs FROM s)""") + """
        SELECT key, any_value(fs) AS first_seq, count(*) AS n, make_timestamp(max(a) + 5000000) AS emitted_at
        FROM f GROUP BY key, sn"""
