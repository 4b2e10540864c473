"""Jobs over the web access log: parsing, hot pages, request volume, partitioning, lane batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventkiln.functions.time import duration_us, floor_to, from_micros, micros
from eventkiln.operators.ingest import Parsed, ingest_access_log
from eventkiln.operators.relational import hash_partition, sorted_limit, top_n_per_group
from eventkiln.operators.sequences import keyed_prefix_scan, order_buckets
from eventkiln.operators.watermark import bounded_watermark, is_late
from eventkiln.operators.window_ranks import top_per_window
from eventkiln.operators.windows import sliding_count, window_panes
from eventkiln.plans import sqlparts as sq
from eventkiln.sources.tables import read_table
from eventkiln.streaming.common import written


def parse_access(spark: SparkSession, base_dir: str, tz: str = "UTC") -> Parsed:
    return ingest_access_log(read_table(spark, base_dir, "access_lines"), tz)


def access_log_ingest(spark: SparkSession, base_dir: str, tz: str = "UTC") -> DataFrame:
    """Typed request rows of the access log (rejects: ``parse_access(...).rejects``)."""
    return parse_access(spark, base_dir, tz).valid


def rank_hot_pages(
    requests: DataFrame,
    size: str = "10 min",
    slide: str = "5 s",
    delay: str = "10 s",
    n: int = 3,
    panes: bool = True,
    stats_from: DataFrame | None = None,
) -> DataFrame:
    """Top ``n`` URLs per sliding window from typed requests (``seq, ts, url``).

    A request counts in a window only while the window is open: its watermark
    (greatest earlier event time minus ``delay``) must be below the window end
    minus 1 ms.  Ties rank by URL ascending.
    """
    size_us, slide_us, delay_us = duration_us(size), duration_us(slide), duration_us(delay)
    wm = bounded_watermark(requests.select("seq", "ts", "url"), "ts", "seq", delay_us, stats_from=stats_from)
    still_open = micros("watermark") + F.lit(1000)
    if panes:
        counted = window_panes(wm, ["url"], "ts", size_us, slide_us, end_after=still_open)
        return top_per_window(counted, "url", size_us, slide_us, n, name="views")
    counts = sliding_count(wm, ["url"], "ts", size_us, slide_us, end_after=still_open, panes=False, name="views")
    ranked = top_n_per_group(counts, ["window_end"], [F.col("views").desc(), F.col("url").asc()], n)
    return ranked.select("window_end", F.col("rank").cast("int"), "url", "views")


def hot_pages(spark: SparkSession, base_dir: str, size: str = "10 min", slide: str = "5 s",
              delay: str = "10 s", n: int = 3, panes: bool = True) -> DataFrame:
    """Top three URLs per ten-minute window sliding by five seconds, late rows dropped."""
    raw = read_table(spark, base_dir, "access_lines").select("seq")
    return rank_hot_pages(access_log_ingest(spark, base_dir), size, slide, delay, n, panes, stats_from=raw)


def first_access_requests(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """The first ``n`` valid requests in arrival order."""
    req = access_log_ingest(spark, base_dir).select("seq", "ts", "ip", "url")
    return sorted_limit(req, [F.col("seq").asc()], n).drop("pos")


def request_volume_sliding(spark: SparkSession, base_dir: str, size: str = "5 s", slide: str = "2 s") -> DataFrame:
    """Requests over the whole log per window of ``size`` sliding by ``slide``."""
    req = access_log_ingest(spark, base_dir).select("ts")
    return sliding_count(req, [], "ts", duration_us(size), duration_us(slide), name="requests")


def access_late_audit(spark: SparkSession, base_dir: str, size: str = "1 h", delay: str = "10 s") -> DataFrame:
    """Requests per window that came in time and after it had closed, with the longest way from event to arrival."""
    rows = access_log_ingest(spark, base_dir).select("seq", "arrival_ts", "ts")
    raw = read_table(spark, base_dir, "access_lines").select("seq")
    marked = bounded_watermark(rows, "ts", "seq", duration_us(delay), stats_from=raw)
    end = from_micros(floor_to(micros("ts"), duration_us(size)) + F.lit(duration_us(size)))
    marked = marked.withColumn("window_end", end).withColumn("is_late", is_late(F.col("window_end"), F.col("watermark")))
    lag = F.floor((micros("arrival_ts") - micros("ts")) / 1000).cast("long")
    return marked.groupBy("window_end").agg(
        F.count_if(~F.col("is_late")).alias("on_time"), F.count_if("is_late").alias("late"), F.max(lag).alias("max_lag_ms")
    )


def page_moves(requests: DataFrame, pause: str = "30 min", **bucket_kw) -> DataFrame:
    """How often visitors moved from one URL to the next: ``(from_url, to_url, moves)``, null outside a visit.

    ``requests`` has ``ip, user_id, ts, seq, url``. A visitor's request after more than ``pause`` starts a new visit. The
    request before is found by a scan that splits busy visitors into ranges of time. Every request counts as the end
    of its visit and takes that back from the one before, so a single pass finds starts, steps and ends.
    """
    bucket = order_buckets(requests, micros("ts"), **bucket_kw)
    here = F.struct("ts", "seq", "url")
    rows = keyed_prefix_scan(requests, ["ip", "user_id"], [F.col("ts"), F.col("seq")], {"_before": ("max", here)}, bucket, inclusive=False)
    follows = micros("ts") - micros("_before.ts") <= F.lit(duration_us(pause))
    came = rows.select("url", F.when(follows, F.col("_before.url")).alias("came_from"))
    nowhere = F.lit(None).cast("string")

    def move(source, target, n: int):
        return F.struct(source.alias("from_url"), target.alias("to_url"), F.lit(n).cast("long").alias("n"))

    url, before = F.col("url"), F.col("came_from")
    moves = F.array(move(before, url, 1), move(url, nowhere, 1), F.when(before.isNotNull(), move(before, nowhere, -1)))
    counted = came.select(F.inline(F.array_compact(moves))).groupBy("from_url", "to_url").agg(F.sum("n").alias("moves"))
    return counted.where("moves > 0")


def page_navigation_flow(spark: SparkSession, base_dir: str, pause: str = "30 min") -> DataFrame:
    """Where visits start, which page follows which, and where visits end; repeated deliveries count once."""
    rows = access_log_ingest(spark, base_dir).groupBy("ip", "user_id", "ts", "method", "url").agg(F.min("seq").alias("seq"))
    return page_moves(written(rows.drop("method"), "requests"), pause)


def access_hash_partition(spark: SparkSession, base_dir: str, n: int = 8) -> DataFrame:
    """Valid requests spread over ``n`` partitions by URL hash; equal URLs share a partition."""
    req = access_log_ingest(spark, base_dir).select("seq", "url")
    return hash_partition(req, n, ["url"]).select("seq", "url", F.col("partition").cast("int"))


def write_hash_partitioned(df: DataFrame, path: str, n: int, key: str) -> None:
    """Write ``df`` so that each of ``n`` hash partitions of ``key`` is one file set."""
    df.repartition(n, key).write.mode("overwrite").parquet(path)


def lane_batches(lines: DataFrame, n: int = 2, lane: str = "lane", order: str = "seq", **bucket_kw) -> DataFrame:
    """Cut each lane's rows, in ``order``, into consecutive groups of exactly ``n``.

    A short last group is held back (not emitted).  Row numbers per lane come
    from the split-key prefix scan, so a lane (a large share of all rows) is
    numbered by many tasks; groups are then formed by one aggregate per
    (lane, group).
    """
    bucket = order_buckets(lines, F.col(order), **bucket_kw)
    numbered = keyed_prefix_scan(lines.select(lane, order, "line"), [lane], [F.col(order)],
                                 {"_rn": ("sum", F.lit(1).cast("long"))}, bucket)
    grouped = numbered.groupBy(lane, ((F.col("_rn") - 1) / n).cast("long").alias("_g")).agg(
        F.count(F.lit(1)).alias("_size"),
        F.sort_array(F.collect_list(F.struct(order, "line"))).alias("_items"),
    )
    return grouped.where(F.col("_size") == n).select(
        lane,
        (F.col("_g") + 1).alias("batch_no"),
        F.col(f"_items.{order}").alias("seqs"),
        F.col("_items.line").alias("lines"),
    )


def access_lane_batches(spark: SparkSession, base_dir: str, n: int = 2) -> DataFrame:
    """Every access-log row, valid or not, buffered per lane into groups of ``n``."""
    return lane_batches(read_table(spark, base_dir, "access_lines").select("lane", "seq", "line"), n)


# Expected results stated in SQL (DuckDB dialect over the raw tables); the tests compare each job with its SQL.

ACCESS_LOG_INGEST_SQL = sq.with_ctes(sq.ACCESS) + " SELECT seq, lane, arrival_ts, ip, user_id, ts, method, url FROM access_valid"

HOT_PAGES_SQL = sq.with_ctes(sq.ACCESS, """
        wm AS (SELECT seq, url, epoch_us(ts) AS t,
               max(epoch_us(ts)) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 10000000 AS wm
               FROM access_valid)""", f"""
        cnt AS (SELECT s + 600000000 AS e, url, count(*) AS views FROM {sq.sliding_starts('wm', 'url', 't', 600000000, 5000000, 'wm + 1000')} x
                GROUP BY 1, 2)""") + """
        SELECT make_timestamp(e) AS window_end,
               CAST(row_number() OVER (PARTITION BY e ORDER BY views DESC, url ASC) AS INTEGER) AS rank, url, views
        FROM cnt QUALIFY rank <= 3"""

FIRST_ACCESS_REQUESTS_SQL = sq.with_ctes(sq.ACCESS) + " SELECT seq, ts, ip, url FROM access_valid ORDER BY seq LIMIT 3"

REQUEST_VOLUME_SLIDING_SQL = sq.with_ctes(sq.ACCESS, "r AS (SELECT epoch_us(ts) AS t FROM access_valid)") + f"""
        SELECT make_timestamp(s) AS window_start, make_timestamp(s + 5000000) AS window_end, count(*) AS requests
        FROM {sq.sliding_starts('r', '', 't', 5000000, 2000000, None)} x GROUP BY s"""

ACCESS_LANE_BATCHES_SQL = """
        WITH n AS (SELECT lane, seq, line, row_number() OVER (PARTITION BY lane ORDER BY seq) AS rn FROM access_lines),
        g AS (SELECT lane, (rn - 1) // 2 + 1 AS batch_no, list(seq ORDER BY seq) AS seqs, list(line ORDER BY seq) AS lines,
              count(*) AS c FROM n GROUP BY 1, 2)
        SELECT lane, CAST(batch_no AS BIGINT) AS batch_no, seqs, lines FROM g WHERE c = 2"""

ACCESS_LATE_AUDIT_SQL = sq.with_ctes(sq.ACCESS, """
        m AS (SELECT arrival_ts, ts, epoch_us(ts) - (epoch_us(ts) % 3600000000) + 3600000000 AS e,
              max(epoch_us(ts)) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 10000000 AS wm FROM access_valid)""") + """
        SELECT make_timestamp(e) AS window_end, count(*) FILTER (WHERE wm IS NULL OR e - 1000 > wm) AS on_time,
               count(*) FILTER (WHERE e - 1000 <= wm) AS late,
               max(CAST(floor((epoch_us(arrival_ts) - epoch_us(ts)) / 1000) AS BIGINT)) AS max_lag_ms FROM m GROUP BY e"""

PAGE_NAVIGATION_FLOW_SQL = sq.with_ctes(sq.ACCESS, """
        r AS (SELECT ip, user_id, ts, method, url, min(seq) AS seq FROM access_valid GROUP BY ALL)""", """
        l AS (SELECT url, epoch_us(ts) AS t, lag(url) OVER w AS pu, lag(epoch_us(ts)) OVER w AS pt, lead(epoch_us(ts)) OVER w AS nt
              FROM r WINDOW w AS (PARTITION BY ip, user_id ORDER BY ts, seq))""", """
        m AS (SELECT CASE WHEN t - pt <= 1800000000 THEN pu END AS from_url, url AS to_url FROM l
              UNION ALL SELECT url, NULL FROM l WHERE nt IS NULL OR nt - t > 1800000000)""") + """
        SELECT from_url, to_url, count(*) AS moves FROM m GROUP BY 1, 2"""
