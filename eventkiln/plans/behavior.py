"""Jobs over shop behaviour: hourly unique visitors (exact, bitmap, sketch), sessions, view/buy join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventkiln.functions.hashing import bitmap_offset
from eventkiln.functions.time import duration_us, from_micros, micros, utc_date
from eventkiln.operators.ingest import Parsed, ingest_user_behavior
from eventkiln.operators.relational import top_n_per_group
from eventkiln.operators.sequences import keyed_prefix_scan, order_buckets
from eventkiln.operators.sketches import bloom_blocks, bloom_build, bloom_probe
from eventkiln.operators.watermark import bounded_watermark, is_late
from eventkiln.operators.windows import tumbling_window
from eventkiln.plans import sqlparts as sq
from eventkiln.plans.clicks import ad_click_ingest
from eventkiln.sources.tables import read_table
from eventkiln.streaming.common import written


def parse_behavior(spark: SparkSession, base_dir: str) -> Parsed:
    return ingest_user_behavior(read_table(spark, base_dir, "behavior_lines"))


def behavior_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed behaviour events (rejects: ``parse_behavior(...).rejects``)."""
    return parse_behavior(spark, base_dir).valid


def is_behavior(code: str) -> Column:
    """Behaviour equal to ``code`` ignoring case."""
    return F.upper(F.col("behavior")) == F.lit(code.upper())


def counted_page_views(spark: SparkSession, base_dir: str, size: str = "1 h", delay: str = "10 s") -> DataFrame:
    """Page views that count in their tumbling window: watermark over all valid rows, late views dropped.

    Returns ``seq, user_id, ts, window_end``.
    """
    events = behavior_ingest(spark, base_dir).select("seq", "user_id", "ts", "behavior")
    raw = read_table(spark, base_dir, "behavior_lines").select("seq")
    wm = bounded_watermark(events, "ts", "seq", duration_us(delay), stats_from=raw)
    views = tumbling_window(wm.where(is_behavior("P")), "ts", duration_us(size))
    return views.where(~is_late(F.col("window_end"), F.col("watermark"))).select("seq", "user_id", "ts", "window_end")


def hourly_uv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct users with counted page views per UTC hour."""
    v = counted_page_views(spark, base_dir)
    return v.groupBy("window_end").agg(F.count_distinct("user_id").alias("uv"))


def hourly_uv_approx(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct users per UTC hour through a HyperLogLog++ sketch.

    Sketch registers merge by maximum, so the estimate does not depend on how
    rows are spread over tasks, and partial sketches shuffle instead of ids.
    """
    v = counted_page_views(spark, base_dir)
    return v.groupBy("window_end").agg(F.approx_count_distinct("user_id", rsd).alias("uv"))


def visitor_bitmap_offsets(spark: SparkSession, base_dir: str, bits: int = 28, multiplier: int = 78) -> DataFrame:
    """Bitmap offset of every distinct visitor id."""
    users = behavior_ingest(spark, base_dir).select("user_id").distinct()
    return users.select("user_id", bitmap_offset(F.col("user_id"), bits, multiplier).alias("offset"))


def hourly_uv_bitmap(spark: SparkSession, base_dir: str, bits: int = 28, multiplier: int = 78) -> DataFrame:
    """Running bitmap visitor count per hour, one row per counted page view.

    ``uv`` is the number of distinct bitmap offsets among the window's counted
    views up to this one in seq order.  The first view of each (window, offset)
    sets a bit; the running count of such firsts per window is a prefix scan
    split into seq buckets, so a busy hour is not one task.
    """
    v = counted_page_views(spark, base_dir).withColumn("offset", bitmap_offset(F.col("user_id"), bits, multiplier))
    firsts = v.groupBy("window_end", "offset").agg(F.min("seq").alias("seq")).select("seq", F.lit(1).cast("long").alias("_first"))
    flagged = v.join(firsts, "seq", "left").select("seq", "window_end", F.coalesce("_first", F.lit(0).cast("long")).alias("_first"))
    bucket = order_buckets(flagged, F.col("seq"), stats_from=read_table(spark, base_dir, "behavior_lines").select("seq"))
    scanned = keyed_prefix_scan(flagged, ["window_end"], [F.col("seq")], {"uv": ("sum", F.col("_first"))}, bucket)
    return scanned.select("seq", "window_end", "uv")


def uv_bitmap_error(spark: SparkSession, base_dir: str, bits: int = 28, multiplier: int = 78) -> DataFrame:
    """Per hour, exact visitors against bitmap visitors and the number lost to collisions."""
    v = counted_page_views(spark, base_dir).withColumn("offset", bitmap_offset(F.col("user_id"), bits, multiplier))
    out = v.groupBy("window_end").agg(
        F.count_distinct("user_id").alias("uv_exact"), F.count_distinct("offset").alias("uv_bitmap")
    )
    return out.withColumn("lost", F.col("uv_exact") - F.col("uv_bitmap"))


def bloom_user_membership(spark: SparkSession, base_dir: str, fpp: float = 0.0001) -> DataFrame:
    """Probe shop visitors against a Bloom filter of clicking users; exact membership alongside."""
    build = ad_click_ingest(spark, base_dir).select("user_id").distinct()
    probes = behavior_ingest(spark, base_dir).select("user_id").distinct()
    blocks = bloom_blocks(build.count(), fpp)
    probed = bloom_probe(probes, "user_id", bloom_build(build, "user_id", blocks), blocks)
    exact = build.select("user_id", F.lit(True).alias("in_build"))
    return probed.join(exact, "user_id", "left").select(
        "user_id", F.coalesce("in_build", F.lit(False)).alias("in_build"), "might_contain"
    )


def view_buy_window_join(spark: SparkSession, base_dir: str, size: str = "5 s") -> DataFrame:
    """Every (page view, purchase) of one user in the same tumbling window."""
    ev = tumbling_window(behavior_ingest(spark, base_dir).select("seq", "user_id", "ts", "behavior"), "ts", duration_us(size))
    views = ev.where(is_behavior("P")).select("user_id", "window_end", F.col("seq").alias("view_seq"))
    buys = ev.where(is_behavior("B")).select("user_id", "window_end", F.col("seq").alias("buy_seq"))
    return views.join(buys, ["user_id", "window_end"], "inner").select("user_id", "window_end", "view_seq", "buy_seq")


def session_funnel_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions per day that viewed a page, then filled the cart, then bought; each step at or after the one before.

    Each step is a grouped minimum, so a session of any length is one row after the partial aggregate.
    """
    rows = behavior_ingest(spark, base_dir).select("user_id", F.coalesce("session_id", F.lit("")).alias("session_id"), F.upper("behavior").alias("step"), "ts")
    keys = ["user_id", "session_id"]
    views = rows.where("step = 'P'").groupBy(*keys).agg(F.min("ts").alias("view_ts"))
    carts = rows.where("step = 'C'").join(views, keys).where("ts >= view_ts").groupBy(*keys).agg(F.min("ts").alias("cart_ts"))
    buys = rows.where("step = 'B'").join(carts, keys).where("ts >= cart_ts").groupBy(*keys).agg(F.min("ts").alias("buy_ts"))
    steps = views.join(carts, keys, "left").join(buys, keys, "left")
    return steps.groupBy(F.to_date("view_ts").alias("day")).agg(
        F.count("view_ts").alias("viewed"), F.count("cart_ts").alias("carted"), F.count("buy_ts").alias("bought")
    )


def pairs_in_common(members: DataFrame, groups: list[str], item: str, block: int = 256) -> DataFrame:
    """``(a, b, common)``: in how many groups items ``a < b`` occur together, from distinct ``members``.

    Groups of more than ``block`` items are dealt to several tasks: each takes a part of the items and meets all others.
    Pairs are counted before they are shuffled.
    """
    parts = members.groupBy(*groups).agg(F.ceil(F.count("*") / block).cast("int").alias("_parts")).where("_parts > 0")
    sized = members.join(parts, groups)
    first = sized.select(*groups, F.col(item).alias("a"), F.pmod(F.xxhash64(item), F.col("_parts")).cast("int").alias("_part"))
    every = F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)).alias("_part")
    second = sized.select(*groups, F.col(item).alias("b"), every)
    return first.join(second, [*groups, "_part"]).where("a < b").groupBy("a", "b").agg(F.count("*").alias("common"))


def viewed_together(views: DataFrame, n: int = 10, block: int = 256) -> DataFrame:
    """Per product, the ``n`` others seen in most of its sessions; of equals the one with fewer sessions, then the smaller id.

    ``views`` has ``user_id, session_id, product_id``; a session counts once however often it viewed a product.
    """
    seen = written(views.distinct(), "session-products")
    sessions = seen.groupBy("product_id").agg(F.count("*").alias("sessions"))
    pairs = written(pairs_in_common(seen, ["user_id", "session_id"], "product_id", block), "product-pairs")
    both = pairs.toDF("product_id", "also_viewed", "common").union(pairs.select("b", "a", "common"))
    sized = both.join(sessions.toDF("also_viewed", "_others"), "also_viewed")
    order = [F.col("common").desc(), F.col("_others").asc(), F.col("also_viewed").asc()]
    best = top_n_per_group(sized, ["product_id"], order, n).join(sessions, "product_id")
    return best.select("product_id", F.col("rank").cast("int"), "also_viewed", "common", (F.col("common") / F.col("sessions")).alias("share"))


def also_viewed_products(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The shop's "others also viewed" list: up to ``n`` products for every product seen with another."""
    views = behavior_ingest(spark, base_dir).where(is_behavior("P"))
    return viewed_together(views.select("user_id", F.coalesce("session_id", F.lit("")).alias("session_id"), "product_id"), n)


def visitor_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Of the visitors first seen on a day, how many viewed a page on each later day.

    A visitor is reduced to the set of days with a view, which the calendar bounds, before the only large shuffle.
    """
    views = behavior_ingest(spark, base_dir).where(is_behavior("P"))
    visitors = views.groupBy("user_id").agg(F.collect_set(utc_date("ts")).alias("days"))
    visits = visitors.select(F.array_min("days").alias("cohort"), F.explode("days").alias("day"))
    counts = visits.groupBy("cohort", F.date_diff("day", "cohort").alias("days_later")).agg(F.count("*").alias("visitors"))
    cohort_size = F.max(F.when(F.col("days_later") == 0, F.col("visitors"))).over(Window.partitionBy("cohort"))
    return counts.select("cohort", "days_later", "visitors", (F.col("visitors") / cohort_size).alias("share"))


def gap_sessions(
    df: DataFrame,
    keys: list[str],
    ts: str,
    order: str,
    gap_us: int,
    inclusive_gap: bool = True,
    **bucket_kw,
) -> DataFrame:
    """Number sessions per key: a new session starts when the previous row is more than ``gap_us`` earlier.

    With ``inclusive_gap`` false, a gap of exactly ``gap_us`` also starts a new
    session.  Adds ``session_no``.  Both the previous time (an exclusive running
    maximum in (ts, order) order) and the session number (a running count of
    starts) are split-key prefix scans, bucketed by time ranges.
    """
    bucket = order_buckets(df, micros(ts), **bucket_kw)
    order_cols = [F.col(ts), F.col(order)]
    prev = keyed_prefix_scan(df, keys, order_cols, {"_prev": ("max", F.col(ts))}, bucket, inclusive=False)
    gap = micros(ts) - micros("_prev")
    starts = F.col("_prev").isNull() | ((gap > gap_us) if inclusive_gap else (gap >= gap_us))
    flagged = prev.withColumn("_start", starts.cast("long"))
    return keyed_prefix_scan(flagged, keys, order_cols, {"session_no": ("sum", F.col("_start"))}, bucket).drop("_prev", "_start")


def user_behavior_sessions(spark: SparkSession, base_dir: str, gap: str = "5 s") -> DataFrame:
    """Sessions of each user's events separated by more than ``gap`` of inactivity."""
    gap_us = duration_us(gap)
    ev = behavior_ingest(spark, base_dir).select("seq", "user_id", "ts", "behavior")
    s = gap_sessions(ev, ["user_id"], "ts", "seq", gap_us)
    out = s.groupBy("user_id", "session_no").agg(
        F.min("ts").alias("session_start"),
        F.max("ts").alias("_last"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(is_behavior("P")).alias("views"),
    )
    return out.select(
        "user_id", "session_start", from_micros(micros("_last") + F.lit(gap_us)).alias("session_end"), "events", "views"
    )


# Expected results stated in SQL (DuckDB dialect over the raw tables); the tests compare each job with its SQL.

BEHAVIOR_INGEST_SQL = sq.with_ctes(sq.BEHAVIOR) + " SELECT * FROM behavior"

HOURLY_UV_SQL = sq.with_ctes(sq.BEHAVIOR, sq.VIEWS) + " SELECT make_timestamp(e) AS window_end, count(DISTINCT user_id) AS uv FROM views GROUP BY e"

VISITOR_BITMAP_OFFSETS_SQL = sq.with_ctes(sq.BEHAVIOR) + """
        SELECT user_id, list_reduce(list_transform(string_split(CAST(user_id AS VARCHAR), ''), lambda c: CAST(ascii(c) AS BIGINT)),
               lambda h, c: (h * 78 + c) % 268435456) AS "offset" FROM (SELECT DISTINCT user_id FROM behavior)"""

HOURLY_UV_BITMAP_SQL = sq.with_ctes(sq.BEHAVIOR, sq.VIEWS, """
        vo AS (SELECT *, list_reduce(list_transform(string_split(CAST(user_id AS VARCHAR), ''), lambda c: CAST(ascii(c) AS BIGINT)),
               lambda h, c: (h * 78 + c) % 268435456) AS o FROM views)""", """
        f AS (SELECT *, CASE WHEN seq = min(seq) OVER (PARTITION BY e, o) THEN 1 ELSE 0 END AS first FROM vo)""") + """
        SELECT seq, make_timestamp(e) AS window_end, sum(first) OVER (PARTITION BY e ORDER BY seq) AS uv FROM f"""

UV_BITMAP_ERROR_SQL = sq.with_ctes(sq.BEHAVIOR, sq.VIEWS, """
        vo AS (SELECT *, list_reduce(list_transform(string_split(CAST(user_id AS VARCHAR), ''), lambda c: CAST(ascii(c) AS BIGINT)),
               lambda h, c: (h * 78 + c) % 268435456) AS o FROM views)""") + """
        SELECT make_timestamp(e) AS window_end, count(DISTINCT user_id) AS uv_exact, count(DISTINCT o) AS uv_bitmap,
               count(DISTINCT user_id) - count(DISTINCT o) AS lost FROM vo GROUP BY e"""

VIEW_BUY_WINDOW_JOIN_SQL = sq.with_ctes(sq.BEHAVIOR, """
        b AS (SELECT *, epoch_us(ts) - (epoch_us(ts) % 5000000) + 5000000 AS e FROM behavior)""") + """
        SELECT v.user_id, make_timestamp(v.e) AS window_end, v.seq AS view_seq, p.seq AS buy_seq
        FROM b v JOIN b p ON v.user_id = p.user_id AND v.e = p.e WHERE upper(v.behavior) = 'P' AND upper(p.behavior) = 'B'"""

USER_BEHAVIOR_SESSIONS_SQL = sq.with_ctes(sq.BEHAVIOR, """
        l AS (SELECT *, epoch_us(ts) AS t, lag(epoch_us(ts)) OVER (PARTITION BY user_id ORDER BY ts, seq) AS p FROM behavior)""", """
        s AS (SELECT *, sum(CASE WHEN p IS NULL OR t - p > 5000000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY user_id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS sn FROM l)""") + """
        SELECT user_id, min(ts) AS session_start, make_timestamp(max(t) + 5000000) AS session_end, count(*) AS events,
               count(*) FILTER (WHERE upper(behavior) = 'P') AS views FROM s GROUP BY user_id, sn"""

SESSION_FUNNEL_DAILY_SQL = sq.with_ctes(sq.BEHAVIOR, """
        bh AS (SELECT user_id, coalesce(session_id, '') AS session_id, behavior, ts FROM behavior),
        v AS (SELECT user_id, session_id, min(ts) AS t FROM bh WHERE upper(behavior) = 'P' GROUP BY 1, 2),
        c AS (SELECT user_id, session_id, min(ts) AS t FROM bh b JOIN v USING (user_id, session_id)
              WHERE upper(behavior) = 'C' AND ts >= v.t GROUP BY 1, 2),
        p AS (SELECT user_id, session_id, min(ts) AS t FROM bh b JOIN c USING (user_id, session_id)
              WHERE upper(behavior) = 'B' AND ts >= c.t GROUP BY 1, 2)""") + """
        SELECT CAST(v.t AS DATE) AS day, count(*) AS viewed, count(c.t) AS carted, count(p.t) AS bought
        FROM v LEFT JOIN c USING (user_id, session_id) LEFT JOIN p USING (user_id, session_id) GROUP BY 1"""

ALSO_VIEWED_PRODUCTS_SQL = sq.with_ctes(sq.BEHAVIOR, """
        v AS (SELECT DISTINCT user_id, coalesce(session_id, '') AS s, product_id FROM behavior WHERE upper(behavior) = 'P')""", """
        n AS (SELECT product_id, count(*) AS n FROM v GROUP BY 1)""", """
        p AS (SELECT x.product_id, y.product_id AS other, count(*) AS common FROM v x JOIN v y USING (user_id, s)
              WHERE x.product_id <> y.product_id GROUP BY 1, 2)""") + """
        SELECT p.product_id, CAST(row_number() OVER (PARTITION BY p.product_id ORDER BY common DESC, o.n, other) AS INTEGER) AS rank,
               other AS also_viewed, common, common / m.n AS share
        FROM p JOIN n m ON m.product_id = p.product_id JOIN n o ON o.product_id = other QUALIFY rank <= 10"""

VISITOR_RETENTION_SQL = sq.with_ctes(sq.BEHAVIOR, """
        d AS (SELECT DISTINCT user_id, CAST(ts AS DATE) AS day FROM behavior WHERE upper(behavior) = 'P')""", """
        c AS (SELECT user_id, min(day) AS cohort FROM d GROUP BY 1)""", """
        n AS (SELECT cohort, count(*) AS n FROM c GROUP BY 1)""") + """
        SELECT cohort, CAST(day - cohort AS INTEGER) AS days_later, count(*) AS visitors, count(*) / any_value(n) AS share
        FROM d JOIN c USING (user_id) JOIN n USING (cohort) GROUP BY 1, 2"""
