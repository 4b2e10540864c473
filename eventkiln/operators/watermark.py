"""Event-time watermarks computed over a recorded log, in arrival order.

A stream's bounded-delay watermark is "the greatest event time seen so far,
minus a delay".  Over a recorded log that is an exclusive prefix maximum in
arrival (``seq``) order.  A window ordered over the whole table would run in
one task, so the scan is distributed:

1. one small aggregate finds the size of the table and quantiles of the order column;
2. rows are cut into contiguous order buckets of similar size, each bucket's maximum is taken
   (a tiny table, at most ``max_buckets`` rows), and an exclusive prefix maximum
   over buckets gives the carry into every bucket;
3. the carry table is broadcast (its size is bounded by ``max_buckets``) and
   combined with a running maximum inside each bucket, where a window
   partitioned by bucket runs in parallel.

Any max-combinable aggregate works; "the latest value" is expressed as the
maximum of ``struct(order, value)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventkiln.functions.time import from_micros, micros
from eventkiln.operators.sequences import order_buckets

BUCKET = "_order_bucket"


def prefix_scan(
    df: DataFrame,
    order: str,
    aggs: dict[str, Column],
    rows_per_bucket: int = 1 << 20,
    max_buckets: int = 1 << 16,
    stats_from: DataFrame | None = None,
) -> DataFrame:
    """Add, for each ``name -> expr``, the maximum of ``expr`` over rows with smaller ``order``.

    ``order`` must be unique (ties would make "earlier" ambiguous).  The value
    is null when no earlier row has a non-null ``expr``.  Bucket bounds come
    from ``stats_from`` (any frame with the same ``order`` column covering the
    same range, such as the raw table before parsing) or else from ``df``.
    """
    bucket = order_buckets(df, F.col(order), rows_per_bucket, max_buckets, stats_from)
    with_b = df.withColumn(BUCKET, bucket)
    totals = with_b.groupBy(BUCKET).agg(*[F.max(e).alias(k) for k, e in aggs.items()])
    before = Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(BUCKET, *[F.max(k).over(before).alias(f"_carry_{k}") for k in aggs])
    within = Window.partitionBy(BUCKET).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    scanned = with_b.join(F.broadcast(carry), BUCKET, "left").select(
        *df.columns,
        *[F.greatest(F.col(f"_carry_{k}"), F.max(e).over(within)).alias(k) for k, e in aggs.items()],
    )
    return scanned


def bounded_watermark(df: DataFrame, ts: str, order: str, delay_us: int, name: str = "watermark", **kw) -> DataFrame:
    """Add ``name``: greatest ``ts`` among rows of smaller ``order`` minus ``delay_us`` (null for none)."""
    scanned = prefix_scan(df, order, {"_wm_max": F.col(ts)}, **kw)
    return scanned.withColumn(name, from_micros(micros("_wm_max") - F.lit(delay_us))).drop("_wm_max")


def is_late(window_end: Column, watermark: Column) -> Column:
    """A row is late for a window when ``window_end - 1 ms <= watermark``; never late without a watermark."""
    return F.coalesce(micros(window_end) - F.lit(1000) <= micros(watermark), F.lit(False))


def lane_watermark(
    df: DataFrame,
    lane: str,
    ts: str,
    arrival: str,
    order: str,
    delay_us: int,
    idle_us: int,
    name: str = "watermark",
    max_lanes: int = 1024,
    **kw,
) -> DataFrame:
    """Combined watermark over input lanes: the least lane watermark among active lanes.

    A lane's watermark is its greatest ``ts`` among rows of smaller ``order``
    minus ``delay_us``; it is active when its latest earlier row arrived at
    least ``arrival - idle_us``.  Null when no lane is active.  The number of
    distinct lanes (input channels) is checked against ``max_lanes``.
    """
    lanes = [r[0] for r in df.select(lane).distinct().limit(max_lanes + 1).collect()]
    if len(lanes) > max_lanes:
        raise ValueError(f"more than {max_lanes} lanes")
    if not lanes:
        return df.withColumn(name, F.lit(None).cast("timestamp"))
    aggs: dict[str, Column] = {}
    for i, v in enumerate(sorted(lanes)):
        on_lane = F.col(lane) == F.lit(v)
        aggs[f"_lane_max_{i}"] = F.when(on_lane, F.col(ts))
        aggs[f"_lane_last_{i}"] = F.when(on_lane, F.struct(F.col(order).alias("o"), F.col(arrival).alias("a")))
    scanned = prefix_scan(df, order, aggs, **kw)
    candidates = []
    for i in range(len(lanes)):
        active = F.col(f"_lane_last_{i}.a") >= from_micros(micros(arrival) - F.lit(idle_us))
        candidates.append(F.when(active, micros(f"_lane_max_{i}") - F.lit(delay_us)))
    least = F.least(*candidates) if len(candidates) > 1 else candidates[0]
    return scanned.select(*df.columns, from_micros(least).alias(name))
