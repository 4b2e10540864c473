"""Per-key, order-dependent operators: running values, count windows, patterns, pairing.

Spark evaluates ``Window.partitionBy(key)`` in one task per key, so a key that
holds a third of all rows would put a third of the data in one task.  The
scans here therefore split every key into contiguous order buckets:

* ``keyed_prefix_scan`` runs the window per (key, bucket) and adds a carry per
  (key, bucket) taken from a small table of bucket totals;
* ``keyed_lookback`` gives each (key, bucket) the last ``k`` rows of the earlier
  buckets (a halo), so lag-style patterns spanning bucket edges are still seen.

Buckets are ranges of an order column (usually ``seq`` or event time), cut at
quantiles from one small aggregate, so that a bucket holds about
``rows_per_bucket`` rows of the whole table, whatever the key and however
unevenly the order values lie.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_key_bucket"
SEGMENTS = 64
"""Quantile ranges of the order value; each is cut into equally wide buckets."""


def order_buckets(df: DataFrame, order_value: Column, rows_per_bucket: int = 1 << 20,
                  max_buckets: int = 1 << 16, stats_from: DataFrame | None = None) -> Column:
    """Bucket number of contiguous ranges of the numeric ``order_value``.

    Bounds are taken from ``stats_from`` when given (for example the raw table,
    whose ``seq`` range covers every parsed row), which spares a pass over a
    derived frame.  Small tables get one bucket and take the same steps as large ones.
    """
    src = stats_from if stats_from is not None else df
    tails = [1 / SEGMENTS / 4**i for i in range(1, 7)]
    steps = sorted({i / SEGMENTS for i in range(SEGMENTS + 1)} | set(tails) | {1 - t for t in tails})
    cuts, n = src.agg(F.percentile_approx(order_value, steps, 10_000 * SEGMENTS), F.count(F.lit(1))).first()
    buckets = min(max_buckets, math.ceil(n / rows_per_bucket))
    if cuts is None or buckets <= 1:
        return F.lit(0).cast("long")
    edges = sorted({int(c) for c in cuts})
    each = math.ceil(buckets / SEGMENTS)

    def number(first: int, last: int) -> Column:
        """Bucket of a value between two edges, found by halving."""
        if last - first > 1:
            middle = (first + last) // 2
            return F.when(order_value < F.lit(edges[middle]), number(first, middle)).otherwise(number(middle, last))
        if last == first:
            return F.lit(0).cast("long")
        width = (edges[last] - edges[first]) // each + 1
        inside = F.floor((order_value - F.lit(edges[first])) / F.lit(width)).cast("long")
        return F.lit(first * each) + F.greatest(F.lit(0), F.least(F.lit(each - 1), inside))

    return F.coalesce(number(0, len(edges) - 1), F.lit(-1).cast("long"))


def keyed_prefix_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    aggs: dict[str, tuple[str, Column]],
    bucket: Column,
    inclusive: bool = True,
) -> DataFrame:
    """Add running aggregates per key in ``order``: ``name -> (kind, expr)`` with kind ``sum`` or ``max``.

    ``bucket`` must be non-decreasing along ``order`` within a key.  Sums of no rows are null (as SQL's ``sum``).
    """
    keys = list(keys)
    fn = {"sum": F.sum, "max": F.max}
    with_b = df.withColumn(BUCKET, bucket)
    totals = with_b.groupBy(*keys, BUCKET).agg(*[fn[k](e).alias(n) for n, (k, e) in aggs.items()])
    before = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(*keys, BUCKET, *[fn[k](n).over(before).alias(f"_carry_{n}") for n, (k, _) in aggs.items()])
    joined = with_b.join(carry, [*keys, BUCKET], "left")
    frame = Window.partitionBy(*keys, BUCKET).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, 0 if inclusive else -1
    )
    cols = []
    for n, (k, e) in aggs.items():
        inner = fn[k](e).over(frame)
        c = F.col(f"_carry_{n}")
        if k == "sum":
            both = F.when(c.isNull(), inner).when(inner.isNull(), c).otherwise(c + inner)
        else:
            both = F.greatest(c, inner)
        cols.append(both.alias(n))
    return joined.select(*df.columns, *cols)


def keyed_lookback(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    k: int,
    bucket: Column,
    flag: str = "_halo",
) -> DataFrame:
    """Rows of ``df`` plus, per (key, bucket), the last ``k`` rows of the key's earlier buckets.

    Added rows have ``flag`` true and carry the receiving bucket in
    ``_key_bucket``; a window over ``(keys, _key_bucket)`` ordered by ``order``
    then sees every row's ``k`` predecessors.
    """
    keys = list(keys)
    with_b = df.withColumn(BUCKET, bucket)
    cols = df.columns
    desc = Window.partitionBy(*keys, BUCKET).orderBy(*[F.col(c).desc() for c in order])
    tails = (
        with_b.withColumn("_tail_rn", F.row_number().over(desc))
        .where(F.col("_tail_rn") <= k)
        .groupBy(*keys, BUCKET)
        .agg(F.collect_list(F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"_v_{c}") for c in cols])).alias("_tail"))
    )
    prev = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(-k, -1)
    halos = tails.select(*keys, BUCKET, F.flatten(F.collect_list("_tail").over(prev)).alias("_halo_rows"))
    halo_rows = (
        halos.select(*keys, BUCKET, F.explode("_halo_rows").alias("_h"))
        .select(BUCKET, *[F.col(f"_h._v_{c}").alias(c) for c in cols])
    )
    # Keep only the last k of the gathered halo rows per receiving bucket.
    w = Window.partitionBy(*keys, BUCKET).orderBy(*[F.col(c).desc() for c in order])
    halo_rows = halo_rows.withColumn("_rk", F.row_number().over(w)).where(F.col("_rk") <= k).drop("_rk")
    return with_b.withColumn(flag, F.lit(False)).unionByName(halo_rows.withColumn(flag, F.lit(True)))


def latest_before(
    rows: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    ts: str,
    tie: str,
    lookback_us: int,
    name: str = "latest",
    **bucket_kw,
) -> DataFrame:
    """``rows`` with the latest of ``events`` with equal ``keys``, as a struct of all its columns, or null.

    An event counts from ``lookback_us`` before a row's ``ts`` up to that ``ts``, both ends included; of events at the
    same time the one with the greatest ``tie`` wins. Both sides are merged in time order and scanned once, so no row
    is compared with more than one event, and busy keys are split into ranges of time. Null keys find nothing.
    """
    keys = list(keys)
    event = F.struct(F.col(ts).alias("_at"), F.col(tie).alias("_tie"), F.struct(*events.columns).alias("_event"))
    left = rows.select(*keys, F.col(ts).alias("_ts"), F.lit(1).alias("_side"), F.struct(*rows.columns).alias("_row"))
    right = events.select(*keys, F.col(ts).alias("_ts"), F.lit(0).alias("_side"), event.alias("_seen"))
    merged = left.unionByName(right, allowMissingColumns=True)
    bucket = order_buckets(merged, F.unix_micros("_ts"), **bucket_kw)
    found = keyed_prefix_scan(merged, keys, [F.col("_ts"), F.col("_side")], {"_last": ("max", F.col("_seen"))}, bucket)
    near = F.unix_micros("_last._at") >= F.unix_micros("_ts") - F.lit(lookback_us)
    return found.where(F.col("_side") == 1).select("_row.*", F.when(near, F.col("_last._event")).alias(name))


def match_sequence(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    predicates: Sequence[Column],
    bucket: Column,
    carry: Sequence[str],
) -> DataFrame:
    """Runs of ``len(predicates)`` adjacent rows of a key, in ``order``, meeting one predicate each.

    Matches may overlap.  Returns one row per match, with ``step<i>_<col>``
    for every column in ``carry``.  Hot keys are split into order buckets with
    a halo of ``len(predicates) - 1`` rows.
    """
    k = len(predicates)
    flags = df.select(*df.columns, *[p.alias(f"_p{i}") for i, p in enumerate(predicates)])
    rows = keyed_lookback(flags, keys, order, k - 1, bucket)
    w = Window.partitionBy(*keys, BUCKET).orderBy(*order)
    steps = []
    for i in range(k):
        back = k - 1 - i
        st = F.struct(*[F.col(c) for c in carry], F.col(f"_p{i}").alias("_ok"))
        steps.append((F.lag(st, back).over(w) if back else st).alias(f"_s{i}"))
    m = rows.select(F.col("_halo"), *steps)
    cond = ~F.col("_halo")
    for i in range(k):
        cond = cond & F.coalesce(F.col(f"_s{i}._ok"), F.lit(False))
    return m.where(cond).select(*[F.col(f"_s{i}.{c}").alias(f"step{i}_{c}") for i in range(k) for c in carry])


def pair_once(df: DataFrame, keys: Sequence[str], order: Sequence[str], side: str, bucket: Column) -> DataFrame:
    """One-slot pairing per key: an arriving row takes the other side's waiting row, else waits.

    With one waiting slot per side, a row pairs exactly when the previous row
    of the key is of the other side and did not pair itself.  That splits the
    key's rows into maximal alternating runs; within a run, rows at odd
    positions pair with their predecessor.  Returns the ``df`` rows that close
    a pair, with the pair's other row as ``_partner`` (a struct of all columns).

    Keys are split into ``bucket`` ranges (non-decreasing along ``order``), so one
    busy key is not one task.  Each (key, bucket) is summed up in one row: its
    size, first side, last row and last run start.  A scan over these rows tells
    every bucket what came before it.
    """
    keys, cols = list(keys), list(df.columns)
    w = Window.partitionBy(*keys, BUCKET).orderBy(*order)
    rows = df.withColumn(BUCKET, bucket).select(
        "*", F.row_number().over(w).alias("_rn"), F.lag(F.struct(*cols)).over(w).alias("_prev")
    )
    repeats = F.col(f"_prev.{side}") == F.col(side)
    totals = rows.groupBy(*keys, BUCKET).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min_by(side, "_rn").alias("_first"),
        F.max_by(F.struct(*cols), "_rn").alias("_last"),
        F.max(F.when(repeats, F.col("_rn"))).alias("_start"),
    )
    along = Window.partitionBy(*keys).orderBy(BUCKET)
    earlier = along.rowsBetween(Window.unboundedPreceding, -1)
    placed = totals.withColumns({
        "_offset": F.coalesce(F.sum("_n").over(earlier), F.lit(0)), "_before": F.lag("_last").over(along),
    })
    opens = F.col("_before").isNull() | (F.col(f"_before.{side}") == F.col("_first"))
    start = F.col("_offset") + F.coalesce("_start", F.when(opens, F.lit(1)))
    carry = placed.select(*keys, BUCKET, "_offset", "_before", F.max(start).over(earlier).alias("_run"))
    joined = rows.join(carry, [*keys, BUCKET]).withColumns({
        "_prev": F.coalesce("_prev", "_before"), "_rn": F.col("_offset") + F.col("_rn"),
    })
    starts = F.when(F.col("_prev").isNull() | repeats, F.col("_rn"))
    run = F.coalesce(F.max(starts).over(w.rowsBetween(Window.unboundedPreceding, 0)), F.col("_run"))
    closing = joined.withColumn("_run", run).where((F.col("_rn") - F.col("_run")) % 2 == 1)
    return closing.select(*cols, F.col("_prev").alias("_partner"))
