"""Event-time windows: tumbling, sliding (through panes), session, and per-window lists.

Window starts are epoch-aligned multiples of the slide (plus an optional
offset).  Arithmetic is done on epoch microseconds, so results do not depend on
the session time zone.

Sliding windows with a large size/slide ratio are the expensive case: Spark's
``window()`` expands every row into size/slide copies (120 for 10 min / 5 s,
720 for 1 h / 5 s) before aggregating.  ``sliding_count`` first aggregates rows
into panes, one group per (keys, slide-aligned pane, first counted window), and
only expands those partial counts; the final aggregate then sums pane counts.
This is the pane technique of Li et al., "No Pane, No Gain" (SIGMOD Record 2005).
A per-row lower bound on the window end (a lateness cut-off) is folded into the
pane key, so late data is handled exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventkiln.functions.time import floor_to, from_micros, micros


def window_bounds(t: Column, size_us: int, slide_us: int, offset_us: int = 0) -> tuple[Column, Column]:
    """First and last start (epoch micros) of the windows ``[s, s + size)`` that contain ``t``."""
    s_max = floor_to(t, slide_us, offset_us)
    s_min = floor_to(t - F.lit(size_us), slide_us, offset_us) + F.lit(slide_us)
    return s_min, s_max


def expansion_parallelism(df: DataFrame) -> int:
    """Partitions for a stage whose output is much larger than its input."""
    spark = df.sparkSession
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)


def window_panes(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    size_us: int,
    slide_us: int,
    *,
    offset_us: int = 0,
    end_after: Column | None = None,
    weight: Column | None = None,
    panes: bool = True,
) -> DataFrame:
    """``keys`` with the first and last start, ``_lo`` and ``_hi``, of the windows to count in, and the weight ``_w``.

    The arguments are those of :func:`sliding_count`. With ``panes``, rows of equal keys and windows are added up.
    """
    t = micros(ts)
    s_min, s_max = window_bounds(t, size_us, slide_us, offset_us)
    if end_after is not None:
        cut = floor_to(end_after - F.lit(size_us), slide_us, offset_us) + F.lit(slide_us)
        s_lo = F.when(end_after.isNull(), s_min).otherwise(F.greatest(s_min, cut))
    else:
        s_lo = s_min
    w = F.lit(1).cast("long") if weight is None else weight
    rows = df.select(*keys, s_lo.alias("_lo"), s_max.alias("_hi"), w.alias("_w")).where(F.col("_lo") <= F.col("_hi"))
    return rows.groupBy(*keys, "_lo", "_hi").agg(F.sum("_w").alias("_w")) if panes else rows


def sliding_count(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    size_us: int,
    slide_us: int,
    *,
    offset_us: int = 0,
    end_after: Column | None = None,
    weight: Column | None = None,
    panes: bool = True,
    name: str = "n",
) -> DataFrame:
    """Count (or sum ``weight``) per key and window ``[s, s + size)`` over every window containing ``ts``.

    ``end_after`` (epoch micros) restricts each row to windows whose end is
    strictly greater than it; null means no restriction.  Returns ``keys``,
    ``window_start``, ``window_end`` and ``name``; only windows with at least one
    counted row appear.
    """
    tumbling = size_us == slide_us
    rows = window_panes(df, keys, ts, size_us, slide_us, offset_us=offset_us, end_after=end_after, weight=weight, panes=panes and not tumbling)
    if tumbling:
        starts = rows.select(*keys, F.col("_hi").alias("_s"), "_w")
    elif panes:
        # The pane table is small, so adaptive execution would coalesce it into a few
        # partitions; the expansion below multiplies it by up to size/slide, so spread
        # it over the full shuffle parallelism first (a cheap shuffle of pane rows).
        pane = rows.repartition(expansion_parallelism(df), *keys, "_lo")
        starts = pane.select(*keys, F.explode(F.sequence("_lo", "_hi", F.lit(slide_us))).alias("_s"), "_w")
    else:
        starts = rows.select(*keys, F.explode(F.sequence("_lo", "_hi", F.lit(slide_us))).alias("_s"), "_w")
    out = starts.groupBy(*keys, "_s").agg(F.sum("_w").alias(name))
    return out.select(
        *keys,
        from_micros(F.col("_s")).alias("window_start"),
        from_micros(F.col("_s") + F.lit(size_us)).alias("window_end"),
        name,
    )


def sliding_count_builtin(
    df: DataFrame, keys: Sequence[str], ts: str, size: str, slide: str, end_after: Column | None = None, name: str = "n"
) -> DataFrame:
    """Same result as :func:`sliding_count` through Spark's ``window()`` (row expansion, no panes)."""
    w = df.select(*keys, F.window(ts, size, slide).alias("_win"), *([end_after.alias("_cut")] if end_after is not None else []))
    if end_after is not None:
        w = w.where(F.col("_cut").isNull() | (micros("_win.end") > F.col("_cut")))
    out = w.groupBy(*keys, "_win").agg(F.count(F.lit(1)).alias(name))
    return out.select(*keys, F.col("_win.start").alias("window_start"), F.col("_win.end").alias("window_end"), name)


def tumbling_start(ts: Column | str, size_us: int, offset_us: int = 0) -> Column:
    """Start (epoch micros) of the tumbling window containing ``ts``."""
    return floor_to(micros(ts), size_us, offset_us)


def tumbling_window(df: DataFrame, ts: str, size_us: int, offset_us: int = 0) -> DataFrame:
    """Add ``window_start`` and ``window_end`` of the tumbling window containing ``ts``."""
    s = tumbling_start(ts, size_us, offset_us)
    return df.withColumns({"window_start": from_micros(s), "window_end": from_micros(s + F.lit(size_us))})
