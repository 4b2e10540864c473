"""Ranking, limits, partitioning and set-style combinators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int, rank: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of every group under a total ``order``; add a 1-based ``rank``.

    ``row_number() <= n`` is planned with a partial group limit before the
    shuffle, so each task forwards at most ``n`` rows per group.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= n)


def sorted_limit(df: DataFrame, order: Sequence[Column], n: int, pos: str = "pos") -> DataFrame:
    """The first ``n`` rows in a global ``order`` (a top-k: each task keeps ``n``, then one merge)."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn(pos, F.row_number().over(Window.orderBy(*order)))


def hash_partition(df: DataFrame, n: int, keys: Sequence[str], name: str = "partition") -> DataFrame:
    """Repartition by hash of ``keys`` into ``n`` partitions and record each row's partition."""
    return df.repartition(n, *keys).withColumn(name, F.spark_partition_id())


def range_partition(df: DataFrame, n: int, keys: Sequence[str], name: str = "partition") -> DataFrame:
    """Repartition into ``n`` contiguous, non-overlapping ranges of ``keys`` (sampled boundaries)."""
    return df.repartitionByRange(n, *keys).withColumn(name, F.spark_partition_id())


def tagged_union(parts: dict[str, DataFrame], tag: str = "side") -> DataFrame:
    """Union differently shaped frames; each row keeps its own columns, the others are null."""
    out = None
    for name, part in parts.items():
        p = part.select(F.lit(name).alias(tag), *part.columns)
        out = p if out is None else out.unionByName(p, allowMissingColumns=True)
    assert out is not None
    return out


def lookup_join(df: DataFrame, dim: DataFrame, on: Sequence[str], max_dim_rows: int = 5_000_000) -> DataFrame:
    """Left join ``dim`` (one row per key) onto ``df`` without multiplying rows.

    ``dim`` is deduplicated on ``on``; it is broadcast when its row count is
    within ``max_dim_rows`` and joined by shuffle otherwise.
    """
    one = dim.dropDuplicates(list(on))
    n = one.count()
    side = F.broadcast(one) if n <= max_dim_rows else one
    return df.join(side, list(on), "left")


def route(df: DataFrame, outputs: dict[str, Column], main: str = "main", tag: str = "output") -> DataFrame:
    """Tag every row with the first output whose condition holds, else ``main``.

    Each row goes to exactly one output (a null condition counts as false);
    ``df.where(F.col(tag) == name)`` then reads one output, and all outputs can
    be written from one pass with ``partitionBy(tag)``.
    """
    expr = None
    for name, cond in outputs.items():
        expr = F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) if expr is None else expr.when(
            F.coalesce(cond, F.lit(False)), F.lit(name))
    return df.withColumn(tag, F.lit(main) if expr is None else expr.otherwise(F.lit(main)))
