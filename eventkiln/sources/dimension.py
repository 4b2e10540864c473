"""The area dimension: area-to-countries snapshots turned into a versioned country-to-area table.

Each load of the dimension store is a whole snapshot.  A load that found the
store empty (no non-null area) is skipped, so the previous version stays in
force.  A country listed by several areas maps to the greatest area by code
point.  The result is small (loads x countries) and is joined by broadcast,
behind a row-count check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventkiln.functions.text import trim_ctl


def invert_mapping(df: DataFrame, key: str, list_col: str, group: list[str], out: str = "country") -> DataFrame:
    """Turn ``key -> "v1, v2"`` rows into ``v -> greatest key`` rows per ``group``."""
    pieces = df.select(*group, key, F.explode(F.split(F.col(list_col), ",")).alias("_v"))
    pieces = pieces.select(*group, key, trim_ctl("_v").alias(out)).where(F.col(out) != "")
    return pieces.groupBy(*group, out).agg(F.max(key).alias(key))


def area_versions(snapshots: DataFrame) -> DataFrame:
    """``snapshot_id, valid_from, valid_to, country, area`` for every non-empty snapshot."""
    filled = snapshots.where(F.col("area").isNotNull())
    loads = filled.groupBy("snapshot_id").agg(F.min("loaded_ts").alias("valid_from"))
    # One row per load: a small table, ordered without a partition key.
    nxt = Window.orderBy("valid_from", "snapshot_id")
    loads = loads.withColumn("valid_to", F.lead("valid_from").over(nxt))
    mapping = invert_mapping(filled, "area", "countries", ["snapshot_id"])
    return mapping.join(loads, "snapshot_id").select("snapshot_id", "valid_from", "valid_to", "country", "area")


def latest_areas(snapshots: DataFrame) -> DataFrame:
    """The distinct areas of the latest non-empty snapshot, also those whose countries all count to another area."""
    last = snapshots.where(F.col("area").isNotNull()).groupBy("snapshot_id").agg(F.min("loaded_ts").alias("_at"))
    last = last.orderBy(F.desc("_at"), F.desc("snapshot_id")).limit(1).select("snapshot_id")
    return snapshots.where(F.col("area").isNotNull()).join(last, "snapshot_id").select("area").distinct()


def latest_area_map(snapshots: DataFrame) -> DataFrame:
    """``country, area`` of the latest non-empty snapshot."""
    v = area_versions(snapshots)
    return v.where(F.col("valid_to").isNull()).select("country", "area")


def as_of_area(df: DataFrame, versions: DataFrame, country: str, at: str) -> DataFrame:
    """Left-join the area valid at ``df[at]`` for ``df[country]``; rows never multiply.

    A row first finds the snapshot in force: closed snapshots are listed under every hour they cover, so a row is
    compared with those of its own hour only, however many there are. Then it joins on snapshot and country.
    """
    loads = versions.groupBy("snapshot_id").agg(F.min("valid_from").alias("valid_from"), F.min("valid_to").alias("valid_to"))
    hours = F.sequence(F.date_trunc("hour", "valid_from"), F.date_trunc("hour", "valid_to"), F.expr("interval 1 hour"))
    closed = loads.where(F.col("valid_to").isNotNull()).select(F.explode(hours).alias("_hour"), F.col("snapshot_id").alias("_closed"), "valid_from", "valid_to")
    in_force = (F.date_trunc("hour", F.col(at)) == F.col("_hour")) & (F.col(at) >= F.col("valid_from")) & (F.col(at) < F.col("valid_to"))
    rows = df.join(closed, in_force, "left")
    last = loads.where(F.col("valid_to").isNull()).orderBy(F.desc("valid_from")).first()
    current = F.when(F.col(at) >= F.lit(last["valid_from"]), F.lit(last["snapshot_id"])) if last else F.lit(None).cast("long")
    rows = rows.withColumn("_snapshot", F.coalesce("_closed", current))
    side = versions.select(F.col("snapshot_id").alias("_s"), F.col("country").alias("_c"), "area")
    found = rows.join(side, (F.col("_snapshot") == F.col("_s")) & (F.col(country) == F.col("_c")), "left")
    return found.select(*df.columns, "area")
