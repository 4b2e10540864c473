"""Jobs over JSON metric messages: flattening, area enrichment, dimension versions, reporting grid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventkiln.functions.parse import parse_wall_time
from eventkiln.functions.time import MICROS, floor_to, from_micros, micros
from eventkiln.operators.ingest import REASON, Parsed, fence
from eventkiln.plans import sqlparts as sq
from eventkiln.sources.dimension import area_versions, as_of_area, latest_area_map, latest_areas
from eventkiln.sources.tables import read_table

ENRICHED_COLUMNS = ["seq", "pos", "type", "score", "level", "dt", "country", "area"]

_NUMBER_TYPES = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"


def _typeof(v: Column) -> Column:
    return F.schema_of_variant(v)


def decode_messages(messages: DataFrame) -> Parsed:
    """Parse message values; valid ones are JSON objects whose ``data`` is an array.

    Typed columns: ``seq, arrival_ts, dt, country, data`` (``data`` an array of
    VARIANT).  Parsing to VARIANT keeps each element's JSON types, so a number
    written as text is not taken for a number.
    """
    v = F.try_parse_json(F.col("value"))
    staged = messages.select("seq", "arrival_ts", "value", v.alias("_v"))
    data = F.try_variant_get(F.col("_v"), "$.data", "array<variant>")
    top = _typeof(F.col("_v"))
    reason = (
        F.when(F.col("value").isNull(), "null_value")
        .when(F.col("_v").isNull(), "unparsable")
        .when(~top.startswith("OBJECT"), "not_an_object")
        .when(data.isNull(), "data_not_array")
    )
    tagged = fence(staged.select(
        "seq",
        "arrival_ts",
        F.col("value").alias("line"),
        F.try_variant_get(F.col("_v"), "$.dt", "string").alias("dt"),
        F.try_variant_get(F.col("_v"), "$.countryCode", "string").alias("country"),
        data.alias("data"),
        reason.alias(REASON),
    ), keep=["seq", "arrival_ts", "line"])
    return Parsed(tagged, ["seq", "arrival_ts", "dt", "country", "data"], ["seq", "line"])


def message_rejects(parsed: Parsed) -> DataFrame:
    return parsed.rejects.withColumnRenamed("line", "value")


def flatten_elements(valid: DataFrame, carry: list[str]) -> DataFrame:
    """One row per JSON-object element of ``data``: ``pos``, ``type``, ``score``, ``level`` plus ``carry``."""
    el = valid.select(*carry, F.posexplode("data").alias("pos", "_e"))
    el = el.where(_typeof(F.col("_e")).startswith("OBJECT"))
    t = F.variant_get(F.col("_e"), "$.type", "variant")
    s = F.variant_get(F.col("_e"), "$.score", "variant")
    lv = F.variant_get(F.col("_e"), "$.level", "variant")
    return el.select(
        *carry,
        F.col("pos").cast("int").alias("pos"),
        F.when(_typeof(t) == "STRING", F.variant_get(t, "$", "string")).alias("type"),
        F.when(_typeof(s).rlike(_NUMBER_TYPES), F.try_variant_get(s, "$", "double")).alias("score"),
        F.when(_typeof(lv) == "STRING", F.variant_get(lv, "$", "string")).alias("level"),
    )


def enrich_messages(messages: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Valid messages flattened to elements, each with the area valid at the message's arrival."""
    valid = decode_messages(messages).valid
    with_area = as_of_area(valid, area_versions(snapshots), "country", "arrival_ts")
    return flatten_elements(with_area, ["seq", "dt", "country", "area"]).select(*ENRICHED_COLUMNS)


def message_area_enrichment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Message elements enriched with the area of their country from the snapshot in force."""
    return enrich_messages(read_table(spark, base_dir, "metric_messages"), read_table(spark, base_dir, "area_snapshots"))


def area_dimension_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Versioned country-to-area dimension; empty loads keep the previous version."""
    return area_versions(read_table(spark, base_dir, "area_snapshots"))


def country_area_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per valid message with the area from the latest snapshot."""
    valid = decode_messages(read_table(spark, base_dir, "metric_messages")).valid.select("seq", "country")
    dim = latest_area_map(read_table(spark, base_dir, "area_snapshots"))
    return valid.join(dim, "country", "left").select("seq", "country", "area")


def area_type_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every area of the latest snapshot crossed with every element type seen."""
    areas = latest_areas(read_table(spark, base_dir, "area_snapshots"))
    valid = decode_messages(read_table(spark, base_dir, "metric_messages")).valid
    types = flatten_elements(valid, []).where(F.col("type").isNotNull()).select("type").distinct()
    return types.crossJoin(areas).select("area", "type")


def area_score_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Element counts and mean score per (UTC hour of dt, area, type)."""
    e = message_area_enrichment(spark, base_dir)
    t = micros(parse_wall_time(F.col("dt"), "yyyy-MM-dd HH:mm:ss", "UTC"))
    hour = from_micros(floor_to(t, MICROS["h"]))
    e = e.withColumn("hour", hour).where(F.col("hour").isNotNull())
    return e.groupBy("hour", "area", "type").agg(
        F.count(F.lit(1)).alias("elements"), F.count("score").alias("scored"), F.avg("score").alias("avg_score")
    )


# Expected results stated in SQL (DuckDB dialect over the raw tables); the tests compare each job with its SQL.

AREA_DIMENSION_REFRESH_SQL = sq.with_ctes(sq.AREAS) + " SELECT * FROM versions"

MESSAGE_AREA_ENRICHMENT_SQL = sq.with_ctes(sq.AREAS, sq.MESSAGES) + " SELECT * FROM enriched"

COUNTRY_AREA_LOOKUP_SQL = sq.with_ctes(sq.AREAS, """
        latest AS (SELECT country, area FROM versions WHERE valid_to IS NULL)""") + """
        SELECT m.seq, json_extract_string(m.value, '$.countryCode') AS country, l.area
        FROM metric_messages m LEFT JOIN latest l ON l.country = json_extract_string(m.value, '$.countryCode')
        WHERE m.value IS NOT NULL AND json_valid(m.value) AND json_type(m.value) = 'OBJECT' AND json_type(m.value, '$.data') = 'ARRAY'"""

AREA_TYPE_GRID_SQL = sq.with_ctes(sq.AREAS, sq.MESSAGES) + """
        SELECT a.area, t.type FROM (SELECT DISTINCT area FROM area_snapshots WHERE area IS NOT NULL AND snapshot_id =
                (SELECT snapshot_id FROM snapv ORDER BY valid_from DESC, snapshot_id DESC LIMIT 1)) a,
               (SELECT DISTINCT type FROM enriched WHERE type IS NOT NULL) t"""

AREA_SCORE_HOURLY_SQL = sq.with_ctes(sq.AREAS, sq.MESSAGES, f"""
        h AS (SELECT *, {sq.wall_time('dt', 'ymd')} AS w FROM enriched)""") + """
        SELECT date_trunc('hour', w) AS hour, area, type, count(*) AS elements, count(score) AS scored, avg(score) AS avg_score
        FROM h WHERE w IS NOT NULL GROUP BY 1, 2, 3"""
