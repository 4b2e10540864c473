"""Loading the raw input tables with declared schemas.

Every reader names its schema instead of inferring it, so a file with an extra
or retyped column fails loudly rather than silently changing a job's meaning.
Only the named columns are read (column pruning reaches the Parquet scan).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_LINES = "seq BIGINT, arrival_ts TIMESTAMP, line STRING"
_LANE_LINES = "seq BIGINT, lane INT, arrival_ts TIMESTAMP, line STRING"
_VALUES = "seq BIGINT, arrival_ts TIMESTAMP, value STRING"

SCHEMAS: dict[str, str] = {
    "access_lines": _LANE_LINES,
    "key_time_lines": _LANE_LINES,
    "ad_click_lines": _LINES,
    "behavior_lines": _LINES,
    "order_lines": _LINES,
    "order_item_lines": _LINES,
    "order_delivery_lines": _LINES,
    "login_events": "seq BIGINT, user_id STRING, ip STRING, event_type STRING, ts TIMESTAMP, arrival_ts TIMESTAMP",
    "metric_messages": _VALUES,
    "change_envelopes": _VALUES,
    "area_snapshots": "snapshot_id BIGINT, loaded_ts TIMESTAMP, area STRING, countries STRING",
    "visit_lines": "line STRING",
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
}


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def schema_of(name: str) -> T.StructType:
    return T._parse_datatype_string(SCHEMAS[name])  # type: ignore[attr-defined]


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))
