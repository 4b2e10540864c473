"""Change-data-capture envelopes: decoding and merging into current state.

Envelopes are JSON objects ``{before, after, source{db, table, pos, ...}, op,
ts_ms}``.  A null value is a tombstone (the log-compaction marker after a
delete) and carries nothing.  The row image is ``after``, or ``before`` for a
delete.  Row images are read with a declared per-table schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventkiln.functions.parse import try_cast

from eventkiln.operators.ingest import REASON, Parsed, fence

OPS = ["r", "c", "u", "d"]

# Columns of the order header row image: name -> (JSON path type, output expression builder)
ORDER_HEADER = {
    "id": lambda img: F.try_variant_get(img, "$.id", "bigint"),
    "user_id": lambda img: F.try_variant_get(img, "$.user_id", "bigint"),
    "amount": lambda img: try_cast(F.try_variant_get(img, "$.amount", "string"), "decimal(18,2)"),
    "status": lambda img: F.try_variant_get(img, "$.status", "string"),
    "updated_at": lambda img: F.timestamp_millis(F.try_variant_get(img, "$.updated_at", "bigint")),
}


def decode_envelopes(
    envelopes: DataFrame,
    db_pattern: str = "shopdb",
    table_pattern: str = "order_header",
    row_columns: dict[str, callable] | None = None,
) -> Parsed:
    """Decode envelopes whose ``source.db`` and ``source.table`` fully match the patterns.

    Tombstones and envelopes of other tables produce no row; malformed
    envelopes are rejects.  Typed columns: ``seq, op, ts_ms, source_pos, db,
    table_name`` and the row image's columns; :func:`located_changes` adds where
    and when the change stands in the database's log.
    """
    cols = row_columns or ORDER_HEADER
    v = F.try_parse_json(F.col("value"))
    staged = envelopes.where(F.col("value").isNotNull()).select("seq", "value", v.alias("_v"))
    op = F.try_variant_get(F.col("_v"), "$.op", "string")
    db = F.try_variant_get(F.col("_v"), "$.source.db", "string")
    table = F.try_variant_get(F.col("_v"), "$.source.table", "string")
    staged = staged.select("seq", "value", "_v", op.alias("op"), db.alias("db"), table.alias("table_name"))
    reason = (
        F.when(F.col("_v").isNull(), "unparsable")
        .when(~F.schema_of_variant(F.col("_v")).startswith("OBJECT"), "not_an_object")
        .when(F.col("op").isNull() | ~F.col("op").isin(*OPS), "bad_op")
        .when(F.col("db").isNull() | F.col("table_name").isNull(), "missing_source")
    )
    staged = fence(staged.withColumn(REASON, reason), keep=["seq", "value"])
    in_scope = F.col(REASON).isNotNull() | (
        F.col("db").rlike(rf"^(?:{db_pattern})\z") & F.col("table_name").rlike(rf"^(?:{table_pattern})\z")
    )
    staged = staged.where(in_scope)
    image = F.when(F.col("op") == "d", F.variant_get(F.col("_v"), "$.before", "variant")).otherwise(
        F.variant_get(F.col("_v"), "$.after", "variant")
    )
    tagged = fence(staged.select(
        "seq",
        "value",
        "op",
        F.try_variant_get(F.col("_v"), "$.ts_ms", "bigint").alias("ts_ms"),
        F.try_variant_get(F.col("_v"), "$.source.pos", "bigint").alias("source_pos"),
        F.try_variant_get(F.col("_v"), "$.source.file", "string").alias("source_file"),
        F.timestamp_millis(F.try_variant_get(F.col("_v"), "$.source.ts_ms", "bigint")).alias("source_ts"),
        "db",
        "table_name",
        *[fn(image).alias(name) for name, fn in cols.items()],
        REASON,
    ), keep=["seq", "value"])
    columns = ["seq", "op", "ts_ms", "source_pos", "db", "table_name", *cols]
    return Parsed(tagged, columns, ["seq", "value"])


def log_position() -> Column:
    """Where a change stands in the log: positions start again in every file, and missing values come first."""
    return F.struct("source_file", "source_pos")


def located_changes(parsed: Parsed) -> DataFrame:
    """The typed changes with ``source_file`` and ``source_ts``."""
    return parsed.tagged.where(F.col(REASON).isNull()).select(*parsed.columns, "source_file", "source_ts")


def latest_state(changes: DataFrame, key: str, position: Column, columns: list[str]) -> DataFrame:
    """Current state per ``key``: the change with the greatest ``position`` decides; deletes leave no row.

    A grouped ``max_by`` aggregates partially before the shuffle, so a hot key
    costs one partial row per task.
    """
    latest = changes.groupBy(key).agg(
        F.max_by(F.struct("op", *[c for c in columns if c != key]), position).alias("_last")
    )
    return latest.where(F.col("_last.op") != "d").select(key, *[F.col(f"_last.{c}").alias(c) for c in columns if c != key])
