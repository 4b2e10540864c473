"""Jobs over the change feed of the shop database: decode, current state, per-status totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventkiln.operators.sequences import keyed_prefix_scan, order_buckets
from eventkiln.plans import sqlparts as sq
from eventkiln.sources.changes import decode_envelopes, latest_state, located_changes, log_position
from eventkiln.sources.tables import read_table

STATE_COLUMNS = ["id", "user_id", "amount", "status", "updated_at"]


def change_envelope_decode(spark: SparkSession, base_dir: str, db: str = "shopdb", table: str = "order_header") -> DataFrame:
    """Typed change rows of the chosen database and table patterns (rejects: ``decode_envelopes(...).rejects``)."""
    return decode_envelopes(read_table(spark, base_dir, "change_envelopes"), db, table).valid


def located_order_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Changes of ``shopdb.order_header`` with their place in the database's log."""
    return located_changes(decode_envelopes(read_table(spark, base_dir, "change_envelopes")))


def merge_changes(changes: DataFrame) -> DataFrame:
    """Current order-header table from located changes (the last one in the log wins per id)."""
    return latest_state(changes.where(F.col("id").isNotNull()), "id", log_position(), STATE_COLUMNS)


def change_feed_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current state of ``shopdb.order_header`` after all inserts, updates and deletes."""
    return merge_changes(located_order_changes(spark, base_dir))


def change_history(changes: DataFrame, **bucket_kw) -> DataFrame:
    """Every version of every row with the time it was valid: ``valid_from`` up to, not including, ``valid_to``.

    ``changes`` are located changes in any order; those with equal id, file and position are one change delivered
    again. Versions are numbered along the log. A delete ends the version before it and is none itself. An id with
    very many changes is split into ranges of the log, so it takes many tasks.
    """
    once = changes.where(F.col("id").isNotNull()).dropDuplicates(["id", "source_file", "source_pos"])
    files = once.select(F.col("source_file").alias("_file")).distinct()
    files = files.select("_file", F.row_number().over(Window.orderBy("_file")).cast("long").alias("_file_no"))
    once = once.join(files, F.col("source_file").eqNullSafe(F.col("_file"))).drop("_file")
    inside = F.least(F.greatest(F.coalesce("source_pos", F.lit(0)), F.lit(0)), F.lit((1 << 40) - 1))
    bucket = order_buckets(once, F.col("_file_no") * F.lit(1 << 40) + inside, **bucket_kw)
    one, kept = F.lit(1).cast("long"), F.when(F.col("op") == "d", 0).otherwise(1).cast("long")
    numbered = keyed_prefix_scan(once, ["id"], [F.col("_file_no"), F.col("source_pos")], {"_rn": ("sum", one), "version": ("sum", kept)}, bucket)
    following = numbered.select("id", (F.col("_rn") - 1).alias("_rn"), F.col("source_ts").alias("valid_to"))
    versions = numbered.where(F.col("op") != "d").join(following, ["id", "_rn"], "left")
    return versions.select("id", "version", "user_id", "amount", "status", F.col("source_ts").alias("valid_from"), "valid_to")


def order_change_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """All versions of all orders, so that any order can be read as of any moment."""
    return change_history(located_order_changes(spark, base_dir))


def status_totals(state: DataFrame) -> DataFrame:
    return state.groupBy("status").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount").cast("decimal(18,2)").alias("amount")
    )


def order_status_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order count and amount per status of the current order-header table."""
    return status_totals(change_feed_upsert(spark, base_dir))


# Expected results stated in SQL (DuckDB dialect over the raw tables); the tests compare each job with its SQL.

CHANGE_ENVELOPE_DECODE_SQL = sq.with_ctes(sq.CHANGES) + " SELECT * FROM decoded"

ORDER_CHANGE_HISTORY_SQL = sq.with_ctes(sq.CHANGES, """
        once AS (SELECT DISTINCT ON (id, source_file, source_pos) * FROM decoded_at WHERE id IS NOT NULL),
        v AS (SELECT *, sum(CASE WHEN op <> 'd' THEN 1 ELSE 0 END) OVER w AS version, lead(source_ts) OVER w AS valid_to FROM once
              WINDOW w AS (PARTITION BY id ORDER BY source_file NULLS FIRST, source_pos NULLS FIRST))""") + """
        SELECT id, CAST(version AS BIGINT) AS version, user_id, amount, status, source_ts AS valid_from, valid_to FROM v WHERE op <> 'd'"""

CHANGE_FEED_UPSERT_SQL = sq.with_ctes(sq.CHANGES) + " SELECT * FROM state"

ORDER_STATUS_TOTALS_SQL = sq.with_ctes(sq.CHANGES) + """
        SELECT status, count(*) AS orders, CAST(sum(amount) AS DECIMAL(18,2)) AS amount FROM state GROUP BY status"""
