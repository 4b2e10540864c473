"""Merging a change-feed stream into a current-state table, refreshed per micro-batch.

The state is kept in parts by a hash of the id. Each micro-batch decodes its envelopes (rejects kept with a reason),
takes the last change per id, and merges these into the parts that they touch; all others stay as they are. The change
that stands last in the database's log decides, and deletes are kept as markers, so a late, older change cannot bring a
row back. Totals per status are refreshed for the same parts. A replayed batch starts from the same state as before, so
restarts neither lose nor double changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventkiln.plans.changes import STATE_COLUMNS
from eventkiln.sources.changes import decode_envelopes, located_changes, log_position
from eventkiln.streaming.common import read_stream, run_folder, write_batch
from eventkiln.streaming.state_table import StateTable, hash_part

_STATE = ("id BIGINT, op STRING, source_file STRING, source_pos BIGINT, user_id BIGINT, amount DECIMAL(18,2), status STRING, "
          "updated_at TIMESTAMP")
_TOTALS = "part BIGINT, status STRING, orders BIGINT, amount DECIMAL(28,2)"
PARTS = 64
"""Parts of the state; a larger table wants more, so that a part stays small enough to be rewritten often."""


def _state_table(spark: SparkSession, output: str, parts: int) -> StateTable:
    return StateTable(spark, f"{output}/state", _STATE, hash_part(["id"], parts))


def _totals_table(spark: SparkSession, output: str) -> StateTable:
    return StateTable(spark, f"{output}/totals", _TOTALS, F.col("part"))


def start_change_merge(spark: SparkSession, source_dir: str, output: str, checkpoint: str, max_files: int | None = None,
                       available_now: bool = True, parts: int = PARTS):
    """Start the merge of the topic in ``source_dir`` into ``output``; ``parts`` must stay the same over restarts."""
    envelopes = read_stream(spark, source_dir, "change_envelopes", max_files)
    state, totals = _state_table(spark, output, parts), _totals_table(spark, output)

    def batch(df: DataFrame, bid: int) -> None:
        parsed = decode_envelopes(df)
        write_batch(parsed.rejects, f"{output}/rejects", bid)
        names = [c.split()[0] for c in _STATE.split(", ")]

        def last(rows: DataFrame) -> DataFrame:
            return rows.groupBy("id").agg(F.max_by(F.struct(*names), log_position()).alias("last")).select("last.*")

        changes = last(located_changes(parsed).where("id is not null")).persist()
        touched = state.parts_of(changes)
        state.replace(bid, touched, last(state.read(bid, touched).unionByName(changes)))
        changes.unpersist()
        current = state.read(bid + 1, touched).where("op <> 'd'").groupBy(state.part.alias("part"), "status")
        totals.replace(bid, touched, current.agg(F.count("*").alias("orders"), F.sum("amount").cast("decimal(28,2)").alias("amount")))

    writer = envelopes.writeStream.option("checkpointLocation", checkpoint).foreachBatch(batch)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_state(spark: SparkSession, output: str) -> DataFrame:
    """The merged table as it is now."""
    return _state_table(spark, output, PARTS).read().where("op <> 'd'").select(*STATE_COLUMNS)


def status_totals_of_run(spark: SparkSession, output: str) -> DataFrame:
    """Per-status totals as of the latest merge."""
    sums = _totals_table(spark, output).read().groupBy("status")
    return sums.agg(F.sum("orders").alias("orders"), F.sum("amount").cast("decimal(18,2)").alias("amount"))


def change_feed_upsert_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the merge stream over the change topic and return the resulting current-state table."""
    run = run_folder(spark, "change_feed_upsert")
    start_change_merge(spark, base_dir, f"{run}/out", f"{run}/checkpoint").awaitTermination()
    return current_state(spark, f"{run}/out")


def order_status_totals_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the merge stream and return the per-status totals refreshed after its last merge."""
    run = run_folder(spark, "order_status_totals")
    start_change_merge(spark, base_dir, f"{run}/out", f"{run}/checkpoint").awaitTermination()
    return status_totals_of_run(spark, f"{run}/out")
