"""Reminders of products left in the cart, sent once the shopper's session has been silent for a while."""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventkiln.functions.time import duration_us
from eventkiln.operators.ingest import ingest_user_behavior
from eventkiln.streaming.common import read_batches, read_stream, write_batch
from eventkiln.streaming.keyed import KeyedProcess, keyed_process


class CartVisit(KeyedProcess):
    """A visit lasts while rows come at most ``silence`` apart; what was put in the cart and not bought is left behind."""

    output = "remind_at BIGINT, products ARRAY<BIGINT>"

    def __init__(self, silence: int) -> None:
        self.silence = silence

    def _end(self, state: dict[str, Any]) -> Iterator[tuple]:
        left = sorted(state["carted"] - state["bought"])
        if left:
            yield state["last"] + self.silence, left
        state.clear()

    def on_row(self, state: dict[str, Any], at: int, row: dict[str, Any]) -> Iterator[tuple]:
        if state and at - state["last"] > self.silence:
            yield from self._end(state)
        if not state:
            state.update(carted=set(), bought=set())
        state["last"] = at
        if row["behavior"] in "BC":
            state["carted" if row["behavior"] == "C" else "bought"].add(row["product_id"])

    def on_time(self, state: dict[str, Any], now: int) -> Iterator[tuple]:
        if state and now - state["last"] >= self.silence:
            yield from self._end(state)

    def wake_at(self, state: dict[str, Any]) -> int | None:
        return state["last"] + self.silence if state else None


def cart_reminders(lines: DataFrame, silence: str = "30 min", delay: str = "10 seconds") -> DataFrame:
    """``(user_id, session_id, remind_at, products)`` for every visit that ended with products left in the cart."""
    rows = ingest_user_behavior(lines.withWatermark("arrival_ts", delay)).valid
    kind = F.upper("behavior")
    rows = rows.select("arrival_ts", "user_id", "session_id", "seq", "product_id", F.when(kind.isin("B", "C"), kind).otherwise("-").alias("behavior"))
    found = keyed_process(rows, ["user_id", "session_id"], "arrival_ts", ["seq"], CartVisit(duration_us(silence)))
    return found.withColumn("remind_at", F.timestamp_micros("remind_at"))


def start_cart_reminders(spark: SparkSession, source_dir: str, output: str, checkpoint: str, silence: str = "30 min", max_files: int | None = None,
                         available_now: bool = True):
    """Watch the behaviour feed in ``source_dir`` and write reminders to ``output``."""
    found = cart_reminders(read_stream(spark, source_dir, "behavior_lines", max_files), silence)
    writer = found.writeStream.option("checkpointLocation", checkpoint).foreachBatch(lambda df, bid: write_batch(df, output, bid))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def sent_reminders(spark: SparkSession, output: str) -> DataFrame:
    """All reminders written so far."""
    return read_batches(spark, output, "user_id BIGINT, session_id STRING, remind_at TIMESTAMP, products ARRAY<BIGINT>, batch_id INT").drop("batch_id")
