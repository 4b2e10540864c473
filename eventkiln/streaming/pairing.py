"""Pairing order items with deliveries as both feeds stream in, with a limit on how long a row may wait."""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventkiln.functions.time import duration_us
from eventkiln.operators.ingest import ingest_order_deliveries, ingest_order_items
from eventkiln.plans.fulfilment import arrival_merged
from eventkiln.streaming.common import read_batches, read_stream, write_batch
from eventkiln.streaming.keyed import KeyedProcess, keyed_process

ITEM = ["seq", "product_name", "price"]
DELIVERY = ["seq", "order_date", "address"]


class OneSlotPairing(KeyedProcess):
    """An arriving row takes the other side's waiting row; otherwise it waits, in place of one of its own side.

    With a limit, a row that has waited longer is given out as ``timed_out``. Every row comes out exactly once, but
    for those that may still wait.
    """

    output = "status STRING, item_seq BIGINT, product_name STRING, price DOUBLE, delivery_seq BIGINT, order_date STRING, address STRING"

    def __init__(self, limit: int | None) -> None:
        self.limit = limit

    def _result(self, status: str, *rows: dict[str, Any]) -> tuple:
        sides = {row["side"]: row for row in rows}
        return status, *(sides[0][c] if 0 in sides else None for c in ITEM), *(sides[1][c] if 1 in sides else None for c in DELIVERY)

    def on_row(self, state: dict[str, Any], at: int, row: dict[str, Any]) -> Iterator[tuple]:
        if state and self.limit is not None and at - state["at"] > self.limit:
            yield self._result("timed_out", state.pop("row"))
            state.clear()
        if state and state["row"]["side"] != row["side"]:
            yield self._result("paired", state["row"], row)
            state.clear()
        else:
            if state:
                yield self._result("replaced", state["row"])
            state.update(at=at, row=row)

    def on_time(self, state: dict[str, Any], now: int) -> Iterator[tuple]:
        if state and self.limit is not None and now - state["at"] >= self.limit:
            yield self._result("timed_out", state["row"])
            state.clear()

    def wake_at(self, state: dict[str, Any]) -> int | None:
        return state["at"] + self.limit if state and self.limit is not None else None


def paired_feeds(item_lines: DataFrame, delivery_lines: DataFrame, wait: str | None = "30 s", delay: str = "10 seconds") -> DataFrame:
    """Pairs and, unless ``wait`` is None, rows that stayed alone, per order in order of arrival.

    ``delay`` is how far rows of a feed may be read out of order of arrival.
    """
    items = ingest_order_items(item_lines.withWatermark("arrival_ts", delay)).valid.select("arrival_ts", "order_id", *ITEM)
    deliveries = ingest_order_deliveries(delivery_lines.withWatermark("arrival_ts", delay)).valid.select("arrival_ts", "order_id", *DELIVERY)
    merged = arrival_merged(items, deliveries).drop("kind")
    return keyed_process(merged, ["order_id"], "arrival_ts", ["side", "seq"], OneSlotPairing(None if wait is None else duration_us(wait)))


def start_pairing(spark: SparkSession, source_dir: str, output: str, checkpoint: str, wait: str | None = "30 s", max_files: int | None = None,
                  available_now: bool = True):
    """Pair the feeds in ``source_dir`` and write what is settled to ``output``."""
    feeds = [read_stream(spark, source_dir, table, max_files) for table in ("order_item_lines", "order_delivery_lines")]
    writer = paired_feeds(*feeds, wait).writeStream.option("checkpointLocation", checkpoint).foreachBatch(lambda df, bid: write_batch(df, output, bid))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def settled_rows(spark: SparkSession, output: str) -> DataFrame:
    """All pairs and single rows written so far."""
    return read_batches(spark, output, f"order_id BIGINT, {OneSlotPairing.output}, batch_id INT").drop("batch_id")
