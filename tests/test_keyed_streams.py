"""Keyed streams keep few states, however many keys are open. All feeds are made up for the tests."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from eventkiln.sources.tables import SCHEMAS
from eventkiln.streaming.cart_reminders import cart_reminders
from eventkiln.streaming.pairing import paired_feeds

START = datetime(2026, 3, 2, tzinfo=UTC)
KEYS = 500


def feed(spark, folder, table, rows):
    spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.parquet(f"{folder}/{table}")
    return spark.readStream.schema(SCHEMAS[table]).parquet(f"{folder}/{table}")


def finish(stream, folder):
    """The rows that ``stream`` gives and the number of states that it keeps."""
    found = []
    writer = stream.writeStream.option("checkpointLocation", f"{folder}/checkpoint").foreachBatch(lambda df, _: found.extend(df.collect()))
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return found, query.lastProgress["stateOperators"][0]["numRowsTotal"]


def test_open_visits_share_states(spark, scratch):
    """The first visits have ended, and as many of later sessions are still open."""
    first = [(k, START, f"{k},{k + 7},1,C,1772409600,early") for k in range(KEYS)]
    later = [(KEYS + k, START + timedelta(hours=2), f"{k},{k + 7},1,C,1772416800,late") for k in range(KEYS)]
    found, states = finish(cart_reminders(feed(spark, f"{scratch}/carts", "behavior_lines", first + later)), f"{scratch}/carts")
    assert sorted((r.user_id, r.session_id, r.products) for r in found) == [(k, "early", [k + 7]) for k in range(KEYS)]
    assert 0 < states <= 128


def test_waiting_items_share_states(spark, scratch):
    """The first items have met their deliveries; as many later ones still wait."""
    items = [(k, START, f"{k},cup,1.50") for k in range(KEYS)] + [(KEYS + k, START + timedelta(hours=2), f"{k},lid,0.50") for k in range(KEYS)]
    deliveries = [(k, START + timedelta(seconds=5), f"{k},2026-03-02,1 Main Street") for k in range(KEYS)]
    deliveries.append((KEYS, START + timedelta(hours=2), f"{KEYS},2026-03-02,1 Main Street"))
    feeds = [feed(spark, f"{scratch}/orders", table, rows) for table, rows in (("order_item_lines", items), ("order_delivery_lines", deliveries))]
    found, states = finish(paired_feeds(*feeds), f"{scratch}/orders")
    assert sorted((r.order_id, r.status, r.item_seq, r.delivery_seq) for r in found) == [(k, "paired", k, k) for k in range(KEYS)]
    assert 0 < states <= 128
