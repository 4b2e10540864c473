"""Running all line-feed ingests in one pass each: typed table, rejects and exact counters.

Each feed's tagged frame (typed columns plus ``reject_reason``) is written once,
split into ``outcome=accepted`` and ``outcome=rejected`` folders, with an
``Observation`` attached that counts both outcomes while the rows stream
through the write.  The counts therefore come from the same job that wrote the
outputs, without a second scan.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventkiln.operators.ingest import (
    REASON,
    Parsed,
    ingest_access_log,
    ingest_ad_clicks,
    ingest_keyed_times,
    ingest_order_deliveries,
    ingest_order_items,
    ingest_orders,
    ingest_user_behavior,
)
from eventkiln.sources.sinks import push_to_list_store
from eventkiln.sources.tables import read_table
from eventkiln.streaming.common import run_folder

FEEDS = {
    "access_lines": ingest_access_log,
    "ad_click_lines": ingest_ad_clicks,
    "behavior_lines": ingest_user_behavior,
    "order_lines": ingest_orders,
    "order_item_lines": ingest_order_items,
    "order_delivery_lines": ingest_order_deliveries,
    "key_time_lines": ingest_keyed_times,
}


def write_ingest(parsed: Parsed, path: str) -> None:
    """Write typed rows and rejects of one feed in a single job."""
    out = parsed.tagged.withColumn("outcome", F.when(F.col(REASON).isNull(), "accepted").otherwise("rejected"))
    out.write.mode("overwrite").partitionBy("outcome").parquet(path)


def run_ingests(spark: SparkSession, base_dir: str, out_dir: str, parallel: int = 4) -> list[tuple[str, int, int]]:
    """Ingest every raw line feed into ``out_dir/<table>``; return (table, accepted, rejected).

    The feeds are independent, so their jobs are submitted concurrently and
    share the cluster's cores.
    """

    def one(item):
        table, ingest = item
        parsed, obs = ingest(read_table(spark, base_dir, table)).observed(f"ingest_{table}")
        write_ingest(parsed, os.path.join(out_dir, table))
        m = obs.get
        return table, int(m["accepted"]), int(m["rejected"])

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        return list(pool.map(one, FEEDS.items()))


def ingest_counters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows accepted and rejected by each feed's ingest, counted during the writing job."""
    counts = run_ingests(spark, base_dir, run_folder(spark, "ingest"))
    return spark.createDataFrame(counts, "table_name STRING, accepted BIGINT, rejected BIGINT")


def list_store_export(spark: SparkSession, base_dir: str, client_factory: Callable[[], object] | None = None) -> DataFrame:
    """Login attempts for an external list store: one list per user and one JSON value per attempt.

    With a ``client_factory`` (see ``push_to_list_store``) the values are pushed from every partition, so that each
    user's list holds the newest attempt first. Without one nothing is sent. Returns ``list_key, value, seq`` either way.
    """
    logins = read_table(spark, base_dir, "login_events")
    values = logins.select(
        F.col("user_id").alias("list_key"),
        F.to_json(F.struct("seq", "user_id", "ip", "event_type", "ts")).alias("value"),
        "seq",
    )
    if client_factory:
        push_to_list_store(values, "list_key", "value", "seq", client_factory)
    return values
