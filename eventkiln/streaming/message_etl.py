"""The message enrichment as a checkpointed stream into a folder.

Each micro-batch decodes its messages (rejects go to their own folder with a
reason), reloads the area dimension (so a new snapshot is used as soon as it
loads), enriches and flattens the elements, and writes them to its own batch
folder.  Progress is checkpointed; a batch replayed after a restart rewrites its
own folder, so a stop and restart neither loses nor repeats rows.  Optionally
each row is also published as one JSON object to a Kafka topic.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventkiln.plans.messages import ENRICHED_COLUMNS, decode_messages, enrich_messages, message_rejects
from eventkiln.sources.sinks import publish_json
from eventkiln.sources.tables import read_table
from eventkiln.streaming.common import read_batches, read_stream, run_folder, write_batch

ENRICHED_SCHEMA = (
    "seq BIGINT, pos INT, type STRING, score DOUBLE, level STRING, dt STRING, country STRING, area STRING, batch_id INT"
)


def start_message_etl(
    spark: SparkSession,
    source_dir: str,
    dimension_dir: str,
    output: str,
    checkpoint: str,
    max_files: int | None = None,
    available_now: bool = True,
    kafka: dict | None = None,
):
    """Start the enrichment stream; ``kafka`` (``servers``, ``topic``) also publishes the rows."""
    messages = read_stream(spark, source_dir, "metric_messages", max_files)

    def batch(df: DataFrame, bid: int) -> None:
        snapshots = read_table(spark, dimension_dir, "area_snapshots")
        rows = enrich_messages(df, snapshots)
        write_batch(rows, os.path.join(output, "rows"), bid)
        write_batch(message_rejects(decode_messages(df)), os.path.join(output, "rejects"), bid)
        if kafka:
            publish_json(rows, kafka["servers"], kafka["topic"])

    writer = messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(batch)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def written_rows(spark: SparkSession, output: str) -> DataFrame:
    return read_batches(spark, os.path.join(output, "rows"), ENRICHED_SCHEMA).select(*ENRICHED_COLUMNS)


def resumable_message_etl(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the enrichment stream over all messages and return the rows in the output folder."""
    run = run_folder(spark, "resumable_message_etl")
    q = start_message_etl(spark, base_dir, base_dir, os.path.join(run, "out"), os.path.join(run, "checkpoint"))
    q.awaitTermination()
    return written_rows(spark, os.path.join(run, "out"))
