"""Running word counts over a stream of document files, resumable from a checkpoint.

The aggregation state lives in Spark's state store (checkpointed); every
micro-batch emits the counts it changed (update mode) and writes them to its own
batch folder.  A batch replayed after a restart rewrites its own folder, so the
final count of a word is the value from the latest batch that touched it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from eventkiln.plans.words import count_words
from eventkiln.streaming.common import latest_per_key, read_batches, read_stream, run_folder, write_batch


def start_word_count_stream(
    spark: SparkSession,
    source_dir: str,
    output: str,
    checkpoint: str,
    max_files: int | None = None,
    available_now: bool = True,
):
    """Start the stream; returns the ``StreamingQuery``."""
    docs = read_stream(spark, source_dir, "documents", max_files)
    counts = count_words(docs, "text")
    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, bid: write_batch(df, output, bid))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def final_word_counts(spark: SparkSession, output: str) -> DataFrame:
    """Current counts: per word, the count of the latest batch that changed it."""
    return latest_per_key(read_batches(spark, output), ["word"], ["n"])


def word_count_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the word-count stream over all documents and return the resulting counts."""
    run = run_folder(spark, "word_count_stream")
    q = start_word_count_stream(spark, base_dir, os.path.join(run, "out"), os.path.join(run, "checkpoint"))
    q.awaitTermination()
    return final_word_counts(spark, os.path.join(run, "out"))
