"""Sinks: console, text lines, Kafka topics, external list stores, fixed-size buffered batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def console_sink(df: DataFrame, label: str | None = None, n: int = 20):
    """Print rows: ``show`` for a batch frame, the console sink for a stream."""
    if df.isStreaming:
        return df.writeStream.format("console").option("truncate", False).queryName(label or "console").start()
    if label:
        print(label)
    df.show(n, truncate=False)
    return None


def text_sink(df: DataFrame, path: str, sep: str = ",", files: int | None = None) -> None:
    """Write rows as text lines (columns joined by ``sep``, nulls empty); ``files`` only when a file count is asked for."""
    out = df.select(F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns]).alias("value"))
    if files:
        out = out.repartition(files)
    out.write.mode("overwrite").text(path)


def publish_json(df: DataFrame, servers: str, topic: str) -> None:
    """Publish every row as one JSON object (no key) to a Kafka topic (needs the Kafka connector)."""
    (df.select(F.to_json(F.struct(*df.columns)).alias("value"))
       .write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save())


def kafka_source_options(servers: str, topic: str, start: str = "earliest") -> dict[str, str]:
    """Options of a Kafka stream read from the beginning without committing offsets to the brokers."""
    return {"kafka.bootstrap.servers": servers, "subscribe": topic, "startingOffsets": start}


def push_to_list_store(
    df: DataFrame,
    key: str,
    value: str,
    order: str,
    client_factory: Callable[[], object],
    batch_size: int = 500,
) -> None:
    """Push ``value`` onto the list ``key`` of an external store, newest first, from every partition.

    Rows are clustered by key and sorted by ``order`` inside each partition, so
    a key's values are pushed oldest first and the newest ends at the head.
    Each partition opens one client (``client_factory()``), which must offer
    ``lpush(key, *values)`` and ``close()``; values are sent in groups of
    ``batch_size``.  Delivery is at least once: a retried task pushes again.
    """
    ordered = df.select(F.col(key).cast("string").alias("k"), F.col(value).cast("string").alias("v"), F.col(order).alias("o"))
    ordered = ordered.repartition(F.col("k")).sortWithinPartitions("k", "o")

    def push(rows: Iterable) -> None:
        client = client_factory()
        try:
            cur, buf = None, []
            for r in rows:
                if r.k != cur or len(buf) >= batch_size:
                    if buf:
                        client.lpush(cur, *buf)
                    cur, buf = r.k, []
                buf.append(r.v)
            if buf:
                client.lpush(cur, *buf)
        finally:
            client.close()

    ordered.foreachPartition(push)
