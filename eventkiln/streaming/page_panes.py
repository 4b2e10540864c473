"""Hot pages on a running stream, from counts per URL and short pane instead of per window.

A request is counted once, in its pane. When the watermark passes the end of windows, their panes are added up and ranked,
so nothing is copied into the 120 windows that cover a request. Panes live in a state table
until their last window has closed.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventkiln.functions.time import duration_us, floor_to, from_micros, micros
from eventkiln.operators.ingest import ingest_access_log
from eventkiln.operators.window_ranks import top_per_window
from eventkiln.operators.windows import window_panes
from eventkiln.streaming.common import read_batches, read_stream, write_batch
from eventkiln.streaming.state_table import StateTable

RANK_SCHEMA = "window_end TIMESTAMP, rank INT, url STRING, views BIGINT, batch_id INT"


def start_page_panes(spark: SparkSession, source_dir: str, output: str, checkpoint: str, size: str = "10 min", slide: str = "5 s",
                     delay: str = "10 s", n: int = 3, max_files: int | None = None, available_now: bool = True):
    """Rank the ``n`` most requested URLs of each window to ``output/ranks`` once its end lies ``delay`` behind the latest request.

    Requests count in all windows that are still open, also when late for their own pane. Malformed lines go to
    ``output/rejects``. Files must arrive in ``seq`` order.
    """
    size_us, slide_us, delay_us = duration_us(size), duration_us(slide), duration_us(delay)
    panes = StateTable(spark, f"{output}/panes", "url STRING, pane TIMESTAMP, views BIGINT", F.lit(0))
    clock = StateTable(spark, f"{output}/clock", "latest TIMESTAMP", F.lit(0))

    def closed_up_to(latest: int | None) -> int:
        """End of the last window that is closed once a request of time ``latest`` has been seen."""
        return -(1 << 60) if latest is None else (latest - delay_us + 1000) // slide_us * slide_us

    def batch(df: DataFrame, bid: int) -> None:
        parsed = ingest_access_log(df)
        write_batch(parsed.rejects, f"{output}/rejects", bid)
        pane = from_micros(floor_to(micros("ts"), math.gcd(size_us, slide_us))).alias("pane")
        new = parsed.valid.groupBy("url", pane).agg(F.count("*").alias("views"), F.max("ts").alias("latest")).persist()
        before = clock.read(bid).agg(F.max(micros("latest"))).first()[0]
        latest = max((t for t in (before, new.agg(F.max(micros("latest"))).first()[0]) if t is not None), default=None)
        done, now = closed_up_to(before), closed_up_to(latest)
        counts = panes.read(bid).unionByName(new.drop("latest")).groupBy("url", "pane").agg(F.sum("views").alias("views")).persist()
        started = counts.where(micros("pane") < F.lit(now))
        windows = window_panes(started, ["url"], "pane", size_us, slide_us, end_after=F.lit(done), weight=F.col("views"))
        closed = windows.withColumn("_hi", F.least("_hi", F.lit(now - size_us))).where("_lo <= _hi")
        write_batch(top_per_window(closed, "url", size_us, slide_us, n, name="views"), f"{output}/ranks", bid)
        panes.replace(bid, [0], counts.where(micros("pane") + F.lit(size_us) > F.lit(now)))
        clock.replace(bid, [0], spark.range(1).select(from_micros(F.lit(latest).cast("long")).alias("latest")))
        counts.unpersist()
        new.unpersist()

    writer = read_stream(spark, source_dir, "access_lines", max_files).writeStream.option("checkpointLocation", checkpoint).foreachBatch(batch)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def ranked_pages(spark: SparkSession, output: str) -> DataFrame:
    """The rankings of all windows closed so far."""
    return read_batches(spark, f"{output}/ranks", RANK_SCHEMA).drop("batch_id")
