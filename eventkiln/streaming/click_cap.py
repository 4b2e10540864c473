"""The daily click cap on a running stream: passed clicks, alerts and rejected lines go to outputs of their own.

The number of clicks per user, ad and day is kept in a state table in parts by day and user, so a micro-batch mostly
rewrites counters of the present day. Clicks of a batch are numbered by the split-key scan on top of their counter, which
spreads a user who clicks all day over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventkiln.operators.ingest import ingest_ad_clicks
from eventkiln.plans.clicks import daily_cap
from eventkiln.streaming.common import exists, read_stream, write_batch, write_outputs
from eventkiln.streaming.state_table import StateTable, hash_part

KEYS = ["user_id", "ad_id", "day"]
OUTPUT_SCHEMA = "output STRING, seq BIGINT, user_id BIGINT, ad_id BIGINT, province STRING, city STRING, ts TIMESTAMP"


def start_click_cap(spark: SparkSession, source_dir: str, output: str, checkpoint: str, limit: int = 100, max_files: int | None = None,
                    available_now: bool = True, parts: int = 16):
    """Pass the first ``limit`` clicks per user, ad and UTC day, and report the next one once.

    Clicks go to ``output/rows/output=click``, alerts to ``output/rows/output=alert`` in the same job, and malformed
    lines to ``output/rejects``. Files must arrive in ``seq`` order. A late click counts for its own day. ``parts`` are
    the parts of the counters per day and must stay the same over restarts.
    """
    part = F.unix_date("day") * F.lit(parts) + hash_part(["user_id"], parts)
    counters = StateTable(spark, f"{output}/counters", "user_id BIGINT, ad_id BIGINT, day DATE, n BIGINT", part)

    def batch(df: DataFrame, bid: int) -> None:
        parsed = ingest_ad_clicks(df)
        write_batch(parsed.rejects, f"{output}/rejects", bid)
        clicks = daily_cap(parsed.valid, KEYS[:2], limit).drop("outcome").persist()
        touched = counters.parts_of(clicks)
        before = counters.read(bid, touched)
        number = F.col("rn") + F.coalesce("n", F.lit(0))
        numbered = clicks.where(F.col("rn") <= limit + 1).join(before, KEYS, "left").withColumn("rn", number).where(F.col("rn") <= limit + 1)
        kind = F.when(F.col("rn") <= limit, "click").otherwise("alert").alias("output")
        write_outputs(numbered.select(kind, "seq", "user_id", "ad_id", "province", "city", "ts"), f"{output}/rows", bid)
        new = clicks.groupBy(*KEYS).agg(F.count("*").alias("n"))
        counters.replace(bid, touched, before.unionByName(new).groupBy(*KEYS).agg(F.sum("n").alias("n")))
        clicks.unpersist()

    writer = read_stream(spark, source_dir, "ad_click_lines", max_files).writeStream.option("checkpointLocation", checkpoint).foreachBatch(batch)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def capped_clicks(spark: SparkSession, output: str) -> DataFrame:
    """Passed clicks and alerts written so far, told apart by ``output``."""
    if not exists(spark, f"{output}/rows"):
        return spark.createDataFrame([], OUTPUT_SCHEMA)
    rows = spark.read.schema(OUTPUT_SCHEMA + ", batch_id INT").parquet(f"{output}/rows")
    return rows.select(*[c.split()[0] for c in OUTPUT_SCHEMA.split(", ")])
