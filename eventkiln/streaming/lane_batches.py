"""Rows of each input lane handed on in groups of fixed size, across micro-batches and restarts.

Lanes are few and busy, so their rows are numbered by many tasks. Between micro-batches only the unsent tail of each
lane, shorter than a group, and the number of groups sent are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventkiln.operators.sequences import keyed_prefix_scan, order_buckets
from eventkiln.streaming.common import read_batches, read_stream, write_batch
from eventkiln.streaming.state_table import StateTable

BATCH_SCHEMA = "lane INT, batch_no BIGINT, seqs ARRAY<BIGINT>, lines ARRAY<STRING>"


def start_lane_batches(spark: SparkSession, source_dir: str, output: str, checkpoint: str, n: int = 2, max_files: int | None = None,
                       available_now: bool = True):
    """Write groups of ``n`` rows per lane to ``output/groups``; a shorter rest waits for the rows to come.

    Files must arrive in ``seq`` order; inside a micro-batch rows may lie in any order.
    """
    tails = StateTable(spark, f"{output}/tails", "lane INT, seq BIGINT, line STRING, sent BIGINT", F.lit(0))

    def batch(df: DataFrame, bid: int) -> None:
        before = tails.read(bid)
        sent = before.groupBy("lane").agg(F.max("sent").alias("sent"))
        rows = df.select("lane", "seq", "line").union(before.where("seq is not null").select("lane", "seq", "line"))
        one = F.lit(1).cast("long")
        numbered = keyed_prefix_scan(rows, ["lane"], [F.col("seq")], {"rn": ("sum", one)}, order_buckets(rows, F.col("seq")))
        groups = numbered.groupBy("lane", F.ceil(F.col("rn") / n).alias("no")).agg(F.sort_array(F.collect_list(F.struct("seq", "line"))).alias("rows"))
        groups = groups.join(sent, "lane", "left").withColumn("batch_no", F.col("no") + F.coalesce("sent", F.lit(0))).persist()
        full = F.size("rows") == n
        write_batch(groups.where(full).select("lane", "batch_no", F.col("rows.seq").alias("seqs"), F.col("rows.line").alias("lines")), f"{output}/groups", bid)
        last = groups.groupBy("lane").agg(F.max(F.when(full, F.col("batch_no"))).alias("now"))
        rest = groups.where(~full).select("lane", F.explode("rows").alias("row")).select("lane", "row.seq", "row.line")
        lanes = sent.join(last, "lane", "full").select("lane", F.coalesce("now", "sent", F.lit(0)).alias("sent"))
        tails.replace(bid, [0], lanes.join(rest, "lane", "left").select("lane", "seq", "line", "sent"))
        groups.unpersist()

    writer = read_stream(spark, source_dir, "access_lines", max_files).writeStream.option("checkpointLocation", checkpoint).foreachBatch(batch)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def sent_batches(spark: SparkSession, output: str) -> DataFrame:
    """All groups handed on so far."""
    return read_batches(spark, f"{output}/groups", BATCH_SCHEMA + ", batch_id INT").drop("batch_id")
