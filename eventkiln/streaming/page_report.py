"""A daily traffic report per page, kept up to date from the running access log.

Late requests correct the day they belong to, however old it is. The report and the visitors behind it are state tables
in parts by day and page, so a micro-batch rewrites the days it has requests for and no others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventkiln.functions.text import field, split_fields
from eventkiln.functions.time import utc_date
from eventkiln.operators.ingest import REASON, ingest_access_log
from eventkiln.streaming.common import read_stream, write_batch
from eventkiln.streaming.state_table import StateTable, hash_part

_REPORT = "day DATE, url STRING, requests BIGINT, visitors BIGINT, errors BIGINT, bytes DECIMAL(38,0)"
_VISITORS = "day DATE, url STRING, ip STRING, user_id STRING"
KEYS = ["day", "url"]


def _number(line: Column | str, place: int) -> Column:
    """A field of digits only as a number, or null."""
    text = field(split_fields(F.col(line) if isinstance(line, str) else line, " "), place)
    return F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("bigint"))


def _tables(spark: SparkSession, output: str, parts: int) -> tuple[StateTable, StateTable]:
    part = F.unix_date("day") * F.lit(parts) + hash_part(["url"], parts)
    return StateTable(spark, f"{output}/report", _REPORT, part), StateTable(spark, f"{output}/visitors", _VISITORS, part)


def start_page_report(spark: SparkSession, source_dir: str, output: str, checkpoint: str, max_files: int | None = None, available_now: bool = True,
                      parts: int = 8):
    """Keep the report in ``output`` up to date; ``parts`` are its parts per day and must stay the same over restarts.

    A visitor is an address with a user name. Malformed lines go to ``output/rejects``; lines delivered again count again.
    """
    report, visitors = _tables(spark, output, parts)

    def batch(df: DataFrame, bid: int) -> None:
        parsed = ingest_access_log(df)
        write_batch(parsed.rejects, f"{output}/rejects", bid)
        status, size = _number("line", 7), _number("line", 8)
        rows = parsed.tagged.where(F.col(REASON).isNull()).select(utc_date("ts").alias("day"), "url", "ip", "user_id", status.between(400, 599).alias("error"), size.alias("size"))
        rows = rows.groupBy(*KEYS, "ip", "user_id").agg(F.count("*").alias("requests"), F.count_if("error").alias("errors"), F.sum(F.col("size").cast("decimal(38,0)")).alias("bytes"))
        rows = rows.persist()
        touched = report.parts_of(rows)
        seen = visitors.read(bid, touched).union(rows.select(*KEYS, "ip", "user_id")).distinct()
        visitors.replace(bid, touched, seen)
        people = visitors.read(bid + 1, touched).groupBy(*KEYS).agg(F.count("*").alias("visitors"))
        sums = [F.sum(F.coalesce(c, F.lit(0))).cast(t).alias(c) for c, t in (("requests", "long"), ("errors", "long"), ("bytes", "decimal(38,0)"))]
        both = report.read(bid, touched).select(*KEYS, "requests", "errors", "bytes").unionByName(rows.select(*KEYS, "requests", "errors", "bytes"))
        merged = both.groupBy(*KEYS).agg(*sums).join(people, KEYS)
        report.replace(bid, touched, merged.select("day", "url", "requests", "visitors", "errors", "bytes"))
        rows.unpersist()

    writer = read_stream(spark, source_dir, "access_lines", max_files).writeStream.option("checkpointLocation", checkpoint).foreachBatch(batch)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_report(spark: SparkSession, output: str) -> DataFrame:
    """The report as it is now."""
    return _tables(spark, output, 1)[0].read()
