"""Session settings and the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job here relies on: UTC rendering of timestamps, adaptive
# execution (coalescing small shuffle partitions, splitting skewed join
# partitions) and Arrow for the few pandas-backed operators.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    b = SparkSession.builder.appName("eventkiln")
    if master:
        b = b.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        b = b.config(k, v)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Streaming checkpoints, lineage cuts and job outputs that must survive an
    executor loss live under it.  It must be set by whoever runs the session.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return d.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, default: str) -> str:
    """Use the session's checkpoint folder; fall back to ``default`` only when none is set."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        spark.conf.set("spark.checkpoint.dir", default)
        spark.sparkContext.setCheckpointDir(default)
        d = default
    return d
