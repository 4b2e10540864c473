"""Helpers shared by the streaming jobs: file-table streams, run folders, per-batch idempotent writes."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventkiln.session import checkpoint_root
from eventkiln.sources.tables import SCHEMAS

BATCH = "batch_id"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def is_dir(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on whatever file system the cluster uses."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of folder ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p)]


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder; only for folders that the caller itself made."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def batch_ids(spark: SparkSession, folder: str, complete: bool = True) -> list[int]:
    """Sorted ids of the batches written by :func:`write_batch` (only finished ones when ``complete``)."""
    ids = []
    for name in list_children(spark, folder):
        if name.startswith(f"{BATCH}="):
            if complete and not exists(spark, os.path.join(folder, name, "_SUCCESS")):
                continue
            ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def read_stream(spark: SparkSession, folder: str, table: str, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``table`` in ``folder``: the file or folder ``<table>.parquet``, or the folder ``<table>``.

    New files are picked up as they land; each file is read once.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    for sub in (os.path.join(folder, f"{table}.parquet"), os.path.join(folder, table)):
        if is_dir(spark, sub):
            return reader.option("recursiveFileLookup", "true").parquet(sub)
    if not exists(spark, folder):
        raise FileNotFoundError(f"no folder {folder} to read {table} from")
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(folder)


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint root."""
    path = os.path.join(checkpoint_root(spark), "runs", f"{job}-{uuid.uuid4().hex[:12]}")
    return path


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    Later steps read the files, so a lost executor costs no recomputation of what came before.
    """
    path = run_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_batch(df: DataFrame, folder: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch's rows to ``folder/batch_id=<id>``, replacing that batch if it is replayed.

    A replayed batch after a restart rewrites the same folder, so the output
    never holds a batch twice.
    """
    (df.write.mode("overwrite").format(fmt).save(os.path.join(folder, f"{BATCH}={batch_id}")))


def write_outputs(df: DataFrame, folder: str, batch_id: int, output: str = "output") -> None:
    """Write one micro-batch's rows to ``folder/<output>=<value>/batch_id=<id>``, a folder for each value of ``output``.

    All outputs are written by one job. A replayed batch replaces what it wrote before.
    """
    rows = df.withColumn(BATCH, F.lit(batch_id))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(output, BATCH).parquet(folder)


def read_batches(spark: SparkSession, folder: str, schema: str | None = None) -> DataFrame:
    """All rows written by :func:`write_batch`, with their ``batch_id``."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(folder)


def latest_per_key(df: DataFrame, keys: list[str], value_cols: list[str]) -> DataFrame:
    """Per key, the values from the greatest ``batch_id`` (the final state of an update-mode result)."""
    last = df.groupBy(*keys).agg(F.max_by(F.struct(*value_cols), F.col(BATCH)).alias("_v"))
    return last.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in value_cols])
