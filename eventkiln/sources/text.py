"""Text-line and literal-row sources."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession


def text_scan(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """One row per line (column ``value``) of the text files under ``path``; a stream picks up new files."""
    return spark.readStream.text(path) if stream else spark.read.text(path)


def collection_source(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """A small literal table with a declared schema (lookup lists, parameters)."""
    return spark.createDataFrame(list(rows), schema)
