"""Word counts over document texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventkiln.functions.text import split_fields
from eventkiln.plans import sqlparts as sq
from eventkiln.sources.tables import read_table


def tokenize(df: DataFrame, col: str, sep: str = " ", name: str = "word") -> DataFrame:
    """One row per token of ``col`` cut at every ``sep``; trailing empty tokens dropped, others kept."""
    return df.select(F.explode(split_fields(F.col(col), sep)).alias(name))


def count_words(texts: DataFrame, col: str = "text", sep: str = " ") -> DataFrame:
    """``word, n`` over all texts; words compared exactly.  Partial counts combine before the shuffle."""
    return tokenize(texts.select(col), col, sep).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_count(spark: SparkSession, base_dir: str, sep: str = " ") -> DataFrame:
    """Occurrences of every space-separated word across all documents."""
    return count_words(read_table(spark, base_dir, "documents"), "text", sep)


def write_counts_as_text(counts: DataFrame, path: str) -> None:
    """Write ``word, n`` as text lines, one JSON object per line (words may hold newlines or tabs)."""
    counts.select(F.to_json(F.struct("word", "n")).alias("value")).write.mode("overwrite").text(path)


# Expected results stated in SQL (DuckDB dialect over the raw tables); the tests compare each job with its SQL.

WORD_COUNT_SQL = f"""
        SELECT w AS word, count(*) AS n FROM (SELECT unnest({sq.split('text', ' ')}) AS w FROM documents) GROUP BY w"""
