"""Cleaning a text corpus for language-model training, stage by stage.

Each stage takes ``(spark, docs, base_dir)`` and returns the documents that go on. ``run`` applies all of them to the
table ``documents`` of a folder and writes what each stage keeps, so that a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventkiln.llm import decontamination, language, mixing, simhash, substrings
from eventkiln.llm.store import corpus_table
from eventkiln.streaming.common import written


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents in a known language."""
    return language.known_language(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without the long passages that occur elsewhere."""
    return substrings.cut_repeats(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that hold no item of the table ``benchmark``."""
    return decontamination.drop_leaks(docs, corpus_table(spark, base_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed_documents(docs)


STAGES = [
    ("language ID", keep_known_languages),
    ("near duplicates", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The training mix made of the table ``documents`` in ``base_dir``."""
    docs = corpus_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
