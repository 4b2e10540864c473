"""Document quality from a sparse ensemble of readable rules.

Boosted trees over simple text statistics propose rules: every path from a root to a node is a conjunction of
thresholds. A logistic regression with an L1 penalty keeps the few rules that matter and weighs them. The result is a
single Spark column expression, so scoring a corpus is a plain projection.
"""

from __future__ import annotations

import re
from functools import reduce
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventkiln.llm.store import corpus_table
from eventkiln.streaming.common import written

LABELLED = 20_000
"""Most labelled documents that rules are learned from, chosen by a hash of their id."""


class Rule(NamedTuple):
    """Conditions ``(statistic, is_above, threshold)`` that must all hold, and what they add to the log odds."""

    conditions: tuple[tuple[int, bool, float], ...]
    weight: float


def statistics(text: Column | str) -> dict[str, Column]:
    """Text statistics by name, each a double; a null text counts as empty."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))

    def count(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)).cast("double")

    length, found = F.greatest(F.length(text), F.lit(1)), count(r"\S+")
    filled = F.greatest(found, F.lit(1.0))
    lines = F.split(text, "\n")
    words = F.split(F.lower(text), r"\s+")
    return {
        "words": F.log1p(found),
        "word_length": (length / filled).cast("double"),
        "upper_share": count(r"\p{Lu}") / length,
        "digit_share": count(r"[0-9]") / length,
        "symbol_share": count(r"[^\p{L}\p{N}\s.,]") / length,
        "symbol_words": count(r"[^\p{L}\p{N}\s.,]+(?=\s|$)") / filled,
        "bar_share": count(r"\|") / filled,
        "exclaimed": count(r"!!") / filled,
        "stops_per_word": count(r"[.?!](?=\s|$)") / filled,
        "distinct_words": F.size(F.array_distinct(words)) / F.size(words),
        "distinct_lines": F.size(F.array_distinct(lines)) / F.size(lines),
        "words_per_line": F.log1p(found / F.size(lines)),
    }


def _rules(tree: str) -> set[tuple[tuple[int, bool, float], ...]]:
    """The conjunctions on all paths of a tree, read from its printed form."""
    found, path = set(), []
    for line in tree.splitlines():
        if part := re.match(r"( *)(If|Else) \(feature (\d+) (<=|>) ([-\d.E]+)\)", line):
            depth = len(part[1])
            path = [(d, c) for d, c in path if d < depth] + [(depth, (int(part[3]), part[4] == ">", float(part[5])))]
            found.add(tuple(c for _, c in path))
    return found


def _holds(conditions: tuple[tuple[int, bool, float], ...], values: Column) -> Column:
    checks = [values[k] > F.lit(t) if above else values[k] <= F.lit(t) for k, above, t in conditions]
    return reduce(Column.__and__, checks)


def learn_rules(labelled: DataFrame, trees: int = 12, depth: int = 3, penalty: float = 0.001) -> tuple[float, list[Rule]]:
    """The intercept and the rules learned from ``labelled(values array<double>, label double)``.

    With one class only, or no rows, there are no rules and the intercept is the smoothed log odds.
    """
    seen = {row[0]: row[1] for row in labelled.groupBy("label").count().collect()}
    bad, good = seen.get(0.0, 0), seen.get(1.0, 0)
    if not bad or not good:
        import math

        return math.log((good + 0.5) / (bad + 0.5)), []
    rows = labelled.select("values", "label", array_to_vector("values").alias("features"))
    forest = GBTClassifier(maxIter=trees, maxDepth=depth, maxBins=64, seed=7, labelCol="label").fit(rows)
    found = sorted(set().union(*(_rules(tree.toDebugString) for tree in forest.trees)))
    held = F.array(*[_holds(rule, F.col("values")).cast("double") for rule in found])
    fitted = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60, standardization=False).fit(rows.select("label", array_to_vector(held).alias("features")))
    return fitted.intercept, [Rule(r, float(w)) for r, w in zip(found, fitted.coefficients.toArray()) if w]


def compile_rules(intercept: float, rules: list[Rule], values: Column) -> Column:
    """The probability of label 1 as a column expression over an array of statistics."""
    odds = reduce(Column.__add__, [F.when(_holds(r.conditions, values), F.lit(r.weight)).otherwise(0.0) for r in rules], F.lit(intercept))
    return 1.0 / (1.0 + F.exp(-odds))


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """``(doc_id, score, predicted)`` for every row of ``docs(doc_id, text, ...)``.

    ``labels(doc_id, quality)`` name the documents to learn from; labels that are null or without a document are
    ignored. Null and empty texts are scored like any other. Rules see nothing but the text.
    """
    scored = written(docs.select("doc_id", F.array(*statistics("text").values()).alias("values")), "text-statistics")
    chosen = labels.where("quality is not null").select(F.col("doc_id").alias("id"), F.col("quality").cast("double").alias("label"))
    chosen = written(chosen.orderBy(F.xxhash64("id"), "id").limit(LABELLED), "quality-labels")
    labelled = written(scored.join(chosen, F.col("doc_id") == F.col("id")).select("values", "label").coalesce(4), "labelled-statistics")
    score = compile_rules(*learn_rules(labelled), F.col("values"))
    return scored.select("doc_id", score.alias("score")).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document; a fifth of the labels is held out for checking the scores."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = corpus_table(spark, base_dir, "labels").where(~held_out)
    found = score_quality(corpus_table(spark, base_dir, "documents"), labels)
    return found.select("doc_id", held_out.alias("held_out"), "score", "predicted")
