"""What each text filter contributes, and how much that depends on the order in which filters run.

Every document is reduced to the set of filters that it fails, as a bit mask, and documents with equal masks are counted
together as cells. A recursive query then builds all orders of the filters: it extends each prefix by every filter
not used yet, carries the bits applied so far along with each mask, and tells for each mask what the new step does with
it. So texts are read once, and all orders together cost a join of small tables.
"""

from __future__ import annotations

from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventkiln.llm.store import corpus_table
from eventkiln.streaming.common import written

SPACE = r"[\x20\x09-\x0D]+"
CHECKS = "ABCD"
"""Filters that look at one text: too short, too repetitive, too many capitals, symbols of code or markup."""
COPIES = "E"
"""The filter for texts that another document with a smaller id has as well."""

STEPS_SQL = """
WITH RECURSIVE steps(prefix, applied, bit, failed) AS (
    SELECT '', 0, 0, failed FROM (SELECT DISTINCT failed FROM {cells})
    UNION ALL
    SELECT concat(prefix, letter), applied | bit, shiftleft(1, position(letter, {letters}) - 1), failed
    FROM (SELECT *, explode(filter(split({letters}, ''), x -> position(x, prefix) = 0)) AS letter FROM steps)
)
SELECT prefix, cast(length(prefix) AS int) AS step, right(prefix, 1) AS letter, failed,
       failed & bit <> 0 AND failed & applied = 0 AS removes, failed & (applied | bit) = 0 AS keeps,
       failed & bit <> 0 AND failed & applied <> 0 AS repeats, failed = bit AS alone
FROM steps WHERE prefix <> ''
"""
"""Every prefix of every order, and what its last step does with the documents of each mask."""


def failed_checks(text: Column | str) -> Column:
    """The filters of ``CHECKS`` that a text fails, as a bit mask; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, SPACE), "")
    failures = [
        F.size(words) < 50,
        100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        100 * F.regexp_count(text, F.lit("[A-Z]")).cast("long") > 5 * F.length(text).cast("long"),
        text.rlike(r"[#$%&*|]"),
    ]
    mask = F.lit(0)
    for place, failure in enumerate(failures):
        mask = mask + F.when(failure, 1 << place).otherwise(0)
    return mask


def filter_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(part, failed, good, toxic, n)``: how many documents of each source fail which filters.

    ``docs(doc_id, text, source, ...)``; ``labels(doc_id, quality, toxic, ...)`` may lack documents, and of repeated
    labels any 1 counts. A null source is the empty one. Documents without an id are never copies and have no labels;
    rows that share an id are not copies of each other. A text of any number of copies is settled by one row per
    source and label, so no group of copies is ever gathered.
    """
    columns = F.coalesce("source", F.lit("")).alias("part"), failed_checks("text").alias("failed"), F.md5(F.coalesce("text", F.lit(""))).alias("text")
    known = labels.where("doc_id is not null").groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = docs.select("doc_id", *columns).join(known, "doc_id", "left")
    keys = ["text", "part", "failed", F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic")]
    once = rows.groupBy("doc_id", *keys).agg(F.count("*").alias("n"))
    groups = once.groupBy("text", "part", "failed", "good", "toxic").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("doc_id").isNull(), F.col("n")).otherwise(0)).alias("nameless"), F.min("doc_id").alias("first"), F.min_by("n", "doc_id").alias("firsts"))
    groups = written(groups, "text-groups")
    least = groups.groupBy("text").agg(F.min("first").alias("least"))
    unique = F.col("nameless") + F.when(F.col("first") == F.col("least"), F.col("firsts")).otherwise(0)
    both = F.array(F.struct(F.col("failed"), unique.alias("n")), F.struct((F.col("failed") + (1 << len(CHECKS))).alias("failed"), (F.col("n") - unique).alias("n")))
    cells = groups.join(least, "text").select("part", "good", "toxic", F.inline(both))
    return cells.where("n > 0").groupBy("part", "failed", "good", "toxic").agg(F.sum("n").alias("n"))


def audit_orders(cells: DataFrame, letters: str) -> DataFrame:
    """What every step of every order of the filters does, per part: a row per ``(part, filter_order, step)``.

    ``cells(part, failed, good, toxic, n)`` count documents by the filters they fail; bit 0 of ``failed`` is the first
    of ``letters``. ``kept`` documents are left after the step, ``removed`` ones go in it, ``redundant`` ones had gone
    before, ``unique_fails`` fail no other filter; ``good_lost`` and ``toxic_lost`` are among the removed. ``shapley``
    is what the step's filter removes, summed over all orders. An empty table gives no rows.
    """
    cells = written(cells, "filter-cells")
    steps = written(cells.sparkSession.sql(STEPS_SQL, cells=cells, letters=letters), "filter-steps")

    def total(which: str) -> Column:
        return F.sum(F.when(F.expr(which), F.col("n")).otherwise(0))

    counts = cells.join(steps, "failed").groupBy("part", "prefix", "step", "letter").agg(
        total("keeps").alias("kept"), total("removes").alias("removed"), total("repeats").alias("redundant"), total("alone").alias("unique_fails"),
        total("removes and good").alias("good_lost"), total("removes and toxic").alias("toxic_lost"))
    counts = written(counts, "filter-counts")
    orders = F.element_at(F.array(*[F.lit(factorial(len(letters) - k)) for k in range(1, len(letters) + 1)]), F.col("step"))
    shares = counts.groupBy("part", "letter").agg(F.sum(F.col("removed") * orders).alias("shapley"))
    whole = steps.where(F.col("step") == len(letters)).select(F.col("prefix").alias("filter_order")).distinct()
    places = whole.select("filter_order", F.explode(F.sequence(F.lit(1), F.lit(len(letters)))).alias("step"))
    places = places.withColumn("prefix", F.expr("left(filter_order, step)"))
    found = places.join(counts.drop("step"), "prefix").join(shares, ["part", "letter"])
    return found.select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def document_filter_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five filters over all documents, in every order, by source."""
    return audit_orders(filter_cells(corpus_table(spark, base_dir, "documents"), corpus_table(spark, base_dir, "labels")), CHECKS + COPIES)


DOCUMENT_FILTER_AUDIT_SQL = r"""
WITH labelled AS (SELECT doc_id, max(quality) AS quality, max(toxic) AS toxic FROM labels GROUP BY 1),
texts AS (SELECT d.doc_id, coalesce(d.text, '') AS text, coalesce(d.source, '') AS part, l.quality = 1 AS good, l.toxic = 1 AS toxic
          FROM documents d LEFT JOIN labelled l ON l.doc_id = d.doc_id),
cut AS (SELECT *, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM texts),
checked AS (SELECT part, good, toxic, map(['A', 'B', 'C', 'D', 'E'], [
                len(words) < 50, 100 * len(list_distinct(words)) < 65 * len(words),
                100 * len(regexp_extract_all(text, '[A-Z]')) > 5 * length(text), regexp_matches(text, '[#$%&*|]'),
                coalesce(doc_id > min(doc_id) OVER (PARTITION BY text), false)]) AS fails FROM cut),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x),
orders AS (SELECT a.x || b.x || c.x || d.x || e.x AS filter_order FROM letters a, letters b, letters c, letters d, letters e
           WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5),
cells AS (SELECT part, coalesce(good, false) AS good, coalesce(toxic, false) AS toxic, fails, count(*) AS n FROM checked GROUP BY ALL),
steps AS (SELECT *, filter_order[step] AS letter, fails[filter_order[step]] AS fails_here,
                 len(list_filter(range(1, step), lambda k: fails[filter_order[k]])) > 0 AS gone,
                 len(list_filter(map_values(fails), lambda f: f)) AS failures
          FROM cells, orders, (SELECT unnest(range(1, 6)) AS step)),
counts AS (SELECT part, filter_order, CAST(step AS INTEGER) AS step, letter,
                  coalesce(sum(n) FILTER (NOT gone AND NOT fails_here), 0) AS kept, coalesce(sum(n) FILTER (NOT gone AND fails_here), 0) AS removed,
                  coalesce(sum(n) FILTER (gone AND fails_here), 0) AS redundant, coalesce(sum(n) FILTER (fails_here AND failures = 1), 0) AS unique_fails,
                  coalesce(sum(n) FILTER (NOT gone AND fails_here AND good), 0) AS good_lost,
                  coalesce(sum(n) FILTER (NOT gone AND fails_here AND toxic), 0) AS toxic_lost
           FROM steps GROUP BY ALL)
SELECT * EXCLUDE (letter), sum(removed) OVER (PARTITION BY part, letter) AS shapley FROM counts
"""
"""The same results for one machine: every order is applied to every group of documents."""
