"""Mixing corpus sources to target weights, with a cap on how often a source may repeat.

Every source gets a share of the mix in proportion to its weight. A source that would be read more than
``max_epochs`` times is held at that many, and what it cannot take goes to the others by weight, until no source is
above its cap. Documents are then taken whole: every document as often as the whole part of its source's epochs, and
a seeded choice of documents once more, so that the words taken come close to the target. Only DataFrame functions
are used, and a source of any size is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventkiln.llm.store import corpus_table, free_name
from eventkiln.streaming.common import written

WEIGHTS = (5.0, 2.0, 1.0)
BITS = 12
"""A source's documents are dealt by hash into 2 ** BITS slices; only one slice of a source is put in order."""
LARGE = 0.01
"""Documents above this part of their source are chosen one by one, so there are at most a hundred of a source."""


def word_count(text: Column | str) -> Column:
    """Number of words between ASCII white space; null texts have none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cycled_weights(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """``sources`` with column ``weight``: the given weights in turn, by source name in code point order, null last."""
    place = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place + 1).cast("int")))


def fill_targets(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """``sources(source, source_size, weight)`` with the words to take from each as ``target``.

    The words per unit of weight rise while sources reach their cap; only sums over the sources reach the driver.
    """
    cap, weight = F.col("source_size") * F.lit(float(max_epochs)), F.col("weight")
    wanted = (sources.agg(F.sum("source_size")).first()[0] or 0) * share
    level, before = 0.0, -1.0
    while level > before:
        full = cap <= weight * F.lit(level)
        taken, open_weight = sources.agg(F.sum(F.when(full, cap)), F.sum(F.when(~full, weight))).first()
        if not open_weight:
            level = float("inf")
            break
        before, level = level, max(level, (wanted - (taken or 0.0)) / open_weight)
    return sources.withColumn("target", cap if level == float("inf") else F.least(cap, weight * F.lit(level)))


def _large_choice(sources: DataFrame, sized: DataFrame, limit: Column) -> DataFrame:
    """Which large documents of a source are taken once more: those drawn, and those without which words would lack."""
    large = sized.join(sources, F.col("key").eqNullSafe(F.col("source"))).where(limit)
    lists = large.groupBy("source").agg(F.sort_array(F.collect_list(F.struct("draw", "size"))).alias("large"), F.sum("size").alias("large_size"))
    joined = sources.join(lists.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")), "left").drop("s")
    start = F.struct(F.col("rest").alias("rest"), F.array().cast("array<long>").alias("chosen"))
    small_size = F.col("source_size") - F.coalesce("large_size", F.lit(0))

    def step(state: Column, doc: Column) -> Column:
        drawn = doc["draw"] / 2.0**64 + 0.5 < F.col("part")
        fits = (doc["size"] <= state["rest"]) & (drawn | (state["rest"] > small_size))
        more = F.struct((state["rest"] - doc["size"]).alias("rest"), F.array_append(state["chosen"], doc["draw"]).alias("chosen"))
        return F.when(fits, more).otherwise(state)

    found = F.aggregate(F.coalesce("large", F.array().cast("array<struct<draw:long,size:long>>")), start, step)
    return joined.withColumn("found", found).select(*[c for c in sources.columns if c != "rest"], "found.rest", "found.chosen")


def mix(docs: DataFrame, size: Column, draw: Column, share: float = 1.5, max_epochs: float = 2.0, weights: tuple[float, ...] = WEIGHTS, seed: int = 1) -> DataFrame:
    """``(doc, size, source_size, target, repetitions)`` for every row of ``docs(source, ...)``.

    ``doc`` is a struct of all columns of the row, ``size`` its words, ``draw`` what the seeded choice depends on, and
    ``repetitions`` how often the mix takes it. A null source is a source of its own. Empty documents count nothing
    and repeat like the others; an empty table gives an empty mix. The words taken from a source differ from its
    target by less than a document of 1% of the source, where its documents allow it.
    """
    sized = docs.select(F.struct(*docs.columns).alias("doc"), F.col("source").alias("key"), size.cast("long").alias("size"), F.xxhash64(F.lit(seed), draw).alias("draw"))
    totals = sized.groupBy(F.col("key").alias("source")).agg(F.sum("size").alias("source_size"))
    sources = fill_targets(written(cycled_weights(totals, weights), "sources"), share, max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    sources = sources.withColumn("whole", F.floor(epochs)).withColumn("part", epochs - F.floor(epochs))
    sources = sources.withColumn("rest", F.col("part") * F.col("source_size"))
    is_large = F.col("size") > F.col("source_size") * LARGE
    sources = written(_large_choice(sources, sized, is_large), "source-targets")

    of_source = F.col("key").eqNullSafe(F.col("source"))
    part = F.shiftright("draw", 64 - BITS)
    slices = sized.join(sources.select("source", "source_size"), of_source).where(~is_large).groupBy("source", part.alias("slice")).agg(F.sum("size").alias("n"))
    upto = F.sum("n").over(Window.partitionBy("source").orderBy("slice"))
    reached = slices.withColumn("upto", upto).join(sources.select(F.col("source").alias("s"), "rest"), F.col("source").eqNullSafe(F.col("s")))
    below = F.col("upto") <= F.col("rest")
    edges = reached.groupBy("s").agg(F.min(F.when(~below, F.col("slice"))).alias("edge"), F.max(F.when(below, F.col("upto"))).alias("before"))
    sources = written(sources.join(edges, F.col("source").eqNullSafe(F.col("s")), "left").drop("s").fillna({"before": 0}), "source-cuts")

    rows = sized.join(sources, of_source).withColumn("slice", F.when(is_large, None).otherwise(part))
    at_edge = F.coalesce(F.col("slice") == F.col("edge"), F.lit(False))
    running = F.sum("size").over(Window.partitionBy("source").orderBy("draw").rowsBetween(Window.unboundedPreceding, 0))
    edge = rows.where(at_edge).withColumn("more", F.col("before") + running - F.col("size") / 2 <= F.col("rest"))
    others = rows.where(~at_edge).withColumn("more", F.when(is_large, F.array_contains("chosen", F.col("draw"))).otherwise(F.coalesce(F.col("slice") < F.col("edge"), F.lit(True))))
    repetitions = (F.col("whole") + (F.col("more") & (F.col("part") > 0)).cast("long")).alias("repetitions")
    return edge.unionByName(others).select("doc", "size", "source_size", "target", repetitions)


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document go into a mix of one and a half times the corpus."""
    docs = corpus_table(spark, base_dir, "documents").select("doc_id", "source", word_count("text").alias("words"))
    found = mix(written(docs, "document-sizes"), F.col("words"), F.col("doc_id"))
    taken = (F.col("size") * F.col("repetitions")).alias("taken")
    return found.select("doc.doc_id", "size", "source_size", "target", taken, "doc.source", "repetitions")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mix, each as often as it is taken, with its number as ``repetition``.

    Where ``docs`` has a column of that name, it is kept, and the number's name gets an underscore.
    """
    found = mix(docs, word_count("text"), F.col("doc_id"))
    number = F.explode(F.sequence(F.lit(1), F.col("repetitions"))).alias(free_name(docs, "repetition"))
    return found.where("repetitions > 0").select("doc.*", number)
