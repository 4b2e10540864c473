"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has one bit per bit of a 64-bit hash, set where more than half of its word shingles set it.
Documents whose fingerprints differ in few bits are linked. Linked pairs are found by the general pigeonhole
principle: split the 64 bits into parts with a threshold each; if the thresholds add up to ``distance - parts + 1``,
two fingerprints within ``distance`` bits are within the threshold of at least one part. Bits that are set together
share a part, and the thresholds are those with the fewest expected candidates and probes. The plan only decides how
much is compared: the links found are exact for every plan.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventkiln.operators.graph import connected_components
from eventkiln.llm.store import corpus_table, free_name, row_key
from eventkiln.llm.texts import LOWER, SPACE, blocks, frugal, utf8, words
from eventkiln.streaming.common import written

PROBE_COST = 50
"""A probe is shuffled and sorted; comparing a candidate pair costs about this many times less."""
SAMPLE = 4096
"""Distinct fingerprints from which bit correlations and candidate counts are estimated."""


class Part(NamedTuple):
    """A set of fingerprint bits and the number of them in which two fingerprints may differ; below 0: unused."""

    bits: tuple[int, ...]
    threshold: int


def _fingerprint(text: memoryview, starts: list[int], ends: list[int]) -> int:
    """Majority bits of the shingles' hashes, taken in slices so that a very long text needs little memory."""
    ones = np.zeros(64, np.int64)
    for k in range(0, len(starts), 1 << 16):
        pairs = zip(starts[k : k + (1 << 16)], ends[k : k + (1 << 16)])
        hashes = np.array([xxhash.xxh64_intdigest(text[a:b], 42) for a, b in pairs], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<i8")[0])


def _fingerprints(texts: pa.Array, shingle: int) -> Iterator[int]:
    for first, last in blocks(texts):
        data, offsets = utf8(texts.slice(first, last - first))
        found = words(data, offsets)
        lengths = found.ends - found.starts
        starts = np.cumsum(lengths + 1) - lengths - 1
        ends = starts + lengths
        joined = np.full(int((lengths + 1).sum()), 0x20, np.uint8)
        letters = np.ones(len(joined), bool)
        letters[ends] = False
        joined[letters] = LOWER[data[~SPACE[data]]]
        text = memoryview(joined.tobytes())
        for a, b in zip(found.docs[:-1], found.docs[1:]):
            if a == b:
                yield 0
            else:
                yield _fingerprint(text, starts[a : max(a + 1, b - shingle + 1)].tolist(), ends[min(a + shingle, b) - 1 : b].tolist())


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``docs`` with a ``fingerprint`` in place of ``text``; a text without words, or null, has fingerprint 0.

    Words are lower-cased (A-Z) and ``shingle`` of them, joined by spaces, are hashed with XXH64 (seed 42). A text of
    fewer words is one shingle.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array(_fingerprints(batch.column(batch.num_columns - 1), shingle), pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], found], [*batch.schema.names[:-1], "fingerprint"])

    kept = docs.drop("text")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return docs.select(*kept.columns, "text").mapInArrow(frugal(run), f"{schema}, fingerprint long")


def _grouped_bits(sample: np.ndarray) -> np.ndarray:
    """The 64 bits, ordered so that correlated ones are neighbours."""
    bits = (sample[:, None] >> np.arange(64, dtype=np.uint64)) & np.uint64(1)
    centred = bits.astype(float) - bits.mean(0)
    _, vectors = np.linalg.eigh(centred.T @ centred)
    return np.lexsort((np.arange(64), vectors[:, -1].round(9)))


def plan_parts(sample: np.ndarray, total: int, distance: int) -> list[Part]:
    """Parts and thresholds with the least expected work for ``total`` fingerprints like those of ``sample``.

    For each number of parts, dynamic programming spreads the thresholds: ``best[s]`` is the cheapest choice for the
    parts so far whose thresholds add up to ``s``. The cost of a part is its probes plus its candidate pairs.
    """
    order = _grouped_bits(sample) if len(sample) > 1 else np.arange(64)
    scale = (total / max(1, len(sample))) ** 2
    plans = []
    for count in range(2, distance + 2):
        best: dict[int, tuple[float, list[Part]]] = {0: (0.0, [])}
        for bits in np.array_split(order, count):
            mask = np.bitwise_or.reduce(np.uint64(1) << bits.astype(np.uint64))
            near = np.zeros(65)
            for k in range(0, len(sample), 256):
                apart = np.bitwise_count((sample[k : k + 256, None] ^ sample[None, :]) & mask)
                near += np.bincount(apart.ravel(), minlength=65)
            near[0] -= len(sample)
            chance = [sum(float(len(list(combinations(range(len(bits)), k)))) for k in range(t + 1)) for t in range(distance)]
            grown: dict[int, tuple[float, list[Part]]] = {}
            for spent, (cost, parts) in best.items():
                for t in range(-1, distance):
                    probes = total * chance[t] if t >= 0 else 0.0
                    pairs = max(near[: t + 1].sum() * scale, total**2 * chance[t] / 2.0 ** len(bits)) if t >= 0 else 0.0
                    new = cost + PROBE_COST * probes + pairs
                    if spent + t not in grown or new < grown[spent + t][0]:
                        grown[spent + t] = new, [*parts, Part(tuple(int(b) for b in bits), t)]
            best = grown
        plans.append(best[distance - count + 1])
    return min(plans, key=lambda plan: plan[0])[1]


def _signed(bits: tuple[int, ...]) -> int:
    value = sum(1 << b for b in bits)
    return value - (1 << 64) if value >> 63 else value


def near_pairs(distinct: DataFrame, distance: int, parts: list[Part]) -> DataFrame:
    """Pairs ``(a, b)`` of ``node`` from ``distinct(fingerprint, node)`` whose fingerprints differ in few bits."""
    index, probes = [], []
    for number, (bits, threshold) in enumerate(parts):
        if threshold < 0:
            continue
        part = F.col("fingerprint").bitwiseAND(F.lit(_signed(bits)))
        flips = [_signed(c) for k in range(threshold + 1) for c in combinations(bits, k)]
        keyed = [F.struct(F.lit(number).alias("part"), part.bitwiseXOR(F.lit(flip)).alias("key")) for flip in flips]
        index.append(keyed[0])
        probes += keyed
    left = distinct.select(F.col("node").alias("a"), F.col("fingerprint").alias("fa"), F.inline(F.array(*index)))
    right = distinct.select(F.col("node").alias("b"), F.col("fingerprint").alias("fb"), F.inline(F.array(*probes)))
    close = (F.col("fa") < F.col("fb")) & (F.bit_count(F.col("fa").bitwiseXOR(F.col("fb"))) <= distance)
    return left.join(right, ["part", "key"]).where(close).select("a", "b")


def _linked(distinct: DataFrame, distance: int) -> DataFrame:
    """``distinct(fingerprint, node, ...)`` with the ``component`` of each: the smallest node that it is linked with."""
    sample = [row[0] for row in distinct.orderBy(F.xxhash64("fingerprint")).limit(SAMPLE).select("fingerprint").collect()]
    parts = plan_parts(np.array(sample, np.int64).view(np.uint64), distinct.count(), distance)
    links = connected_components(near_pairs(distinct.where("node is not null"), distance, parts))
    return distinct.join(links, "node", "left").withColumn("component", F.coalesce("component", "node"))


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs(doc_id, text, ...)``.

    ``component_id`` is the smallest doc_id that can be reached over links of at most ``distance`` bits, the document
    itself included. Equal fingerprints are compared once, so a large group of copies costs no more than one document.
    Rows that share a doc_id stand for the same document; a null doc_id never names a component unless no other
    document shares its fingerprint, and then the component is null. Other columns are ignored.
    """
    marked = written(fingerprints(docs.select(F.col("doc_id").cast("long"), "text"), shingle), "fingerprints")
    distinct = written(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    named = _linked(distinct, distance).select("fingerprint", F.col("component").alias("component_id"))
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def simhash_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, with fingerprints as 16 hexadecimal digits."""
    found = near_duplicates(corpus_table(spark, base_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """``docs`` with exactly one row of each near-duplicate group: one with the smallest doc_id.

    Rows count one by one, whether they repeat a doc_id, a whole row, or have no doc_id; null ids come last.
    """
    row = free_name(docs, "row")
    keyed = docs.withColumn(row, row_key(docs))
    marked = written(fingerprints(keyed.select(F.col(row).alias("row"), F.col("doc_id").cast("long"), "text"), shingle), "fingerprints")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    distinct = marked.groupBy("fingerprint").agg(F.min(order).alias("first")).withColumn("node", F.col("fingerprint"))
    groups = written(_linked(written(distinct, "distinct-fingerprints"), distance), "fingerprint-groups")
    firsts = groups.groupBy("component").agg(F.min("first").alias("first")).select(F.col("first.row").alias("row"))
    rows = marked.groupBy("row").agg(F.count("*").alias("n")).join(firsts.withColumn("kept", F.lit(True)), "row", "left")
    others = written(rows.where("kept is null or n > 1").select(F.col("row").alias(row), "kept"), "near-copies")
    once = keyed.join(others.select(row), row, "left_anti")
    repeated = keyed.join(written(others.where("kept").select(row), "repeated-rows"), row, "left_semi").dropDuplicates([row])
    return once.union(repeated.select(once.columns)).select(docs.columns)
