"""A distributed Bloom filter, kept in blocks.

Every key belongs to one block of eight 64-bit words and sets one bit in each word, so the filter is built by one
grouping (``bit_or`` per word) and a probe looks up a single row.  The table of blocks is broadcast only when it has at most
``max_broadcast_blocks`` rows; beyond that the probe joins it by block with a shuffle, so the filter can exceed memory.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 8


def false_positive_rate(load: float) -> float:
    """Expected share of absent keys that the filter reports, with ``load`` keys per block on average.

    The keys of a block follow a Poisson distribution.
    """
    most = math.ceil(load + 12 * math.sqrt(load) + 12)
    chance = [math.exp(i * math.log(load) - load - math.lgamma(i + 1)) for i in range(most + 1)]
    return sum(p * (1 - (63 / 64) ** i) ** WORDS for i, p in enumerate(chance))


def bloom_blocks(n: int, fpp: float) -> int:
    """Blocks needed for ``n`` distinct keys at false-positive rate ``fpp``."""
    load = 64.0
    while false_positive_rate(load) > fpp:
        load *= 0.98
    return max(1, math.ceil(n / load))


def _block(key: str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(WORDS)), F.lit(blocks)).alias("block")


def _bits(key: str) -> list[Column]:
    """The key's bit in each word of its block."""
    places = [F.pmod(F.xxhash64(key, F.lit(i)), F.lit(64)).cast("int") for i in range(WORDS)]
    return [F.call_function("shiftleft", F.lit(1).cast("long"), p) for p in places]


def bloom_build(keys: DataFrame, key: str, blocks: int) -> DataFrame:
    """The filter of all values of ``key``: ``block`` and its words ``_word0`` to ``_word7``."""
    words = [F.bit_or(bit).alias(f"_word{i}") for i, bit in enumerate(_bits(key))]
    return keys.groupBy(_block(key, blocks)).agg(*words)


def bloom_probe(probes: DataFrame, key: str, built: DataFrame, blocks: int, name: str = "might_contain",
                max_broadcast_blocks: int = 500_000) -> DataFrame:
    """Add ``name``: true when ``key`` may be in the filter ``built``, false when it surely is not."""
    side = F.broadcast(built) if blocks <= max_broadcast_blocks else built
    found = reduce(Column.__and__, [F.col(f"_word{i}").bitwiseAND(bit) != 0 for i, bit in enumerate(_bits(key))])
    joined = probes.withColumn("_block", _block(key, blocks)).join(side.withColumnRenamed("block", "_block"), "_block", "left")
    return joined.select(*probes.columns, F.coalesce(found, F.lit(False)).alias(name))
