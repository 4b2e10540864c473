"""Finding benchmark items, also paraphrased or edited ones, in training documents.

Pairs of item words that are neighbours, or have one word between them, are the seeds: where a document has such a
pair too, it is aligned with the item there, word by word, by Smith-Waterman local alignment. An alignment that is good
enough has at most one edit between most of its words, so it holds a known number of such pairs. An item's most
frequent pairs in the corpus are therefore passed over, one fewer than that number, and every good alignment still meets
a seed.

Items are taken in blocks of bounded size, and every block is compared with all documents where they lie. Nothing but
matches is ever moved, so copies and hot sources cost no more than other documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventkiln.llm.store import corpus_table, free_name, row_key
from eventkiln.llm.texts import Words, blocks, frugal, mix, utf8, words
from eventkiln.streaming.common import written

LEAST_WORDS = 8
"""Words that a match is worth at least, so that a few common words never make a match; shorter items must occur whole."""
SHORTEST = 3
"""Items of fewer words match nothing."""
ITEM_BYTES = 4 << 20
"""Bytes of benchmark text that are sent to the tasks at once."""
MATCH, MISMATCH, GAP = 2, -1, -1
_FILTER = np.uint64((1 << 22) - 1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SCHEMA = "doc_id long, item_id long, score double, first_word long, last_word long"


class Items(NamedTuple):
    """A block of items: their ids and word hashes, and their word pairs, sorted by hash."""

    ids: np.ndarray
    found: Words
    pairs: np.ndarray
    items: np.ndarray
    places: np.ndarray


def _pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(first * _STEP + second)


def _pairs(found: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all pairs of words at most two places apart inside documents, and the index of each one's first word."""
    pairs, places = [], []
    for apart in (1, 2):
        whole = np.ones(max(0, len(found.hashes) - apart), bool)
        for back in range(1, apart + 1):
            last = found.docs[1:-1] - back
            whole[last[(last >= 0) & (last < len(whole))]] = False
        first = np.flatnonzero(whole)
        pairs.append(_pair(found.hashes[first], found.hashes[first + apart]))
        places.append(first)
    return np.concatenate(pairs), np.concatenate(places)


def _bound(size: int, least: float) -> int:
    """Least alignment score of a match with an item of ``size`` words."""
    return max(MATCH * max(SHORTEST, min(size, LEAST_WORDS)), int(np.ceil(least * MATCH * size)))


def _close_pairs(bound: int) -> int:
    """How many neighbouring matches of an alignment with that score have at most one edit between them, at least.

    With ``m`` matches there are at most ``2 m - bound`` edits, so at most half as many of the ``m - 1`` gaps have two.
    """
    return (bound - 1) // 2


def _items(ids: list[int], texts: list[str]) -> Items:
    found = words(*utf8(pa.array(texts, pa.large_string())))
    pairs, places = _pairs(found)
    items = np.searchsorted(found.docs, places, "right") - 1
    order = np.argsort(pairs, kind="stable")
    return Items(np.array(ids, np.int64), found, pairs[order], items[order], (places - found.docs[items])[order])


def _item_blocks(items: DataFrame) -> Iterator[Items]:
    ids: list[int] = []
    texts: list[str] = []
    size = 0
    for row in items.select(F.col("item_id").cast("long"), "text").where("item_id is not null and text is not null").toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        size += len(row[1])
        if size >= ITEM_BYTES:
            yield _items(ids, texts)
            ids, texts, size = [], [], 0
    if ids:
        yield _items(ids, texts)


def _hits(column: pa.Array, pairs: np.ndarray) -> Iterator[tuple[int, Words, np.ndarray, np.ndarray]]:
    """Per block of texts: its first row, its words, and where which of the sorted ``pairs`` begin."""
    known = np.zeros(int(_FILTER) + 1, bool)
    known[pairs & _FILTER] = True
    for first, last in blocks(column):
        found = words(*utf8(column.slice(first, last - first)))
        here, places = _pairs(found)
        maybe = known[here & _FILTER]
        here, places = here[maybe], places[maybe]
        at = np.minimum(np.searchsorted(pairs, here), len(pairs) - 1)
        same = pairs[at] == here
        yield first, found, places[same], at[same]


def _frequencies(docs: DataFrame, pairs: np.ndarray) -> np.ndarray:
    """How often each of the different ``pairs`` occurs in all documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(pairs), np.int64)
        for batch in batches:
            for _, _, _, at in _hits(batch.column(0), pairs):
                total += np.bincount(at, minlength=len(pairs))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["pair", "n"])

    found = np.zeros(len(pairs), np.int64)
    for pair, n in docs.select("text").mapInArrow(frugal(run), "pair long, n long").groupBy("pair").agg(F.sum("n")).collect():
        found[pair] = n
    return found


def _seeds(block: Items, frequency: np.ndarray, least: float) -> np.ndarray:
    """Which pairs of the items are seeds, given how often each occurs in the corpus.

    Pairs count by their first word. Those of an item's most frequent first words are left out, one fewer than any
    match has, and so are pairs that occur nowhere.
    """
    starts = block.found.docs[block.items] + block.places
    total = np.bincount(starts, frequency, len(block.found.hashes))
    chosen = np.ones(len(total), bool)
    for a, b in zip(block.found.docs[:-1], block.found.docs[1:]):
        spare = _close_pairs(_bound(b - a, least)) - 1
        chosen[a + np.argsort(-total[a:b], kind="stable")[:spare]] = False
    return chosen[starts] & (frequency > 0)


def _among(values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Which ``values`` are among the sorted ``wanted``."""
    return wanted[np.minimum(np.searchsorted(wanted, values), len(wanted) - 1)] == values


def align(item: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best local alignment of an item with each row of ``texts``: its score and the column where it ends."""
    cost = -GAP * np.arange(texts.shape[1] + 1)
    row = np.zeros((len(texts), texts.shape[1] + 1), np.int64)
    best, end = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
    for word in item:
        new = np.maximum(row + GAP, 0)
        new[:, 1:] = np.maximum(new[:, 1:], row[:, :-1] + np.where(texts == word, MATCH, MISMATCH))
        row = np.maximum.accumulate(new + cost, axis=1) - cost
        top = row.argmax(1)
        value = row[np.arange(len(row)), top]
        end = np.where(value > best, top, end)
        best = np.maximum(best, value)
    return best, end


def _matches(column: pa.Array, block: Items, pairs: np.ndarray, items: np.ndarray, places: np.ndarray, least: float) -> Iterator[tuple]:
    """``(row, item, score, first_word, last_word)`` of every alignment that is good enough."""
    if not len(pairs):
        return
    different, first_of, counts = np.unique(pairs, return_index=True, return_counts=True)
    for first, found, at, pair in _hits(column, different):
        each = np.repeat(np.arange(len(at)), counts[pair])
        seed = first_of[pair][each] + np.arange(len(each)) - np.repeat(np.cumsum(counts[pair]) - counts[pair], counts[pair])
        item, at = items[seed], at[each]
        doc = np.searchsorted(found.docs, at, "right") - 1
        lengths = np.diff(block.found.docs)[item]
        stretch = (at - found.docs[doc] - places[seed] + lengths) // lengths
        order = np.lexsort((stretch, doc, item))
        item, doc, stretch = item[order], doc[order], stretch[order]
        fresh = np.ones(len(item), bool)
        fresh[1:] = (item[1:] != item[:-1]) | (doc[1:] != doc[:-1]) | (stretch[1:] != stretch[:-1])
        item, doc, stretch = item[fresh], doc[fresh], stretch[fresh]
        edges = np.flatnonzero(np.diff(np.concatenate([[-1], item, [-1]])))
        for a, b in zip(edges[:-1], edges[1:]):
            number = item[a]
            wanted = block.found.hashes[block.found.docs[number] : block.found.docs[number + 1]]
            size, bound = len(wanted), _bound(len(wanted), least)
            own = np.sort(np.concatenate([_pair(wanted[:-1], wanted[1:]), _pair(wanted[:-2], wanted[2:])]))
            edits = MATCH * size - bound
            width = 2 * (size + edits)
            step = max(1, (1 << 20) // width)
            for k in range(a, b, step):
                rows, begin = doc[k : min(b, k + step)], (stretch[k : min(b, k + step)] - 1) * size - edits
                place = begin[:, None] + np.arange(width)
                start, stop = found.docs[rows][:, None], found.docs[rows + 1][:, None]
                inside = (place >= 0) & (place + start < stop)
                texts = np.where(inside, found.hashes[np.clip(place + start, 0, len(found.hashes) - 1)], np.uint64(0))
                close = _among(_pair(texts[:, :-1], texts[:, 1:]), own)
                close[:, :-1] |= _among(_pair(texts[:, :-2], texts[:, 2:]), own)
                likely = close.sum(1) >= _close_pairs(bound)
                if not likely.any():
                    continue
                rows, place, texts = rows[likely], place[likely], texts[likely]
                score, end = align(wanted, texts)
                good = np.flatnonzero(score >= bound)
                if len(good):
                    _, back = align(wanted[::-1], texts[good][:, ::-1])
                    starts = place[good, texts.shape[1] - back]
                    yield from zip(first + rows[good], [number] * len(good), score[good] / (MATCH * size), starts, place[good, end[good] - 1])


def benchmark_matches(docs: DataFrame, items: DataFrame, least: float = 0.4) -> DataFrame:
    """``(doc_id, item_id, score, first_word, last_word)`` for every document that holds an item, also an edited one.

    ``score`` is the alignment's share of that of an exact copy; the words are counted from 0 in the document, and
    only the best place of an item in a document is given. A match scores at least as much as eight copied words, or as the whole item if that is shorter. Null
    documents and items match nothing, as do items of fewer than three words. Items with equal text are all reported.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    found = docs.sparkSession.createDataFrame([], _SCHEMA)
    for block in _item_blocks(items):
        if not len(block.pairs):
            continue
        different, same = np.unique(block.pairs, return_inverse=True)
        chosen = _seeds(block, _frequencies(docs, different)[same], least)
        seeds = block.pairs[chosen], block.items[chosen], block.places[chosen]

        def run(batches: Iterator[pa.RecordBatch], block: Items = block, seeds: tuple = seeds) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = list(_matches(batch.column(1), block, *seeds, least))
                row, item, score, start, end = (np.array(x) for x in zip(*rows)) if rows else [np.zeros(0, np.int64)] * 5
                columns = batch.column(0).take(pa.array(row)), block.ids[item], score.astype(float), start, end
                yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], _SCHEMA.replace(",", "").split()[::2])

        found = found.union(written(docs.mapInArrow(frugal(run), _SCHEMA), "benchmark-matches"))
    best = F.row_number().over(Window.partitionBy("doc_id", "item_id").orderBy(F.desc("score"), "first_word"))
    return found.withColumn("place", best).where("place = 1").drop("place")


def leaked_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return benchmark_matches(corpus_table(spark, base_dir, "documents"), corpus_table(spark, base_dir, "benchmark"))


def drop_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without those that hold a benchmark item, whether or not they have a doc_id."""
    row = free_name(docs, "row")
    keyed = docs.withColumn(row, row_key(docs))
    found = benchmark_matches(keyed.select(F.col(row).alias("doc_id"), "text"), items)
    leaks = written(found.select(F.col("doc_id").alias(row)).distinct(), "leaks")
    return keyed.join(leaks, row, "left_anti").select(docs.columns)
