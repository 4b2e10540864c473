"""Fixed phrases of each language: word sequences that occur far more often than their parts suggest.

Phrases are mined by partitioning. Every shard of the texts is mined on its own, and Spark adds up what the shards report.
A phrase may be frequent although each shard has it only once, so a shard reports all it has; the reports then grow with
the texts, however many shards there are. Words and pairs are mined first; longer phrases are looked for only where every
pair is frequent.

Reports name a phrase by a 64-bit key, so counts are exact unless two keys collide, and by a text that has it. Frequent
phrases are spelled out from that text only: nearly every shard has most of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventkiln.llm.store import corpus_table
from eventkiln.llm.texts import LOWER, blocks, frugal, mix, utf8, words
from eventkiln.streaming.common import written

BREAK = np.zeros(256, bool)
BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
APART = BREAK.copy()
APART[[0x09, 0x20]] = True
SHARD = 1 << 23
"""Bytes of text that are mined at once."""
WINDOW = 1 << 19
"""Bytes that are cut into words at once; longer texts are cut between words."""
SLOTS = 1 << 20
"""64-bit words of the filter that tells tasks which phrases may be frequent."""
_STEP = np.uint64(0x9E3779B97F4A7C15)


class Shard(NamedTuple):
    """Words of a shard: hash, piece of text, language, text, and place in ``letters``, where one space follows each word."""

    hashes: np.ndarray
    pieces: np.ndarray
    langs: np.ndarray
    docs: np.ndarray
    starts: np.ndarray
    letters: np.ndarray
    names: list[str]


def _windows(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Byte ranges of about ``WINDOW`` bytes that end with a document or, in a long one, between words."""
    start = 0
    while start < len(data):
        end = min(start + WINDOW, len(data))
        last = int(offsets[np.searchsorted(offsets, end, "right") - 1])
        if last > start:
            end = last
        else:
            stop = int(offsets[np.searchsorted(offsets, end, "left")])
            gaps = np.flatnonzero(APART[data[start:end]])
            later = np.flatnonzero(APART[data[end:stop]]) if not len(gaps) else gaps
            end = start + int(gaps[-1]) + 1 if len(gaps) else end + int(later[0]) + 1 if len(later) else stop
        yield start, end
        start = end


def _read(columns: list[tuple[list[str], pa.Array, np.ndarray]], spelled: bool) -> Shard:
    """The words of some texts with their languages; ``spelled`` ones with their letters."""
    names = sorted({name for langs, _, _ in columns for name in langs})
    place = {name: k for k, name in enumerate(names)}
    piece, letter = 0, 0
    parts: list[list[np.ndarray]] = [[np.zeros(0, kind)] for kind in (np.uint64, np.int32, np.int16, np.int32, np.int32, np.uint8)]
    for langs, texts, marks in columns:
        data, offsets = utf8(texts)
        codes = np.array([place[name] for name in langs], np.int16)
        for a, b in _windows(data, offsets):
            inner = offsets[np.searchsorted(offsets, a, "right") : np.searchsorted(offsets, b, "left")]
            part = data[a:b]
            found = words(part, np.concatenate([[a], inner, [b]]) - a, APART)
            docs = np.searchsorted(offsets, found.starts + a, "right") - 1
            breaks = np.cumsum(BREAK[part], dtype=np.int32)
            fresh = [found.hashes, (piece + docs + breaks[found.starts]).astype(np.int32), codes[docs], marks[docs]]
            if spelled:
                lengths = found.ends - found.starts + 1
                starts = np.cumsum(lengths) - lengths
                letters = np.full(int(lengths.sum()), 0x20, np.uint8)
                inside = np.ones(len(letters), bool)
                inside[starts + lengths - 1] = False
                letters[inside] = LOWER[part[~APART[part]]]
                fresh += [(starts + letter).astype(np.int32), letters]
                letter += len(letters)
            for column, values in zip(parts, fresh):
                column.append(values)
            piece += int(breaks[-1])
        piece += len(langs)
    joined = []
    for column in parts:
        joined.append(np.concatenate(column))
        column.clear()
    return Shard(*joined, names)


def _mapped(texts: DataFrame, run: Callable[[Iterator], Iterator], schema: str) -> DataFrame:
    """``run`` over batches of ``(lang, text, doc)``; ``doc`` depends on the text alone, so it is the same in every pass."""
    return texts.select("lang", "text", F.hash("text").alias("doc")).mapInArrow(frugal(run), schema)


def _shards(batches: Iterator[pa.RecordBatch], spelled: bool = False) -> Iterator[Shard]:
    """The shards of a partition of ``(lang, text, doc)``."""
    held, size = [], 0
    for batch in batches:
        for first, last in blocks(batch.column(1), SHARD // 4):
            text = batch.column(1).slice(first, last - first)
            held.append((batch.column(0).slice(first, last - first).to_pylist(), text, batch.column(2).slice(first, last - first).to_numpy()))
            size += text.nbytes
            if size >= SHARD:
                shard = _read(held, spelled)
                held, size = [], 0
                yield shard
    if held:
        yield _read(held, spelled)


def _words(shard: Shard) -> tuple[np.ndarray, np.ndarray]:
    """Place and key of every word; equal words of different languages have different keys."""
    salts = np.array([xxhash.xxh64_intdigest(name) for name in shard.names], np.uint64)
    return np.arange(len(shard.hashes)), mix(shard.hashes + salts[shard.langs]) if len(shard.hashes) else shard.hashes


def _longer(shard: Shard, places: np.ndarray, keys: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Phrases of ``size`` words of one piece whose first and last ``size - 1`` words are among the given phrases."""
    known = np.zeros(len(shard.hashes) + 1, bool)
    known[places] = True
    on = known[places + 1]
    on[on] = shard.pieces[places[on]] == shard.pieces[places[on] + size - 1]
    places = places[on]
    return places, mix(keys[on] * _STEP + shard.hashes[places + size - 1])


def _grouped(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order that puts equal keys together, where each group of them starts in it, and the groups' sizes."""
    order = np.argsort(keys)
    ordered = keys[order]
    edges = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])) if len(keys) else order
    return order, edges, np.diff(np.append(edges, len(keys)))


def _passes(slots: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys the filter lets pass: all that it was built from, and a few others."""
    one, low = np.uint64(1), np.uint64(63)
    bits = (one << (keys >> np.uint64(20) & low)) | (one << (keys >> np.uint64(26) & low))
    return slots[keys & np.uint64(SLOTS - 1)] & bits == bits


def _filter(keys: DataFrame) -> np.ndarray:
    """A filter over the column ``key``; its size does not depend on the number of keys."""
    bits = F.expr("shiftleft(1L, cast(shiftright(key, 20) & 63 as int)) | shiftleft(1L, cast(shiftright(key, 26) & 63 as int))")
    found = keys.groupBy(F.expr(f"key & {SLOTS - 1}").alias("slot")).agg(F.bit_or(bits).alias("bits")).toArrow()
    slots = np.zeros(SLOTS, np.int64)
    slots[found["slot"].to_numpy()] = found["bits"].to_numpy()
    return slots.view(np.uint64)


def _mined(texts: DataFrame, sizes: range, pairs: np.ndarray | None) -> DataFrame:
    """How often each shard has each of its phrases of some sizes: ``(key, n, doc)``, a row per phrase and shard.

    ``doc`` is a text that has the phrase. ``pairs`` is a filter that every pair of longer phrases has to pass.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _shards(batches):
            places, keys = _words(shard)
            for size in range(1, sizes.stop):
                if size > 1:
                    places, keys = _longer(shard, places, keys, size)
                if size == 2 and pairs is not None:
                    likely = _passes(pairs, keys)
                    places, keys = places[likely], keys[likely]
                if size in sizes:
                    order, edges, counts = _grouped(keys)
                    first = order[edges]
                    columns = [keys[first].view(np.int64), counts, shard.docs[places[first]]]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "n", "doc"])

    return _mapped(texts, run, "key long, n long, doc int")


def _frequent(mined: DataFrame, support: int) -> DataFrame:
    """The phrases that occur ``support`` times in all shards together: ``(key, n, doc)``.

    Most phrases are in one shard only, so adding them up before they are dealt out would fill memory for nothing.
    """
    return mined.repartition("key").groupBy("key").agg(F.sum("n").alias("n"), F.min("doc").alias("doc")).where(F.col("n") >= support)


def _spelled(texts: DataFrame, frequent: DataFrame, longest: int) -> DataFrame:
    """``(key, lang, phrase, size, n)`` of the phrases in ``frequent``, from the texts named there, and of few others.

    Equal texts may each give a phrase. ``n`` is only given in rows of size 0, which have the number of words of a language.
    """
    likely, named = _filter(frequent), _filter(frequent.select(F.expr("key ^ doc").alias("key")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _shards(batches, spelled=True):
            names = pa.array(shard.names, pa.string())
            ends = np.append(shard.starts[1:], len(shard.letters)) - 1
            every = len(names)
            total = [pa.nulls(every, pa.int64()), names, pa.array([""] * every, pa.string()), pa.array([0] * every, pa.int64())]
            yield pa.RecordBatch.from_arrays([*total, pa.array(np.bincount(shard.langs, minlength=every))], ["key", "lang", "phrase", "size", "n"])
            places, keys = _words(shard)
            for size in range(1, longest + 1):
                if size > 1:
                    places, keys = _longer(shard, places, keys, size)
                passed = _passes(likely, keys)
                places, keys = places[passed], keys[passed]
                here = np.flatnonzero(_passes(named, keys ^ shard.docs[places].astype(np.int64).view(np.uint64)))
                order, edges, _ = _grouped(keys[here])
                here = here[order[edges]]
                first = places[here]
                lengths = ends[first + size - 1] - shard.starts[first] if len(first) else first
                offsets = np.concatenate([[0], np.cumsum(lengths)])
                letters = shard.letters[np.repeat(shard.starts[first] - offsets[:-1], lengths) + np.arange(offsets[-1])]
                phrases = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(letters)).cast(pa.string())
                columns = [pa.array(keys[here].view(np.int64)), names.take(pa.array(shard.langs[first])), phrases, pa.array(np.full(len(first), size))]
                yield pa.RecordBatch.from_arrays([*columns, pa.nulls(len(first), pa.int64())], ["key", "lang", "phrase", "size", "n"])

    return _mapped(texts, run, "key long, lang string, phrase string, size long, n long")


def _counted(texts: DataFrame, frequent: DataFrame, longest: int) -> DataFrame:
    """``(lang, phrase, size, n)`` of all phrases in ``frequent``. A row of size 0 has the number of words of its language."""
    found = _spelled(texts, frequent, longest).groupBy("key", "lang", "phrase", "size").agg(F.sum("n").alias("words"))
    counts = found.join(frequent.select("key", "n"), "key", "left").withColumn("n", F.coalesce("words", "n"))
    return counts.where("n is not null").select("lang", "phrase", "size", "n")


def _whole(value: Column | str) -> Column:
    """A count wide enough to be multiplied exactly."""
    return F.col(value).cast("decimal(38,0)")


def _scored(counts: DataFrame, words: DataFrame) -> DataFrame:
    """``counts`` of more than one word with the parts ``l``, ``r`` and the ``score`` of their weakest cut."""
    cut = F.posexplode(F.sequence(F.lit(1), F.col("size").cast("int") - 1)).alias("at", "k")
    cuts = counts.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), cut)
    cuts = cuts.withColumns({"first": F.expr("substring_index(phrase, ' ', k)"), "rest": F.expr("substring_index(phrase, ' ', cast(k - size as int))")})
    counts = counts.where("size > 0")
    firsts = counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l"))
    rests = counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    whole = cuts.join(firsts, ["lang", "first"]).join(rests, ["lang", "rest"]).join(words, "lang")
    whole = whole.withColumns({"above": F.lit(1000).cast("decimal(38,0)") * _whole("a") * _whole("n"), "below": _whole("l") * _whole("r")})
    weakest = F.min(F.struct(F.expr("above div below").alias("score"), "k", "l", "r")).alias("cut")
    return whole.groupBy("lang", "phrase", "size", "a", "n").agg(weakest).select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def collocations(docs: DataFrame, support: int = 100, longest: int = 5, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language: ``(lang, rank, phrase, a, l, r, n, score)``.

    ``docs(lang, text, ...)`` are cut into pieces at punctuation and line ends, and these into words at spaces and
    tabs; A-Z is lower-cased. Phrases have 2 to ``longest`` words of one piece and occur ``a >= support`` times,
    overlaps included. Each is cut in two where its parts, with ``l`` and ``r`` occurrences, are the least bound to
    each other; the score is 1000 times how often it occurs for each time that ``n`` words in random order would give.
    Phrases that only occur inside one longer phrase are left out. A null language is ``und``; a null text is empty;
    repeated rows count again; other columns are ignored. Ties are ranked by ``a``, then by the phrase.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    short = written(_frequent(_mined(texts, range(1, 3), None), support), "short-phrases")
    long = written(_frequent(_mined(texts, range(3, longest + 1), _filter(short)), support), "long-phrases")
    counts = written(_counted(texts, short.union(long), longest), "phrase-counts")

    words = counts.where("size = 0").select("lang", "n")
    inner = F.explode(F.expr("array(substring_index(phrase, ' ', cast(size - 1 as int)), substring_index(phrase, ' ', cast(1 - size as int)))"))
    longer = counts.where("size > 2").select("lang", inner.alias("phrase"), F.col("n").alias("a")).distinct()
    free = _scored(counts, words).join(longer, ["lang", "phrase", "a"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return free.withColumn("rank", rank.cast("long")).where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fixed phrases of all documents, by language."""
    return collocations(corpus_table(spark, base_dir, "documents"))
