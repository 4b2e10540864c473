"""Text passages that occur more than once, removed byte by byte.

Every start of a ``length``-byte string is put in buckets by bucket-pointer refinement. The identifier of a bucket is
a hash of its string, so all tasks name a bucket alike: the first ones hold strings of two bytes, and each step
refines them by the identifiers found at a later offset, those of the step before, which doubles the length.

Only one start in about a hundred has to meet the others in a shuffle. Each string is represented by the least bucket
of 64 bytes inside it; neighbouring strings share it and form a run. A run whose whole text occurs again is settled
at once. A run whose representative occurs nowhere else holds no repeat. What is left, mostly the edges of repeated
passages, is refined in blocks and then start by start. The result is the same as that of comparing every string with
all others, up to collisions of 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventkiln.llm.store import corpus_table
from eventkiln.llm.texts import SPACE, blocks, frugal, utf8, word_ranges
from eventkiln.streaming.common import written

GRAM = 64
WIDE = 256
BLOCK = 16
HOT = 1000
"""Runs with more copies are looked up in a table of their own, which is small enough to go to all tasks: at most a
thousandth of all runs. So they are never gathered in one place."""
PIECE = 1 << 22
"""Bytes of a very long text that are handled at once."""
FILLER = 0xFF
"""A byte that no UTF-8 text has."""
_LEFT, _RIGHT = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_PLACE = np.uint64((1 << 24) - 1)


def stretched(data: np.ndarray, offsets: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The same texts with ``FILLER`` after every word of less than ``least`` bytes, so that it has that many."""
    if not least:
        return data, offsets
    starts, ends = word_ranges(~SPACE[data], offsets)
    lacking = np.maximum(least - (ends - starts), 0)
    before = np.concatenate([[0], np.cumsum(lacking)])
    return np.insert(data, np.repeat(ends, lacking), FILLER), offsets + before[np.searchsorted(ends, offsets, "right")]


def refine(ids: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Bucket identifiers of strings given those of their first part and of a part at a later offset."""
    found = ids * _LEFT
    found += (later ^ (later >> np.uint64(29))) * _RIGHT
    found ^= found >> np.uint64(32)
    return found


def buckets(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Identifiers of the ``GRAM``-byte and of the ``WIDE``-byte string at every position that has one."""
    ids, size, gram = data.astype(np.uint64) + np.uint64(1), 1, None
    while size < WIDE:
        ids = refine(ids[:-size], ids[size:])
        size *= 2
        gram = ids if size == GRAM else gram
    return gram, ids


def string_ids(wide: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Bucket identifiers of strings of ``WIDE`` to three times ``WIDE`` bytes."""
    ids = refine(wide[starts] + sizes.astype(np.uint64), wide[starts + sizes - WIDE])
    return refine(ids, wide[starts + np.minimum(WIDE, sizes - WIDE)])


def least_in_window(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    table = padded.reshape(-1, width)
    forward = np.minimum.accumulate(table, axis=1).ravel()
    backward = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(backward[:count], forward[width - 1 : width - 1 + count])


class Runs(NamedTuple):
    """Runs of neighbouring starts that share a representative."""

    starts: np.ndarray
    sizes: np.ndarray
    anchors: np.ndarray
    grams: np.ndarray
    ids: np.ndarray


def runs(data: np.ndarray, offsets: np.ndarray, length: int) -> Runs:
    """The runs of a block of documents, with the identifiers of their representative and of their whole text."""
    lengths = np.diff(offsets)
    if len(data) < length or lengths.max() < length:
        none = np.zeros(0, np.int64)
        return Runs(none, none, none, none.astype(np.uint64), none.astype(np.uint64))
    gram, wide = buckets(data)
    placed = (gram & ~_PLACE) | np.arange(len(gram), dtype=np.uint64)
    anchors = (least_in_window(placed, length - GRAM + 1) & _PLACE).astype(np.int64)
    valid = np.zeros(len(data) + 1, np.int8)
    long = lengths >= length
    valid[offsets[:-1][long]] = 1
    valid[offsets[1:][long] - length + 1] -= 1
    inside = np.cumsum(valid[: len(anchors)], dtype=np.int8).astype(bool)
    fresh = inside.copy()
    fresh[1:] &= (anchors[1:] != anchors[:-1]) | ~inside[:-1]
    starts = np.flatnonzero(fresh)
    sizes = np.add.reduceat(inside.astype(np.int64), starts)
    anchors = anchors[starts]
    return Runs(starts, sizes, anchors, gram[anchors], string_ids(wide, starts, sizes + length - 1))


def _int64(*arrays: np.ndarray) -> list[pa.Array]:
    return [pa.array(a.view(np.int64) if a.dtype == np.uint64 else a.astype(np.int64)) for a in arrays]


def _scan(docs: DataFrame, length: int, least: int) -> DataFrame:
    """The runs of every text: ``(doc, start, size, anchor, bucket, id)``, places counted in bytes of the text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for first, last in blocks(batch.column(1)):
                data, offsets = stretched(*utf8(batch.column(1).slice(first, last - first)), least)
                for cut in range(0, max(1, len(data)), PIECE if last - first == 1 else max(1, len(data))):
                    piece = data[cut : cut + PIECE + length - 1] if last - first == 1 else data
                    found = runs(piece, offsets if last - first > 1 else np.array([0, len(piece)]), length)
                    doc = np.searchsorted(offsets, found.starts + cut, "right") - 1
                    place = cut - offsets[doc]
                    columns = keys[first + doc], found.starts + place, found.sizes, found.anchors + place, found.grams, found.ids
                    yield pa.RecordBatch.from_arrays(_int64(*columns), ["doc", "start", "size", "anchor", "bucket", "id"])

    found = docs.select("doc", "text").mapInArrow(frugal(run), "doc long, start long, size long, anchor long, bucket long, id long")
    return found.withColumn("copies", F.lit(1))


def _whole(docs: DataFrame, least: int) -> DataFrame:
    """The texts as they are compared: ``(doc, from, until, text)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in blocks(batch.column(1)):
                data, offsets = stretched(*utf8(batch.column(1).slice(first, last - first)), least)
                text = pa.LargeBinaryArray.from_buffers(pa.large_binary(), last - first, [None, pa.py_buffer(offsets), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, last - first), text.cast(pa.binary())], ["doc", "text"])

    texts = docs.select("doc", "text").mapInArrow(frugal(run), "doc long, text binary") if least else docs
    return texts.select("doc", F.lit(0).alias("from"), F.lit(1 << 62).alias("until"), F.col("text").cast("binary").alias("text"))


def _split(fragments: DataFrame, length: int, step: int) -> DataFrame:
    """Fragments cut into blocks of ``step`` starts, counted back from the anchor.

    The bucket of a block names what all strings of a whole block share, so every copy of any of its strings falls
    into the same bucket.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, start, size, anchor, copies = (batch.column(k).to_numpy() for k in range(5))
            for first, last in blocks(batch.column(5)):
                data, offsets = utf8(batch.column(5).slice(first, last - first))
                _, wide = buckets(data)
                sizes = size[first:last]
                row = np.repeat(np.arange(last - first), sizes)
                place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                block = (anchor[first:last] - start[first:last])[row] - place
                block //= step
                begin = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (block[1:] != block[:-1])))
                count = np.diff(np.append(begin, len(row)))
                row, place, block = row[begin], place[begin], block[begin]
                ids = string_ids(wide, offsets[row] + place, count + length - 1)
                shared = offsets[row] + (anchor - start)[first + row] - step * block
                core = string_ids(wide, shared, np.full(len(row), length - step + 1))
                columns = doc[first + row], start[first + row] + place, count, anchor[first + row], core, ids, copies[first + row]
                yield pa.RecordBatch.from_arrays(_int64(*columns), ["doc", "start", "size", "anchor", "bucket", "id", "copies"])

    columns = fragments.select("doc", "start", "size", "anchor", "copies", "text")
    return columns.mapInArrow(frugal(run), "doc long, start long, size long, anchor long, bucket long, id long, copies long")


def _settle(rows: DataFrame, first_stays: bool) -> tuple[DataFrame, DataFrame]:
    """Rows whose whole text occurs again, and what is left to refine.

    The second table has one row per different text of each bucket that holds both a text seen once and others. If the
    first copy of each text stays, it is not among the first rows, and all buckets of several texts are refined.
    """
    texts = rows.groupBy("bucket", "id").agg(F.sum("copies").alias("n"), F.min(F.struct("doc", "start", "size", "anchor")).alias("one"))
    mixed = texts.groupBy("bucket").agg(F.sum("n").alias("total"), F.min("n").alias("least"), F.count("*").alias("texts"))
    mixed = mixed.where("texts > 1" if first_stays else "least = 1 and total > 1").drop("texts")
    first = F.struct("one.doc", "one.start").alias("first")
    hot = written(texts.where(F.col("n") > HOT).select("bucket", "id", first), "hot-texts")
    marked = rows.join(hot, ["bucket", "id"], "left")
    others = marked.where("first is null").drop("first").join(texts.where(F.col("n").between(2, HOT)).select("bucket", "id", first), ["bucket", "id"])
    settled = marked.where("first is not null").select("doc", "start", "size", "first").union(others.select("doc", "start", "size", "first"))
    settled = (settled.where(F.struct("doc", "start") != F.col("first")) if first_stays else settled).drop("first")
    return settled, texts.join(mixed, "bucket").select("one.*", F.least("n", F.lit(2)).alias("copies"))


def _cut(texts: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """The bytes that the strings of the ``wanted`` starts cover, taken from ``texts(doc, from, until, text)``."""
    inside = (wanted["doc"] == texts["doc"]) & (F.col("start") >= F.col("from")) & (F.col("start") < F.col("until"))
    part = F.substring("text", (F.col("start") - F.col("from")).cast("int") + 1, F.col("size").cast("int") + length - 1)
    return wanted.join(texts, inside).select(wanted["doc"], "start", "size", "anchor", "copies", part.alias("text"))


def _remove(batches: Iterator[pa.RecordBatch], length: int, least: int) -> Iterator[pa.RecordBatch]:
    """Take the covered bytes out of texts, given the starts of repeated strings."""
    for batch in batches:
        spans, kept, sizes = [], [], []
        data, offsets = utf8(batch.column("text"))
        repeats = batch.column("repeats")
        for row in range(len(batch)):
            text = data[offsets[row] : offsets[row + 1]]
            covered = np.zeros(len(text), bool)
            if repeats[row].is_valid:
                found = repeats[row].values
                wide, _ = stretched(text, np.array([0, len(text)]), least)
                edges = np.zeros(len(wide) + 1, np.int64)
                start = found.field("start").to_numpy()
                np.add.at(edges, start, 1)
                np.add.at(edges, start + found.field("size").to_numpy() + length - 1, -1)
                covered = np.cumsum(edges)[:-1] > 0
                covered = covered[wide != FILLER] if least else covered
            turns = np.flatnonzero(np.diff(np.concatenate([[False], covered, [False]]).astype(np.int8)))
            spans.append([{"start": int(a), "end": int(b)} for a, b in turns.reshape(-1, 2)])
            kept.append(text[~covered].tobytes())
            sizes.append(len(text))
        rest = [batch.column(k) for k in range(batch.num_columns - 2)]
        names = batch.schema.names[:-2]
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        yield pa.RecordBatch.from_arrays([*rest, pa.array(sizes, pa.int64()), pa.array(spans, span), pa.array(kept, pa.binary())], [*names, "n_bytes", "spans", "kept"])


def repeated_passages(docs: DataFrame, length: int = 400, key: str = "doc_id", first_stays: bool = False, least: int = 0) -> DataFrame:
    """``(key, n_bytes, spans, kept)`` for every row of ``docs(key, text, ...)``.

    ``spans`` are the maximal byte ranges covered by strings of ``length`` bytes that also start elsewhere, in the
    same document or another; ``kept`` is the rest of the text's UTF-8 bytes. Matches never cross documents. A null
    text counts as empty. Repeated rows count as documents of their own, so they remove each other. Other columns are
    ignored. ``length`` must be between 272 and 512.

    If ``first_stays``, the first copy of every string is no repeat, so each passage stays in one place. Documents are
    then in the order of a hash of their key and text, and rows equal in both count as one.

    A word shorter than ``least`` bytes counts as if it had that many, so a passage of many short words is as long as
    one of few long words. ``n_bytes``, ``spans`` and ``kept`` are about the bytes that the text really has.
    """
    if not WIDE + BLOCK <= length <= 2 * WIDE:
        raise ValueError(f"length must be between {WIDE + BLOCK} and {2 * WIDE}")
    docs = docs.select(F.col(key).alias("key"), "text", F.xxhash64(key, "text").alias("doc"))
    settled, left = _settle(written(_scan(docs, length, least), "runs"), first_stays)
    fragments = written(_cut(_whole(docs, least), left, length).dropDuplicates(["doc", "start"]), "fragments")
    more, left = _settle(written(_split(fragments, length, BLOCK), "blocks"), first_stays)
    texts = fragments.select("doc", F.col("start").alias("from"), (F.col("start") + F.col("size")).alias("until"), "text")
    last, _ = _settle(written(_split(_cut(texts, left, length), length, 1), "starts"), first_stays)
    repeats = settled.union(more).union(last).groupBy("doc").agg(F.collect_set(F.struct("start", "size")).alias("repeats"))
    rows = docs.join(repeats, "doc", "left").select("key", "text", "repeats")
    schema = f"key {docs.schema['key'].dataType.simpleString()}, n_bytes long, spans array<struct<start:long,end:long>>, kept binary"
    return rows.mapInArrow(frugal(lambda batches: _remove(batches, length, least)), schema).withColumnRenamed("key", key)


def repeated_bytes(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document repeats elsewhere, and a digest of what is left of it."""
    found = repeated_passages(corpus_table(spark, base_dir, "documents"))
    removed = (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed")
    return found.select("doc_id", "n_bytes", removed, F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def cut_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """``docs`` with passages cut out of ``text`` that another place has too, and ``n_chars``, if there is one, counted anew.

    A passage is long if it has ``length`` bytes, words of less than seven letters counted as seven; 400 are reached by
    any passage of more than 50 words. One copy of every passage stays.
    Letters that a cut leaves incomplete go with it. Documents that lose all but white space are dropped; those that
    lose nothing stay as they are, empty and null texts included.
    """
    others = [c for c in docs.columns if c != "text"]
    row = F.struct(F.struct(*others).alias("others"), F.col("text").isNull().alias("no_text"))
    found = repeated_passages(docs.select(row.alias("row"), "text"), length, "row", first_stays=True, least=7)
    rest = F.col("kept").cast("string")
    whole_letters = F.regexp_replace(F.make_valid_utf8(rest), "\uFFFD", "")
    text = F.when(F.size("spans") > 0, whole_letters).when(~F.col("row.no_text"), rest)
    rows = found.select("row", "spans", text.alias("text")).where((F.size("spans") == 0) | F.col("text").rlike(r"\S"))
    columns = {c: F.col("row.others").getField(c) for c in others} | {"text": F.col("text")}
    if "n_chars" in columns:
        columns["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return rows.select(*[columns[c].alias(c) for c in docs.columns])
