"""Likelihood of texts under a hidden Markov language model, beside a plain word-frequency model.

Words are counted over the whole corpus. A frequent word is a class of its own, rarer ones share a class with words of
the same ending; the hidden states choose classes, and a class chooses its word by frequency. So the states' tables
have a fixed size, while the vocabulary may grow without bound: it stays in a Spark table, and every chunk of
documents fetches the counts of its own words by a join.

Baum-Welch counts are summed over all chunks in each round of training. A text's likelihood is exact: the scaled
forward recursion runs over the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventkiln.llm.store import corpus_table
from eventkiln.llm.texts import LOWER, blocks, frugal, utf8, words
from eventkiln.streaming.common import written

STATES = 8
ROUNDS = 3
OWN = 1 << 14
"""Classes of frequent words; as many again are for endings. Words with 1 / OWN of all tokens are frequent."""
STRETCH = 256
"""Tokens of a training sequence; longer texts are cut for training, never for scoring."""
CHUNK = 10 << 20
"""Bytes of text whose vocabulary is looked up together."""
END = np.uint64(1)
"""Stands for the end of a text among the word hashes."""


class Hmm(NamedTuple):
    """Start, transition and class probabilities; ``emit`` has a row per class and a last row of ones for padding."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray


def _chunks(docs: DataFrame) -> DataFrame:
    """Documents as numbered tokens, with the vocabulary of each chunk, most frequent words first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (batch.slice(a, b - a) for batch in batches for a, b in blocks(batch.column(2), CHUNK))
        for number, part in enumerate(parts):
            hashes, endings, lengths = [], [], []
            for first, last in blocks(part.column(2)):
                data, offsets = utf8(part.column(2).slice(first, last - first))
                found = words(data, offsets)
                tail = np.zeros(len(found.ends), np.int64)
                for back in (3, 2, 1):
                    place = found.ends - back
                    tail = tail << 8 | np.where(place >= found.starts, LOWER[data[np.maximum(place, 0)]], 0)
                hashes.append(np.insert(found.hashes, found.docs[1:], END))
                endings.append(np.insert((tail * 0x9E3779B1 & 0xFFFFFFFF) >> 18, found.docs[1:], 0).astype(np.int32))
                lengths.append(np.diff(found.docs) + 1)
            token, ending, length = map(np.concatenate, (hashes, endings, lengths))
            vocabulary, where, local = np.unique(token, return_index=True, return_inverse=True)
            held = part.column(1).to_numpy(zero_copy_only=False)
            order = np.argsort(-np.bincount(local, minlength=len(vocabulary)), kind="stable")
            rank = np.empty(len(order), np.int32)
            rank[order] = np.arange(len(order))
            taught = np.bincount(local[np.repeat(~held, length)], minlength=len(vocabulary)).astype(np.int32)
            blobs = part.column(0).to_numpy(), held.astype(np.int8), length.astype(np.int64), rank[local], vocabulary[order], ending[where][order], taught[order]
            chunk = TaskContext.get().partitionId() << 32 | number
            yield pa.RecordBatch.from_arrays([pa.array([chunk]), *[pa.array([b.tobytes()], pa.binary()) for b in blobs]], ["chunk", *_BLOBS])

    return docs.select(F.col("doc_id").cast("long"), "held_out", "text").mapInArrow(frugal(run), "chunk long, " + ", ".join(f"{n} binary" for n in _BLOBS))


_BLOBS = ["docs", "held", "lengths", "tokens", "words", "endings", "taught"]


def _vocabulary(chunks: DataFrame) -> DataFrame:
    """``(chunk, place, word, ending, n)``: a row per chunk and word, ``n`` counted in training texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                word = np.frombuffer(row["words"], np.int64)
                columns = np.full(len(word), row["chunk"]), np.arange(len(word), dtype=np.int32), word, np.frombuffer(row["endings"], np.int32), np.frombuffer(row["taught"], np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["chunk", "place", "word", "ending", "n"])

    return chunks.select("chunk", "words", "endings", "taught").mapInArrow(frugal(run), "chunk long, place int, word long, ending int, n int")


def _class(total: int) -> Column:
    own = F.pmod(F.col("word"), F.lit(OWN))
    return F.when(F.col("c") * OWN >= total, own).otherwise(F.col("ending") + OWN).cast("int")


def _encode(chunks: DataFrame, counts: DataFrame, totals: np.ndarray, tokens: int, distinct: int) -> DataFrame:
    """Chunks with classes in place of words, and per document what does not depend on the hidden states."""

    def run(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        row = left.to_pylist()[0]
        place = right["place"].to_numpy()
        count, kind = np.zeros(len(place), np.int64), np.zeros(len(place), np.int64)
        count[place], kind[place] = right["c"].to_numpy(), right["class"].to_numpy()
        token, lengths = np.frombuffer(row["tokens"], np.int32), np.frombuffer(row["lengths"], np.int64)
        starts = np.cumsum(lengths) - lengths
        base = np.log10((count + 1) / (tokens + distinct + 1))
        within = np.log10((count + 1) / totals[kind])
        sums = [np.add.reduceat(values[token], starts) for values in ((count > 0).astype(np.int64), base, within)]
        blobs = row["docs"], row["held"], row["lengths"], kind.astype(np.uint16)[token].tobytes(), *[s.tobytes() for s in sums]
        return pa.table({"chunk": pa.array([row["chunk"]]), **{n: pa.array([b], pa.binary()) for n, b in zip(_ENCODED, blobs)}})

    rows = chunks.select("chunk", "docs", "held", "lengths", "tokens").groupBy("chunk").cogroup(counts.groupBy("chunk"))
    return rows.applyInArrow(run, "chunk long, " + ", ".join(f"{n} binary" for n in _ENCODED))


_ENCODED = ["docs", "held", "lengths", "classes", "known", "base", "within"]


def _stretches(classes: np.ndarray, lengths: np.ndarray, size: int = 1 << 19) -> Iterator[np.ndarray]:
    """Training sequences side by side, padded with the class after the last."""
    pieces = -(-lengths // STRETCH)
    doc = np.repeat(np.arange(len(lengths)), pieces)
    first = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * STRETCH
    begin, left = (np.cumsum(lengths) - lengths)[doc] + first, np.minimum(STRETCH, lengths[doc] - first)
    order = np.argsort(left, kind="stable")
    for k in range(0, len(order), size // STRETCH):
        rows = order[k : k + size // STRETCH]
        step = np.arange(int(left[rows].max()))[:, None]
        yield np.where(step < left[rows], classes[np.minimum(begin[rows] + step, len(classes) - 1)], 2 * OWN)


def expected_counts(sequences: np.ndarray, model: Hmm) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Baum-Welch counts of starts, moves and classes for sequences given as columns."""
    emit = model.emit[sequences]
    ahead = np.empty_like(emit)
    scale = np.empty(sequences.shape)
    now = model.start * emit[0]
    for t in range(len(sequences)):
        if t:
            now = (now @ model.move) * emit[t]
        scale[t] = now.sum(1)
        now = now / scale[t][:, None]
        ahead[t] = now
    moves, behind = np.zeros_like(model.move), np.ones_like(now)
    real = sequences < 2 * OWN
    for t in range(len(sequences) - 1, 0, -1):
        later = emit[t] * behind / scale[t][:, None]
        moves += ahead[t - 1].T @ (later * real[t][:, None])
        behind = later @ model.move.T
        ahead[t - 1] *= behind
    kinds = sequences.ravel()
    classes = np.stack([np.bincount(kinds, ahead[:, :, z].ravel(), 2 * OWN + 1)[:-1] for z in range(len(model.start))], 1)
    return ahead[0].sum(0), moves * model.move, classes


def log_likelihoods(classes: np.ndarray, lengths: np.ndarray, model: Hmm) -> np.ndarray:
    """Exact log10 likelihood of each sequence of classes by the scaled forward recursion."""
    order = np.argsort(-lengths, kind="stable")
    starts, ordered = (np.cumsum(lengths) - lengths)[order], -lengths[order]
    total = np.zeros(len(lengths))
    now = np.tile(model.start, (len(lengths), 1))
    for t in range(int(lengths.max())):
        active = int(np.searchsorted(ordered, -t))
        now = (now[:active] @ model.move if t else now) * model.emit[classes[starts[:active] + t]]
        scale = now.sum(1)
        now /= scale[:, None]
        total[:active] += np.log10(scale)
    found = np.empty(len(total))
    found[order] = total
    return found


def train_hmm(encoded: DataFrame, shares: np.ndarray, states: int = STATES, rounds: int = ROUNDS, seed: int = 3) -> Hmm:
    """Fit the hidden states to all training texts; ``shares`` are the classes' parts of all tokens."""
    random = np.random.default_rng(seed)
    move = np.full((states, states), 0.05 / max(1, states - 1))
    np.fill_diagonal(move, 0.95 if states > 1 else 1.0)
    emit = shares[:, None] * random.uniform(0.5, 1.5, (len(shares), states))
    model = Hmm(np.full(states, 1 / states), move, np.vstack([emit / emit.sum(0), np.ones(states)]))
    names = [f"s{z}" for z in range(states)]
    for _ in range(rounds):

        def run(batches: Iterator[pa.RecordBatch], model: Hmm = model) -> Iterator[pa.RecordBatch]:
            table = np.zeros((2 * OWN + states + 1, states))
            for batch in batches:
                for row in batch.to_pylist():
                    lengths, learnt = np.frombuffer(row["lengths"], np.int64), np.frombuffer(row["held"], np.int8) == 0
                    classes = np.frombuffer(row["classes"], np.uint16)[np.repeat(learnt, lengths)]
                    for sequences in _stretches(classes, lengths[learnt]):
                        start, moves, kinds = expected_counts(sequences, model)
                        table += np.vstack([kinds, moves, start])
            used = np.flatnonzero(table.any(1))
            yield pa.RecordBatch.from_arrays([pa.array(used), *[pa.array(c) for c in table[used].T]], ["row", *names])

        counts = encoded.select("held", "lengths", "classes").mapInArrow(frugal(run), "row long, " + ", ".join(f"{n} double" for n in names))
        table = np.zeros((2 * OWN + states + 1, states))
        for row in counts.groupBy("row").agg(*[F.sum(n) for n in names]).collect():
            table[row[0]] = row[1:]
        emit, move, start = table[: 2 * OWN] + shares[:, None] * 10, table[2 * OWN : -1] + 0.1, table[-1] + 0.1
        model = Hmm(start / start.sum(), move / move.sum(1, keepdims=True), np.vstack([emit / emit.sum(0), np.ones(states)]))
    return model


def score_texts(docs: DataFrame) -> DataFrame:
    """Language-model scores for every row of ``docs(doc_id, text, held_out)``.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``; scores are log10 probabilities
    of the whole text and its end. Rows with ``held_out`` are scored but teach nothing. A null text is empty and has one
    token, its end. Without training texts both models are uniform over what is unknown.
    """
    chunks = written(_chunks(docs), "token-chunks")
    vocabulary = _vocabulary(chunks)
    counts = written(vocabulary.groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("c")), "word-counts")
    tokens, distinct = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count_if(F.col("c") > 0)).first()
    counts = counts.withColumn("class", _class(max(1, tokens)))
    totals, shares = np.ones(2 * OWN), np.full(2 * OWN, 1.0)
    for kind, total, n in counts.where("c > 0").groupBy("class").agg(F.sum("c"), F.count("*")).collect():
        totals[kind] += total + n
        shares[kind] += total
    known = vocabulary.select("chunk", "place", "word").join(counts, "word").select("chunk", "place", "c", "class")
    encoded = written(_encode(chunks, known, totals, tokens, distinct), "class-chunks")
    model = train_hmm(encoded, shares / shares.sum())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                lengths = np.frombuffer(row["lengths"], np.int64)
                score = log_likelihoods(np.frombuffer(row["classes"], np.uint16), lengths, model) + np.frombuffer(row["within"])
                columns = np.frombuffer(row["docs"], np.int64), np.frombuffer(row["held"], np.int8) == 1, lengths, np.frombuffer(row["known"], np.int64), np.full(len(lengths), tokens), np.frombuffer(row["base"]), score
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return encoded.mapInArrow(frugal(run), "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_likelihoods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of all documents; a seventh of them is held out of the training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_texts(corpus_table(spark, base_dir, "documents").select("doc_id", "text", held_out.alias("held_out")))
