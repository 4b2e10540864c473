"""Byte-pair encoding of whole texts, and decoding, in time proportional to their length.

Merging pairs step by step is not needed to know what the merges end with. The encoder takes the longest token at each
place, found for all places at once by an Aho-Corasick automaton, and asks whether the merges would keep it apart from
the token before. If not, it tries the next shorter one, and steps back when none fits; no place is left twice, so the
work stays linear. Whether two neighbours are compatible depends on them alone and is looked up in a table. Decoding
copies bytes from one long string of all tokens by a table of offsets.

Vocabularies are tokenizer files with a byte-level model, whose ids follow the order of merges.
"""

from __future__ import annotations

import json
import os
import re
import sys
import unicodedata
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventkiln.llm.store import corpus_table
from eventkiln.llm.texts import blocks

SPLIT = r"'(?:[stmd]|re|ve|ll)| ?{L}+| ?{N}+| ?[^\s{L}{N}]+|\s+(?!\S)|\s+"
"""How texts are split into words before pairs are merged; tokens never cross these borders."""
SLICE = 1 << 20
"""Characters of a very long text that are split at once."""
CUT = regex.compile(r"\S ")
RARE = re.compile("[^\0-\u0557\u2000-\u206F]")
"""Characters among which newer letters may be; there are none in the Latin, Greek and Cyrillic blocks."""
KNOWN = 1 << 19
"""Different words whose tokens a task remembers."""


def load_vocabulary(name: str = "byte_bpe_50k", folder: str | None = None) -> str:
    """The tokenizer file ``<name>.json`` of ``folder``, by default that named by TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], f"{name}.json"), encoding="utf-8") as file:
        return file.read()


def _byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in tokenizer files: printable ones for themselves, then those from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


def _new_letters() -> str:
    """A character class of the letters and digits that are newer than the Unicode version of Python's own tables."""
    unknown = "".join(c for c in map(chr, range(sys.maxunicode + 1)) if unicodedata.category(c) == "Cn")
    places = [ord(c) for c in regex.findall(r"[\p{L}\p{N}]", unknown)]
    runs = [[place for _, place in run] for _, run in groupby(enumerate(places), lambda pair: pair[1] - pair[0])]
    return "".join(f"\\U{run[0]:08x}-\\U{run[-1]:08x}" for run in runs)


class _Known(dict):
    """Words and their tokens as 32-bit numbers; missing ones are encoded."""

    def __init__(self, encode: Callable[[bytes], list[int]]) -> None:
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        found = self[word] = array("i", self.encode(word.encode())).tobytes()
        return found


class Vocabulary:
    """The tokens of a vocabulary with the tables for encoding and decoding."""

    def __init__(self, definition: str) -> None:
        content = json.loads(definition)
        letters = _byte_letters()
        ids = {bytes(letters[c] for c in token): k for token, k in content["model"]["vocab"].items()}
        special = {token["content"]: token["id"] for token in content["added_tokens"]}
        tokens = {k: token for token, k in ids.items()} | {k: text.encode() for text, k in special.items()}
        self.special = special
        self.marks = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None
        self.bytes = np.frombuffer(b"".join(tokens.get(k, b"") for k in range(max(tokens) + 1)), np.uint8)
        self.offsets = np.concatenate([[0], np.cumsum([len(tokens.get(k, b"")) for k in range(max(tokens) + 1)])])
        self.offsets = np.append(self.offsets, self.offsets[-1])
        self.lengths = np.diff(self.offsets[:-1]).tolist()

        self.merged: dict[tuple[int, int], int] = {}
        self.parts = {k: (k, k) for k in ids.values()}
        self.compatible: dict[tuple[int, int], bool] = {}
        whole = set(ids.values())
        for merge in content["model"]["merges"]:
            first, second = (ids[bytes(letters[c] for c in part)] for part in (merge.split(" ") if isinstance(merge, str) else merge))
            token = ids[tokens[first] + tokens[second]]
            if not ({first, second} <= whole and self._apart(first, second)):
                whole.discard(token)
            self.merged[first, second] = token
            self.parts[token] = first, second
        self.automaton = ahocorasick.Automaton()
        for k in whole:
            self.automaton.add_word(tokens[k].decode("latin-1"), k)
        self.automaton.make_automaton()
        self.shorter = {k: next((ids[tokens[k][:n]] for n in range(len(tokens[k]) - 1, 0, -1) if ids.get(tokens[k][:n]) in whole), -1) for k in whole}

        new = _new_letters()
        self.words = regex.compile(SPLIT.format(L=r"\p{L}", N=r"\p{N}"))
        self.ascii_words = re.compile(SPLIT.format(L="[A-Za-z]", N="[0-9]").replace("[A-Za-z][0-9]", "A-Za-z0-9"), re.ASCII)
        self.new = regex.compile(f"[{new or chr(0)}]")
        self.old_words = regex.compile("(?V1)" + SPLIT.format(**{k: rf"[\p{{{k}}}--[{new or chr(0)}]]" for k in "LN"}))
        self.known = _Known(self.encode_word)

    def _apart(self, first: int, second: int) -> bool:
        """Whether merging leaves a border between these two tokens where they stand side by side.

        The last merges on both sides are taken back one by one, latest first. The border would have gone if the
        tokens next to it could merge earlier than what was made of them.
        """
        limit = sys.maxsize
        while True:
            if self.merged.get((first, second), limit) < limit:
                return False
            if first > second:
                limit, first = first, self.parts[first][1]
                atomic = first == limit
            else:
                limit, second = second + 1, self.parts[second][0]
                atomic = second + 1 == limit
            if atomic:
                return True

    def fits(self, first: int, second: int) -> bool:
        """``_apart``, looked up if it is known."""
        pair = first, second
        found = self.compatible.get(pair)
        if found is None:
            found = self.compatible[pair] = self._apart(first, second)
        return found

    def encode_word(self, word: bytes) -> list[int]:
        """The tokens that merging leaves of a word."""
        lengths, longest = self.lengths, [-1] * (len(word) + 1)
        for end, token in self.automaton.iter(word.decode("latin-1")):
            longest[end + 1 - lengths[token]] = token
        closed = bytearray(len(word) + 1)
        tokens: list[int] = []
        at, token = 0, longest[0]
        while at < len(word):
            end = at + lengths[token]
            if not closed[end] and (not tokens or self.fits(tokens[-1], token)):
                tokens.append(token)
                at, token = end, longest[end]
            elif self.shorter[token] >= 0:
                token = self.shorter[token]
            else:
                closed[at] = 1
                token = tokens.pop()
                at -= lengths[token]
        return tokens

    def _pattern(self, text: str) -> re.Pattern:
        """The fastest pattern that splits this text rightly."""
        if text.isascii():
            return self.ascii_words
        return self.old_words if RARE.search(text) and self.new.search(text) else self.words

    def _encode_plain(self, text: str) -> Iterator[bytes]:
        """Tokens of a text without special tokens; long ones are cut before a space, where tokens always end."""
        at = 0
        while at < len(text):
            cut = CUT.search(text, at + SLICE)
            part = text[at : cut.start() + 1] if cut else text[at:]
            yield b"".join(map(self.known.__getitem__, self._pattern(part).findall(part)))
            at += len(part)

    def encode(self, text: str) -> bytes:
        """The tokens of a text as 32-bit numbers; the texts of special tokens become these tokens."""
        if len(self.known) > KNOWN:
            self.known.clear()
            self.compatible.clear()
        found, at = [], 0
        for mark in self.marks.finditer(text) if self.marks else ():
            found += [*self._encode_plain(text[at : mark.start()]), np.int32(self.special[mark[0]]).tobytes()]
            at = mark.end()
        return b"".join([*found, *self._encode_plain(text[at:] if at else text)])

    def decode(self, tokens: np.ndarray, ends: np.ndarray) -> pa.Array:
        """The texts of lists of tokens, which end at ``ends``; numbers that name no token are passed over."""
        tokens = np.where((tokens >= 0) & (tokens < len(self.lengths)), tokens, len(self.lengths)).astype(np.int64)
        starts, lengths = self.offsets[tokens], self.offsets[np.minimum(tokens + 1, len(self.lengths))] - self.offsets[tokens]
        upto = np.concatenate([[0], np.cumsum(lengths)])
        letters = self.bytes[np.repeat(starts - upto[:-1], lengths) + np.arange(upto[-1])]
        offsets = np.concatenate([[0], upto[ends]])
        texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(letters)])
        try:
            return texts.cast(pa.large_string()).cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([text.decode("utf-8", "replace") for text in texts.to_pylist()], pa.string())


@lru_cache(maxsize=2)
def vocabulary(definition: str) -> Vocabulary:
    """The tables of a vocabulary, built once per process."""
    return Vocabulary(definition)


def encode_texts(docs: DataFrame, definition: str) -> DataFrame:
    """``(doc_id, ids)`` for every row of ``docs(doc_id, text, ...)``: the tokens of the whole text.

    ``definition`` is the content of a tokenizer file. A null text is empty and has no tokens. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = vocabulary(definition)
        for batch in batches:
            for first, last in blocks(batch.column(1)):
                found = [tables.encode(text or "") for text in batch.column(1).slice(first, last - first).to_pylist()]
                offsets = np.concatenate([[0], np.cumsum([len(tokens) // 4 for tokens in found])])
                ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, last - first), ids], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode_ids(rows: DataFrame, definition: str) -> DataFrame:
    """``(doc_id, ids, text)`` for every row of ``rows(doc_id, ids, ...)``: the text that the tokens stand for.

    A null list gives an empty text. Bytes that are no UTF-8 become U+FFFD; numbers that name no token are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = vocabulary(definition)
        for batch in batches:
            ends = np.cumsum(pc.fill_null(pc.list_value_length(batch.column(1)), 0).to_numpy(), dtype=np.int64)
            first = 0
            while first < len(batch):
                before = int(ends[first - 1]) if first else 0
                last = max(first + 1, int(np.searchsorted(ends, before + SLICE, "right")))
                part = batch.slice(first, last - first)
                text = tables.decode(part.column(1).flatten().fill_null(-1).to_numpy(), ends[first:last] - before)
                yield pa.RecordBatch.from_arrays([*part.columns, text], ["doc_id", "ids", "text"])
                first = last

    return rows.select("doc_id", F.col("ids").cast("array<int>")).mapInArrow(run, "doc_id long, ids array<int>, text string")


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of every document, with digests of them and of the text decoded from them."""
    definition = load_vocabulary()
    found = decode_ids(encode_texts(corpus_table(spark, base_dir, "documents"), definition), definition)
    listed = F.array_join(F.col("ids").cast("array<string>"), ",")
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
