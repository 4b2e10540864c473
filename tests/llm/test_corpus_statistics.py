"""Phrases, filter orders and tokens of a corpus against plain versions, on small made-up rows with odd ones among them."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventkiln.llm import encoding, filters, phrases
from tests.compare import diff, duck, duck_rows, spark_rows

SCHEMA = "doc_id long, text string, lang string, source string, rank long"
WORDS = "the of and river stone old bridge winter garden silver Morning new york city hall".split()


@pytest.fixture(scope="module")
def docs(spark):
    """Texts of few words with set phrases; nulls, empty and long texts, a repeated row and a column that clashes."""
    draw = random.Random(3)
    texts = []
    for k in range(300):
        words = [draw.choice([*WORDS, "New York city", "silver silver silver", "old, old", "a\tb"]) for _ in range(draw.randint(0, 60))]
        texts.append(draw.choice([" ", "  "]).join(words) + draw.choice(["", ".", "!\n", " ; "]))
    texts += [None, "", " \t\n", ".,;", "of the " * 9000, "ünï " * 300, "x" * 5000]
    rows = [(k, t, ["en", None, "de"][k % 3], ["a", "b", None][k % 3], 7) for k, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5], (None, texts[5], "en", "a", 7)], SCHEMA).repartition(5)


def plain_collocations(rows, support: int, longest: int, top: int) -> list[tuple]:
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = [w for w in re.split("[ \t]+", piece) if w]
            total[lang] += len(words)
            for size in range(1, longest + 1):
                counts[lang].update(tuple(words[k : k + size]) for k in range(len(words) - size + 1))
    found = []
    for lang, n in counts.items():
        candidates = {p: a for p, a in n.items() if len(p) > 1 and a >= support}
        inner = {p[k : k + size] for p, a in candidates.items() for size in range(2, len(p)) for k in range(len(p) - size + 1) if a >= candidates[p[k : k + size]]}
        scored = []
        for p, a in candidates.items():
            score, k = min((1000 * a * total[lang] // (n[p[:k]] * n[p[k:]]), k) for k in range(1, len(p)))
            scored += [] if p in inner else [(-score, -a, " ".join(p).encode(), n[p[:k]], n[p[k:]])]
        found += [(lang, k, p.decode(), -a, left, right, total[lang], -s) for k, (s, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return found


@pytest.mark.parametrize("support, longest, top, shard", [(20, 5, 2000, 1 << 24), (6, 4, 15, 4000), (100, 5, 2000, 20_000)])
def test_phrases_match_a_plain_count(docs, monkeypatch, support, longest, top, shard):
    monkeypatch.setattr(phrases, "WINDOW", 1000)
    monkeypatch.setattr(phrases, "SHARD", shard)
    found = Counter(map(tuple, phrases.collocations(docs, support, longest, top).collect()))
    expected = Counter(plain_collocations([(r.lang, r.text) for r in docs.collect()], support, longest, top))
    assert expected and found == expected


def test_reported_phrases_grow_with_the_texts_and_not_faster(spark):
    def reported(count):
        draw = random.Random(3)
        texts = [("en", " ".join(f"w{draw.randrange(60)}" for _ in range(2000))) for _ in range(count)]
        return phrases._mined(spark.createDataFrame(texts, "lang string, text string").repartition(count), range(1, 3), None).count()

    assert 0 < reported(24) < 1.1 * 6 * reported(4)


def test_frequent_phrases_are_spelled_once_and_not_by_every_shard(spark):
    draw = random.Random(3)
    texts = [("en", " ".join(f"w{draw.randrange(20)}" for _ in range(2000))) for _ in range(12)]
    table = spark.createDataFrame(texts, "lang string, text string").repartition(12)
    frequent = phrases._frequent(phrases._mined(table, range(1, 3), None), 30).cache()
    found = phrases._spelled(table, frequent, 2).where("size > 0")
    assert 400 < frequent.count() <= found.count() < 1.1 * frequent.count()


def test_filter_orders_match_sql(spark, docs):
    labels = spark.createDataFrame([(1, 1, 0), (2, 0, 1), (2, 1, None), (None, 1, 1), (5, 1, 1), (999, 1, 1)], "doc_id long, quality int, toxic int")
    con = duckdb.connect()
    for name, table in (("documents", docs), ("labels", labels)):
        con.register(name, table.toArrow())
    found = spark_rows(filters.audit_orders(filters.filter_cells(docs, labels), "ABCDE"))
    expected = duck_rows(con, filters.DOCUMENT_FILTER_AUDIT_SQL)
    assert len(found) == 3 * 120 * 5 and Counter(found) == Counter(expected), diff(found, expected)


def test_filter_orders_of_all_documents_match_sql(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    found = spark_rows(filters.document_filter_audit(spark, folder))
    expected = duck_rows(duck(folder), filters.DOCUMENT_FILTER_AUDIT_SQL)
    assert Counter(found) == Counter(expected), diff(found, expected)


def test_tokens_are_those_of_the_tokenizers_library(spark, docs, data_root, monkeypatch):
    monkeypatch.setattr(encoding, "SLICE", 500)
    definition = encoding.load_vocabulary()
    library, tables = Tokenizer.from_str(definition), encoding.Vocabulary(definition)
    draw = random.Random(5)
    parts = ["a", "aa", " ", "   ", "\n", "he", "'s", "'ll", "12", "--", "é", "<|endoftext|>", "<|endo", "日本", "ing", " th", "՘", "\U00032400", "\x1c"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 400))) for _ in range(400)] + ["a" * 3000, " " * 3000, "-=" * 2000]
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(tables.encode(text), np.int32).tolist() == ids
        assert tables.decode(np.array(ids, int), np.array([len(ids)]))[0].as_py() == library.decode(ids, skip_special_tokens=False)
    found = encoding.decode_ids(encoding.encode_texts(docs, definition), definition).collect()
    assert Counter((r.doc_id, tuple(r.ids), r.text) for r in found) == Counter(
        (r.doc_id, tuple(library.encode(r.text or "", add_special_tokens=False).ids), r.text or "") for r in docs.collect())


def test_decoding_of_any_numbers(spark):
    definition = encoding.load_vocabulary()
    draw = random.Random(9)
    rows = [(k, [draw.choice([None, -1, 50_257, 10**9]) if draw.random() < 0.1 else draw.randrange(50_257) for _ in range(20)]) for k in range(200)]
    table = spark.createDataFrame([*rows, (900, None), (901, [])], "doc_id long, ids array<int>")
    library = Tokenizer.from_str(definition)
    for r in encoding.decode_ids(table, definition).collect():
        assert r.text == library.decode([x for x in r.ids or [] if x is not None and 0 <= x < 50_257], skip_special_tokens=False)


def test_digests_of_documents(spark, data_root):
    found = {r.doc_id: r for r in encoding.document_tokens(spark, os.path.join(data_root, "sf0.001")).collect()}
    library = Tokenizer.from_str(encoding.load_vocabulary())
    for r in spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet")).collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        digests = [hashlib.sha256(t.encode()).hexdigest() for t in (",".join(map(str, ids)), r.text or "")]
        assert [found[r.doc_id].n_tokens, found[r.doc_id].ids_sha256, found[r.doc_id].decoded_sha256] == [len(ids), *digests]


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    labels = none.selectExpr("doc_id", "1 quality", "1 toxic")
    assert phrases.collocations(none).count() == encoding.encode_texts(none, encoding.load_vocabulary()).count() == 0
    assert filters.audit_orders(filters.filter_cells(none, labels), "ABCDE").count() == 0
