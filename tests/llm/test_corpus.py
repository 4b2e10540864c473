"""Corpus operators against brute force, laws and held-out accuracy, on small made-up rows with odd ones among them."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from eventkiln.llm import decontamination, language, mixing, pages, perplexity, quality, simhash, substrings, token_totals
from eventkiln.operators.graph import connected_components
from eventkiln.llm.labelled_pages import PAGES, varied_pages
from eventkiln.llm.store import corpus_table
from eventkiln.streaming.common import run_folder, written

SCHEMA = "doc_id long, text string, lang string, source string, fingerprint string"
WORDS = "river stone bridge winter garden silver morning letter window candle harbour engine music forest paper shadow".split()


def made_up(seed: int, count: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice(["", "s", "ed", "ly", "er"]) for _ in range(count))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, shared passages, a repeated row, nulls, an empty and a very long text."""
    texts = [made_up(k, 120) for k in range(12)]
    passage = made_up(99, 90)
    texts += [texts[0], texts[0].upper(), texts[1] + " end", "x " + passage + " y", made_up(50, 30) + " " + passage, None, "", " \t\n", "one", "Ünïcödé " * 80]
    texts += [made_up(200, 6000), texts[2][:300] + " cut " + texts[2][300:], "ab" * 900]
    rows = [(k, t, ["en", None, "de"][k % 3], ["a", "b", None][k % 3], "own") for k, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3]], SCHEMA).repartition(3)


def test_fingerprints_and_groups_match_brute_force(spark, docs):
    def fingerprint(text):
        words = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
        shingles = [b" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {r.doc_id: fingerprint(r.text) for r in docs.collect()}
    group = {k: k for k in prints}
    for _ in prints:
        for a in prints:
            group[a] = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3)
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == docs.count()
    assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in found} == {k: (prints[k], group[k]) for k in prints}
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(group.values())


def test_one_row_of_each_group_of_copies_keeps_its_text(spark):
    a, b, c, d, e = (made_up(400 + k, 120) for k in range(5))
    rows = [(1, a), (1, a), (1, a), (2, b.upper()), (2, b), (None, c), (None, c), (None, c.upper()), (None, d), (5, d), (7, e), (6, e), (6, e)]
    docs = spark.createDataFrame([(k, t, "en", "own", None) for k, t in rows], SCHEMA).repartition(3)
    kept = written(simhash.drop_near_duplicates(docs), "kept-test")
    assert Counter((r.doc_id, r.text.lower()) for r in kept.collect()) == Counter([(1, a), (2, b), (None, c), (5, d), (6, e)])
    assert Counter(substrings.cut_repeats(kept).collect()) == Counter(kept.collect())


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_every_plan_of_parts_finds_all_close_pairs(distance):
    draw = np.random.default_rng(distance)
    for total in (100, 10**7, 10**10):
        parts = simhash.plan_parts(draw.integers(0, 2**64, 300, dtype=np.uint64), total, distance)
        assert sorted(b for p in parts for b in p.bits) == list(range(64))
        assert sum(p.threshold for p in parts) == distance - len(parts) + 1
        for _ in range(200):
            apart = set(draw.choice(64, distance, replace=False).tolist())
            assert any(len(apart & set(p.bits)) <= p.threshold for p in parts)


def test_components_of_a_long_chain_and_a_hub(spark):
    edges = [(k, k + 1) for k in range(20, 60)] + [(100, k) for k in range(101, 130)] + [(5, 5), (130, 129), (130, 129)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{k: 20 for k in range(20, 61)}, **{k: 100 for k in range(100, 131)}}


@pytest.mark.parametrize("hot", [1, 1000])
def test_repeated_passages_match_brute_force(docs, monkeypatch, hot):
    monkeypatch.setattr(substrings, "HOT", hot)
    monkeypatch.setattr(substrings, "PIECE", 5000)
    rows = docs.collect()
    counts = Counter(t[k : k + 400] for r in rows for t in [(r.text or "").encode()] for k in range(len(t) - 399))
    expected = Counter()
    for r in rows:
        text = (r.text or "").encode()
        covered = {p for k in range(len(text) - 399) if counts[text[k : k + 400]] > 1 for p in range(k, k + 400)}
        expected[r.doc_id, len(text), bytes(b for p, b in enumerate(text) if p not in covered)] += 1
    found = substrings.repeated_passages(docs).collect()
    assert Counter((r.doc_id, r.n_bytes, bytes(r.kept)) for r in found) == expected
    order = {(r.doc_id, r.text): r.place for r in docs.select("*", F.xxhash64("doc_id", "text").alias("place")).collect()}
    seen, first = set(), Counter()
    for r in sorted(set(rows), key=lambda r: order[r.doc_id, r.text]):
        text, covered = (r.text or "").encode(), set()
        for k in range(len(text) - 399):
            covered |= set(range(k, k + 400)) if text[k : k + 400] in seen else set()
            seen.add(text[k : k + 400])
        first[r.doc_id, bytes(b for p, b in enumerate(text) if p not in covered)] = rows.count(r)
    assert Counter((r.doc_id, bytes(r.kept)) for r in substrings.repeated_passages(docs, first_stays=True).collect()) == first
    cut = substrings.cut_repeats(docs)
    assert cut.columns == docs.columns
    assert {r.doc_id for r in cut.where("text is null or text = ''").collect()} == {17, 18}


def test_passages_of_more_than_fifty_short_words_stay_in_one_place(spark, docs):
    filled = {r: re.sub(rb"[^ \t-\r]+", lambda m: m[0].ljust(7, b"\xff"), (r.text or "").encode()) for r in docs.collect()}
    counts = Counter(filled[r][k : k + 400] for r in docs.collect() for k in range(len(filled[r]) - 399))
    expected = Counter()
    for r in docs.collect():
        covered = {p for k in range(len(filled[r]) - 399) if counts[filled[r][k : k + 400]] > 1 for p in range(k, k + 400)}
        expected[r.doc_id, len((r.text or "").encode()), bytes(b for p, b in enumerate(filled[r]) if p not in covered and b != 255)] += 1
    assert Counter((r.doc_id, r.n_bytes, bytes(r.kept)) for r in substrings.repeated_passages(docs, least=7).collect()) == expected

    many, few = (" ".join(f"{letter}{k}" for k in range(10, 10 + size)) for letter, size in (("a", 51), ("b", 40)))
    texts = [f"{made_up(970 + k, 30)} {many} {made_up(980 + k, 30)} {few} {made_up(990 + k, 30)}" for k in range(4)]
    rows = spark.createDataFrame([(k, t, "en", "own", None) for k, t in enumerate(texts)], SCHEMA)
    cut = [r.text for r in substrings.cut_repeats(rows).collect()]
    assert len(many) < 400 and sum(many in t for t in cut) == 1 and sum("a30" in t for t in cut) == 1
    assert sum(few in t for t in cut) == 4 and all(any(made_up(970 + k, 29) in t for t in cut) for k in range(4))


def test_edited_benchmark_items_are_found_and_clean_documents_are_not(spark, docs):
    items = [made_up(300 + k, 40) for k in range(5)]
    edited = items[1].split()
    edited[7], edited[20], edited[33] = "other", "words", "here"
    leaks = [(1000, made_up(7, 50) + " " + items[0].upper()), (1001, " ".join(edited)), (1002, items[2] + " " + made_up(8, 9000))]
    table = spark.createDataFrame([*enumerate(items), (90, None), (91, ""), (92, "two words")], "item_id long, text string")
    both = docs.select("doc_id", "text").union(spark.createDataFrame(leaks, "doc_id long, text string"))
    found = {(r.doc_id, r.item_id): r for r in decontamination.benchmark_matches(both, table).collect()}
    assert set(found) == {(1000, 0), (1001, 1), (1002, 2)}
    assert found[1000, 0].score == 1.0 and (found[1000, 0].first_word, found[1000, 0].last_word) == (50, 89)
    assert decontamination.drop_leaks(both, table).count() == both.count() - 3


def test_only_copies_of_benchmark_items_are_found_however_evenly_they_are_edited(spark):
    # All words are made up; every item has a single, edited copy.
    items = {k: made_up(600 + k, 12 if k == 12 else 38).split() for k in range(3, 15)}
    copies = {k: [f"new{n}" if n % k == k - 1 else w for n, w in enumerate(items[k])] for k in range(3, 11)}
    copies[11] = [w for n, word in enumerate(items[11]) for w in (word, f"new{n}")]
    copies[12] = [*items[12][:6], "new", *items[12][7:]]
    copies[13] = [w for n, w in enumerate(items[13]) if n % 3]
    texts = {k: made_up(700 + k, 60) + " " + " ".join(copy) + " " + made_up(800 + k, 60) for k, copy in copies.items()}
    docs = spark.createDataFrame([*texts.items(), (99, made_up(900, 3000))], "doc_id long, text string")
    table = spark.createDataFrame([(k, " ".join(item)) for k, item in items.items()], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.score for r in decontamination.benchmark_matches(docs, table).collect()}
    expected = {}
    for doc_id, text in docs.collect():
        for item_id, item in items.items():
            codes = {w: n for n, w in enumerate({*item, *text.split()})}
            best, _ = decontamination.align(np.array([codes[w] for w in item]), np.array([[codes[w] for w in text.split()]]))
            if best[0] >= 0.4 * 2 * len(item):
                expected[doc_id, item_id] = best[0] / (2 * len(item))
    assert found == pytest.approx(expected) and set(expected) >= {(k, k) for k in copies}


def test_rejected_documents_go_without_an_id_too(spark):
    item, clean = made_up(950, 40), made_up(951, 60)
    docs = spark.createDataFrame([(None, "x " + item, "en", "own", None), (None, clean, "en", "own", None), (1, clean, "en", "own", None)], SCHEMA)
    kept = decontamination.drop_leaks(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter([(None, clean), (1, clean)])
    foreign = spark.createDataFrame([(None, "漢字仮名交じり文を書く。" * 40, None, None, None)], SCHEMA)
    known = spark.createDataFrame([(k, made_up(k, 60), ["de", "en", "es", "fr"][k % 4], "own", None) for k in range(20)], SCHEMA)
    assert language.known_language(known.union(foreign)).where("doc_id is null").count() == 0


def test_mix_meets_its_targets(spark):
    draw = random.Random(4)
    rows = [(k, "w " * draw.choice([0, 1, 5, 40, 3000 if k % 97 == 0 else 9]), draw.choice(["b", "b", "b", "a", "c", "d", None])) for k in range(4000)]
    docs = spark.createDataFrame([*rows, (9000, None, "a"), (9001, None, "empty")], "doc_id long, text string, source string")
    found = mixing.mix(docs, mixing.word_count("text"), F.col("doc_id")).select("doc.*", "size", "source_size", "target", "repetitions").collect()
    sizes, taken, target = Counter(), Counter(), {}
    for r in found:
        sizes[r.source] += r["size"]
        taken[r.source] += r["size"] * r.repetitions
        target[r.source] = r.target
        assert r.repetitions <= 2
    assert len(found) == docs.count() and sum(target.values()) == pytest.approx(1.5 * sum(sizes.values()))
    weights = dict(zip(["a", "b", "c", "d", "empty", None], [5, 2, 1, 5, 2, 1]))
    levels = {round(target[s] / weights[s], 6) for s in sizes if target[s] < 2 * sizes[s] - 1e-6}
    assert len(levels) == 1 and all(abs(taken[s] - target[s]) <= 0.01 * sizes[s] for s in sizes)


def test_languages_from_text_tags_and_hosts(spark, data_root):
    real = corpus_table(spark, f"{data_root}/sf0.01", "documents").select(F.col("doc_id").alias("id"), "text", F.when(F.col("doc_id") % 3 > 0, F.col("lang")).alias("declared"), F.concat("lang", F.lit(".example.org")).alias("host"), "lang")
    odd = spark.createDataFrame([(-1, None, "fr", "fr.example.org", "fr"), (-2, "", "xx", None, None), (-3, "漢字仮名交じり文を書く。" * 40, None, None, "und")], real.schema)
    found = language.identify(real.union(odd)).join(real.union(odd).select("id", "lang"), "id").collect()
    assert len(found) == real.count() + 3
    right = [r.language == r.lang for r in found if r.lang]
    assert sum(right) / len(right) > 0.99 and {r.id: r.language for r in found}[-1] == "fr" and {r.id: r.language for r in found}[-3] == "und"


def test_totals_follow_inserts_revisions_and_deletes(spark):
    store, schema = run_folder(spark, "totals-test"), "doc_id long, seq long, deleted boolean, source string, lang string, text string"
    tokenizers = [token_totals.load_tokenizer("byte_bpe_50k")]

    def totals():
        return {(r.source, r.lang): (r.n_docs, r.n_tokens) for r in token_totals.token_totals(spark, store).collect()}

    first = spark.createDataFrame([(1, 0, False, "a", "en", "one two"), (2, 0, False, "a", "en", "one"), (3, 0, False, None, None, None), (None, 0, False, "a", "en", "lost")], schema)
    assert totals() == {} and token_totals.commit_changes(store, "1", first, tokenizers)
    assert totals() == {("a", "en"): (2, 3), (None, None): (1, 0)}
    assert not token_totals.commit_changes(store, "1", first, tokenizers)
    second = spark.createDataFrame([(1, 1, False, "b", "en", "one two three"), (1, 0, False, "a", "en", "old"), (2, 1, True, None, None, None), (7, 1, True, None, None, None)], schema)
    token_totals.commit_changes(store, "2", second, tokenizers)
    assert totals() == {("b", "en"): (1, 3), (None, None): (1, 0)}


def test_main_text_of_labelled_and_unseen_pages(spark):
    model = pages.general_model()
    for page in PAGES:
        assert pages.main_text(page, model) == " ".join(b.text for b in pages.read_blocks(page) if b.main)
    unseen = """<html><head><title>T</title><style>p > a {}</style></head><body><div class="site-menu"><a href=x>Go</a></div>
    <article><h1>Tea &amp; milk</h1><p>Boil<b>ing</b> water &lt; 100&nbsp;C.<br>Wait<p>Pour.<script>if (a < b) "</p>"</script></article>
    <div id="comments"><p>I always take sugar with mine, what about you?</p></div><footer>Imprint</footer>"""
    table = spark.createDataFrame([(1, unseen, "x"), (2, None, "x"), (3, "", "x"), (4, "<p", "x")], "page_id long, html string, text string")
    found = {r.page_id: r.text for r in pages.extract_text(table).collect()}
    assert found == {1: "Tea & milk Boiling water < 100 C. Wait Pour.", 2: "", 3: "", 4: ""}


def test_main_text_of_many_layouts():
    """Pages are made up; none of the held-out ones is among those the model learned from."""
    model, right = pages.general_model(), []
    for page in varied_pages(200, seed=77):
        blocks = pages.read_blocks(page)
        right += [b.main == kept for b, kept in zip(blocks, pages.decode(blocks, model))]
    assert sum(right) / len(right) > 0.95
    menu, text = '<a href="a">Home</a> <a href="b">Shop</a>', "Boil the water until it is hot and then wait for a minute. Pour it over the leaves and leave them for three minutes."
    article = "<h1>Tea</h1><p>" + text.replace(". Pour", ".</p><p>Pour") + "</p><p>Enjoy.</p>"
    for page in (
        f"<body><nav>{menu}</nav><select><option>One<option>Two<article>{article}</article><footer>Imprint</footer>",
        f"<body><nav>{menu}</nav><svg><path d=''><article>{article}</article><footer>Imprint</footer>",
        f"<body><noscript>Turn scripts on<article>{article}</article><footer>Imprint</footer>",
        f'<body class="home has-sidebar"><div>{menu}</div><div>{article}</div><div>&copy; 2020 Someone</div>',
        f'<body><nav>{menu}</nav><article class="post share-enabled search-result">{article}</article><footer>Imprint</footer>',
        f'<body><div id="kopf">{menu}</div><div id="inhalt">{article}</div><div id="kommentare"><p>Das mache ich auch so, danke sehr!</p></div><div id="fuss">Impressum</div>',
    ):
        assert pages.main_text(page, model) == f"Tea {text} Enjoy."


def test_forward_recursion_is_exact_and_training_helps(spark, docs):
    draw = np.random.default_rng(2)
    emit = np.vstack([draw.dirichlet(np.ones(2 * perplexity.OWN), 2).T, np.ones(2)])
    model = perplexity.Hmm(np.array([0.3, 0.7]), np.array([[0.9, 0.1], [0.4, 0.6]]), emit)
    word = draw.integers(0, 2 * perplexity.OWN, 6)
    total = 0.0
    for path in np.ndindex(*[2] * 6):
        chance = model.start[path[0]] * emit[word[0], path[0]]
        for a, b, w in zip(path[:-1], path[1:], word[1:]):
            chance *= model.move[a, b] * emit[w, b]
        total += chance
    assert perplexity.log_likelihoods(word, np.array([6]), model)[0] == pytest.approx(np.log10(total))
    found = perplexity.score_texts(docs.select("doc_id", "text", (F.col("doc_id") % 5 == 0).alias("held_out"))).collect()
    assert len(found) == docs.count() and {r.n_tokens for r in found if r.doc_id in (17, 18, 19)} == {1}
    assert all(np.isfinite([r.score, r.base_score]).all() for r in found)


def test_quality_on_held_out_labels(spark, data_root):
    found = quality.document_quality(spark, f"{data_root}/sf0.01").where("held_out")
    labels = corpus_table(spark, f"{data_root}/sf0.01", "labels")
    right = [r.predicted == r.quality for r in found.join(labels, "doc_id").collect()]
    assert sum(right) / len(right) > 0.9


def test_quality_scores_odd_texts_and_unlabelled_corpora(spark, docs):
    labels = spark.createDataFrame([(1, 1), (2, None), (None, 0)], "doc_id long, quality int")
    found = quality.score_quality(docs, labels).collect()
    assert len(found) == docs.count() and all(0 <= r.score <= 1 for r in found)
