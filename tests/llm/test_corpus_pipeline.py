"""The whole cleaning pipeline keeps clean documents and drops what each stage is for. All texts are made up."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from eventkiln.llm import decontamination, language

SOUNDS = {
    "en": "the and ing ther with sh ough ward ness ly", "it": "gli che zione mente ello otto ucci aro della ino", "pl": "szcz prz owa nie czy rzy ych ski dze wie",
    "ru": "при ств ого ени ать ный ова раз ель ост", "de": "sch ung ein cht ver keit lich auf zer mund",
}


def made_up(lang: str, seed: int, count: int) -> str:
    draw = random.Random(f"{lang}{seed}")
    return " ".join("".join(draw.choices(SOUNDS[lang].split(), k=draw.randint(2, 4))) for _ in range(count))


def test_pipeline_keeps_clean_documents(spark, scratch):
    import corpus_pipeline

    passage, question = made_up("en", 900, 90), "What is the capital of France ?"
    rows = [(100 * n + k, made_up(lang, k, 120), lang) for n, lang in enumerate(SOUNDS) for k in range(12)]
    rows += [(1000, "first " + passage + " " + made_up("en", 901, 40), "en"), (1001, made_up("en", 902, 40) + " " + passage, "en"), (1002, passage, "en")]
    rows += [(1003, made_up("en", 903, 30) + " what is the best way to mend a net " + made_up("en", 904, 30), "en"), (1004, made_up("en", 905, 50) + " " + question, "en")]
    rows += [(1005, rows[3][1] + " end", "en"), (1006, "漢字仮名交じり文を書く。" * 40, None)]
    docs = spark.createDataFrame([(k, t, lang, "own", len(t), k, k) for k, t, lang in rows], "doc_id long, text string, lang string, source string, n_chars long, row long, repetition long")
    folder = os.path.join(scratch, "pipeline")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    found = corpus_pipeline.run(spark, folder)
    assert set(docs.columns) <= set(found.columns)
    texts = {r.doc_id: r.text for r in found.collect()}
    assert set(texts) >= {k for k, _, _ in rows} - {1000, 1001, 1002, 1004, 1005, 1006, 3} and not {1004, 1006} & set(texts)
    assert len({3, 1005} & set(texts)) == 1 and sum(passage in t for t in texts.values()) == 1
    assert found.where(F.col("row") != F.col("doc_id")).count() == found.where(F.col("repetition") != F.col("doc_id")).count() == 0


def test_rare_languages_and_common_words_stay(spark):
    rows = [(k, made_up(lang, k, 80), lang) for lang in ("en", "de") for k in range(20)] + [(500, made_up("pl", 1, 80), "pl")]
    docs = spark.createDataFrame([(k, t, lang, "own") for k, t, lang in rows], "doc_id long, text string, lang string, source string")
    assert language.known_language(docs).count() == len(rows)
    items = spark.createDataFrame([(1, "What is the capital of France ?"), (2, "two words")], "item_id long, text string")
    near = spark.createDataFrame([(1, "what is the best way to mend a net"), (2, "so what is the capital of france ? nobody knows")], "doc_id long, text string")
    assert [(r.doc_id, r.item_id) for r in decontamination.benchmark_matches(near, items).collect()] == [(2, 1)]
