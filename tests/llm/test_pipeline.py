"""The corpus pipeline on documents invented for the test."""

from __future__ import annotations

import random

import corpus_pipeline
from starmart.session import new_work_dir


def test_stages_keep_clean_documents_and_columns(spark):
    rng = random.Random(0)
    text = lambda: " ".join(f"{rng.choice('abcdefgh')}{rng.choice('aeiou')}{rng.choice('lmnrst')}{rng.choice('xyz')}" for _ in range(80))
    texts = [text() for _ in range(12)]
    leak = " ".join(texts[3].split()[10:40])
    rows = [(i, t, "en", f"s{i % 3}", len(t or ""), "more") for i, t in enumerate([*texts, texts[0], "12 34", None, texts[1] + " me@example.org"])]
    root = new_work_dir(spark, "test-pipeline")
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, _found string")
    docs.write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(0, leak)], "item_id bigint, text string").write.parquet(f"{root}/benchmark.parquet")
    kept = docs
    expected = [{*range(13), 15}, {*range(12)}, {*range(12)} - {3}, {*range(12)} - {3}]
    for (name, stage), ids in zip(corpus_pipeline.STAGES, expected):
        kept = stage(spark, kept, root)
        assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == ids, name
    assert {r.doc_id for r in corpus_pipeline.run(spark, root).collect()} <= expected[-1]


def test_wrong_and_missing_languages_are_mended(spark):
    """Two made-up languages with letters of their own; one text holds both in equal parts."""
    rng = random.Random(1)
    word = {"aa": lambda: "".join(rng.choices("abcdefg", k=5)), "bb": lambda: "".join(rng.choices("nopqrst", k=5))}
    text = lambda *langs: " ".join(word[lang]() for lang in langs for _ in range(60))
    rows = [(i, text(lang), lang) for i, lang in enumerate(["aa", "bb"] * 10)]
    rows += [(100, text("aa"), "bb"), (101, text("bb"), None), (102, text("aa", "bb"), "bb"), (103, text("aa", "bb"), "aa"), (104, "1 2", "aa")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    found = {row.doc_id: row.lang for row in corpus_pipeline.identify_languages(spark, docs, "").collect()}
    assert found == {**{i: lang for i, _, lang in rows[:20]}, 100: "aa", 101: "bb", 102: "bb", 103: "aa"}
