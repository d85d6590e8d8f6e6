"""The stages from documents to a training mix, on texts made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cladeworks.llm import language_id

WORDS = {"en": "the house stands near a river and many people walk there every day with their dogs".split(),
         "de": "das haus steht nahe einem fluss und viele leute gehen dort jeden tag mit ihren hunden".split()}
SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, epochs int, mixed_id int, row string, score double"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    rng = random.Random(9)
    texts = {i: (" ".join(rng.choice(WORDS[lang]) + rng.choice(["", "", "s", "er"]) for _ in range(60)), lang)
             for i in range(120) for lang in ["en" if i % 3 else "de"]}
    # Copies of 3, of which one differs by a word, a benchmark item, a text in a language that was not learned, and texts without letters.
    texts |= {200: texts[3], 201: (texts[3][0] + " more", "de"), 202: (texts[4][0] + " what is the largest planet that people on earth can ever see", None),
              203: ("Это предложение написано на другом языке. " * 5, None), 204: (None, "en"), 205: ("", None), 206: ("12 34 !", "en")}
    rows = [(i, text, lang, None if i % 10 == 0 else f"s{i % 2}", 1, 7, 8, "r", 0.5) for i, (text, lang) in texts.items()]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows + rows[50:52], SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([("q1", "What is the largest planet that people on earth can ever see?"), ("q2", None)],
                          "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    gone = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        kept = kept.checkpoint()
        gone[name] = {r[0] for r in docs.select("doc_id").collect()} - {r[0] for r in kept.select("doc_id").collect()}
        docs = kept
    assert gone == {"language": {203, 204, 205, 206}, "exact_copies": {200}, "near_copies": {201, *gone["near_copies"] & {4, 202}},
                    "benchmarks": {202} - gone["near_copies"]}
    assert docs.count() == docs.select("doc_id").distinct().count()


def test_whole_run(spark, folder):
    mix = corpus_pipeline.run(spark, folder)
    columns = [name for name in SCHEMA.replace(",", "").split()[::2] if name != "epochs"]
    assert mix.columns == [*columns, "epochs"]
    rows = mix.collect()
    assert rows and all(r["epochs"] >= 1 and r["mixed_id"] == 8 for r in rows)


def test_no_documents(spark, folder, tmp_path):
    spark.read.parquet(f"{folder}/documents.parquet").where(F.lit(False)).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{folder}/benchmark.parquet").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_wanted_languages(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = language_id.keep_languages(docs, language_id.fit_languages(docs), ["de"]).where("doc_id < 120").collect()
    assert sorted({r["doc_id"] for r in kept}) == list(range(0, 120, 3))
    filled = language_id.keep_languages(docs, language_id.fit_languages(docs)).where("doc_id = 202").first()
    assert filled["lang"] == "en"
