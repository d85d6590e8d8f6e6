"""Toxicity on texts made up for the tests; the insults are made up too."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from cladeworks.llm import toxicity

WORDS = {"common": "the house stands near a river and many people walk there every day with their dogs".split(),
         "rare": "das haus steht nahe einem fluss und viele leute gehen dort jeden tag mit ihren hunden".split()}
INSULTS = {"common": ["blorkhead", "snivelrat", "gutterworm"], "rare": ["schmierfink", "dreckspatz"]}


def text(rng: random.Random, language: str, toxic: bool) -> str:
    words = [rng.choice(WORDS[language]) + rng.choice(["", "", "s", "en"]) for _ in range(rng.randint(8, 120))]
    for _ in range(3 * toxic):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS[language]))
    return " ".join(words)


@pytest.fixture(scope="module")
def scored(spark):
    """Scores of held-out texts by language and label. One text in fifteen is in the rare language."""
    rng = random.Random(4)
    rows = [(i, "rare" if i % 15 == 0 else "common", int(rng.random() < 0.2)) for i in range(1500)]
    docs = spark.createDataFrame([(i, text(rng, lang, bool(toxic)), lang, toxic, 1.5) for i, lang, toxic in rows],
                                 "doc_id long, text string, lang string, toxic int, score double")
    odd = spark.createDataFrame([(2000, None), (2001, ""), (2002, " \n"), (2003, "the river " * 200_000), (2004, "a gutterworm " * 100_000)],
                                "doc_id long, text string")
    learned = docs.where("doc_id < 1000")
    model = toxicity.fit_toxicity(learned.select("doc_id", "text"), learned.select("doc_id", "toxic"))
    return model, docs, {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs.unionByName(odd, True), model).collect()}


def test_toxic_texts_are_found_in_every_language(scored):
    _, docs, scores = scored
    for lang in WORDS:
        held_out = docs.where((F.col("doc_id") >= 1000) & (F.col("lang") == lang)).collect()
        for toxic in (0, 1):
            marked = [scores[r["doc_id"]] >= toxicity.TOXIC_SCORE for r in held_out if r["toxic"] == toxic]
            assert len(marked) > 3 and (sum(marked) >= 0.8 * len(marked) if toxic else sum(marked) <= 0.02 * len(marked))


def test_odd_texts(scored):
    model, _, scores = scored
    assert scores[2000] == scores[2001] == scores[2002] == scores[2003] == model.chances[0] < 0.1
    assert scores[2004] == model.chances[1]


def test_without_examples(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, toxic int")
    assert toxicity.fit_toxicity(docs, labels) is None
    assert [r["score"] for r in toxicity.score_toxicity(docs, None).collect()] == [0.0, 0.0]
