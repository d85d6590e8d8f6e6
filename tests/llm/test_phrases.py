"""Frequent phrases against a count of all phrases in plain Python, on texts made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cladeworks.llm import phrases

SCHEMA = "doc_id long, text string, lang string, n long, size int, phrase string"


def count_phrases(rows) -> tuple[dict, Counter]:
    counts, words = defaultdict(Counter), Counter()
    for text, lang in rows:
        text = (text or "").translate({code: code + 32 for code in range(ord("A"), ord("Z") + 1)})
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(found)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(found[i:i + size]) for i in range(len(found) - size + 1))
    return counts, words


def strongest(rows, least: int, limit: int) -> list[tuple]:
    result = []
    counts, words = count_phrases(rows)
    for lang, found in counts.items():
        long = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        absorbed = {p[i:i + size] for p, a in long.items() for size in range(2, len(p)) for i in range(len(p) - size + 1)
                    if 100 * a >= 80 * found[p[i:i + size]]}
        ranked = []
        for phrase, a in long.items():
            if phrase not in absorbed:
                score, k = min((2_000_000 * a // (found[phrase[:k]] + found[phrase[k:]]), k) for k in range(1, len(phrase)))
                ranked.append((-score, -a, " ".join(phrase).encode(), found[phrase[:k]], found[phrase[k:]]))
        result += [(lang, i, p.decode(), -a, left, right, words[lang], -score)
                   for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:limit], 1)]
    return sorted(result)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    words = ["Éa", "b", "CC", "d\té", "e", "ff", "g,", "h.", "i\n", "a\x0bb", "no\xa0break"]
    weights = [9, 8, 7, 4, 3, 2, 2, 1, 1, 1, 1]
    prose = [" ".join(rng.choices(words, weights, k=rng.randint(1, 80))) for _ in range(150)]
    fixed = ["Kind regards from us", "kind regards from us all"] * 20
    rows = [(t, rng.choice(["en", "fr", None])) for t in [*prose, *fixed]]
    return [*rows, *rows[:9], (None, "en"), ("", None), (" .,\n", "fr"), (" ".join(["very long text"] * 90_000), "en")]


def test_strongest_phrases(spark, texts):
    docs = spark.createDataFrame([(i, *t, 1, 2, "x") for i, t in enumerate(texts)], SCHEMA).repartition(5)
    for least, limit in ((30, 2000), (5, 12)):
        found = phrases.collocations(docs, limit, least)
        assert sorted(tuple(row) for row in found.collect()) == strongest(texts, least, limit)
    assert phrases.collocations(docs.where(F.lit(False))).collect() == []


def test_scores_are_exact_beyond_64_bits(spark):
    count = 9_000_000_000_000_000
    rows = [("en", "a", 1, count + 1), ("en", "b", 1, count + 3), ("en", "a b", 2, count)]
    found, = phrases.score_cuts(spark.createDataFrame(rows, "lang string, phrase string, size int, n long")).collect()
    assert found["score"] == 2_000_000 * count // (2 * count + 4)


def test_index_intervals():
    batch = pa.RecordBatch.from_pydict({"text": ["a b a b, b a", None, "a b c"], "lang": ["en", "en", "en"]})
    shard, = phrases._shards(iter([batch]))
    names = ["", *shard.words.to_pylist()]
    found = {" ".join(names[i] for i in shard.numbers[start:start + size]): int(n)
             for size, level in enumerate(phrases.enumerate_phrases(shard, 4), 1) for start, n in zip(*level)}
    assert found == {"a": 4, "b": 4, "c": 1, "a b": 3, "b a": 2, "b c": 1, "a b a": 1, "b a b": 1, "a b c": 1, "a b a b": 1}
    nothing = np.zeros(phrases.FILTER_BITS // 8, np.uint8)
    assert [len(level.start) for level in phrases.enumerate_phrases(shard, 3, nothing)] == [3, 0, 0]
