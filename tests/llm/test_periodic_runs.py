"""Periodic runs against a comparison of all words at every distance, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cladeworks.llm import periodic_runs


def find_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        for end in range(period, len(words) + 1):
            if end == len(words) or words[end] != words[end - period]:
                if end - start >= max(6, 4 * period):
                    found.setdefault((start, end - start), period)
                start = end - period + 1
    return sorted((*stretch, period) for stretch, period in found.items())


def repetitive_text(rng: random.Random) -> str:
    words: list[str] = []
    for _ in range(rng.randint(0, 7)):
        part = rng.choices("abc", k=rng.randint(1, 12))
        words += part * rng.choice([1, 1, 2, 4, 5, 9]) + part[:rng.randint(0, len(part))]
    return rng.choice([" ", "\n", " \t "]).join(words)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(6)
    some = [repetitive_text(rng) for _ in range(600)]
    return [*some, *some[:20], None, "", " \n", "a a a a a", "a a a a a a", " ".join(["x"] * 300_000),
            " ".join(str(i % 40_000) for i in range(170_000))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Documents with extra columns whose names the operator uses itself."""
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, runs string, start long")


def test_runs_and_collapsed_texts(docs, texts):
    rows = periodic_runs.collapse_runs(docs).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words, runs = (texts[row["doc_id"]] or "").split(), [tuple(run) for run in row["runs"]]
        if len(words) > 100_000:
            assert runs == [(0, len(words), len(set(words)))]
        else:
            assert runs == find_runs(words)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row["text"] == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_summary(docs, texts):
    found = {row["doc_id"]: row for row in periodic_runs.summarize_runs(docs.where("doc_id < 625")).collect()}
    for i, row in found.items():
        runs = find_runs((texts[i] or "").split())
        longest = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None,) * 3)
        assert (row["n_runs"], row["start"], row["length"], row["period"]) == (len(runs), *longest)
        assert row["exponent_milli"] == (1000 * longest[1] // longest[2] if runs else None)
        assert row["runs_sha256"] == hashlib.sha256("".join("%d,%d,%d\n" % run for run in runs).encode()).hexdigest()
    assert periodic_runs.summarize_runs(docs.where(F.lit(False))).collect() == []


def test_wavelet_tree():
    rng = np.random.default_rng(1)
    for size in (1, 2, 37, 64):
        values = rng.permutation(size)
        tree = periodic_runs.WaveletTree(values)
        first, last = np.sort(rng.integers(0, size + 1, (2, 50)), axis=0)
        below = tree.count_below(first, last, bound := rng.integers(0, size, 50))
        assert below.tolist() == [(values[a:b] < v).sum() for a, b, v in zip(first, last, bound)]
        some = first < last
        rank = (last - first - 1)[some] // 2
        assert tree.smallest(first[some], last[some], rank).tolist() == [
            np.sort(values[a:b])[r] for a, b, r in zip(first[some], last[some], rank)]
