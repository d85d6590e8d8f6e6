"""Secrets in texts. All passwords, tokens and settings are made up for the tests."""

from __future__ import annotations

import random
import string

import pytest

from cladeworks.llm import secret_scan

SCHEMA = "doc_id long, text string, secret string, at int, row string, n long"


def frame(spark, texts: dict):
    """Documents with extra columns whose names the operator uses itself."""
    return spark.createDataFrame([(i, t, "x", 1, "r", 2) for i, t in texts.items()], SCHEMA)


def places(rows) -> list[tuple]:
    return sorted((r["doc_id"], r["at"], r["secret"]) for r in rows)


def test_every_place_is_found(spark):
    token = "0123456789abcdef0123"
    texts = {1: f"a {token} b {token}\n{token}", 2: "password = 'hush' and Token: abc", 3: "my pwd:swordfish, key=x7#q", 4: None, 5: "", 6: "no",
             7: "filler words\n" * 100_000 + f'secret = "{token}" ' + "more 123\n" * 100_000, 8: f"{token} " * 20_000, 9: "éé password=ünï1"}
    found = places(secret_scan.find_candidates(frame(spark, texts)).collect())
    expected = [(i, at + 1, s) for i, s in ((2, "hush"), (3, "swordfish"), (3, "x7#q"), (7, token), (9, "ünï1")) for at in [texts[i].index(s)]]
    expected += [(i, at + 1, token) for i in (1, 8) for at in range(len(texts[i])) if texts[i].startswith(token, at)]
    assert found == sorted(expected)
    twice = frame(spark, {1: texts[1]})
    assert len(places(secret_scan.find_candidates(twice.union(twice)).collect())) == 6


@pytest.fixture(scope="module")
def model(spark):
    """A forest that learned that ordinary words are not secrets, even if they are assigned to a credential word."""
    rng = random.Random(3)
    words = ["required", "optional", "disabled", "enabled", "default", "missing"]
    texts, labels = {}, {}
    for i in range(400):
        real = i % 2 == 0
        value = "".join(rng.choices(string.ascii_letters + string.digits, k=rng.randint(6, 12))) if real else rng.choice(words)
        texts[i], labels[i] = f"the {rng.choice(['password', 'token', 'secret'])} = {value}", int(real)
    findings = secret_scan.find_candidates(frame(spark, texts))
    known = spark.createDataFrame(list(labels.items()), "doc_id long, label int")
    return secret_scan.fit_filter(findings.join(known, "doc_id"), words), words


def test_the_forest_overrules_the_assignment(spark, model):
    forest, words = model
    texts = {1: "new password = kT7wPq2x", 2: "the password = required", 3: "the token = default", 4: "a secret = Zq9Lm4"}
    found = {r["doc_id"]: r["is_secret"] for r in secret_scan.scan(frame(spark, texts), forest, words).collect()}
    assert found == {1: True, 2: False, 3: False, 4: True}
