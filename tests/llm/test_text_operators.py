"""The text operators against plain Python versions, on small documents made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from cladeworks.llm import (decontaminate, exact_dedup, language_id, line_dedup, lm_score, mixing, near_dedup,
                            secret_scan, substring_dedup, toxicity)
from cladeworks.llm.context_tree import BlendedTree, byte_grams

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, part string, row string, n long"


def made_up_texts() -> list[tuple[int, str | None]]:
    """Random prose with copies, near copies, shared passages, nulls, empty and very long texts."""
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 6))) for _ in range(400)]
    prose = [" ".join(rng.choices(words, k=rng.randint(3, 160))) for _ in range(40)]
    passage = " ".join(rng.choices(words, k=45))
    near = [" ".join(w if i != 60 + n else "changed" for i, w in enumerate(rng.choices(words, k=1) + prose[0].split()))
            for n in range(3)]
    texts = [*prose, *prose[:5], prose[0].replace(" ", "\n\t", 3), *near, None, "", " \n ", None, "a b", "a b",
             f"{prose[3]} {passage}", f"{passage} {prose[4]}", " ".join(["same"] * 50), " ".join(rng.choices(words, k=9000))]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    return dict(made_up_texts())


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Documents with extra columns whose names the operators use themselves."""
    rows = [(i, t, None if i % 9 == 0 else "xx", None if i % 7 == 0 else f"s{i % 3}", 1, "p", "r", 5) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(frame) -> dict:
    return {row["doc_id"]: row for row in frame.collect()}


def test_exact_copies(docs, texts, empty):
    found, groups = by_id(exact_dedup.copy_groups(docs)), {}
    for i, text in texts.items():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(i)
    for text, ids in groups.items():
        for i in ids:
            assert (found[i]["keep_id"], found[i]["group_size"], found[i]["kept"]) == (min(ids), len(ids), i == min(ids))
            assert found[i]["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    kept = exact_dedup.drop_copies(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(min(ids) for ids in groups.values())
    assert exact_dedup.copy_groups(empty).count() == exact_dedup.drop_copies(empty).count() == 0


def test_near_duplicates(docs, texts, empty):
    found = by_id(near_dedup.near_groups(docs))
    sets = {}
    for i, text in texts.items():
        words = (text or "").split()
        sets[i] = {tuple(words[j:j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    for i, own in sets.items():
        linked = [j for j, other in sets.items() if i != j and own and len(own & other) >= 0.8 * len(own | other)]
        assert found[i]["n_links"] == len(linked)
        assert not linked or found[i]["group_id"] <= min(i, *linked)
    assert near_dedup.near_groups(empty).count() == 0
    assert near_dedup.drop_near_copies(docs).columns == docs.columns


def test_repeated_passages(docs, texts, empty):
    found, seen = by_id(substring_dedup.remove_repeats(docs)), set()
    for i, text in sorted(texts.items()):
        words = (text or "").split()
        keep = [True] * len(words)
        for start in range(len(words) - 19):
            window = tuple(words[start:start + 20])
            if window in seen:
                keep[start:start + 20] = [False] * 20
            seen.add(window)
        assert found[i]["text"] == " ".join(w for w, k in zip(words, keep) if k)
        assert found[i]["n_words"] == len(words)
    assert substring_dedup.remove_repeats(empty).count() == 0


@pytest.mark.parametrize("block_words", [1_000_000, 20])
def test_benchmark_passages(spark, docs, texts, empty, block_words):
    source = texts[1].split()
    items = {1: " ".join(source[:15]).upper(), 2: "a b", 3: None, 4: "", 5: "nowhere to be found", 6: texts[2]}
    frame = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = by_id(decontaminate.find_passages(docs, frame, ["doc_id"], block_words=block_words).select("row.doc_id", "*"))
    for i, text in texts.items():
        words, hit, hit_items = re.findall("[0-9a-z]+", (text or "").lower()), set(), set()
        for item, item_text in items.items():
            passage = re.findall("[0-9a-z]+", (item_text or "").lower())
            size = min(10, len(passage))
            for start in range(len(passage) - size + 1 if size else 0):
                for at in range(len(words) - size + 1):
                    if words[at:at + size] == passage[start:start + size]:
                        hit |= set(range(at, at + size))
                        hit_items.add(item)
        assert (set(found[i]["hit_words"]), set(found[i]["item_ids"])) == (hit, hit_items)
    assert decontaminate.find_passages(empty, frame, ["doc_id"]).count() == 0
    assert decontaminate.find_passages(docs, frame.limit(0), ["doc_id"]).where("size(hit_words) > 0").count() == 0


def test_repeated_lines(spark, empty):
    rows = [(1, "one\ntwo\nthree\nfour"), (2, "new\none\ntwo\nthree\nlast"), (3, None), (4, ""), (5, "one"), (6, "a\nb\na\nb\na\nb\na\nb")]
    found = by_id(line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")))
    assert found[1]["text"] == rows[0][1]
    assert (found[2]["text"], found[2]["n_removed"]) == ("new\nlast", 3)
    assert found[3]["text"] == found[4]["text"] == ""
    assert (found[5]["text"], found[5]["n_removed"]) == ("", 1)
    assert found[6]["text"].split("\n")[:2] == ["a", "b"] and found[6]["n_removed"] >= 5
    assert line_dedup.remove_repeated_lines(empty).count() == 0


def test_repeated_lines_alone_and_between_blank_lines(spark, docs, texts):
    rows = [(1, "one\n\ntwo\n \nthree"), (2, "one\n\ntwo\n \nthree"), (3, "new\n\ntwo\n\nlast"), (4, "\n\n")]
    found = by_id(line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [found[i]["text"] for i in range(1, 5)] == [rows[0][1], "", "new\n\n\nlast", "\n\n"]
    assert [found[i]["n_removed"] for i in range(1, 5)] == [0, 5, 1, 0]
    seen, found = set(), by_id(line_dedup.remove_repeated_lines(docs))
    for i, text in texts.items():
        fresh = [line for line in (text or "").split("\n") if line.strip() and not (line in seen or seen.add(line))]
        assert [line for line in found[i]["text"].split("\n") if line.strip()] == fresh


def test_last_line_of_a_run_that_first_stands_elsewhere(spark):
    rows = [(1, "p\nq\nx"), (2, "p\nq\nr"), (3, "p\nq\nr")]
    found = by_id(line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [found[i]["text"] for i in (1, 2, 3)] == ["p\nq\nx", "r", ""]


def test_long_repeats_are_found_as_whole_runs(spark):
    rng = random.Random(5)
    fresh = iter(rng.sample(range(10_000), 2_000))
    lines = {i: [f"line {next(fresh)}" for _ in range(40)] for i in range(6)}
    lines[3][7:26] = lines[1][12:31]
    lines[5][0:4] = lines[2][36:40]
    lines[4][30:40] = lines[4][5:15]
    rows = [(i, str(i), "\n \n".join(text)) for i, text in lines.items()]
    prints = line_dedup._line_prints(spark.createDataFrame(rows, "doc_id long, tag string, text string"))
    covered = {row.run_id: {i for run in row.runs for i in range(run.start, run.stop + 1)}
               for row in line_dedup._repeated_runs(prints).collect()}
    assert covered == {3: set(range(7, 26)), 4: set(range(30, 40)), 5: set(range(4))}


def test_languages(spark, docs, empty):
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices(["the", "thing", "there"] if i % 2 else ["der", "ding", "dort"], k=30)),
             "en" if i % 2 else "de") for i in range(60)]
    labelled = spark.createDataFrame([*rows, (90, None, "en"), (91, "12 34", "de"), (92, "x", None)],
                                     "doc_id long, text string, lang string")
    trees = language_id.fit_languages(labelled.where("doc_id < 40 or doc_id >= 90"))
    found = by_id(language_id.predict_languages(labelled, trees, ["doc_id"]).select("row.doc_id", "*"))
    assert all(found[i]["lang_pred"] == lang for i, _, lang in rows)
    assert found[90]["lang_pred"] == found[91]["lang_pred"] == "und"
    assert language_id.keep_languages(labelled, language_id.fit_languages(labelled)).count() == 61
    assert language_id.keep_languages(empty, language_id.fit_languages(empty)).count() == 0
    assert language_id.predict_languages(docs, {}, ["doc_id"]).where("lang_pred <> 'und'").count() == 0


def test_scores_are_probabilities_of_known_and_new_words(docs, empty):
    rows = docs.withColumn("train", F.col("doc_id") % 4 != 0)
    found = by_id(lm_score.score_texts(rows))
    assert all(r["score"] < 0 and r["n_known"] <= r["n_tokens"] for r in found.values())
    assert found[49]["n_tokens"] == 1
    assert lm_score.score_texts(rows.withColumn("train", F.lit(False))).where("n_known > 0").count() == 0
    assert lm_score.score_texts(empty.withColumn("train", F.lit(True))).count() == 0


def test_chances_of_all_bytes_add_up_to_one():
    rng = np.random.default_rng(4)
    data = rng.choice(np.frombuffer(b"aabbbc d", np.uint8), 500)
    grams, counts = np.unique(byte_grams(data, np.array([0, 500]), 3), return_counts=True)
    triples = np.unique(grams & np.uint64(0xFFFFFF))
    pairs, before = np.unique(triples & np.uint64(0xFFFF), return_counts=True)
    for family in np.unique(grams >> np.uint64(8) & np.uint64(0xFFFF)):
        part = grams >> np.uint64(8) & np.uint64(0xFFFF) == family
        tree = BlendedTree(grams[part], counts[part].astype(float), 3, (pairs, before.astype(float)))
        for first in (ord("a"), ord("x")):
            every = np.arange(256, dtype=np.uint64) | family << np.uint64(8) | np.uint64(first << 24)
            assert (10 ** tree.log10(every)).sum() == pytest.approx(1)
    nothing = np.zeros(0, np.uint64), np.zeros(0)
    assert BlendedTree(*nothing, 3, nothing).log10(grams) == pytest.approx(np.log10(1 / 256))


def test_scores_of_phrases_are_above_the_word_counts(spark):
    """On unseen texts of the same kind, contexts predict more than how often words occur."""
    rng = random.Random(9)
    phrases = ["the old mill by the river", "rain fell on the grey hills", "she closed the wooden gate", "bread and salt on the table"]
    rows = [(i, " ".join(rng.choices(phrases, k=8)), i % 5 > 0) for i in range(200)]
    found = lm_score.score_texts(spark.createDataFrame(rows, "doc_id long, text string, train boolean")).where("not train")
    assert found.count() == found.where("score > base_score / 2").count() == 40


def test_scores_depend_on_word_order(spark):
    rng = random.Random(3)
    line = "the small river runs past the old mill and turns east below the stone bridge".split()
    rows = [(i, " ".join(line[i % 4:]), True) for i in range(40)]
    rows += [(100, " ".join(line), False), (101, " ".join(rng.sample(line, len(line))), False), (102, " \n".join(line).upper() + "\n ", False)]
    found = by_id(lm_score.score_texts(spark.createDataFrame(rows, "doc_id long, text string, train boolean")))
    assert found[100]["base_score"] == pytest.approx(found[101]["base_score"])
    assert found[100]["score"] > found[101]["score"] + 5
    assert found[100]["score"] == pytest.approx(found[102]["score"])


def test_toxicity_on_unseen_texts(spark, docs, empty):
    rng = random.Random(2)
    # Made-up insults stand for toxic text.
    rows = [(i, " ".join(rng.choices(["plain", "words", "of", "every", "day"], k=40) + ["gromfle", "snarvik", "blurgh"] * (i % 2)), i % 2)
            for i in range(200)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(frame.select("doc_id", "text"), frame.where("doc_id < 150").select("doc_id", "toxic"))
    found = by_id(toxicity.score_toxicity(frame, model))
    assert all((found[i]["score"] >= 0.7) == bool(label) for i, _, label in rows if i >= 150)
    assert toxicity.score_toxicity(docs, model).count() == docs.count()
    assert toxicity.fit_toxicity(frame, frame.where("toxic = 0")) is None
    assert toxicity.score_toxicity(empty, None).count() == 0


def test_mix_follows_weights(spark, empty):
    rows = [(i, "a" if i % 4 else "b", f"s{i % 8}", 10) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, source string, n_tokens long")
    mix = mixing.mix_sources(docs, ["lang", "source"], {"lang": {"a": 1.0, "b": 3.0}}, F.lit(20_000), max_epochs=2)
    shares = {r["lang"]: r["tokens"] for r in mix.groupBy("lang").agg(F.sum(F.col("n_tokens") * F.col("epochs")).alias("tokens")).collect()}
    assert shares == {"a": 5000 - 5000 % 60 + shares["a"] % 60, "b": 15_000} or abs(shares["a"] - 5000) <= 60
    scarce = mixing.mix_sources(docs, ["lang", "source"], {"lang": {"b": 99.0}}, F.lit(40_000), max_epochs=1)
    assert scarce.where("lang = 'b'").count() == 1000
    assert mixing.mixed_documents(empty).count() == 0


@pytest.mark.parametrize("budget, expected", [
    # What x lacks in the new domain goes to y, and what the first source of y lacks to the second.
    (12_000, {"old x s1": 1500, "old x s2": 1500, "new x s1": 1000, "new y s1": 500, "new y s2": 7500}),
    # The whole new domain lacks tokens, so the old one gets them.
    (40_000, {"old x s1": 9250, "old x s2": 9250, "new x s1": 1000, "new y s1": 500, "new y s2": 20_000})])
def test_shortages_go_to_siblings_before_ancestors(spark, budget, expected):
    supply = {"old x s1": 10_000, "old x s2": 10_000, "new x s1": 1000, "new y s1": 500, "new y s2": 20_000}
    rows = [(n, *leaf.split(), 10) for leaf, tokens in supply.items() for n in range(tokens // 10)]
    docs = spark.createDataFrame(rows, "doc_id long, domain string, lang string, source string, n_tokens long")
    mix = mixing.mix_sources(docs, mixing.LEVELS, {"domain": {"old": 1.0, "new": 3.0}}, F.lit(budget), max_epochs=1)
    found = mix.groupBy(F.concat_ws(" ", *mixing.LEVELS).alias("leaf")).agg(F.sum(F.col("n_tokens") * F.col("epochs")).alias("n"))
    assert {r["leaf"]: r["n"] for r in found.collect()} == pytest.approx(expected, abs=10)


def test_mix_of_long_and_short_documents(spark):
    rows = [(i, " ".join(["word"] * (600 if i % 7 == 0 else 100)), "en", f"s{i % 20}") for i in range(1400)]
    mix = mixing.mixed_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    words = {r["domain"]: r["n"] for r in mix.groupBy("domain").agg(F.sum(F.col("n_tokens") * F.col("epochs")).alias("n")).collect()}
    assert words == pytest.approx({"long": 160_000, "short": 80_000}, rel=0.05)


def test_secrets(spark, docs, empty):
    rng = random.Random(3)
    # Made-up credentials and order numbers.
    rows = [(i, f'some text token = "{rng.getrandbits(160):040x}" more' if i % 2 else f"order {rng.randint(10**16, 10**17)} came")
            for i in range(80)]
    frame = spark.createDataFrame([*rows, (98, None), (99, "")], "doc_id long, text string")
    findings = secret_scan.find_candidates(frame.where("doc_id < 50")).withColumn("label", F.col("doc_id") % 2)
    found = secret_scan.scan(frame, secret_scan.fit_filter(findings, ["some"]), ["some"]).collect()
    assert {r["doc_id"]: r["is_secret"] for r in found} == {i: bool(i % 2) for i in range(80)}
    assert secret_scan.fit_filter(findings.where("label = 1"), []) is None
    assert secret_scan.scan(empty, None, []).count() == 0
