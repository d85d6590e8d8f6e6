"""Comparisons of whole samples against plain Python and numpy versions, on the smallest landed cohort."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from cladeworks import schema as S
from cladeworks.jobs import clades
from cladeworks.jobs.cohort import clean_label
from cladeworks.jobs.extraction import extraction
from cladeworks.operators.outline import outline
from cladeworks.plans.extract import extract
from cladeworks.sources import landed as L


@pytest.fixture(scope="module")
def abundance(spark, small_folder) -> list:
    return extraction(spark, small_folder).abundance.collect()


@pytest.fixture(scope="module")
def sheet(spark, small_folder) -> dict:
    rows = L.read_sample_sheet(spark, small_folder).withColumn("sample_type", clean_label("sample_type")).collect()
    return {row["sample_id"]: row for row in rows}


def by_prefix(rows, size: int) -> dict[str, Counter]:
    """Each sample's reads by lineage prefix of ``size`` names."""
    found = defaultdict(Counter)
    for row in rows:
        found[row["sample_id"]]["\t".join(row[rank] for rank in S.RANKS[:size])] += row["reads"]
    return found


def genus_matrix(rows) -> tuple[list[str], list[str], np.ndarray]:
    found = by_prefix(rows, 6)
    samples, genera = sorted(found), sorted({genus for counts in found.values() for genus in counts}, key=str.encode)
    return samples, genera, np.array([[found[s][g] for g in genera] for s in samples], float)


def test_rare_taxa_are_merged(spark):
    def lineage(*names: str) -> list[str]:
        return [*names, *["-"] * (7 - len(names))]

    # Per lineage the reads of the samples x and y.
    reads = {("A", "B", "C", "D", "E", "F", "large"): (50, 1), ("A", "B", "C", "D", "E", "F", "small"): (4, 4),
             ("A", "B", "C", "D", "E", "F", "tiny"): (5, 0), ("A", "B", "-", "-", "-", "G"): (3, 0), ("A", "P"): (0, 12), ("Z",): (1, 0)}
    rows = [(s, *lineage(*names), n[i]) for names, n in reads.items() for i, s in enumerate("xy") if n[i]]
    table = spark.createDataFrame(rows, ["sample_id", *S.RANKS, "reads"])
    found = {(r["sample_id"], *[r[k] for k in S.RANKS]): (r["reads"], r["merged_reads"]) for r in clades.merge_rare_taxa(table, 10).collect()}
    expected = {("A", "B", "C", "D", "E", "F", "large"): ((50, 0), (1, 0)), ("A", "B"): ((12, 12), (4, 4)),
                ("A", "P"): (None, (12, 0)), ("Z",): ((1, 0), None)}
    assert found == {(s, *lineage(*names)): n[i] for names, n in expected.items() for i, s in enumerate("xy") if n[i]}
    kept = clades.merge_rare_taxa(table, 0).select("sample_id", *S.RANKS, "reads").collect()
    assert sorted(map(tuple, kept)) == sorted(rows)


def test_a_clade_is_removed(spark, tmp_path):
    lines = [("", 100, 0, "root"), ("  ", 90, 5, "Alpha"), ("    ", 60, 10, "Host"), ("      ", 50, 40, "Ape"), ("        ", 10, 10, "Host"),
             ("    ", 25, 25, "Beta"), ("  ", 10, 2, "Gamma"), ("    ", 8, 8, "Host"), ("", 7, 7, "unplaced")]
    nodes = spark.createDataFrame([("s", 2 * i, clade, own, "S", i, indent + name) for i, (indent, clade, own, name) in enumerate(lines)],
                                  "sample_id string, line_no long, clade_reads long, direct_reads long, rank_code string, tax_id long, raw_name string")
    for block_lines in (3, 1000):
        kept, removed = clades.remove_clade(nodes, "Host", block_lines)
        assert [(r["line_no"], r["raw_name"].strip(), r["clade_reads"], round(r["clade_pct"], 6)) for r in kept.orderBy("line_no").collect()] == [
            (0, "root", 32, round(3200 / 39, 6)), (2, "Alpha", 30, round(3000 / 39, 6)), (10, "Beta", 25, round(2500 / 39, 6)),
            (12, "Gamma", 2, round(200 / 39, 6)), (16, "unplaced", 7, round(700 / 39, 6))]
        assert sorted(r["first"] for r in removed.collect()) == [4, 14]
    text = clades.report_text(kept).where("line_no = 12").first()
    assert text["file_name"] == "s.report" and text["line"] == "  5.13\t2\t2\tS\t6\t  Gamma"


def test_reports_of_one_block_hand_nothing_on(spark):
    nodes = spark.createDataFrame([("a", 1, "root", 1, 2), ("a", 2, "  Alpha", 2, 3), ("b", 1, "root", 1, 4)],
                                  "sample_id string, line_no long, raw_name string, tax_id long, direct_reads long")
    found = outline(nodes)
    assert "LocalRelation <empty>" in found._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(map(tuple, found.collect())) == [("a", 1, None, 5), ("a", 2, 1, 3), ("b", 1, None, 4)]
