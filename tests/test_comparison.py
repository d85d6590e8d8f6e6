"""Jobs that follow the taxon tree or compare groups of samples, on small cohorts made up
for the tests and checked by hand or by brute force."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from cladeworks import schema as S
from cladeworks.jobs import profiles, taxa
from cladeworks.jobs.extraction import extraction
from cladeworks.plans import export
from tests.conftest import T1, report

LINES = "file_name string, line_no bigint, line string, landed_at timestamp"


def _write(spark, folder, name: str, reports: dict[str, list[str]]) -> None:
    rows = [(f"{sample}.report", i + 1, text, T1) for sample, texts in reports.items() for i, text in enumerate(texts)]
    spark.createDataFrame(rows, LINES).write.parquet(f"{folder}/{name}.parquet")


def _species(**reads: int) -> list[str]:
    total = sum(reads.values())
    return report((total, 0, "R", "root"), (total, 0, "D", "  Alpha"), *[
        row for name, n in reads.items() for row in ((n, 0, "G", f"    {name}"), (n, n, "S", f"      {name} one"))])


@pytest.fixture
def outlined(spark, tmp_path):
    texts = report((9, 0, "R", "root"), (9, 1, "D", "  Alpha"), (6, 2, "P", "    Beta"), (3, 3, "S", "      Gamma"),
                   (2, 2, "P", "    Delta"), (4, 4, "R2", "other"))
    _write(spark, tmp_path, "report_lines", {"a": texts, "b": texts[:2]})
    return str(tmp_path)


@pytest.mark.parametrize("block_lines", [2, 20_000])
def test_clade_counts(spark, outlined, block_lines):
    found = {tuple(r) for r in taxa.clade_count_check(spark, outlined, block_lines).collect()}
    assert found == {("a", 1, "root", 9, 8, 1), ("a", 2, "Alpha", 9, 8, 1), ("a", 3, "Beta", 6, 5, 1),
                     ("b", 1, "root", 9, 1, 8), ("b", 2, "Alpha", 9, 1, 8)}


@pytest.mark.parametrize("block_lines", [2, 20_000])
def test_combined_report(spark, outlined, block_lines):
    found = {tuple(r) for r in taxa.combined_taxon_report(spark, outlined, block_lines).collect()}
    assert found == {(0, "R", "root", None, 18, 0, 2), (1, "D", "Alpha", 0, 18, 2, 2), (2, "P", "Beta", 1, 6, 2, 1),
                     (3, "S", "Gamma", 2, 3, 3, 1), (4, "P", "Delta", 1, 2, 2, 1)}


def test_lineage_of_lines_by_indent(spark, tmp_path):
    rows = [("D", 0, "Aa"), ("P", 2, "Bb"), ("C1", 4, "Uu"), ("F", 6, "Ff"), ("P1", 2, "Vv"), ("F", 4, "Hh"), ("S1", 6, "Zz")]
    _write(spark, tmp_path, "report_lines", {"a": report(*[(1, 1, c, " " * n + name) for c, n, name in rows])})
    found = {r["line_no"]: "".join(r[k][0] for k in S.RANKS)
             for r in taxa.line_lineage_by_indent(spark, str(tmp_path)).collect()}
    assert [found[i] for i in range(3, 8)] == ["AB-----", "AB--F--", "A------", "A---H--", "A---H--"]


def test_wide_tables_fill_absent_samples(spark, built_folder):
    lines = {r["line_no"]: r["line"] for r in profiles.write_abundance_table(spark, built_folder).collect()}
    samples = lines[1].split("\t")[:-len(S.RANKS)]
    found = {}
    for number, line in lines.items():
        cells = line.split("\t")
        assert len(cells) == len(samples) + len(S.RANKS)
        if number > 1:
            found |= {(s, *cells[len(samples):]): int(n) for s, n in zip(samples, cells) if n}
    assert found == {tuple(r)[:-1]: r["reads"] for r in extraction(spark, built_folder).abundance.collect()}


def test_percentages_of_absent_samples(spark):
    names = dict.fromkeys(S.RANKS, None) | {"Domain": "Alpha"}
    rows = spark.createDataFrame([("Domain", *names.values(), "b", 3, 12.5)], "rank string, " + ", ".join(
        f"{r} string" for r in S.RANKS) + ", sample_id string, reads bigint, pct double")
    line = export.rank_table_data(rows, S.FAMILY_READS, ["a", "b", "c"]).first()["line"]
    assert line == "Alpha\t0\t3\t0\t0.0000\t12.5000\t0.0000"
