"""Lineage from indentation: a hand-checked report, the per-sample read law, and
the same answer whatever the block size of the scan."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from cladeworks.jobs import extraction as ex
from cladeworks.operators.indent import indent_lineage
from cladeworks.operators.scan import in_long_groups
from cladeworks.plans import extract as E
from cladeworks.sources import landed as L
from tests.conftest import T1, report

# Made up for the test: Delta is a class placed directly under the domain, so by
# line order it inherits the phylum Beta of the branch before it.
SKIPPING = report(
    (1, 1, "U", "unclassified"),
    (17, 0, "R", "root"),
    (17, 0, "D", "  Alpha"),
    (10, 0, "P", "    Beta"),
    (10, 0, "G", "      Gamma"),
    (10, 10, "S", "        Gamma one"),
    (7, 0, "C", "    Delta"),
    (7, 5, "G", "      Eps"),
    (2, 2, "S1", "        Eps strain"),
)


def _folder(spark) -> str:
    folder = tempfile.mkdtemp(prefix="cladeworks-indent-")
    rows = [("skip.report", i + 1, t, T1) for i, t in enumerate(SKIPPING)]
    spark.createDataFrame(rows, "file_name string, line_no bigint, line string, landed_at timestamp").write.parquet(
        f"{folder}/report_lines.parquet")
    return folder


def test_hand_checked_report(spark):
    folder = _folder(spark)
    got = {tuple(r[1:8]): r["reads"] for r in ex.lineage_by_indent(spark, folder).collect()}
    assert got == {
        ("Alpha", "Beta", "-", "-", "-", "Gamma", "Gamma one"): 10,
        ("Alpha", "-", "Delta", "-", "-", "Eps", "-"): 7,
    }
    impact = [tuple(r) for r in ex.stale_ancestor_impact(spark, folder).collect()]
    assert impact == [("skip", 7, 3, 7)]


def test_totals_equal_line_order(spark, small_folder):
    by_indent = ex.lineage_by_indent(spark, small_folder).groupBy("sample_id").agg(F.sum("reads").alias("t"))
    by_order = ex.extraction(spark, small_folder).abundance.groupBy("sample_id").agg(F.sum("reads").alias("t"))
    assert sorted(map(tuple, by_indent.collect())) == sorted(map(tuple, by_order.collect()))


def test_block_size_does_not_change_lineage(spark, small_folder):
    current = L.current_report_lines(L.read_report_lines(spark, small_folder))
    lines = E.scan_report_lines(current).where(F.col("counted"))
    whole = indent_lineage(lines)
    cut = indent_lineage(lines, block_size=37)
    assert whole.count() == cut.count()
    assert whole.exceptAll(cut).count() == 0


def test_only_long_reports_hand_on_a_stack(spark):
    rows = [("short", 1, "  a"), ("short", 2, "    b"), ("long", 1, "  c"), ("long", 41, "    d"), (None, 45, "  e")]
    lines = spark.createDataFrame(rows, "sample_id string, line_no long, raw_name string")
    block = F.floor(F.col("line_no") / 40)
    assert {r[0] for r in lines.where(in_long_groups(lines, "sample_id", block)).collect()} == {"long", None}
    assert lines.where(in_long_groups(lines.where("line_no < 40"), "sample_id", block)).isEmpty()


def test_lines_are_scanned_once(spark):
    # What follows the scan starts from stored lines, not from the text of the reports.
    plan = ex.lineage_by_indent(spark, _folder(spark))._jdf.queryExecution().optimizedPlan().toString()
    assert "clade_reads" not in plan and "landed_at" not in plan


def test_block_size_does_not_change_extraction(spark, built_folder):
    lines = L.read_report_lines(spark, built_folder)
    whole, cut = (sorted(map(repr, E.extract(lines, size).routes.collect())) for size in (1000, 3))
    assert len(whole) > 10 and whole == cut
