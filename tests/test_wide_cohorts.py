"""Jobs whose tables have a column or a pair for each sample, on small tables made up for the tests."""

from __future__ import annotations

import re
from pathlib import Path

import numpy as np
import pytest
from cladeworks.jobs import cohort
from cladeworks.jobs import profiles as rank_jobs
from cladeworks.jobs.extraction import extraction
from cladeworks.plans import export
from cladeworks.sources.landed import read_matrix_lines


def plan_of(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def brute_force(a: dict, b: dict) -> float:
    return float(sum(min(a[key], b[key]) for key in a.keys() & b.keys()))


@pytest.fixture
def profiles():
    """Items with a common key, keys of a few and keys of one; item 07 shares nothing."""
    found = {f"{i:02d}": {"all": i + 1.0, f"third {i % 3}": 2.0 * i + 1, f"own {i}": 5.0} for i in range(12)}
    return found | {"07": {"alone": 3.0}}


def as_cells(spark, profiles):
    return spark.createDataFrame([(i, key, value) for i, row in profiles.items() for key, value in row.items()],
                                 "sample_id string, key string, value double")


def test_lines_are_kept_without_their_empty_fields(spark, built_folder):
    def kept() -> int:
        root = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
        return sum(file.stat().st_size for file in root.rglob("*") if file.is_file())

    found = extraction(spark, built_folder).checkpointed()
    samples = [*export.cohort_sample_names(found.samples), *[f"z{i}" for i in range(200_000)]]
    before = kept()
    lines = export.abundance_matrix_lines(found, samples)
    assert kept() - before < 200_000
    assert {len(r["line"].split("\t")) for r in lines.collect()} == {len(samples) + 7}


@pytest.mark.parametrize("job", [rank_jobs.rank_totals_check, rank_jobs.wide_rank_table, cohort.genus_profile_changes])
def test_reports_are_extracted_once(spark, built_folder, job):
    # What is left to do starts from stored rows, not from the lines of the reports.
    assert "clade_reads" not in plan_of(job(spark, built_folder))


def executed_plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_lines_are_summed_without_sorting_them_by_lineage(spark, built_folder):
    assert "SortAggregate" not in executed_plan_of(extraction(spark, built_folder).routes)
