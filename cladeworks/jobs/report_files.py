"""Whole runs on a folder of report text files, given its path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cladeworks import schema as S
from cladeworks.jobs.profiles import rank_tables
from cladeworks.plans import export as X
from cladeworks.plans.extract import extract
from cladeworks.plans.profile import READS_COLUMNS, profile_taxonomy
from cladeworks.session import new_run_dir
from cladeworks.sources.files import read_report_folder


def profile_report_folder(spark: SparkSession, path: str, results: str | None = None, base: str = "cohort",
                          cutoff: int = S.DEFAULT_CUTOFF) -> DataFrame:
    """Extract every ``*.report`` file in ``path`` and return reads and percentages for all ranks.

    Writes ``<base>_reads.txt`` and ``<base>_classified.txt``, the rank tables in ``Results`` and
    the list of malformed files in ``malformed``. They go to the folder ``results``, where a
    rerun replaces them, or to a new folder if none is given.
    """
    out = results or new_run_dir(spark, "profile_report_folder")
    found = extract(read_report_folder(spark, path)).checkpointed()
    X.write_text_table(X.abundance_matrix(found), f"{out}/{base}_reads.txt")
    X.write_text_table(X.summary_matrix(found), f"{out}/{base}_classified.txt")
    X.write_text_tables(rank_tables(found, f"{base}_reads", cutoff), f"{out}/Results")
    found.malformed.write.mode("overwrite").parquet(f"{out}/malformed")
    return profile_taxonomy(found.abundance, cutoff).reads.select(*READS_COLUMNS)
