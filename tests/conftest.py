"""Shared fixtures: one local session, the landed test tables, and small built tables.

``TEST_DATA_DIR`` names the folder that holds the ``sf0.001``, ``sf0.01`` and
``sf0.1`` table folders.
"""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

import pytest

from cladeworks.session import build_session

T1 = datetime(2026, 3, 1, 8, 0, 0)
T2 = datetime(2026, 3, 5, 9, 30, 0)


def report(*rows: tuple) -> list[str]:
    """Report lines from ``(clade, direct, code, name)`` tuples, shares left blank-padded."""
    return [f" 1.00\t{c}\t{d}\t{code}\t{i}\t{name}" for i, (c, d, code, name) in enumerate(rows)]


# A well-formed report touching every line kind: summary lines, a kingdom line
# with reads, skipped ranks, a strain below a species, a sub-rank below a genus,
# an unranked line with reads, a blank line and a stop line with lines after it.
MIXED = report(
    (10, 10, "U", "unclassified"),
    (90, 1, "R", "root"),
    (80, 0, "R1", "  cellular things"),
    (80, 0, "D", "    Alpha"),
    (40, 5, "K", "      Kingdom one"),
    (35, 0, "P", "      Beta"),
) + ["  \t "] + report(
    (35, 0, "G", "        Gamma"),
    (30, 30, "S", "          Gamma delta"),
    (4, 4, "S1", "            Gamma delta strain"),
    (1, 1, "G1", "          unplaced Gamma"),
    (5, 2, "-", "    other stuff"),
    (3, 3, "R2", "  other sequences"),
    (3, 3, "S", "    After stop"),
)

# Expected abundance of MIXED: (lineage, reads).
MIXED_ABUNDANCE = {
    ("Alpha", "-", "-", "-", "-", "-", "-"): 5,
    ("Alpha", "Beta", "-", "-", "-", "Gamma", "Gamma delta"): 34,
    ("Alpha", "Beta", "-", "-", "-", "Gamma", "-"): 1,
}

# Expected summary of MIXED: (line_no, Label, Name, reads); the unranked line's
# direct reads are added to the R1 line before it.
MIXED_SUMMARY = [
    (1, "U", "unclassified", 10),
    (2, "R", "root", 90),
    (3, "R1", "  cellular things", 82),
]


def _lines(file_name: str, texts: list[str], landed_at: datetime, copies: int = 1) -> list[tuple]:
    rows = [(file_name, i + 1, t, landed_at) for i, t in enumerate(texts)]
    return rows * copies


def built_report_rows() -> list[tuple]:
    """Rows of ``report_lines`` for the built folder (made up for the tests)."""
    second = report((5, 5, "U", "unclassified"), (100, 0, "R", "root"), (100, 0, "D", "  Alpha"),
                    (100, 0, "P", "    Beta"), (100, 0, "C", "      Eps"), (100, 0, "O", "        Zeta"),
                    (100, 0, "F", "          Eta"), (100, 0, "G", "            Theta"),
                    (100, 100, "S", "              Theta iota"))
    corrected = second[:8] + [" 1.00\t50\t50\tS\t9\t              Theta iota"]
    crlf = [t + "\r" for t in report((2, 2, "U", "unclassified"), (8, 0, "R", "root"),
                                      (8, 8, "D", "  Alpha"))]
    bad_count = report((1, 1, "U", "unclassified"), (9, 0, "R", "root")) + [" 1.00\t12.5\t0\tD\t3\t  Alpha"]
    unranked_first = report((4, 4, "-", "  loose"), (1, 1, "U", "unclassified"))
    bad_after_stop = report((1, 1, "U", "unclassified"), (6, 0, "R", "root"), (6, 6, "D", "  Alpha"),
                            (1, 1, "R2", "  other")) + ["short\tline"]
    short_line = report((1, 1, "U", "unclassified"), (6, 0, "R", "root")) + ["  0.5  3  3  D  7  Alpha"]
    only_u = report((7, 7, "U", "unclassified"))
    rows = []
    rows += _lines("mixed.report", MIXED, T1, copies=2)
    rows += _lines("re.delivered.report", second, T1)
    rows += _lines("re.delivered.report", corrected, T2)
    rows += _lines("crlf.report", crlf, T1)
    rows += _lines("bad_count.report", bad_count, T1)
    rows += _lines("unranked_first.report", unranked_first, T1)
    rows += _lines("bad_after_stop.report", bad_after_stop, T1)
    rows += _lines("short_line.report", short_line, T1)
    rows += _lines("only_u.report", only_u, T1)
    rows += _lines("mixed.report.bak", MIXED, T1)
    rows += _lines("MIXED.REPORT", MIXED, T1)
    return rows


def built_matrix_rows() -> list[tuple]:
    """Rows of ``matrix_lines`` for the built folder (made up for the tests)."""
    good = [
        "m1\tm2\tDomain\tPhylum\tClass\tOrder\tFamily\tGenus\tSpecies",
        "3\t\tAlpha\tBeta\t-\t-\t-\tGamma\tGamma delta",
        "7.0\t2\tAlpha\tBeta\t-\t-\t-\tGamma\t-",
        "0\t4\tAlpha\t-\t-\t-\t-\t-\t-\r",
    ]
    short_header = [
        "m3\tDomain\tGenus\tSpecies",
        "5\tAlpha\tGamma\tGamma delta",
        "1\tAlpha\t-\t-",
    ]
    bad_count = ["m4\tDomain\tPhylum", "7.5\tAlpha\tBeta"]
    no_domain = ["m5\tPhylum\tGenus", "2\tBeta\tGamma"]
    rows = []
    rows += _lines("cohort_00_0000_reads.txt", good, T1)
    rows += _lines("cohort_00_0001_reads.txt", short_header, T1)
    rows += _lines("cohort_00_0002_reads.txt", bad_count, T1)
    rows += _lines("cohort_00_0003_reads.txt", no_domain, T1)
    return rows


def built_sheet_rows() -> list[tuple]:
    """Rows of ``sample_sheet`` for the built folder (made up for the tests)."""
    return [
        ("mixed", "st1", "Sample ", "site1", datetime(2026, 1, 1), 120),
        ("re.delivered", "st1", "control", "site1", datetime(2026, 2, 1), 105),
        ("crlf", "st2", "sample", "site2", datetime(2026, 2, 20), 10),
        ("only_u", None, None, None, None, None),
        ("pending_0001", "st2", "blank", None, None, 5),
    ]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="cladeworks-tests-")
    session = build_session("local[4]", conf={
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
        "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_folder(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def built_folder(spark) -> str:
    folder = tempfile.mkdtemp(prefix="cladeworks-built-")
    lines = "file_name string, line_no bigint, line string, landed_at timestamp"
    spark.createDataFrame(built_report_rows(), lines).write.parquet(f"{folder}/report_lines.parquet")
    spark.createDataFrame(built_matrix_rows(), lines).write.parquet(f"{folder}/matrix_lines.parquet")
    spark.createDataFrame(
        built_sheet_rows(),
        "sample_id string, study string, sample_type string, site string, collected_at timestamp, read_depth bigint",
    ).write.parquet(f"{folder}/sample_sheet.parquet")
    return folder
