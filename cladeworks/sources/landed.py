"""Landed text tables: report lines, abundance matrix lines and the sample sheet.

Files land as rows of ``file_name, line_no, line, landed_at``. A file can land
more than once; the delivery with the latest ``landed_at`` replaces earlier ones,
and a delivery can be stored twice (identical rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cladeworks import schema as S
from cladeworks.functions import drop_trailing_cr, strip_last_extension


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Parquet table ``name`` stored in ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_report_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "report_lines")


def read_matrix_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "matrix_lines")


def read_sample_sheet(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sample_sheet")


def is_report_file(file_name="file_name"):
    """Report files end in ``.report`` (case matters)."""
    return F.col(file_name).endswith(S.REPORT_SUFFIX) if isinstance(file_name, str) else file_name.endswith(S.REPORT_SUFFIX)


def report_sample_id(file_name="file_name"):
    """Sample name of a report file: the file name without its last extension."""
    return strip_last_extension(file_name)


def latest_landing(lines: DataFrame) -> DataFrame:
    """``file_name, landed_at`` of each file's current delivery."""
    return lines.groupBy("file_name").agg(F.max("landed_at").alias("landed_at"))


def current_deliveries(lines: DataFrame) -> DataFrame:
    """Rows of each file's latest delivery (stored copies are still present).

    The filter is a semi-join against one row per file; adaptive execution
    broadcasts that side when its measured size is small and otherwise splits the
    partition of a very large file across tasks.
    """
    return lines.join(latest_landing(lines), ["file_name", "landed_at"], "left_semi")


def current_report_lines(lines: DataFrame) -> DataFrame:
    """Current delivery of every report file as ``sample_id, file_name, line_no, line``.

    ``line`` has one trailing carriage return removed. Stored copies of a row are
    not removed here; the line scan drops them on the way (see ``scan_reports`` for
    a de-duplicated listing).
    """
    reports = lines.where(is_report_file("file_name"))
    return current_deliveries(reports).select(
        report_sample_id("file_name").alias("sample_id"),
        "file_name",
        "line_no",
        drop_trailing_cr("line").alias("line"),
    )


def scan_reports(lines: DataFrame) -> DataFrame:
    """Numbered lines of the current delivery of every report, one row per line."""
    return current_report_lines(lines).dropDuplicates(["sample_id", "line_no"])


def latest_deliveries(lines: DataFrame) -> DataFrame:
    """One row per landed file with its current delivery.

    ``n_deliveries`` counts distinct landings of the file; ``n_lines`` counts the
    distinct lines of the latest one (stored copies count once).
    """
    per_delivery = lines.groupBy("file_name", "landed_at").agg(
        F.count_distinct("line_no", "line").alias("n_lines")
    )
    per_file = per_delivery.groupBy("file_name").agg(
        F.max_by("n_lines", "landed_at").alias("n_lines"),
        F.max("landed_at").alias("landed_at"),
        F.count("*").alias("n_deliveries"),
    )
    report = is_report_file("file_name")
    return per_file.select(
        "file_name",
        F.when(report, report_sample_id("file_name")).alias("sample_id"),
        report.alias("is_report"),
        "landed_at",
        F.col("n_deliveries").cast("bigint").alias("n_deliveries"),
        F.col("n_lines").cast("bigint").alias("n_lines"),
    )
