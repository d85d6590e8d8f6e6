"""Deliveries of report files: re-deliveries, merges into stored tables, backlog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cladeworks import schema as S
from cladeworks.plans.extract import ABUNDANCE_COLUMNS, extract
from cladeworks.plans.store import KeyedStore
from cladeworks.sources.landed import is_report_file, report_sample_id


def report_deliveries(lines: DataFrame) -> DataFrame:
    """``file_name, landed_at, delivery_no, n_later`` of every report delivery;
    ``delivery_no`` counts from 1 for the first landing of the file."""
    deliveries = lines.where(is_report_file("file_name")).select("file_name", "landed_at").distinct()
    # One row per delivery of one file: these windows stay small.
    first = Window.partitionBy("file_name").orderBy("landed_at")
    last = Window.partitionBy("file_name").orderBy(F.col("landed_at").desc())
    return deliveries.select(
        "file_name", "landed_at",
        F.row_number().over(first).alias("delivery_no"),
        (F.row_number().over(last) - 1).alias("n_later"),
    )


def lines_of(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Rows of the given ``file_name, landed_at`` deliveries."""
    return lines.join(deliveries.select("file_name", "landed_at"), ["file_name", "landed_at"], "left_semi")


def redelivery_diff(lines: DataFrame) -> DataFrame:
    """Lineages whose reads changed between a file's previous and latest delivery.

    Each delivery is extracted on its own; ``old_reads`` or ``new_reads`` is NULL
    where the lineage is absent from that delivery (or the delivery is malformed).
    """
    d = report_deliveries(lines)
    redelivered = d.where(F.col("n_later") == 1).select("file_name")
    latest = d.where(F.col("n_later") == 0).join(redelivered, "file_name", "left_semi")
    previous = d.where(F.col("n_later") == 1)
    new = extract(lines_of(lines, latest)).abundance.withColumnRenamed("reads", "new_reads")
    old = extract(lines_of(lines, previous)).abundance.withColumnRenamed("reads", "old_reads")
    both = old.join(new, ["sample_id", *S.RANKS], "full")
    return both.where(~F.col("old_reads").eqNullSafe(F.col("new_reads"))).select(
        "sample_id", *S.RANKS, "old_reads", "new_reads"
    )


def merge_deliveries(store: KeyedStore, new_lines: DataFrame) -> None:
    """Merge newly landed report rows into a stored abundance table.

    Every sample with a new delivery gets the rows of its latest new delivery; a
    malformed delivery removes the sample. Other samples are unchanged.
    """
    reports = new_lines.where(is_report_file("file_name"))
    touched = reports.select(report_sample_id("file_name").alias("sample_id")).distinct()
    store.replace(touched, extract(reports).abundance.select(*ABUNDANCE_COLUMNS))


def upsert_sample_abundance(spark: SparkSession, lines: DataFrame, t, path: str) -> DataFrame:
    """Build the stored table from the rows landed before ``t``, merge the rest in,
    and return the table."""
    store = KeyedStore(spark, path)
    store.create(extract(lines.where(F.col("landed_at") < F.lit(t))).abundance)
    merge_deliveries(store, lines.where(F.col("landed_at") >= F.lit(t)))
    return store.read()


def landing_backlog(lines: DataFrame, sheet: DataFrame, late_days: int = 30) -> DataFrame:
    """Per landing day: deliveries, re-deliveries, malformed deliveries, late files.

    Each delivery is validated as if it were current (by file and landing time).
    """
    from cladeworks.plans.extract import report_faults

    d = report_deliveries(lines)
    keyed = lines.where(is_report_file("file_name")).select(
        F.struct("file_name", "landed_at").alias("delivery"), "line_no", "line"
    ).select(
        F.to_json("delivery").alias("sample_id"), "line_no",
        F.regexp_replace("line", "\r$", "").alias("line"),
    )
    faults = report_faults(keyed).where(F.col("bad_line").isNotNull()).select(
        F.col("sample_id").alias("delivery_key"), F.lit(True).alias("malformed")
    )
    sheet_times = sheet.select("sample_id", "collected_at")
    per = (
        d.select("*", report_sample_id("file_name").alias("sample_id"),
                 F.to_json(F.struct("file_name", "landed_at")).alias("delivery_key"))
        .join(faults, "delivery_key", "left")
        .join(sheet_times, "sample_id", "left")
    )
    late = F.col("collected_at").isNotNull() & (
        F.timestamp_diff("MICROSECOND", F.col("collected_at"), F.col("landed_at"))
        > F.lit(late_days * 86_400_000_000)
    )
    return per.groupBy(F.to_date("landed_at").alias("day")).agg(
        F.count("*").cast("bigint").alias("n_deliveries"),
        F.count(F.when(F.col("delivery_no") > 1, 1)).cast("bigint").alias("n_redeliveries"),
        F.count(F.when(F.col("malformed"), 1)).cast("bigint").alias("n_malformed"),
        F.count(F.when(late, 1)).cast("bigint").alias("n_late"),
    )
