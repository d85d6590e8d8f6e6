"""Jobs that follow the tree of taxa as the reports' indentation draws it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cladeworks import schema as S
from cladeworks.jobs.extraction import _lineage_pairs
from cladeworks.operators.outline import BLOCK_LINES, outline
from cladeworks.operators.parse import parse_reports
from cladeworks.plans import extract as E
from cladeworks.sources import landed as L
from cladeworks.session import checkpoint_root


def _well_formed_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed lines of well-formed reports with ``stop_line``, the report's first stop line."""
    lines = L.scan_reports(L.read_report_lines(spark, folder))
    good = E.report_faults(lines).where(F.col("bad_line").isNull()).select("sample_id", "stop_line")
    checkpoint_root(spark)
    return parse_reports(lines).join(good, "sample_id").checkpoint()


def combined_taxon_report(spark: SparkSession, folder: str, block_lines: int = BLOCK_LINES) -> DataFrame:
    """One report for the whole cohort: each taxon with its parent, reads and samples.

    Lines from a report's stop line on are left out. A taxon that reports describe
    differently (code, name or parent) has a row for each description.
    """
    nodes = _well_formed_nodes(spark, folder).where("stop_line is null or line_no < stop_line")
    placed = nodes.join(outline(nodes, block_lines), ["sample_id", "line_no"])
    taxon = ["tax_id", "rank_code", "name", "parent_id"]
    per_sample = placed.withColumn("name", F.trim("raw_name")).groupBy(*taxon, "sample_id").agg(
        F.sum("clade_reads").alias("clade_reads"), F.sum("direct_reads").alias("direct_reads"),
        F.max(F.col("clade_reads") > 0).alias("present"))
    return per_sample.groupBy(*taxon).agg(
        F.sum("clade_reads").cast("bigint").alias("clade_reads"),
        F.sum("direct_reads").cast("bigint").alias("direct_reads"),
        F.count_if("present").cast("bigint").alias("n_samples"))


def clade_count_check(spark: SparkSession, folder: str, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Lines whose stated clade reads differ from the direct reads listed beneath them,
    as in filtered or edited reports. ``missing`` is negative if more is listed."""
    nodes = _well_formed_nodes(spark, folder).where(
        "n_fields >= 6 and clade_reads is not null and direct_reads is not null")
    return nodes.join(outline(nodes, block_lines), ["sample_id", "line_no"]).where(
        "clade_reads <> subtree_reads").select(
        "sample_id", "line_no", F.trim("raw_name").alias("name"), "clade_reads", "subtree_reads",
        (F.col("clade_reads") - F.col("subtree_reads")).alias("missing"))


def line_lineage_by_indent(spark: SparkSession, folder: str) -> DataFrame:
    """The lineage of each main and sub line, with ancestors taken from indentation."""
    paired, _ = _lineage_pairs(spark, folder)
    return paired.select("sample_id", "line_no", "code", *[F.col(f"indent_{r}").alias(r) for r in S.RANKS])
