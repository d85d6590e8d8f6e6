"""Jobs that cut or merge the tree of taxa: reports without a clade, and one table of large enough taxa."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cladeworks import schema as S
from cladeworks.jobs.extraction import extraction
from cladeworks.jobs.taxa import _well_formed_nodes
from cladeworks.operators import rollup as R
from cladeworks.operators.indent import name_indent
from cladeworks.operators.outline import BLOCK_LINES, outline
from cladeworks.plans.export import TextTable, write_text_tables
from cladeworks.session import checkpoint_root, new_run_dir

HOST = "Nucleata"


def remove_clade(nodes: DataFrame, taxon: str, block_lines: int = BLOCK_LINES) -> tuple[DataFrame, DataFrame]:
    """Report lines without the subtrees of the lines named ``taxon``, and the lines at the top of those subtrees.

    ``nodes`` holds saved report lines as parsed. The stated reads of a removed subtree are taken from every line
    above it. Percentages are shares of the reads of all top lines.
    """
    named = nodes.where(F.trim("raw_name") == taxon).select(
        "sample_id", F.col("line_no").alias("first"), name_indent().alias("depth"), "clade_reads")
    # A subtree ends before the next line that is not indented further. Few lines have the name, so this
    # join is against a small table.
    later = nodes.select("sample_id", "line_no", name_indent().alias("indent")).join(named, "sample_id")
    ends = later.where("line_no > first and indent <= depth").groupBy("sample_id", "first").agg(F.min("line_no").alias("next"))
    spans = named.join(ends, ["sample_id", "first"], "left").checkpoint()
    inside = (F.col("s.sample_id") == F.col("o.sample_id")) & (F.col("s.first") > F.col("o.first")) & (
        F.col("o.next").isNull() | (F.col("s.first") < F.col("o.next")))
    outermost = spans.alias("s").join(spans.alias("o"), inside, "left_anti").checkpoint()

    gone = nodes.join(outermost.select("sample_id", F.col("first").alias("line_no"), F.col("clade_reads").alias("gone")),
                      ["sample_id", "line_no"], "left")
    beneath = outline(gone.select("sample_id", "line_no", "raw_name", F.col("line_no").alias("tax_id"),
                                  F.coalesce("gone", F.lit(0)).alias("direct_reads")), block_lines)
    removed = (F.col("n.sample_id") == F.col("o.sample_id")) & (F.col("n.line_no") >= F.col("o.first")) & (
        F.col("o.next").isNull() | (F.col("n.line_no") < F.col("o.next")))
    kept = nodes.alias("n").join(outermost.alias("o"), removed, "left_anti").join(beneath, ["sample_id", "line_no"])
    kept = kept.withColumn("clade_reads", F.col("clade_reads") - F.col("subtree_reads")).checkpoint()
    totals = kept.where("parent_id is null").groupBy("sample_id").agg(F.sum("clade_reads").alias("total"))
    # A report without any line left has no rows.
    lines = kept.join(totals, "sample_id").withColumn("clade_pct", R.pct_of("clade_reads"))
    return lines.select("sample_id", "line_no", "clade_pct", "clade_reads", "direct_reads", "rank_code", "tax_id", "raw_name"), outermost


def report_text(lines: DataFrame) -> DataFrame:
    """Parsed report lines as ``file_name, line_no, line``, to be extracted again."""
    fields = [F.format_string("%6.2f", "clade_pct"), "clade_reads", "direct_reads", F.coalesce("rank_code", F.lit("")),
              F.coalesce(F.col("tax_id").cast("string"), F.lit("")), "raw_name"]
    return lines.select(F.concat("sample_id", F.lit(S.REPORT_SUFFIX)).alias("file_name"), "line_no", F.concat_ws("\t", *fields).alias("line"))


def reports_without_clade(spark: SparkSession, folder: str, taxon: str = HOST, results: str | None = None) -> DataFrame:
    """Every well-formed report without the clade ``taxon``, with corrected clade reads and percentages.

    The cleaned reports are written as text to ``reports`` and the reads removed from each sample to
    ``removed``, in the folder ``results``, where a rerun replaces them, or in a new folder if none is given.
    """
    out = results or new_run_dir(spark, "reports_without_clade")
    nodes = _well_formed_nodes(spark, folder).where("n_fields >= 6 and clade_reads is not null and direct_reads is not null")
    lines, removed = remove_clade(nodes, taxon)
    write_text_tables(TextTable(report_text(lines), F.col("line")), f"{out}/reports")
    removed.groupBy("sample_id").agg(F.sum("clade_reads").alias("removed_reads")).write.mode("overwrite").parquet(f"{out}/removed")
    return lines


def merge_rare_taxa(abundance: DataFrame, cutoff: int = S.DEFAULT_CUTOFF) -> DataFrame:
    """Lineages with each rare one merged into its parent, from Species up to Phylum.

    A lineage is rare if its reads, with those merged into it, stay below ``cutoff`` in every sample. Returns
    ``sample_id, Domain..Species, reads, merged_reads``.
    """
    checkpoint_root(abundance.sparkSession)
    rows = abundance.select("sample_id", *S.RANKS, "reads", F.lit(0).cast("bigint").alias("merged_reads"))
    settled = []
    for rank in reversed(S.RANKS[1:]):
        at_rank = F.col(rank) != S.UNASSIGNED
        largest = rows.where(at_rank).groupBy(*S.RANKS).agg(F.max("reads").alias("largest"))
        flagged = rows.where(at_rank).join(largest, list(S.RANKS)).checkpoint()
        settled.append(flagged.where(F.col("largest") >= cutoff).select(*rows.columns))
        merged = flagged.where(F.col("largest") < cutoff).withColumns({rank: F.lit(S.UNASSIGNED), "merged_reads": F.col("reads")})
        rows = rows.where(~at_rank).unionByName(merged.select(*rows.columns)).groupBy("sample_id", *S.RANKS).agg(
            F.sum("reads").alias("reads"), F.sum("merged_reads").alias("merged_reads")).checkpoint()
    return reduce(DataFrame.unionByName, settled, rows)


def adaptive_taxon_table(spark: SparkSession, folder: str, cutoff: int = S.DEFAULT_CUTOFF) -> DataFrame:
    """One table across all ranks, in which rare taxa are merged into their parent until each is large enough."""
    checkpoint_root(spark)
    abundance = extraction(spark, folder).abundance.checkpoint()
    merged = R.with_pct(merge_rare_taxa(abundance, cutoff), R.sample_totals(abundance))
    return merged.select("sample_id", *S.RANKS, "reads", "merged_reads", "pct")
