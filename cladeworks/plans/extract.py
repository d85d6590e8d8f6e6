"""Extraction of classification reports into the abundance and summary tables.

The current report lines go through one scan and one aggregate:

1. every line is classified (fields, rank code, kind);
2. each report is scanned in line order for the open lineage, the last summary
   line and the stop line (:mod:`cladeworks.operators.scan`), and every line is
   routed to what it feeds — a lineage sum, a summary row or nothing — so that
   one aggregation produces both the folded lineage sums and the summary;
3. the first faulty line of each report lands in that report's fault group of
   the same aggregate.

Abundance, summary and the malformed list are filters of that one aggregate, so
the lines are read and shuffled once per extraction. (:func:`report_faults` gives
the malformed reports without a scan, for callers that need nothing else.)
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cladeworks import schema as S
from cladeworks.functions import digits_to_long, is_blank
from cladeworks.operators.lineage import key_lineage, scan_lineage
from cladeworks.operators.parse import ladder_position, line_kind, normalized_code
from cladeworks.operators.scan import BLOCK_COLUMN, DEFAULT_BLOCK_LINES, distribute_blocks
from cladeworks.session import stored
from cladeworks.sources.landed import current_report_lines

ROUTE_TAXON = "taxon"
ROUTE_SUMMARY = "summary"
ROUTE_NONE = "none"
ROUTE_FAULT = "fault"

# A faulty line and its reason as one number, so that the first of them is found by comparing numbers.
REASONS = (S.BAD_SHORT_LINE, S.BAD_COUNT, S.BAD_UNRANKED_FIRST)

ABUNDANCE_COLUMNS = ["sample_id", *S.RANKS, "reads"]
SUMMARY_COLUMNS = ["sample_id", "line_no", "Label", "Name", "reads"]
MALFORMED_COLUMNS = ["file_name", "sample_id", "line_no", "reason"]


def classify_lines(lines: DataFrame) -> DataFrame:
    """Fields and rank classification of every line, blank lines included.

    Input: ``sample_id, line_no, line``. Blank lines and lines without a rank code
    get a NULL ``kind``, so they never change the state of the scan.
    """
    fields = F.split(F.col("line"), "\t", -1)
    blank = is_blank("line")
    code = F.when(~blank, normalized_code(F.get(fields, 3)))
    passed = [c for c in ("sample_id", "line_no", BLOCK_COLUMN) if c in lines.columns]
    return lines.select(
        *passed,
        blank.alias("blank"),
        F.size(fields).cast("int").alias("n_fields"),
        digits_to_long(F.get(fields, 1)).alias("clade_reads"),
        digits_to_long(F.get(fields, 2)).alias("direct_reads"),
        code.alias("code"),
        F.element_at(fields, -1).alias("raw_name"),
    ).select(
        "*",
        F.when(F.col("code").isNotNull(), line_kind(F.col("code"))).alias("kind"),
    ).select(
        "*",
        ladder_position(F.col("code"), F.col("kind")).alias("rank_idx"),
        F.trim(F.col("raw_name")).alias("name"),
    )


def bad_reason():
    """Why a counted line makes its report malformed, or NULL; the first fault wins."""
    return (
        F.when(F.col("n_fields") < 6, S.BAD_SHORT_LINE)
        .when(F.col("clade_reads").isNull() | F.col("direct_reads").isNull(), S.BAD_COUNT)
        .when((F.col("kind") == S.KIND_UNRANKED) & F.col("last_summary_line").isNull(),
              S.BAD_UNRANKED_FIRST)
    )


def report_faults(current: DataFrame) -> DataFrame:
    """Per report: stop line, first summary line and first bad line with its reason.

    No scan is needed. A line is only checked before the stop, so the first line
    with a row-local fault (too few fields, non-integer count) counts when it lies
    before the stop; an unranked line is bad when no summary line precedes it, so
    only the first unranked line can be, and it is when it precedes both the first
    summary line and the stop. One partial aggregate per report.
    """
    lines = classify_lines(current).where(~F.col("blank"))
    local = (
        F.when(F.col("n_fields") < 6, S.BAD_SHORT_LINE)
        .when(F.col("clade_reads").isNull() | F.col("direct_reads").isNull(), S.BAD_COUNT)
    )
    kind = F.col("kind")
    facts = lines.select("sample_id", "line_no", "kind", local.alias("local")).groupBy("sample_id").agg(
        F.min(F.when(kind == S.KIND_STOP, F.col("line_no"))).alias("stop_line"),
        F.min(F.when(kind == S.KIND_SUMMARY, F.col("line_no"))).alias("first_summary_line"),
        F.min(F.when(F.col("local").isNotNull(), F.col("line_no"))).alias("first_local_bad"),
        F.min_by("local", F.when(F.col("local").isNotNull(), F.col("line_no"))).alias("local_reason"),
        F.min(F.when(kind == S.KIND_UNRANKED, F.col("line_no"))).alias("first_unranked"),
    )

    def before_stop(c: str):
        return F.col(c).isNotNull() & (F.col("stop_line").isNull() | (F.col(c) < F.col("stop_line")))

    local_bad = F.when(before_stop("first_local_bad"), F.col("first_local_bad"))
    unranked_bad = F.when(
        before_stop("first_unranked")
        & (F.col("first_summary_line").isNull() | (F.col("first_unranked") < F.col("first_summary_line"))),
        F.col("first_unranked"),
    )
    bad_line = F.least(local_bad, unranked_bad)
    reason = F.when(bad_line.isNull(), F.lit(None).cast("string")).when(
        local_bad.isNotNull() & (local_bad == bad_line), F.col("local_reason")
    ).otherwise(F.lit(S.BAD_UNRANKED_FIRST))
    return facts.select("sample_id", "stop_line", "first_summary_line",
                        bad_line.alias("bad_line"), reason.alias("reason"))


def scan_report_lines(current: DataFrame, block_size: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """Every current report line with its scan state, its fault and its route.

    ``counted`` is false for blank lines and for the stop line and all later lines.
    """
    spread = distribute_blocks(current, ["sample_id"], "line_no", block_size=block_size)
    scanned = scan_lineage(classify_lines(spread), block_size=block_size)
    counted = ~F.col("blank") & F.col("stop_line").isNull()
    with_reason = scanned.select("*", counted.alias("counted"), F.when(counted, bad_reason()).alias("reason"))
    # A faulty line makes its whole report malformed, so nothing it would feed is
    # kept; routing it to its report's fault group instead costs nothing.
    route = (
        F.when(~F.col("counted"), ROUTE_NONE)
        .when(F.col("reason").isNotNull(), ROUTE_FAULT)
        .when(F.col("kind").isin(S.KIND_MAIN, S.KIND_SUB), ROUTE_TAXON)
        .when(F.col("kind").isin(S.KIND_SUMMARY, S.KIND_UNRANKED), ROUTE_SUMMARY)
        .otherwise(ROUTE_NONE)
    )
    return with_reason.withColumn("route", route)


def route_lines(scanned: DataFrame) -> DataFrame:
    """Aggregate all routed lines at once.

    Group keys: ``sample_id, route``, the credited lineage (taxon lines), the
    summary line a line adds to (summary and unranked lines) and the label and name of a
    summary line, which so is a group apart from the unranked lines added to it. Values:
    summed reads and first line, main lines per lineage, unranked lines. All values are
    numbers, so that lines are added up as they come, without sorting them by lineage.
    """
    taxon = F.col("route") == ROUTE_TAXON
    summary = F.col("route") == ROUTE_SUMMARY
    is_summary_line = F.col("kind") == S.KIND_SUMMARY
    keys = [F.when(taxon, c).alias(S.RANKS[k]) for k, c in enumerate(key_lineage("rank_idx"))]
    target = F.when(summary, F.when(is_summary_line, F.col("line_no")).otherwise(F.col("last_summary_line")))
    value = (
        F.when(taxon, F.col("direct_reads"))
        .when(summary & is_summary_line, F.col("clade_reads"))
        .when(summary, F.col("direct_reads"))
    )
    place = F.array_position(F.array(*map(F.lit, REASONS)), F.col("reason")) - 1
    return (
        scanned.select(
            "sample_id", "route", *keys, target.alias("summary_line"), value.alias("value"), "line_no", "kind",
            F.when(F.col("route") == ROUTE_FAULT, F.col("line_no") * len(REASONS) + place).alias("fault"),
            F.when(summary & is_summary_line, F.col("code")).alias("label"),
            F.when(summary & is_summary_line, F.col("raw_name")).alias("summary_name"),
        )
        .groupBy("sample_id", "route", *S.RANKS, "summary_line", "label", "summary_name")
        .agg(
            F.sum("value").alias("reads"),
            F.min("line_no").alias("first_line"),
            F.count(F.when(F.col("kind") == S.KIND_MAIN, 1)).alias("n_main"),
            F.count(F.when(F.col("kind") == S.KIND_UNRANKED, 1)).alias("n_unranked"),
            F.min("fault").alias("fault"),
        )
    )


@dataclass
class Extraction:
    """Output of one extraction: the routed aggregate of the scanned lines, from
    which every table is a filter."""

    routes: DataFrame

    @property
    def faults(self) -> DataFrame:
        """``sample_id, bad_line, reason``: first faulty line of each malformed report."""
        return self.routes.where(F.col("route") == ROUTE_FAULT).select(
            "sample_id", F.col("first_line").alias("bad_line"),
            F.get(F.array(*map(F.lit, REASONS)), F.pmod("fault", F.lit(len(REASONS))).cast("int")).alias("reason"))

    @property
    def malformed(self) -> DataFrame:
        """``file_name, sample_id, line_no, reason`` of each rejected report."""
        return self.faults.select(
            F.concat("sample_id", F.lit(S.REPORT_SUFFIX)).alias("file_name"),
            "sample_id",
            F.col("bad_line").alias("line_no"),
            "reason",
        )

    def _well_formed(self, df: DataFrame) -> DataFrame:
        return df.join(self.malformed.select("sample_id"), "sample_id", "left_anti")

    @property
    def folded(self) -> DataFrame:
        """Lineage sums after sub-rank folding, zero sums kept, with ``first_line``."""
        rows = self.routes.where(F.col("route") == ROUTE_TAXON).select(
            "sample_id", *S.RANKS, F.col("reads").cast("bigint").alias("reads"), "first_line"
        )
        return self._well_formed(rows)

    @property
    def abundance(self) -> DataFrame:
        """``sample_id, Domain..Species, reads``: lineages with positive reads."""
        return self.folded.where(F.col("reads") > 0).select(*ABUNDANCE_COLUMNS)

    @property
    def summary(self) -> DataFrame:
        """Classification summary: each U, R, R1 line with clade reads plus the
        direct reads of the unranked lines that follow it."""
        return self.summary_lines.select(
            "sample_id", "line_no", "Label", "Name", (F.col("clade_reads") + F.col("unranked_reads")).alias("reads"))

    def checkpointed(self) -> "Extraction":
        """The same extraction with the routed aggregate stored beside the
        checkpoints, so that several outputs do not rescan the lines."""
        return Extraction(stored(self.routes))

    @property
    def summary_lines(self) -> DataFrame:
        """Summary rows with the clade reads as written and what unranked lines add:
        ``sample_id, line_no, Label, Name, clade_reads, n_unranked, unranked_reads``."""
        # A report has few of these rows: a summary line, and all unranked lines that add to it.
        stated = F.col("label").isNotNull()
        rows = self.routes.where(F.col("route") == ROUTE_SUMMARY).groupBy(
            "sample_id", F.col("summary_line").alias("line_no")).agg(
            F.max("label").alias("Label"),
            F.max("summary_name").alias("Name"),
            F.sum(F.when(stated, F.col("reads"))).cast("bigint").alias("clade_reads"),
            F.sum("n_unranked").cast("bigint").alias("n_unranked"),
            F.coalesce(F.sum(F.when(~stated, F.col("reads"))), F.lit(0)).cast("bigint").alias("unranked_reads"),
        ).where(F.col("Label").isNotNull())
        return self._well_formed(rows)

    @property
    def lineage_lines(self) -> DataFrame:
        """Folded lineages with ``n_main``, the number of main lines producing them."""
        rows = self.routes.where(F.col("route") == ROUTE_TAXON).select(
            "sample_id", *S.RANKS, F.col("reads").cast("bigint").alias("reads"),
            F.col("n_main").cast("bigint").alias("n_main"),
        )
        return self._well_formed(rows)

    @property
    def samples(self) -> DataFrame:
        """``sample_id`` of every well-formed report, with or without taxa."""
        return self._well_formed(self.routes.select("sample_id").distinct())


def extract(lines: DataFrame, block_size: int = DEFAULT_BLOCK_LINES) -> Extraction:
    """Extraction of the current delivery of every landed report file."""
    current = current_report_lines(lines)
    return Extraction(route_lines(scan_report_lines(current, block_size=block_size)))


def extract_reports(spark: SparkSession, lines: DataFrame, out_dir: str,
                    block_size: int = DEFAULT_BLOCK_LINES) -> Extraction:
    """Run the extraction job and write its tables under ``out_dir``.

    Writes ``abundance``, ``summary`` and ``malformed`` as Parquet. The routed
    aggregate is checkpointed first so the line scan runs once for all three.
    Returns an :class:`Extraction` over the written routes.
    """
    result = extract(lines, block_size=block_size).checkpointed()
    out = out_dir.rstrip("/")
    result.abundance.write.mode("overwrite").parquet(f"{out}/abundance")
    result.summary.write.mode("overwrite").parquet(f"{out}/summary")
    result.malformed.write.mode("overwrite").parquet(f"{out}/malformed")
    return result


def extract_one_report(lines: DataFrame, file_name: str,
                       block_size: int = DEFAULT_BLOCK_LINES) -> Extraction:
    """Extraction of a single named file (its current delivery) on its own.

    Other files never influence the result; a missing or malformed file gives no rows.
    """
    return extract(lines.where(F.col("file_name") == F.lit(file_name)), block_size=block_size)
