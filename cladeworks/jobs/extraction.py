"""Jobs over landed classification reports: scanning, parsing, lineage, extraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cladeworks import schema as S
from cladeworks.operators import parse as P
from cladeworks.plans import extract as E
from cladeworks.plans.extract_sql import EXTRACTED_CTES
from cladeworks.session import new_run_dir, stored
from cladeworks.sources import landed as L

RANK_COLS = ", ".join(f'"{r}"' for r in S.RANKS)


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return L.read_report_lines(spark, folder)


def extraction(spark: SparkSession, folder: str) -> E.Extraction:
    return E.extract(_lines(spark, folder))


def extract_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Extract every current, well-formed report into the long abundance table.

    Writes the abundance, summary and malformed-report tables to a run folder and
    returns the abundance as written.
    """
    out = new_run_dir(spark, "extract_reports")
    E.extract_reports(spark, _lines(spark, folder), out)
    return spark.read.parquet(f"{out}/abundance")


def first_report_file(lines: DataFrame) -> str | None:
    """Name of the first report file in binary order (the default single file)."""
    row = lines.where(L.is_report_file("file_name")).agg(F.min("file_name")).first()
    return row[0] if row else None


def extract_one_report(spark: SparkSession, folder: str, file_name: str | None = None) -> DataFrame:
    """Extract one report file on its own, as when a single file is given.

    Writes ``<sample>_reads`` and ``<sample>_classified`` text tables for it and
    returns its abundance rows; a malformed file gives no rows and is listed in
    ``malformed``.
    """
    from cladeworks.plans.export import write_text_table, abundance_matrix, summary_matrix

    lines = _lines(spark, folder)
    name = file_name if file_name is not None else first_report_file(lines)
    one = E.extract_one_report(lines, name or "").checkpointed()
    sample = (name or "").rsplit(".", 1)[0]
    out = new_run_dir(spark, "extract_one_report")
    write_text_table(abundance_matrix(one), f"{out}/{sample}_reads")
    write_text_table(summary_matrix(one), f"{out}/{sample}_classified")
    one.malformed.write.mode("overwrite").parquet(f"{out}/malformed")
    return one.abundance


def scan_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Numbered lines of the current delivery of every report file."""
    return L.scan_reports(_lines(spark, folder)).select("sample_id", "file_name", "line_no", "line")


def parse_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Typed fields of every non-blank current report line."""
    return P.parse_reports(L.scan_reports(_lines(spark, folder)))


def normalize_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Kind and ladder position of every report line that has a rank code."""
    ranked = P.normalize_ranks(P.parse_reports(L.scan_reports(_lines(spark, folder))))
    return ranked.select("sample_id", "line_no", "code", "kind", "rank_idx")


def truncate_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Classified lines before each report's first stop line."""
    ranked = P.normalize_ranks(P.parse_reports(L.scan_reports(_lines(spark, folder))))
    stops = ranked.where(F.col("kind") == S.KIND_STOP).groupBy("sample_id").agg(
        F.min("line_no").alias("stop_line")
    )
    return (
        ranked.join(stops, "sample_id", "left")
        .where(F.col("stop_line").isNull() | (F.col("line_no") < F.col("stop_line")))
        .select("sample_id", "line_no", "code", "kind", "rank_idx")
    )


def _well_formed_scan(spark: SparkSession, folder: str) -> tuple[DataFrame, E.Extraction]:
    current = L.current_report_lines(_lines(spark, folder))
    scanned = E.scan_report_lines(current)
    ex = E.Extraction(E.route_lines(scanned))
    good = scanned.where(F.col("counted")).join(ex.malformed.select("sample_id"), "sample_id", "left_anti")
    return good, ex


def classification_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summary lines (U, R, R1) of well-formed reports with their clade reads."""
    good, _ = _well_formed_scan(spark, folder)
    return good.where(F.col("kind") == S.KIND_SUMMARY).select(
        "sample_id", "line_no", F.col("code").alias("Label"), F.col("raw_name").alias("Name"),
        F.col("clade_reads").alias("reads"),
    )


def fold_unranked(spark: SparkSession, folder: str) -> DataFrame:
    """The classification summary with unranked reads added to the preceding line."""
    return extraction(spark, folder).summary


def build_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Open lineage at every main and sub line of well-formed reports."""
    good, _ = _well_formed_scan(spark, folder)
    return good.where(F.col("kind").isin(S.KIND_MAIN, S.KIND_SUB)).select(
        "sample_id", "line_no", "code", *S.RANKS
    )


def fold_subranks(spark: SparkSession, folder: str) -> DataFrame:
    """Lineage sums after crediting sub-rank reads to their main taxon (zeros kept)."""
    return extraction(spark, folder).folded


def drop_empty_taxa(spark: SparkSession, folder: str) -> DataFrame:
    """Lineages whose folded reads are zero, which the abundance table leaves out."""
    return extraction(spark, folder).folded.where(F.col("reads") == 0).select("sample_id", *S.RANKS)


def species_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Abundance rows resolved down to a species name."""
    return extraction(spark, folder).abundance.where(F.col("Species") != S.UNASSIGNED)


def latest_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Each landed file with its current delivery."""
    return L.latest_deliveries(_lines(spark, folder))


def validate_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed current reports with their first offending line and reason.

    Writes the quarantine list to a run folder and returns it.
    """
    out = new_run_dir(spark, "validate_reports")
    current = L.current_report_lines(_lines(spark, folder))
    bad = E.report_faults(current).where(F.col("bad_line").isNotNull()).select(
        F.concat("sample_id", F.lit(S.REPORT_SUFFIX)).alias("file_name"), "sample_id",
        F.col("bad_line").alias("line_no"), "reason")
    bad.write.mode("overwrite").parquet(f"{out}/malformed")
    return spark.read.parquet(f"{out}/malformed")


# Oracle statements (DuckDB) for the jobs above.

SCAN_REPORTS_SQL = EXTRACTED_CTES + "SELECT sample_id, file_name, line_no, line FROM current_rows"

PARSE_REPORTS_SQL = EXTRACTED_CTES + """
SELECT sample_id, line_no, CAST(len(f) AS INTEGER) AS n_fields,
       TRY_CAST(trim(f[1], ' ') AS DOUBLE) AS clade_pct,
       CASE WHEN regexp_full_match(f[2], '[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS clade_reads,
       CASE WHEN regexp_full_match(f[3], '[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS direct_reads,
       f[4] AS rank_code,
       CASE WHEN regexp_full_match(f[5], '[0-9]+') THEN TRY_CAST(f[5] AS BIGINT) END AS tax_id,
       f[-1] AS raw_name
FROM split_rows WHERE NOT blank
"""

NORMALIZE_RANKS_SQL = EXTRACTED_CTES + """
SELECT sample_id, line_no, code, kind, CAST(rank_idx AS INTEGER) AS rank_idx
FROM ranked WHERE code IS NOT NULL
"""

TRUNCATE_REPORTS_SQL = EXTRACTED_CTES + """
SELECT r.sample_id, r.line_no, r.code, r.kind, CAST(r.rank_idx AS INTEGER) AS rank_idx
FROM ranked r LEFT JOIN stops s ON r.sample_id = s.sample_id
WHERE r.code IS NOT NULL AND (s.stop_line IS NULL OR r.line_no < s.stop_line)
"""

CLASSIFICATION_SUMMARY_SQL = EXTRACTED_CTES + """
SELECT sample_id, line_no, code AS "Label", raw_name AS "Name", clade_reads AS reads
FROM good WHERE kind = 'summary'
"""

FOLD_UNRANKED_SQL = EXTRACTED_CTES + "SELECT * FROM summary"

BUILD_LINEAGE_SQL = EXTRACTED_CTES + f"""
SELECT sample_id, line_no, code, s0 AS "Domain", s1 AS "Phylum", s2 AS "Class", s3 AS "Order",
       s4 AS "Family", s5 AS "Genus", s6 AS "Species"
FROM good WHERE kind IN ('main', 'sub')
"""

FOLD_SUBRANKS_SQL = EXTRACTED_CTES + "SELECT * FROM folded"

DROP_EMPTY_TAXA_SQL = EXTRACTED_CTES + f"SELECT sample_id, {RANK_COLS} FROM folded WHERE reads = 0"

EXTRACTED_ABUNDANCE_SQL = EXTRACTED_CTES + "SELECT * FROM abundance"

SPECIES_ROWS_SQL = EXTRACTED_CTES + "SELECT * FROM abundance WHERE \"Species\" <> '-'"

MALFORMED_REPORTS_SQL = EXTRACTED_CTES + "SELECT * FROM malformed"

LATEST_DELIVERIES_SQL = """
WITH per_delivery AS (
  SELECT file_name, landed_at, count(DISTINCT (line_no, line)) AS n_lines
  FROM report_lines GROUP BY file_name, landed_at
)
SELECT file_name,
       CASE WHEN suffix(file_name, '.report') THEN regexp_replace(file_name, '\\.[^.]*$', '') END AS sample_id,
       suffix(file_name, '.report') AS is_report,
       max(landed_at) AS landed_at,
       count(*) AS n_deliveries,
       CAST(arg_max(n_lines, landed_at) AS BIGINT) AS n_lines
FROM per_delivery GROUP BY file_name
"""


def _lineage_pairs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Main and sub lines of well-formed reports before the stop, each with its key
    lineage by line order (``Domain``..``Species``) and by indentation
    (``indent_Domain``..), plus the well-formed sample ids."""
    from cladeworks.operators.indent import indent_lineage
    from cladeworks.operators.lineage import key_lineage

    current = L.current_report_lines(_lines(spark, folder))
    # Kept once: the lineages by order, those by indentation and the faults all come from these lines.
    counted = stored(E.scan_report_lines(current).where(F.col("counted")).select(
        "sample_id", "line_no", "code", "kind", "rank_idx", "direct_reads", "name", "raw_name", "reason", *S.RANKS))
    bad = counted.where(F.col("reason").isNotNull()).select("sample_id").distinct()
    taking = counted.join(bad, "sample_id", "left_anti")
    by_indent = indent_lineage(taking)
    taxa = taking.where(F.col("kind").isin(S.KIND_MAIN, S.KIND_SUB)).select(
        "sample_id", "line_no", "code", "rank_idx", F.col("direct_reads").cast("bigint").alias("direct_reads"),
        *key_lineage("rank_idx"))
    idx = F.col("rank_idx")
    paired = taxa.join(by_indent, ["sample_id", "line_no"]).select(
        "sample_id", "line_no", "code", "direct_reads", *S.RANKS,
        *[F.when(idx >= k, F.col(f"indent_{r}")).otherwise(F.lit(S.UNASSIGNED)).alias(f"indent_{r}")
          for k, r in enumerate(S.RANKS)],
    )
    samples = current.select("sample_id").distinct().join(bad, "sample_id", "left_anti")
    return paired, samples


def lineage_by_indent(spark: SparkSession, folder: str) -> DataFrame:
    """Abundance table with ancestors taken from name indentation.

    The same lines, stop and quarantine as :func:`extract_reports`, but each line's
    higher ranks come from the nearest enclosing main line by indentation, so a
    taxon that skips a rank no longer inherits that slot from an unrelated earlier
    branch. The per-sample read totals equal those of the line-order table.
    """
    paired, _ = _lineage_pairs(spark, folder)
    return paired.groupBy("sample_id", *[F.col(f"indent_{r}").alias(r) for r in S.RANKS]).agg(
        F.sum("direct_reads").cast("bigint").alias("reads")
    ).where(F.col("reads") > 0)


def stale_ancestor_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Per well-formed sample: its main and sub lines, how many get a different key
    lineage from line order than from indentation, and their direct reads."""
    paired, samples = _lineage_pairs(spark, folder)
    differ = None
    for r in S.RANKS:
        c = F.col(r) != F.col(f"indent_{r}")
        differ = c if differ is None else differ | c
    per = paired.select("sample_id", "direct_reads", differ.alias("differ")).groupBy("sample_id").agg(
        F.count("*").cast("bigint").alias("n_lines"),
        F.count(F.when(F.col("differ"), 1)).cast("bigint").alias("n_differ"),
        F.sum(F.when(F.col("differ"), F.col("direct_reads")).otherwise(F.lit(0))).cast("bigint").alias("reads_differ"),
    )
    zero = F.lit(0).cast("bigint")
    return samples.join(per, "sample_id", "left").select(
        "sample_id", *[F.coalesce(F.col(c), zero).alias(c) for c in ("n_lines", "n_differ", "reads_differ")])
