"""Quality figures and cohort analytics over the extracted tables and the sample sheet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cladeworks import schema as S
from cladeworks.jobs.extraction import extraction
from cladeworks.operators import rollup as R
from cladeworks.operators.parse import parse_reports
from cladeworks.plans import extract as E
from cladeworks.plans.export import number_lines
from cladeworks.plans.profile_sql import PROFILE_CTES
from cladeworks.session import checkpoint_root, stored
from cladeworks.sources import landed as L

RANK_COLS = ", ".join(f'"{r}"' for r in S.RANKS)
LINEAGE_KEY = list(S.RANKS)


def _sheet(spark: SparkSession, folder: str) -> DataFrame:
    return L.read_sample_sheet(spark, folder)


def _null_safe(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def clean_label(c: Column) -> Column:
    """A free-text label trimmed of surrounding white space and lower-cased."""
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def per_sample_totals(ex: E.Extraction) -> DataFrame:
    """Per well-formed sample: unclassified and root clade reads, abundance total,
    lineage and species counts (zeros for a report without taxa)."""
    summary = ex.summary_lines.groupBy("sample_id").agg(
        F.sum(F.when(F.col("Label") == "U", F.col("clade_reads"))).alias("unclassified"),
        F.sum(F.when(F.col("Label") == "R", F.col("clade_reads"))).alias("root"),
    )
    taxa = ex.abundance.groupBy("sample_id").agg(
        F.sum("reads").alias("abundance_total"),
        F.count("*").alias("n_lineages"),
        F.count(F.when(F.col("Species") != S.UNASSIGNED, 1)).alias("n_species"),
    )
    zero = F.lit(0).cast("bigint")
    return ex.samples.join(summary, "sample_id", "left").join(taxa, "sample_id", "left").select(
        "sample_id",
        F.coalesce(F.col("unclassified").cast("bigint"), zero).alias("unclassified"),
        F.coalesce(F.col("root").cast("bigint"), zero).alias("root"),
        F.coalesce(F.col("abundance_total").cast("bigint"), zero).alias("abundance_total"),
        F.coalesce(F.col("n_lineages").cast("bigint"), zero).alias("n_lineages"),
        F.coalesce(F.col("n_species").cast("bigint"), zero).alias("n_species"),
    )


def _share(num: Column, den: Column) -> Column:
    return F.when(den == 0, F.lit(None).cast("double")).otherwise(num / den * 100)


def sample_read_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per sample: unclassified, root, classified share, abundance reads, lineages, species."""
    t = per_sample_totals(extraction(spark, folder))
    return t.select(
        "sample_id", "unclassified", "root",
        _share(F.col("root"), F.col("root") + F.col("unclassified")).alias("classified_pct"),
        "abundance_total", "n_lineages", "n_species",
    )


def classified_fraction(spark: SparkSession, folder: str) -> DataFrame:
    """Classified share stated by each report against the share reaching the taxa."""
    t = per_sample_totals(extraction(spark, folder))
    total = F.col("root") + F.col("unclassified")
    return t.select(
        "sample_id", "unclassified", "root", "abundance_total",
        _share(F.col("root"), total).alias("reported_pct"),
        _share(F.col("abundance_total"), total).alias("captured_pct"),
        (F.col("root") - F.col("abundance_total")).alias("lost"),
    )


def read_depth_check(spark: SparkSession, folder: str) -> DataFrame:
    """Reported read total of each sample against its sequencing depth in the sheet."""
    t = per_sample_totals(extraction(spark, folder))
    sheet = _sheet(spark, folder).where(F.col("read_depth").isNotNull()).select("sample_id", "read_depth")
    joined = t.join(sheet, "sample_id")
    report_total = (F.col("root") + F.col("unclassified")).cast("bigint")
    ratio = F.when(F.col("read_depth") == 0, F.lit(None).cast("double")).otherwise(
        report_total / F.col("read_depth")
    )
    return joined.select(
        "sample_id", report_total.alias("report_total"), "read_depth", ratio.alias("ratio"),
        (ratio.isNull() | (F.abs(ratio - 1) > 0.01)).alias("mismatch"),
    )


def unranked_reads_per_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Direct reads on unranked lines per sample, credited to the summary only."""
    ex = extraction(spark, folder)
    per = ex.summary_lines.groupBy("sample_id").agg(
        F.sum("n_unranked").alias("n_unranked"),
        F.sum("unranked_reads").alias("unranked_reads"),
    )
    zero = F.lit(0).cast("bigint")
    return ex.samples.join(per, "sample_id", "left").select(
        "sample_id",
        F.coalesce(F.col("n_unranked").cast("bigint"), zero).alias("n_unranked"),
        F.coalesce(F.col("unranked_reads").cast("bigint"), zero).alias("unranked_reads"),
        F.coalesce(F.col("unranked_reads").cast("bigint"), zero).alias("summary_added"),
    )


def repeated_lineages(spark: SparkSession, folder: str) -> DataFrame:
    """Lineages set by two or more main lines of one report (summed into one row)."""
    rows = extraction(spark, folder).lineage_lines
    return rows.where(F.col("n_main") >= 2).select(
        "sample_id", *S.RANKS, F.col("n_main").alias("n_lines"), "reads"
    )


def stopped_lines_per_sample(spark: SparkSession, folder: str) -> DataFrame:
    """What each report's stop line cuts away: lines and direct reads never counted."""
    parsed = parse_reports(L.scan_reports(L.read_report_lines(spark, folder)))
    stops = parsed.where(F.col("rank_code") == S.STOP_CODE).groupBy("sample_id").agg(
        F.min("line_no").alias("stop_line")
    )
    after = parsed.join(stops, "sample_id").where(F.col("line_no") >= F.col("stop_line"))
    return after.groupBy("sample_id", "stop_line").agg(
        F.count("*").cast("bigint").alias("n_lines"),
        F.coalesce(F.sum("direct_reads"), F.lit(0)).cast("bigint").alias("direct_reads"),
    )


def _good_scan(spark: SparkSession, folder: str) -> DataFrame:
    current = L.current_report_lines(L.read_report_lines(spark, folder))
    scanned = E.scan_report_lines(current)
    bad = E.report_faults(current).where(F.col("bad_line").isNotNull()).select("sample_id")
    return scanned.where(F.col("counted")).join(bad, "sample_id", "left_anti")


def kingdom_reads(spark: SparkSession, folder: str) -> DataFrame:
    """Reads on kingdom and other sub-domain lines, per sample, domain and code."""
    good = _good_scan(spark, folder).where(
        (F.col("kind") == S.KIND_SUB) & F.col("code").startswith("D")
    )
    return good.groupBy("sample_id", "Domain", "code").agg(
        F.count("*").cast("bigint").alias("n_lines"),
        F.coalesce(F.sum("direct_reads"), F.lit(0)).cast("bigint").alias("direct_reads"),
    )


def subrank_folded_reads(spark: SparkSession, folder: str) -> DataFrame:
    """Per sample and rank letter: sub-rank lines folded into their main taxon."""
    good = _good_scan(spark, folder).where(F.col("kind") == S.KIND_SUB)
    slot = F.element_at(F.array(*[F.col(r) for r in S.RANKS]), F.col("rank_idx") + 1)
    return good.groupBy("sample_id", F.left(F.col("code"), F.lit(1)).alias("letter")).agg(
        F.count("*").cast("bigint").alias("n_lines"),
        F.coalesce(F.sum("direct_reads"), F.lit(0)).cast("bigint").alias("direct_reads"),
        F.count(F.when(slot == S.UNASSIGNED, 1)).cast("bigint").alias("n_orphan"),
    )


def taxon_lineage_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Species names found under more than one higher lineage across the cohort."""
    species = extraction(spark, folder).abundance.where(F.col("Species") != S.UNASSIGNED)
    per_name = species.groupBy("Species").agg(
        F.count_distinct(*S.RANKS[:-1]).cast("bigint").alias("n_lineages"),
        F.count_distinct("sample_id").cast("bigint").alias("n_samples"),
        F.sum("reads").cast("bigint").alias("reads"),
    )
    return per_name.where(F.col("n_lineages") >= 2)


def _cohort_size(ex: E.Extraction) -> int:
    return ex.samples.count()


def taxon_prevalence(spark: SparkSession, folder: str) -> DataFrame:
    """Per species lineage: samples having it, prevalence, reads and mean share."""
    # Kept once, as the samples are counted first.
    checkpoint_root(spark)
    ex = extraction(spark, folder).checkpointed()
    n_cohort = _cohort_size(ex)
    rel = R.relative_abundance(ex.abundance).where(F.col("Species") != S.UNASSIGNED)
    per = rel.groupBy(*S.RANKS).agg(
        F.count("*").cast("bigint").alias("n_samples"),
        F.sum("reads").cast("bigint").alias("total_reads"),
        F.avg("pct").alias("mean_pct"),
    )
    return per.select(
        *S.RANKS, "n_samples",
        (F.col("n_samples") / F.lit(n_cohort)).cast("double").alias("prevalence"),
        "total_reads", "mean_pct",
    )


def top_taxa_per_sample(spark: SparkSession, folder: str, rank: str = "Species", k: int = 10) -> DataFrame:
    """Each sample's ``k`` most abundant taxa at ``rank``.

    A ranked window with a row limit: the optimizer keeps only the top rows per
    sample on the map side before the shuffle.
    """
    rows = R.rollup_reads(extraction(spark, folder).abundance, rank)
    order = [F.col("reads").desc(), *[F.col(r).asc_nulls_first() for r in S.RANKS]]
    w = Window.partitionBy("sample_id").orderBy(*order)
    ranked = rows.withColumn("position", F.row_number().over(w)).where(F.col("position") <= k)
    return ranked.select("sample_id", F.col("position").cast("int"), *S.RANKS, "reads", "pct")


def _with_study(df: DataFrame, sheet: DataFrame) -> DataFrame:
    return df.join(sheet.select("sample_id", "study"), "sample_id", "left")


def study_rank_reads(spark: SparkSession, folder: str, rank: str = "Phylum") -> DataFrame:
    """Reads per study and lineage prefix at ``rank`` with the share of the study's reads."""
    rows = _with_study(R.rollup_reads(extraction(spark, folder).abundance, rank), _sheet(spark, folder))
    per = rows.groupBy("study", "rank", *S.RANKS).agg(
        F.sum("reads").cast("bigint").alias("reads"),
        F.count("*").cast("bigint").alias("n_samples"),
    )
    totals = rows.groupBy("study").agg(F.sum("reads").cast("bigint").alias("total"))
    joined = per.alias("p").join(totals.alias("t"), F.col("p.study").eqNullSafe(F.col("t.study")))
    return joined.select(
        "p.study", "rank", *S.RANKS, "reads", "n_samples",
        R.pct_of("reads", "total").alias("pct"),
    )


def control_taxa_in_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Species of a study's negative controls found in that study's real samples."""
    species = extraction(spark, folder).abundance.where(F.col("Species") != S.UNASSIGNED)
    sheet = _sheet(spark, folder).where(F.col("study").isNotNull()).select(
        "sample_id", "study", clean_label(F.col("sample_type")).alias("type")
    )
    typed = species.join(sheet, "sample_id")
    controls = typed.where(F.col("type").isin("control", "blank")).groupBy("study", *S.RANKS).agg(
        F.max("reads").cast("bigint").alias("max_control_reads"),
        F.count("*").cast("bigint").alias("n_controls"),
    )
    real = typed.where(F.col("type") == "sample")
    return real.join(controls, ["study", *S.RANKS]).select(
        "sample_id", *S.RANKS, "reads", "max_control_reads", "n_controls"
    )


def alpha_diversity(spark: SparkSession, folder: str) -> DataFrame:
    """Per sample: observed species, Shannon entropy (natural log) and Simpson index.

    With ``T`` the species reads: ``shannon = ln T - sum(r ln r) / T`` and
    ``simpson = 1 - sum(r^2) / T^2`` — one aggregate per sample.
    """
    ex = extraction(spark, folder)
    species = ex.abundance.where(F.col("Species") != S.UNASSIGNED)
    r = F.col("reads").cast("double")
    per = species.groupBy("sample_id").agg(
        F.count("*").cast("bigint").alias("observed"),
        F.sum(r).alias("t"),
        F.sum(r * F.log(r)).alias("rlr"),
        F.sum(r * r).alias("r2"),
    )
    joined = ex.samples.join(per, "sample_id", "left")
    valid = F.col("t") > 0
    return joined.select(
        "sample_id",
        F.coalesce(F.col("observed"), F.lit(0).cast("bigint")).alias("observed"),
        F.when(valid, F.log(F.col("t")) - F.col("rlr") / F.col("t")).alias("shannon"),
        F.when(valid, 1 - F.col("r2") / (F.col("t") * F.col("t"))).alias("simpson"),
    )


def distance_to_study_mean(spark: SparkSession, folder: str, rank: str = "Genus") -> DataFrame:
    """Bray-Curtis dissimilarity of each sample's profile to its study's mean profile."""
    rows = _with_study(R.rollup_reads(extraction(spark, folder).abundance, rank), _sheet(spark, folder))
    keys = ["study", *S.RANKS]
    n_study = rows.select("study", "sample_id").distinct().groupBy("study").agg(F.count("*").alias("n"))
    sums = rows.groupBy(*keys).agg(F.sum("pct").alias("pct_sum"))
    means = sums.alias("s").join(n_study.alias("n"), F.col("s.study").eqNullSafe(F.col("n.study"))).select(
        *[F.col(f"s.{k}") for k in keys], (F.col("pct_sum") / F.col("n")).alias("mean_pct")
    )
    paired = rows.alias("r").join(means.alias("m"), _null_safe(rows.alias("r"), means.alias("m"), keys))
    per = paired.groupBy(F.col("r.sample_id").alias("sample_id"), F.col("r.study").alias("study")).agg(
        F.sum(F.least(F.col("r.pct"), F.col("m.mean_pct"))).alias("shared")
    )
    return per.select("sample_id", "study", (1 - F.col("shared") / 100).alias("distance"))


def late_deliveries(spark: SparkSession, folder: str, days: float = 30) -> DataFrame:
    """Report files whose first delivery landed more than ``days`` after collection."""
    lines = L.read_report_lines(spark, folder).where(L.is_report_file("file_name"))
    first = lines.groupBy("file_name").agg(F.min("landed_at").alias("first_landed")).select(
        L.report_sample_id("file_name").alias("sample_id"), "first_landed"
    )
    sheet = _sheet(spark, folder).where(F.col("collected_at").isNotNull()).select("sample_id", "collected_at")
    joined = first.join(sheet, "sample_id")
    delay = F.timestamp_diff("MICROSECOND", F.col("collected_at"), F.col("first_landed")) / F.lit(86_400_000_000)
    return joined.select(
        "sample_id", F.col("collected_at").cast("timestamp_ntz"), "first_landed",
        delay.cast("double").alias("delay_days"),
    ).where(F.col("delay_days") > days)


def sample_sheet_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Samples with a delivered report but no sheet row, or a sheet row but no report."""
    files = L.read_report_lines(spark, folder).where(L.is_report_file("file_name")).select("file_name").distinct()
    reports = files.select(L.report_sample_id("file_name").alias("sample_id"), F.lit(True).alias("has_report"))
    sheet = _sheet(spark, folder).select("sample_id").distinct().withColumn("has_sheet_row", F.lit(True))
    both = reports.join(sheet, "sample_id", "full")
    return both.select(
        "sample_id",
        F.coalesce(F.col("has_report"), F.lit(False)).alias("has_report"),
        F.coalesce(F.col("has_sheet_row"), F.lit(False)).alias("has_sheet_row"),
    ).where(~(F.col("has_report") & F.col("has_sheet_row")))


def sample_type_species_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per sample type, each species' share of that type's species reads."""
    species = extraction(spark, folder).abundance.where(F.col("Species") != S.UNASSIGNED)
    sheet = _sheet(spark, folder).select("sample_id", clean_label(F.col("sample_type")).alias("t"))
    typed = species.join(sheet, "sample_id", "left").withColumn(
        "type", F.coalesce(F.col("t"), F.lit("unknown"))
    )
    per = typed.groupBy("type", *S.RANKS).agg(
        F.sum("reads").cast("bigint").alias("reads"),
        F.count("*").cast("bigint").alias("n_samples"),
    )
    totals = typed.groupBy("type").agg(F.sum("reads").cast("bigint").alias("total"))
    return per.join(totals, "type").select(
        "type", *S.RANKS, "reads", "n_samples", R.pct_of("reads", "total").alias("pct")
    )


def cohort_core_taxa(spark: SparkSession, folder: str, min_prev: float = 0.9) -> DataFrame:
    """Genera present in at least ``min_prev`` of the cohort, with their median share."""
    # Kept once, as the samples are counted first.
    checkpoint_root(spark)
    ex = extraction(spark, folder).checkpointed()
    n_cohort = _cohort_size(ex)
    genus = R.rollup_reads(ex.abundance, "Genus").where(
        (F.col("Genus") != S.UNASSIGNED) & (F.col("reads") > 0)
    )
    names = list(S.prefix("Genus"))
    prevalence = (F.col("n_samples") / F.lit(n_cohort)).cast("double")
    core = genus.groupBy(*names).agg(F.count("*").cast("bigint").alias("n_samples")).where(prevalence >= min_prev)
    # The middle one or two of the shares in order, so that no task holds all shares of a genus.
    ranked = number_lines(genus.join(core, names).select(*names, "n_samples", "pct"), [F.col("pct")], by=names)
    middle = F.col("line_no").between(F.floor((F.col("n_samples") + 1) / 2), F.ceil((F.col("n_samples") + 1) / 2))
    return ranked.where(middle).groupBy(*names, "n_samples").agg(F.avg("pct").alias("median_pct")).select(
        *names, "n_samples", prevalence.alias("prevalence"), "median_pct"
    )


def genus_profile_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Bray-Curtis change of each sample's genus shares from the previous sample
    collected at the same site."""
    # Each sample is read twice, as itself and as the previous one.
    genus = stored(R.rollup_reads(extraction(spark, folder).checkpointed().abundance, "Genus"))
    sheet = _sheet(spark, folder).where(F.col("site").isNotNull() & F.col("collected_at").isNotNull())
    w = Window.partitionBy("site").orderBy("collected_at", "sample_id")
    pairs = sheet.select("sample_id", "site", F.lag("sample_id").over(w).alias("previous_id")).where(
        F.col("previous_id").isNotNull()
    )
    names = list(S.prefix("Genus"))
    a = genus.select(F.col("sample_id").alias("a_id"), *names, F.col("pct").alias("pct_a"))
    b = genus.select(F.col("sample_id").alias("b_id"), *names, F.col("pct").alias("pct_b"))
    shared = (
        pairs.join(a, pairs.sample_id == a.a_id)
        .join(b, [F.col("previous_id") == F.col("b_id"), *[a[n] == b[n] for n in names]])
        .groupBy("sample_id").agg(F.sum(F.least("pct_a", "pct_b")).alias("shared"))
    )
    has_reads = genus.select("sample_id").distinct()
    with_a = has_reads.select(F.col("sample_id").alias("ha"), F.lit(True).alias("a_ok"))
    with_b = has_reads.select(F.col("sample_id").alias("hb"), F.lit(True).alias("b_ok"))
    return (
        pairs.join(shared, "sample_id", "left")
        .join(with_a, F.col("sample_id") == F.col("ha"), "left")
        .join(with_b, F.col("previous_id") == F.col("hb"), "left")
        .select(
            "sample_id", "site", "previous_id",
            F.when(F.col("a_ok") & F.col("b_ok"),
                   1 - F.coalesce(F.col("shared"), F.lit(0.0)) / 100).alias("change"),
        )
    )


# Oracle statements (DuckDB) for the jobs above.

_TOTALS_CTES = PROFILE_CTES + """,
summary_clade AS (
  SELECT g.sample_id,
         sum(CASE WHEN g.code = 'U' THEN g.clade_reads END) AS unclassified,
         sum(CASE WHEN g.code = 'R' THEN g.clade_reads END) AS root
  FROM good g WHERE g.kind = 'summary' GROUP BY g.sample_id
),
taxa AS (
  SELECT sample_id, sum(reads) AS abundance_total, count(*) AS n_lineages,
         count(CASE WHEN "Species" <> '-' THEN 1 END) AS n_species
  FROM abundance GROUP BY sample_id
),
sample_totals AS (
  SELECT c.sample_id,
         CAST(coalesce(s.unclassified, 0) AS BIGINT) AS unclassified,
         CAST(coalesce(s.root, 0) AS BIGINT) AS root,
         CAST(coalesce(t.abundance_total, 0) AS BIGINT) AS abundance_total,
         CAST(coalesce(t.n_lineages, 0) AS BIGINT) AS n_lineages,
         CAST(coalesce(t.n_species, 0) AS BIGINT) AS n_species
  FROM cohort c LEFT JOIN summary_clade s ON c.sample_id = s.sample_id
                LEFT JOIN taxa t ON c.sample_id = t.sample_id
)
"""

SAMPLE_READ_TOTALS_SQL = _TOTALS_CTES + """
SELECT sample_id, unclassified, root,
       CASE WHEN root + unclassified = 0 THEN NULL ELSE CAST(root AS DOUBLE) / (root + unclassified) * 100 END
         AS classified_pct,
       abundance_total, n_lineages, n_species
FROM sample_totals
"""

CLASSIFIED_FRACTION_SQL = _TOTALS_CTES + """
SELECT sample_id, unclassified, root, abundance_total,
       CASE WHEN root + unclassified = 0 THEN NULL ELSE CAST(root AS DOUBLE) / (root + unclassified) * 100 END
         AS reported_pct,
       CASE WHEN root + unclassified = 0 THEN NULL
            ELSE CAST(abundance_total AS DOUBLE) / (root + unclassified) * 100 END AS captured_pct,
       root - abundance_total AS lost
FROM sample_totals
"""

READ_DEPTH_CHECK_SQL = _TOTALS_CTES + """
SELECT t.sample_id, t.root + t.unclassified AS report_total, s.read_depth,
       CASE WHEN s.read_depth = 0 THEN NULL ELSE CAST(t.root + t.unclassified AS DOUBLE) / s.read_depth END AS ratio,
       CASE WHEN s.read_depth = 0 THEN true
            ELSE abs(CAST(t.root + t.unclassified AS DOUBLE) / s.read_depth - 1) > 0.01 END AS mismatch
FROM sample_totals t JOIN sample_sheet s ON t.sample_id = s.sample_id
WHERE s.read_depth IS NOT NULL
"""

UNRANKED_READS_SQL = PROFILE_CTES + """
, un AS (
  SELECT sample_id, count(*) AS n_unranked, sum(direct_reads) AS unranked_reads
  FROM good WHERE kind = 'unranked' GROUP BY sample_id
)
SELECT c.sample_id, CAST(coalesce(u.n_unranked, 0) AS BIGINT) AS n_unranked,
       CAST(coalesce(u.unranked_reads, 0) AS BIGINT) AS unranked_reads,
       CAST(coalesce(u.unranked_reads, 0) AS BIGINT) AS summary_added
FROM cohort c LEFT JOIN un u ON c.sample_id = u.sample_id
"""

_KEYS_SQL = ", ".join(
    f"CASE WHEN rank_idx >= {k} THEN s{k} ELSE '-' END AS \"{r}\"" for k, r in enumerate(S.RANKS)
)

REPEATED_LINEAGES_SQL = PROFILE_CTES + f"""
, mains AS (
  SELECT sample_id, {_KEYS_SQL} FROM good WHERE kind = 'main'
), counts AS (
  SELECT sample_id, {RANK_COLS}, count(*) AS n_lines FROM mains GROUP BY ALL HAVING count(*) >= 2
)
SELECT c.sample_id, {', '.join(f'c."{r}"' for r in S.RANKS)}, c.n_lines, f.reads
FROM counts c JOIN folded f ON c.sample_id = f.sample_id
  AND {' AND '.join(f'c."{r}" = f."{r}"' for r in S.RANKS)}
"""

STOPPED_LINES_SQL = PROFILE_CTES + """
, parsed AS (
  SELECT sample_id, line_no, f[4] AS rank_code,
         CASE WHEN regexp_full_match(f[3], '[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS direct_reads
  FROM split_rows WHERE NOT blank
), st AS (
  SELECT sample_id, min(line_no) AS stop_line FROM parsed WHERE rank_code = 'R2' GROUP BY sample_id
)
SELECT p.sample_id, s.stop_line, count(*) AS n_lines, CAST(coalesce(sum(p.direct_reads), 0) AS BIGINT) AS direct_reads
FROM parsed p JOIN st s ON p.sample_id = s.sample_id
WHERE p.line_no >= s.stop_line GROUP BY p.sample_id, s.stop_line
"""

KINGDOM_READS_SQL = PROFILE_CTES + """
SELECT sample_id, s0 AS "Domain", code, count(*) AS n_lines, CAST(coalesce(sum(direct_reads), 0) AS BIGINT) AS direct_reads
FROM good WHERE kind = 'sub' AND left(code, 1) = 'D' GROUP BY ALL
"""

SUBRANK_FOLDED_SQL = PROFILE_CTES + """
SELECT sample_id, left(code, 1) AS letter, count(*) AS n_lines,
       CAST(coalesce(sum(direct_reads), 0) AS BIGINT) AS direct_reads,
       count(CASE WHEN [s0, s1, s2, s3, s4, s5, s6][rank_idx + 1] = '-' THEN 1 END) AS n_orphan
FROM good WHERE kind = 'sub' GROUP BY ALL
"""

TAXON_LINEAGE_CONFLICTS_SQL = PROFILE_CTES + """
SELECT "Species", count(DISTINCT ("Domain", "Phylum", "Class", "Order", "Family", "Genus")) AS n_lineages,
       count(DISTINCT sample_id) AS n_samples, CAST(sum(reads) AS BIGINT) AS reads
FROM abundance WHERE "Species" <> '-' GROUP BY "Species"
HAVING count(DISTINCT ("Domain", "Phylum", "Class", "Order", "Family", "Genus")) >= 2
"""

TAXON_PREVALENCE_SQL = PROFILE_CTES + f"""
SELECT {', '.join(f'a."{r}"' for r in S.RANKS)}, count(*) AS n_samples,
       count(*) / (SELECT count(*) FROM cohort) AS prevalence,
       CAST(sum(a.reads) AS BIGINT) AS total_reads,
       avg(CASE WHEN t.total = 0 THEN 0.0 ELSE CAST(a.reads AS DOUBLE) / t.total * 100 END) AS mean_pct
FROM abundance a JOIN totals t ON a.sample_id = t.sample_id
WHERE a."Species" <> '-' GROUP BY ALL
"""

TOP_TAXA_SQL = PROFILE_CTES + f"""
SELECT sample_id, CAST(position AS INTEGER) AS position, {RANK_COLS}, reads, pct FROM (
  SELECT *, row_number() OVER (PARTITION BY sample_id ORDER BY reads DESC,
         {', '.join(f'"{r}" ASC NULLS FIRST' for r in S.RANKS)}) AS position
  FROM rank_reads WHERE rank = 'Species'
) WHERE position <= 10
"""

STUDY_RANK_READS_SQL = PROFILE_CTES + f"""
, rr AS (
  SELECT r.*, s.study FROM rank_reads r LEFT JOIN sample_sheet s ON r.sample_id = s.sample_id
  WHERE r.rank = 'Phylum'
), st AS (SELECT study, sum(reads) AS total FROM rr GROUP BY study)
SELECT r.study, r.rank, {', '.join(f'r."{c}"' for c in S.RANKS)}, CAST(sum(r.reads) AS BIGINT) AS reads,
       count(*) AS n_samples,
       CASE WHEN max(t.total) = 0 THEN 0.0 ELSE CAST(sum(r.reads) AS DOUBLE) / max(t.total) * 100 END AS pct
FROM rr r JOIN st t ON r.study IS NOT DISTINCT FROM t.study
GROUP BY r.study, r.rank, {', '.join(f'r."{c}"' for c in S.RANKS)}
"""

_CLEAN_TYPE = "lower(regexp_replace(sample_type, '^\\s+|\\s+$', '', 'g'))"

CONTROL_TAXA_SQL = PROFILE_CTES + f"""
, typed_species AS (
  SELECT a.*, s.study, {_CLEAN_TYPE} AS type
  FROM abundance a JOIN sample_sheet s ON a.sample_id = s.sample_id
  WHERE a."Species" <> '-' AND s.study IS NOT NULL
), ctl AS (
  SELECT study, {RANK_COLS}, CAST(max(reads) AS BIGINT) AS max_control_reads, count(*) AS n_controls
  FROM typed_species WHERE type IN ('control', 'blank') GROUP BY ALL
)
SELECT t.sample_id, {', '.join(f't."{r}"' for r in S.RANKS)}, t.reads, c.max_control_reads, c.n_controls
FROM typed_species t JOIN ctl c ON t.study = c.study AND {' AND '.join(f't."{r}" = c."{r}"' for r in S.RANKS)}
WHERE t.type = 'sample'
"""

ALPHA_DIVERSITY_SQL = PROFILE_CTES + """
, sp AS (
  SELECT sample_id, count(*) AS observed, sum(CAST(reads AS DOUBLE)) AS t,
         sum(CAST(reads AS DOUBLE) * ln(CAST(reads AS DOUBLE))) AS rlr,
         sum(CAST(reads AS DOUBLE) * CAST(reads AS DOUBLE)) AS r2
  FROM abundance WHERE "Species" <> '-' GROUP BY sample_id
)
SELECT c.sample_id, CAST(coalesce(s.observed, 0) AS BIGINT) AS observed,
       CASE WHEN s.t > 0 THEN ln(s.t) - s.rlr / s.t END AS shannon,
       CASE WHEN s.t > 0 THEN 1 - s.r2 / (s.t * s.t) END AS simpson
FROM cohort c LEFT JOIN sp s ON c.sample_id = s.sample_id
"""

DISTANCE_TO_STUDY_MEAN_SQL = PROFILE_CTES + f"""
, rr AS (
  SELECT r.*, s.study FROM rank_reads r LEFT JOIN sample_sheet s ON r.sample_id = s.sample_id
  WHERE r.rank = 'Genus'
), ns AS (SELECT study, count(DISTINCT sample_id) AS n FROM rr GROUP BY study),
means AS (
  SELECT r.study, {', '.join(f'r."{c}"' for c in S.RANKS)}, sum(r.pct) / max(n.n) AS mean_pct
  FROM rr r JOIN ns n ON r.study IS NOT DISTINCT FROM n.study
  GROUP BY r.study, {', '.join(f'r."{c}"' for c in S.RANKS)}
)
SELECT r.sample_id, r.study, 1 - sum(least(r.pct, m.mean_pct)) / 100 AS distance
FROM rr r JOIN means m ON r.study IS NOT DISTINCT FROM m.study
  AND {' AND '.join(f'r."{c}" IS NOT DISTINCT FROM m."{c}"' for c in S.RANKS)}
GROUP BY r.sample_id, r.study
"""

LATE_DELIVERIES_SQL = """
WITH f AS (
  SELECT regexp_replace(file_name, '\\.[^.]*$', '') AS sample_id, min(landed_at) AS first_landed
  FROM report_lines WHERE suffix(file_name, '.report') GROUP BY file_name
)
SELECT f.sample_id, s.collected_at, f.first_landed,
       (epoch_us(f.first_landed) - epoch_us(s.collected_at)) / 86400000000.0 AS delay_days
FROM f JOIN sample_sheet s ON f.sample_id = s.sample_id
WHERE s.collected_at IS NOT NULL
  AND (epoch_us(f.first_landed) - epoch_us(s.collected_at)) / 86400000000.0 > 30
"""

SAMPLE_SHEET_COVERAGE_SQL = """
WITH r AS (
  SELECT DISTINCT left(file_name, length(file_name) - 7) AS sample_id FROM report_lines
  WHERE suffix(file_name, '.report')
), s AS (SELECT DISTINCT sample_id FROM sample_sheet)
SELECT coalesce(r.sample_id, s.sample_id) AS sample_id, r.sample_id IS NOT NULL AS has_report,
       s.sample_id IS NOT NULL AS has_sheet_row
FROM r FULL OUTER JOIN s ON r.sample_id = s.sample_id
WHERE r.sample_id IS NULL OR s.sample_id IS NULL
"""

SAMPLE_TYPE_SHARE_SQL = PROFILE_CTES + f"""
, typed_species AS (
  SELECT a.*, coalesce({_CLEAN_TYPE.replace('sample_type', 's.sample_type')}, 'unknown') AS type
  FROM abundance a LEFT JOIN sample_sheet s ON a.sample_id = s.sample_id
  WHERE a."Species" <> '-'
), tt AS (SELECT type, sum(reads) AS total FROM typed_species GROUP BY type)
SELECT t.type, {', '.join(f't."{r}"' for r in S.RANKS)}, CAST(sum(t.reads) AS BIGINT) AS reads,
       count(*) AS n_samples,
       CASE WHEN max(x.total) = 0 THEN 0.0 ELSE CAST(sum(t.reads) AS DOUBLE) / max(x.total) * 100 END AS pct
FROM typed_species t JOIN tt x ON t.type = x.type
GROUP BY t.type, {', '.join(f't."{r}"' for r in S.RANKS)}
"""

COHORT_CORE_TAXA_SQL = PROFILE_CTES + """
, g AS (SELECT * FROM rank_reads WHERE rank = 'Genus' AND "Genus" <> '-' AND reads > 0)
SELECT "Domain", "Phylum", "Class", "Order", "Family", "Genus", count(*) AS n_samples,
       count(*) / (SELECT count(*) FROM cohort) AS prevalence, median(pct) AS median_pct
FROM g GROUP BY ALL
HAVING count(*) / (SELECT count(*) FROM cohort) >= 0.9
"""

GENUS_PROFILE_CHANGES_SQL = PROFILE_CTES + """
, g AS (SELECT * FROM rank_reads WHERE rank = 'Genus'),
pairs AS (
  SELECT sample_id, site, lag(sample_id) OVER (PARTITION BY site ORDER BY collected_at, sample_id) AS previous_id
  FROM sample_sheet WHERE site IS NOT NULL AND collected_at IS NOT NULL
), shared AS (
  SELECT p.sample_id, sum(least(a.pct, b.pct)) AS shared
  FROM pairs p JOIN g a ON a.sample_id = p.sample_id
  JOIN g b ON b.sample_id = p.previous_id AND a."Domain" = b."Domain" AND a."Phylum" = b."Phylum"
    AND a."Class" = b."Class" AND a."Order" = b."Order" AND a."Family" = b."Family" AND a."Genus" = b."Genus"
  GROUP BY p.sample_id
), hr AS (SELECT DISTINCT sample_id FROM g)
SELECT p.sample_id, p.site, p.previous_id,
       CASE WHEN ha.sample_id IS NOT NULL AND hb.sample_id IS NOT NULL
            THEN 1 - coalesce(s.shared, 0.0) / 100 END AS change
FROM pairs p LEFT JOIN shared s ON p.sample_id = s.sample_id
LEFT JOIN hr ha ON ha.sample_id = p.sample_id LEFT JOIN hr hb ON hb.sample_id = p.previous_id
WHERE p.previous_id IS NOT NULL
"""
