"""Jobs computing rank tables from the extracted abundance table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cladeworks import schema as S
from cladeworks.jobs.extraction import extraction
from cladeworks.operators import rollup as R
from cladeworks.plans import export as X
from cladeworks.plans import profile as PR
from cladeworks.plans.profile_sql import PROFILE_CTES, RANK_COLS
from cladeworks.session import new_run_dir, stored

DEFAULT_RANK = "Genus"
TABLE_RANK = "Phylum"


def _abundance(spark: SparkSession, folder: str) -> DataFrame:
    return extraction(spark, folder).abundance


def profile_taxonomy(spark: SparkSession, folder: str, cutoff: int = S.DEFAULT_CUTOFF) -> DataFrame:
    """Read sums and percentages for all seven ranks; species counts and cutoff
    tables are written beside them as a rank bundle."""
    out = new_run_dir(spark, "profile_taxonomy")
    profile = PR.profile_taxonomy(extraction(spark, folder).checkpointed().abundance, cutoff)
    PR.write_rank_bundle(profile, out)
    return spark.read.parquet(f"{out}/{S.FAMILY_READS}").select(*PR.READS_COLUMNS)


def rollup_reads(spark: SparkSession, folder: str, rank: str = DEFAULT_RANK) -> DataFrame:
    """Reads and share per sample and lineage prefix at one rank."""
    return R.rollup_reads(_abundance(spark, folder), rank)


def count_species(spark: SparkSession, folder: str, rank: str = DEFAULT_RANK) -> DataFrame:
    """Species present per sample and lineage prefix at one rank."""
    return R.count_species(_abundance(spark, folder), rank)


def rollup_all_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Read sums and species counts for every rank prefix at once."""
    return R.rollup_all_ranks(_abundance(spark, folder))


def relative_abundance(spark: SparkSession, folder: str) -> DataFrame:
    """Each abundance row with its share of the sample's abundance total."""
    return R.relative_abundance(_abundance(spark, folder))


def flag_abundant(spark: SparkSession, folder: str, rank: str = DEFAULT_RANK,
                  cutoff: int = S.DEFAULT_CUTOFF) -> DataFrame:
    """Each taxon at a rank, abundant when any one sample reaches the cutoff."""
    return R.flag_abundant(R.rollup_reads(_abundance(spark, folder), rank), cutoff)


def pool_rare_taxa(spark: SparkSession, folder: str, rank: str = DEFAULT_RANK,
                   cutoff: int = S.DEFAULT_CUTOFF) -> DataFrame:
    """Rare taxa at a rank summed into one ``Other`` row per parent and sample."""
    return R.pool_rare_taxa(_abundance(spark, folder), rank, cutoff)


def cutoff_table(spark: SparkSession, folder: str, rank: str = DEFAULT_RANK,
                 cutoff: int = S.DEFAULT_CUTOFF) -> DataFrame:
    """Kept taxa and pooled ``Other`` rows at one rank."""
    return R.cutoff_table(_abundance(spark, folder), rank, cutoff)


def phylum_share_per_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Reads and share of each (Domain, Phylum) pair in each sample."""
    return R.rollup_reads(_abundance(spark, folder), "Phylum").select(
        "sample_id", "Domain", "Phylum", "reads", "pct"
    )


def domain_reads_per_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Abundance reads per domain and sample, with the reads on the domain itself."""
    ab = _abundance(spark, folder)
    own = F.lit(True)
    for r in S.RANKS[1:]:
        own = own & (F.col(r) == S.UNASSIGNED)
    per_domain = ab.groupBy("sample_id", "Domain").agg(
        F.sum("reads").cast("bigint").alias("reads"),
        F.coalesce(F.sum(F.when(own, F.col("reads"))), F.lit(0)).cast("bigint").alias("own_reads"),
    )
    return R.with_pct(per_domain, R.sample_totals(ab)).select(
        "sample_id", "Domain", "reads", "own_reads", "pct"
    )


def rank_totals_check(spark: SparkSession, folder: str, cutoff: int = S.DEFAULT_CUTOFF) -> DataFrame:
    """Per sample and rank: do the rank table and the cutoff table keep the reads?"""
    profile = PR.profile_taxonomy(extraction(spark, folder).checkpointed().abundance, cutoff).checkpointed()
    rank_sums = profile.rolled.groupBy("sample_id", "rank").agg(
        F.sum("reads").cast("bigint").alias("rank_total"),
        F.max("total").alias("abundance_total"),
        F.sum(F.when(F.col("total") == 0, F.lit(0.0)).otherwise(F.col("reads") / F.col("total") * 100))
        .alias("pct_total"),
    )
    cut_sums = profile.cutoff.groupBy("sample_id", "rank").agg(
        F.sum("reads").cast("bigint").alias("cutoff_total")
    )
    joined = rank_sums.join(cut_sums, ["sample_id", "rank"], "left")
    ok = (F.col("rank_total") == F.col("abundance_total")) & (
        F.col("cutoff_total").isNull() | (F.col("cutoff_total") == F.col("abundance_total"))
    )
    return joined.select(
        "sample_id", "rank", "abundance_total", "rank_total", "cutoff_total",
        F.col("pct_total").cast("double").alias("pct_total"), ok.alias("ok"),
    )


def write_rank_bundle(spark: SparkSession, folder: str, cutoff: int = S.DEFAULT_CUTOFF,
                      results: str | None = None) -> DataFrame:
    """Store reads, species and cutoff tables partitioned by rank; return the bundle.

    It goes to ``bundle`` in the folder ``results``, where a rerun replaces the whole bundle, or to a new
    folder if none is given.
    """
    out = f"{results or new_run_dir(spark, 'write_rank_bundle')}/bundle"
    PR.write_rank_bundle(PR.profile_taxonomy(extraction(spark, folder).checkpointed().abundance, cutoff), out)
    return PR.read_rank_bundle(spark, out)


def _family_rows(profile: PR.Profile, family: str) -> DataFrame:
    if family == S.FAMILY_READS:
        return profile.reads
    if family == S.FAMILY_SPECIES:
        return profile.species
    return profile.cutoff


def wide_rank_table(spark: SparkSession, folder: str, rank: str = TABLE_RANK,
                    family: str = S.FAMILY_CUTOFF, cutoff: int = S.DEFAULT_CUTOFF) -> DataFrame:
    """One rank table as tab-separated text lines."""
    ex = extraction(spark, folder).checkpointed()
    samples = X.cohort_sample_names(ex.samples)
    profile = PR.profile_taxonomy(ex.abundance, cutoff, [rank]).checkpointed()
    lines = X.rank_tables_text({family: _family_rows(profile, family)}, samples, {(rank, family): "table"}).lines
    return lines.select(F.lit(rank).alias("rank"), F.lit(family).alias("family"), "line_no", "line")


def rank_tables_lines(ex, base: str, cutoff: int) -> DataFrame:
    """Lines of all twenty rank tables as ``file_name, line_no, line``."""
    return rank_tables(ex, base, cutoff).lines


def rank_tables(ex, base: str, cutoff: int) -> X.TextTable:
    """All twenty rank tables of an extraction."""
    samples = X.cohort_sample_names(ex.samples)
    profile = PR.profile_taxonomy(ex.abundance, cutoff).checkpointed()
    names = {}
    for rank in S.RANKS:
        for family in (S.FAMILY_READS, S.FAMILY_SPECIES, S.FAMILY_CUTOFF):
            if family == S.FAMILY_CUTOFF and rank == S.RANKS[0]:
                continue
            names[(rank, family)] = X.rank_table_name(base, rank, family, cutoff)
    families = {f: _family_rows(profile, f) for f in (S.FAMILY_READS, S.FAMILY_SPECIES, S.FAMILY_CUTOFF)}
    return X.rank_tables_text(families, samples, names)


def write_rank_tables(spark: SparkSession, folder: str, base: str = "cohort", cutoff: int = S.DEFAULT_CUTOFF,
                      results: str | None = None) -> DataFrame:
    """Write the twenty rank tables into one results folder; return their lines.

    They go to ``Results`` in the folder ``results``, where a rerun replaces tables of the same name, or to a
    new folder if none is given.
    """
    out = f"{results or new_run_dir(spark, 'write_rank_tables')}/Results"
    tables = rank_tables(extraction(spark, folder).checkpointed(), base, cutoff)
    X.write_text_tables(tables, out)
    return tables.lines


def reports_to_rank_tables(spark: SparkSession, folder: str, base: str = "cohort", cutoff: int = S.DEFAULT_CUTOFF,
                           results: str | None = None) -> DataFrame:
    """Whole run: extract the reports, write the extracted tables, then the twenty
    rank tables; return the lines of the rank tables.

    A rerun into the same folder ``results`` replaces them; without one they go to a new folder.
    """
    from cladeworks.plans.extract import extract_reports as run_extract

    out = results or new_run_dir(spark, "reports_to_rank_tables")
    from cladeworks.sources.landed import read_report_lines

    ex = run_extract(spark, read_report_lines(spark, folder), f"{out}/extracted")
    samples = X.cohort_sample_names(ex.samples)
    X.write_text_table(X.abundance_matrix(ex, samples), f"{out}/{base}_reads.txt")
    X.write_text_table(X.summary_matrix(ex, samples), f"{out}/{base}_classified.txt")
    tables = rank_tables(ex, f"{base}_reads", cutoff)
    X.write_text_tables(tables, f"{out}/Results")
    return tables.lines


def write_abundance_table(spark: SparkSession, folder: str) -> DataFrame:
    """The cohort abundance matrix as text lines, also written as a text table."""
    out = new_run_dir(spark, "write_abundance_table")
    table = X.abundance_matrix(extraction(spark, folder).checkpointed())
    X.write_text_table(table, f"{out}/cohort_reads.txt")
    return table.lines


def write_summary_table(spark: SparkSession, folder: str) -> DataFrame:
    """The cohort classification summary as text lines, also written as a text table."""
    out = new_run_dir(spark, "write_summary_table")
    table = X.summary_matrix(extraction(spark, folder).checkpointed())
    X.write_text_table(table, f"{out}/cohort_classified.txt")
    return table.lines


def export_extracted_tables(spark: SparkSession, folder: str, base: str = "cohort") -> DataFrame:
    """Both cohort matrices (``reads`` and ``classified``) as text lines, written
    under one combined base name."""
    out = new_run_dir(spark, "export_extracted_tables")
    ex = extraction(spark, folder)
    ex = ex.checkpointed()
    samples = X.cohort_sample_names(ex.samples)
    reads = X.abundance_matrix(ex, samples)
    classified = X.summary_matrix(ex, samples)
    X.write_text_table(reads, f"{out}/{base}_reads.txt")
    X.write_text_table(classified, f"{out}/{base}_classified.txt")
    return reads.lines.select(F.lit("reads").alias("table_name"), "line_no", "line").unionByName(
        classified.lines.select(F.lit("classified").alias("table_name"), "line_no", "line")
    )


def combine_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Lineage by sample matrix in long-map form: one row per lineage."""
    ab = _abundance(spark, folder)
    return ab.groupBy(*S.RANKS).agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("sample_id", "reads")))).alias("reads_by_sample"),
        F.count("*").cast("bigint").alias("n_samples"),
    )


def combine_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Summary matrix in long-map form: one row per (Label, Name)."""
    summary = extraction(spark, folder).summary
    per_sample = summary.groupBy("Label", "Name", "sample_id").agg(F.sum("reads").cast("bigint").alias("reads"))
    return per_sample.groupBy("Label", "Name").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("sample_id", "reads")))).alias("reads_by_sample")
    )


# Oracle statements (DuckDB) at the default parameters of the jobs above.

_G = S.RANKS.index(DEFAULT_RANK)

PROFILE_TAXONOMY_SQL = PROFILE_CTES + f"SELECT rank, {RANK_COLS}, sample_id, reads, pct FROM rank_reads"
ROLLUP_READS_SQL = PROFILE_CTES + (
    f"SELECT rank, {RANK_COLS}, sample_id, reads, pct FROM rank_reads WHERE rank = '{DEFAULT_RANK}'"
)
COUNT_SPECIES_SQL = PROFILE_CTES + (
    f"SELECT rank, {RANK_COLS}, sample_id, n_species FROM rank_rollup "
    f"WHERE rank = '{DEFAULT_RANK}' AND n_species >= 1"
)
ROLLUP_ALL_RANKS_SQL = PROFILE_CTES + f"SELECT rank, {RANK_COLS}, sample_id, reads, n_species FROM rank_rollup"
RELATIVE_ABUNDANCE_SQL = PROFILE_CTES + f"""
SELECT a.sample_id, {', '.join(f'a."{r}"' for r in S.RANKS)}, a.reads,
       CASE WHEN t.total = 0 THEN 0.0 ELSE CAST(a.reads AS DOUBLE) / t.total * 100 END AS pct
FROM abundance a JOIN totals t ON a.sample_id = t.sample_id
"""
FLAG_ABUNDANT_SQL = PROFILE_CTES + (
    f"SELECT rank, {RANK_COLS}, max_reads, n_samples, keep FROM taxon_flags WHERE rank = '{DEFAULT_RANK}'"
)
POOL_RARE_TAXA_SQL = PROFILE_CTES + (
    f"SELECT * FROM cutoff_rows WHERE rank = '{DEFAULT_RANK}' AND is_other"
)
CUTOFF_TABLE_SQL = PROFILE_CTES + f"SELECT * FROM cutoff_rows WHERE rank = '{DEFAULT_RANK}'"
PHYLUM_SHARE_SQL = PROFILE_CTES + (
    "SELECT sample_id, \"Domain\", \"Phylum\", reads, pct FROM rank_reads WHERE rank = 'Phylum'"
)
DOMAIN_READS_SQL = PROFILE_CTES + """
SELECT a.sample_id, a."Domain", CAST(sum(a.reads) AS BIGINT) AS reads,
       CAST(coalesce(sum(CASE WHEN a."Phylum" = '-' AND a."Class" = '-' AND a."Order" = '-'
                              AND a."Family" = '-' AND a."Genus" = '-' AND a."Species" = '-'
                         THEN a.reads END), 0) AS BIGINT) AS own_reads,
       CASE WHEN max(t.total) = 0 THEN 0.0 ELSE CAST(sum(a.reads) AS DOUBLE) / max(t.total) * 100 END AS pct
FROM abundance a JOIN totals t ON a.sample_id = t.sample_id
GROUP BY a.sample_id, a."Domain"
"""
RANK_TOTALS_CHECK_SQL = PROFILE_CTES + """
, rank_sums AS (
  SELECT sample_id, rank, CAST(sum(reads) AS BIGINT) AS rank_total, max(total) AS abundance_total,
         sum(pct) AS pct_total
  FROM rank_reads GROUP BY sample_id, rank
), cut_sums AS (
  SELECT sample_id, rank, CAST(sum(reads) AS BIGINT) AS cutoff_total FROM cutoff_rows GROUP BY sample_id, rank
)
SELECT r.sample_id, r.rank, r.abundance_total, r.rank_total, c.cutoff_total, r.pct_total,
       r.rank_total = r.abundance_total AND (c.cutoff_total IS NULL OR c.cutoff_total = r.abundance_total) AS ok
FROM rank_sums r LEFT JOIN cut_sums c ON r.sample_id = c.sample_id AND r.rank = c.rank
"""
WRITE_RANK_BUNDLE_SQL = PROFILE_CTES + f"""
SELECT 'reads' AS table_family, rank, {RANK_COLS}, sample_id, reads, pct,
       CAST(NULL AS BIGINT) AS n_species, CAST(NULL AS BOOLEAN) AS is_other FROM rank_reads
UNION ALL
SELECT 'species', rank, {RANK_COLS}, sample_id, CAST(NULL AS BIGINT), CAST(NULL AS DOUBLE),
       n_species, CAST(NULL AS BOOLEAN) FROM rank_rollup WHERE n_species >= 1
UNION ALL
SELECT 'cutoff', rank, {RANK_COLS}, sample_id, reads, pct, CAST(NULL AS BIGINT), is_other FROM cutoff_rows
"""
COMBINE_SAMPLES_SQL = PROFILE_CTES + f"""
SELECT {RANK_COLS},
       map_from_entries(list(struct_pack(k := sample_id, v := reads) ORDER BY sample_id)) AS reads_by_sample,
       count(*) AS n_samples
FROM abundance GROUP BY ALL
"""
COMBINE_SUMMARIES_SQL = PROFILE_CTES + """
, per_sample AS (
  SELECT "Label", "Name", sample_id, CAST(sum(reads) AS BIGINT) AS reads FROM summary GROUP BY ALL
)
SELECT "Label", "Name",
       map_from_entries(list(struct_pack(k := sample_id, v := reads) ORDER BY sample_id)) AS reads_by_sample
FROM per_sample GROUP BY ALL
"""


def study_rank_tables(spark: SparkSession, folder: str, cutoff: int = S.DEFAULT_CUTOFF) -> DataFrame:
    """Rank bundles computed separately for each study, as if each study's reports
    were their own folder; written as one bundle per study."""
    from cladeworks.jobs.cohort import _sheet, _with_study

    ab = _with_study(extraction(spark, folder).checkpointed().abundance, _sheet(spark, folder))
    keys = ("study", "sample_id")
    rolled = R.with_pct(R.rank_rollup(ab, S.RANKS, by=keys), R.sample_totals(ab, keys), keys).drop("pct")
    rolled = stored(rolled)
    none_long, none_flag = F.lit(None).cast("bigint"), F.lit(None).cast("boolean")
    reads = rolled.select(
        "study", F.lit(S.FAMILY_READS).alias("family"), "rank", *S.RANKS, "sample_id", "reads",
        R.pct_of().alias("pct"), none_long.alias("n_species"), none_flag.alias("is_other"))
    species = R.species_family(rolled, keys).select(
        "study", F.lit(S.FAMILY_SPECIES).alias("family"), "rank", *S.RANKS, "sample_id",
        none_long.alias("reads"), F.lit(None).cast("double").alias("pct"), "n_species",
        none_flag.alias("is_other"))
    cut = R.cutoff_rows(rolled, cutoff, by=keys, by_taxon=["study"]).select(
        "study", F.lit(S.FAMILY_CUTOFF).alias("family"), "rank", *S.RANKS, "sample_id", "reads", "pct",
        none_long.alias("n_species"), "is_other")
    bundle = reads.union(species).union(cut)
    out = f"{new_run_dir(spark, 'study_rank_tables')}/bundles"
    # Column names resolve case-insensitively, so the family column can't be
    # called like the rank Family.
    named = bundle.toDF("study", "table_family", "rank", *S.RANKS, "sample_id", "reads", "pct",
                        "n_species", "is_other")
    named.write.mode("overwrite").partitionBy("study", "table_family", "rank").parquet(out)
    # The schema keeps study names such as 007 as text.
    return spark.read.schema(named.schema).parquet(out).select(*named.columns)


def abundance_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the cohort abundance matrix as text, read it back as a landed table and
    return the long rows read, which equal the extracted abundance."""
    from cladeworks.sources.files import read_text_table
    from cladeworks.sources.matrix import read_abundance_tables

    ex = extraction(spark, folder).checkpointed()
    path = f"{new_run_dir(spark, 'abundance_round_trip')}/cohort_reads.txt"
    X.write_text_table(X.abundance_matrix(ex), path)
    text = read_text_table(spark, path).select(
        F.lit("cohort_reads.txt").alias("file_name"), "line_no", "line"
    )
    return read_abundance_tables(text).select("sample_id", *S.RANKS, "reads")


STUDY_RANK_TABLES_SQL = PROFILE_CTES + f"""
, rr AS (SELECT r.*, s.study FROM rank_reads r LEFT JOIN sample_sheet s ON r.sample_id = s.sample_id),
sflags AS (
  SELECT study, rank, {RANK_COLS}, max(reads) >= {S.DEFAULT_CUTOFF} AS keep
  FROM rr WHERE rank <> 'Domain' GROUP BY ALL
),
smarked AS (
  SELECT r.*, f.keep FROM rr r JOIN sflags f ON r.study IS NOT DISTINCT FROM f.study AND r.rank = f.rank
    AND {' AND '.join(f'r."{c}" IS NOT DISTINCT FROM f."{c}"' for c in S.RANKS)}
),
spooled AS (
  SELECT study, rank, {', '.join(f"CASE WHEN rank = '{c}' THEN 'Other' ELSE \"{c}\" END AS \"{c}\"" for c in S.RANKS)},
         sample_id, total, CAST(sum(reads) AS BIGINT) AS reads
  FROM smarked WHERE NOT keep GROUP BY ALL
)
SELECT study, 'reads' AS table_family, rank, {RANK_COLS}, sample_id, reads, pct,
       CAST(NULL AS BIGINT) AS n_species, CAST(NULL AS BOOLEAN) AS is_other FROM rr
UNION ALL
SELECT s.study, 'species', r.rank, {', '.join(f'r."{c}"' for c in S.RANKS)}, r.sample_id, CAST(NULL AS BIGINT),
       CAST(NULL AS DOUBLE), r.n_species, CAST(NULL AS BOOLEAN)
FROM rank_rollup r LEFT JOIN sample_sheet s ON r.sample_id = s.sample_id WHERE r.n_species >= 1
UNION ALL
SELECT study, 'cutoff', rank, {RANK_COLS}, sample_id, reads, pct, CAST(NULL AS BIGINT), false FROM smarked WHERE keep
UNION ALL
SELECT study, 'cutoff', rank, {RANK_COLS}, sample_id, reads,
       CASE WHEN total = 0 THEN 0.0 ELSE CAST(reads AS DOUBLE) / total * 100 END, CAST(NULL AS BIGINT), true
FROM spooled
"""
