"""Sketch-based estimates and table-size planning over the extracted abundance."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cladeworks import schema as S
from cladeworks.jobs.extraction import extraction
from cladeworks.jobs.cohort import _with_study, _sheet
from cladeworks.operators import rollup as R
from cladeworks.session import checkpoint_root

# HLL sketch size (log2 of the number of buckets): relative error about 1.6%, so
# 5% is three standard errors; small groups stay in exact list mode.
HLL_LG_K = 12
# Quantiles are read from a grid of this many steps over the present values.
QUANTILE_GRID = 400
QUANTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75, "q95": 0.95}


def approx_distinct_species(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct species lineages per study and over the whole cohort.

    One HLL sketch per study (a partial aggregate), merged for the cohort row.
    """
    species = extraction(spark, folder).abundance.where(F.col("Species") != S.UNASSIGNED)
    keyed = _with_study(species, _sheet(spark, folder)).select(
        "study", F.xxhash64(*S.RANKS).alias("lineage")
    )
    per_study = keyed.groupBy("study").agg(F.hll_sketch_agg("lineage", HLL_LG_K).alias("sketch"))
    studies = per_study.select(
        F.lit("study").alias("scope"), "study", F.hll_sketch_estimate("sketch").alias("est_species")
    )
    everything = per_study.agg(F.hll_union_agg("sketch").alias("sketch")).select(
        F.lit("all").alias("scope"), F.lit(None).cast("string").alias("study"),
        F.hll_sketch_estimate("sketch").alias("est_species"),
    )
    return studies.unionByName(everything).select("scope", "study", F.col("est_species").cast("bigint"))


def approx_taxon_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated quartiles and 95th percentile of each phylum's share across samples.

    Samples without the phylum count as 0. One quantile sketch per phylum over the
    samples that have it; a quantile of the whole cohort falls among the zeros or
    maps to a quantile of the present values.
    """
    checkpoint_root(spark)
    ex = extraction(spark, folder).checkpointed()
    n_cohort = ex.samples.count()
    rows = R.rollup_reads(ex.abundance, "Phylum")
    grid = [i / QUANTILE_GRID for i in range(QUANTILE_GRID + 1)]
    per = rows.groupBy("Domain", "Phylum").agg(
        F.count("*").cast("bigint").alias("n_samples"),
        F.percentile_approx("pct", grid, 10_000).alias("sketch"),
    )
    out = [F.col("Domain"), F.col("Phylum"), F.col("n_samples")]
    zeros = F.lit(n_cohort) - F.col("n_samples")
    for name, q in QUANTILES.items():
        rank = math.ceil(round(q * n_cohort, 9))
        # The middle of the rank, so that rounding does not move it to the next value.
        inner = (F.lit(rank - 0.5) - zeros) / F.col("n_samples")
        idx = F.least(F.greatest(F.floor(inner * QUANTILE_GRID), F.lit(0)), F.lit(QUANTILE_GRID)).cast("int")
        value = F.when(zeros >= rank, F.lit(0.0)).otherwise(F.element_at(F.col("sketch"), idx + 1))
        out.append(value.cast("double").alias(name))
    return per.select(*out)


def approx_prevalent_species(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The ``k`` species lineages present in the most samples.

    Counts come from a partial aggregate per lineage, so they are exact (within any
    tolerance); the top ``k`` is taken per partition and merged.
    """
    species = extraction(spark, folder).abundance.where(F.col("Species") != S.UNASSIGNED)
    counts = species.groupBy(*S.RANKS).agg(F.count("*").cast("bigint").alias("est_samples"))
    return counts.orderBy(F.col("est_samples").desc(), *S.RANKS).limit(k)


def choose_cutoff_for_table_size(spark: SparkSession, folder: str, rank: str = "Genus",
                                 max_taxa: int = 100) -> DataFrame:
    """Smallest cutoff keeping at most ``max_taxa`` taxa in the rank's cutoff table.

    ``kept(c)`` counts taxa whose largest sample reaches ``c``; it drops below
    ``max_taxa`` just above the ``(max_taxa + 1)``-th largest maximum.
    """
    checkpoint_root(spark)
    rows = R.rollup_reads(extraction(spark, folder).abundance, rank).checkpoint()
    flags = R.flag_abundant(rows)
    boundary = flags.orderBy(F.col("max_reads").desc()).offset(max_taxa).limit(1).collect()
    cutoff = int(boundary[0]["max_reads"]) + 1 if boundary else 0
    rare = R.flagged(rows, cutoff).where(~F.col("keep"))
    parent = S.prefix(rank)[:-1]
    n_other = rare.select("sample_id", *parent).distinct().count()
    n_kept = flags.where(F.col("max_reads") >= cutoff).count()
    return spark.createDataFrame(
        [(rank, cutoff, n_kept, n_other)], "rank string, cutoff bigint, n_kept bigint, n_other_rows bigint"
    )
