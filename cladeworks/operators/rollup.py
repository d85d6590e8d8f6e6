"""Per-rank read sums, percentages, species counts and cutoff pools.

Tables keyed by rank carry all seven rank columns; those below the row's rank are
NULL ("rolled up"), which differs from ``-`` ("unassigned at this rank").

Every rank is computed in one aggregation: each abundance row is expanded into one
row per requested rank (its lineage cut to that rank's prefix), partially
aggregated on the map side and shuffled once on ``rank + prefix + keys``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cladeworks import schema as S


def _null_name() -> Column:
    return F.lit(None).cast("string")


def sample_totals(abundance: DataFrame, by: Sequence[str] = ("sample_id",)) -> DataFrame:
    """``by..., total``: summed reads per sample (per ``by`` key)."""
    return abundance.groupBy(*by).agg(F.sum("reads").cast("bigint").alias("total"))


def pct_of(reads: Column | str = "reads", total: Column | str = "total") -> Column:
    """``reads / total * 100`` from integer sums; 0 when the total is 0."""
    r = F.col(reads) if isinstance(reads, str) else reads
    t = F.col(total) if isinstance(total, str) else total
    return F.when(t == 0, F.lit(0.0)).otherwise(r / t * 100).cast("double")


def with_pct(df: DataFrame, totals: DataFrame, by: Sequence[str] = ("sample_id",)) -> DataFrame:
    """``df`` plus ``total`` and ``pct``.

    A join against one row per sample: adaptive execution broadcasts the totals
    once their measured size is small and otherwise splits a hot sample's
    partition, so no sample is funnelled through one task.
    """
    keys = list(by)
    t = totals.select(*[F.col(k).alias(f"__t_{k}") for k in keys], "total")
    # Null-safe: a NULL key (such as a sample without a study) is its own group.
    cond = None
    for k in keys:
        c = df[k].eqNullSafe(t[f"__t_{k}"])
        cond = c if cond is None else cond & c
    joined = df.join(t, cond, "left").drop(*[f"__t_{k}" for k in keys])
    return joined.withColumn("pct", pct_of())


def relative_abundance(abundance: DataFrame) -> DataFrame:
    """Abundance rows with their percentage of the sample's abundance total."""
    return with_pct(abundance, sample_totals(abundance)).drop("total")


def expand_ranks(df: DataFrame, levels: Sequence[str] = S.RANKS,
                 rank_mask: Column | None = None) -> DataFrame:
    """One row per input row and requested rank, lineage cut to that rank's prefix.

    Adds ``rank`` and replaces the rank columns by the prefix (NULL below it).
    With ``rank_mask`` (an integer column, bit ``k`` set when the row's table has
    rank ``k``), ranks the row's table lacks are skipped.
    """
    per_rank = []
    for level in levels:
        depth = S.rank_index(level)
        cut = [F.col(r) if k <= depth else _null_name() for k, r in enumerate(S.RANKS)]
        entry = F.struct(F.lit(level).alias("rank"), *[c.alias(f"__{r}") for c, r in zip(cut, S.RANKS)])
        if rank_mask is not None:
            entry = F.when(F.shiftright(rank_mask, depth).bitwiseAND(1) == 1, entry)
        per_rank.append(entry)
    levels_col = F.array(*per_rank)
    if rank_mask is not None:
        levels_col = F.filter(levels_col, lambda e: e.isNotNull())
    others = [c for c in df.columns if c not in S.RANKS]
    return df.select(*others, F.inline(levels_col)).select(
        "rank", *[F.col(f"__{r}").alias(r) for r in S.RANKS], *others
    )


def rank_rollup(abundance: DataFrame, levels: Sequence[str] = S.RANKS,
                by: Sequence[str] = ("sample_id",), rank_mask: str | None = None) -> DataFrame:
    """``rank, Domain..Species, by..., reads, n_species`` for every requested rank.

    ``reads`` sums the rows of the prefix; ``n_species`` counts those whose
    Species is not ``-`` (0 when none). ``-`` is an ordinary name. ``rank_mask``
    names an integer column of ranks each row's table has (see :func:`expand_ranks`).
    """
    rows = abundance.select(
        *by, *S.RANKS, "reads",
        F.coalesce(F.col("Species") != S.UNASSIGNED, F.lit(False)).alias("__is_species"),
        *([F.col(rank_mask).alias("__mask")] if rank_mask else []),
    )
    expanded = expand_ranks(rows, levels, rank_mask=F.col("__mask") if rank_mask else None)
    return expanded.drop(*(["__mask"] if rank_mask else [])).groupBy("rank", *S.RANKS, *by).agg(
        F.sum("reads").cast("bigint").alias("reads"),
        F.count(F.when(F.col("__is_species"), 1)).cast("bigint").alias("n_species"),
    )


def rollup_reads(abundance: DataFrame, rank: str) -> DataFrame:
    """Reads and percentage per sample and lineage prefix at one rank."""
    rolled = rank_rollup(abundance, [rank])
    return with_pct(rolled, sample_totals(abundance)).select(
        "rank", *S.RANKS, "sample_id", "reads", "pct"
    )


def count_species(abundance: DataFrame, rank: str) -> DataFrame:
    """Species present per sample and lineage prefix at one rank (n_species >= 1)."""
    return species_family(rank_rollup(abundance, [rank]))


def species_family(rolled: DataFrame, by: Sequence[str] = ("sample_id",)) -> DataFrame:
    """Species-count rows of a rollup: prefixes with at least one species."""
    return rolled.where(F.col("n_species") >= 1).select("rank", *S.RANKS, *by, "n_species")


def rollup_all_ranks(abundance: DataFrame) -> DataFrame:
    """Read sums and species counts per sample for every rank prefix at once."""
    return rank_rollup(abundance, S.RANKS).select(
        "rank", *S.RANKS, "sample_id", "reads", "n_species"
    )


def _taxon_match(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Null-safe equality on the taxon keys (rolled-up rank columns are NULL)."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def flag_abundant(rank_reads: DataFrame, cutoff: int = S.DEFAULT_CUTOFF,
                  by_taxon: Sequence[str] = ()) -> DataFrame:
    """One row per taxon (rank + prefix): ``max_reads`` over samples, ``n_samples``
    having it, and ``keep`` when any one sample reaches ``cutoff`` (inclusive)."""
    return rank_reads.groupBy(*by_taxon, "rank", *S.RANKS).agg(
        F.max("reads").cast("bigint").alias("max_reads"),
        F.count("*").cast("bigint").alias("n_samples"),
    ).withColumn("keep", F.col("max_reads") >= F.lit(cutoff))


def flagged(rank_reads: DataFrame, cutoff: int = S.DEFAULT_CUTOFF,
            by_taxon: Sequence[str] = ()) -> DataFrame:
    """Rank-read rows with the ``keep`` flag of their taxon.

    The flags are a partial aggregate joined back on the taxon; a taxon present in
    every sample is split across tasks by adaptive skew handling.
    """
    flags = flag_abundant(rank_reads, cutoff, by_taxon).select(
        *by_taxon, "rank", *S.RANKS, "keep"
    )
    keys = [*by_taxon, "rank", *S.RANKS]
    joined = rank_reads.alias("r").join(flags.alias("f"), _taxon_match(rank_reads, flags, keys), "left")
    return joined.select(*[F.col(f"r.{c}") for c in rank_reads.columns], F.col("f.keep"))


def cutoff_rows(with_totals: DataFrame, cutoff: int = S.DEFAULT_CUTOFF,
                by: Sequence[str] = ("sample_id",), by_taxon: Sequence[str] = ()) -> DataFrame:
    """Cutoff table for the ranks present in ``with_totals`` (Domain excluded).

    Input columns: ``rank, Domain..Species, by..., reads, total``. Kept taxa pass
    through with ``is_other`` false; rare taxa are summed into one ``Other`` row per
    parent prefix and sample. Percentages come from the integer sums.
    """
    rows = with_totals.where(F.col("rank") != S.RANKS[0])
    marked = flagged(rows, cutoff, by_taxon)
    kept = marked.where(F.col("keep")).select(
        "rank", *S.RANKS, *by, "reads", "total", F.lit(False).alias("is_other")
    )
    pooled_names = [
        F.when(F.col("rank") == r, F.lit(S.OTHER)).otherwise(F.col(r)).alias(r) for r in S.RANKS
    ]
    pooled = (
        marked.where(~F.col("keep"))
        .select("rank", *pooled_names, *by, "reads", "total")
        .groupBy("rank", *S.RANKS, *by, "total")
        .agg(F.sum("reads").cast("bigint").alias("reads"))
        .select("rank", *S.RANKS, *by, "reads", "total", F.lit(True).alias("is_other"))
    )
    return kept.unionByName(pooled).select(
        "rank", *S.RANKS, *by, "reads", pct_of().alias("pct"), "is_other"
    )


def pool_rare_taxa(abundance: DataFrame, rank: str, cutoff: int = S.DEFAULT_CUTOFF) -> DataFrame:
    """The pooled ``Other`` rows of the cutoff table at one rank."""
    return cutoff_table(abundance, rank, cutoff).where(F.col("is_other"))


def cutoff_table(abundance: DataFrame, rank: str, cutoff: int = S.DEFAULT_CUTOFF) -> DataFrame:
    """Kept taxa and pooled ``Other`` rows at one rank (Phylum..Species)."""
    if S.rank_index(rank) == 0:
        raise ValueError("the first rank has no cutoff table")
    rolled = with_pct(rank_rollup(abundance, [rank]), sample_totals(abundance))
    return cutoff_rows(rolled, cutoff)
