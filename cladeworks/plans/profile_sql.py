"""The rank table rules as plain SQL (DuckDB dialect), for tests of the Spark plans.

``PROFILE_CTES`` extends :data:`cladeworks.plans.extract_sql.EXTRACTED_CTES` with:

- ``rank_rollup``: reads and species counts per rank, prefix and sample (one
  ``UNION ALL`` branch per rank);
- ``totals``: abundance reads per sample;
- ``rank_reads``: ``rank_rollup`` with ``total`` and ``pct``;
- ``taxon_flags``: per rank and prefix, the largest reads of any sample and ``keep``
  at the default cutoff;
- ``cutoff_rows``: kept rows plus pooled ``Other`` rows, every rank but Domain.
"""

from __future__ import annotations

from cladeworks.plans.extract_sql import EXTRACTED_CTES

RANKS = ("Domain", "Phylum", "Class", "Order", "Family", "Genus", "Species")
RANK_COLS = ", ".join(f'"{r}"' for r in RANKS)
DEFAULT_CUTOFF = 20000


def _rank_branch(k: int) -> str:
    cols = ", ".join(
        f'"{r}"' if j <= k else f'CAST(NULL AS VARCHAR) AS "{r}"' for j, r in enumerate(RANKS)
    )
    return (
        f"SELECT '{RANKS[k]}' AS rank, {cols}, sample_id, CAST(sum(reads) AS BIGINT) AS reads, "
        f"count(CASE WHEN \"Species\" <> '-' THEN 1 END) AS n_species FROM abundance GROUP BY ALL"
    )


_NULL_SAFE = " AND ".join(f'r."{c}" IS NOT DISTINCT FROM f."{c}"' for c in RANKS)
_POOLED = ", ".join(f"CASE WHEN rank = '{r}' THEN 'Other' ELSE \"{r}\" END AS \"{r}\"" for r in RANKS)

PROFILE_CTES = EXTRACTED_CTES + f""",
rank_rollup AS (
  {chr(10).join(('  UNION ALL ' if k else '') + _rank_branch(k) for k in range(7))}
),
totals AS (
  SELECT sample_id, CAST(sum(reads) AS BIGINT) AS total FROM abundance GROUP BY sample_id
),
rank_reads AS (
  SELECT r.*, t.total,
         CASE WHEN t.total = 0 THEN 0.0 ELSE CAST(r.reads AS DOUBLE) / t.total * 100 END AS pct
  FROM rank_rollup r JOIN totals t ON r.sample_id = t.sample_id
),
taxon_flags AS (
  SELECT rank, {RANK_COLS}, CAST(max(reads) AS BIGINT) AS max_reads, count(*) AS n_samples,
         max(reads) >= {DEFAULT_CUTOFF} AS keep
  FROM rank_reads GROUP BY ALL
),
marked AS (
  SELECT r.*, f.keep FROM rank_reads r JOIN taxon_flags f ON r.rank = f.rank AND {_NULL_SAFE}
  WHERE r.rank <> 'Domain'
),
cutoff_rows AS (
  SELECT rank, {RANK_COLS}, sample_id, reads, pct, false AS is_other FROM marked WHERE keep
  UNION ALL
  SELECT rank, {RANK_COLS}, sample_id, reads,
         CASE WHEN total = 0 THEN 0.0 ELSE CAST(reads AS DOUBLE) / total * 100 END AS pct,
         true AS is_other
  FROM (SELECT rank, {_POOLED}, sample_id, total, CAST(sum(reads) AS BIGINT) AS reads
        FROM marked WHERE NOT keep GROUP BY ALL) p
)
"""

RANK_READS_SQL = PROFILE_CTES + f"SELECT rank, {RANK_COLS}, sample_id, reads, pct FROM rank_reads"
RANK_SPECIES_SQL = PROFILE_CTES + (
    f"SELECT rank, {RANK_COLS}, sample_id, n_species FROM rank_rollup WHERE n_species >= 1"
)
CUTOFF_ROWS_SQL = PROFILE_CTES + "SELECT * FROM cutoff_rows"
ROLLUP_ALL_RANKS_SQL = PROFILE_CTES + (
    f"SELECT rank, {RANK_COLS}, sample_id, reads, n_species FROM rank_rollup"
)
