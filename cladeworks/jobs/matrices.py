"""Jobs over landed wide abundance tables (previously extracted matrices)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cladeworks import schema as S
from cladeworks.operators import rollup as R
from cladeworks.session import new_run_dir, stored
from cladeworks.sources import landed as L
from cladeworks.sources import matrix as M

RANK_COLS = ", ".join(f'"{r}"' for r in S.RANKS)
MATRIX_KEYS = ("file_name", "sample_id")
SPECIES_RANK = "Genus"


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return L.read_matrix_lines(spark, folder)


def validate_matrices(spark: SparkSession, folder: str) -> DataFrame:
    """Matrix files that cannot be read, with the first offending line and why.

    Writes the quarantine list to a run folder and returns it.
    """
    out = new_run_dir(spark, "validate_matrices")
    M.matrix_faults(M.matrix_text_lines(_lines(spark, folder))).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def read_abundance_table(spark: SparkSession, folder: str) -> DataFrame:
    """Long rows of sample, lineage and integer reads from every valid matrix file."""
    return M.read_abundance_tables(_lines(spark, folder)).select("file_name", "sample_id", *S.RANKS, "reads")


def matrix_profile(long_rows: DataFrame, cutoff: int = S.DEFAULT_CUTOFF):
    """Per file: rank reads with percentages, species counts and cutoff rows.

    Each file is its own table: its ranks come from its header, percentages are
    shares of the sample's total in that file, and abundant taxa are decided
    within the file.
    """
    rolled = R.rank_rollup(long_rows, S.RANKS, by=MATRIX_KEYS, rank_mask="rank_mask")
    # Kept once, as all three tables are made from these rows.
    with_totals = stored(R.with_pct(rolled, R.sample_totals(long_rows, MATRIX_KEYS), MATRIX_KEYS))
    reads = with_totals.select("file_name", "rank", *S.RANKS, "sample_id", "reads", "pct")
    species = R.species_family(with_totals, MATRIX_KEYS).select("file_name", "rank", *S.RANKS, "sample_id", "n_species")
    cutoff_rows = R.cutoff_rows(with_totals.drop("pct"), cutoff, by=MATRIX_KEYS, by_taxon=["file_name"])
    return reads, species, cutoff_rows


def profile_from_matrix(spark: SparkSession, folder: str, cutoff: int = S.DEFAULT_CUTOFF) -> DataFrame:
    """Rank reads and percentages per file from landed matrices; species counts and
    cutoff tables are written beside them."""
    out = new_run_dir(spark, "profile_from_matrix")
    long_rows = stored(M.read_abundance_tables(_lines(spark, folder)))
    reads, species, cutoff_rows = matrix_profile(long_rows, cutoff)
    reads.write.mode("overwrite").partitionBy("rank").parquet(f"{out}/reads")
    species.write.mode("overwrite").partitionBy("rank").parquet(f"{out}/species")
    cutoff_rows.write.mode("overwrite").partitionBy("rank").parquet(f"{out}/cutoff")
    return spark.read.parquet(f"{out}/reads").select("file_name", "rank", *S.RANKS, "sample_id", "reads", "pct")


def merge_matrices(spark: SparkSession, folder: str) -> DataFrame:
    """All valid matrices merged into one long table keyed by sample and lineage."""
    long_rows = M.read_abundance_tables(_lines(spark, folder))
    return long_rows.groupBy("sample_id", *S.RANKS).agg(
        F.sum("reads").cast("bigint").alias("reads"),
        F.count_distinct("file_name").cast("bigint").alias("n_files"),
    )


def matrix_species_counts(spark: SparkSession, folder: str, rank: str = SPECIES_RANK) -> DataFrame:
    """Species per file, sample and prefix at one rank, for files having that rank
    and a Species column; a present zero counts, an empty cell does not."""
    depth = S.rank_index(rank)
    needed = (1 << depth) | (1 << S.rank_index("Species"))
    long_rows = M.read_abundance_tables(_lines(spark, folder)).where(
        F.col("rank_mask").bitwiseAND(needed) == needed
    )
    rolled = R.rank_rollup(long_rows, [rank], by=MATRIX_KEYS)
    return rolled.where(F.col("n_species") >= 1).select("file_name", "sample_id", *S.RANKS, "n_species")


# Oracle statements (DuckDB) for the jobs above.

_REL = {r: f"list_position(list_slice(header, dpos, len(header)), '{r}')" for r in S.RANKS}
_NAMES = ",\n         ".join(
    f"CASE WHEN {_REL[r]} IS NULL THEN NULL WHEN f[dpos + {_REL[r]} - 1] = '' THEN '-' "
    f"ELSE f[dpos + {_REL[r]} - 1] END AS \"{r}\""
    for r in S.RANKS
)
_HAS = ", ".join(f"{_REL[r]} IS NOT NULL AS has_{k}" for k, r in enumerate(S.RANKS))

MATRIX_CTES = f"""
WITH mtext AS (
  SELECT DISTINCT file_name, line_no,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS line
  FROM matrix_lines
),
mlines AS (SELECT * FROM mtext WHERE NOT regexp_full_match(line, '\\s*')),
headers AS (
  SELECT file_name, string_split(line, chr(9)) AS header,
         coalesce(list_position(string_split(line, chr(9)), 'Domain'), 0) AS dpos
  FROM mlines WHERE line_no = 1
),
mdata AS (
  SELECT m.file_name, m.line_no, string_split(m.line, chr(9)) AS f, h.header, h.dpos
  FROM mlines m JOIN headers h ON m.file_name = h.file_name
  WHERE m.line_no > 1 AND h.dpos > 0
),
mbad AS (
  SELECT file_name, line_no,
         CASE WHEN len(f) <> len(header) THEN 'bad_line'
              WHEN len(list_filter(list_slice(f, 1, dpos - 1),
                   lambda c: c <> '' AND NOT regexp_full_match(c, '[0-9]+(\\.0*)?'))) > 0 THEN 'bad_count'
         END AS reason
  FROM mdata
),
mfaults AS (
  SELECT file_name, CAST(1 AS BIGINT) AS line_no, 'no_domain' AS reason FROM headers WHERE dpos = 0
  UNION ALL
  SELECT file_name, min(line_no), arg_min(reason, line_no) FROM mbad WHERE reason IS NOT NULL GROUP BY file_name
),
mcells AS (
  SELECT file_name, header[i] AS sample_id, f[i] AS cell,
         {_NAMES}
  FROM (SELECT *, unnest(range(1, dpos)) AS i FROM mdata
        WHERE file_name NOT IN (SELECT file_name FROM mfaults))
),
matrix_long AS (
  SELECT file_name, sample_id, {RANK_COLS},
         CAST(sum(CAST(regexp_extract(cell, '^([0-9]+)', 1) AS BIGINT)) AS BIGINT) AS reads
  FROM mcells WHERE cell <> '' GROUP BY ALL
),
file_ranks AS (
  SELECT file_name, {_HAS} FROM headers WHERE dpos > 0
)
"""


def _branch(k: int) -> str:
    cols = ", ".join(
        f'"{r}"' if j <= k else f'CAST(NULL AS VARCHAR) AS "{r}"' for j, r in enumerate(S.RANKS)
    )
    return (
        f"SELECT l.file_name, '{S.RANKS[k]}' AS rank, {cols}, sample_id, CAST(sum(reads) AS BIGINT) AS reads, "
        f"count(CASE WHEN \"Species\" <> '-' THEN 1 END) AS n_species "
        f"FROM matrix_long l JOIN file_ranks r ON l.file_name = r.file_name WHERE r.has_{k} GROUP BY ALL"
    )


MATRIX_PROFILE_CTES = MATRIX_CTES + f""",
matrix_rollup AS (
  {chr(10).join(('  UNION ALL ' if k else '') + _branch(k) for k in range(7))}
),
matrix_totals AS (
  SELECT file_name, sample_id, CAST(sum(reads) AS BIGINT) AS total FROM matrix_long GROUP BY ALL
)
"""

VALIDATE_MATRICES_SQL = MATRIX_CTES + "SELECT * FROM mfaults"
READ_ABUNDANCE_TABLE_SQL = MATRIX_CTES + "SELECT * FROM matrix_long"
PROFILE_FROM_MATRIX_SQL = MATRIX_PROFILE_CTES + f"""
SELECT r.file_name, r.rank, {', '.join(f'r."{c}"' for c in S.RANKS)}, r.sample_id, r.reads,
       CASE WHEN t.total = 0 THEN 0.0 ELSE CAST(r.reads AS DOUBLE) / t.total * 100 END AS pct
FROM matrix_rollup r JOIN matrix_totals t ON r.file_name = t.file_name AND r.sample_id = t.sample_id
"""
MERGE_MATRICES_SQL = MATRIX_CTES + f"""
SELECT sample_id, {RANK_COLS}, CAST(sum(reads) AS BIGINT) AS reads, count(DISTINCT file_name) AS n_files
FROM matrix_long GROUP BY ALL
"""
MATRIX_SPECIES_COUNTS_SQL = MATRIX_PROFILE_CTES + f"""
SELECT m.file_name, m.sample_id, {', '.join(f'm."{c}"' for c in S.RANKS)}, m.n_species
FROM matrix_rollup m JOIN file_ranks r ON m.file_name = r.file_name
WHERE m.rank = '{SPECIES_RANK}' AND r.has_6 AND m.n_species >= 1
"""
