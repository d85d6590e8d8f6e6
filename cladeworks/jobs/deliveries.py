"""Jobs about deliveries: re-delivery changes, merges into the stored table, backlog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cladeworks import schema as S
from cladeworks.plans import deliveries as D
from cladeworks.session import new_run_dir
from cladeworks.sources import landed as L


def redelivery_diff(spark: SparkSession, folder: str) -> DataFrame:
    """What the latest delivery of each re-delivered report changed in its abundance."""
    return D.redelivery_diff(L.read_report_lines(spark, folder))


def default_merge_time(lines: DataFrame):
    """Earliest landing of any re-delivery (so every re-delivery is merged), or the
    latest landing when no file was delivered twice."""
    d = D.report_deliveries(lines)
    row = d.agg(
        F.min(F.when(F.col("delivery_no") > 1, F.col("landed_at"))).alias("t"),
        F.max("landed_at").alias("last"),
    ).first()
    return row["t"] if row["t"] is not None else row["last"]


def upsert_sample_abundance(spark: SparkSession, folder: str, t=None) -> DataFrame:
    """Stored abundance table after merging the deliveries landed at or after ``t``
    into the table built from the earlier ones."""
    lines = L.read_report_lines(spark, folder)
    t = default_merge_time(lines) if t is None else t
    path = f"{new_run_dir(spark, 'upsert_sample_abundance')}/abundance"
    return D.upsert_sample_abundance(spark, lines, t, path).select("sample_id", *S.RANKS, "reads")


def landing_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing day: deliveries, re-deliveries, malformed deliveries and late files."""
    return D.landing_backlog(L.read_report_lines(spark, folder), L.read_sample_sheet(spark, folder))


# Oracle statement (DuckDB) for the backlog.

LANDING_BACKLOG_SQL = """
WITH rows AS (
  SELECT DISTINCT file_name, landed_at, line_no,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS line
  FROM report_lines WHERE suffix(file_name, '.report')
), f AS (
  SELECT file_name, landed_at, line_no, string_split(line, chr(9)) AS f FROM rows
  WHERE NOT regexp_full_match(line, '\\s*')
), k AS (
  SELECT file_name, landed_at, line_no, len(f) AS n_fields,
         coalesce(regexp_full_match(f[2], '[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL, false)
           AND coalesce(regexp_full_match(f[3], '[0-9]+') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL, false) AS counts_ok,
         replace(f[4], 'K', 'D1') AS code
  FROM f
), kinds AS (
  SELECT *, CASE WHEN code IS NULL THEN NULL WHEN code = 'R2' THEN 'stop'
                 WHEN code IN ('U', 'R', 'R1') THEN 'summary'
                 WHEN left(code, 1) NOT IN ('D', 'P', 'C', 'O', 'F', 'G', 'S') THEN 'unranked'
                 WHEN length(code) = 1 THEN 'main' ELSE 'sub' END AS kind
  FROM k
), st AS (
  SELECT file_name, landed_at, min(CASE WHEN kind = 'stop' THEN line_no END) AS stop_line
  FROM kinds GROUP BY file_name, landed_at
), sc AS (
  SELECT k.*, max(CASE WHEN kind = 'summary' THEN line_no END) OVER (
           PARTITION BY k.file_name, k.landed_at ORDER BY line_no
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_summary
  FROM kinds k JOIN st s ON k.file_name = s.file_name AND k.landed_at = s.landed_at
  WHERE s.stop_line IS NULL OR k.line_no < s.stop_line
), bad AS (
  SELECT DISTINCT file_name, landed_at FROM sc
  WHERE n_fields < 6 OR NOT counts_ok OR (kind = 'unranked' AND last_summary IS NULL)
), d AS (
  SELECT file_name, landed_at, row_number() OVER (PARTITION BY file_name ORDER BY landed_at) AS delivery_no
  FROM (SELECT DISTINCT file_name, landed_at FROM rows)
)
SELECT CAST(d.landed_at AS DATE) AS day, count(*) AS n_deliveries,
       count(CASE WHEN d.delivery_no > 1 THEN 1 END) AS n_redeliveries,
       count(b.file_name) AS n_malformed,
       count(CASE WHEN s.collected_at IS NOT NULL
                   AND epoch_us(d.landed_at) - epoch_us(s.collected_at) > 30 * 86400000000 THEN 1 END) AS n_late
FROM d LEFT JOIN bad b ON d.file_name = b.file_name AND d.landed_at = b.landed_at
LEFT JOIN sample_sheet s ON s.sample_id = regexp_replace(d.file_name, '\\.[^.]*$', '')
GROUP BY CAST(d.landed_at AS DATE)
"""
