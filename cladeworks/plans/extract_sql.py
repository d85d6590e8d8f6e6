"""The extraction rules as plain SQL (DuckDB dialect), over ``report_lines``.

These statements restate what :mod:`cladeworks.plans.extract` computes in the most
direct way — one window per report, no blocks, no routing — so that tests can
compare the Spark job against an independent formulation. ``EXTRACTED_CTES`` is a
``WITH`` clause; append ``SELECT ...`` (or more CTEs) to use its views:

- ``current_rows``: current delivery of each report, copies removed;
- ``ranked``: fields, kind and ladder position of each line;
- ``scanned``: counted lines (before the stop, not blank) with their lineage;
- ``malformed``: first bad line of each rejected report;
- ``good``: ``scanned`` rows of well-formed reports;
- ``folded``: lineage sums after sub-rank folding (zeros kept);
- ``abundance``: ``folded`` rows with positive reads;
- ``summary``: the folded classification summary;
- ``cohort``: well-formed report samples.
"""

from __future__ import annotations

_RANKS = ("Domain", "Phylum", "Class", "Order", "Family", "Genus", "Species")


def _slot(k: int) -> str:
    reset = f" WHEN kind = 'main' AND rank_idx < {k} THEN '-'" if k else ""
    return (
        f"coalesce(last_value(CASE WHEN kind = 'main' AND rank_idx = {k} THEN name{reset} END"
        f" IGNORE NULLS) OVER w, '-') AS s{k}"
    )


_SLOTS = ",\n    ".join(_slot(k) for k in range(7))
_KEYS = ",\n         ".join(
    f"CASE WHEN rank_idx >= {k} THEN s{k} ELSE '-' END AS \"{r}\"" for k, r in enumerate(_RANKS)
)
_RANK_LIST = ", ".join(f'"{r}"' for r in _RANKS)

EXTRACTED_CTES = f"""
WITH report_rows AS (
  SELECT file_name, line_no, landed_at,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS line
  FROM report_lines WHERE suffix(file_name, '.report')
),
current_rows AS (
  SELECT DISTINCT r.file_name, left(r.file_name, length(r.file_name) - 7) AS sample_id,
         r.line_no, r.line
  FROM report_rows r
  JOIN (SELECT file_name, max(landed_at) AS landed_at FROM report_rows GROUP BY file_name) m
    ON r.file_name = m.file_name AND r.landed_at = m.landed_at
),
split_rows AS (
  SELECT *, string_split(line, chr(9)) AS f, regexp_full_match(line, '\\s*') AS blank
  FROM current_rows
),
typed AS (
  SELECT sample_id, file_name, line_no, blank, len(f) AS n_fields,
         CASE WHEN regexp_full_match(f[2], '[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS clade_reads,
         CASE WHEN regexp_full_match(f[3], '[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS direct_reads,
         CASE WHEN NOT blank THEN replace(f[4], 'K', 'D1') END AS code,
         f[-1] AS raw_name
  FROM split_rows
),
kinds AS (
  SELECT *,
         CASE WHEN code IS NULL THEN NULL
              WHEN code = 'R2' THEN 'stop'
              WHEN code IN ('U', 'R', 'R1') THEN 'summary'
              WHEN left(code, 1) NOT IN ('D', 'P', 'C', 'O', 'F', 'G', 'S') THEN 'unranked'
              WHEN length(code) = 1 THEN 'main'
              ELSE 'sub' END AS kind
  FROM typed
),
ranked AS (
  SELECT *,
         CASE WHEN kind IN ('main', 'sub') THEN instr('DPCOFGS', left(code, 1)) - 1 END AS rank_idx,
         trim(raw_name, ' ') AS name
  FROM kinds
),
stops AS (
  SELECT sample_id, min(line_no) AS stop_line FROM ranked WHERE kind = 'stop' GROUP BY sample_id
),
counted AS (
  SELECT r.* FROM ranked r LEFT JOIN stops s ON r.sample_id = s.sample_id
  WHERE NOT r.blank AND (s.stop_line IS NULL OR r.line_no < s.stop_line)
),
scanned AS (
  SELECT *,
    {_SLOTS},
    max(CASE WHEN kind = 'summary' THEN line_no END) OVER w AS last_summary_line
  FROM counted
  WINDOW w AS (PARTITION BY sample_id ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
faults AS (
  SELECT file_name, sample_id, line_no,
         CASE WHEN n_fields < 6 THEN 'short_line'
              WHEN clade_reads IS NULL OR direct_reads IS NULL THEN 'bad_count'
              WHEN kind = 'unranked' AND last_summary_line IS NULL THEN 'unranked_first' END AS reason
  FROM scanned
),
malformed AS (
  SELECT file_name, sample_id, min(line_no) AS line_no, arg_min(reason, line_no) AS reason
  FROM faults WHERE reason IS NOT NULL GROUP BY file_name, sample_id
),
good AS (
  SELECT * FROM scanned WHERE sample_id NOT IN (SELECT sample_id FROM malformed)
),
folded AS (
  SELECT sample_id,
         {_KEYS},
         CAST(sum(direct_reads) AS BIGINT) AS reads, min(line_no) AS first_line
  FROM good WHERE kind IN ('main', 'sub')
  GROUP BY ALL
),
abundance AS (
  SELECT sample_id, {_RANK_LIST}, reads FROM folded WHERE reads > 0
),
unranked_added AS (
  SELECT sample_id, last_summary_line AS line_no, sum(direct_reads) AS added
  FROM good WHERE kind = 'unranked' GROUP BY ALL
),
summary AS (
  SELECT g.sample_id, g.line_no, g.code AS "Label", g.raw_name AS "Name",
         CAST(g.clade_reads + coalesce(u.added, 0) AS BIGINT) AS reads
  FROM good g LEFT JOIN unranked_added u ON g.sample_id = u.sample_id AND g.line_no = u.line_no
  WHERE g.kind = 'summary'
),
cohort AS (
  SELECT DISTINCT sample_id FROM current_rows
  WHERE sample_id NOT IN (SELECT sample_id FROM malformed)
)
"""

ABUNDANCE_SQL = EXTRACTED_CTES + "SELECT * FROM abundance"
SUMMARY_SQL = EXTRACTED_CTES + "SELECT * FROM summary"
MALFORMED_SQL = EXTRACTED_CTES + "SELECT * FROM malformed"
FOLDED_SQL = EXTRACTED_CTES + "SELECT * FROM folded"
