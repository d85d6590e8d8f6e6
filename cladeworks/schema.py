"""Fixed vocabulary of classification reports and the tables derived from them."""

from __future__ import annotations

# The main taxonomic ranks, from the top of the ladder down.
RANKS = ("Domain", "Phylum", "Class", "Order", "Family", "Genus", "Species")

# One-letter rank codes of the main ranks, in ladder order (position = rank index).
LADDER = "DPCOFGS"

# Rank code of kingdom lines and what it is rewritten to, so that kingdoms sit below
# their domain: every "K" in a code becomes "D1" ("K" -> "D1", "K2" -> "D12").
KINGDOM_CODE = "K"
KINGDOM_REWRITE = "D1"

# Rank codes of the classification summary lines: unclassified, root, top-level groups.
SUMMARY_CODES = ("U", "R", "R1")

# Rank code of the "other sequences" line; it and every later line are ignored.
STOP_CODE = "R2"

# Name of an empty lineage slot, and of the pooled rare taxa in cutoff tables.
UNASSIGNED = "-"
OTHER = "Other"

# Default read cutoff of the cutoff tables, and the decimals printed for percentages.
DEFAULT_CUTOFF = 20000
PCT_DECIMALS = 4

# Report files end in this suffix (case matters).
REPORT_SUFFIX = ".report"

# Line kinds assigned by rank normalisation.
KIND_STOP = "stop"
KIND_SUMMARY = "summary"
KIND_UNRANKED = "unranked"
KIND_MAIN = "main"
KIND_SUB = "sub"

# Reasons a report is rejected, in priority order for a line with several faults.
BAD_SHORT_LINE = "short_line"
BAD_COUNT = "bad_count"
BAD_UNRANKED_FIRST = "unranked_first"

# Reasons an abundance matrix file is rejected.
BAD_NO_DOMAIN = "no_domain"
BAD_LINE = "bad_line"

# Families of rank tables.
FAMILY_READS = "reads"
FAMILY_SPECIES = "species"
FAMILY_CUTOFF = "cutoff"


def prefix(rank: str) -> list[str]:
    """Rank names from Domain down to ``rank``."""
    return list(RANKS[: RANKS.index(rank) + 1])


def rank_index(rank: str) -> int:
    if rank not in RANKS:
        raise ValueError(f"unknown rank {rank!r}; expected one of {', '.join(RANKS)}")
    return RANKS.index(rank)
