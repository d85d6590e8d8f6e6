"""Lineage of report lines from rank codes and line order.

A main line (one ladder letter) of rank ``r`` sets slot ``r`` to its trimmed
name, keeps the shallower slots and clears the deeper ones. A sub line (ladder
letter plus digits, such as a strain ``S1`` or a kingdom ``D1``) changes nothing
and is credited to the open taxon of its letter.

Because every main line of rank ``r`` clears all deeper slots, slot ``k`` at a
line depends only on the latest main line of rank ``<= k`` before it: its name if
that line has rank ``k``, else ``-``. That makes every slot a running "latest
non-null value", computed by :func:`cladeworks.operators.scan.running_latest`.
Ancestors come from line order, not indentation, so a taxon that skips a rank
inherits that slot from an earlier branch when no shallower line intervened.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cladeworks import schema as S
from cladeworks.operators.scan import DEFAULT_BLOCK_LINES, running_latest


def slot_event(k: int) -> Column:
    """What a line says about lineage slot ``k``: its name, a reset, or nothing."""
    main = F.col("kind") == S.KIND_MAIN
    return F.when(main & (F.col("rank_idx") == k), F.col("name")).when(
        main & (F.col("rank_idx") < k), F.lit(S.UNASSIGNED)
    )


def scan_lineage(ranked: DataFrame, block_size: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """Add the running state of each report at every line.

    Input columns: ``sample_id, line_no, kind, rank_idx, name`` (plus any others,
    which are kept). Added: the seven rank columns (the open lineage, ``-`` for an
    empty slot), ``last_summary_line`` (latest summary line at or before the line)
    and ``stop_line`` (latest stop line at or before it; NULL before the first stop).
    Stored copies of a line are dropped.
    """
    events = {rank: slot_event(k) for k, rank in enumerate(S.RANKS)}
    events["last_summary_line"] = F.when(F.col("kind") == S.KIND_SUMMARY, F.col("line_no"))
    events["stop_line"] = F.when(F.col("kind") == S.KIND_STOP, F.col("line_no"))
    scanned = running_latest(ranked, ["sample_id"], "line_no", events, block_size=block_size)
    return scanned.select(
        *[c for c in scanned.columns if c not in S.RANKS],
        *[F.coalesce(F.col(r), F.lit(S.UNASSIGNED)).alias(r) for r in S.RANKS],
    )


def key_lineage(rank_idx: Column | str = "rank_idx") -> list[Column]:
    """Lineage a main or sub line is credited to: its open lineage down to its own
    rank letter, ``-`` below it."""
    idx = F.col(rank_idx) if isinstance(rank_idx, str) else rank_idx
    return [
        F.when(idx >= k, F.col(rank)).otherwise(F.lit(S.UNASSIGNED)).alias(rank)
        for k, rank in enumerate(S.RANKS)
    ]
