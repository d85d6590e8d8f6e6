"""Running "latest value so far" over ordered lines, split into blocks.

A report's meaning depends on line order: each line inherits state (the open
lineage, the last summary line, whether the stop line has passed) from the lines
before it. A window partitioned by report would send a whole report to one task,
and one report can hold a large share of all lines. The scan therefore cuts every
report into blocks of consecutive line numbers and runs in two levels:

1. per block, the latest non-null value of each event column (a partial aggregate);
2. per report, the carry into each block: the latest of those over earlier blocks
   (a window over one small row per block);
3. per line, a window inside its block, falling back to the block's carry.

Each level is a built-in aggregate or window, so the work of the largest report is
spread over ``lines / block_size`` tasks. Most reports are one block and carry nothing;
the first two levels read only the lines of the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Lines per block. Large enough that ordinary reports are one block, small enough
# that a block sorts comfortably inside one task.
DEFAULT_BLOCK_LINES = 1 << 20

# Block number column added by the scan (kept by steps that run between
# :func:`distribute_blocks` and :func:`running_latest`).
BLOCK_COLUMN = "__block"
_BLOCK = BLOCK_COLUMN


def distribute_blocks(df: DataFrame, by: list[str], order: str,
                      block_size: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """Hash-distribute rows by ``by`` and block of ``order`` ahead of the scan.

    The scan's windows and block aggregate all need this distribution, so doing
    it first costs no extra shuffle: it moves the raw rows (narrower than their
    parsed form) once, and the per-row parsing that follows runs in parallel on
    the receiving side instead of in the tasks that read the files.
    """
    staged = df if _BLOCK in df.columns else df.withColumn(
        _BLOCK, F.floor(F.col(order) / F.lit(block_size)))
    return staged.repartition(*[F.col(c) for c in by], F.col(_BLOCK))


def in_long_groups(df: DataFrame, by: str, block: Column) -> Column:
    """Whether a row has a ``by`` value with rows beyond block 0.

    Each of these values has a block of rows or more, so they are few and are looked up at once.
    """
    found = [row[0] for row in df.where(block != 0).select(by).distinct().collect()]
    if not found:
        return F.lit(False)
    named = F.col(by).isin([value for value in found if value is not None])
    return F.coalesce(named, F.lit(None in found))


def running_latest(
    df: DataFrame,
    by: list[str],
    order: str,
    events: dict[str, Column],
    block_size: int = DEFAULT_BLOCK_LINES,
    drop_copies: bool = True,
) -> DataFrame:
    """Add, for each ``name -> expr`` in ``events``, a column ``name`` holding the
    value of ``expr`` on the latest row at or before this one (within ``by``, by
    ``order``) where it is not NULL.

    ``order`` must be an integer column. Rows already carrying a block column from
    :func:`distribute_blocks` keep it. With ``drop_copies``, rows that repeat the
    previous row's ``order`` value within ``by`` are treated as stored copies and
    dropped (their events are identical, so the running values are unaffected).
    """
    if block_size < 1:
        raise ValueError("block_size must be positive")
    names = list(events)
    ev = {n: f"__ev_{n}" for n in names}
    base_cols = [c for c in df.columns if c != _BLOCK]
    block = F.col(_BLOCK) if _BLOCK in df.columns else F.floor(F.col(order) / F.lit(block_size))
    staged = df.select(
        *base_cols,
        block.alias(_BLOCK),
        *[expr.alias(ev[n]) for n, expr in events.items()],
    )

    # Level 1: latest event value inside each block (partial aggregation before the shuffle).
    carry_out = staged.where(in_long_groups(df, by[0], block)).groupBy(*by, _BLOCK).agg(
        *[
            F.max_by(F.col(ev[n]), F.when(F.col(ev[n]).isNotNull(), F.col(order))).alias(ev[n])
            for n in names
        ]
    )
    # Level 2: what earlier blocks of the same group carry into each block.
    earlier = Window.partitionBy(*by).orderBy(_BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    carry_in = carry_out.select(
        *by,
        _BLOCK,
        *[F.last(ev[n], ignorenulls=True).over(earlier).alias(f"__in_{n}") for n in names],
    )

    # Level 3: running value inside the block, falling back to the carry.
    ordered = Window.partitionBy(*by, _BLOCK).orderBy(order)
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    scanned = staged.select(
        *base_cols,
        _BLOCK,
        *[F.last(ev[n], ignorenulls=True).over(so_far).alias(f"__run_{n}") for n in names],
        (F.lag(order).over(ordered) == F.col(order)).alias("__copy") if drop_copies else F.lit(False).alias("__copy"),
    )
    if drop_copies:
        scanned = scanned.where(~F.coalesce(F.col("__copy"), F.lit(False)))
    joined = scanned.join(carry_in, [*by, _BLOCK], "left")
    return joined.select(
        *base_cols,
        *[F.coalesce(F.col(f"__run_{n}"), F.col(f"__in_{n}")).alias(n) for n in names],
    )
