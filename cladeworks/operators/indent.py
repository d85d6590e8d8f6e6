"""Lineage of report lines from name indentation, as a blocked stack scan.

Under indentation the open ancestors of a line are a stack: a line closes every
open line whose indent is not smaller than its own, then opens itself. A slot of
a line is the name of the nearest open main line of that rank (the line itself
included); lines after the report's stop are never scanned.

The stack at any point holds at most one line per indent value, so it is small.
Reports are cut into blocks of consecutive lines (as for the line-order scan) and
processed in three levels:

1. per block, from an empty stack: the block's lowest indent and the stack left
   at its end (a chain of at most one entry per indent);
2. per report, over one small row per block: the stack carried into each block —
   the carried stack keeps the entries shallower than the block's lowest indent,
   with the block's own end chain pushed on top;
3. per block again, the stack algorithm started from the carried stack.

Most reports are one block and carry nothing; the first two levels read only the others. The third
follows all blocks of a task one after another, as one call for each would take longer than its lines.

No step holds more than one block of lines, so a report holding a large share of
all lines is still spread over ``lines / block_size`` tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cladeworks import schema as S
from cladeworks.operators.scan import in_long_groups

# Lines of a block, which one task follows in Python.
BLOCK_LINES = 20_000

_N = len(S.RANKS)
_CHAIN = "array<struct<indent:int,main_rank:int,name:string>>"
_CARRY = "array<struct<indent:int,slots:array<string>>>"


def name_indent(raw_name: str = "raw_name"):
    """Leading spaces of the raw name field."""
    return (F.length(raw_name) - F.length(F.ltrim(F.col(raw_name)))).cast("int")


def _main_rank(kind, rank_idx) -> int:
    return int(rank_idx) if kind == S.KIND_MAIN and rank_idx is not None and rank_idx == rank_idx else -1


def _push(stack: list, indent: int, main_rank: int, name) -> list:
    """Close entries not shallower than ``indent``, open the new line, return its slots."""
    while stack and stack[-1][0] >= indent:
        stack.pop()
    slots = list(stack[-1][1]) if stack else [None] * _N
    if main_rank >= 0:
        slots[main_rank] = name
    stack.append((indent, slots))
    return slots


def _ordered(pdf: pd.DataFrame) -> pd.DataFrame:
    return pdf.drop_duplicates("line_no").sort_values("line_no", kind="stable")


def _summarize(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = _ordered(pdf)
    chain: list[dict] = []
    for indent, kind, rank_idx, name in zip(pdf["indent"], pdf["kind"], pdf["rank_idx"], pdf["name"]):
        while chain and chain[-1]["indent"] >= indent:
            chain.pop()
        chain.append({"indent": int(indent), "main_rank": _main_rank(kind, rank_idx), "name": name})
    return pd.DataFrame({
        "sample_id": [pdf["sample_id"].iloc[0]], "block": [int(pdf["block"].iloc[0])],
        "min_indent": [int(pdf["indent"].min())], "chain": [chain],
    })


def _fold(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("block")
    stack: list = []
    carries = []
    for min_indent, chain in zip(pdf["min_indent"], pdf["chain"]):
        carries.append([{"indent": e[0], "slots": list(e[1])} for e in stack])
        stack = [e for e in stack if e[0] < min_indent]
        for link in chain:
            _push(stack, link["indent"], link["main_rank"], link["name"])
    return pd.DataFrame({"sample_id": pdf["sample_id"], "block": pdf["block"], "carry": carries})


def _resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slots of lines sorted by block and line; a row with a ``carry`` comes before the lines of its block."""
    columns = ["sample_id", "block", "line_no", "indent", "kind", "rank_idx", "name", "carry"]
    current, latest, stack = None, None, []
    for lines in batches:
        samples, numbers, slots = [], [], []
        for sample, block, line_no, indent, kind, rank_idx, name, carry in zip(*(lines.column(c).to_pylist() for c in columns)):
            if (sample, block) != current:
                current, latest, stack = (sample, block), None, []
            if carry is not None:
                stack = [(e["indent"], e["slots"]) for e in carry]
            elif line_no != latest:
                latest = line_no
                samples.append(sample)
                numbers.append(line_no)
                slots.append(_push(stack, indent, _main_rank(kind, rank_idx), name))
        by_rank = zip(*slots) if slots else [[]] * _N
        yield pa.record_batch([pa.array(samples, pa.string()), pa.array(numbers, pa.int64()), *(pa.array(names, pa.string()) for names in by_rank)],
                              names=["sample_id", "line_no", *(f"indent_{r}" for r in S.RANKS)])


def indent_lineage(lines: DataFrame, block_size: int = BLOCK_LINES) -> DataFrame:
    """``sample_id, line_no, indent_Domain .. indent_Species``: open lineage by
    indentation at each line (``-`` for an empty slot).

    Input: the scanned lines of one or more reports, with ``sample_id, line_no,
    kind, rank_idx, name, raw_name``. Pass only the lines that take part (non-blank
    lines before the stop); stored copies of a line are dropped.
    """
    staged = lines.select(
        "sample_id", "line_no", "kind", "rank_idx", "name", name_indent().alias("indent"),
        F.floor(F.col("line_no") / F.lit(block_size)).cast("long").alias("block"),
    )
    summaries = staged.where(in_long_groups(staged, "sample_id", F.col("block"))).groupBy("sample_id", "block").applyInPandas(
        _summarize, f"sample_id string, block long, min_indent int, chain {_CHAIN}")
    carries = summaries.groupBy("sample_id").applyInPandas(
        _fold, f"sample_id string, block long, carry {_CARRY}")
    # The row of a carried stack is numbered as the last line of the block before.
    ahead = carries.select("*", (F.col("block") * block_size - 1).alias("line_no"), F.lit(0).alias("indent"))
    ordered = staged.unionByName(ahead, allowMissingColumns=True).repartition("sample_id", "block").sortWithinPartitions(
        "sample_id", "block", "line_no")
    slot_cols = ", ".join(f"indent_{r} string" for r in S.RANKS)
    resolved = ordered.mapInArrow(_resolve, f"sample_id string, line_no long, {slot_cols}")
    return resolved.select(
        "sample_id", "line_no",
        *[F.coalesce(F.col(f"indent_{r}"), F.lit(S.UNASSIGNED)).alias(f"indent_{r}") for r in S.RANKS],
    )
