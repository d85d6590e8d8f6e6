"""The tree that a report's indentation draws: each line's parent and the reads beneath it.

A line's parent is the latest earlier line with a smaller indent. Reports are cut into
blocks of consecutive lines. Each block first tells which of its lines are still open at
its end; these are handed on from block to block, one small row per block; then every
block finds its parents and adds up its reads from the lines handed to it. A line whose
subtree spans several blocks gets a part from each. Reports of one block hand nothing on.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cladeworks.operators.indent import BLOCK_LINES, name_indent
from cladeworks.operators.scan import in_long_groups

_OPEN = pa.list_(pa.struct([("indent", pa.int32()), ("line_no", pa.int64()), ("tax_id", pa.int64())]))
_OPEN_SQL = "array<struct<indent:int,line_no:bigint,tax_id:bigint>>"
_KEYS = [("sample_id", pa.string()), ("block", pa.int64())]


def _parents(indents: list[int]) -> tuple[list[int], list[int]]:
    """The place of each line's parent (-1 for none), and the lines open at the end."""
    parents, still_open = [], []
    for place, indent in enumerate(indents):
        while still_open and indents[still_open[-1]] >= indent:
            still_open.pop()
        parents.append(still_open[-1] if still_open else -1)
        still_open.append(place)
    return parents, still_open


def _open_at_end(lines: pa.Table) -> pa.Table:
    rows = lines.sort_by("line_no").to_pylist()
    _, still_open = _parents([r["indent"] for r in rows])
    end = {"sample_id": rows[0]["sample_id"], "block": rows[0]["block"], "lowest": min(r["indent"] for r in rows),
           "open": [{k: rows[i][k] for k in ("indent", "line_no", "tax_id")} for i in still_open]}
    return pa.Table.from_pylist([end], pa.schema([*_KEYS, ("lowest", pa.int32()), ("open", _OPEN)]))


def _hand_on(blocks: pa.Table) -> pa.Table:
    carried, rows = [], []
    for block in blocks.sort_by("block").to_pylist():
        rows.append({"sample_id": block["sample_id"], "block": block["block"], "open": carried})
        carried = [line for line in carried if line["indent"] < block["lowest"]] + block["open"]
    return pa.Table.from_pylist(rows, pa.schema([*_KEYS, ("open", _OPEN)]))


def _add_up(lines: pa.Table, carried: pa.Table) -> pa.Table:
    own = lines.sort_by("line_no").to_pylist()
    handed_on = carried.column("open")[0].as_py() if carried.num_rows else []
    rows = [{**line, "direct_reads": 0} for line in handed_on] + own
    parents, _ = _parents([r["indent"] for r in rows])
    reads = [r["direct_reads"] for r in rows]
    for place in range(len(rows) - 1, -1, -1):
        if parents[place] >= 0:
            reads[parents[place]] += reads[place]
    return pa.table({
        "sample_id": pa.array([own[0]["sample_id"]] * len(rows), pa.string()),
        "line_no": pa.array([r["line_no"] for r in rows], pa.int64()),
        "parent_id": pa.array([rows[p]["tax_id"] if p >= 0 else None for p in parents], pa.int64()),
        "subtree_reads": pa.array(reads, pa.int64()),
    })


def outline(nodes: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """``sample_id, line_no, parent_id, subtree_reads`` of every line.

    ``nodes`` has one row per report line with ``sample_id, line_no, raw_name, tax_id,
    direct_reads``. ``parent_id`` is the parent's taxon id, NULL without a parent;
    ``subtree_reads`` sums the direct reads of the line and of all lines beneath it.
    """
    lines = nodes.select("sample_id", F.floor(F.col("line_no") / block_lines).cast("bigint").alias("block"), "line_no",
                         name_indent().alias("indent"), "tax_id", "direct_reads")
    ends = lines.where(in_long_groups(lines, "sample_id", F.col("block"))).groupBy("sample_id", "block").applyInArrow(
        _open_at_end, f"sample_id string, block bigint, lowest int, open {_OPEN_SQL}")
    carried = ends.groupBy("sample_id").applyInArrow(_hand_on, f"sample_id string, block bigint, open {_OPEN_SQL}")
    parts = lines.groupBy("sample_id", "block").cogroup(carried.groupBy("sample_id", "block")).applyInArrow(
        _add_up, "sample_id string, line_no bigint, parent_id bigint, subtree_reads bigint")
    return parts.groupBy("sample_id", "line_no").agg(
        F.max("parent_id").alias("parent_id"), F.sum("subtree_reads").cast("bigint").alias("subtree_reads"))
