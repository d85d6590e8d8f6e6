"""Stretches of a text that repeat the same words over and over.

A run has a period of p words and spans four periods or more. It then covers an aligned block of a
power of two words, at least p and less than 2p long, whose nearest equal block lies exactly p words away.
So every aligned block asks for its next and previous occurrence: equal blocks form an interval
of the suffix array, and a wavelet tree over the suffix array finds the nearest place in an
interval. The distances found are candidate periods, which are extended both ways as far as words agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cladeworks.llm.words import Words, owners, split_words, text_slices

LEAST_PERIODS = 4
LEAST_WORDS = 6
FIRST_BLOCK = 2
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


class WaveletTree:
    """Order statistics on any stretch of a permutation, for many stretches at once."""

    def __init__(self, values: np.ndarray):
        self.bits = [1 << b for b in reversed(range(max(1, int(len(values) - 1).bit_length())))]
        self.zeros = []
        for bit in self.bits:
            low = values & bit == 0
            self.zeros.append(np.concatenate((np.zeros(1, np.int32), np.cumsum(low, dtype=np.int32))))
            values = np.concatenate((values[low], values[~low]))

    def count_below(self, first: np.ndarray, last: np.ndarray, value: np.ndarray) -> np.ndarray:
        """How many values in ``first`` to ``last`` (exclusive) are smaller than ``value``."""
        below = np.zeros(len(value), np.int32)
        for bit, zeros in zip(self.bits, self.zeros):
            start, stop, high = zeros[first], zeros[last], value & bit != 0
            below += np.where(high, stop - start, 0)
            first = np.where(high, zeros[-1] + first - start, start)
            last = np.where(high, zeros[-1] + last - stop, stop)
        return below

    def smallest(self, first: np.ndarray, last: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """The value with ``rank`` smaller ones in ``first`` to ``last``; the rank must exist."""
        found = np.zeros(len(rank), np.int32)
        for bit, zeros in zip(self.bits, self.zeros):
            start, stop = zeros[first], zeros[last]
            low = stop - start
            high = rank >= low
            rank = np.where(high, rank - low, rank)
            found += np.where(high, bit, 0).astype(np.int32)
            first = np.where(high, zeros[-1] + first - start, start)
            last = np.where(high, zeros[-1] + last - stop, stop)
        return found


class Blocks(NamedTuple):
    """Aligned blocks that occur more than once, with their intervals of the suffix array."""

    place: np.ndarray
    first: np.ndarray
    last: np.ndarray
    length: np.ndarray


def _sort_suffixes(symbols: np.ndarray, longest: int) -> tuple[np.ndarray, list[np.ndarray], Blocks]:
    """The suffix array, the group of equal blocks at every place for each block length, and the blocks to look up.

    Suffixes are sorted by one word, then two, four and so on, up to ``longest``; only those
    that still share a group are sorted again.
    """
    order = np.argsort(symbols, kind="stable")
    shared, keys, size = np.arange(len(symbols)), symbols[order], len(symbols)
    groups, blocks, length = [np.zeros(size, np.int64)], [], 1
    while True:
        heads = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        counts = np.diff(np.append(heads, len(keys)))
        group = groups[-1].copy()
        group[order[shared]] = np.repeat(shared[heads], counts)
        groups.append(group)
        again = np.repeat(counts > 1, counts)
        last = np.repeat(shared[heads] + counts, counts)[again]
        shared = shared[again]
        places = order[shared]
        if length >= FIRST_BLOCK:
            aligned = places % length == 0
            found = places[aligned]
            blocks.append((found, group[found], last[aligned], np.full(len(found), length)))
        if not len(shared) or length >= longest:
            break
        # Words that occur once stand between texts, so a shared block never reaches the end.
        keys = group[places] * size + group[places + length]
        sorting = np.argsort(keys, kind="stable")
        order[shared], keys = places[sorting], keys[sorting]
        length *= 2
    none = np.zeros(0, np.int64)
    return order, groups[1:], Blocks(*(np.concatenate(c) for c in zip(*blocks, (none,) * 4)))


def _extend(groups: list[np.ndarray], left: np.ndarray, right: np.ndarray, step: int) -> np.ndarray:
    """How many words agree from two places on, forwards (``step`` 1) or backwards before them (-1)."""
    agreed = np.zeros(len(left), np.int64)
    for level in reversed(range(len(groups))):
        length, group = 1 << level, groups[level]
        moving = np.arange(len(left))
        while len(moving):
            shift = agreed[moving] if step > 0 else -agreed[moving] - length
            a, b = left[moving] + shift, right[moving] + shift
            moving = moving[(a >= 0) & (group[np.maximum(a, 0)] == group[np.maximum(b, 0)])]
            agreed[moving] += length
            if level < len(groups) - 1:
                break
    return agreed


def repeated_runs(symbols: np.ndarray, longest: int) -> np.ndarray:
    """Rows of ``start, length, period`` of all runs, by start and period.

    Symbols that occur once must stand before, between and after texts of up to ``longest`` words.
    """
    order, groups, blocks = _sort_suffixes(symbols, max(FIRST_BLOCK, longest // 2))
    tree = WaveletTree(order.astype(np.int32))
    rank = tree.count_below(blocks.first, blocks.last, blocks.place)
    found = []
    for side in (-1, 1):
        near = (rank + side >= 0) & (rank + side < blocks.last - blocks.first)
        place, length = blocks.place[near], blocks.length[near]
        other = tree.smallest(blocks.first[near], blocks.last[near], rank[near] + side)
        period = np.abs(other - place)
        fits = (period <= length) & ((period > length // 2) | (length == FIRST_BLOCK))
        found.append((np.minimum(place, other)[fits], period[fits]))
    left, period = (np.concatenate(c) for c in zip(*found))
    before = _extend(groups, left, left + period, -1)
    runs = np.column_stack((left - before, _extend(groups, left, left + period, 1) + before + period, period))
    return np.unique(runs[runs[:, 1] >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)], axis=0)


def _joined(words: Words, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by single spaces."""
    data, bounds = words.data.tobytes(), list(zip(words.begin.tolist(), words.end.tolist()))
    texts = []
    for first, last in zip(words.first, words.first[1:]):
        chosen = np.flatnonzero(kept[first:last]) + first
        texts.append(b" ".join([data[slice(*bounds[i])] for i in chosen.tolist()]).decode())
    return pa.array(texts, pa.string())


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        words = split_words(batch.column("text"))
        count, texts = len(words.hashes), len(words.first) - 1
        # Word i of text t stands at i + t + 1, behind a symbol of its own for each text.
        owner = owners(words.first)
        ids = np.unique(words.hashes, return_inverse=True)[1]
        symbols = np.arange(count, 2 * count + texts + 1)
        symbols[np.arange(count) + owner + 1] = ids
        runs = repeated_runs(symbols, int(np.diff(words.first).max(initial=0)))
        text = np.searchsorted(words.first + np.arange(texts + 1), runs[:, 0], side="right") - 1
        start = runs[:, 0] - text - 1
        covered = np.zeros(count + 1, np.int64)
        np.add.at(covered, start + runs[:, 2], 1)
        np.add.at(covered, start + runs[:, 1], -1)
        kept = np.cumsum(covered)[:count] == 0
        rows = pa.StructArray.from_arrays([pa.array(start - words.first[text]), pa.array(runs[:, 1]), pa.array(runs[:, 2])],
                                          ["start", "length", "period"])
        lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(texts + 1)), pa.int32()), rows)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists, _joined(words, kept)], ["doc_id", "runs", "text"])


def collapse_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, the ``runs`` of each whole text, and the ``text`` with one period left of each run.

    A run is a stretch of words with the smallest period ``period``, at least four periods and six words
    long, that no neighbouring word extends. ``start`` counts words from 0; runs are listed by start, then period.
    Words of the text are joined by single spaces. Null and empty texts have no runs and an empty text;
    repeated rows are each searched, and other columns are ignored, whatever their names.
    """
    rows = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    return rows.mapInArrow(_find, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, runs {RUNS}, text string")


def summarize_runs(docs: DataFrame) -> DataFrame:
    """Number of runs of every document and its longest run, with digests of all runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = collapse_runs(docs).withColumn("longest", longest.cast("struct<length:bigint,start:bigint,period:bigint>"))
    length, start, period = F.col("longest.length"), -F.col("longest.start"), -F.col("longest.period")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), start.alias("start"), length.alias("length"),
        period.alias("period"), F.expr("longest.length * 1000 div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
