"""Words of whole Arrow text columns as flat numpy arrays.

Operators that compare word sequences hash every word once and work on the
hashes. A batch is cut into slices of about a megabyte, so the arrays stay small
whatever the batch size; a longer text forms a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
SEED = 20_177
BASE = np.uint64(0x9E3779B97F4A7C17)

SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
# Bytes outside ASCII letters and digits, as separators of plain words.
PUNCTUATION = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])

_VALUES = np.random.default_rng(SEED).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _VALUES.copy()
_FOLDED[ord("A"):ord("Z") + 1] = _VALUES[ord("a"):ord("z") + 1]
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


class Words(NamedTuple):
    """Hashes of the words of some texts; text i has words ``first[i]:first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    data: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows with about a megabyte of text each."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1), len(part)]
        for start, stop in zip(edges, edges[1:]):
            if stop > start:
                yield batch.slice(start, stop - start)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the offset of each text; null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def _power_table(size: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < size:
        inverse = np.uint64(pow(int(BASE), -1, 2**64))
        for name, factor in (("up", BASE), ("down", inverse)):
            steps = np.full(max(size, SLICE_BYTES + 1), factor, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def split_words(column: pa.Array, separators: np.ndarray = SPACES, fold_case: bool = False) -> Words:
    """Hash the words between separator bytes; ``fold_case`` reads A-Z as a-z."""
    data, offsets = text_bytes(column)
    if not len(data):
        nothing = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), offsets, nothing, nothing, data)
    inside = ~separators[data]
    before = np.concatenate(([False], inside[:-1]))
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    begin = np.flatnonzero(inside & ~before)
    after = np.concatenate((inside[1:], [False]))
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    end = np.flatnonzero(inside & ~after) + 1
    up, down = _power_table(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED if fold_case else _VALUES)[data] * up[:len(data)], out=sums[1:])
    hashes = mix((sums[end] - sums[begin]) * down[begin])
    return Words(hashes, np.searchsorted(begin, offsets), begin, end, data)


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` consecutive values that start at each position."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for step in range(length):
        total *= BASE
        total += hashes[step:step + count]
    return mix(total)


def owners(first: np.ndarray) -> np.ndarray:
    """Index of the text that each word belongs to."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def list_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """An Arrow list column of 64-bit integers from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values.astype(np.int64)))
