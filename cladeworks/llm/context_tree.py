"""Prediction by partial matching over bytes, with frozen statistics.

A context tree counts which byte follows each context of up to a few bytes. In a
``ContextTree``, a byte is predicted in its longest known context; if it never followed
there, an escape is paid and the next shorter context predicts it, leaving out the bytes
already ruled out. The escape estimate is the number of distinct bytes seen in the context
(method C). A ``BlendedTree`` passes the escape of every context on to the shorter ones for
all bytes, so a long context that was seen once or twice is not trusted alone.
"""

from __future__ import annotations

import numpy as np

BYTE = np.uint64(8)


def byte_grams(data: np.ndarray, offsets: np.ndarray, order: int) -> np.ndarray:
    """For every byte, its code with the ``order`` bytes before it; zeros before a text starts."""
    codes = data.astype(np.uint64)
    for back in range(1, order + 1):
        earlier = np.zeros(len(data), np.uint64)
        earlier[back:] = data[:-back] if back < len(data) else 0
        for place in range(back):
            outside = offsets[:-1] + place
            earlier[outside[outside < offsets[1:]]] = 0
        codes |= earlier << np.uint64(8 * back)
    return codes


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def _summed(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    unique, where = np.unique(keys, return_inverse=True)
    return unique, np.bincount(where, weights, len(unique))


class ContextTree:
    """Counts of byte grams of ``order + 1`` bytes and of all their shorter endings."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray, order: int):
        if not len(grams):
            # Keeps every table filled; the byte 0xFF occurs in no UTF-8 text.
            grams, counts = np.array([(1 << 8 * (order + 1)) - 1], np.uint64), np.ones(1)
        self.order = order
        self.grams, self.counts, self.contexts, self.totals, self.kinds = [], [], [], [], []
        self.left_totals, self.left_kinds = [], []
        for size in range(order + 1):
            codes, sums = _summed(grams & np.uint64((1 << 8 * (size + 1)) - 1), counts)
            contexts, owner = np.unique(codes >> BYTE, return_inverse=True)
            kinds = np.bincount(owner, minlength=len(contexts))
            self.grams.append(codes)
            self.counts.append(sums)
            self.contexts.append(contexts)
            self.totals.append(np.bincount(owner, sums, len(contexts)))
            self.kinds.append(kinds)
            if not size:
                self.left_totals.append(None)
                self.left_kinds.append(None)
                continue
            # What the next shorter context has left once this context's bytes are ruled out.
            shorter, _ = _find(self.grams[size - 1], codes & np.uint64((1 << 8 * size) - 1))
            parent, _ = _find(self.contexts[size - 1], contexts & np.uint64((1 << 8 * (size - 1)) - 1))
            ruled_out = np.bincount(owner, self.counts[size - 1][shorter], len(contexts))
            self.left_totals.append(self.totals[size - 1][parent] - ruled_out)
            self.left_kinds.append(self.kinds[size - 1][parent] - kinds)

    def log10(self, grams: np.ndarray) -> np.ndarray:
        """Log10 probability of the last byte of each gram after the bytes before it."""
        result = np.zeros(len(grams))
        waiting = np.arange(len(grams))
        total, kinds = np.zeros(len(grams)), np.full(len(grams), -1.0)
        for size in range(self.order, -1, -1):
            codes = grams[waiting] & np.uint64((1 << 8 * (size + 1)) - 1)
            context, known = _find(self.contexts[size], codes >> BYTE)
            fresh = known & (kinds < 0)
            total = np.where(fresh, self.totals[size][context], total)
            kinds = np.where(fresh, self.kinds[size][context], kinds)
            at, found = _find(self.grams[size], codes)
            spread = np.where(kinds > 0, total + kinds, 1.0)
            chance = np.where(found, self.counts[size][at], np.where(kinds > 0, kinds, 1.0)) / spread
            result[waiting] += np.log10(chance)
            if size:
                total = np.where(known, self.left_totals[size][context], -1.0)
                kinds = np.where(known, self.left_kinds[size][context], -1.0)
            waiting, total, kinds = waiting[~found], total[~found], kinds[~found]
        result[waiting] -= np.log10(257 - len(self.grams[0]))
        return result


class BlendedTree:
    """A part of all byte grams of ``order + 1`` bytes: those that share the last two context bytes.

    A context shorter than ``order`` counts a byte once for each longer context that it
    followed in, as only those ask it (update exclusion). ``pairs`` gives the grams of two
    bytes and these counts over all parts. Probabilities of all 256 bytes add up to one.
    """

    def __init__(self, grams: np.ndarray, counts: np.ndarray, order: int, pairs: tuple[np.ndarray, np.ndarray],
                 escape_weight: float = 2.0):
        levels = [_summed(grams, counts)]
        for size in range(order - 1, 1, -1):
            levels.append(np.unique(levels[-1][0] & np.uint64((1 << 8 * (size + 1)) - 1), return_counts=True))
        levels += [_summed(*pairs), np.unique(pairs[0] & np.uint64(0xFF), return_counts=True)]
        self.levels = []
        for size, (codes, sums) in enumerate(reversed(levels)):
            if len(codes):
                contexts, owner = np.unique(codes >> BYTE, return_inverse=True)
                escapes = escape_weight * np.bincount(owner, minlength=len(contexts))
                self.levels.append((size, codes, sums, contexts, np.bincount(owner, sums, len(contexts)), escapes))

    def log10(self, grams: np.ndarray) -> np.ndarray:
        """Log10 probability of the last byte of each gram after the bytes before it."""
        chance = np.full(len(grams), 1 / 256)
        for size, codes, sums, contexts, totals, escapes in self.levels:
            wanted = grams & np.uint64((1 << 8 * (size + 1)) - 1)
            context, known = _find(contexts, wanted >> BYTE)
            at, found = _find(codes, wanted)
            escape = escapes[context]
            blended = (np.where(found, sums[at], 0) + escape * chance) / (totals[context] + escape)
            chance = np.where(known, blended, chance)
        return np.log10(chance)
