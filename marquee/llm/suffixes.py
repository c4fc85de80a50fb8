"""Sorting suffixes by hashed comparison, and the sampling that finds which ones need sorting."""

from __future__ import annotations

import functools

import numpy as np

#: Bytes whose hash picks an anchor; every long enough string contains the anchor of its own bytes.
GRAM = 80
_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(7).integers(0, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE_BITS = np.uint64(23)


@functools.lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base modulo 2^64, and their inverses."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


class Prefixes:
    """Polynomial hashes of all prefixes of some bytes; gives the hash of any substring."""

    def __init__(self, data: np.ndarray):
        powers, self.inverse = _powers(1 << max(16, int(len(data)).bit_length()))
        self.data = data
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUES[data] * powers[: len(data)], dtype=np.uint64)])

    def hashes(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return (self.sums[start + length] - self.sums[start]) * self.inverse[start]

    def common(self, a: np.ndarray, b: np.ndarray, most: int) -> np.ndarray:
        """Length of the common beginning of two suffixes, up to ``most``, by binary search over hashes."""
        low, high = np.zeros(len(a), np.int64), np.full(len(a), most)
        for _ in range(most.bit_length()):
            middle = (low + high + 1) // 2
            same = self.hashes(a, middle) == self.hashes(b, middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def before(self, a: np.ndarray, b: np.ndarray, most: int) -> np.ndarray:
        """Whether suffix ``a`` sorts before ``b``, looking at ``most`` bytes; equal ones don't."""
        same = self.common(a, b, most)
        at = np.minimum(same, most - 1)
        return (same < most) & (self.data[a + at] < self.data[b + at])


def sort_suffixes(text: Prefixes, starts: np.ndarray, classes: np.ndarray, most: int) -> np.ndarray:
    """Merge sort of suffixes within their classes, by their first ``most`` bytes.

    ``classes`` must be sorted.  All merges of a level run at once: each suffix finds its rank in the
    neighbouring run by binary search.  Returns ``starts`` in their new order.
    """
    first = np.searchsorted(classes, classes)
    size = np.searchsorted(classes, classes, side="right") - first
    starts, width = starts.copy(), 1
    while width < size.max(initial=0):
        moving = np.flatnonzero(size > width)
        base, local = first[moving], moving - first[moving]
        run = local // width
        other = (run ^ 1) * width  # the run to merge with
        low = np.minimum(other, size[moving])
        high = np.minimum(other + width, size[moving])
        begin, left = low.copy(), run % 2 == 0
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) // 2
            own, there = starts[moving[open_]], starts[base[open_] + middle]
            # equal suffixes of the left run stay in front
            ahead = np.where(left[open_], text.before(there, own, most), ~text.before(own, there, most))
            low[open_], high[open_] = np.where(ahead, middle + 1, low[open_]), np.where(ahead, high[open_], middle)
        place = base + np.minimum(run, run ^ 1) * width + local % width + (low - begin)
        starts[place] = starts[moving]
        width *= 2
    return starts


def anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of all strings of ``length`` bytes: hash, place, first and last start of their strings.

    A string's anchor is the substring of ``GRAM`` bytes with the smallest hash, the leftmost of
    equals; so equal strings have equal anchors at the same place, and few anchors cover all strings.
    """
    span = length - GRAM + 1
    text = Prefixes(data)
    grams = text.hashes(np.arange(len(data) - GRAM + 1), GRAM)
    grams ^= grams >> np.uint64(32)
    grams *= np.uint64(0xD6E8FEB86659FD93)
    grams ^= grams >> np.uint64(32)
    ranked = (grams >> _PLACE_BITS << _PLACE_BITS) | np.arange(len(grams), dtype=np.uint64)
    padded = np.full(-(-len(ranked) // span) * span, ~np.uint64(0))
    padded[: len(ranked)] = ranked
    blocks = padded.reshape(-1, span)
    ahead = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    count = len(data) - length + 1
    least = np.minimum(behind[:count], ahead[span - 1 : span - 1 + count])
    place = (least & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
    firsts = np.flatnonzero(np.diff(place, prepend=-1))
    return grams[place[firsts]], place[firsts], firsts, np.append(firsts[1:], count) - 1
