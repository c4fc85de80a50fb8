"""Word shingles of texts as 64-bit hashes, and compressed minimum-hash registers over them."""

from __future__ import annotations

import numpy as np
import xxhash

from marquee.llm.vocabulary import use_cache

REGISTERS = 60
MANTISSA_BITS = 10
_ODD = np.random.default_rng(20).integers(0, 2**63, REGISTERS, np.uint64) * np.uint64(2) + np.uint64(1)
_MIX = np.uint64(0x9E3779B97F4A7C15)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


_known = _WordHashes()


def split_words(text: str) -> list[bytes]:
    """Runs without ASCII white space, A-Z lower-cased, as UTF-8."""
    return text.encode("utf-8", "surrogatepass").lower().split()


def shingle_sets(texts: list[list[bytes]], words: int) -> list[np.ndarray]:
    """The distinct shingles of each text, sorted; a shorter text is one shingle, an empty one none."""
    use_cache(_known)
    sizes = np.array([len(t) for t in texts], np.int64)
    one = np.fromiter((_known[w] for t in texts for w in t), np.uint64, int(sizes.sum()))
    ends = np.cumsum(sizes)
    full = max(0, len(one) - words + 1)
    mixed = np.zeros(full, np.uint64)
    for k in range(words):
        mixed = (mixed ^ (mixed >> np.uint64(31))) * _MIX + one[k : k + full]
    mixed = (mixed ^ (mixed >> np.uint64(29))) * _MIX
    mixed ^= mixed >> np.uint64(32)
    out = []
    for text, start, end in zip(texts, (ends - sizes).tolist(), ends.tolist()):
        if end - start >= words:
            out.append(np.unique(mixed[start : end - words + 1]))
        else:
            out.append(np.array([xxhash.xxh64_intdigest(b" ".join(text))] if text else [], np.uint64))
    return out


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """One row of registers per non-empty set.

    Each register has its own hash function and keeps the smallest hash as its count of leading
    zeros and the ``MANTISSA_BITS`` bits after the first one: 16 bits instead of 64.
    """
    joined = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    out = np.empty((len(sets), REGISTERS), np.uint16)
    for k, odd in enumerate(_ODD):
        least = np.minimum.reduceat(joined * odd, starts) | np.uint64(1)
        exponent = np.frexp(least.astype(np.float64))[1]  # 64 less the leading zeros
        shift = np.maximum(exponent - 1 - MANTISSA_BITS, 0).astype(np.uint64)
        mantissa = (least >> shift) & np.uint64((1 << MANTISSA_BITS) - 1)
        out[:, k] = (64 - exponent) * (1 << MANTISSA_BITS) + mantissa.astype(np.int64)
    return out


def estimate(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Jaccard similarity from rows of registers, corrected for registers that agree by chance."""
    chance = 2.0**-MANTISSA_BITS / 2  # two unrelated minima share leading zeros and mantissa about so often
    return np.clip(((a == b).mean(axis=1) - chance) / (1 - chance), 0, 1)
