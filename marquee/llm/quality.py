"""Text quality from hashed word n-grams: logistic regression by follow-the-regularised-leader."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.batches import map_texts, strings
from marquee.llm.samples import held_out, per_label, window
from marquee.llm.vocabulary import use_cache

BITS = 20
_RUNS = re.compile(r"(.)\1+")


class Hasher(dict):
    """Hashes of white-space-separated words: the word itself below, its shape above 32 bits."""

    def __missing__(self, word: str) -> int:
        shape = "".join("a" if c.islower() else "A" if c.isupper() else "0" if c.isdigit() else c for c in word)
        both = xxhash.xxh32_intdigest(word.lower().encode("utf-8", "replace")) | xxhash.xxh32_intdigest(_RUNS.sub(r"\1", shape).encode("utf-8", "replace")) << 32
        self[word] = both
        return both


_hasher = Hasher()


def features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all texts in a row, and the place where each text's begin.

    Features are words, word shapes and pairs of neighbours of either kind.  A pair hashes to the
    exclusive or of its members, so a repeated word gives the same feature whatever the word is.
    """
    use_cache(_hasher)
    words = [t.split() for t in texts]
    sizes = np.array([len(w) for w in words], np.int64)
    both = np.fromiter((_hasher[x] for w in words for x in w), np.uint64, int(sizes.sum()))
    first = np.zeros(len(both) + 1, bool)
    starts = np.cumsum(sizes) - sizes
    first[starts] = True
    out = np.empty((len(both), 4), np.int64)
    for i, one in enumerate(((both & 0xFFFFFFFF), both >> np.uint64(32))):
        pair = one ^ np.roll(one, 1)
        pair[first[:-1]] = 0xFFFFFFFF  # no word before
        for j, x in enumerate((one, pair)):
            x = (x + np.uint64(2 * i + j)) * np.uint64(0x9E3779B97F4A7C15)
            out[:, 2 * i + j] = x >> np.uint64(64 - BITS)
    return out.reshape(-1), 4 * starts


def train(texts: list[str], labels: list[int], passes: int = 3, rate: float = 0.5, smooth: float = 1.0, l1: float = 1e-4, l2: float = 1e-3) -> np.ndarray:
    """Weights after follow-the-regularised-leader updates, one text at a time; the last is the bias."""
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)
    weight = lambda i: np.where(np.abs(z[i]) <= l1, 0.0, (np.sign(z[i]) * l1 - z[i]) / ((smooth + np.sqrt(n[i])) / rate + l2))
    found, starts = features(texts)
    rows = []
    for part in np.split(found, starts[1:]) if texts else []:
        index, count = np.unique(part, return_counts=True)
        rows.append((np.append(index, 1 << BITS), np.append(10 * count / max(1, len(part)), 1.0)))
    for turn in range(passes):
        for at in np.random.default_rng(turn).permutation(len(rows)):
            index, value = rows[at]
            w = weight(index)
            gradient = (1 / (1 + np.exp(-np.clip(w @ value, -35, 35))) - labels[at]) * value
            z[index] += gradient - (np.sqrt(n[index] + gradient**2) - np.sqrt(n[index])) * rate**-1 * w
            n[index] += gradient**2
    return weight(np.arange(len(z))).astype(np.float32)


def scores(texts: list[str], weights: np.ndarray) -> np.ndarray:
    """Probability of label 1 for each text: the mean weight of its features through the logistic function."""
    found, starts = features(texts)
    sums = np.concatenate([[0.0], np.cumsum(weights[found], dtype=np.float64)])
    ends = np.append(starts[1:], len(found))
    margin = weights[-1] + 10 * (sums[ends] - sums[starts]) / np.maximum(1, ends - starts)
    return 1 / (1 + np.exp(-np.clip(margin, -35, 35)))


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.7, sample: int = 4000, sample_chars: int = 8000, key: str = "doc_id", text: str = "text", label: str = "quality") -> DataFrame:
    """Quality score of every whole text, learned from ``labels`` (``key``, ``label`` 0 or 1).

    The model learns from at most ``sample`` labelled documents of each label outside the held-out
    fold, and from ``sample_chars`` characters of a longer one.  Returns ``key``, ``held_out``,
    ``score`` and ``predicted`` (1 from ``threshold`` on), one row per input row.  Null and empty
    texts get the score of the bias alone; without labels every score is 0.5.
    """
    known = labels.select(F.col(key).alias("_key"), F.col(label).cast("int").alias("_label")).where("_label in (0, 1)").where(~held_out(F.col("_key")))
    chosen = per_label(known, "_label", "_key", sample)
    taught = docs.select(F.col(key).alias("_key"), window(F.col(text), sample_chars).alias("_text")).join(F.broadcast(chosen), "_key")
    rows = taught.where("_text is not null").select("_text", "_label").collect()
    rows.sort()
    weights = docs.sparkSession.sparkContext.broadcast(train([r[0] for r in rows], [r[1] for r in rows]))

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores(strings(batch, "_text"), weights.value))], ["_key", "score"])

    source = docs.select(F.col(key).alias("_key"), F.col(text).cast("string").alias("_text"))
    scored = map_texts(source, run, f"_key {source.schema['_key'].dataType.simpleString()}, score double", "_text")
    return scored.select(F.col("_key").alias(key), held_out(F.col("_key")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
