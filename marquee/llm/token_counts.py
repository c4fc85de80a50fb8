"""Token counts of every prefix of a text, by dynamic programming over its bytes.

The byte-pair encoding of a prefix ends in exactly one token, and a sequence of tokens is an
encoding exactly when each neighbouring pair is the encoding of its own joined bytes.  So the
count at a prefix is one more than the count at the place where its last token starts, and one
pass finds the count at every prefix.  Truncation and budget questions then only look counts up.
"""

from __future__ import annotations

import functools

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.batches import map_texts, strings
from marquee.llm.vocabulary import MOST_WORDS, ByteWords, tokenizer_path, use_cache


@functools.lru_cache(maxsize=1)
def _byte_letters() -> dict[int, str]:
    """The printable letter that byte-level vocabularies write for each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class PrefixCounts:
    """Token counts of all prefixes under one byte-level vocabulary file."""

    def __init__(self, path: str):
        self.words = ByteWords(path)
        self.rank = {(a, b): i for i, (a, b) in enumerate(self.words.merges)}
        #: How each token is built: rank of its merge, left part, right part; single bytes have rank -1.
        self.built = {c: (-1, c, c) for c in _byte_letters().values()}
        for (a, b), i in self.rank.items():
            self.built.setdefault(a + b, (i, a, b))
        self.ending = ahocorasick.Automaton()  # finds the tokens that end at each place
        for token in self.built:
            self.ending.add_word(token, token)
        self.ending.make_automaton()
        self.letters = str.maketrans({chr(b): c for b, c in _byte_letters().items()})
        self.pairs: dict[tuple[str, str], bool] = {}
        self.totals: dict[str, int] = {}

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether encoding the joined bytes of two tokens gives these two tokens.

        Merges happen in order of rank.  Undoing the latest one again and again shows every pair
        of parts that met at the border; none of them may merge before its part grew on.
        """
        built, rank = self.built, self.rank
        if (left, right) in rank:
            return False
        while True:
            (l_rank, _, l_right), (r_rank, r_left, _) = built[left], built[right]
            if l_rank > r_rank:
                left = l_right
                if rank.get((left, right), l_rank) < l_rank:
                    return False
            elif r_rank >= 0:
                right = r_left
                if rank.get((left, right), r_rank + 1) <= r_rank:
                    return False
            else:
                return True

    def word(self, word: str) -> list[int]:
        """Counts of the word's prefixes by UTF-8 byte length, from 0 bytes to all of them."""
        w = word.encode("utf-8").decode("latin-1").translate(self.letters)
        pairs = self.pairs
        if len(pairs) > MOST_WORDS:
            pairs.clear()
        counts, last = [0] * (len(w) + 1), [""] * (len(w) + 1)
        for at, token in self.ending.iter(w):
            end = at + 1
            if counts[end]:
                continue  # its last token is found
            start = end - len(token)
            if start:
                pair = (last[start], token)
                fits = pairs.get(pair)
                if fits is None:
                    fits = pairs[pair] = self._stay_apart(*pair)
                if not fits:
                    continue
            counts[end], last[end] = counts[start] + 1, token
        return counts

    def total(self, text: str) -> int:
        """Tokens of the whole text: the sum of its words' last counts."""
        if not self.words.plain(text):
            return len(self.words.tokenizer.encode(text, add_special_tokens=False).ids)
        totals, words = self.totals, self.words.pattern.findall(text)
        try:
            return sum(map(totals.__getitem__, words))
        except KeyError:
            use_cache(totals)
            for w in set(words).difference(totals):
                totals[w] = self.word(w)[-1]
            return sum(map(totals.__getitem__, words))

    def prefixes(self, text: str) -> np.ndarray:
        """Tokens of ``text[:i]`` for every i from 0 to its length in code points."""
        if not self.words.plain(text):
            encode = self.words.tokenizer.encode
            return np.array([len(encode(text[:i], add_special_tokens=False).ids) for i in range(len(text) + 1)], np.int32)
        out, at, before, spaces = np.zeros(len(text) + 1, np.int32), 0, 0, ""
        for w in self.words.pattern.findall(text):
            by_byte = self.word(w)
            ends = np.cumsum([len(c.encode("utf-8")) for c in w])
            counts = np.array(by_byte)[ends]
            if len(w) == 3 and w in ("'re", "'ve", "'ll"):
                counts[1] = 2  # cut short, the ending falls apart into two words
            out[at + 1 : at + 1 + len(w)] = before + counts
            if spaces and w[0] in " \t\n\r\v\f\x85\xa0":  # a prefix that ends in white space holds it as one word
                run = spaces + w[: len(w) - len(w.lstrip(" \t\n\r\v\f\x85\xa0"))]
                base = int(out[at - len(spaces)])
                for i in range(len(spaces) + 1, len(run) + 1):
                    out[at - len(spaces) + i] = base + self.word(run[:i])[-1]
            spaces = w if not w.strip(" \t\n\r\v\f\x85\xa0") else ""
            at, before = at + len(w), before + by_byte[-1]
        return out


@functools.lru_cache(maxsize=4)
def prefix_counts(path: str) -> PrefixCounts:
    return PrefixCounts(path)


def count_tokens(docs: DataFrame, limit: int = 512, tokenizer: str | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Exact token count of every whole text.

    Returns ``key``, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens), one
    row per input row, repeated rows included.  A null text counts as empty: 0 tokens.
    """
    path = tokenizer or tokenizer_path("byte_bpe_50k.json")

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        total = prefix_counts(path).total
        return pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array([total(t) for t in strings(batch, "_text")], pa.int64())],
            ["_key", "n_bytes", "n_tokens"],
        )

    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    source = docs.select(F.col(key).alias("_key"), F.octet_length(body).cast("long").alias("n_bytes"), body.alias("_text"))
    kind = source.schema["_key"].dataType.simpleString()
    counted = map_texts(source, run, f"_key {kind}, n_bytes long, n_tokens long", "_text")
    return counted.select(F.col("_key").alias(key), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def prefix_table(docs: DataFrame, tokenizer: str | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``prefix_tokens``: an array whose element i is the token count of the first i characters."""
    path = tokenizer or tokenizer_path("byte_bpe_50k.json")

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        prefixes = prefix_counts(path).prefixes
        counts = pa.array([prefixes(t) for t in strings(batch, "_text")], pa.list_(pa.int32()))
        return pa.RecordBatch.from_arrays([batch.column(0), counts], ["_key", "prefix_tokens"])

    source = docs.select(F.col(key).alias("_key"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("_text"))
    kind = source.schema["_key"].dataType.simpleString()
    return map_texts(source, run, f"_key {kind}, prefix_tokens array<int>", "_text").withColumnRenamed("_key", key)


def tokens_in_prefix(prefix_tokens: Column, n_chars: Column | int) -> Column:
    """Token count of a text cut after ``n_chars`` characters, from its prefix table."""
    at = F.least(F.lit(n_chars) if isinstance(n_chars, int) else n_chars, F.size(prefix_tokens) - 1)
    return F.get(prefix_tokens, at)


def chars_within_budget(prefix_tokens: Column, budget: int) -> Column:
    """The most characters from the start of a text that make at most ``budget`` tokens."""
    places = F.transform(prefix_tokens, lambda n, i: F.when(n <= budget, i).otherwise(F.lit(0)))
    return F.array_max(places)
