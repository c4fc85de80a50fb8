"""Finding and removing benchmark passages with a suffix automaton of the benchmark's words.

All item texts become one automaton over word numbers.  A document's words stream through it while
it tracks the longest match that ends at each word, so every shared run of words is found in one
pass, whatever its length and place.
"""

from __future__ import annotations

import functools
import math
import pickle
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.batches import any_columns, map_texts
from marquee.session import cut_lineage

#: Runs of digits, letters and all characters beyond ASCII, in lower-cased UTF-8.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
#: Words of one automaton; a larger benchmark is matched block by block, with one in memory at a time.
BLOCK_WORDS = 200_000


def words(text: str | None) -> list[bytes]:
    """The text's words, A-Z lower-cased."""
    return WORD.findall((text or "").encode("utf-8", "surrogatepass").lower())


class PassageMatcher:
    """A generalised suffix automaton of item texts that reports shared windows of words.

    A window is ``window`` consecutive words of an item, or the whole item if it is shorter.
    """

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int):
        self.window = window
        self.numbers: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.length, self.link = [0], [-1]
        coded = [(name, [self.numbers.setdefault(w, len(self.numbers)) for w in item]) for name, item in items if item]
        for _, item in coded:
            last = 0
            for word in item:
                last = self._extend(last, word)
        self.shortest = min((min(len(i), window) for _, i in coded), default=window)
        self.holders: dict[int, set[str | None]] = {}  # items with the window that a state holds
        self.short: dict[int, list[tuple[int, str | None]]] = {}  # whole short items in a state: words, name
        for name, item in coded:
            state = 0
            for at, word in enumerate(item, 1):
                state = self.next[state][word]
                if at >= window:
                    self.holders.setdefault(self._shorten(state), set()).add(name)
            if len(item) < window:
                self.short.setdefault(state, []).append((len(item), name))

    def _clone(self, source: int, length: int, state: int, word: int) -> int:
        new = len(self.next)
        self.next.append(dict(self.next[source]))
        self.length.append(length)
        self.link.append(self.link[source])
        self.link[source] = new
        while state >= 0 and self.next[state].get(word) == source:
            self.next[state][word] = new
            state = self.link[state]
        return new

    def _extend(self, last: int, word: int) -> int:
        """Add one word after the text that ends in state ``last``; returns the new text's state."""
        known = self.next[last].get(word)
        if known is not None:
            exact = self.length[known] == self.length[last] + 1
            return known if exact else self._clone(known, self.length[last] + 1, last, word)
        new = len(self.next)
        self.next.append({})
        self.length.append(self.length[last] + 1)
        self.link.append(0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            target = self.next[last][word]
            exact = self.length[target] == self.length[last] + 1
            self.link[new] = target if exact else self._clone(target, self.length[last] + 1, last, word)
        return new

    def _shorten(self, state: int) -> int:
        """The state of the last ``window`` words of a match that is at least so long."""
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def spans(self, text: list[bytes]) -> Iterator[tuple[int, int, set[str | None]]]:
        """Each occurrence of a window as (first word, end, items that hold it)."""
        numbers = np.fromiter((self.numbers.get(w, -1) for w in text), np.int64, len(text))
        edges = np.flatnonzero(np.diff(np.concatenate([[False], numbers >= 0, [False]]).astype(np.int8)))
        for start, end in edges.reshape(-1, 2).tolist():
            if end - start < self.shortest:
                continue  # too few known words in a row
            state = matched = 0
            for at, word in enumerate(numbers[start:end].tolist(), start + 1):
                while state and word not in self.next[state]:
                    state = self.link[state]
                    matched = self.length[state]
                if word in self.next[state]:
                    state, matched = self.next[state][word], matched + 1
                if matched >= self.window:
                    yield at - self.window, at, self.holders[self._shorten(state)]
                above = state if self.short else 0
                while above:
                    for size, name in self.short.get(above, ()):
                        if size <= matched:
                            yield at - size, at, {name}
                    above = self.link[above]


def matchers(benchmark: DataFrame, window: int, key: str, text: str) -> list[Broadcast]:
    """One pickled matcher for each block of items with about ``BLOCK_WORDS`` words.

    Tasks build them, each from one block; the driver holds one at a time while it passes them on.
    """
    items = benchmark.select(F.col(key).cast("string").alias("name"), F.col(text).cast("string").alias("text")).distinct()
    size = items.agg(F.sum(F.regexp_count("text", F.lit(r"[0-9A-Za-z\x{80}-\x{10FFFF}]+")))).first()[0]
    blocks = math.ceil((size or 0) / BLOCK_WORDS)
    if not blocks:
        return []

    def build(block: pa.Table) -> pa.Table:
        named = zip(block.column("name").to_pylist(), block.column("text").to_pylist())
        matcher = PassageMatcher([(name, words(item)) for name, item in named], window)
        return pa.table({"matcher": pa.array([pickle.dumps(matcher)], pa.binary())})

    dealt = items.withColumn("block", F.pmod(F.xxhash64("name", "text"), F.lit(blocks))).repartition(blocks, "block")
    built = cut_lineage(dealt.groupBy("block").applyInArrow(build, "matcher binary"))
    return [benchmark.sparkSession.sparkContext.broadcast(row.matcher) for row in built.toLocalIterator()]


@functools.lru_cache(maxsize=1)
def _load(block: Broadcast) -> PassageMatcher:
    """The matcher of a block, read from the worker's disk; only the last one stays in memory."""
    path = getattr(block, "_path", None)  # ``value`` would keep every block
    return pickle.loads(block.load_from_path(path) if path else block.value)


def find_overlap(docs: DataFrame, benchmark: DataFrame, window: int = 10, key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """Which words of each document lie in a window that a benchmark item has too.

    Returns ``key``, ``n_words``, ``n_hit``, ``n_items``, ``items_sha256`` (of the item ids, sorted
    as strings and joined by commas) and ``contaminated``, one row per input row.  Null and empty
    texts have no words; items without words match nothing; items that share an id count once, and
    those without id only in ``n_hit``.
    """
    source = docs.select(F.col(key).alias("_key"), F.col(text).cast("string").alias("_text"))
    kind = source.schema["_key"].dataType.simpleString()
    shared = matchers(benchmark, window, item_key, item_text)
    found = map_texts(source, functools.partial(_count_hits, shared), f"_key {kind}, n_words long, n_hit long, _items array<string>", "_text")
    items = F.array_sort("_items")
    return found.select(
        F.col("_key").alias(key),
        "n_words",
        "n_hit",
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def _count_hits(shared: list[Broadcast], batch: pa.RecordBatch) -> pa.RecordBatch:
    texts = [words(t) for t in batch.column("_text").to_pylist()]
    hits, items = _find_hits(shared, texts)
    arrays = [
        batch.column("_key"),
        pa.array([len(t) for t in texts], pa.int64()),
        pa.array([int(hits[i].sum()) if i in hits else 0 for i in range(len(texts))], pa.int64()),
        pa.array([list(items.get(i, set()) - {None}) for i in range(len(texts))], pa.list_(pa.string())),
    ]
    return pa.RecordBatch.from_arrays(arrays, ["_key", "n_words", "n_hit", "_items"])


def _find_hits(shared: list[Broadcast], texts: list[list[bytes]]) -> tuple[dict[int, np.ndarray], dict[int, set[str | None]]]:
    """Of each text with shared windows: its words in them, marked by 1 between two zeros, and the items that hold them."""
    hits, items = {}, {}
    for block in shared:
        matcher = _load(block)
        for i, text in enumerate(texts):
            for start, end, holders in matcher.spans(text):
                if i not in hits:
                    hits[i], items[i] = np.zeros(len(text) + 2, np.int8), set()
                hits[i][start + 1 : end + 1] = 1
                items[i] |= holders
    return hits, items


@any_columns("text")
def remove_overlap(docs: DataFrame, benchmark: DataFrame, window: int = 10, most_share: float = 0.5, text: str = "text", item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """The documents without benchmark passages; all columns stay as they are but ``text``.

    Runs of words that lie in shared windows are cut out, from their first word to their last, and
    a line break takes their place; this repeats until nothing matches.  A document with more than
    ``most_share`` of its words in such runs goes as a whole.  Null texts stay.  Each repetition
    looks at the whole benchmark, so the result does not depend on the number of its blocks.
    """
    shared = matchers(benchmark, window, item_key, item_text)
    return map_texts(docs, functools.partial(_cut_hits, shared, most_share, text), docs.schema, text)


def _cut_hits(shared: list[Broadcast], most_share: float, column: str, batch: pa.RecordBatch) -> pa.RecordBatch:
    texts = batch.column(column).to_pylist()
    total, cut, keep = {}, Counter(), [True] * len(texts)
    changed = [i for i, t in enumerate(texts) if t]
    while changed:
        found = [words(texts[i]) for i in changed]
        total = total or dict(zip(changed, map(len, found)))
        hits = {changed[at]: hit for at, hit in _find_hits(shared, found)[0].items()}
        for i, hit in hits.items():
            cut[i] += int(hit.sum())
            keep[i] = cut[i] <= most_share * total[i]
            if keep[i]:
                texts[i] = _without_hits(texts[i], hit)
        changed = [i for i in hits if keep[i]]
    at = batch.schema.get_field_index(column)
    field = batch.schema.field(at)
    return batch.set_column(at, field, pa.array(texts, field.type)).filter(pa.array(keep, pa.bool_()))


def _without_hits(text: str, hit: np.ndarray) -> str:
    """The text with a line break in place of each run of marked words."""
    raw = text.encode("utf-8")
    found = [m.span() for m in WORD.finditer(raw.lower())]
    kept, at = [], 0
    for a, b in np.flatnonzero(np.diff(hit)).reshape(-1, 2).tolist():
        kept.append(raw[at : found[a][0]])
        at = found[b - 1][1]
    return b"\n".join([*kept, raw[at:]]).decode("utf-8")
