"""Near-duplicate documents by compressed minimum hashes, confirmed on full shingle sets.

Texts with equal words are one node.  Registers (see ``shingles``) are banded; nodes that share a
band's bucket are candidates.  Each is first compared with the bucket's representative: a
collision-corrected estimate drops clear misses and the full sets confirm the rest.  Where a bucket
still holds several components, its members are compared with each other in bounded blocks, so no
link within a bucket is lost and no list of all pairs is ever made.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.batches import any_columns, map_texts, strings
from marquee.llm.components import components
from marquee.llm.shingles import REGISTERS, estimate, registers, shingle_sets, split_words
from marquee.llm.skew import join_evenly
from marquee.session import cut_lineage

#: 20 bands of 3 registers miss a pair of similarity 0.8 once in two million.
ROWS = 3
BANDS = REGISTERS // ROWS
#: An estimate may fall short of the threshold by five standard errors.
SLACK = 5
#: Members of one block when a bucket's members are compared with each other.
BLOCK = 1000


def _signatures(docs: DataFrame, words: int) -> DataFrame:
    """``_key``, ``_hash``, ``_set`` (hash of the word sequence), ``n_shingles`` and ``_registers`` of every row."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [split_words(t) for t in strings(batch, "_text")]
        sets = shingle_sets(texts, words)
        full = [s for s in sets if len(s)]
        rows = iter(registers(full)) if full else iter(())
        arrays = [
            batch.column("_key"),
            batch.column("_hash"),
            pa.array([xxhash.xxh128_digest(b" ".join(t)) for t in texts], pa.binary()),
            pa.array([len(s) for s in sets], pa.int64()),
            pa.array([next(rows).tobytes() if len(s) else None for s in sets], pa.binary()),
        ]
        return pa.RecordBatch.from_arrays(arrays, ["_key", "_hash", "_set", "n_shingles", "_registers"])

    kind = docs.schema["_key"].dataType.simpleString()
    return map_texts(docs, run, f"_key {kind}, _hash long, _set binary, n_shingles long, _registers binary", "_text")


def _full_sets(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """``_set`` and its shingles as bytes, for the nodes in ``wanted``, each read from one document."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = shingle_sets([split_words(t) for t in strings(batch, "_text")], words)
        return pa.RecordBatch.from_arrays([batch.column("_set"), pa.array([s.tobytes() for s in sets], pa.binary())], ["_set", "_shingles"])

    same = F.col("d._key").eqNullSafe(F.col("w._key")) & (F.col("d._hash") == F.col("w._hash"))
    texts = docs.alias("d").join(wanted.alias("w"), same).select("_set", "_text").dropDuplicates(["_set"])
    return map_texts(texts, run, "_set binary, _shingles binary", "_text")


def _similar(a: bytes, b: bytes, percent: int) -> bool:
    x, y = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
    shared = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * shared >= percent * (len(x) + len(y) - shared)


def _confirmed(pairs: DataFrame, nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose full sets are similar enough."""
    wanted = percent / 100
    least = wanted - SLACK * (wanted * (1 - wanted) / REGISTERS) ** 0.5

    def plausible(batches):
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, REGISTERS) for c in ("ra", "rb"))
            yield batch.select(["a", "b"]).filter(pa.array(estimate(a, b) >= least))

    def confirm(batches):
        for batch in batches:
            a, b = batch.column("sa").to_pylist(), batch.column("sb").to_pylist()
            yield batch.select(["a", "b"]).filter(pa.array([_similar(x, y, percent) for x, y in zip(a, b)], pa.bool_()))

    side = lambda table, node, column, name: table.select(F.col("_set").alias(node), F.col(column).alias(name))
    signed = pairs.join(side(nodes, "a", "_registers", "ra"), "a").join(side(nodes, "b", "_registers", "rb"), "b")
    likely = signed.mapInArrow(plausible, "a binary, b binary")
    return likely.join(side(sets, "a", "_shingles", "sa"), "a").join(side(sets, "b", "_shingles", "sb"), "b").mapInArrow(confirm, "a binary, b binary")


def block_links(group: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links between members of one block that are in different components (column ``_root``) so far."""
    names, parts = np.unique(group["_root"].to_numpy(), return_inverse=True)
    sets = [np.frombuffer(s, np.uint64) for s in group["_shingles"]]
    sizes = np.array([len(s) for s in sets])
    _, numbers = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    held, out = np.zeros(numbers.max() + 1, np.int32), []
    largest = np.bincount(parts, minlength=len(names)).argmax()
    for at in np.flatnonzero(parts != largest):  # a link has at most one end in the largest
        own = numbers[starts[at] : starts[at] + sizes[at]]
        held[own] = 1
        shared = np.add.reduceat(held[numbers], starts)
        held[own] = 0
        linked = (100 * shared >= percent * (sizes + sizes[at] - shared)) & (parts != parts[at])
        _, first = np.unique(parts[linked], return_index=True)  # one link joins two components
        out += [(group["_set"].iloc[at], group["_set"].iloc[other]) for other in np.flatnonzero(linked)[first]]
    return pd.DataFrame(out, columns=["a", "b"])


def _links_in_buckets(members: DataFrame, roots: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links that comparing with representatives alone would miss."""
    known = roots.select(F.col("node").alias("_set"), F.col("root").alias("_root"))
    labelled = members.where("n > 2").join(known, "_set", "left").withColumn("_root", F.coalesce("_root", "_set"))
    mixed = labelled.groupBy("band").agg(F.min("_root").alias("lo"), F.max("_root").alias("hi")).where("lo <> hi").select("band")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("_set"), blocks).cast("int")
    rows = labelled.join(mixed, "band").withColumn("_own", own).withColumn("_other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    rows = rows.select("band", F.least("_own", "_other").alias("x"), F.greatest("_own", "_other").alias("y"), "_set", "_root").join(sets, "_set")
    return rows.groupBy("band", "x", "y").applyInPandas(lambda group: block_links(group, percent), "a binary, b binary")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose sets of ``words``-word shingles are similar by ``percent`` or more.

    Links join 100 * shared shingles >= ``percent`` * shingles of both; groups are their connected
    components.  Returns ``key``, ``_hash`` (of the text), ``n_shingles``, ``component_id`` (the
    smallest key of the group) and ``kept`` (the row has that key), one row per input row.  A text
    of fewer words is one shingle; null and empty texts have none and stand alone.  Rows with equal
    keys but different texts are different documents.
    """
    source = docs.select(F.col(key).alias("_key"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("_text")).withColumn("_hash", F.xxhash64("_text"))
    rows = cut_lineage(_signatures(source, words))
    picked = rows.where("n_shingles > 0").groupBy("_set").agg(F.min(F.struct("_key", "_hash", "_registers")).alias("r"))
    nodes = cut_lineage(picked.select("_set", "r.*"))
    width = 2 * ROWS
    bands = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda k: F.xxhash64(k, F.substring(F.col("_registers"), k * width + 1, F.lit(width))))
    banded = nodes.select("_set", F.explode(bands).alias("band"))
    shared = cut_lineage(banded.groupBy("band").agg(F.min("_set").alias("_first"), F.count("*").alias("n")).where("n > 1"))
    members = cut_lineage(join_evenly(banded, shared, "band", "n", "_set"))
    sets = cut_lineage(_full_sets(source, members.select("_set").distinct().join(nodes, "_set").select("_set", "_key", "_hash"), words))
    pairs = members.where("_set <> _first").select(F.col("_set").alias("a"), F.col("_first").alias("b")).distinct()
    links = cut_lineage(_confirmed(pairs, nodes, sets, percent))
    more = cut_lineage(_links_in_buckets(members, components(links), sets, percent))
    roots = components(links.unionByName(more)).select(F.col("node").alias("_set"), F.col("root").alias("_root"))
    rooted = nodes.join(roots, "_set", "left").select("_set", "_key", F.coalesce("_root", "_set").alias("_root"))
    smallest = rooted.groupBy("_root").agg(F.min("_key").alias("component_id"))
    groups = rooted.join(smallest, "_root").select("_set", "component_id")
    found = rows.join(groups, "_set", "left")
    alone = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("_key"))
    return found.select(F.col("_key").alias(key), "_hash", "n_shingles", alone.alias("component_id"), F.col("_key").eqNullSafe(alone).alias("kept"))


@any_columns("key", "text")
def keep_one_of_each(docs: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without near copies: of each group only the one with the smallest key, columns unchanged.

    Rows that repeat with the same key and text leave one.
    """
    kept = near_duplicates(docs, words, percent, key, text).where("kept").select(F.col(key).alias("_key"), F.col("_hash").alias("_kept"))
    rows = docs.withColumn("_hash", F.xxhash64(F.coalesce(F.col(text).cast("string"), F.lit(""))))
    same = F.col(key).eqNullSafe(F.col("_key")) & (F.col("_hash") == F.col("_kept"))
    return rows.join(kept, same, "left_semi").dropDuplicates([key, "_hash"]).select(*docs.columns)
