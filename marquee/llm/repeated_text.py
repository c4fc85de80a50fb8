"""Removing every passage that occurs more than once in a corpus, to the byte.

All strings of a fixed length that occur twice go.  Each string belongs to an anchor (see
``suffixes``); only anchors found more than once can hide a repeat, so only the text around those is
moved.  There the suffixes are sorted by hashed comparison, neighbours with a long enough common
beginning are repeats, and their bytes are compared before they count.  Anchors of very common
passages are split into blocks; strings that stay single in their block meet again by digest.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.batches import map_texts
from marquee.llm.skew import join_evenly
from marquee.llm.suffixes import Prefixes, anchors, sort_suffixes
from marquee.session import scratch_path

#: Snippets that are sorted together; also the largest block of one anchor.
BLOCK = 2000
#: Bytes of one text that are looked at together; the next part overlaps.
PART = 4 << 20


def _saved(df: DataFrame) -> DataFrame:
    """``df`` written to the shared scratch folder and read back; compressed, unlike a checkpoint."""
    path = scratch_path(df.sparkSession, "repeated-text")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def _anchor_rows(docs: DataFrame, length: int) -> DataFrame:
    """``_anchor``, ``_row`` and ``_place`` of every anchor.

    ``_place`` holds three numbers: the first start of the anchor's strings, how many more starts
    follow, and how far behind the first start the anchor lies (16 bits each for the last two).
    """

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = []
        for row, text in zip(batch.column("_row").to_pylist(), batch.column("_bytes").to_pylist()):
            for at in range(0, max(1, len(text) - length + 1), PART):
                part = np.frombuffer(text, np.uint8)[at : at + PART + length - 1]
                if len(part) >= length:
                    grams, place, first, last = anchors(part, length)
                    found.append((grams.view(np.int64), np.full(len(grams), row), (first + at << 32) + (last - first << 16) + place - first))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["_anchor", "_row", "_place"])

    return map_texts(docs.select("_row", "_bytes"), run, "_anchor long, _row long, _place long", "_bytes")


def repeats(group: pd.DataFrame, length: int) -> pd.DataFrame:
    """Repeated strings among snippets: ``_row``, ``_id`` and the bytes ``_start`` to ``_end`` that they cover.

    Where the snippets' anchor is split over several blocks (``_split``), each different string also
    comes once with its digest, to be matched with the other blocks.
    """
    ids, snippets = pd.factorize(group["_snippet"])
    sizes = np.array([len(s) for s in snippets], np.int64)
    strings, base = sizes - length + 1, np.cumsum(sizes) - sizes
    text = Prefixes(np.frombuffer(b"".join(snippets), np.uint8))
    _, lead = np.unique(ids, return_index=True)
    owner = np.repeat(np.arange(len(sizes)), strings)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(strings) - strings, strings)
    # equal strings have the same anchor at the same distance, so only those are compared
    distance = offset - group["_lead"].to_numpy()[lead][owner]
    _, anchor = np.unique(group["_anchor"].to_numpy()[lead], return_inverse=True)
    classes = anchor[owner] * (4 * length) + distance + 2 * length
    order = np.argsort(classes, kind="stable")
    classes = classes[order]
    starts = sort_suffixes(text, (base[owner] + offset)[order], classes, length)
    near = np.flatnonzero(classes[1:] == classes[:-1])
    near = near[text.common(starts[near], starts[near + 1], length) == length]
    view = np.lib.stride_tricks.sliding_window_view(text.data, length)
    equal = [(view[starts[p]] == view[starts[p + 1]]).all(axis=1) for p in np.array_split(near, len(near) // 10_000 + 1)]
    near = near[np.concatenate(equal)]
    repeated = np.zeros(len(text.data) + 1, bool)
    repeated[starts[near]] = repeated[starts[near + 1]] = True
    several = np.bincount(ids, minlength=len(sizes)) > 1
    out, runs = [], []
    for k, (at, count) in enumerate(zip(base.tolist(), strings.tolist())):
        flags = np.ones(count, np.int8) if several[k] else repeated[at : at + count].astype(np.int8)
        runs.append(np.flatnonzero(np.diff(flags, prepend=0, append=0)).reshape(-1, 2).tolist())
    rows = list(zip(ids.tolist(), group["_row"].tolist(), group["_id"].tolist(), group["_first"].tolist()))
    for k, row, text_id, first in rows:
        out += [(row, text_id, first + a, first + b - 1 + length, None) for a, b in runs[k]]
    if group["_split"].any():
        new = np.ones(len(starts), bool)
        new[near + 1] = False
        member = {k: (row, text_id, first) for k, row, text_id, first in rows}
        for at in starts[new].tolist():
            k = int(np.searchsorted(base, at, side="right")) - 1
            row, text_id, first = member[k]
            begin = first + at - int(base[k])
            out.append((row, text_id, begin, begin + length, xxhash.xxh3_128_digest(view[at].tobytes())))
    return pd.DataFrame(out, columns=["_row", "_id", "_start", "_end", "_digest"])


def _shared_texts(source: DataFrame, rows: DataFrame, length: int) -> DataFrame:
    """``source`` rows that hold anchors found more than once, with these; one text stands for all its copies."""
    found = _anchor_rows(source, length)
    common = _saved(found.groupBy("_anchor").agg(F.count("*").alias("_n")).where("_n > 1"))
    shared = join_evenly(found, common, "_anchor", "_n", "_row").drop("_n")
    shared = _saved(shared.join(rows.select("_row").distinct(), "_row", "left_semi"))
    again = _saved(shared.groupBy("_anchor").agg(F.count("*").alias("_n")).where("_n > 1"))
    places = join_evenly(shared, again, "_anchor", "_n", "_row").groupBy("_row").agg(F.collect_list(F.struct("_anchor", "_n", "_place")).alias("_places"))
    return _saved(source.join(places, "_row"))


def _repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """``_row``, ``_id``, ``_start``, ``_end`` of the repeats in the result of ``_shared_texts``."""
    snippet = f"substring(_bytes, int(_place >> 32) + 1, int((_place >> 16) & 65535) + {length})"
    snippets = texts.select("_row", "_id", "_bytes", F.inline("_places")).select(
        "_row", "_id", "_anchor", "_n", F.expr("_place >> 32").alias("_first"), F.expr("_place & 65535").alias("_lead"), F.expr(snippet).alias("_snippet")
    )
    tasks = max(1, texts.agg(F.sum(F.size("_places"))).first()[0] or 0) // BLOCK + 1
    block = F.pmod(F.xxhash64("_row", "_first"), F.ceil(F.col("_n") / BLOCK))
    task = F.when(F.col("_n") > BLOCK, F.xxhash64("_anchor", block)).otherwise(F.pmod("_anchor", F.lit(tasks)))
    dealt = snippets.withColumn("_task", task).withColumn("_split", F.col("_n") > BLOCK).drop("_n")
    schema = "_row long, _id binary, _start long, _end long, _digest binary"
    spans = _saved(dealt.groupBy("_task").applyInPandas(lambda group: repeats(group, length), schema))
    strings = spans.where("_digest is not null")
    met = strings.groupBy("_digest").agg(F.count("*").alias("_n")).where("_n > 1").select("_digest")
    return spans.where("_digest is null").unionByName(strings.join(met, "_digest", "left_semi")).drop("_digest")


def _cut(batch: pa.RecordBatch) -> pa.RecordBatch:
    out = []
    for text, spans in zip(batch.column("_bytes").to_pylist(), batch.column("_spans").to_pylist()):
        runs, kept, at = [], hashlib.sha256(), 0
        for start, end in sorted((s["_start"], s["_end"]) for s in spans):
            if runs and start <= runs[-1][1]:
                runs[-1][1] = max(end, runs[-1][1])
            else:
                runs.append([start, end])
        for start, end in runs:
            kept.update(text[at:start])
            at = end
        kept.update(text[at:])
        out.append((sum(b - a for a, b in runs), len(runs), kept.hexdigest(), runs))
    columns = list(zip(*out)) or [()] * 4
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.list_(pa.list_(pa.int64()))]
    arrays = [batch.column("_row"), batch.column("_id"), *(pa.array(c, k) for c, k in zip(columns, kinds))]
    return pa.RecordBatch.from_arrays(arrays, ["_row", "_id", "n_removed", "n_spans", "kept_sha256", "removed"])


def remove_repeats(docs: DataFrame, length: int = 200, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts somewhere else.

    Texts are UTF-8 bytes and null is empty; both occurrences go, overlapping ones too, and strings
    never cross texts.  Returns ``key``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs),
    ``kept_sha256`` and ``removed`` (start and end of each run), one row per input row.  Repeated
    rows are copies of each other.
    """
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    source = docs.select(F.col(key).alias("_key"), F.encode(body, "utf-8").alias("_bytes")).withColumn("_sha", F.sha2("_bytes", 256))
    source = source.withColumns({"_row": F.xxhash64("_key", "_sha"), "_id": F.unhex(F.substring("_sha", 1, 32))})
    rows = _saved(source.select("_key", "_row", "_id", "_sha", F.octet_length("_bytes").cast("long").alias("n_bytes")))
    copies = rows.groupBy("_id").agg(F.min("_row").alias("_row"), F.count("*").alias("_copies"))
    texts = _shared_texts(source.select("_row", "_id", "_bytes"), copies, length)
    lists = _repeated_spans(texts, length).groupBy("_row", "_id").agg(F.collect_list(F.struct("_start", "_end")).alias("_spans"))
    single = lists.join(copies.where("_copies = 1").select("_row", "_id"), ["_row", "_id"], "left_semi")
    schema = "_row long, _id binary, n_removed long, n_spans long, kept_sha256 string, removed array<array<bigint>>"
    cut = map_texts(texts.drop("_places").join(single, ["_row", "_id"]), _cut, schema, "_bytes")
    copied = (F.col("_copies") > 1) & (F.col("n_bytes") >= length)
    whole = F.array(F.array(F.lit(0).cast("long"), F.col("n_bytes")))
    pick = lambda all_, column, none: F.when(copied, all_).otherwise(F.coalesce(column, none))
    return rows.join(copies.select("_id", "_copies"), "_id").join(cut, ["_row", "_id"], "left").select(
        F.col("_key").alias(key),
        "n_bytes",
        pick(F.col("n_bytes"), "n_removed", F.lit(0)).alias("n_removed"),
        pick(F.lit(1), "n_spans", F.lit(0)).cast("long").alias("n_spans"),
        pick(F.sha2(F.lit(b""), 256), "kept_sha256", F.col("_sha")).alias("kept_sha256"),
        pick(whole, "removed", F.array().cast("array<array<bigint>>")).alias("removed"),
    )
