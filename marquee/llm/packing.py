"""Packing tokenized documents into fixed-length training sequences by vector best fit."""

from __future__ import annotations

import math
import zlib
from array import array

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.batches import map_texts, strings
from marquee.llm.vocabulary import lower_words, tokenizer_path
from marquee.session import cut_lineage

END_ID = 1
#: Pieces that one task packs; each group leaves only its last few sequences partly empty.
GROUP_PIECES = 25_000


def best_fit(needs: np.ndarray, capacity: np.ndarray, weights: np.ndarray, rule: str = "norm") -> tuple[np.ndarray, np.ndarray]:
    """Place items with several needs each into as few bins as best fit finds.

    ``needs`` has one row per item and one column per resource; every bin has ``capacity`` of each.
    Items go in order of their first need, largest first.  Among the open bins with room for an
    item in every resource, ``rule`` "norm" takes the one whose weighted residual after placing it
    has the smallest norm, and "dot" the one whose residual has the largest weighted dot product
    with the item's needs.  Returns each item's bin and its first-resource offset in that bin.
    """
    share = (needs / capacity).T
    order = np.lexsort((np.arange(len(needs)), -needs[:, 0]))
    least = share[0].min(initial=1)
    bins, offsets = np.zeros(len(needs), np.int64), np.zeros(len(needs), np.int64)
    room, ids, n_open, n_bins = np.ones((len(capacity), 1024)), np.zeros(1024, np.int64), 0, 0
    tiny, used = 1e-9, np.flatnonzero(weights)
    for i in order:
        need = share[:, i]
        fits = room[0, :n_open] >= need[0] - tiny
        for have, want in zip(room[1:, :n_open], need[1:]):
            fits &= have >= want - tiny
        fits = np.flatnonzero(fits)
        if len(fits):
            if rule == "dot":
                score = -sum(weights[r] * need[r] * room[r, fits] for r in used)
            else:
                score = sum(weights[r] * (room[r, fits] - need[r]) ** 2 for r in used)
            at = fits[np.argmin(score)]
        else:
            if n_open == len(ids):
                room, ids = np.concatenate([room, np.ones_like(room)], axis=1), np.concatenate([ids, np.zeros_like(ids)])
            at, room[:, n_open], ids[n_open] = n_open, 1.0, n_bins
            n_open, n_bins = n_open + 1, n_bins + 1
        bins[i], offsets[i] = ids[at], round((1 - room[0, at]) * capacity[0])
        room[:, at] -= need
        if room[0, at] < least - tiny:  # nothing fits any more: the last open bin takes its place
            n_open -= 1
            room[:, at], ids[at] = room[:, n_open], ids[n_open]
    return bins, offsets


def token_pieces(docs: DataFrame, length: int, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of each document and an end token, cut into pieces of at most ``length``; the ids are kept as a CRC-32."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        end = array("I", [END_ID]).tobytes()
        rows, piece, start, size, crc = [], [], [], [], []
        for row, ids in enumerate(lower_words(tokenizer).encode(strings(batch, "_text"))):
            ids += end
            for k, at in enumerate(range(0, len(ids), 4 * length)):
                part = ids[at : at + 4 * length]
                rows.append(row)
                piece.append(k)
                start.append(at // 4)
                size.append(len(part) // 4)
                crc.append(zlib.crc32(part))
        arrays = [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32())]
        arrays += [pa.array(x, pa.int64()) for x in (start, size, crc)]
        return pa.RecordBatch.from_arrays(arrays, ["_key", "piece", "start", "length", "ids_crc32"])

    source = docs.select(F.col(key).alias("_key"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("_text"))
    kind = source.schema["_key"].dataType.simpleString()
    return map_texts(source, run, f"_key {kind}, piece int, start long, length long, ids_crc32 long", "_text")


def pack_documents(
    docs: DataFrame,
    length: int = 4096,
    most_documents: int | None = None,
    attention_cost: int | None = None,
    weights: tuple[float, float, float] = (1.0, 0.2, 0.2),
    rule: str = "norm",
    tokenizer: str | None = None,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Pack all documents into sequences of at most ``length`` tokens.

    A sequence has three capacities: tokens, documents (``most_documents``, default: as many as
    fit) and attention cost, the sum of squared piece lengths (``attention_cost``, default
    ``length`` squared).  ``weights`` and ``rule`` steer the choice among sequences with room
    (see ``best_fit``); no capacity is ever exceeded.  Only documents longer than ``length`` are
    cut.  Full pieces are sequences of their own.  The others are packed in groups of about
    ``GROUP_PIECES``, split by hash, so no task grows with the corpus.

    Returns one row per piece: ``key``, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id``, ``offset``.  A null or empty text is one piece that holds the end token;
    repeated rows are separate documents.
    """
    if (attention_cost or length**2) < length**2:
        raise ValueError("a full sequence of one document must fit the attention cost")
    pieces = cut_lineage(token_pieces(docs, length, tokenizer or tokenizer_path("word_bpe_49k.json"), key, text))
    groups = max(1, math.ceil(pieces.where(F.col("length") < length).count() / GROUP_PIECES))
    capacity = np.array([length, most_documents or length, attention_cost or length**2], float)
    parts = pieces.withColumn("_group", F.pmod(F.xxhash64("_key", "piece", "ids_crc32"), F.lit(groups)).cast("int"))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "ids_crc32", "_key", "piece"], ascending=False, kind="stable", ignore_index=True)
        size = group["length"].to_numpy(float)
        bins, offsets = best_fit(np.stack([size, np.ones_like(size), size**2], axis=1), capacity, np.array(weights), rule)
        group["sequence_id"] = bins * (2 * groups) + 2 * group["_group"]  # even; full pieces take odd numbers
        group["offset"] = offsets
        return group.drop(columns="_group")

    schema = pieces.schema.simpleString()[7:-1].replace(":", " ") + ", sequence_id long, offset long"
    packed = parts.where(F.col("length") < length).groupBy("_group").applyInPandas(pack, schema)
    full = pieces.where(F.col("length") == length).select(
        "*", (2 * F.monotonically_increasing_id() + 1).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    return packed.unionByName(full).withColumnRenamed("_key", key)
