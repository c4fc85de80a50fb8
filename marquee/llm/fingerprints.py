"""Document fingerprints as invertible Bloom lookup sketches of paragraph digests.

A fingerprint is a short row of cells; each digest is folded into three of them.  Subtracting two
fingerprints cancels what the documents share, and peeling the rest gives back exactly the digests
that differ.  If too many differ for the cells, both are built anew with at least four times as many.
"""

from __future__ import annotations

import base64
import hashlib
import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELLS = 24
#: A paragraph ends at a line break; sentences of a paragraph count on their own.
_BREAK = re.compile(r"\n+|(?<=[.!?])\s+")
_SPREAD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)[:, None]
_THIRDS = np.arange(3, dtype=np.uint64)[:, None]
_CHECK = np.uint64(0xD6E8FEB86659FD93)
_ALL = (1 << 64) - 1


def digests(text: str) -> np.ndarray:
    """Distinct 64-bit digests of the text's paragraphs, sorted."""
    parts = {p for p in _BREAK.split(text) if p}
    return np.array(sorted({xxhash.xxh64_intdigest(p.encode("utf-8", "replace")) for p in parts}), np.uint64)


def _check(keys: np.ndarray) -> np.ndarray:
    mixed = (keys ^ (keys >> np.uint64(29))) * _CHECK
    return mixed ^ (mixed >> np.uint64(32))


def _places(keys: np.ndarray, cells: int) -> np.ndarray:
    """Three different cells for each key, one in each third of the row: first those of the first third."""
    third = np.uint64(cells // 3)
    return (((keys * _SPREAD) >> np.uint64(33)) % third + third * _THIRDS).astype(np.int64).reshape(-1)


def sketch(keys: np.ndarray, cells: int = CELLS) -> np.ndarray:
    """Rows of counts, folded keys and folded checks; counts are kept modulo 2^64."""
    out = np.zeros((3, cells), np.uint64)
    at = _places(keys, cells)
    np.add.at(out[0], at, np.uint64(1))
    np.bitwise_xor.at(out[1], at, np.tile(keys, 3))
    np.bitwise_xor.at(out[2], at, np.tile(_check(keys), 3))
    return out


def peel(one: np.ndarray, other: np.ndarray) -> tuple[int, int] | None:
    """How many keys only the first and only the second sketch holds; None if they can't be recovered."""
    counts, keys, checks = (one[0] - other[0]).astype(np.int64).tolist(), *(one[1:] ^ other[1:]).tolist()
    third, first, second = len(counts) // 3, 0, 0
    spreads = [(k * third, int(spread)) for k, spread in enumerate(_SPREAD[:, 0])]
    pure = [at for at, count in enumerate(counts) if count in (1, -1)]
    while pure and first + second <= len(counts):
        at = pure.pop()
        key, check, count = keys[at], checks[at], counts[at]
        mixed = ((key ^ (key >> 29)) * int(_CHECK)) & _ALL
        if count not in (1, -1) or mixed ^ (mixed >> 32) != check:
            continue  # several keys are folded together here
        first, second = first + (count > 0), second + (count < 0)
        for base, spread in spreads:
            at = base + ((key * spread & _ALL) >> 33) % third
            counts[at] -= count
            keys[at] ^= key
            checks[at] ^= check
            if counts[at] in (1, -1):
                pure.append(at)
    return None if any(counts) or any(keys) else (first, second)


def likeness(a: np.ndarray, b: np.ndarray, sketch_a: np.ndarray, sketch_b: np.ndarray) -> float:
    """Shared paragraphs over all paragraphs of two documents, from their sketches; 1 if both are empty."""
    cells = sketch_a.shape[1]
    while (only := peel(sketch_a, sketch_b)) is None:
        cells = max(4 * cells, 3 * ((len(a) + len(b)) // 2))
        sketch_a, sketch_b = sketch(a, cells), sketch(b, cells)
    union = len(b) + only[0]
    return (len(a) - only[0]) / union if union else 1.0


def fingerprint(cells: np.ndarray) -> str:
    """The sketch as text: counts modulo 2^16, keys and 32 bits of the checks."""
    raw = cells[0].astype("<u2").tobytes() + cells[1].astype("<u8").tobytes() + cells[2].astype("<u4").tobytes()
    return base64.b64encode(raw).decode("ascii")


def with_neighbours(docs: DataFrame, parts: int) -> DataFrame:
    """Rows dealt into ranges of descending ``_key``, each range followed by the row that comes after it.

    Adds ``_part`` and ``_guest``; a guest row only serves as the last own row's successor.  The first
    row of all follows the last.  Only the range limits and one key per range reach the driver.
    """
    limits = sorted(set(docs.approxQuantile("_key", [i / parts for i in range(1, parts)], 0.1 / parts))) if parts > 1 else []
    part = F.size(F.filter(F.array(*map(F.lit, limits)), lambda x: x >= F.col("_key"))) if limits else F.lit(0)
    dealt = docs.withColumn("_part", F.when(F.col("_key").isNull(), len(limits) + 1).otherwise(part))
    heads = sorted((r[0], r[1]) for r in dealt.groupBy("_part").agg(F.max("_key")).collect())
    before = [(key, heads[i - 1][0]) for i, (_, key) in enumerate(heads)]
    guests = docs.sparkSession.createDataFrame(before, f"_head {docs.schema['_key'].dataType.simpleString()}, _before int")
    again = docs.join(F.broadcast(guests), F.col("_key").eqNullSafe(F.col("_head"))).select(*docs.columns, F.col("_before").alias("_part"), F.lit(True).alias("_guest"))
    return dealt.withColumn("_guest", F.lit(False)).unionByName(again)


def compare_with_edit(docs: DataFrame, parts: int | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every text and an edited version of it, and compare both and the next document.

    The next document has the next smaller numeric ``key`` (after the last: the first; rows with
    equal keys by descending text; null keys last).  The edited text swaps the last third of the
    characters for the first as many of the next document.  Returns ``key``, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next``
    (shared over all paragraphs), one row per input row.  Null texts count as empty.
    """
    parts = parts or 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    source = docs.select(F.col(key).alias("_key"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("_text"))
    rows = with_neighbours(source, parts).repartition(parts, "_part").sortWithinPartitions("_part", "_guest", F.desc_nulls_last("_key"), F.desc("_text"))
    kind = source.schema["_key"].dataType.simpleString()
    schema = f"_key {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return rows.mapInArrow(_compare, schema).withColumnRenamed("_key", key)


def _compare(batches):
    names = ["_key", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    current = None
    for batch in batches:
        out, kind = [], batch.schema.field("_key").type
        for at in range(batch.num_rows):
            key, text, part, guest = (batch.column(c)[at].as_py() for c in ("_key", "_text", "_part", "_guest"))
            own = digests(text)
            row = (key, text, part, guest, own, sketch(own))
            if current and current[2] == part and not current[3]:
                out.append(_row(current, row))
            current = row
        columns = list(zip(*out)) or [()] * len(names)
        kinds = [kind, pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def _row(current: tuple, after: tuple) -> tuple:
    key, text, _, _, own, cells = current
    third = len(text) // 3
    edited = text[: len(text) - third] + after[1][:third]
    new = digests(edited)
    new_cells = sketch(new)
    return (
        key,
        len(text),
        hashlib.sha256(edited.encode("utf-8")).hexdigest(),
        fingerprint(cells),
        fingerprint(new_cells),
        likeness(own, new, cells, new_cells),
        likeness(own, after[4], cells, after[5]),
    )
