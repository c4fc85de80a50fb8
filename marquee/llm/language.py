"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads a text's UTF-8 bytes in steps of four, forwards and backwards, and labels every
step; a document's probabilities are the mean over its steps.  Long texts are read as segments side
by side.  Training is plain backpropagation through time in NumPy.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.batches import any_columns, map_texts, strings
from marquee.llm.samples import held_out, per_label, window

STEP, STEPS, HIDDEN = 4, 32, 8
SEGMENT = STEP * STEPS
UNKNOWN = "und"


def segments(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts cut into zero-padded segments: byte matrix, the text of each, its steps in use."""
    sizes = np.array([len(t) for t in texts], np.int64)
    counts = -(-sizes // SEGMENT)
    owner = np.repeat(np.arange(len(texts)), counts)
    data = np.zeros(int(counts.sum()) * SEGMENT, np.uint8)
    at = (np.cumsum(counts) - counts) * SEGMENT
    for start, text in zip(at.tolist(), texts):
        data[start : start + len(text)] = np.frombuffer(text, np.uint8)
    left = np.repeat(sizes, counts) - (np.arange(len(owner)) * SEGMENT - np.repeat(at, counts))
    return data.reshape(-1, SEGMENT), owner, np.minimum(STEPS, -(-left // STEP))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class Network:
    """Weights and passes.  Per direction: byte tables, recurrent weights and biases of the three gates."""

    def __init__(self, languages: list[str], seed: int = 0):
        rng, h = np.random.default_rng(seed), HIDDEN
        self.languages = languages
        draw = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
        self.weights = {}
        for d in "fb":
            self.weights |= {f"in_{d}": draw(STEP * 256, 3 * h), f"gates_{d}": draw(h, 2 * h), f"new_{d}": draw(h, h), f"out_{d}": draw(h, len(languages))}
        self.weights["bias"] = np.zeros(len(languages), np.float32)

    def forward(self, data: np.ndarray, keep: bool = False) -> tuple[np.ndarray, dict]:
        """Logits of every step, as (step, segment, language); with ``keep`` also what training needs."""
        n, h, w = len(data), HIDDEN, self.weights
        index = data.reshape(n, STEPS, STEP).transpose(1, 2, 0) + 256 * np.arange(STEP)[:, None]
        logits = np.zeros((STEPS, n, len(self.languages)), np.float32) + w["bias"]
        kept = {}
        for d in "fb":
            state, trace = np.zeros((n, h), np.float32), []
            table, gates, new = w[f"in_{d}"], w[f"gates_{d}"], w[f"new_{d}"]
            for t in range(STEPS) if d == "f" else reversed(range(STEPS)):
                x = table[index[t, 0]]
                for k in range(1, STEP):
                    x += table[index[t, k]]
                zr = _sigmoid(x[:, : 2 * h] + state @ gates)
                z, r = zr[:, :h], zr[:, h:]
                gated = r * state
                c = np.tanh(x[:, 2 * h :] + gated @ new)
                before, state = state, c + z * (state - c)
                if keep:
                    trace.append((t, before, z, r, gated, c, state))
                logits[t] += state @ w[f"out_{d}"]
            kept[d] = trace
        return logits, kept | {"index": index}

    def gradients(self, data: np.ndarray, label: np.ndarray, used: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean loss over the steps in use, and its gradients by backpropagation through time."""
        logits, kept = self.forward(data, keep=True)
        p = np.exp(logits - logits.max(axis=2, keepdims=True))
        p /= p.sum(axis=2, keepdims=True)
        mask = (np.arange(STEPS)[:, None] < used).astype(np.float32) / used.sum()
        loss = -(np.log(p[:, np.arange(len(data)), label] + 1e-9) * mask).sum()
        p[:, np.arange(len(data)), label] -= 1
        error, h, w = p * mask[:, :, None], HIDDEN, self.weights
        out = {k: np.zeros_like(v) for k, v in w.items()}
        out["bias"] = error.sum(axis=(0, 1))
        order = np.argsort(kept["index"], axis=None, kind="stable")
        table_rows, firsts = np.unique(kept["index"].reshape(-1)[order], return_index=True)
        place = (order // (STEP * len(data))) * len(data) + order % len(data)  # step and segment of each byte, by table row
        for d in "fb":
            later, to_inputs = np.zeros((len(data), h), np.float32), np.zeros((STEPS, len(data), 3 * h), np.float32)
            for t, before, z, r, gated, c, state in reversed(kept[d]):
                out[f"out_{d}"] += state.T @ error[t]
                later = later + error[t] @ w[f"out_{d}"].T
                to_c = later * (1 - z) * (1 - c * c)
                to_gated = to_c @ w[f"new_{d}"].T
                to_zr = np.concatenate([later * (before - c) * z * (1 - z), to_gated * before * r * (1 - r)], axis=1)
                out[f"new_{d}"] += gated.T @ to_c
                out[f"gates_{d}"] += before.T @ to_zr
                to_inputs[t, :, : 2 * h], to_inputs[t, :, 2 * h :] = to_zr, to_c
                later = later * z + to_gated * r + to_zr @ w[f"gates_{d}"].T
            out[f"in_{d}"][table_rows] = np.add.reduceat(to_inputs.reshape(-1, 3 * h)[place], firsts)
        return float(loss), out

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Language probabilities of each text: the mean over its steps; zeros for an empty text."""
        data, owner, used = segments(texts)
        total = np.zeros((len(texts), len(self.languages)))
        if not self.languages:
            return total
        for a in range(0, len(data), 2048):
            logits, _ = self.forward(data[a : a + 2048])
            p = np.exp(logits - logits.max(axis=2, keepdims=True))
            p *= ((np.arange(STEPS)[:, None] < used[a : a + 2048]) / p.sum(axis=2))[:, :, None]
            np.add.at(total, owner[a : a + 2048], p.sum(axis=0))
        return total / np.maximum(total.sum(axis=1, keepdims=True), 1e-9)


def train(texts: list[str], labels: list[str], turns: int = 250, batch: int = 192, rate: float = 0.01, seed: int = 0) -> Network:
    """A network fitted to labelled texts with the Adam rule; every language is drawn equally often."""
    languages = sorted(set(labels))
    net = Network(languages, seed)
    data, owner, used = segments([t.encode("utf-8", "replace") for t in texts])
    label = np.array([languages.index(x) for x in labels], np.int64)[owner]
    rows = [np.flatnonzero(label == k) for k in range(len(languages))]
    rows = [r for r in rows if len(r)]
    if not rows:
        return net
    rng = np.random.default_rng(seed)
    first, second = ({k: np.zeros_like(v) for k, v in net.weights.items()} for _ in range(2))
    for turn in range(1, turns + 1):
        pick = np.concatenate([rng.choice(r, -(-batch // len(rows))) for r in rows])
        _, gradient = net.gradients(data[pick], label[pick], used[pick])
        step = rate * min(1.0, 2 * (1 - turn / (turns + 1)))
        for k, g in gradient.items():
            first[k] += 0.1 * (g - first[k])
            second[k] += 0.01 * (g * g - second[k])
            net.weights[k] -= step * (first[k] / (1 - 0.9**turn)) / (np.sqrt(second[k] / (1 - 0.99**turn)) + 1e-8)
    return net


def _learn(docs: DataFrame, sample: int, sample_chars: int, key: str, text: str, lang: str) -> Network:
    known = docs.where(~held_out(F.col(key))).select(F.col(lang).cast("string").alias("_lang"), window(F.col(text).cast("string"), sample_chars).alias("_text"))
    rows = per_label(known.where("_lang is not null and _text rlike '\\\\p{L}'"), "_lang", "_text", sample).collect()
    rows.sort()
    return train([r[1] for r in rows], [r[0] for r in rows])


def _predict(net, batch: pa.RecordBatch, text: str) -> tuple[list[str], np.ndarray]:
    texts = strings(batch, text)
    p = net.value.probabilities([t.encode("utf-8", "replace") for t in texts])
    if not p.shape[1]:
        return [UNKNOWN] * len(texts), np.zeros(len(texts))
    spoken = [any(map(str.isalpha, t)) for t in texts]
    best = p.argmax(axis=1)
    return [net.value.languages[k] if ok else UNKNOWN for k, ok in zip(best, spoken)], np.where(spoken, p.max(axis=1), 0.0)


def identify_language(docs: DataFrame, sample: int = 250, sample_chars: int = 1024, key: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """The language of every whole text, learned from the rows of ``docs`` that name one.

    The network learns from at most ``sample`` texts of each language outside the held-out fold, and
    from ``sample_chars`` characters of a longer one.  Returns ``key``, ``held_out``, ``lang_pred``
    and ``score`` (its probability), one row per input row.  A null text, one without a letter, or
    a table without any named language gives ``und`` with score 0.
    """
    net = docs.sparkSession.sparkContext.broadcast(_learn(docs, sample, sample_chars, key, text, lang))

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        names, score = _predict(net, batch, "_text")
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(score)], ["_key", "lang_pred", "score"])

    source = docs.select(F.col(key).alias("_key"), F.col(text).cast("string").alias("_text"))
    found = map_texts(source, run, f"_key {source.schema['_key'].dataType.simpleString()}, lang_pred string, score double", "_text")
    return found.select(F.col("_key").alias(key), held_out(F.col("_key")).alias("held_out"), "lang_pred", "score")


@any_columns("key", "text", "lang")
def keep_identified(docs: DataFrame, least_score: float = 0.3, sample: int = 250, sample_chars: int = 1024, key: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """The documents whose language is found with a probability of ``least_score`` or more, columns unchanged.

    Null texts and those without a letter have no language and go.
    """
    net = docs.sparkSession.sparkContext.broadcast(_learn(docs, sample, sample_chars, key, text, lang))

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        names, score = _predict(net, batch, text)
        return batch.filter(pa.array([n != UNKNOWN and s >= least_score for n, s in zip(names, score)], pa.bool_()))

    return map_texts(docs, run, docs.schema, text)
