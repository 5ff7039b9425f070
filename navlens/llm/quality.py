"""Quality of whole texts by a small convolutional network over their bytes.

Learned filters slide over every byte of a text. Their responses are max-pooled
in chunks that overlap by half; a hidden layer reads each chunk, and the largest
and the mean hidden values over all chunks give one probability. Chunks without
variety, as in repeated words, excite few filters, so the pooled responses show
both what a text holds and what it lacks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navlens.llm.sampling import labelled_sample
from navlens.llm.words import computed_once, slices

WIDTH = 6
HALF = 21 * WIDTH
CODE = 8
TRAINING_ROWS = 1000
TRAINING_CHARS = 20_000


def _byte_codes() -> np.ndarray:
    """A fixed code per byte: its kind, then random signs that tell characters apart."""
    codes = np.zeros((256, CODE), np.float32)
    codes[:, 5:] = np.random.default_rng(7).choice([-1.0, 1.0], (256, CODE - 5))
    for b in range(256):
        c = chr(b)
        kind = 0 if b >= 128 or c.islower() else 1 if c.isupper() else 2 if c.isspace() else 3 if c in ".,'" else 4
        codes[b, kind] = 1.0
    codes[0] = 0.0
    return codes


BYTE_CODES = _byte_codes()


def _layout(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts one after another, each filled up with zeros to whole half-chunks; the first half-chunk of each."""
    sizes = np.diff(offsets)
    halves = np.maximum(2, -(-(sizes + WIDTH) // HALF))
    first = np.concatenate([[0], np.cumsum(halves)])
    buffer = np.zeros(first[-1] * HALF + WIDTH, np.uint8)
    for i, a in enumerate(offsets[:-1].tolist()):
        start = first[i] * HALF
        buffer[start:start + sizes[i]] = data[a:a + sizes[i]]
    return buffer, first


class ByteNetwork:
    """Filters, hidden layer and output weights."""

    def __init__(self, filters: int = 32, hidden: int = 16, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.weights = {
            "filters": rng.normal(0, 0.3, (WIDTH * CODE, filters)),
            "bias": np.zeros(filters),
            "mix": rng.normal(0, filters ** -0.5, (filters, hidden)),
            "mix_bias": np.full(hidden, 0.1),
            "out": rng.normal(0, 0.1, 2 * hidden),
            "out_bias": np.zeros(1),
        }
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}
        self.trained = False  # whether it has seen texts of both labels

    def pooled(self, buffer: np.ndarray) -> np.ndarray:
        """Largest response of each filter in each half-chunk, over windows that begin at every byte."""
        codes = BYTE_CODES[buffer].ravel()
        windows = (len(buffer) - WIDTH) // WIDTH
        best = None
        for shift in range(WIDTH):
            part = codes[shift * CODE:][:windows * WIDTH * CODE].reshape(windows, WIDTH * CODE)
            top = (part @ self.weights["filters"]).reshape(-1, HALF // WIDTH, self.weights["bias"].size).max(axis=1)
            best = top if best is None else np.maximum(best, top, out=best)
        return best

    def _head(self, half: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        """From pooled half-chunks to probabilities; keeps what the gradients need."""
        w = self.weights
        begin = np.delete(np.arange(len(half)), first[1:] - 1)  # a chunk is two neighbouring halves of one text
        starts = first[:-1] - np.arange(len(first) - 1)
        chunk = np.maximum(half[begin], half[begin + 1])
        active = np.maximum(chunk + w["bias"], 0)
        hidden = np.maximum(active @ w["mix"] + w["mix_bias"], 0)
        count = np.diff(np.append(starts, len(begin)))[:, None].astype(np.float32)
        pooled = np.hstack([np.maximum.reduceat(hidden, starts), np.add.reduceat(hidden, starts) / count])
        odds = np.clip(pooled @ w["out"] + w["out_bias"], -30, 30)
        return {"begin": begin, "starts": starts, "count": count, "active": active, "hidden": hidden,
                "pooled": pooled, "p": 1 / (1 + np.exp(-odds))}

    def predict(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        buffer, first = _layout(data, offsets)
        return self._head(self.pooled(buffer), first)["p"]

    def gradients(self, data: np.ndarray, offsets: np.ndarray, wanted: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss over some texts."""
        w = self.weights
        buffer, first = _layout(data, offsets)
        codes = BYTE_CODES[buffer].ravel()
        windows = np.lib.stride_tricks.as_strided(codes, (len(buffer) - WIDTH, WIDTH * CODE), (4 * CODE, 4), writeable=False)
        response = (windows @ w["filters"]).reshape(-1, HALF, w["bias"].size)
        where = response.argmax(axis=1)
        half = np.take_along_axis(response, where[:, None], 1)[:, 0]
        s = self._head(half, first)
        error = (s["p"] - wanted).astype(np.float32) / len(wanted)
        to_pooled = error[:, None] * w["out"]
        size = w["mix_bias"].size
        text_of = np.repeat(np.arange(len(wanted)), s["count"][:, 0].astype(int))
        top = s["hidden"] == s["pooled"][text_of, :size]
        top = top / np.maximum(1, np.add.reduceat(top.astype(np.float32), s["starts"]))[text_of]
        to_hidden = (to_pooled[text_of, :size] * top + (to_pooled[:, size:] / s["count"])[text_of]) * (s["hidden"] > 0)
        to_chunk = (to_hidden @ w["mix"].T) * (s["active"] > 0)
        left = half[s["begin"]] >= half[s["begin"] + 1]
        to_half = np.zeros_like(half)
        to_half[s["begin"]] += to_chunk * left
        to_half[s["begin"] + 1] += to_chunk * ~left
        at = where + np.arange(len(half))[:, None] * HALF
        return {"filters": np.stack([windows[at[:, f]].T @ to_half[:, f] for f in range(half.shape[1])], 1),
                "bias": to_chunk.sum(0), "mix": s["active"].T @ to_hidden, "mix_bias": to_hidden.sum(0),
                "out": s["pooled"].T @ error, "out_bias": error.sum(keepdims=True)}


def fit(sample: pd.DataFrame, epochs: int = 12, batch: int = 32, piece: int = 3000, seed: int = 3) -> ByteNetwork:
    """Train on columns ``text``, ``label`` (0 or 1) and ``weight`` with Adam.

    Each pass takes one random piece of every text, now and then a very short one,
    so that long texts do not decide alone; scoring reads whole texts. The labels
    count alike in training; their true proportion then shifts the odds. Without
    rows the network is untrained.
    """
    net, rng = ByteNetwork(), np.random.default_rng(seed)
    texts = [np.frombuffer(t.encode(), np.uint8) for t in sample["text"]]
    labels = sample["label"].to_numpy(np.float32)
    mean = {k: np.zeros_like(v) for k, v in net.weights.items()}
    square = {k: np.zeros_like(v) for k, v in net.weights.items()}
    step, steps = 0, epochs * -(-len(texts) // batch)
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for rows in (order[i:i + batch] for i in range(0, len(order), batch)):
            sizes = np.where(rng.random(len(rows)) < 0.2, rng.integers(20, 400, len(rows)), piece)
            starts = [int(rng.integers(0, max(1, len(texts[i]) - n + 1))) for i, n in zip(rows, sizes)]
            parts = [texts[i][s:s + n] for i, s, n in zip(rows, starts, sizes)]
            offsets = np.concatenate([[0], np.cumsum([len(p) for p in parts])])
            step += 1
            rate = 0.01 * (1 - step / (steps + 1))
            for k, g in net.gradients(np.concatenate(parts), offsets, labels[rows]).items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                net.weights[k] -= (rate * (mean[k] / (1 - 0.9 ** step))
                                   / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
    if 0 < labels.sum() < len(labels):
        weight = sample["weight"].to_numpy()
        odds = weight[labels == 1].sum() / weight[labels == 0].sum() / (labels.sum() / (len(labels) - labels.sum()))
        net.weights["out_bias"] += np.float32(np.log(odds))
        net.trained = True
    return net


def train(docs: DataFrame, labels: DataFrame, label: str, rows: int = TRAINING_ROWS) -> ByteNetwork:
    """Fit a network on at most ``rows`` labelled texts of each of the labels 0 and 1."""
    return fit(labelled_sample(docs, labels.where(F.col(label).isin(0, 1)), label, rows, TRAINING_CHARS))


def score(docs: DataFrame, net: ByteNetwork, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: its key and ``score``, the probability of label 1.

    Every byte of the text is read. Null texts score as empty ones. Rows that
    repeat give repeated results; other columns play no part.
    """
    shared = docs.sparkSession.sparkContext.broadcast(net)

    def scored(texts: pa.Array) -> pa.Array:
        parts = [shared.value.predict(data, offsets) for _, _, data, offsets in slices(texts, 1 << 18)]
        return pa.array(np.concatenate(parts).astype(float) if parts else np.empty(0))

    return docs.select(F.col(key), computed_once(scored, "double")(F.col(text).cast("string")).alias("score"))
