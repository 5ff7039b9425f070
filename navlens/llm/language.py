"""Language of whole texts by cross-parsing against labelled text.

For each language a suffix automaton holds a bounded stretch of labelled text. A
text is parsed into phrases, each the longest match that the automaton still
knows; a text in the same language needs the fewest phrases. Texts are parsed in
many short lanes side by side, so that one array step advances them all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navlens.llm.sampling import labelled_sample
from navlens.llm.words import slices

MODEL_BYTES = 30_000
TRAINING_ROWS = 200
TRAINING_CHARS = 10_000
LANE = 128

# Bytes of letters; all others count as one gap between words.
_LETTER = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])


def letters_only(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Letters of lower-cased texts, with one space for each gap; the offsets move along."""
    letter = _LETTER[data]
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    place = np.concatenate([[0], np.cumsum(keep)])
    return np.where(letter, data, 32)[keep].astype(np.uint8), place[offsets]


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that knows every substring of ``text``; state 0 is the start."""
    edges: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in text:
        new = len(edges)
        edges.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in edges[p]:
            edges[p][c] = new
            p = link[p]
        if p >= 0:
            q = edges[p][c]
            if length[p] + 1 != length[q]:  # q also ends longer strings: split it
                split = len(edges)
                edges.append(dict(edges[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and edges[p].get(c) == q:
                    edges[p][c] = split
                    p = link[p]
                link[q] = split
                q = split
            link[new] = q
        last = new
    return edges


class CrossParser:
    """The automata of all languages as one table: next state by state and character."""

    def __init__(self, training: dict[str, bytes]):
        self.languages = sorted(training)
        used = sorted(set(b"".join(training.values())))
        self.symbol = np.full(256, len(used), np.int32)  # the last symbol is unknown to every language
        self.symbol[used] = np.arange(len(used))
        self.width = len(used) + 1
        self.starts, rows, cols, ends, size = [], [], [], [], 0
        for language in self.languages:
            edges = suffix_automaton(training[language])
            self.starts.append(size * self.width)
            for state, out in enumerate(edges):
                for c, target in out.items():
                    rows.append(size + state)
                    cols.append(self.symbol[c])
                    ends.append((size + target) * self.width)
            size += len(edges)
        self.next = np.full(size * self.width, -1, np.int32)
        self.next[np.array(rows, np.int64) * self.width + np.array(cols, np.int64)] = ends
        # Longer training text knows more; phrases cost their address in it.
        self.cost = np.array([np.log2(max(2, len(training[x]))) for x in self.languages])

    def phrases(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Number of phrases of each text (rows) in each language."""
        sizes = np.diff(offsets)
        lanes = -(-sizes // LANE)
        text_of = np.repeat(np.arange(len(sizes)), lanes)
        number = np.arange(len(text_of)) - np.repeat(np.cumsum(lanes) - lanes, lanes)
        begin = offsets[:-1][text_of] + number * LANE
        left = np.minimum(LANE, offsets[1:][text_of] - begin)
        order = np.argsort(-left, kind="stable")  # lanes that end early drop out at the end
        begin, left, text_of = begin[order], left[order], text_of[order]
        symbols = self.symbol[data]
        counts = np.empty((len(sizes), len(self.languages)))
        for i, start in enumerate(self.starts):
            state = np.full(len(begin), start, np.int32)
            breaks = np.ones(len(begin), np.int32)
            for step in range(LANE if len(left) else 0):
                live = int(np.searchsorted(-left, -step, "left"))
                if not live:
                    break
                c = symbols[begin[:live] + step]
                to = self.next[state[:live] + c]
                lost = np.flatnonzero(to < 0)
                breaks[lost] += 1
                again = self.next[start + c[lost]]  # the next phrase starts with this character
                to[lost] = np.where(again < 0, start, again)
                state[:live] = to
            counts[:, i] = np.bincount(text_of, breaks, len(sizes))
        return counts

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language with the fewest normalised phrases, and how clearly it wins (0 to 1)."""
        names, scores = [], []
        lowered = pa.array([(t or "").lower() for t in texts.to_pylist()], pa.string())
        for _, _, data, offsets in slices(lowered, 1 << 21):
            data, offsets = letters_only(data, offsets)
            bits = self.phrases(data, offsets) * self.cost
            best = bits.argmin(axis=1)
            odds = np.exp2(-np.minimum(60, (bits - bits.min(axis=1, keepdims=True)) / 4))
            names += [self.languages[i] for i in best]
            scores.append(1 / odds.sum(axis=1))
        return names, np.concatenate([np.empty(0), *scores])


def train(docs: DataFrame, labels: DataFrame, label: str = "lang", key: str = "doc_id", text: str = "text") -> CrossParser:
    """Build the automata from labelled texts: at most ``MODEL_BYTES`` of letters per language.

    They come from the middle of at most ``TRAINING_ROWS`` texts of each language, all
    in equal parts. Without labelled text the parser knows no language.
    """
    sample = labelled_sample(docs, labels, label, TRAINING_ROWS, TRAINING_CHARS, key, text)
    return CrossParser(training_text(sample))


def training_text(sample: pd.DataFrame) -> dict[str, bytes]:
    parts: dict[str, bytes] = {}
    for language, texts in sample.groupby("label")["text"]:
        share = MODEL_BYTES // len(texts)
        pieces = []
        for text in texts:
            raw = np.frombuffer(text.lower().encode(), np.uint8)
            letters = letters_only(raw, np.array([0, len(raw)]))[0]
            middle = max(0, (len(letters) - share) // 2)
            pieces.append(letters[middle:middle + share].tobytes())
        parts[str(language)] = b" ".join(pieces)
    return {k: v for k, v in parts.items() if v.strip()}


def identify(docs: DataFrame, parser: CrossParser, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: its key, ``lang_pred`` and ``score``.

    The whole text is parsed. A text that is null or has no letter is ``und`` with
    score 0; so is every text if the parser knows no language. Ties go to the first
    language by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(parser)

    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = shared.value.predict(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores)],
                                             names=[key, "lang_pred", "score"])

    written = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)) if parser.languages else F.lit(False)
    kind = docs.schema[key].dataType.simpleString()
    chosen = docs.select(F.col(key), F.col(text).cast("string").alias(text))
    known = chosen.where(written).mapInArrow(identified, f"`{key}` {kind}, lang_pred string, score double")
    return known.unionByName(chosen.where(~written).select(key, F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score")))
