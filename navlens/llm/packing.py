"""Packing of token streams into sequences with a controlled mixture of sources.

Every source has a queue of documents and a share of the tokens. Sequences are
filled by deficit round-robin: each source earns its share of every sequence,
spends it on its next document, and carries what is left, or owed, to the next
sequence. The corpus is dealt into segments that tasks pack independently; the
tokens each source had in earlier segments give the deficits and the position
from which a segment goes on, so the mixture and the sequences run on across tasks.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from navlens.llm.tokenizing import KNOWN_WORDS, WordEncoder, closing_marks
from navlens.session import stage_table

SEGMENT_TOKENS = 1 << 20
_NO_SOURCE = "\x00"
# Characters that str.split takes as white space and tokenizers do not, and one
# whose lower case depends on its neighbours.
_UNUSUAL = ("\x1c", "\x1d", "\x1e", "\x1f", "Σ", "<|")


class TextEncoder:
    """Ids of texts, as little-endian integers, for a tokenizer that ignores case and white space."""

    def __init__(self, spec: str, width: int):
        self.encoder = WordEncoder(spec)
        self.kind = f"<u{width}"
        self.known: dict[str, bytes] = {}

    def _bytes(self, ids: list[int]) -> bytes:
        return np.array(ids, self.kind).tobytes()

    def encode(self, text: str) -> bytes:
        if any(c in text for c in _UNUSUAL):
            return self._bytes(self.encoder.text(text))
        words = text.lower().split()
        found = list(map(self.known.get, words))
        if None in found:
            found = [self._word(w) if b is None else b for w, b in zip(words, found)]
        return b"".join(found)

    def _word(self, word: str) -> bytes:
        ids = self.known.get(word)
        if ids is None:
            if end := closing_marks(word):
                ids = self._word(word[:end]) + self._word(word[end:])
            else:
                ids = self._bytes(self.encoder.word(word))
            if len(self.known) >= KNOWN_WORDS:
                self.known.clear()
            self.known[word] = ids
        return ids


def ignores_case_and_space(spec: str) -> bool:
    """Whether the ids of a text are those of its lower-cased words, one after another."""
    encoder = WordEncoder(spec)
    sample = ["Some", "WÖRDS", "it's,", "x9!!", "b."]
    parts = [i for w in sample for i in encoder.text(w.lower())]
    return encoder.text(" \n".join(sample)) == parts and encoder.text("\t " + "  ".join(sample) + " ") == parts


def id_width(spec: str, end_id: int) -> int:
    """Bytes that each stored id takes."""
    return 2 if max(WordEncoder(spec).tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4


def tokenize(docs: DataFrame, spec: str, end_id: int, key: str = "doc_id", text: str = "text",
             source: str = "source") -> DataFrame:
    """Per row of ``docs``: key, ``source``, ``n_tokens`` and ``ids`` (binary, little-endian, then ``end_id``).

    Ids take two bytes where the vocabulary allows it, else four. A null text is empty.
    """
    width = id_width(spec, end_id)
    by_word = ignores_case_and_space(spec)
    shared = docs.sparkSession.sparkContext.broadcast(spec)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = TextEncoder(shared.value, width)
        encode = texts.encode if by_word else lambda t: texts._bytes(texts.encoder.text(t))
        end = texts._bytes([end_id])
        for batch in batches:
            for part in (batch.slice(i, 1000) for i in range(0, batch.num_rows, 1000)):
                ids = [encode(t.as_py() or "") + end for t in part.column(2)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array([len(b) // width for b in ids], pa.int64()),
                     pa.array(ids, pa.binary())], names=[key, "source", "n_tokens", "ids"])

    chosen = docs.select(F.col(key), F.coalesce(F.col(source).cast("string"), F.lit(_NO_SOURCE)).alias("source"),
                         F.col(text).cast("string").alias("text"))
    kind = docs.schema[key].dataType.simpleString()
    return chosen.mapInArrow(encoded, f"`{key}` {kind}, source string, n_tokens bigint, ids binary")


def fill(lengths: list[int], sources: list[str], shares: dict[str, float], deficits: dict[str, float],
         position: int, window: int, least: int) -> Iterator[tuple[int, int, int, int]]:
    """Deal documents into windows: (document, start in it, length, position) of each piece.

    ``position`` is the place in the overall stream at which the first piece goes.
    A source's turn takes at least ``least`` tokens, so that documents stay in few
    pieces; what it takes beyond its deficit it owes.
    """
    queues: dict[str, deque[int]] = {}
    for i, s in enumerate(sources):
        queues.setdefault(s, deque()).append(i)
    order = deque(sorted(queues))
    owed = {s: deficits.get(s, 0.0) for s in order}
    begun = dict.fromkeys(order, 0)
    while order:
        room = window - position % window
        for s in order:
            owed[s] += shares.get(s, 0.0) * room
        idle = 0
        while room and order:
            s = order[0]
            if owed[s] <= 0 and idle < len(order):
                order.rotate(-1)
                idle += 1
                continue
            if idle >= len(order):  # none has earned a turn: the one that owes least goes on
                s = max(order, key=lambda x: owed[x])
            idle = 0
            doc, start = queues[s][0], begun[s]
            length = min(lengths[doc] - start, room, max(int(owed[s]), least))
            yield doc, start, length, position
            position += length
            room -= length
            owed[s] -= length
            begun[s] = start + length
            if begun[s] == lengths[doc]:
                queues[s].popleft()
                begun[s] = 0
                if not queues[s]:
                    order.remove(s)
                    continue
            if order[0] == s and owed[s] <= 0:
                order.rotate(-1)


def pack(docs: DataFrame, spec: str, end_id: int, window: int = 4096, shares: dict[str, float] | None = None,
         least: int = 256, segment_tokens: int = SEGMENT_TOKENS, key: str = "doc_id", text: str = "text",
         source: str = "source") -> DataFrame:
    """Pack all documents into sequences of ``window`` tokens; one row per piece of a document.

    Columns: key, ``source``, ``start`` (the document's ids before the piece),
    ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (in the sequence) and
    ``ids`` (the piece's ids, little-endian unsigned 32-bit). Only the last
    sequence can be short.

    ``shares`` gives the wanted proportion of tokens per source; without it each
    source keeps its share of the corpus. Sources that are not named come last.
    When a source runs out, the others fill its place. Every document is packed
    once: a null text is just ``end_id``, a null source is a source of its own,
    and an empty table gives no rows. Keys need not be unique.
    """
    # Stored row numbers place the documents, so repeated or missing keys spread like any others.
    tokens = stage_table(tokenize(docs, spec, end_id, key, text, source).withColumn("_row", F.monotonically_increasing_id()), "tokens")
    totals = {r.source: r.n for r in tokens.groupBy("source").agg(F.sum("n_tokens").alias("n")).collect()}
    total = max(1, sum(totals.values()))
    wanted = {s: n / total for s, n in totals.items()}
    if shares is not None:
        scale = sum(v for s, v in shares.items() if s in totals) or 1.0
        wanted = {s: shares.get(s, 0.0) / scale for s in totals}
    # When in the run each source would be used up, served at its share. Documents
    # are spread over that time by hash, so a segment holds the mixture it packs.
    until = {s: total if not wanted[s] else totals[s] / wanted[s] for s in totals}
    last = max(until.values(), default=1)
    span = F.create_map(*[F.lit(x) for s, n in (until or {_NO_SOURCE: 1}).items() for x in (s, float(n))])
    at = F.pmod(F.xxhash64("_row"), F.lit(1 << 30)) / float(1 << 30)
    count = max(1, round(last / segment_tokens))
    slot = F.floor(at * span[F.col("source")] * (count / last)).cast("int")
    tokens = tokens.withColumn("segment", F.coalesce(F.least(slot, F.lit(count - 1)), F.lit(0))).drop("_row")

    parts = stage_table(tokens.groupBy("segment", "source").agg(F.sum("n_tokens").alias("n")), "segments")
    earlier = Window.orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    block = F.floor(F.col("segment") / 1000)
    # Running totals in two steps: within a thousand segments, then over the thousands.
    of_segment = parts.groupBy("segment").agg(F.sum("n").alias("n")).withColumn("block", block)
    of_block = of_segment.groupBy("block").agg(F.sum("n").alias("b")).select(
        "block", F.coalesce(F.sum("b").over(Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)),
                            F.lit(0)).alias("before"))
    inner = Window.partitionBy("block").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    begins = of_segment.withColumn("inner", F.coalesce(F.sum("n").over(inner), F.lit(0))).join(of_block, "block") \
        .select("segment", (F.col("before") + F.col("inner")).alias("position"))
    served = parts.select("segment", "source", F.coalesce(F.sum("n").over(earlier.partitionBy("source")), F.lit(0)).alias("served"))
    plan = served.join(begins, "segment")

    width = id_width(spec, end_id)
    names = [key, "source", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]

    def packed(rows: pd.DataFrame, state: pd.DataFrame) -> pd.DataFrame:
        position = int(state["position"].iloc[0])
        deficits = {s: wanted.get(s, 0.0) * position - n for s, n in zip(state["source"], state["served"])}
        rows = rows.sort_values([key, "n_tokens"], kind="stable")
        ids = [np.frombuffer(b, f"<u{width}") for b in rows["ids"]]
        keys, sources, lengths = rows[key].tolist(), rows["source"].tolist(), rows["n_tokens"].tolist()
        out = [(keys[d], sources[d], start, n, lengths[d], at // window, at % window,
                ids[d][start:start + n].astype("<u4").tobytes())
               for d, start, n, at in fill(lengths, sources, wanted, deficits, position, window, least)]
        return pd.DataFrame(out, columns=names)

    kind = docs.schema[key].dataType.simpleString()
    pieces = tokens.groupBy("segment").cogroup(plan.groupBy("segment")).applyInPandas(
        packed, f"`{key}` {kind}, source string, start bigint, length bigint, doc_tokens bigint, "
                "sequence_id bigint, offset bigint, ids binary")
    return pieces.withColumn("source", F.nullif(F.col("source"), F.lit(_NO_SOURCE)))
