"""Token counts of whole texts, exact for a byte-level BPE tokenizer.

Most words of running text are a single token. Which ones is proved once,
offline: every vocabulary string that starts with a space is encoded on its own,
and those that give one token go into a table. Words found there count one;
only the rest are merged.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navlens.llm.tokenizing import KNOWN_WORDS, WordEncoder, closing_marks, special_strings

# Cutting a text at line breaks and before spaces leaves the pre-tokens whole,
# except in runs of three or more white-space characters or a run that ends the text.
_RUNS = re.compile(r"\s\s(?:\s|\Z)")


def whole_tokens(spec: str) -> frozenset[str]:
    """Words that, after a space, encode alone as exactly one token.

    The proof is the tokenizer's own answer for each string of its vocabulary, so
    the table is never larger than the vocabulary.
    """
    encoder = WordEncoder(spec, " ")
    vocabulary = (encoder.tokenizer.decode([i]) for i in encoder.tokenizer.get_vocab(with_added_tokens=False).values())
    words = sorted({v[1:] for v in vocabulary if v.startswith(" ") and len(v) > 1 and not re.search(r"\s", v[1:])})
    found = encoder.tokenizer.encode_batch([" " + w for w in words], add_special_tokens=False)
    return frozenset(w for w, e in zip(words, found) if len(e.ids) == 1)


class TokenCounter:
    """Counts the tokens of texts; keeps the counts of words that it has merged."""

    def __init__(self, spec: str, whole: frozenset[str]):
        self.after_space = WordEncoder(spec, " ")
        self.at_start = WordEncoder(spec)
        self.special = special_strings(spec)
        self.whole = whole
        self.known = dict.fromkeys(whole, 1)
        self.starts: dict[str, int] = {"": 0}
        self.line_break = len(self.at_start.text("\n"))

    def count(self, text: str) -> int:
        if any(s in text for s in self.special) or _RUNS.search(text):
            return len(self.at_start.text(text))
        total = text.count("\n") * self.line_break
        for line in text.split("\n"):
            first, *words = line.split(" ")
            total += self._count(first, self.starts, self.at_start)
            counts = list(map(self.known.get, words))
            if None in counts:
                counts = [self._count(w, self.known, self.after_space) if n is None else n
                          for w, n in zip(words, counts)]
            total += sum(counts)
        return total

    def _count(self, word: str, known: dict[str, int], encoder: WordEncoder) -> int:
        n = known.get(word)
        if n is None:
            if end := closing_marks(word):
                n = self._count(word[:end], known, encoder) + self._count(word[end:], self.starts, self.at_start)
            else:
                n = len(encoder.word(word))
            if len(known) >= KNOWN_WORDS:
                known.clear()
                known.update(dict.fromkeys(self.whole, 1) if known is self.known else {"": 0})
            known[word] = n
        return n


def count_tokens(docs: DataFrame, spec: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: its key, ``n_bytes`` (UTF-8) and ``n_tokens`` of its text.

    ``spec`` is the content of a tokenizers JSON file with byte-level BPE. Special
    strings inside a text count as the tokenizer handles them by default; no token
    is added, cut off or padded. A null or empty text has 0 of both. Rows that
    repeat give repeated results; other columns play no part.
    """
    shared = docs.sparkSession.sparkContext.broadcast((spec, whole_tokens(spec)))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(*shared.value)
        for batch in batches:
            counts = [counter.count(t.as_py() or "") for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(counts, pa.int64())],
                                             names=[key, "n_bytes", "n_tokens"])

    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint")
    chosen = docs.select(F.col(key), F.col(text).cast("string"), size.alias("n_bytes"))
    return chosen.mapInArrow(counted, f"`{key}` {docs.schema[key].dataType.simpleString()}, n_bytes bigint, n_tokens bigint")
