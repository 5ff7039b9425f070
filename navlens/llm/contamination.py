"""Benchmark passages inside training documents.

Each benchmark item gives windows of consecutive words. Their hashes go to every
task as one set; tasks hash the windows of whole documents, look them up, and
compare the words of each hit. Found passages can be cut out, or the documents
that hold them left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navlens.llm.words import Words, computed_once, find_words, slices, text_buffers
from navlens.session import stage_table

# Benchmark text that one set of windows may cover; a larger benchmark is worked off in blocks.
BLOCK_BYTES = 16 << 20


# Found windows whose items a worker remembers.
KNOWN_WINDOWS = 100_000


class Windows:
    """The word windows of some benchmark items, found by hash and proved by their words.

    Texts are kept once, with 16 bytes for each window and 8 for each word.
    """

    def __init__(self, items: list[tuple[str, str]], n: int):
        self.names = [item for item, _ in items]
        texts = pa.array([text for _, text in items], pa.string())
        data, offsets = text_buffers(texts)
        starts, ends, count = [], [], 0
        parts: dict[int, list[tuple[np.ndarray, np.ndarray, np.ndarray]]] = {}
        for row, _, part, cuts in slices(texts):
            words = find_words(part, cuts)
            lengths = np.diff(words.first)
            for size in range(1, n + 1):
                hashes, at = words.windows(size)
                text = np.searchsorted(words.first, at, "right") - 1
                own = lengths[text] >= n if size == n else lengths[text] == size
                if own.any():
                    parts.setdefault(size, []).append((hashes[own], (at[own] + count).astype(np.int32), (text[own] + row).astype(np.int32)))
            starts.append((words.starts + offsets[row]).astype(np.int32))
            ends.append((words.ends + offsets[row]).astype(np.int32))
            count += len(words.starts)
        none = np.empty(0, np.int32)
        self.words = Words(data, np.concatenate([none, *starts]), np.concatenate([none, *ends]), none, none, none)
        # Per size: the windows' hashes in order, their first words and their items.
        self.tables = {size: tuple(np.concatenate(columns) for columns in zip(*rows)) for size, rows in parts.items()}
        for size, (hashes, first, text) in self.tables.items():
            order = np.argsort(hashes, kind="stable")
            self.tables[size] = hashes[order], first[order], text[order]
        # Most windows are ruled out by a few of their bits.
        self.maybe = {}
        for size, (hashes, _, _) in self.tables.items():
            bits = min(24, max(10, len(hashes).bit_length() + 6))
            self.maybe[size] = bits, np.zeros(1 << bits, bool)
            self.maybe[size][1][hashes >> np.uint64(64 - bits)] = True
        self.known: dict[tuple[int, int], dict[bytes, set[str]]] = {}

    def _items(self, size: int, place: int) -> dict[bytes, set[str]]:
        """The windows with the hash at ``place`` of a table: their words, and the items that hold them."""
        found = self.known.get((size, place))
        if found is None:
            hashes, first, text = self.tables[size]
            same = slice(place, int(np.searchsorted(hashes, hashes[place], "right")))
            found = {}
            for word, item in zip(first[same].tolist(), text[same].tolist()):
                found.setdefault(_run(self.words, word, size), set()).add(self.names[item])
            if len(self.known) >= KNOWN_WINDOWS:
                self.known.clear()
            self.known[size, place] = found
        return found

    def search(self, words: Words) -> Iterator[tuple[int, int, set[str]]]:
        """(first word, words, items) of every window that occurs."""
        for size, (hashes, _, _) in self.tables.items():
            runs, at = words.windows(size)
            bits, maybe = self.maybe[size]
            near = np.flatnonzero(maybe[runs >> np.uint64(64 - bits)])
            place = np.minimum(np.searchsorted(hashes, runs[near]), len(hashes) - 1)
            hit = hashes[place] == runs[near]
            for first, row in zip(at[near[hit]].tolist(), place[hit].tolist()):
                items = self._items(size, row).get(_run(words, first, size))
                if items:
                    yield first, size, items


def _run(words: Words, first: int, size: int) -> bytes:
    return b" ".join(words.text(i) for i in range(first, first + size))


def _search_batch(windows: Windows, texts: pa.Array) -> tuple[list[int], list[list[dict]], list[list[str]]]:
    """Per text: number of words, runs of hit words and items found."""
    counts: list[int] = []
    hits: list[list[dict]] = []
    items: list[list[str]] = []
    for _, _, data, offsets in slices(texts):
        words = find_words(data, offsets)
        n = np.diff(words.first)
        counts += n.tolist()
        edges = np.zeros(len(words.hashes) + 1, np.int64)
        found: dict[int, set[str]] = {}
        for first, size, ids in windows.search(words):
            edges[first] += 1
            edges[first + size] -= 1
            found.setdefault(int(np.searchsorted(words.first, first, "right")) - 1, set()).update(ids)
        covered = np.cumsum(edges)[:-1] > 0
        for i in range(len(n)):
            items.append(sorted(found.get(i, ())))
            hits.append([])
            if i in found:
                a, b = words.first[i], words.first[i + 1]
                turns = np.flatnonzero(np.diff(np.concatenate([[False], covered[a:b], [False]]).astype(np.int8)))
                for x, y in turns.reshape(-1, 2).tolist():
                    hits[-1].append({"word": x, "words": y - x, "start": int(words.starts[a + x] - offsets[i]),
                                     "end": int(words.ends[a + y - 1] - offsets[i])})
    return counts, hits, items


_HITS = "array<struct<word:bigint,words:bigint,start:bigint,end:bigint>>"
_HITS_ARROW = pa.list_(pa.struct([(f, pa.int64()) for f in ("word", "words", "start", "end")]))


def find_contamination(docs: DataFrame, benchmark: DataFrame, n: int = 13, key: str = "doc_id", text: str = "text",
                       item: str = "item_id", item_text: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Per row of ``docs``: key, ``n_words``, ``n_hit``, ``hits`` and ``items``.

    A window is ``n`` consecutive words of an item, or all words of a shorter one.
    A document's word is hit if it lies in any occurrence of a window. ``hits`` has
    the runs of hit words with their place in bytes; ``items`` the ids, as text, of
    the items with occurring windows. Null and empty texts have no words; items
    without words or id are not looked for. Repeated items count once. Keys can repeat
    or be null: where the benchmark exceeds ``block_bytes``, the findings of its blocks
    are joined by a stored row number.
    """
    asked = benchmark.select(F.col(item).cast("string").alias("item"), F.col(item_text).cast("string").alias("text")) \
        .where("item is not null and text is not null")
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    if blocks == 1:
        return _find(docs, asked, n, key, text)
    rows = stage_table(docs.select(F.monotonically_increasing_id().alias("_row"), F.col(key), F.col(text).alias("_text")), "rows")
    found = [_find(rows, asked.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == b), n, "_row", "_text")
             for b in range(blocks)]
    parts = found[0]
    for other in found[1:]:
        parts = parts.unionByName(other)
    joined = parts.groupBy("_row").agg(F.max("n_words").alias("n_words"),
                                    F.array_sort(F.flatten(F.collect_list("hits"))).alias("hits"),
                                    F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    merged = F.expr("""aggregate(hits, cast(array() as array<struct<word:bigint,words:bigint,start:bigint,end:bigint>>),
        (runs, h) -> if(size(runs) > 0 and h.word <= element_at(runs, -1).word + element_at(runs, -1).words,
            concat(slice(runs, 1, size(runs) - 1), array(named_struct(
                'word', element_at(runs, -1).word,
                'words', greatest(element_at(runs, -1).words, h.word + h.words - element_at(runs, -1).word),
                'start', element_at(runs, -1).start, 'end', greatest(element_at(runs, -1).end, h.end)))),
            concat(runs, array(h))))""")
    return joined.withColumn("hits", merged).join(rows.select("_row", key), "_row").select(key, "n_words", _hit_words().alias("n_hit"), "hits", "items")


def _hit_words():
    return F.aggregate("hits", F.lit(0).cast("bigint"), lambda total, h: total + h["words"])


def _find(docs: DataFrame, asked: DataFrame, n: int, key: str, text: str) -> DataFrame:
    windows = Windows([(r.item, r.text) for r in asked.collect()], n)
    shared = docs.sparkSession.sparkContext.broadcast(windows)

    def searched(texts: pa.Array) -> pa.Array:
        counts, hits, items = _search_batch(shared.value, texts)
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(hits, _HITS_ARROW),
                                           pa.array(items, pa.list_(pa.string()))], names=["n_words", "hits", "items"])

    found = computed_once(searched, f"n_words bigint, hits {_HITS}, items array<string>")
    rows = docs.select(F.col(key), found(F.col(text).cast("string")).alias("_found")).select(key, "_found.*")
    return rows.select(key, "n_words", _hit_words().alias("n_hit"), "hits", "items")


def is_contaminated(share: float = 0.05):
    """Whether hit words make up at least ``share`` of a document."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") >= F.col("n_words") * F.lit(share))


def cut_hits(docs: DataFrame, found: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with the hit passages taken out of their texts; other rows stay as they are."""
    hit = found.where("n_hit > 0").select(F.col(key), F.col("hits").alias("_hits"))
    data = F.encode(F.col(text), "UTF-8")
    ends = F.concat(F.array(F.lit(0).cast("bigint")), F.transform("_hits", lambda h: h["end"]))
    starts = F.concat(F.transform("_hits", lambda h: h["start"]), F.array(F.octet_length(text).cast("bigint")))
    kept = F.transform(F.arrays_zip(ends.alias("a"), starts.alias("b")), lambda p: F.decode(
        F.substring(data, (p["a"] + 1).cast("int"), (p["b"] - p["a"]).cast("int")), "UTF-8"))
    return docs.join(hit, key, "left").withColumn(
        text, F.when(F.col("_hits").isNull(), F.col(text)).otherwise(F.array_join(kept, ""))).drop("_hits")
