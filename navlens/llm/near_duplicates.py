"""Similarity join of whole texts on their sets of five-word runs.

MinHash signatures put texts into buckets. Inside a bucket, two signatures are
compared a few values at a time, and a pair is dropped as soon as the posterior
probability that its Jaccard similarity reaches the threshold is too small.
Texts connected by the remaining pairs come together once, with their words, and
their similarities are computed exactly.

Texts with equal sets form one class that is joined once. Large buckets and large
groups are cut into blocks that are compared two by two in separate tasks, so no
task holds a whole group, and tasks return sums per text, never pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navlens.llm.components import components
from navlens.llm.words import Words, find_words, slices
from navlens.session import stage_table

BANDS = 25
BAND_VALUES = 5
VALUES = BANDS * BAND_VALUES
STEP = 25
BUCKET_BLOCK = 2000
GROUP_BLOCK = 250
# Bits of the filter of texts: at least 16 a member, within these bounds.
LEAST_FILTER_BITS, MOST_FILTER_BITS = 1 << 23, 1 << 28

_rng = np.random.default_rng(11)
_FACTORS = (_rng.integers(0, 1 << 31, VALUES) * 2 + 1).astype(np.uint32)
_SHIFTS = _rng.integers(0, 1 << 32, VALUES, dtype=np.uint64).astype(np.uint32)


def word_runs(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs of ``size`` words per text, as (text, 48-bit hash), in order; a shorter text is one run."""
    lengths = np.diff(words.first)
    texts, hashes = [], []
    for n in range(1, size + 1):
        runs, at = words.windows(n)
        text = np.searchsorted(words.first, at, "right") - 1
        own = slice(None) if n == size else lengths[text] == n
        texts.append(text[own])
        hashes.append(runs[own])
    text, run = np.concatenate(texts).astype(np.uint64), np.concatenate(hashes)
    distinct = np.unique(text << np.uint64(48) | run >> np.uint64(16))
    return (distinct >> np.uint64(48)).astype(np.int64), distinct & np.uint64((1 << 48) - 1)


def _signatures(texts: pa.Array, size: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per slice of texts: number of runs, two sums that identify the set, and MinHash values."""
    for _, _, data, offsets in slices(texts):
        text, run = word_runs(find_words(data, offsets), size)
        bounds = np.searchsorted(text, np.arange(len(offsets)))
        counts = np.diff(bounds)
        full = counts > 0
        marks = np.zeros((len(counts), 2), np.int64)
        values = np.zeros((len(counts), VALUES), np.uint32)
        if full.any():
            starts = bounds[:-1][full]
            marks[full, 0] = np.add.reduceat(run * np.uint64(0x9FB21C651E98DF25), starts).view(np.int64)
            marks[full, 1] = np.add.reduceat((run ^ run >> np.uint64(17)) ** np.uint64(3), starts).view(np.int64)
            short = (run ^ run >> np.uint64(24)).astype(np.uint32)
            for k in range(VALUES):
                values[full, k] = np.minimum.reduceat(short * _FACTORS[k] + _SHIFTS[k], starts)
        yield counts, marks, values


def fewest_matches(compared: int, threshold: float, tolerance: float) -> int:
    """The fewest equal values among ``compared`` with which a pair stays.

    With a uniform prior the similarity has a Beta posterior; its mass above the
    threshold equals a binomial tail.
    """
    n, mass = compared + 1, 0.0
    for m in range(compared + 1):
        mass += comb(n, m) * threshold ** m * (1 - threshold) ** (n - m)
        if mass >= tolerance:
            return m
    return compared


def _pairs(group: np.ndarray, side: np.ndarray, across: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of rows with equal ``group`` (sorted), by their distance; where ``across`` holds, only of two sides."""
    rows, distance = np.arange(len(group)), 1
    while True:
        rows = rows[rows + distance < len(group)]
        rows = rows[group[rows] == group[rows + distance]]
        if not len(rows):
            return
        other = rows + distance
        wanted = ~across[rows] | (side[rows] != side[other])
        yield rows[wanted], other[wanted]
        distance += 1


def _roots(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest connected row of each of ``count`` rows, given the linked rows a and b."""
    root = np.arange(count)
    while len(a):
        low = np.minimum(root[a], root[b])
        if (low == root[a]).all() and (low == root[b]).all():
            break
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        root = root[root]
    return root


def dealt_blocks(rows: DataFrame, group: str, size: str, block: int, bin_rows: int) -> DataFrame:
    """Cut groups of ``size`` rows into blocks and deal pairs of blocks to bins of about ``bin_rows`` rows."""
    blocks = F.ceil(F.col(size) / block).cast("int")
    own = F.pmod(F.xxhash64("rep"), blocks).cast("int")
    dealt = rows.withColumn("side", own).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1))) \
        .withColumn("low", F.least("side", "other")).withColumn("high", F.greatest("side", "other"))
    total = rows.select((blocks * 1.0).alias("b")).agg(F.sum("b")).first()[0] or 0
    bins = max(1, round(total / bin_rows))
    return dealt.withColumn("bin", F.pmod(F.xxhash64(group, "low", "high"), F.lit(bins)))


def by_block(part: pd.DataFrame, group: str) -> tuple[pd.DataFrame, np.ndarray, np.ndarray, np.ndarray]:
    part = part.sort_values([group, "low", "high", "rep"]).drop_duplicates([group, "low", "high", "rep"]).reset_index(drop=True)
    number = part.groupby([group, "low", "high"], sort=False).ngroup().to_numpy()
    return part, number, part["side"].to_numpy(), (part["low"] != part["high"]).to_numpy()


def likely_members(texts: DataFrame, members: DataFrame) -> DataFrame:
    """The rows of ``texts`` whose key may be in ``members``, so that few texts are shuffled.

    The filter is a bitmap of hashed keys. It lets some other rows through, and the join
    that follows drops them: at most one in 16 up to 16 million members, when the bitmap
    has its full 32 megabytes. With more members the share grows; from about 600 million
    on, nine in ten pass and the filter no longer helps.
    """
    size = min(MOST_FILTER_BITS, max(LEAST_FILTER_BITS, 1 << (16 * members.count() - 1).bit_length()))
    slot = F.pmod(F.xxhash64("rep"), F.lit(size))
    maps = members.groupBy(F.floor(slot / 32768).cast("int").alias("part")).agg(F.bitmap_construct_agg(slot % 32768).alias("bits"))
    bits = np.zeros((size // 32768, 4096), np.uint8)
    for row in maps.collect():
        bits[row.part] = np.frombuffer(row.bits, np.uint8)
    shared = texts.sparkSession.sparkContext.broadcast(bits.ravel())

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column(batch.num_columns - 1).to_numpy(zero_copy_only=False)
            yield batch.filter(pa.array((shared.value[at >> 3] >> (at & 7)) & 1 == 1)).select(texts_columns)

    texts_columns = texts.columns
    return texts.withColumn("_slot", slot).mapInArrow(kept, texts.schema)


def likely_groups(first: DataFrame, bands: int, band_values: int, threshold: float, tolerance: float) -> DataFrame:
    """Texts connected by pairs that are likely similar: columns ``node`` and ``root``.

    ``first`` has ``rep`` and ``signature``, with ``bands`` times ``band_values`` MinHash values of 4 bytes.
    """
    # Texts that share a band of their signatures meet in its bucket.
    width, values_each = 4 * band_values, bands * band_values
    hashed = F.transform(F.sequence(F.lit(0), F.lit(bands - 1)), lambda b: F.xxhash64(b, F.substring("signature", b * width + 1, F.lit(width))))
    places = first.select("rep", F.explode(hashed).alias("bucket"))
    shared = places.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    met = stage_table(places.join(shared, "bucket"), "buckets")
    steps = [(n, fewest_matches(n, threshold, tolerance)) for n in range(STEP, values_each + 1, STEP)]

    def pruned(part: pd.DataFrame) -> pd.DataFrame:
        part, number, side, across = by_block(part, "bucket")
        values = np.frombuffer(b"".join(part["signature"]), np.uint32).reshape(-1, values_each)
        kept_a, kept_b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for a, b in _pairs(number, side, across):
            equal = np.zeros(len(a), np.int64)
            for compared, least in steps:
                now = slice(compared - STEP, compared)
                equal += (values[a, now] == values[b, now]).sum(axis=1)
                stay = equal >= least
                a, b, equal = a[stay], b[stay], equal[stay]
            kept_a.append(a)
            kept_b.append(b)
        ids, node = np.unique(part["rep"].to_numpy(), return_inverse=True)
        root = _roots(len(ids), node[np.concatenate(kept_a)], node[np.concatenate(kept_b)])
        tied = root != np.arange(len(ids))
        return pd.DataFrame({"a": ids[tied], "b": ids[root[tied]]})

    candidates = dealt_blocks(met, "bucket", "n", BUCKET_BLOCK, 20_000).join(first, "rep").groupBy("bin").applyInPandas(pruned, "a bigint, b bigint")
    return stage_table(components(candidates), "groups")


def near_duplicates(docs: DataFrame, threshold: float = 0.8, size: int = 5, tolerance: float = 1e-4,
                    key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: key, ``class_id``, ``links`` and ``copies``.

    Two texts are linked if their sets of ``size``-word runs have a Jaccard similarity
    of at least ``threshold``. ``class_id`` is the smallest key among all texts
    connected by links; ``links`` counts the linked rows, equal sets included, and
    ``copies`` the rows whose set equals the row's own. A text with fewer words is one
    run; one without words, or null, is linked to nothing. A pair at the threshold
    is missed with a probability of about ``tolerance`` per comparison and 5e-5 by the
    buckets. Keys are integers; a repeated key is one more row of its class.
    """
    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for counts, marks, values in _signatures(batch.column(1), size):
                part = batch.slice(row, len(counts))
                row += len(counts)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(counts.astype(np.int64)), pa.array(marks[:, 0]), pa.array(marks[:, 1]),
                     pa.array([v.tobytes() for v in values], pa.binary())], names=["id", "runs", "m1", "m2", "signature"])

    signed_docs = stage_table(docs.select(F.col(key).cast("bigint").alias("id"), F.col(text).cast("string")).mapInArrow(
        signed, "id bigint, runs bigint, m1 bigint, m2 bigint, signature binary"), "signatures")
    written = signed_docs.where("runs > 0")
    classes = stage_table(written.groupBy("runs", "m1", "m2").agg(F.min("id").alias("rep"), F.count(F.lit(1)).alias("copies")), "classes")
    first = stage_table(written.join(classes.select("runs", "m1", "m2", "rep"), ["runs", "m1", "m2"]).where("id = rep")
                        .dropDuplicates(["rep"]).select("rep", "signature"), "representatives")

    groups = likely_groups(first, BANDS, BAND_VALUES, threshold, tolerance)
    sized = groups.join(groups.groupBy("root").agg(F.count(F.lit(1)).alias("n")), "root").withColumnRenamed("node", "rep") \
        .join(classes.select("rep", "copies"), "rep")
    members = stage_table(sized, "members")

    def verified(part: pd.DataFrame) -> pd.DataFrame:
        part, number, side, across = by_block(part, "root")
        copies, ids = part["copies"].to_numpy(), part["rep"].to_numpy()
        links, root = np.zeros(len(part), np.int64), np.arange(len(part))
        edges = np.flatnonzero(np.diff(number, prepend=-1, append=number[-1] + 1 if len(number) else 0))
        for begin, end in zip(edges[:-1], edges[1:]):
            similar = similarities(pa.array(part["text"].iloc[begin:end], pa.string()), size) >= threshold - 1e-12
            np.fill_diagonal(similar, False)
            if across[begin]:
                similar &= side[begin:end, None] != side[None, begin:end]
            links[begin:end] = similar @ copies[begin:end]
            a, b = np.nonzero(similar)
            root[begin:end] = begin + _roots(end - begin, a, b)
        return pd.DataFrame({"rep": ids, "root": ids[root], "links": links})

    texts = likely_members(docs.select(F.col(key).cast("bigint").alias("rep"), F.col(text).cast("string").alias("text")), members)
    found = stage_table(dealt_blocks(members, "root", "n", GROUP_BLOCK, 400).join(texts, "rep").groupBy("bin").applyInPandas(
        verified, "rep bigint, root bigint, links bigint"), "links")
    links = found.groupBy("rep").agg(F.sum("links").alias("links"))
    tied = components(found.select("rep", "root")).withColumnRenamed("node", "rep").withColumnRenamed("root", "class_id")
    result = classes.join(links, "rep", "left").join(tied, "rep", "left").select(
        "runs", "m1", "m2", "copies", F.coalesce("class_id", "rep").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    named = written.select("id", "runs", "m1", "m2").join(result, ["runs", "m1", "m2"]).select("id", "class_id", "links", "copies")
    alone = signed_docs.where("runs = 0").select("id", F.col("id").alias("class_id"), F.lit(0).cast("bigint").alias("links"),
                                                F.lit(1).cast("bigint").alias("copies"))
    return named.unionByName(alone).withColumnRenamed("id", key)


def similarities(texts: pa.Array, size: int) -> np.ndarray:
    """Exact Jaccard similarity of every two texts."""
    sets: list[np.ndarray] = []
    for _, _, data, offsets in slices(texts):
        text, run = word_runs(find_words(data, offsets), size)
        sets += np.split(run, np.searchsorted(text, np.arange(1, len(offsets) - 1)))
    return set_similarities(sets)


def set_similarities(sets: list[np.ndarray]) -> np.ndarray:
    """Exact Jaccard similarity of every two sets, each an array of distinct hashes."""
    counts = np.array([len(s) for s in sets])
    known, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), counts)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for begin in range(0, len(known), 8192):
        part = slice(*np.searchsorted(column, [begin, begin + 8192]))
        holds = np.zeros((len(sets), min(8192, len(known) - begin)), np.float32)
        holds[row[part], column[part] - begin] = 1
        common += holds @ holds.T
    return common / np.maximum(1, counts[:, None] + counts[None, :] - common).astype(float)
