"""Every link between near-duplicate texts, for review.

Texts with the same words form a class, and its smallest key represents it.
Representatives are linked by the Jaccard similarity of their runs of words. Here
each link is wanted, at its exact similarity, so the signatures are longer and
the pruning stricter than where only classes are needed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from navlens.llm.near_duplicates import GROUP_BLOCK, by_block, dealt_blocks, likely_groups, likely_members, set_similarities
from navlens.llm.words import mix
from navlens.session import stage_table

BANDS = 50
BAND_VALUES = 4
TOLERANCE = 1e-7
CHUNK = 4096

_rng = np.random.default_rng(23)
_FACTORS = (_rng.integers(0, 1 << 31, (BANDS * BAND_VALUES, 1)) * 2 + 1).astype(np.uint32)
_SHIFTS = _rng.integers(0, 1 << 32, (BANDS * BAND_VALUES, 1), dtype=np.uint64).astype(np.uint32)
_STEP = np.uint64(0xD6E8FEB86659FD93)


def plain_words(text: str) -> Column:
    """The text in lower case, its words parted by single spaces; empty without words, or if null."""
    return F.coalesce(F.trim(F.regexp_replace(F.lower(F.col(text).cast("string")), r"(?U)\s+", " ")), F.lit(""))


def _word_hashes(text: str) -> Column:
    return F.transform(F.split(plain_words(text), " "), lambda word: F.xxhash64(word))


def run_set(words: np.ndarray, size: int) -> np.ndarray:
    """Distinct hashes of the runs of ``size`` words, given the words' hashes; a shorter text is one run."""
    words = words.view(np.uint64)
    runs = words[:max(1, len(words) - size + 1)].copy()
    for k in range(1, min(size, len(words))):
        runs *= _STEP
        runs += words[k:k + len(runs)]
    return np.unique(mix(runs))


def _signature(runs: np.ndarray) -> bytes:
    short = (runs ^ runs >> np.uint64(24)).astype(np.uint32)
    least = np.full(len(_FACTORS), np.iinfo(np.uint32).max, np.uint32)
    for begin in range(0, len(short), CHUNK):
        np.minimum(least, (short[begin:begin + CHUNK] * _FACTORS + _SHIFTS).min(axis=1), out=least)
    return least.tobytes()


def duplicate_links(docs: DataFrame, threshold: float = 0.7, size: int = 3, key: str = "doc_id",
                    text: str = "text") -> tuple[DataFrame, DataFrame]:
    """The links between classes of texts, and the class of every row.

    The first table has a row per link: ``left_key`` (the smaller), ``right_key``,
    ``similarity``, ``left_rows`` and ``right_rows``. The second has a row per row of
    ``docs``: key, ``class_id`` and ``links``, the number of links of its class.

    Words are parted by white space and compared in lower case. A class is all rows with
    the same words in the same order; ``class_id`` is its smallest key. Two classes are linked
    if their sets of runs of ``size`` words have a Jaccard similarity of at least ``threshold``;
    a text with fewer words is one run. Rows without words have a null ``class_id`` and no
    links. Keys are distinct integers; an exactly repeated row is one more copy, and rows
    without a key count as copies but represent no class. At a threshold of 0.7, a pair right
    at it is missed with a probability of about one in a million, and closer pairs less often.
    """
    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signatures = [_signature(run_set(words.values.to_numpy(), size)) for words in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(signatures, pa.binary())],
                                             names=["id", "digest", "signature"])

    rows = docs.select(F.col(key).cast("bigint").alias("id"), F.sha2(plain_words(text), 256).alias("digest"), _word_hashes(text).alias("words"))
    signed_rows = stage_table(rows.mapInArrow(signed, "id bigint, digest string, signature binary"), "signatures")
    written = signed_rows.where(F.col("digest") != F.sha2(F.lit(""), 256))
    classes = stage_table(written.groupBy("digest").agg(F.min("id").alias("rep"), F.count(F.lit(1)).alias("copies")).where("rep is not null"), "classes")
    first = stage_table(written.join(classes.select(F.col("rep").alias("id"), "digest"), ["id", "digest"])
                        .select(F.col("id").alias("rep"), "signature").dropDuplicates(["rep"]), "representatives")

    groups = likely_groups(first, BANDS, BAND_VALUES, threshold, TOLERANCE)
    sized = groups.join(groups.groupBy("root").agg(F.count(F.lit(1)).alias("n")), "root").withColumnRenamed("node", "rep")
    members = stage_table(sized.join(classes.select("rep", "copies"), "rep"), "members")

    def linked(part: pd.DataFrame) -> pd.DataFrame:
        part, number, side, across = by_block(part, "root")
        ids, copies = part["rep"].to_numpy(), part["copies"].to_numpy()
        edges = np.flatnonzero(np.diff(number, prepend=-1, append=number[-1] + 1 if len(number) else 0))
        found = [pd.DataFrame({"left_key": ids[:0], "right_key": ids[:0], "similarity": np.empty(0), "left_rows": ids[:0], "right_rows": ids[:0]})]
        for begin, end in zip(edges[:-1], edges[1:]):
            similar = np.triu(set_similarities([run_set(words, size) for words in part["words"].iloc[begin:end]]), 1)
            if across[begin]:
                similar[side[begin:end, None] == side[None, begin:end]] = 0
            a, b = np.nonzero(similar >= threshold)
            found.append(pd.DataFrame({"left_key": ids[begin + a], "right_key": ids[begin + b], "similarity": similar[a, b],
                                       "left_rows": copies[begin + a], "right_rows": copies[begin + b]}))
        return pd.concat(found)

    texts = likely_members(docs.select(F.col(key).cast("bigint").alias("rep"), F.col(text).cast("string").alias("text")), members)
    blocks = dealt_blocks(members, "root", "n", GROUP_BLOCK, 400).join(texts.select("rep", _word_hashes("text").alias("words")), "rep")
    links = stage_table(blocks.groupBy("bin").applyInPandas(
        linked, "left_key bigint, right_key bigint, similarity double, left_rows bigint, right_rows bigint"), "links")

    ends = links.select(F.explode(F.array("left_key", "right_key")).alias("rep")).groupBy("rep").agg(F.count(F.lit(1)).alias("links"))
    counted = classes.join(ends, "rep", "left").select("digest", F.col("rep").alias("class_id"), "links")
    return links, signed_rows.select("id", "digest").join(counted, "digest", "left").select(
        F.col("id").alias(key), "class_id", F.coalesce("links", F.lit(0)).cast("bigint").alias("links"))
