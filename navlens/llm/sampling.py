"""Bounded samples of labelled texts, on which models are fitted."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navlens.llm.words import find_words, slices

_PARTS = 1 << 30


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows_per_label: int, max_chars: int,
                    key: str = "doc_id", text: str = "text") -> pd.DataFrame:
    """At most ``rows_per_label`` texts of each label, chosen by a hash of their key.

    Returns columns ``text``, ``label`` and ``weight`` (the labelled rows that each
    text stands for) in an order that does not depend on how the tables are stored. Rows without label or text, and texts of more than
    ``max_chars`` characters, are left out, so the result has a fixed bound.
    """
    known = labels.where(F.col(label).isNotNull()).select(F.col(key).alias("_key"), F.col(label).alias("label"))
    counts = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    if not counts:
        return pd.DataFrame({"text": [], "label": [], "weight": []})
    place = F.pmod(F.xxhash64("_key"), F.lit(_PARTS))
    limit = F.create_map(*[F.lit(x) for v, n in counts.items()
                           for x in (v, int(min(1.0, 1.2 * rows_per_label / n) * _PARTS))])
    chosen = F.broadcast(known.where(place < limit[F.col("label")]))  # about 1.2 * rows_per_label of each label
    rows = (docs.where((F.length(text) > 0) & (F.length(text) <= max_chars)).select(F.col(key).alias("_key"), F.col(text).alias("text"))
            .join(chosen, "_key").withColumn("_place", place).toPandas())
    rows = rows.sort_values(["_place", "_key"], kind="stable")
    rows = rows.groupby("label", sort=True).head(rows_per_label).reset_index(drop=True)
    rows["weight"] = rows["label"].map(counts) / rows.groupby("label")["label"].transform("size")
    return rows[["text", "label", "weight"]]


def without_copies(sample: pd.DataFrame) -> pd.DataFrame:
    """The sample without most near copies, whose shared words would pass for signs of their label.

    Texts that share the smallest or the largest hash of their five-word runs count as copies.
    """
    extremes = []
    for _, _, data, offsets in slices(pa.array(sample["text"], pa.string())):
        words = find_words(data, offsets)
        runs, at = words.windows(5)
        bounds = np.searchsorted(at, words.first)
        for row, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
            extremes.append((runs[a:b].min(), runs[a:b].max()) if b > a else (-len(extremes) - 1,) * 2)
    low, high = (pd.Series([e[i] for e in extremes], index=sample.index, dtype=object) for i in (0, 1))
    return sample[~(low.duplicated() | high.duplicated())].reset_index(drop=True)
