"""Top-k reports: the best rows by a metric with a stable position."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list[Column], k: int, columns: list[str] | None = None) -> DataFrame:
    """The first ``k`` rows in ``order`` (which must end in a unique key), numbered
    ``position`` 1..k. Spark plans this as a per-partition top-k followed by a
    merge of at most ``k`` rows per partition, never a full sort."""
    picked = df.orderBy(*order).limit(k)
    pos = F.row_number().over(Window.orderBy(*order)).cast("bigint")
    out = picked.withColumn("position", pos)
    cols = columns if columns is not None else [c for c in df.columns]
    return out.select("position", *cols)
