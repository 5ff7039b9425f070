"""Shards whose files can be skipped by any of several columns.

Each column is quantised by its own quantiles or values, the cells are put in the
order of a Hilbert curve, and the curve is cut into runs. Rows that lie near one
another in all columns land in the same shard, so the smallest and largest value
of every column stay close together in each file.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from navlens.session import stage_table

GROUP_ROWS = 20_000


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of each row of ``cells`` (unsigned, ``bits`` bits per column)."""
    x = cells.astype(np.int64).T.copy()
    dims = len(x)
    for level in range(bits - 1, 0, -1):  # undo the turns and reflections of the finer squares
        low = (1 << level) - 1
        for i in range(dims):
            high = (x[i] >> level) & 1 == 1
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(high, low, swap)
            if i:
                x[i] ^= swap
    for i in range(1, dims):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    x ^= turn
    index = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for i in range(dims):
            index = index << 1 | (x[i] >> level) & 1
    return index


def _cells(rows: DataFrame, column: str, count: int) -> Column:
    """The cell of each value in 0 .. count - 1, in value order; null goes first."""
    numeric = rows.schema[column].dataType.typeName() in ("byte", "short", "integer", "long", "float", "double", "decimal")
    value = F.col(column).cast("double") if numeric else F.col(column).cast("string")
    if numeric:
        bounds = rows.agg(F.percentile_approx(value, [i / count for i in range(1, count)], 10_000)).first()[0] or []
    else:  # the commonest values bound the cells; others fall between them
        top = rows.groupBy(value.alias("v")).count().where("v is not null").orderBy(F.desc("count"), "v").limit(count - 1)
        bounds = sorted(r.v for r in top.collect())
    bounds = F.array(*[F.lit(b) for b in sorted(set(bounds))]) if bounds else F.array().cast("array<string>")
    return F.coalesce(F.size(F.filter(bounds, lambda b: b <= value)), F.lit(0)).cast("int")


def assign_shards(rows: DataFrame, columns: list[str], shards: int, key: str, bits: int = 4) -> DataFrame:
    """Add ``curve`` (position on the curve), ``shard`` and ``slot`` (place in the shard) to ``rows``.

    Shards are numbered along the curve and differ by one row at most; slots run from
    0 without gaps. Rows of one cell are ordered by a hash of ``key`` and then by
    ``key``, so a cell that holds much of the table is cut like any other run.
    Nulls count as the smallest value. ``rows`` is read several times and should be
    a stored table of narrow rows; rows that repeat whole are kept apart.
    """
    cells = F.array(*[_cells(rows, c, 1 << bits) for c in columns])

    @F.pandas_udf("bigint")
    def on_curve(values: pd.Series) -> pd.Series:
        return pd.Series(hilbert_index(np.stack(values.to_numpy()), bits) if len(values) else [], dtype="int64")

    total = rows.count()
    # Each cell is dealt to groups by hash; counts of groups then give the place of every row.
    parts = max(1, -(-total // GROUP_ROWS))
    placed = stage_table(rows.withColumn("curve", on_curve(cells))
                         .withColumn("_part", F.pmod(F.xxhash64(F.col(key)), F.lit(parts))), "curve")
    counts = placed.groupBy("curve", "_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    of_cell = counts.groupBy("curve").agg(F.sum("_n").alias("_n"))
    starts = of_cell.select("curve", F.coalesce(F.sum("_n").over(before.orderBy("curve")), F.lit(0)).alias("_start"))
    groups = counts.select("curve", "_part", F.coalesce(F.sum("_n").over(before.partitionBy("curve").orderBy("_part")),
                                                        F.lit(0)).alias("_inner")).join(starts, "curve")
    own = F.row_number().over(Window.partitionBy("curve", "_part").orderBy(key)) - 1
    rank = (F.col("_start") + F.col("_inner") + F.col("_own")).cast("bigint")
    shard = F.floor(rank * shards / F.lit(max(1, total))).cast("int")
    # The first rank r with floor(r * shards / total) = shard is the shard's first row.
    first = F.ceil(F.col("shard").cast("bigint") * F.lit(total) / shards)
    return (placed.withColumn("_own", own).join(groups, ["curve", "_part"])
            .withColumn("_rank", rank).withColumn("shard", shard)
            .withColumn("slot", (F.col("_rank") - first).cast("bigint"))
            .drop("_part", "_own", "_start", "_inner", "_rank"))


def write_shards(rows: DataFrame, placed: DataFrame, key: str, path: str) -> None:
    """Write ``rows`` in the folder ``path`` with one sub-folder per shard, in slot order."""
    joined = rows.join(placed.select(key, "shard", "slot"), key)
    joined.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
