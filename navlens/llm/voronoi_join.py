"""Exact top-k search by inner product, as a join of Voronoi cells.

Every query belongs to the cell of its nearest pivot. A summary of the data, the
vectors next to each pivot, gives a score that the k-th best answer of every query in
a cell reaches at least. A data vector goes to a cell only if it could reach that
score there, judged by its product with the pivot and the cell's radius. Each cell is
then solved on its own, in blocks of data.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from navlens.session import stage_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Queries of a cell on average; a cell of many times that is cut into parts.
CELL_QUERIES = 512
PART_QUERIES = 4 * CELL_QUERIES
# Data vectors that a task compares with the queries of one part.
BLOCK_ROWS = 16_384
LEAST_PIVOTS, MOST_PIVOTS = 8, 2048
# Vectors whose integer products and sums all stay below this are multiplied exactly as doubles.
EXACT = 2 ** 53


def _matrix(column: pa.Array | pa.ChunkedArray, dtype=np.float64) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(dtype)


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return ((pivots ** 2).sum(axis=1) - 2 * vectors @ pivots.T).argmin(axis=1)


def products(queries: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Exact inner products of integer vectors, as long as they fit into 64 bits."""
    longest = [np.sqrt((m.astype(float) ** 2).sum(axis=1).max()) for m in (queries, data)]
    if longest[0] * longest[1] < EXACT:
        return (queries.astype(float) @ data.T.astype(float)).astype(np.int64)
    return queries @ data.T


def best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties by smaller id."""
    near = np.arange(len(scores))
    if len(scores) > k:
        near = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    return near[np.lexsort((ids[near], -scores[near]))][:k]


def _summary(rows: DataFrame, pivots: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of the k + 1 data vectors nearest to each pivot, of those in its own cell."""
    def closest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v, ids = _matrix(batch.column("v")), batch.column("id").to_numpy()
            cell = nearest_pivots(v, pivots)
            away = ((v - pivots[cell]) ** 2).sum(axis=1)
            order = np.lexsort((ids, away, cell))
            turn = np.arange(len(order)) - np.searchsorted(cell[order], cell[order])
            top = order[turn <= k]
            yield pa.RecordBatch.from_arrays([pa.array(cell[top], pa.int32()), pa.array(away[top]), batch.column("id").take(pa.array(top)),
                                              batch.column("v").take(pa.array(top))], names=["cell", "away", "id", "v"])

    found = rows.select("id", "v").mapInArrow(closest, "cell int, away double, id bigint, v array<bigint>")
    turn = F.row_number().over(Window.partitionBy("cell").orderBy("away", "id"))
    kept = found.withColumn("turn", turn).where(F.col("turn") <= k + 1).select("id", "v").toPandas()
    return kept["id"].to_numpy(), np.stack(kept["v"].to_numpy()).astype(np.float64)


def top_products(vectors: DataFrame, is_query: Column, k: int, key: str, vector: str) -> DataFrame:
    """The ``k`` highest inner products of each row that fulfils ``is_query`` with the other rows.

    Columns: ``query_id``, ``rank`` from 1, ``key`` and ``score``; ties go to the smaller
    key. With fewer than ``k`` other rows, all are returned. Vectors are integers of one
    width, without nulls, and their products must fit into a long. Rows that repeat a
    query's key are no candidates for it. Pivots are drawn from the queries, one for
    ``CELL_QUERIES`` of them but at most ``MOST_PIVOTS``, so what is sent to all tasks
    has a fixed bound; which ones are drawn changes the work, never the result.
    """
    names = f"query_id bigint, rank int, `{key}` bigint, score bigint"
    rows = stage_table(vectors.select(F.col(key).cast("bigint").alias("id"), F.col(vector).cast("array<bigint>").alias("v"),
                                      F.coalesce(is_query, F.lit(False)).alias("asks"), F.monotonically_increasing_id().alias("row")), "search-vectors") \
        .withColumn("deal", F.abs(F.hash("row") % (1 << 30)))
    total, asking = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    if not asking:
        return vectors.sparkSession.createDataFrame([], names)
    wanted = min(MOST_PIVOTS, max(LEAST_PIVOTS, -(-asking // CELL_QUERIES)))
    drawn = rows.where("asks").orderBy("deal", "row").select("v").limit(wanted).toPandas()
    pivots = np.unique(np.stack(drawn["v"].to_numpy()).astype(np.float64), axis=0)
    near_ids, near = _summary(rows, pivots, k)

    @F.pandas_udf("cell int, radius double, least double")
    def placed(ids: pd.Series, v: pd.Series) -> pd.DataFrame:
        """A query's cell, its distance from the pivot and a score that its k-th best answer reaches."""
        if not len(v):
            return pd.DataFrame({"cell": [], "radius": [], "least": []})
        q = np.stack(v.to_numpy()).astype(np.float64)
        cell = nearest_pivots(q, pivots)
        scores = q @ near.T
        scores[ids.to_numpy()[:, None] == near_ids] = -np.inf
        least = np.partition(scores, -k, axis=1)[:, -k] if scores.shape[1] >= k else np.full(len(q), -np.inf)
        return pd.DataFrame({"cell": cell, "radius": np.sqrt(((q - pivots[cell]) ** 2).sum(axis=1)), "least": least})

    queries = stage_table(rows.where("asks").select("id", "v", "deal", placed("id", "v").alias("p")).select("id", "v", "deal", "p.*"), "search-queries")
    cells = queries.groupBy("cell").agg(F.max("radius").alias("radius"), F.min("least").alias("least"), F.count(F.lit(1)).alias("n")).toPandas()
    centres, radius, least = pivots[cells["cell"]], cells["radius"].to_numpy(), cells["least"].to_numpy()
    parts = -(-cells["n"].to_numpy() // PART_QUERIES)
    first = np.cumsum(parts) - parts  # parts are numbered through all cells
    line_of = np.zeros(len(pivots), int)
    line_of[cells["cell"]] = np.arange(len(cells))

    @F.pandas_udf("array<int>")
    def needed_in(v: pd.Series) -> pd.Series:
        """Parts in which a vector could be among the answers; the margin covers rounding."""
        if not len(v):
            return pd.Series([], dtype=object)
        data = np.stack(v.to_numpy()).astype(np.float64)
        most = data @ centres.T + np.sqrt((data ** 2).sum(axis=1))[:, None] * radius
        reaches = most + 1e-9 * (np.abs(most) + 1) >= least - 1e-9 * np.abs(least)
        return pd.Series([np.concatenate([np.arange(first[c], first[c] + parts[c]) for c in np.flatnonzero(line)] or [[]]) for line in reaches])

    @F.pandas_udf("int")
    def part_of(cell: pd.Series, deal: pd.Series) -> pd.Series:
        line = line_of[cell.to_numpy()]
        return pd.Series(first[line] + deal.to_numpy() % parts[line])

    blocks = -(-total // BLOCK_ROWS)
    data = rows.select("id", "v", (F.col("deal") % blocks).alias("block"), F.explode(needed_in("v")).alias("part"))
    asked = queries.select("id", "v", part_of("cell", "deal").alias("part"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))

    def solved(held: pa.Table, asked_here: pa.Table) -> pa.Table:
        out: dict[str, list] = {"query_id": [], "id": [], "score": []}
        if len(held) and len(asked_here):
            v, ids = _matrix(held["v"], np.int64), held["id"].to_numpy()
            q, own = _matrix(asked_here["v"], np.int64), asked_here["id"].to_numpy()
            for begin in range(0, len(q), 256):
                for query, line in zip(own[begin:begin + 256], products(q[begin:begin + 256], v)):
                    others = np.flatnonzero(ids != query)
                    top = others[best(ids[others], line[others], k)]
                    out["query_id"] += [query] * len(top)
                    out["id"] += ids[top].tolist()
                    out["score"] += line[top].tolist()
        return pa.table({name: pa.array(values, pa.int64()) for name, values in out.items()})

    found = data.groupBy("part", "block").cogroup(asked.groupBy("part", "block")).applyInArrow(solved, "query_id bigint, id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(key), "score")
