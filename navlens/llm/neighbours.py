"""Nearest neighbours by inner product through an inverted multi-index.

Both halves of a vector are quantised on their own, so k centroids each give k * k
cells. A query visits cells from the largest sum of half products down, with a
heap, until they hold a calibrated share of all vectors; the vectors in them are
then ranked exactly. Tasks join blocks of vectors with blocks of queries that
visit them, so neither side is ever held whole.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from navlens.session import stage_table

SAMPLE_ROWS = 20_000
# Centroids of each half: as many as give cells of about VECTOR_BLOCK vectors, within these bounds.
LEAST_CENTROIDS, MOST_CENTROIDS = 16, 128
VECTOR_BLOCK = 8_192
QUERY_BLOCK = 4_096


def _means(points: np.ndarray, count: int, rng: np.random.Generator, rounds: int = 12) -> np.ndarray:
    centres = points[rng.choice(len(points), min(count, len(points)), replace=False)].copy()
    for _ in range(rounds):
        near = _nearest(points, centres)
        for j in range(len(centres)):
            if (near == j).any():
                centres[j] = points[near == j].mean(axis=0)
    return centres


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points @ centres.T - 0.5 * (centres ** 2).sum(axis=1)).argmax(axis=1)


@dataclass
class MultiIndex:
    """Centroids of both halves, and the share of all vectors that a query has to see."""

    first: np.ndarray
    second: np.ndarray
    share: float = 1.0

    @property
    def half(self) -> int:
        return self.first.shape[1]

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        return _nearest(vectors[:, :self.half], self.first) * len(self.second) + _nearest(vectors[:, self.half:], self.second)

    def visit(self, query: np.ndarray, sizes: np.ndarray) -> Iterator[int]:
        """Cells in falling order of the summed half products, up to the wanted share of vectors."""
        left, right = self.first @ query[:self.half], self.second @ query[self.half:]
        rows, cols = np.argsort(-left, kind="stable"), np.argsort(-right, kind="stable")
        wanted, seen = self.share * sizes.sum(), 0
        heap, next_row = [(-(left[rows[0]] + right[cols[0]]), 0, 0)], 1
        while heap and seen < wanted:
            _, i, j = heapq.heappop(heap)
            cell = int(rows[i] * len(cols) + cols[j])
            seen += sizes[cell]
            if sizes[cell]:
                yield cell
            if j + 1 < len(cols):
                heapq.heappush(heap, (-(left[rows[i]] + right[cols[j + 1]]), i, j + 1))
            if j == 0 and next_row < len(rows):
                heapq.heappush(heap, (-(left[rows[next_row]] + right[cols[0]]), next_row, 0))
                next_row += 1


def fit_index(sample: np.ndarray, neighbours: int, recall: float = 0.95, centroids: int = LEAST_CENTROIDS, seed: int = 5) -> MultiIndex:
    """Quantise both halves and find how much a query must see to reach ``recall`` within the sample."""
    rng = np.random.default_rng(seed)
    half = sample.shape[1] // 2
    index = MultiIndex(_means(sample[:, :half], centroids, rng), _means(sample[:, half:], centroids, rng))
    cells = index.cells(sample)
    sizes = np.bincount(cells, minlength=len(index.first) * len(index.second))
    needed = []
    for i in rng.choice(len(sample), min(200, len(sample)), replace=False):
        scores = sample @ sample[i]
        scores[i] = -np.inf
        order = list(index.visit(sample[i], sizes))
        seen = np.zeros(len(sizes))
        seen[order] = np.cumsum(sizes[order]) / len(sample)
        needed.append(seen[cells[np.argsort(-scores)[:min(neighbours, len(sample) - 1)]]])
    needed = np.concatenate(needed)
    index.share = float(min(1.0, np.quantile(needed, recall) + 0.01)) if len(needed) else 1.0
    return index


def query_groups(asking: np.ndarray, block: int) -> tuple[list[int], list[int]]:
    """First group and number of groups for the queries of each first centroid.

    Neighbouring centroids share a group of up to ``block`` queries; more queries
    than that are spread over groups of their own.
    """
    first, groups, used, filled = [], [], 0, block
    for n in asking.tolist():
        if filled + n > block:
            used, filled = used + max(1, -(-n // block)), n if n <= block else block
            groups.append(max(1, -(-n // block)))
        else:
            filled += n
            groups.append(1)
        first.append(used - groups[-1])
    return first, groups


def usable(vector: str, width: int):
    """Whether a vector can take part: full width, finite, and not zero."""
    v = F.col(vector)
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double")) == float("inf")))
    return F.coalesce(v.isNotNull() & (F.size(v) == width) & ~bad & F.exists(v, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, is_query, neighbours: int = 20, key: str = "vec_id", vector: str = "embedding",
            recall: float = 0.95) -> DataFrame:
    """The rows with the largest inner product for each row that fulfils ``is_query``.

    Columns: ``query_id``, ``rank`` from 1, ``key`` and ``score``; the nearest come
    first, ties by smaller key. All rows but the query's own are candidates; with
    fewer than ``neighbours`` of them, all are returned. Vectors that are null, zero,
    of another width than most, or that hold null or non-finite values take no part.
    The index is fitted on at most ``SAMPLE_ROWS`` vectors and holds every row. A
    repeated key is one more candidate, but never for its own key.
    """
    widths = vectors.where(F.col(vector).isNotNull()).groupBy(F.size(vector).alias("w")).count()
    width = widths.orderBy(F.desc("count"), F.desc("w")).first()
    schema = f"query_id bigint, rank int, `{key}` bigint, score double"
    if width is None:
        return vectors.sparkSession.createDataFrame([], schema)
    rows = vectors.where(usable(vector, width.w)).select(
        F.col(key).cast("bigint").alias("id"), F.col(vector).cast("array<double>").alias("v"),
        F.coalesce(is_query, F.lit(False)).alias("asks"))
    total = rows.count()
    if not total:
        return vectors.sparkSession.createDataFrame([], schema)
    place = F.pmod(F.xxhash64("id"), F.lit(1 << 30))
    sample = rows.where(place < int(min(1.0, SAMPLE_ROWS / total) * (1 << 30)) + 1).orderBy(place, "id").select("v").limit(2 * SAMPLE_ROWS).toPandas()
    centroids = min(MOST_CENTROIDS, max(LEAST_CENTROIDS, round((total / VECTOR_BLOCK) ** 0.5)))
    index = fit_index(np.stack(sample["v"].to_numpy()), neighbours, recall, centroids) if width.w > 1 and len(sample) else None
    if index is None:
        index = MultiIndex(np.zeros((1, width.w // 2)), np.zeros((1, width.w - width.w // 2)))

    @F.pandas_udf("int")
    def cell_of(v: pd.Series) -> pd.Series:
        return pd.Series(index.cells(np.stack(v.to_numpy())) if len(v) else [], dtype="int32")

    stored = stage_table(rows.withColumn("cell", cell_of("v")), "vectors")
    cells = len(index.first) * len(index.second)
    sizes = np.zeros(cells, np.int64)
    for r in stored.groupBy("cell").count().collect():
        sizes[r.cell] = r["count"]

    @F.pandas_udf("array<int>")
    def visited(v: pd.Series) -> pd.Series:
        return pd.Series([list(index.visit(q, sizes)) for q in v])

    # Vectors that share their first centroid form blocks; large ones are cut by hash.
    across = len(index.second)
    in_row = np.add.reduceat(sizes, np.arange(0, cells, across))
    cuts = F.array(*[F.lit(max(1, -(-int(n) // VECTOR_BLOCK))) for n in in_row])
    row = F.floor(F.col("cell") / across).cast("int")
    # Queries near one another are asked together, and a vector goes only to the groups that visit its row.
    asking = np.zeros(len(index.first), np.int64)
    for r in stored.where("asks").groupBy(row.alias("row")).count().collect():
        asking[r.row] = r["count"]
    first, groups = (F.array(*[F.lit(n) for n in numbers]) for numbers in query_groups(asking, QUERY_BLOCK))
    group = F.get(first, row) + F.pmod(F.xxhash64("id"), F.get(groups, row)).cast("int")
    asked = stored.where("asks").select("id", "v", group.alias("group"), visited("v").alias("cells"))
    asked = asked.select("*", F.explode(F.array_distinct(F.transform("cells", lambda c: F.floor(c / across).cast("int")))).alias("row")) \
        .withColumn("cells", F.filter("cells", lambda c: F.floor(c / across) == F.col("row")))
    asked = stage_table(asked, "questions")
    visits = asked.groupBy("row").agg(F.collect_set("group").alias("groups"))
    block = stored.select("id", "v", "cell", row.alias("row")).join(visits, "row").select(
        "id", "v", "cell", "row", F.pmod(F.xxhash64("id"), F.get(cuts, F.col("row"))).cast("int").alias("cut"),
        F.explode("groups").alias("group"))
    asked = asked.select("*", F.explode(F.sequence(F.lit(0), F.get(cuts, F.col("row")) - 1)).alias("cut"))

    def ranked(held: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if not len(held) or not len(queries):
            return pd.DataFrame({"query_id": [], "id": [], "score": []})
        v, ids, cell = np.stack(held["v"].to_numpy()), held["id"].to_numpy(), held["cell"].to_numpy()
        out = []
        for begin in range(0, len(queries), 256):
            part = queries.iloc[begin:begin + 256]
            q = np.stack(part["v"].to_numpy())
            scores = q @ v.T
            for own, seen, query, line in zip(part["id"], part["cells"], q, scores):
                open_cells = np.zeros(cells, bool)
                open_cells[seen] = True
                line[~open_cells[cell] | (ids == own)] = -np.inf
                near = np.flatnonzero(np.isfinite(line))
                if len(near) > neighbours:  # a margin keeps ties that rounding may have parted
                    least = np.partition(line[near], -neighbours)[-neighbours]
                    near = near[line[near] >= least - 1e-9 * max(1.0, abs(least))]
                exact = (v[near] * query).sum(axis=1)  # the same order of addition for every row
                best = np.lexsort((ids[near], -exact))[:neighbours]
                out.append(pd.DataFrame({"query_id": own, "id": ids[near][best], "score": exact[best]}))
        return pd.concat(out)

    by = ["row", "cut", "group"]
    found = block.groupBy(*by).cogroup(asked.groupBy(*by)).applyInPandas(ranked, "query_id bigint, id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours).select(
        "query_id", "rank", F.col("id").alias(key), "score")
