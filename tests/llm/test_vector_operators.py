"""Whitening and exact search against plain versions, on vectors made up for these tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from navlens.llm import neighbours, queries, voronoi_join, whitening


def _vectors(kind):
    rng = np.random.default_rng(4)
    spread = rng.normal(size=(700, 12))
    if kind == "clustered":
        spread = spread * 0.05 + rng.normal(size=(9, 12))[rng.integers(0, 9, 700)]
    if kind == "copies":  # a third of all rows is one vector
        spread[::3] = spread[0]
    return spread


def _table(spark, vectors, odd=True):
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    if odd:
        rows += [(9000, None, "x"), (9001, [float("nan")] * 12, "x"), (9002, [1.0, None] * 6, "x"), (9003, [1.0], "x"), (9004, [], "x")]
    return spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, size string")


@pytest.mark.parametrize("kind", ["random", "clustered", "copies"])
def test_highest_products_equal_all_pairs(spark, tmp_path, kind):
    vectors = _vectors(kind)
    _table(spark, vectors).write.parquet(str(tmp_path / "embeddings.parquet"))
    steps = np.floor(vectors.astype(np.float32).astype(float) * 256).astype(int)
    want = []
    for i in range(0, len(steps), 50):
        scores = steps @ steps[i]
        near = [j for j in np.lexsort((np.arange(len(steps)), -scores)) if j != i][:5]
        want += [(i, n + 1, j, scores[j]) for n, j in enumerate(near)]
    assert sorted(map(tuple, queries.highest_products(spark, str(tmp_path)).collect())) == want


def test_large_cells_are_cut_and_far_vectors_stay_out(spark, monkeypatch):
    monkeypatch.setattr(voronoi_join, "PART_QUERIES", 20)
    monkeypatch.setattr(voronoi_join, "BLOCK_ROWS", 100)
    steps = np.floor(_vectors("clustered") * 1e6).astype(int)  # products beyond the exact range of doubles are still whole
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(steps)], "id bigint, v array<bigint>")
    found = voronoi_join.top_products(table, table["id"] % 2 == 0, 3, "id", "v").toPandas()
    for i, part in found.groupby("query_id"):
        scores = steps @ steps[i]
        assert part.sort_values("rank")["id"].tolist() == [j for j in np.lexsort((np.arange(700), -scores)) if j != i][:3]
    assert found["query_id"].nunique() == 350
    few = voronoi_join.top_products(table.where("id < 3"), table["id"] == 0, 5, "id", "v")
    assert sorted(r.id for r in few.collect()) == [1, 2]
    for none in (voronoi_join.top_products(table.limit(0), table["id"] == 0, 5, "id", "v"),
                 voronoi_join.top_products(table, table["id"] < 0, 5, "id", "v")):
        assert none.count() == 0


@pytest.mark.parametrize("kind", ["random", "copies"])
def test_whitened_vectors_equal_a_plain_decomposition(spark, tmp_path, kind):
    vectors = _vectors(kind)
    _table(spark, vectors).write.parquet(str(tmp_path / "embeddings.parquet"))
    steps = np.floor(vectors.astype(np.float32).astype(float) * 256).astype(int)
    distinct = np.unique(steps, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    centred = distinct - sums / n
    variances, directions = np.linalg.eigh(centred.T @ centred / n)
    found = queries.whitened_vectors(spark, str(tmp_path)).toPandas()
    assert len(found) == 4 * len(steps) and (found["n"] == n).all() and found["identity_error"].max() < 1e-9
    assert (found["deviation"] == ((n * steps - sums) ** 2).sum(axis=1)[found["vec_id"]]).all()
    for c, part in found.groupby("component"):
        plain = (steps - sums / n) @ directions[:, -c] / np.sqrt(variances[-c])
        same = part["whitened"].to_numpy() * np.sign(part["whitened"].iloc[1] * plain[part["vec_id"].iloc[1]])
        assert np.allclose(same, plain[part["vec_id"]]) and np.allclose(part["explained"], variances[-c] / variances.sum())


def test_whitening_without_spread_or_rows(spark):
    same = spark.createDataFrame([(i, [1, 2]) for i in range(4)], "id int, v array<bigint>")
    model = whitening.fit(same, "v", 2)
    assert model.count == 1 and model.explained == []
    assert [r.whitened for r in whitening.whiten(same, "v", model).collect()] == [[]] * 4
    line = spark.createDataFrame([(i, [i, 2 * i]) for i in range(4)], "id int, v array<bigint>")
    model = whitening.fit(line, "v", 2)  # all on one line: a single component
    assert len(model.explained) == 1 and abs(model.explained[0] - 1) < 1e-9
    assert whitening.fit(whitening.finite_vectors(same.limit(0), "v"), "v", 2) is None


def test_query_groups_hold_neighbouring_centroids():
    first, groups = neighbours.query_groups(np.array([3, 4, 25, 0, 9, 2]), 10)
    assert (first, groups) == ([0, 0, 1, 3, 4, 5], [1, 1, 3, 1, 1, 1])  # none for the centroid without queries


@pytest.mark.parametrize("kind", ["random", "clustered", "copies"])
def test_neighbours_over_many_blocks_equal_all_pairs(spark, monkeypatch, kind):
    monkeypatch.setattr(neighbours, "QUERY_BLOCK", 10)
    monkeypatch.setattr(neighbours, "VECTOR_BLOCK", 50)
    vectors = _vectors(kind).astype(np.float32).astype(float)
    found = neighbours.nearest(_table(spark, vectors), F.col("vec_id") % 20 == 0, 5, recall=1.0).toPandas()
    right = 0
    for i in range(0, len(vectors), 20):
        scores = (vectors * vectors[i]).sum(axis=1)
        near = [j for j in np.lexsort((np.arange(len(vectors)), -scores)) if j != i][:5]
        part = found[found["query_id"] == i].sort_values("rank")
        assert len(part) == 5 and np.allclose(part["score"], scores[part["vec_id"]])
        right += len(set(near) & set(part["vec_id"]))
    assert right >= 0.95 * 5 * 35 and found["query_id"].nunique() == 35
