"""Sharding and nearest neighbours against plain versions, on small rows made up for these tests."""

import itertools

import numpy as np

from navlens.llm import neighbours, sharding


def test_hilbert_curve_visits_every_cell_in_single_steps():
    for dims, bits in ((2, 4), (3, 3), (4, 2)):
        cells = np.array(list(itertools.product(range(1 << bits), repeat=dims)))
        order = np.argsort(index := sharding.hilbert_index(cells, bits))
        assert sorted(index) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[order], axis=0)).sum(axis=1) == 1).all()


def test_shards_are_even_and_gapless(spark, tmp_path):
    rows = [(i, "hot" if i % 3 else f"s{i % 11}", None if i % 13 == 0 else i * 7 % 101, i // 10) for i in range(1000)]
    table = spark.createDataFrame(rows, "id bigint, source string, size int, shard_hint int")
    placed = sharding.assign_shards(table, ["source", "size", "id"], 7, "id")
    found = placed.toPandas()
    assert len(found) == 1000 and found["id"].nunique() == 1000
    sizes = found.groupby("shard").size()
    assert len(sizes) == 7 and sizes.max() - sizes.min() <= 1
    assert all(sorted(g) == list(range(len(g))) for _, g in found.groupby("shard")["slot"])
    spread = found.groupby("shard")["id"].agg(lambda x: x.max() - x.min()).mean()
    assert spread < 900  # a shard covers part of the ids, so some files can be skipped
    path = str(tmp_path / "shards")
    sharding.write_shards(table, placed, "id", path)
    assert spark.read.parquet(path).count() == 1000
    assert sharding.assign_shards(table.limit(0), ["source", "size"], 7, "id").count() == 0


def test_neighbours_reach_the_wanted_recall(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(900, 16))
    vectors[5] = vectors[4]  # a tie
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [1.0, None] * 8), (904, [1.0])]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    query = table["vec_id"] % 20 == 0
    found = neighbours.nearest(table, query, 10).toPandas()
    hits = 0
    for q, part in found.groupby("query_id"):
        scores = vectors @ vectors[q]
        scores[q] = -np.inf
        hits += len(set(np.argsort(-scores)[:10]) & set(part["vec_id"]))
        part = part.sort_values("rank")
        assert list(part["rank"]) == list(range(1, 11)) and part["score"].is_monotonic_decreasing
        assert np.allclose(part["score"], scores[part["vec_id"]])
    assert found["query_id"].nunique() == 45 and hits >= 0.9 * 450
    few = neighbours.nearest(table.where("vec_id < 3"), query, 10).toPandas()
    assert sorted(few["vec_id"]) == [1, 2]
    assert neighbours.nearest(table.limit(0), query, 10).count() == 0
