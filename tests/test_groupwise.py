"""Exact group ranks and medians agree with a brute force, with one range of values and with many."""

import math
import random

import pytest

from navlens.operators.groupwise import group_medians, peer_ranks

SCHEMA = "id bigint, g string, v double"


def _rows(seed=7, n=600):
    rnd = random.Random(seed)
    values = [0.5, -1.0, 2.0, 0.0, -0.0, float("nan"), None]
    rows = []
    for i in range(n):
        g = rnd.choice(["a", "b", None])
        v = rnd.choice(values) if rnd.random() < 0.3 else round(rnd.uniform(-3, 3), 2)
        rows.append((i, g, v))
    return rows


def _order(v, descending):
    # Spark's order: NaN above every number.
    if math.isnan(v):
        return (1, 0.0) if not descending else (0, 0.0)
    return (0, v) if not descending else (1, -v)


def _brute_ranks(rows, descending):
    out = {}
    for i, g, v in rows:
        peers = [w for _, h, w in rows if h == g]
        nonnull = [w for w in peers if w is not None]
        if v is None:
            out[i] = len(nonnull) + 1
        else:
            out[i] = 1 + sum(1 for w in nonnull if _order(w, descending) < _order(v, descending))
    return out


@pytest.mark.parametrize("range_values", [7, 100_000])
def test_ranks_match_brute_force(spark, range_values):
    rows = _rows()
    df = spark.createDataFrame(rows, SCHEMA)
    got = peer_ranks(df, ["id"], ["g"], [("r_desc", "v", True), ("r_asc", "v", False)],
                     range_values=range_values).collect()
    want_desc, want_asc = _brute_ranks(rows, True), _brute_ranks(rows, False)
    assert {r.id: r.r_desc for r in got} == want_desc
    assert {r.id: r.r_asc for r in got} == want_asc


@pytest.mark.parametrize("range_values", [7, 100_000])
def test_medians_match_brute_force(spark, range_values):
    rows = [(i, g, v) for i, g, v in _rows(11) if v is None or not math.isnan(v)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.g: r.m for r in group_medians(df, ["g"], "v", "m", range_values=range_values).collect()}
    want = {}
    for g in {g for _, g, _ in rows}:
        vals = sorted(v for _, h, v in rows if h == g and v is not None)
        n = len(vals)
        want[g] = (vals[(n - 1) // 2] + vals[n // 2]) / 2
    assert got.keys() == want.keys()
    for g in want:
        assert got[g] == pytest.approx(want[g])
