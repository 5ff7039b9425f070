"""Series compared with one another and split by risk, against plain versions on made-up returns."""

import datetime as dt
import itertools
import math

import numpy as np
import pytest

from navlens.operators import peers, regimes
from test_history import D, returns_of

CLEAN = "scheme_code bigint, nav_date date, daily_return double"


def _days(n, first="2020-01-01"):
    return [D(first) + dt.timedelta(days=i) for i in range(n)]


def test_partners_equal_all_pairs_in_any_block_size(spark):
    rng = np.random.default_rng(8)
    market, days, series = rng.normal(0, 0.01, 60), _days(60), {}
    for code in range(11):
        moves = market * rng.random() + rng.normal(0, 0.01, 60)
        series[code] = {d: m for d, m in zip(days, moves) if rng.random() < 0.8}
    series[3] = dict.fromkeys(days, 0.1)  # constant, so it has no correlation
    series[4] = {days[0]: 9.0, **dict.fromkeys(days[1:], 0.1)}  # constant except on a date that few share
    series[5] = dict(series[6])
    clean = spark.createDataFrame([(c, d, float(m)) for c, s in series.items() for d, m in s.items()], CLEAN)
    want = []
    for a in series:
        found = []
        for b in series:
            common = sorted(series[a].keys() & series[b].keys())
            x, y = (np.array([series[c][d] for d in common]) for c in (a, b))
            if a != b and len(common) >= 30 and np.ptp(x) > 0 and np.ptp(y) > 0:
                found.append((-round(np.corrcoef(x, y)[0, 1], 9), b, len(common)))
        want += [(a, b, i, n, -r) for i, (r, b, n) in enumerate(sorted(found)[:4], 1)]
    for block in (3, 100):
        got = peers.similar_return_series(clean, 4, 30, block).collect()
        assert sorted((*r[:4], round(r.correlation, 9)) for r in got) == sorted(want)


def test_similar_series_of_one_or_no_scheme(spark):
    clean = spark.createDataFrame([(1, D("2020-01-01"), 0.1)], CLEAN)
    assert peers.similar_return_series(clean).count() == peers.similar_return_series(clean.limit(0)).count() == 0


def test_best_split_equals_all_splits():
    rng = np.random.default_rng(3)
    for trial in range(12):
        n = 13 + trial % 4
        returns = np.concatenate([rng.normal(0, 0.01, n // 2), rng.normal(0, 0.1 if trial % 2 else 0.01, n - n // 2)])

        def cost(a, b):
            return (b - a) * math.log(max(returns[a:b].var(), 1e-12)) + 0.5 * math.log(n)

        splits = [(0, *inner) for k in range(5) for inner in itertools.combinations(range(3, n - 2), k)]
        splits = [s for s in splits if all(b - a >= 3 for a, b in zip(s, (*s[1:], n)))]
        best = min(splits, key=lambda s: (round(sum(cost(a, b) for a, b in zip(s, (*s[1:], n))), 9), len(s), s))
        assert regimes.best_split(returns, 3, 0.5) == list(best)


def test_planted_changes_are_found_and_steady_series_stay_whole(spark):
    rng = np.random.default_rng(5)
    calm, wild, days = rng.normal(0, 0.005, 300), rng.normal(0, 0.03, 200), _days(800)
    series = {1: np.concatenate([calm, wild, calm]), 2: rng.normal(0, 0.01, 600), 3: np.full(400, 0.001), 4: rng.normal(0, 1, 100), 5: np.array([0.5])}
    clean = spark.createDataFrame([(c, d, float(m)) for c, s in series.items() for d, m in zip(days, s)] + [(6, days[0], None)], CLEAN)
    found = regimes.volatility_regimes(clean).orderBy("scheme_code", "regime").collect()
    first = [r for r in found if r.scheme_code == 1]
    assert [r.regime for r in first] == [1, 2, 3] and abs(first[0].observations - 300) < 8 and abs(first[2].observations - 300) < 8
    assert first[1].annualized_volatility > 4 * first[0].annualized_volatility
    assert [(r.scheme_code, r.regime, r.observations) for r in found if r.scheme_code > 1] == [(2, 1, 600), (3, 1, 400), (4, 1, 100), (5, 1, 1)]
    assert found[-1].annualized_volatility is None and found[-1].start_date == found[-1].end_date


def test_index_of_one_scheme_follows_its_price(spark):
    days = ["2024-01-01", "2024-01-02", "2024-01-03", "2024-01-04"]
    clean = returns_of(spark, list(zip(days, [10, 11, 9, 12])), [(days[0], 5), (days[2], 10)], [(days[1], 7), (days[3], 7)])
    universe = spark.createDataFrame([(1, None), (2, "two"), (3, "two")], "scheme_code bigint, category_group_clean string")
    rows = peers.category_return_index(clean, universe).orderBy("category_group_clean", "nav_date").collect()
    assert [r.index_level for r in rows[:4]] == pytest.approx([100, 110, 90, 120])
    # The second scheme's return of 1 counts half beside the third, which has no price that day.
    assert [(r.members, r.index_return) for r in rows[4:]] == [(0, 0.0), (1, 0.0), (2, 0.5), (1, 0.0)]


def test_quarters_of_following_years(spark):
    annual = spark.createDataFrame([(s, y, r) for y, rs in ((2020, (4, 3, 2, 1)), (2021, (1, 2, 3, 4)), (2023, (1, 1, 1, 1)))
                                    for s, r in enumerate(map(float, rs), 1)], "scheme_code bigint, year bigint, annual_return double")
    universe = spark.createDataFrame([(s, None) for s in range(1, 5)], "scheme_code bigint, category_group_clean string")
    found = {(r.quarter, r.next_quarter): (r.scheme_years, r.share) for r in peers.performance_persistence(annual, universe).collect()}
    assert found == {(q, n): (1, 0.5) for q in range(1, 5) for n in (5 - q, None)}


def test_plans_of_one_fund_are_paired_by_name(spark):
    names = [(1, "a", "Flexi Fund - Direct Plan - Growth", "Direct"), (2, "a", "Flexi Fund – Regular - Growth", "Regular"),
             (3, "b", "Flexi Fund - Regular", "Regular"), (4, "a", "Mid-Cap Fund -Direct", "Direct"), (5, "a", "flexi Fund - Regular", "Regular")]
    schemes = spark.createDataFrame([(*n, "Growth") for n in names], "scheme_code bigint, amc string, scheme_name string, scheme_plan string, scheme_option string")
    prices = returns_of(spark, [("2020-01-01", 10), ("2020-06-01", 10), ("2024-06-01", 20), ("2024-07-01", 1)], [("2020-06-01", 10), ("2024-06-01", 15)])
    found = {(r.direct_code, r.regular_code): r for r in peers.plan_cost_comparison(schemes, prices.select("scheme_code", "nav_date", "nav")).collect()}
    assert set(found) == {(1, 2), (None, 3), (4, None), (None, 5)}
    assert found[4, None].fund_name == "Mid-Cap Fund -Direct" and found[None, 3].yearly_gap is None
    pair = found[1, 2]
    assert (str(pair.start_date), str(pair.end_date)) == ("2020-06-01", "2024-06-01")
    assert pair.yearly_gap == pytest.approx(2 ** (365.25 / 1461) - 1.5 ** (365.25 / 1461))
    broken = returns_of(spark, [("2020-06-01", 10), ("2024-06-01", 100)], [("2020-06-01", 10), ("2024-06-01", 15)])
    row = peers.plan_cost_comparison(schemes, broken.select("scheme_code", "nav_date", "nav")).where("direct_code = 1").first()
    assert row.start_date and row.direct_return is None and row.regular_return is None
