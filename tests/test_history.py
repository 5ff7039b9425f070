"""Hand-computed histories for the reports on falls, holding periods, peers and changed prices."""

import datetime as dt
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from navlens.operators import history, metrics, series
from navlens.plans import jobs, pipelines

D = dt.date.fromisoformat
PRICES = "scheme_code bigint, nav_date date, nav decimal(18,4), published_at timestamp"


def returns_of(spark, *schemes):
    """Daily returns of schemes 1, 2, ..., each given as (date, price) pairs made up for the test."""
    rows = [(code, D(day), Decimal(str(nav)), dt.datetime(2030, 1, 1)) for code, prices in enumerate(schemes, 1) for day, nav in prices]
    return series.daily_returns(series.valid_prices(spark.createDataFrame(rows, PRICES)))


def test_falls_end_at_the_first_price_back_at_the_peak(spark):
    clean = returns_of(spark, [("2024-01-01", 10), ("2024-01-02", 8), ("2024-01-03", 8), ("2024-01-04", 10), ("2024-01-05", 9)])
    first, last = history.drawdown_recoveries(metrics.drawdown_series(clean)).orderBy("peak_date").collect()
    assert (first.trough_date, first.recovery_date, first.days_to_trough, first.days_to_recovery) == (D("2024-01-02"), D("2024-01-04"), 1, 3)
    assert first.depth == pytest.approx(-0.2)
    assert (last.peak_date, last.recovery_date, last.days_to_recovery) == (D("2024-01-04"), None, None)


def test_holding_period_from_leap_day_starts_on_28_february(spark):
    clean = returns_of(spark, [("2023-02-28", 10), ("2023-03-01", 20), ("2024-02-29", 30)])
    row = history.rolling_return_summary(clean).first()
    assert (row.horizon_years, row.periods, row.median_return, row.negative_share) == (1, 1, pytest.approx(2.0), 0.0)


def test_volatility_needs_a_year_of_history(spark):
    clean = returns_of(spark, [("2023-01-02", 10), ("2023-06-01", 11), ("2024-01-01", 12), ("2024-01-02", 13)])
    rows = history.rolling_volatility(clean).orderBy("nav_date").collect()
    assert [r.return_observations for r in rows] == [0, 1, 2, 3]
    assert [r.annualized_volatility is None for r in rows] == [True, True, True, False]


def test_monthly_investment_finds_the_rate(spark):
    flat = [("2022-12-30", 10)] + [(f"2023-{m:02}-03", 10) for m in range(2, 13)] + [("2023-12-30", 10)]
    doubled = [("2022-12-30", 5), ("2023-01-02", 5), ("2024-01-02", 10)]
    rows = {r.scheme_code: r for r in history.monthly_investment_returns(returns_of(spark, flat, doubled)).collect()}
    assert (rows[1].instalments, rows[1].invested, rows[1].final_value, rows[1].annual_return) == (11, 11000.0, 11000.0, 0.0)
    assert 2 not in rows  # its only instalment would fall on the start date itself


@pytest.mark.parametrize("rate", [-0.9, 0.0, 0.07, 40.0])
def test_money_weighted_return_inverts_growth(spark, rate):
    ages = [0.1, 1.0, 4.9]
    row = spark.createDataFrame([(ages, sum((1 + rate) ** a for a in ages))], "years array<double>, multiple double")
    assert row.select(history.money_weighted_return("years", "multiple")).first()[0] == pytest.approx(rate, abs=1e-12)


def test_two_peers_share_correlation_and_tracking_error(spark):
    days = ["2024-01-01", "2024-01-02", "2024-01-03", "2024-01-04"]
    clean = returns_of(spark, list(zip(days, [10, 11, 10, 12])), list(zip(days, [20, 21, 22, 21])), list(zip(days, [5, 6, 7, 8])))
    universe = spark.createDataFrame([(1, None), (2, None), (3, "alone")], "scheme_code bigint, category_group_clean string")
    first, second = history.peer_benchmark_metrics(clean, universe).orderBy("scheme_code").collect()
    assert first.observations == second.observations == 3
    assert first.correlation == pytest.approx(second.correlation)
    assert first.tracking_error == pytest.approx(second.tracking_error)


def test_constant_benchmark_has_no_beta(spark):
    days = ["2024-01-01", "2024-01-02", "2024-01-03"]
    clean = returns_of(spark, list(zip(days, [10, 11, 10])), *[list(zip(days, [10, 20, 40]))] * 3)
    universe = spark.createDataFrame([(i, "a") for i in range(1, 5)], "scheme_code bigint, category_group_clean string")
    row = history.peer_benchmark_metrics(clean, universe).where("scheme_code = 1").first()
    assert (row.beta, row.correlation) == (None, None) and row.tracking_error > 0


def test_steady_peers_are_constant_however_many_have_a_price(spark):
    days = ["2024-01-01", "2024-01-02", "2024-01-03", "2024-01-04"]
    steady = [10, 11, 12.1, 13.31]
    clean = returns_of(spark, list(zip(days, [10, 11, 10, 12])), list(zip(days, steady)), *[list(zip(days[:3], steady))] * 3)
    universe = spark.createDataFrame([(i, "a") for i in range(1, 6)], "scheme_code bigint, category_group_clean string")
    rounded = clean.withColumn("daily_return", F.when(F.col("scheme_code") > 1, F.lit(0.1) * F.signum("nav")).otherwise(F.col("daily_return"))) \
        .where("previous_nav is not null")
    row = history.peer_benchmark_metrics(rounded, universe).where("scheme_code = 1").first()
    assert (row.observations, row.beta, row.correlation) == (3, None, None)


def test_price_changed_and_changed_back(spark):
    at = [dt.datetime(2024, 1, day) for day in (1, 2, 3)]
    rows = [(1, D("2024-01-01"), Decimal(v), t) for v, t in zip(("10", "11", "10"), at)] + [(2, D("2024-01-01"), Decimal("5"), t) for t in at]
    row, = history.nav_restatements(spark.createDataFrame(rows, PRICES)).collect()
    assert (row.scheme_code, row.nav_values, row.first_nav, row.final_nav, row.relative_change) == (1, 2, Decimal("10"), Decimal("10"), 0.0)


def test_survivorship_bias_compares_active_with_all(spark):
    annual = spark.createDataFrame([(1, 2020, 0.3), (2, 2020, 0.1), (1, 2021, 0.2)], "scheme_code bigint, year bigint, annual_return double")
    schemes = spark.createDataFrame([(1, None, True), (2, None, False)], "scheme_code bigint, category_group_clean string, is_active boolean")
    first, second = history.survivorship_bias(annual, schemes).orderBy("year").collect()
    assert (first.all_schemes, first.active_schemes, first.bias) == (2, 1, pytest.approx(0.1))
    assert second.bias == 0.0


def test_active_schemes_of_the_survivorship_report_are_those_of_the_universe(spark, odd):
    report = jobs.survivorship_bias_report(spark, odd).groupBy().sum("active_schemes").first()[0]
    assert report == jobs.annual_returns(spark, odd).count() > 0


def test_negative_latest_price_has_no_cagr(spark):
    rows = [(1, D("2020-01-01"), Decimal("10"), Decimal("10")), (1, D("2024-01-01"), Decimal("-5"), None)]
    picks = spark.createDataFrame(rows, "scheme_code bigint, nav_date date, nav decimal(18,4), valid_nav decimal(18,4)")
    universe = spark.createDataFrame([], ", ".join(f"{c} string" for c in metrics.FUND_PERFORMANCE_COLUMNS[1:14]) + ", scheme_code bigint")
    universe = universe.union(spark.createDataFrame([(*[None] * 13, 1)], universe.schema))
    row = metrics.fund_performance(picks, universe).first()
    assert row.return_1y == pytest.approx(-1.5) and row.cagr_3y is None and not math.isnan(row.return_1y)


def test_outlier_job_writes_the_evidence(spark, odd, tmp_path):
    tables = pipelines.outlier_job(spark, odd, str(tmp_path / "outliers")).tables
    screen = {r.scheme_code: r.extreme_moves for r in tables["outlier_screen"].collect()}
    moves = {r.scheme_code: r["count"] for r in tables["extreme_moves"].groupBy("scheme_code").count().collect()}
    assert moves and moves == {code: n for code, n in screen.items() if n}
    assert tables["price_slices"].count() > 0
    assert tables["move_context"].where("event_date = nav_date").count() == sum(moves.values())
