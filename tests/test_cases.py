"""Hand-computed cases for the rules that are easy to get wrong."""

import datetime as dt
import math
from decimal import Decimal

import pytest

from navlens.operators import dashboard, metrics, ranking, series, summaries
from navlens.operators.investigate import break_context
from navlens.operators.universe import eligible_by_category, fund_universe
from navlens.sources.tables import typed_catalogue

D = dt.date.fromisoformat
TS = dt.datetime(2030, 1, 1)

PRICE_SCHEMA = "scheme_code bigint, nav_date date, nav decimal(18,4), published_at timestamp"
RETURN_SCHEMA = "scheme_code bigint, nav_date date, nav decimal(18,4), previous_nav decimal(18,4), daily_return double"


def prices(spark, rows, code=1):
    data = [(code, D(d), None if v is None else Decimal(str(v)), TS) for d, v in rows]
    return spark.createDataFrame(data, PRICE_SCHEMA)


def returns_of(spark, rows, code=1):
    return series.daily_returns(series.valid_prices(prices(spark, rows, code)))


def catalogue_row(code, **kw):
    row = dict(scheme_code=code, isin=None, isin2=None, scheme_name=f"Scheme {code}", amc="AMC A",
               scheme_type="Open Ended Schemes", category="Equity Scheme - Large Cap Fund",
               category_sub="Large Cap Fund", category_group_clean="Equity Scheme", category_group="Equity",
               scheme_plan="Direct", scheme_option="Growth", first_date=D("2015-01-01"),
               last_date=D("2026-09-01"), is_active=True, is_stale=False, txic_code=None,
               aaum_cr_quarterly_avg="100.5", aaum_quarter="Apr-Jun 2026",
               aaum_quarter_end=D("2026-06-30"), nav_date=D("2026-09-01"), nav="10.0")
    row.update(kw)
    return row


CAT_SCHEMA = ("scheme_code bigint, isin string, isin2 string, scheme_name string, amc string, "
              "scheme_type string, category string, category_sub string, category_group_clean string, "
              "category_group string, scheme_plan string, scheme_option string, first_date date, "
              "last_date date, is_active boolean, is_stale boolean, txic_code string, "
              "aaum_cr_quarterly_avg string, aaum_quarter string, aaum_quarter_end date, nav_date date, nav string")


def catalogue(spark, rows):
    return spark.createDataFrame([tuple(r.values()) for r in rows], CAT_SCHEMA)


def test_returns_skip_invalid_prices(spark):
    out = returns_of(spark, [("2024-01-01", 100), ("2024-01-02", None), ("2024-01-03", 0),
                             ("2024-01-04", 110)]).orderBy("nav_date").collect()
    assert [r.daily_return for r in out] == [None, pytest.approx(0.10)]
    assert out[1].previous_nav == Decimal("100.0000")


def _summary(spark, rows):
    clean = returns_of(spark, rows)
    universe = typed_catalogue(catalogue(spark, [catalogue_row(1)]))
    return metrics.performance_summary(clean, universe).collect()[0]


def test_lookback_uses_calendar_years_and_leap_day(spark):
    r = _summary(spark, [("2023-02-28", 110), ("2023-03-01", 115), ("2024-02-29", 121)])
    assert r.return_1y == pytest.approx(0.10)
    assert r.cagr_3y is None


def test_lookback_accepts_an_old_match(spark):
    r = _summary(spark, [("2020-06-01", 100), ("2024-01-03", 133.1)])
    assert r.return_1y == pytest.approx(0.331)
    assert r.cagr_3y == pytest.approx(0.10)


def test_break_bands_are_inclusive(spark):
    rows = [(1, D("2024-01-02"), Decimal(n), Decimal(p), None) for n, p in
            [("8", "1"), ("12", "1"), ("0.125", "1"), ("7.99", "1"), ("50", "1")]]
    rows = [(i, d, n, p, r) for i, (_, d, n, p, r) in enumerate(rows)]
    got = series.nav_breaks(spark.createDataFrame(rows, RETURN_SCHEMA)).orderBy("scheme_code").collect()
    assert [(r.scheme_code, r.break_type) for r in got] == [(0, "x10"), (1, "x10"), (2, "/10")]


def test_null_match_loses_the_horizon_in_the_investor_dataset(spark):
    rows = [("2023-01-02", 100), ("2023-01-03", None), ("2024-01-03", 110)]
    assert _summary(spark, rows).return_1y == pytest.approx(0.10)
    universe = typed_catalogue(catalogue(spark, [catalogue_row(1)]))
    resolved = series.resolved_prices(prices(spark, rows))
    perf = metrics.fund_performance(resolved, universe).collect()[0]
    assert perf.nav_1y_ago is None and perf.return_1y is None


def test_zero_first_price_gives_no_inception_growth(spark):
    resolved = series.resolved_prices(prices(spark, [("2020-01-01", 0), ("2024-01-01", 120)]))
    r = metrics.inception_growth(resolved).collect()[0]
    assert r.cagr_since_inception is None


def _clean_with_returns(spark, values):
    rows = [(1, D("2024-01-01") + dt.timedelta(days=i), Decimal("1"), Decimal("1"), v)
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, RETURN_SCHEMA)


def test_risk_statistics(spark):
    r = metrics.risk_metrics(_clean_with_returns(spark, [0.1, -0.1, 0.0, 0.2, None])).collect()[0]
    assert r.trading_days == 4
    assert r.avg_daily_return == pytest.approx(0.05)
    assert r.daily_volatility == pytest.approx(0.129099, abs=1e-6)
    assert r.annualized_volatility == pytest.approx(2.049390, abs=1e-6)
    assert r.downside_deviation == pytest.approx(0.05)
    assert r.annualized_downside_deviation == pytest.approx(0.793725, abs=1e-6)
    assert (r.positive_days, r.negative_days, r.positive_day_ratio) == (2, 1, 0.5)


def test_risk_rows_need_a_return(spark):
    one = returns_of(spark, [("2024-01-01", 100)])
    assert metrics.risk_metrics(one).count() == 0
    two = metrics.risk_metrics(returns_of(spark, [("2024-01-01", 100), ("2024-01-02", 101)])).collect()
    assert len(two) == 1 and two[0].daily_volatility is None


def test_maximum_drawdown(spark):
    clean = returns_of(spark, [("2024-01-01", 100), ("2024-01-02", 120), ("2024-01-03", 90),
                               ("2024-01-04", 130)])
    assert metrics.maximum_drawdown(clean).collect()[0].maximum_drawdown == pytest.approx(-0.25)
    rising = returns_of(spark, [("2024-01-01", 100), ("2024-01-02", 120)])
    assert metrics.maximum_drawdown(rising).collect()[0].maximum_drawdown == 0.0


def test_periods_start_from_their_own_first_price(spark):
    clean = returns_of(spark, [("2024-01-02", 100), ("2024-01-31", 110), ("2024-02-01", 121),
                               ("2024-02-29", 133.1)])
    months = [r.monthly_return for r in metrics.monthly_returns(clean).orderBy("month").collect()]
    assert months == [pytest.approx(0.10), pytest.approx(0.10)]
    assert metrics.annual_returns(clean).collect()[0].annual_return == pytest.approx(0.331)
    single = metrics.annual_returns(returns_of(spark, [("2024-05-05", 50)])).collect()[0]
    assert single.annual_return == 0.0


def test_ratios_need_a_positive_divisor(spark):
    df = spark.createDataFrame([(1, 0.0, 0.0, 0.0)],
                               "scheme_code bigint, cagr_3y double, annualized_volatility double, maximum_drawdown double")
    r = ranking.risk_adjusted_ratios(df).collect()[0]
    assert r.return_volatility_ratio is None and r.return_drawdown_ratio is None


def _metrics_rows(spark, rows):
    cols = ranking.INVESTOR_BASE_COLUMNS
    base = {c: None for c in cols}
    data = []
    for r in rows:
        x = dict(base)
        x.update(r)
        data.append(tuple(x[c] for c in cols))
    types = {c: "double" for c in cols}
    types.update(scheme_code="bigint", return_observations="bigint", first_date="date", last_date="date",
                 latest_nav_date="date", first_nav_date="date", is_active="boolean", is_stale="boolean")
    for c in ("scheme_name", "amc", "scheme_type", "category", "category_sub", "category_group_clean",
              "category_group", "scheme_plan", "scheme_option"):
        types[c] = "string"
    return spark.createDataFrame(data, ", ".join(f"{c} {types[c]}" for c in cols))


def test_ranks_tie_and_put_missing_values_last(spark):
    df = _metrics_rows(spark, [dict(scheme_code=i, category_group_clean="Equity Scheme", category="C",
                                    cagr_3y=v) for i, v in enumerate([0.2, 0.2, 0.1, None, None])])
    ranks = ranking.fund_rankings(df).orderBy("scheme_code").collect()
    assert [r.return_rank_3y for r in ranks] == [1, 1, 3, 4, 4]
    assert all(r.composite_score == r.return_rank_3y + 3 for r in ranks)


def test_direct_only_cohort_has_no_regular_figures(spark):
    df = _metrics_rows(spark, [dict(scheme_code=1, scheme_plan="Direct", cagr_3y=0.1, category="C",
                                    category_sub="S", category_group_clean="G")])
    r = summaries.direct_regular_comparison(df).collect()[0]
    assert (r.direct_schemes, r.regular_schemes) == (1, 0)
    assert r.avg_regular_3y_cagr is None and r.median_regular_3y_cagr is None


def test_fund_house_counts_only_schemes_with_a_3y_cagr(spark):
    df = _metrics_rows(spark, [dict(scheme_code=i, amc="A", cagr_3y=v, is_active=True)
                               for i, v in enumerate([0.1, 0.3, None])])
    r = summaries.amc_analytics(df).collect()[0]
    assert r.total_schemes == 2
    assert r.median_3y_cagr == pytest.approx(0.2)


def test_age_tiers(spark):
    as_of = D("2026-09-05")
    ages = [364, 365, 1094, 1095, 1824, 1825, None]
    rows = [catalogue_row(i, first_date=None if a is None else as_of - dt.timedelta(days=a))
            for i, a in enumerate(ages)]
    cat = typed_catalogue(catalogue(spark, rows))
    funds = cat.select("scheme_code")
    got = ranking.fund_age_tier(funds, cat, "2026-09-05").orderBy("scheme_code").collect()
    assert [r.fund_age_tier for r in got] == ["<1Y", "1-3Y", "1-3Y", "3-5Y", "3-5Y", "5Y+", "5Y+"]
    again = ranking.fund_age_tier(ranking.fund_age_tier(funds, cat), cat)
    assert again.columns == ["scheme_code", "fund_age_tier"]


def test_universe_is_case_sensitive_but_preview_is_not(spark):
    cat = typed_catalogue(catalogue(spark, [catalogue_row(1, scheme_plan="direct"),
                                            catalogue_row(2, scheme_option="Growth "),
                                            catalogue_row(3), catalogue_row(3)]))
    assert [r.scheme_code for r in fund_universe(cat).collect()] == [3]
    assert eligible_by_category(cat).collect()[0].eligible_schemes == 2


def test_overlapping_break_windows_repeat_rows(spark):
    rows = [("2024-01-0%d" % d, v) for d, v in [(1, 10), (2, 10), (3, 100), (4, 10), (5, 10)]]
    ret = returns_of(spark, rows)
    ctx = break_context(ret, spark.createDataFrame([(1,)], "scheme_code bigint"), 0.25, 3)
    per_date = {r.nav_date: r["count"] for r in ctx.groupBy("nav_date").count().collect()}
    assert per_date[D("2024-01-03")] == 2 and ctx.select("event_date").distinct().count() == 2


def test_return_by_horizon_is_never_minus_one_without_history(spark):
    df = spark.createDataFrame([(1, 10.0, None, 0.0, -5.0)],
                               "scheme_code bigint, latest_nav double, nav_1y_ago double, "
                               "nav_3y_ago double, nav_5y_ago double")
    got = {r.horizon: r.fund_return for r in dashboard.return_by_horizon(df).collect()}
    assert got == {"1Y": None, "3Y": None, "5Y": None}


def test_cagr_exponent_is_not_truncated(spark):
    r = _summary(spark, [("2019-01-01", 100), ("2024-01-01", 161.051)])
    assert r.cagr_5y == pytest.approx(0.10)
    assert not math.isnan(r.cagr_5y)


def test_invalid_nav_text_never_errors(spark):
    from navlens.functions.columns import parse_nav
    df = spark.createDataFrame([(t,) for t in [" 10.5\t", "N.A.", "", None, "-3.2", "1e3", "12.34567"]],
                               "t string")
    got = [r.v for r in df.select(parse_nav("t").alias("v")).collect()]
    assert got == [Decimal("10.5000"), None, None, None, Decimal("-3.2000"), None, Decimal("12.3457")]
