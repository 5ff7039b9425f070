"""Per-scheme metrics over a price series.

Each profile below computes everything it needs for a scheme in one window pass
and one aggregate over the same ``scheme_code`` partitioning, so the plan has a
single exchange and a single sort on the series; the per-metric operators are
projections of a profile and Catalyst prunes what a caller does not use.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from navlens.functions.columns import growth_rate, ratio, years_before
from navlens.operators.series import BREAK_BANDS, break_type, scheme_window

TRADING_DAYS_PER_YEAR = 252
CLEAN_HORIZONS = (1, 3, 5, 10)
INVESTOR_HORIZONS = (1, 3, 5)


def _whole_series() -> Window:
    return scheme_window().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _up_to_row() -> Window:
    return scheme_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _pick(dates, largest: bool = True):
    """The (nav_date, nav) of the greatest (or least) non-null date in ``dates``.

    Built from ``max``/``max_by`` over fixed-width values so the aggregate can
    hash instead of sort; null when no row qualifies.
    """
    d = F.max(dates) if largest else F.min(dates)
    v = F.max_by("nav", dates) if largest else F.min_by("nav", dates)
    return F.when(d.isNotNull(), F.struct(d.alias("nav_date"), v.alias("nav")))


def _return_stats(r, periods: int = TRADING_DAYS_PER_YEAR) -> list:
    """Aggregates over the non-null values of a daily return column."""
    sqrt_p = math.sqrt(periods)
    downside_sq = F.when(r.isNotNull(), F.pow(F.least(r, F.lit(0.0)), F.lit(2.0)))
    return [
        F.count(r).alias("trading_days"),
        F.avg(r).alias("avg_daily_return"),
        F.stddev_samp(r).alias("daily_volatility"),
        (F.stddev_samp(r) * F.lit(sqrt_p)).alias("annualized_volatility"),
        F.min(r).alias("worst_daily_return"),
        F.max(r).alias("best_daily_return"),
        F.count_if(r > 0).alias("positive_days"),
        F.count_if(r < 0).alias("negative_days"),
        F.try_divide(F.count_if(r > 0).cast("double"), F.count(r).cast("double")).alias("positive_day_ratio"),
        F.sqrt(F.avg(downside_sq)).alias("downside_deviation"),
        (F.sqrt(F.avg(downside_sq)) * F.lit(sqrt_p)).alias("annualized_downside_deviation"),
    ]


RISK_COLUMNS = ["trading_days", "avg_daily_return", "daily_volatility", "annualized_volatility",
                "worst_daily_return", "best_daily_return", "positive_days", "negative_days",
                "positive_day_ratio", "downside_deviation", "annualized_downside_deviation"]


# ---------------------------------------------------------------- clean series

def drawdown_series(series: DataFrame) -> DataFrame:
    """Running peak and ``nav / running_peak - 1`` for every row of a series."""
    peak = F.max("nav").over(_up_to_row())
    return (series.withColumn("running_peak", peak)
            .withColumn("drawdown", ratio("nav", "running_peak") - F.lit(1.0))
            .select("scheme_code", "nav_date", "nav", "running_peak", "drawdown"))


def clean_series_profile(clean: DataFrame, horizons=CLEAN_HORIZONS,
                         periods: int = TRADING_DAYS_PER_YEAR) -> DataFrame:
    """One row per scheme of a clean return series with every clean metric.

    Columns: latest price and date; for each horizon N the last row dated on or
    before ``latest_nav_date`` minus N calendar years (``_lb{N}`` struct of date
    and nav, null without one); daily-return statistics; maximum drawdown.
    """
    s = (clean.withColumn("latest_nav_date", F.max("nav_date").over(_whole_series()))
         .withColumn("_peak", F.max("nav").over(_up_to_row())))
    aggs = [_pick(F.col("nav_date")).alias("_latest")]
    for n in horizons:
        target = years_before("latest_nav_date", n)
        aggs.append(_pick(F.when(F.col("nav_date") <= target, F.col("nav_date"))).alias(f"_lb{n}"))
    aggs += _return_stats(F.col("daily_return"), periods)
    aggs.append(F.min(ratio("nav", "_peak") - F.lit(1.0)).alias("maximum_drawdown"))
    return (s.groupBy("scheme_code", "latest_nav_date").agg(*aggs)
            .withColumn("latest_nav", F.col("_latest.nav")))


def lookback_nav(clean: DataFrame, horizons=CLEAN_HORIZONS) -> DataFrame:
    """Per scheme and horizon, the last price on or before latest date minus N years."""
    prof = clean_series_profile(clean, horizons)
    rows = F.explode(F.array(*[
        F.struct(F.lit(n).cast("bigint").alias("horizon_years"),
                 years_before("latest_nav_date", n).alias("target_date"),
                 F.col(f"_lb{n}").alias("hit"))
        for n in horizons]))
    return (prof.select("scheme_code", "latest_nav_date", rows.alias("h"))
            .where(F.col("h.hit").isNotNull())
            .select("scheme_code", "h.horizon_years", "latest_nav_date", "h.target_date",
                    F.col("h.hit.nav_date").alias("lookback_nav_date"),
                    F.col("h.hit.nav").alias("lookback_nav")))


def risk_metrics(clean: DataFrame, periods: int = TRADING_DAYS_PER_YEAR) -> DataFrame:
    """Daily-return statistics per scheme; schemes without a return give no row."""
    stats = clean.groupBy("scheme_code").agg(*_return_stats(F.col("daily_return"), periods))
    return stats.where(F.col("trading_days") > 0).select("scheme_code", *RISK_COLUMNS)


def maximum_drawdown(clean: DataFrame) -> DataFrame:
    """Deepest fall from a running peak per scheme; 0 when the price never falls."""
    return (drawdown_series(clean).groupBy("scheme_code")
            .agg(F.min("drawdown").alias("maximum_drawdown")))


PERFORMANCE_SUMMARY_COLUMNS = [
    "scheme_code", "scheme_name", "amc", "category", "category_sub", "category_group_clean",
    "scheme_plan", "scheme_option", "first_date", "latest_nav_date", "latest_nav", "return_1y",
    "cagr_3y", "cagr_5y", "cagr_10y", "aaum_cr_quarterly_avg", "aaum_quarter", "is_active",
    "is_stale",
]


def _clean_returns_columns(prof: DataFrame) -> DataFrame:
    latest = F.col("latest_nav").cast("double")
    out = prof.withColumn("latest_nav", latest)
    for n, name in ((1, "return_1y"), (3, "cagr_3y"), (5, "cagr_5y"), (10, "cagr_10y")):
        out = out.withColumn(name, growth_rate(F.col("latest_nav"), F.col(f"_lb{n}.nav"), n))
    return out


def performance_summary(clean: DataFrame, universe: DataFrame) -> DataFrame:
    """Latest price, 1-year return and 3, 5, 10-year CAGR with catalogue attributes."""
    prof = _clean_returns_columns(clean_series_profile(clean))
    attrs = universe.drop("latest_nav_date", "latest_nav")
    return prof.join(attrs, "scheme_code", "inner").select(*PERFORMANCE_SUMMARY_COLUMNS)


CLEAN_ANALYTICS_COLUMNS = PERFORMANCE_SUMMARY_COLUMNS + RISK_COLUMNS + ["maximum_drawdown"]


def clean_fund_analytics(clean: DataFrame, universe: DataFrame) -> DataFrame:
    """Performance, risk and drawdown of every scheme with a clean row (one pass)."""
    prof = _clean_returns_columns(clean_series_profile(clean))
    no_returns = F.col("trading_days") == 0
    for c in RISK_COLUMNS:
        prof = prof.withColumn(c, F.when(~no_returns, F.col(c)))
    attrs = universe.drop("latest_nav_date", "latest_nav")
    return prof.join(attrs, "scheme_code", "inner").select(*CLEAN_ANALYTICS_COLUMNS)


def period_returns(clean: DataFrame, period: str) -> DataFrame:
    """First and last price of each calendar year or month, and their return.

    ``period`` is ``"year"`` or ``"month"``. A period starts from its own first
    price, so a one-row period returns 0 and months need not compound to years.
    """
    if period == "year":
        key = F.year("nav_date").cast("bigint").alias("year")
    elif period == "month":
        key = F.trunc("nav_date", "month").alias("month")
    else:
        raise ValueError(f"period must be 'year' or 'month', not {period!r}")
    label = "annual_return" if period == "year" else "monthly_return"
    g = clean.groupBy("scheme_code", key).agg(
        F.min_by("nav", "nav_date").alias("beginning_nav"),
        F.max_by("nav", "nav_date").alias("ending_nav"))
    return g.select("scheme_code", period, "beginning_nav", "ending_nav",
                    (ratio("ending_nav", "beginning_nav") - F.lit(1.0)).alias(label))


def annual_returns(clean: DataFrame) -> DataFrame:
    """Calendar-year return of each series, from the year's first price to its last."""
    return period_returns(clean, "year")


def monthly_returns(clean: DataFrame) -> DataFrame:
    """Calendar-month return of each series; ``month`` is the month's first day."""
    return period_returns(clean, "month")


# ------------------------------------------------------------- investor series

def investor_series_profile(prices: DataFrame, horizons=INVESTOR_HORIZONS,
                            periods: int = TRADING_DAYS_PER_YEAR) -> DataFrame:
    """One row per scheme of resolved prices (null navs kept) with end points,
    horizon matches, drawdown and return statistics.

    ``prices`` holds ``nav`` (the resolved price of each date, possibly null)
    and, when return statistics are wanted, ``valid_nav`` (the resolved valid
    price of the date, see ``series.price_picks``). ``latest_nav_date`` is the
    greatest date with a non-null nav. For each horizon the match (``_h{N}``) is
    the row with the greatest date on or before the target, whatever its nav.
    The drawdown skips rows whose running peak is not above 0. Returns link
    consecutive valid prices, and ``has_break`` flags a scheme with a unit break
    between them; everything comes from one window pass and one aggregate over
    the same scheme partitioning.
    """
    if "valid_nav" not in prices.columns:
        prices = prices.withColumn("valid_nav", F.lit(None).cast("decimal(18,4)"))
    nav_date_if_priced = F.when(F.col("nav").isNotNull(), F.col("nav_date"))
    before = scheme_window().rowsBetween(Window.unboundedPreceding, -1)
    prev_valid = F.last("valid_nav", ignorenulls=True).over(before)
    s = (prices.withColumn("latest_nav_date", F.max(nav_date_if_priced).over(_whole_series()))
         .withColumn("_peak", F.max("nav").over(_up_to_row()))
         .withColumn("_prev_valid", prev_valid))
    r = F.when(F.col("valid_nav").isNotNull(), ratio("valid_nav", "_prev_valid") - F.lit(1.0))
    aggs = [_pick(nav_date_if_priced, largest=False).alias("_first"),
            _pick(nav_date_if_priced).alias("_last")]
    for n in horizons:
        target = years_before("latest_nav_date", n)
        aggs.append(_pick(F.when(F.col("nav_date") <= target, F.col("nav_date"))).alias(f"_h{n}"))
    dd = F.when(F.col("nav").isNotNull() & (F.col("_peak") > 0), ratio("nav", "_peak") - F.lit(1.0))
    aggs.append(F.min(dd).alias("maximum_drawdown"))
    aggs.append(F.count(r).alias("return_observations"))
    aggs.append((F.stddev_samp(r) * F.lit(math.sqrt(periods))).alias("annualized_volatility"))
    jump = ratio("valid_nav", "_prev_valid")
    is_break = F.col("_prev_valid").isNotNull() & break_type(jump, BREAK_BANDS).isNotNull()
    aggs.append(F.coalesce(F.max(is_break), F.lit(False)).alias("has_break"))
    return s.groupBy("scheme_code", "latest_nav_date").agg(*aggs)


def series_endpoints(prices: DataFrame) -> DataFrame:
    """First and latest non-null price and their dates per scheme."""
    prof = investor_series_profile(prices)
    return (prof.where(F.col("_first").isNotNull())
            .select("scheme_code",
                    F.col("_first.nav_date").alias("first_nav_date"),
                    F.col("_first.nav").alias("first_nav"),
                    F.col("_last.nav_date").alias("latest_nav_date"),
                    F.col("_last.nav").alias("latest_nav")))


def horizon_nav(prices: DataFrame, horizons=INVESTOR_HORIZONS) -> DataFrame:
    """As-of match of each scheme's N-year target date to its resolved prices.

    A match whose nav is null gives no row; earlier rows are not tried.
    """
    prof = investor_series_profile(prices, horizons)
    rows = F.explode(F.array(*[
        F.struct(F.lit(f"{n}Y").alias("horizon"),
                 years_before("latest_nav_date", n).alias("target_date"),
                 F.col(f"_h{n}").alias("hit"))
        for n in horizons]))
    return (prof.select("scheme_code", "latest_nav_date", rows.alias("h"))
            .where(F.col("h.hit.nav").isNotNull())
            .select("scheme_code", "latest_nav_date", "h.horizon", "h.target_date",
                    F.col("h.hit.nav").alias("historical_nav"),
                    F.col("h.hit.nav_date").alias("historical_nav_date")))


def cagr_since_inception(first_nav, latest_nav, days):
    """``(latest / first) ^ (365.25 / days) - 1``; null unless days, latest and first are above 0."""
    ok = (days > 0) & (latest_nav > 0) & (first_nav > 0)
    growth = F.pow(ratio(latest_nav, first_nav), F.lit(365.25) / days.cast("double")) - F.lit(1.0)
    return F.when(ok, growth)


def inception_growth(prices: DataFrame) -> DataFrame:
    """Annualised growth of each scheme from its first non-null price to its latest."""
    ends = series_endpoints(prices)
    first, latest = F.col("first_nav").cast("double"), F.col("latest_nav").cast("double")
    days = F.datediff("latest_nav_date", "first_nav_date")
    return ends.select("scheme_code", "first_nav_date", first.alias("first_nav"),
                       "latest_nav_date", latest.alias("latest_nav"),
                       cagr_since_inception(first, latest, days).alias("cagr_since_inception"))


FUND_PERFORMANCE_COLUMNS = [
    "scheme_code", "scheme_name", "amc", "scheme_type", "category", "category_sub",
    "category_group_clean", "category_group", "scheme_plan", "scheme_option", "first_date",
    "last_date", "is_active", "is_stale", "latest_nav_date", "latest_nav", "first_nav_date",
    "nav_1y_ago", "nav_3y_ago", "nav_5y_ago", "return_1y", "cagr_3y", "cagr_5y",
    "cagr_since_inception",
]


def _horizon_value(n: int):
    hit = F.col(f"_h{n}")
    return F.when(hit.isNotNull() & hit.nav.isNotNull(), hit.nav.cast("double"))


def fund_performance_from_profile(prof: DataFrame, universe: DataFrame) -> DataFrame:
    """Fund performance of every universe scheme from an investor series profile.

    A negative latest price has a simple return but no CAGR.
    """
    latest = F.col("_last.nav").cast("double")
    first = F.col("_first.nav").cast("double")
    days = F.datediff("_last.nav_date", "_first.nav_date")
    metrics = prof.select(
        "scheme_code",
        F.col("_last.nav_date").alias("latest_nav_date"),
        latest.alias("latest_nav"),
        F.col("_first.nav_date").alias("first_nav_date"),
        _horizon_value(1).alias("nav_1y_ago"),
        _horizon_value(3).alias("nav_3y_ago"),
        _horizon_value(5).alias("nav_5y_ago"),
        cagr_since_inception(first, latest, days).alias("cagr_since_inception"),
    )
    out = universe.drop("latest_nav_date", "latest_nav").join(metrics, "scheme_code", "left")
    for n, name in ((1, "return_1y"), (3, "cagr_3y"), (5, "cagr_5y")):
        past = F.col(f"nav_{n}y_ago")
        usable = past > 0 if n == 1 else (past > 0) & (F.col("latest_nav") >= 0)
        out = out.withColumn(name, F.when(usable, growth_rate(F.col("latest_nav"), past, n)))
    return out.select(*FUND_PERFORMANCE_COLUMNS)


def fund_performance(prices: DataFrame, universe: DataFrame) -> DataFrame:
    """Per universe scheme, with or without prices: end points, 1/3/5-year horizon
    prices, returns and since-inception CAGR."""
    return fund_performance_from_profile(investor_series_profile(prices), universe)


def fund_risk_from_profile(profile: DataFrame) -> DataFrame:
    """Return count, annualised volatility and maximum drawdown per scheme with a return."""
    return (profile.where(F.col("return_observations") > 0)
            .select("scheme_code", "return_observations", "annualized_volatility", "maximum_drawdown"))


def fund_risk(picks: DataFrame, periods: int = TRADING_DAYS_PER_YEAR) -> DataFrame:
    """Fund risk from resolved price picks (``nav`` and ``valid_nav`` per date).

    Volatility uses returns between consecutive valid prices; the drawdown uses
    all non-null resolved prices (zero and negative kept).
    """
    return fund_risk_from_profile(investor_series_profile(picks, periods=periods))
