"""Reports on how prices, returns and risk developed over a fund's history.

Windows over one scheme are bounded by the calendar (about 250 rows a year). Peer
groups, which grow with the number of schemes, are never gathered in one task.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from navlens.functions.columns import growth_rate, ratio, years_before
from navlens.operators.groupwise import join_on_groups, peer_ranks
from navlens.operators.metrics import TRADING_DAYS_PER_YEAR
from navlens.operators.series import scheme_window
from navlens.session import stage_table

HOLDING_YEARS = (1, 3, 5)
# A date as the number yyyymmdd: N years earlier is exactly N * YEAR less, and
# 29 February then falls between 28 February and 1 March.
YEAR = 10_000


def _calendar_window(start: int, end: int) -> Window:
    number = F.year("nav_date") * YEAR + F.month("nav_date") * 100 + F.day("nav_date")
    return Window.partitionBy("scheme_code").orderBy(number).rangeBetween(start, end)


def calendar_year_ranks(annual: DataFrame, universe: DataFrame) -> DataFrame:
    """Each scheme's annual return beside its rank among the schemes of its category in that year."""
    group = ["year", "category_group_clean", "category"]
    attributes = universe.select("scheme_code", "scheme_name", "amc", "category_group_clean", "category")
    ranked = peer_ranks(annual.select("scheme_code", "year", "annual_return").join(attributes, "scheme_code"),
                        ["year", "scheme_code"], group, [("category_rank", "annual_return", True)])
    sizes = ranked.groupBy(*group).agg(F.count(F.lit(1)).alias("category_schemes"))
    return join_on_groups(ranked, sizes, group).select(
        "year", "scheme_code", "scheme_name", "amc", "category_group_clean", "category", "annual_return",
        "category_schemes", "category_rank")


def drawdown_recoveries(drawdowns: DataFrame) -> DataFrame:
    """Every fall below a running peak: its depth, and the time to the trough and to recovery.

    Each row at the peak opens a span that lasts until the next such row; a span of
    more than one row is a fall, and the next span begins with the recovery.
    """
    spans = drawdowns.withColumn("_span", F.count_if(F.col("nav") >= F.col("running_peak")).over(
        scheme_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    falls = spans.groupBy("scheme_code", "_span").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("nav_date").alias("peak_date"), F.max("nav").alias("peak_nav"),
        F.min(F.struct("nav", "nav_date")).alias("_trough"))
    recovery = F.lead("peak_date").over(Window.partitionBy("scheme_code").orderBy("_span"))
    return falls.withColumn("recovery_date", recovery).where("_rows > 1").select(
        "scheme_code", "peak_date", "peak_nav", F.col("_trough.nav_date").alias("trough_date"),
        F.col("_trough.nav").alias("trough_nav"), (ratio("_trough.nav", "peak_nav") - 1).alias("depth"), "recovery_date",
        F.datediff("_trough.nav_date", "peak_date").cast("bigint").alias("days_to_trough"),
        F.datediff("recovery_date", "peak_date").cast("bigint").alias("days_to_recovery"))


def rolling_volatility(clean: DataFrame) -> DataFrame:
    """Annualised volatility of the daily returns of the calendar year up to each date.

    Null with fewer than two returns, and until the scheme has a year of history.
    """
    year = _calendar_window(1 - YEAR, 0)
    has_history = F.count(F.lit(1)).over(_calendar_window(Window.unboundedPreceding, -YEAR)) > 0
    volatility = F.stddev_samp("daily_return").over(year) * math.sqrt(TRADING_DAYS_PER_YEAR)
    return clean.select("scheme_code", "nav_date", F.count("daily_return").over(year).alias("return_observations"),
                        F.when(has_history, volatility).alias("annualized_volatility"))


def rolling_return_summary(clean: DataFrame, years: tuple[int, ...] = HOLDING_YEARS) -> DataFrame:
    """Spread of the returns over every holding period of 1, 3 and 5 years in a scheme's history.

    A period starts at the last price on or before its end date less N years.
    """
    starts = [F.last("nav").over(_calendar_window(Window.unboundedPreceding, -YEAR * n)).alias(f"_start{n}") for n in years]
    periods = clean.select("scheme_code", "nav", *starts).select("scheme_code", "nav", F.explode(F.array(*[
        F.struct(F.lit(n).cast("bigint").alias("horizon_years"), F.col(f"_start{n}").alias("start"),
                 growth_rate("nav", f"_start{n}", n).alias("growth")) for n in years])).alias("p")).where("p.start is not null")
    return periods.groupBy("scheme_code", "p.horizon_years").agg(
        F.count(F.lit(1)).alias("periods"), F.min("p.growth").alias("minimum_return"), F.avg("p.growth").alias("mean_return"),
        F.median("p.growth").alias("median_return"), F.max("p.growth").alias("maximum_return"),
        F.avg((F.col("nav") < F.col("p.start")).cast("double")).alias("negative_share"))


@F.pandas_udf(DoubleType())
def money_weighted_return(years: pd.Series, multiple: pd.Series) -> pd.Series:
    """The rate r at which equal payments, made ``years`` before the end, grow to ``multiple`` payments.

    Newton's method on the logarithm of the sum, which is convex and rises with
    log(1 + r), so it converges from any start. Null when r exceeds a double.
    """
    def solve(ages: np.ndarray, target: float) -> float | None:
        x = 0.0
        for _ in range(200):
            top = (x * ages).max()
            weights = np.exp(x * ages - top)
            step = (top + math.log(weights.sum()) - math.log(target)) * weights.sum() / (weights * ages).sum()
            x -= step
            if abs(step) <= 1e-15 * max(1.0, abs(x)):
                break
        return math.expm1(x) if x < 709.78 else None
    return pd.Series([solve(np.asarray(a, dtype=float), m) for a, m in zip(years, multiple)], dtype=float)


def monthly_investment_returns(clean: DataFrame, years: tuple[int, ...] = HOLDING_YEARS, amount: float = 1000.0) -> DataFrame:
    """What ``amount``, invested on the first price date of each month of the last 1, 3 and 5 years, became."""
    whole = scheme_window().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    month = F.trunc("nav_date", "month")
    rows = clean.select("scheme_code", "nav_date", "nav", F.first("nav_date").over(whole).alias("_first"),
                        F.last("nav_date").over(whole).alias("_last"), F.last("nav").over(whole).alias("_last_nav"),
                        F.lag(month).over(scheme_window()).alias("_month"))
    paid = rows.where((F.col("_month").isNull() | (F.col("_month") < month)) & (F.col("nav_date") < F.col("_last")))
    periods = F.explode(F.array(*[F.struct(F.lit(n).cast("bigint").alias("horizon_years"),
                                           years_before("_last", n).alias("start")) for n in years]))
    totals = (paid.withColumn("p", periods).where("nav_date > p.start and _first <= p.start")
              .groupBy("scheme_code", "p.horizon_years").agg(
                  F.count(F.lit(1)).alias("instalments"), F.sum(ratio("_last_nav", "nav")).alias("_multiple"),
                  F.collect_list(F.datediff("_last", "nav_date") / F.lit(365.0)).alias("_years")))
    return totals.select("scheme_code", "horizon_years", "instalments", (F.col("instalments") * F.lit(amount)).alias("invested"),
                         (F.col("_multiple") * F.lit(amount)).alias("final_value"),
                         money_weighted_return("_years", "_multiple").alias("annual_return"))


def nav_restatements(prices: DataFrame) -> DataFrame:
    """Prices above 0 that the feed later changed, with their first and final value.

    ``prices`` are typed feed rows. Rows of equal value collapse before the shuffle.
    """
    key = ["scheme_code", "nav_date"]
    values = prices.where("nav > 0").groupBy(*key, "nav").agg(F.min("published_at").alias("_from"), F.max("published_at").alias("_to"))
    found = values.groupBy(*key).agg(
        F.count(F.lit(1)).alias("nav_values"), F.min(F.struct("_from", (-F.col("nav")).alias("nav"))).alias("_first"),
        F.max(F.struct("_to", "nav")).alias("_final")).where("nav_values > 1")
    first, final = (-F.col("_first.nav")).cast("decimal(18,4)"), F.col("_final.nav")
    return found.select(*key, "nav_values", first.alias("first_nav"), final.alias("final_nav"),
                        F.col("_first._from").alias("first_published_at"), F.col("_final._to").alias("last_published_at"),
                        (ratio(final, first) - 1).alias("relative_change"))


def peer_benchmark_metrics(clean: DataFrame, universe: DataFrame) -> DataFrame:
    """Beta, correlation and tracking error against the mean return of the other schemes in the category group.

    Group sums and means are decimals, so that taking a scheme's own return out leaves no
    rounding error, and a constant benchmark is recognised for any number of peers.
    """
    day = ["category_group_clean", "nav_date"]
    returns = stage_table(clean.where("daily_return is not null").join(universe.select("scheme_code", "category_group_clean"), "scheme_code")
                          .select("scheme_code", *day, "daily_return", F.col("daily_return").cast("decimal(33,18)").alias("_exact")))
    sums = returns.groupBy(*day).agg(F.sum("_exact").cast("decimal(36,18)").alias("_sum"), F.count(F.lit(1)).alias("_schemes")).where("_schemes > 1")
    r, p = F.col("daily_return"), F.col("_peer").cast("double")
    peer = (F.col("_sum") - F.col("_exact")) / (F.col("_schemes") - 1).cast("decimal(10,0)")
    moves = F.min("_peer") < F.max("_peer")
    correlation = F.try_divide(F.covar_samp(r, p), F.stddev_samp(r) * F.stddev_samp(p))
    return (join_on_groups(returns, sums, day, "inner").withColumn("_peer", peer)
            .groupBy("scheme_code", "category_group_clean").agg(
                F.count(F.lit(1)).alias("observations"), F.when(moves, F.try_divide(F.covar_samp(r, p), F.var_samp(p))).alias("beta"),
                F.when(moves & (F.min(r) < F.max(r)), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), correlation))).alias("correlation"),
                (F.stddev_samp(r - p) * math.sqrt(TRADING_DAYS_PER_YEAR)).alias("tracking_error")))


def survivorship_bias(annual: DataFrame, schemes: DataFrame) -> DataFrame:
    """Mean annual return of all schemes and of those still active, per category group and year."""
    rows = annual.join(schemes.select("scheme_code", "category_group_clean", "is_active"), "scheme_code")
    means = rows.groupBy("category_group_clean", "year").agg(
        F.count(F.lit(1)).alias("all_schemes"), F.count_if("is_active").alias("active_schemes"),
        F.avg("annual_return").alias("all_return"), F.avg(F.when(F.col("is_active"), F.col("annual_return"))).alias("active_return"))
    return means.withColumn("bias", F.col("active_return") - F.col("all_return"))
