"""Roll-ups per category group, category and fund house. Inputs have one row per scheme."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navlens.functions.columns import round_half_up
from navlens.operators.groupwise import group_medians, join_on_groups

GROUPS = (("equity_schemes", "Equity Scheme"), ("debt_schemes", "Debt Scheme"),
          ("hybrid_schemes", "Hybrid Scheme"), ("other_schemes", "Other Scheme"))


def _clean_rollup(analytics: DataFrame, key: str, with_avg_aum: bool) -> DataFrame:
    aggs = [
        F.count(F.lit(1)).alias("scheme_count"),
        F.avg("return_1y").alias("avg_return_1y"),
        F.avg("cagr_3y").alias("avg_cagr_3y"),
        F.avg("cagr_5y").alias("avg_cagr_5y"),
        F.avg("annualized_volatility").alias("avg_volatility"),
        F.avg("maximum_drawdown").alias("avg_max_drawdown"),
    ]
    if with_avg_aum:
        aggs.append(F.avg("aaum_cr_quarterly_avg").alias("avg_aum_cr"))
    aggs.append(F.sum("aaum_cr_quarterly_avg").alias("total_aum_cr"))
    return analytics.groupBy(key).agg(*aggs)


def category_summary(analytics: DataFrame) -> DataFrame:
    """Per category group of the clean analytics: count, mean returns, risk and assets."""
    return _clean_rollup(analytics, "category_group_clean", with_avg_aum=True)


def amc_summary(analytics: DataFrame) -> DataFrame:
    """Per fund house of the clean analytics: count, mean returns and risk, total assets."""
    return _clean_rollup(analytics, "amc", with_avg_aum=False)


def _with_cagr(analytics: DataFrame) -> DataFrame:
    return analytics.where(F.col("cagr_3y").isNotNull())


def direct_regular_comparison(analytics: DataFrame) -> DataFrame:
    """Mean and exact median 3-year CAGR of Direct and Regular plans per category."""
    rows = _with_cagr(analytics)
    direct = F.col("scheme_plan") == F.lit("Direct")
    regular = F.col("scheme_plan") == F.lit("Regular")
    cagr = F.col("cagr_3y")
    group = ["category_group_clean", "category", "category_sub"]
    out = rows.groupBy(*group).agg(
        F.count_if(direct).alias("direct_schemes"),
        F.count_if(regular).alias("regular_schemes"),
        F.avg(F.when(direct, cagr)).alias("avg_direct_3y_cagr"),
        F.avg(F.when(regular, cagr)).alias("avg_regular_3y_cagr"),
    )
    per_plan = group_medians(rows.where(direct | regular), group + ["scheme_plan"], "cagr_3y", "_m")
    medians = per_plan.groupBy(*group).agg(
        F.max(F.when(F.col("scheme_plan") == F.lit("Direct"), F.col("_m"))).alias("median_direct_3y_cagr"),
        F.max(F.when(F.col("scheme_plan") == F.lit("Regular"), F.col("_m"))).alias("median_regular_3y_cagr"))
    out = join_on_groups(out, medians, group)
    return out.select(*group, "direct_schemes", "regular_schemes", "avg_direct_3y_cagr",
                      "avg_regular_3y_cagr", "median_direct_3y_cagr", "median_regular_3y_cagr")


def growth_idcw_comparison(analytics: DataFrame) -> DataFrame:
    """Mean 3-year CAGR of the Growth and payout (IDCW) options per category group."""
    rows = _with_cagr(analytics)
    growth = F.col("scheme_option") == F.lit("Growth")
    idcw = F.col("scheme_option") == F.lit("IDCW")
    cagr = F.col("cagr_3y")
    return rows.groupBy("category_group_clean").agg(
        F.count_if(growth).alias("growth_schemes"),
        F.count_if(idcw).alias("idcw_schemes"),
        F.avg(F.when(growth, cagr)).alias("avg_growth_3y_cagr"),
        F.avg(F.when(idcw, cagr)).alias("avg_idcw_3y_cagr"),
    )


def amc_analytics(analytics: DataFrame) -> DataFrame:
    """Per fund house with a 3-year CAGR: counts by group and activity, level and
    spread of 3-year CAGR, mean volatility and drawdown."""
    rows = _with_cagr(analytics)
    aggs = [F.count(F.lit(1)).alias("total_schemes"), F.count_if("is_active").alias("active_schemes")]
    aggs += [F.count_if(F.col("category_group_clean") == F.lit(label)).alias(name) for name, label in GROUPS]
    aggs += [
        F.avg("cagr_3y").alias("average_3y_cagr"),
        F.avg("annualized_volatility").alias("average_volatility"),
        F.avg("maximum_drawdown").alias("average_maximum_drawdown"),
        F.stddev_samp("cagr_3y").alias("cagr_consistency_spread"),
    ]
    out = join_on_groups(rows.groupBy("amc").agg(*aggs),
                         group_medians(rows, ["amc"], "cagr_3y", "median_3y_cagr"), ["amc"])
    return out.select("amc", "total_schemes", "active_schemes", *[n for n, _ in GROUPS], "average_3y_cagr",
                      "median_3y_cagr", "average_volatility", "average_maximum_drawdown",
                      "cagr_consistency_spread")


def category_distribution(analytics: DataFrame) -> DataFrame:
    """Per category group: schemes, active schemes, mean and median 3-year CAGR and
    mean volatility, in percent to 2 places."""
    group = ["category_group_clean"]
    out = analytics.groupBy(*group).agg(
        F.count(F.lit(1)).alias("schemes"),
        F.count_if(F.col("is_active")).alias("active_schemes"),
        round_half_up(F.avg("cagr_3y") * 100, 2).alias("average_3y_cagr_pct"),
        round_half_up(F.avg("annualized_volatility") * 100, 2).alias("average_volatility_pct"),
    )
    medians = group_medians(analytics, group, "cagr_3y", "_median")
    out = join_on_groups(out, medians, group)
    return out.select(*group, "schemes", "active_schemes", "average_3y_cagr_pct",
                      round_half_up(F.col("_median") * 100, 2).alias("median_3y_cagr_pct"),
                      "average_volatility_pct")


def approx_category_cagr_medians(analytics: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median 3-year CAGR per category, with exact scheme counts.

    Uses a mergeable quantile sketch, so a large category is summarised by
    partial aggregates instead of one task holding all of its values.
    """
    rows = _with_cagr(analytics)
    return rows.groupBy("category_group_clean", "category").agg(
        F.count(F.lit(1)).alias("schemes"),
        F.percentile_approx("cagr_3y", 0.5, accuracy).alias("approx_median_3y_cagr"),
    )
