"""Report tables behind the investor dashboard: horizons, peers, headline figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from navlens.functions.columns import ratio, round_half_up
from navlens.operators.groupwise import join_on_groups, peer_ranks
from navlens.operators.topk import top_k

HORIZONS = (("1Y", "nav_1y_ago", 1), ("3Y", "nav_3y_ago", 3), ("5Y", "nav_5y_ago", 5))


def return_by_horizon(funds: DataFrame) -> DataFrame:
    """One row per fund and horizon: the 1-year simple return or the 3/5-year CAGR.

    Null (never -100%) when either price is missing or the past price is 0; for
    3 and 5 years also when the price ratio is negative.
    """
    rows = F.explode(F.array(*[
        F.struct(F.lit(h).alias("horizon"), F.col(c).cast("double").alias("past"),
                 F.lit(n).alias("years"))
        for h, c, n in HORIZONS]))
    x = funds.select("scheme_code", F.col("latest_nav").cast("double").alias("latest"), rows.alias("h"))
    r = ratio("latest", "h.past")
    usable = F.col("latest").isNotNull() & F.col("h.past").isNotNull() & (F.col("h.past") != 0)
    cagr = F.pow(r, F.lit(1.0) / F.col("h.years").cast("double")) - F.lit(1.0)
    value = (F.when(~usable, F.lit(None).cast("double"))
             .when(F.col("h.years") == 1, r - F.lit(1.0))
             .when(r >= 0, cagr))
    return x.select("scheme_code", "h.horizon", value.alias("fund_return"))


def fund_vs_category(by_horizon: DataFrame, funds: DataFrame) -> DataFrame:
    """Each fund's horizon return beside its category group's mean and its rank.

    The group mean is an aggregate joined back and the rank is computed by
    ``groupwise.peer_ranks``, so no category group is gathered in one task.
    """
    attrs = funds.select("scheme_code", "scheme_name", "amc", "category_group_clean", "fund_age_tier")
    x = by_horizon.join(attrs, "scheme_code", "inner")
    group = ["category_group_clean", "horizon"]
    means = x.groupBy(*group).agg(F.avg("fund_return").alias("category_return"))
    x = join_on_groups(x, means, group)
    x = peer_ranks(x, ["scheme_code", "horizon"], group, [("category_rank", "fund_return", True)])
    return x.select("scheme_code", "horizon", "scheme_name", "amc", "category_group_clean",
                    "fund_age_tier", "fund_return", "category_return",
                    (F.col("fund_return") - F.col("category_return")).alias("difference"),
                    "category_rank")


def overview_kpis(funds: DataFrame) -> DataFrame:
    """Schemes, fund houses, mean 3-year CAGR and mean maximum drawdown."""
    return funds.agg(F.count(F.lit(1)).alias("schemes"),
                     F.count_distinct("amc").alias("amcs"),
                     F.avg("cagr_3y").alias("avg_cagr_3y"),
                     F.avg("maximum_drawdown").alias("avg_max_drawdown"))


def tier_category_counts(funds: DataFrame) -> DataFrame:
    """Schemes per (age tier, category group)."""
    return (funds.groupBy("fund_age_tier", "category_group_clean")
            .agg(F.count(F.lit(1)).alias("schemes")))


def amc_landscape(funds: DataFrame) -> DataFrame:
    """Fund houses ranked by scheme count, with their mean 3-year CAGR.

    The rank runs over the per-house aggregate (one row per fund house), never
    over scheme rows.
    """
    per = funds.groupBy("amc").agg(F.count(F.lit(1)).alias("schemes"),
                                   F.avg("cagr_3y").alias("avg_cagr_3y"))
    rank = F.rank().over(Window.orderBy(F.col("schemes").desc())).cast("bigint")
    return per.withColumn("scheme_rank", rank)


def return_volatility_leaders(funds: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` schemes with the greatest 3-year CAGR per unit of volatility."""
    rows = funds.where(F.col("return_volatility_ratio").isNotNull())
    order = [F.col("return_volatility_ratio").desc(), F.col("scheme_code").asc()]
    return top_k(rows, order, k, ["scheme_code", "scheme_name", "category_group_clean", "cagr_3y",
                                  "cagr_5y", "annualized_volatility", "return_volatility_ratio"])


def top_group_funds(funds: DataFrame, group: str = "Equity Scheme", k: int = 20) -> DataFrame:
    """The ``k`` best 3-year CAGRs in one category group, with percent metrics."""
    rows = funds.where((F.col("category_group_clean") == F.lit(group)) & F.col("cagr_3y").isNotNull())
    order = [F.col("cagr_3y").desc(), F.col("scheme_code").asc()]
    picked = top_k(rows, order, k, rows.columns)
    return picked.select("position", "scheme_code", "scheme_name", "amc", "category",
                         _pct("cagr_3y").alias("cagr_3y_pct"), _pct("cagr_5y").alias("cagr_5y_pct"),
                         _pct("annualized_volatility").alias("volatility_pct"),
                         _pct("maximum_drawdown").alias("drawdown_pct"),
                         "return_rank_3y", "composite_score", "overall_category_rank")


def _pct(c: str):
    return round_half_up(F.col(c) * 100, 2)


def top_amcs(amc_stats: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` fund houses with an active scheme and the highest median 3-year CAGR."""
    rows = amc_stats.where(F.col("active_schemes") > 0)
    order = [F.col("median_3y_cagr").desc_nulls_last(), F.col("amc").asc()]
    return top_k(rows, order, k, ["amc", "total_schemes", "active_schemes", "median_3y_cagr",
                                  "average_3y_cagr", "cagr_consistency_spread"])


def top_5y_outlier_screen(funds: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` highest 5-year CAGRs, to spot results inflated by price errors."""
    rows = funds.where(F.col("cagr_5y").isNotNull())
    order = [F.col("cagr_5y").desc(), F.col("scheme_code").asc()]
    return top_k(rows, order, k, ["scheme_code", "scheme_name", "amc", "category", "nav_5y_ago",
                                  "latest_nav", "cagr_5y"])


def clean_top_funds(analytics: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best 3-year CAGRs of the break-free analytics."""
    rows = analytics.where(F.col("cagr_3y").isNotNull())
    order = [F.col("cagr_3y").desc(), F.col("scheme_code").asc()]
    return top_k(rows, order, k, ["scheme_code", "scheme_name", "amc", "category_group_clean",
                                  "latest_nav_date", "return_1y", "cagr_3y", "cagr_5y"])


def category_comparison(funds: DataFrame) -> DataFrame:
    """Mean returns and volatility of each category group."""
    return funds.groupBy("category_group_clean").agg(
        F.avg("return_1y").alias("category_return_1y"), F.avg("cagr_3y").alias("category_cagr_3y"),
        F.avg("cagr_5y").alias("category_cagr_5y"), F.avg("annualized_volatility").alias("category_volatility"))


def performance_risk_page(funds: DataFrame, comparison: DataFrame, k: int = 10) -> DataFrame:
    """Each scheme's returns and volatility beside its category's, with the ``k`` leaders by return per volatility."""
    leaders = return_volatility_leaders(funds, k).select("scheme_code", F.col("position").alias("leader_position"))
    rows = join_on_groups(funds, comparison, ["category_group_clean"]).join(leaders, "scheme_code", "left")
    return rows.select("scheme_code", "scheme_name", "amc", "category_group_clean", "return_1y", "cagr_3y", "cagr_5y",
                       "annualized_volatility", "return_volatility_ratio", (F.col("cagr_3y") - F.col("cagr_5y")).alias("cagr_difference"),
                       "category_return_1y", "category_cagr_3y", "category_cagr_5y", "category_volatility", "leader_position")
