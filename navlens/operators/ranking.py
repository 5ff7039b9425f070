"""Risk-adjusted ratios, peer ranks, composite score and fund age tiers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from navlens.operators.groupwise import peer_ranks
from navlens.operators.metrics import FUND_PERFORMANCE_COLUMNS

PEER_GROUP = ["category_group_clean", "category"]

# Fund age tiers: (upper bound in days, exclusive, label), youngest first; the
# last tier has no bound and also takes schemes without a first date.
AGE_TIERS = ((365, "<1Y"), (1095, "1-3Y"), (1825, "3-5Y"), (None, "5Y+"))

INVESTOR_BASE_COLUMNS = FUND_PERFORMANCE_COLUMNS + [
    "return_observations", "annualized_volatility", "maximum_drawdown",
    "return_volatility_ratio", "return_drawdown_ratio",
]
RANK_COLUMNS = ["return_rank_3y", "return_rank_5y", "volatility_rank", "drawdown_rank",
                "risk_adjusted_rank", "composite_score"]
RANKING_COLUMNS = INVESTOR_BASE_COLUMNS + RANK_COLUMNS
INVESTOR_COLUMNS = RANKING_COLUMNS + ["overall_category_rank"]
ENRICHED_COLUMNS = INVESTOR_COLUMNS + ["fund_age_tier"]


def risk_adjusted_ratios(metrics: DataFrame) -> DataFrame:
    """3-year CAGR per unit of volatility and per unit of absolute drawdown.

    Each is null unless its divisor is above 0.
    """
    vol = F.col("annualized_volatility")
    dd = F.abs(F.col("maximum_drawdown"))
    return (metrics
            .withColumn("return_volatility_ratio", F.when(vol > 0, F.col("cagr_3y") / vol))
            .withColumn("return_drawdown_ratio", F.when(dd > 0, F.col("cagr_3y") / dd)))


def investor_metrics(performance: DataFrame, risk: DataFrame) -> DataFrame:
    """Fund performance left-joined to fund risk, with both risk-adjusted ratios."""
    joined = performance.join(risk, "scheme_code", "left")
    return risk_adjusted_ratios(joined).select(*INVESTOR_BASE_COLUMNS)


# Peer ranks: (output column, metric, best is highest).
RANK_SPECS = (
    ("return_rank_3y", "cagr_3y", True),
    ("return_rank_5y", "cagr_5y", True),
    ("volatility_rank", "annualized_volatility", False),
    ("drawdown_rank", "maximum_drawdown", True),
    ("risk_adjusted_rank", "return_volatility_ratio", True),
)


def fund_rankings(metrics: DataFrame) -> DataFrame:
    """Ranks within (category_group_clean, category); ties share the lowest rank.

    Missing values sort last and tie with each other. The composite score is the
    sum of the 3-year, 5-year, volatility and drawdown ranks (lower is better).
    Ranks are exact and computed without gathering a whole peer group in one
    task (see ``groupwise.peer_ranks``).
    """
    ranked = peer_ranks(metrics, ["scheme_code"], PEER_GROUP, list(RANK_SPECS))
    score = (F.col("return_rank_3y") + F.col("return_rank_5y") + F.col("volatility_rank")
             + F.col("drawdown_rank"))
    return ranked.withColumn("composite_score", score.cast("bigint")).select(*RANKING_COLUMNS)


def investor_dataset(rankings: DataFrame) -> DataFrame:
    """Rankings plus ``overall_category_rank`` by composite score within the peer group."""
    ranked = peer_ranks(rankings, ["scheme_code"], PEER_GROUP,
                        [("overall_category_rank", "composite_score", False)])
    return ranked.select(*INVESTOR_COLUMNS)


def age_tier(days: Column) -> Column:
    """Age tier label for a number of days since launch (null gives the oldest tier)."""
    expr = None
    for bound, label in AGE_TIERS:
        if bound is None:
            return expr.otherwise(F.lit(label)) if expr is not None else F.lit(label)
        cond = days < bound
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def tier_order(tier: Column) -> Column:
    expr = None
    for i, (_, label) in enumerate(AGE_TIERS, start=1):
        cond = tier == F.lit(label)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.cast("bigint")


def _as_date(as_of) -> Column:
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return F.lit(as_of).cast("date")


def fund_age_tier(funds: DataFrame, catalogue: DataFrame, as_of="2026-09-05") -> DataFrame:
    """Funds present in the catalogue with the age tier of the catalogue's first date.

    An existing ``fund_age_tier`` column is replaced, so enriching an enriched
    table gives the same table.
    """
    firsts = (catalogue.select("scheme_code", F.col("first_date").alias("_launch")).distinct())
    base = funds.drop("fund_age_tier")
    joined = base.join(firsts, "scheme_code", "inner")
    days = F.datediff(_as_date(as_of), F.col("_launch"))
    return joined.withColumn("fund_age_tier", age_tier(days)).select(*base.columns, "fund_age_tier")


def age_tier_counts(enriched: DataFrame) -> DataFrame:
    """Schemes per age tier with the tier's order, youngest first."""
    return (enriched.groupBy("fund_age_tier").agg(F.count(F.lit(1)).alias("schemes"))
            .select("fund_age_tier", tier_order(F.col("fund_age_tier")).alias("tier_order"), "schemes")
            .orderBy("tier_order"))


def exclude_listed(funds: DataFrame, excluded) -> DataFrame:
    """Funds whose scheme is not excluded (ranks are not recomputed).

    ``excluded`` is a DataFrame with ``scheme_code`` or a list of scheme codes.
    """
    if not isinstance(excluded, DataFrame):
        codes = [int(c) for c in excluded]
        return funds.where(~F.col("scheme_code").isin(codes)) if codes else funds
    return funds.join(excluded.select("scheme_code"), "scheme_code", "left_anti")
