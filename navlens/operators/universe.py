"""Cohort selection over the scheme catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_schemes(catalogue: DataFrame) -> DataFrame:
    """Distinct catalogue rows: one per scheme code, since repeated rows are exact copies.

    A plain ``distinct`` hashes whole rows with no aggregate buffer, so it
    never needs the sort that keeping the first row per code would.
    """
    return catalogue.distinct()


def cohort_rows(catalogue: DataFrame, plan: str | None = "Direct",
                option: str | None = "Growth", active_only: bool = True) -> DataFrame:
    """Catalogue rows of the cohort, repeats kept (enough for a semi-join).

    Active schemes with exactly this plan and option; the match is case- and
    space-sensitive, and a null plan or option never matches. ``None`` for
    ``plan`` or ``option`` accepts any value, and ``active_only=False`` takes
    inactive schemes as well.
    """
    cond = F.col("is_active") if active_only else F.lit(True)
    if plan is not None:
        cond = cond & (F.col("scheme_plan") == F.lit(plan))
    if option is not None:
        cond = cond & (F.col("scheme_option") == F.lit(option))
    return catalogue.where(cond)


def fund_universe(catalogue: DataFrame, plan: str | None = "Direct",
                  option: str | None = "Growth", active_only: bool = True) -> DataFrame:
    """The cohort of ``cohort_rows``, one row per scheme."""
    return distinct_schemes(cohort_rows(catalogue, plan, option, active_only))


def eligible_by_category(catalogue: DataFrame, plan: str = "direct", option: str = "growth") -> DataFrame:
    """Active schemes per category group whose plan and option match ignoring case.

    Spaces still matter: ``'Growth '`` does not match. This is the preview count
    that precedes the stricter, case-sensitive universe.
    """
    eligible = catalogue.where(
        F.col("is_active")
        & (F.lower("scheme_plan") == F.lit(plan.lower()))
        & (F.lower("scheme_option") == F.lit(option.lower())))
    return (eligible.groupBy("category_group_clean")
            .agg(F.count_distinct("scheme_code").alias("eligible_schemes")))


def universe_summary(universe: DataFrame) -> DataFrame:
    """Scheme count and distinct fund-house count of a cohort."""
    return universe.agg(F.count_distinct("scheme_code").alias("schemes"),
                        F.count_distinct("amc").alias("amcs"))
