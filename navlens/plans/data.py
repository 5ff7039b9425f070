"""Lazy composition of the operators over one folder of input tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from navlens.operators import metrics, ranking, series
from navlens.operators.universe import cohort_rows, distinct_schemes, fund_universe
from navlens.session import stage_table
from navlens.sources.tables import read_table, typed_catalogue, typed_prices

DEFAULT_AS_OF = "2026-09-05"


class FundData:
    """Every intermediate table of both analytics pipelines, built on demand.

    Properties return lazy DataFrames; nothing runs until an action. ``returns``
    can be replaced by a stored copy (see ``with_stored_returns``) so the
    downstream plans read it instead of recomputing it.
    """

    def __init__(self, spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                 plan: str | None = "Direct", option: str | None = "Growth",
                 active_only: bool = True):
        self.spark = spark
        self.data_dir = data_dir
        self.as_of = as_of
        self.plan = plan
        self.option = option
        self.active_only = active_only
        self._returns_override: DataFrame | None = None

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    # -- inputs
    @cached_property
    def feed(self) -> DataFrame:
        return self.table("nav_history")

    @cached_property
    def catalogue_raw(self) -> DataFrame:
        return self.table("scheme_master")

    @cached_property
    def catalogue(self) -> DataFrame:
        return typed_catalogue(self.catalogue_raw)

    @cached_property
    def schemes(self) -> DataFrame:
        return distinct_schemes(self.catalogue)

    @cached_property
    def universe(self) -> DataFrame:
        return fund_universe(self.catalogue, self.plan, self.option, self.active_only)

    @cached_property
    def prices(self) -> DataFrame:
        """Typed feed rows of universe schemes (the semi-join runs before parsing).

        A semi-join never multiplies rows, so it takes the cohort's catalogue
        rows as they are, without first removing repeated rows.
        """
        cohort = cohort_rows(self.catalogue, self.plan, self.option, self.active_only)
        return typed_prices(series.restrict_to(self.feed, cohort))

    # -- shared return series
    @property
    def returns(self) -> DataFrame:
        if self._returns_override is not None:
            return self._returns_override
        return self._computed_returns

    @cached_property
    def _computed_returns(self) -> DataFrame:
        valid = (self.picks.where(self.picks.valid_nav.isNotNull())
                 .select("scheme_code", "nav_date", self.picks.valid_nav.alias("nav")))
        return series.daily_returns(valid)

    def with_stored_returns(self, stored: DataFrame) -> "FundData":
        self._returns_override = stored
        keep = {"feed", "catalogue_raw", "catalogue", "schemes", "universe", "prices", "picks", "resolved",
                "investor_profile", "performance", "risk", "investor_metrics", "rankings", "investor",
                "enriched"}
        for name in [k for k in self.__dict__ if not k.startswith("_") and k not in keep]:
            if name not in ("spark", "data_dir", "as_of", "plan", "option", "active_only"):
                self.__dict__.pop(name, None)
        return self

    @cached_property
    def breaks(self) -> DataFrame:
        return series.nav_breaks(self.returns)

    @cached_property
    def excluded(self) -> DataFrame:
        return series.excluded_schemes(self.breaks)

    @cached_property
    def clean(self) -> DataFrame:
        return series.drop_broken_schemes(self.returns)

    # -- pipeline A (break-free series)
    @cached_property
    def clean_analytics(self) -> DataFrame:
        return metrics.clean_fund_analytics(self.clean, self.universe)

    # -- pipeline B (investor dataset)
    @cached_property
    def picks(self) -> DataFrame:
        """Per (scheme, date): the resolved nav of all rows and of valid rows."""
        return series.price_picks(self.prices)

    @cached_property
    def resolved(self) -> DataFrame:
        return self.picks.select("scheme_code", "nav_date", "nav")

    @cached_property
    def investor_profile(self) -> DataFrame:
        """The per-scheme investor profile, stored once as a stage table.

        Performance, risk and the dashboard's break exclusion all read it, so
        the feed is scanned once for the whole investor chain.
        """
        return stage_table(metrics.investor_series_profile(self.picks))

    @cached_property
    def performance(self) -> DataFrame:
        return metrics.fund_performance_from_profile(self.investor_profile, self.universe)

    @cached_property
    def risk(self) -> DataFrame:
        return metrics.fund_risk_from_profile(self.investor_profile)

    @cached_property
    def investor_metrics(self) -> DataFrame:
        return ranking.investor_metrics(self.performance, self.risk)

    @cached_property
    def rankings(self) -> DataFrame:
        return ranking.fund_rankings(self.investor_metrics)

    @cached_property
    def investor(self) -> DataFrame:
        return ranking.investor_dataset(self.rankings)

    @cached_property
    def enriched(self) -> DataFrame:
        return ranking.fund_age_tier(self.investor, self.catalogue, self.as_of)

    @cached_property
    def broken(self) -> DataFrame:
        return self.investor_profile.where("has_break").select("scheme_code")

    @cached_property
    def dashboard(self) -> DataFrame:
        return ranking.exclude_listed(self.enriched, self.broken)

    # -- the same rows without ranks, for reports that return none
    @cached_property
    def aged_metrics(self) -> DataFrame:
        return ranking.fund_age_tier(self.investor_metrics, self.catalogue, self.as_of)

    @cached_property
    def shown_metrics(self) -> DataFrame:
        return ranking.exclude_listed(self.aged_metrics, self.broken)
