"""One function per report: ``(spark, data_dir) -> DataFrame``.

``data_dir`` is a folder holding the input tables (``nav_history``,
``scheme_master`` and, for the logo job, ``fund_houses``, ``logo_history``,
``fetched_pages`` and ``image_responses``). Reports that are jobs in their own
right (they store tables) run their pipeline into a fresh folder under the
session's shared checkpoint directory and return the stored main table; the
others return a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from navlens.operators import continuity, dashboard, history, investigate, peers, quality, ranking, regimes, series, snapshots, summaries
from navlens.operators import logos, metrics
from navlens.operators.universe import eligible_by_category as _eligible
from navlens.plans import pipelines
from navlens.plans.data import FundData
from navlens.session import run_dir, stage_table
from navlens.sources.tables import price_dates, read_table, typed_prices

# ------------------------------------------------------------------ ingest

def build_data_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed price table (written together with the typed catalogue and checks)."""
    return pipelines.build_data_model(spark, data_dir, run_dir(spark, "data-model")).tables["nav_master"]


def scheme_catalogue_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed scheme catalogue, repeats kept (written)."""
    return pipelines.load_catalogue_job(spark, data_dir, run_dir(spark, "catalogue")).tables["scheme_master"]


def fund_universe_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active Direct Growth schemes, one row per scheme (written)."""
    return pipelines.fund_universe_job(spark, data_dir, run_dir(spark, "universe")).tables["fund_universe"]


def daily_returns_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Universe return series between consecutive valid prices (written)."""
    return pipelines.daily_returns_job(spark, data_dir, run_dir(spark, "returns")).tables["fund_daily_returns"]


def nav_break_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit-break events of the universe series (written with the excluded list)."""
    return pipelines.nav_break_job(spark, data_dir, run_dir(spark, "breaks")).tables["nav_discontinuities"]


def nav_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw price rows that cannot be used, with the reason (written)."""
    return pipelines.quarantine_job(spark, data_dir, run_dir(spark, "quarantine")).tables["nav_quarantine"]


def nav_with_scheme(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed price rows with catalogue name, fund house, group, plan and option."""
    fd = FundData(spark, data_dir)
    attrs = fd.schemes.select("scheme_code", F.col("scheme_name").alias("_name"), "amc",
                              "category_group_clean", "scheme_plan", "scheme_option")
    typed = typed_prices(fd.feed)
    return typed.join(attrs, "scheme_code", "inner").select(
        "scheme_code", "nav_date", "nav", F.col("_name").alias("scheme_name"), "amc",
        "category_group_clean", "scheme_plan", "scheme_option")


# ------------------------------------------------------------- series steps

def excluded_schemes(spark: SparkSession, data_dir: str) -> DataFrame:
    return FundData(spark, data_dir).excluded


def clean_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return FundData(spark, data_dir).clean


def break_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.break_type_summary(FundData(spark, data_dir).breaks)


def exclusion_share(spark: SparkSession, data_dir: str) -> DataFrame:
    fd = FundData(spark, data_dir)
    return series.exclusion_share(fd.returns, fd.excluded)


def series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.series_summary(FundData(spark, data_dir).returns)


def lookback_nav(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.lookback_nav(FundData(spark, data_dir).clean)


def drawdown_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.drawdown_series(FundData(spark, data_dir).clean)


def maximum_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.maximum_drawdown(FundData(spark, data_dir).clean)


def annual_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.annual_returns(FundData(spark, data_dir).clean)


def monthly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.monthly_returns(FundData(spark, data_dir).clean)


def risk_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.risk_metrics(FundData(spark, data_dir).clean)


def performance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    fd = FundData(spark, data_dir)
    return metrics.performance_summary(fd.clean, fd.universe)


# ------------------------------------------------------- clean analytics (A)

def clean_fund_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break-free per-scheme analytics (the job writes all five tables and checks)."""
    return pipelines.clean_analytics_job(spark, data_dir, run_dir(spark, "clean")).tables["fund_analytics"]


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.category_summary(FundData(spark, data_dir).clean_analytics)


def amc_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.amc_summary(FundData(spark, data_dir).clean_analytics)


def clean_top_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.clean_top_funds(FundData(spark, data_dir).clean_analytics)


def exclusion_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    fd = FundData(spark, data_dir)
    return quality.exclusion_leaks(fd.clean_analytics, fd.excluded)


# ---------------------------------------------------- investor analytics (B)

def series_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.series_endpoints(FundData(spark, data_dir).picks)


def horizon_nav(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.horizon_nav(FundData(spark, data_dir).picks)


def cagr_since_inception(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.inception_growth(FundData(spark, data_dir).picks)


def fund_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return FundData(spark, data_dir).performance


def fund_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return FundData(spark, data_dir).risk


def fund_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    return FundData(spark, data_dir).rankings


def investor_fund_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked investor dataset (the job writes all eight tables and coverage)."""
    res = pipelines.investor_analytics_job(spark, data_dir, run_dir(spark, "investor"))
    return res.tables["investor_fund_dataset"]


def _wide(spark: SparkSession, data_dir: str) -> FundData:
    return FundData(spark, data_dir, plan=None, option=None)


def direct_regular_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.direct_regular_comparison(_wide(spark, data_dir).performance)


def growth_idcw_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.growth_idcw_comparison(_wide(spark, data_dir).performance)


def amc_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.amc_analytics(FundData(spark, data_dir).investor_metrics)


def category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.category_distribution(FundData(spark, data_dir).investor_metrics)


def approx_category_cagr_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.approx_category_cagr_medians(FundData(spark, data_dir).investor_metrics)


def metric_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.metric_coverage(FundData(spark, data_dir).investor_metrics)


def top_amcs(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.top_amcs(summaries.amc_analytics(FundData(spark, data_dir).investor_metrics))


def top_group_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.top_group_funds(FundData(spark, data_dir).investor)


def top_5y_outlier_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.top_5y_outlier_screen(FundData(spark, data_dir).investor_metrics)


# ----------------------------------------------------- age tier and dashboard

def fund_age_tier_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exported investor dataset with age tiers, written to a new path."""
    base = run_dir(spark, "enrichment")
    inv = pipelines.investor_analytics_job(spark, data_dir, f"{base}/investor")
    src = f"{base}/investor/investor_fund_dataset"
    res = pipelines.enrich_dataset(spark, src, f"{base}/investor_enriched", data_dir)
    assert inv.tables
    return res.tables["investor_fund_dataset"]


def age_tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.age_tier_counts(FundData(spark, data_dir).aged_metrics)


def age_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.age_reconciliation(FundData(spark, data_dir).aged_metrics)


def null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.null_rates(FundData(spark, data_dir).aged_metrics)


def nesting_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nesting violations of the enriched dataset (written with the null-rate report)."""
    enriched = FundData(spark, data_dir).aged_metrics
    return pipelines.nesting_check_job(enriched, run_dir(spark, "nesting")).tables["nesting_violations"]


def dashboard_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    return FundData(spark, data_dir).dashboard


def return_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.return_by_horizon(FundData(spark, data_dir).shown_metrics)


def fund_vs_category(spark: SparkSession, data_dir: str) -> DataFrame:
    dash = FundData(spark, data_dir).shown_metrics
    return dashboard.fund_vs_category(dashboard.return_by_horizon(dash), dash)


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.overview_kpis(FundData(spark, data_dir).shown_metrics)


def tier_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.tier_category_counts(FundData(spark, data_dir).shown_metrics)


def amc_landscape(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.amc_landscape(FundData(spark, data_dir).shown_metrics)


def return_volatility_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.return_volatility_leaders(FundData(spark, data_dir).shown_metrics)


# ------------------------------------------------------------ investigation

def suspect_schemes(spark: SparkSession, data_dir: str) -> DataFrame:
    return investigate.suspect_schemes(FundData(spark, data_dir).returns)


def large_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    fd = FundData(spark, data_dir)
    return investigate.large_moves(fd.returns, fd.excluded)


def break_context(spark: SparkSession, data_dir: str) -> DataFrame:
    fd = FundData(spark, data_dir)
    return investigate.break_context(fd.returns, fd.excluded)


def largest_moves(spark: SparkSession, data_dir: str, scheme_code: int | None = None) -> DataFrame:
    """One scheme's biggest moves; by default the scheme with the largest single move."""
    fd = FundData(spark, data_dir)
    if scheme_code is None:
        top = investigate.suspect_schemes(fd.returns, threshold=0.02, k=1).first()
        scheme_code = top["scheme_code"] if top else -1
    return investigate.largest_moves(fd.returns, scheme_code)


def top_fund_nav_slices(spark: SparkSession, data_dir: str, ranges=None) -> DataFrame:
    """Price rows of the top 5-year scheme in date ranges, by default those behind its 5-year return."""
    fd = FundData(spark, data_dir)
    top = investigate.top_scheme_by(fd.investor_metrics, "cagr_5y")
    if ranges is None:
        ranges = investigate.five_year_ranges(fd.investor_metrics.join(top, "scheme_code", "left_semi"))
    return investigate.nav_slices(fd.returns, top, ranges)


def nav_outlier_investigation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 5-year funds with their extreme moves (written with price slices, moves and their context)."""
    return pipelines.outlier_job(spark, data_dir, run_dir(spark, "outliers")).tables["outlier_screen"]


# ------------------------------------------------------- history and peers

def calendar_year_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    fd = FundData(spark, data_dir)
    return history.calendar_year_ranks(metrics.annual_returns(fd.clean), fd.universe)


def drawdown_recoveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.drawdown_recoveries(metrics.drawdown_series(FundData(spark, data_dir).clean))


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.rolling_volatility(FundData(spark, data_dir).clean)


def rolling_return_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.rolling_return_summary(FundData(spark, data_dir).clean)


def monthly_investment_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.monthly_investment_returns(FundData(spark, data_dir).clean)


def nav_restatement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.nav_restatements(typed_prices(read_table(spark, data_dir, "nav_history")))


def peer_benchmark_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    fd = FundData(spark, data_dir)
    return history.peer_benchmark_metrics(fd.clean, fd.universe)


def survivorship_bias_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What leaving out inactive Direct Growth schemes does to the mean annual return."""
    fd = FundData(spark, data_dir, active_only=False)
    return history.survivorship_bias(metrics.annual_returns(fd.clean), fd.universe)


def investor_fund_analytics_clean_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The investor dataset without broken schemes, ranked among the schemes that remain."""
    fd = FundData(spark, data_dir)
    kept = ranking.exclude_listed(fd.investor_metrics, fd.broken)
    return ranking.investor_dataset(ranking.fund_rankings(kept))


def performance_risk_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every shown scheme beside its category's means (written with the category comparison)."""
    return pipelines.performance_risk_job(spark, data_dir, run_dir(spark, "performance-risk")).tables["performance_risk_page"]


def break_adjusted_nav(spark: SparkSession, data_dir: str) -> DataFrame:
    """Universe prices in one unit across unit breaks (written with the list of restated schemes)."""
    return pipelines.break_adjustment_job(spark, data_dir, run_dir(spark, "restated")).tables["break_adjusted_nav"]


def catalogue_feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue dates and flags beside those of the feed (written with the number of differing schemes)."""
    return pipelines.reconciliation_job(spark, data_dir, run_dir(spark, "reconciliation")).tables["catalogue_feed_reconciliation"]


def missing_price_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of business days on which a running scheme has no price."""
    return continuity.missing_price_days(stage_table(price_dates(read_table(spark, data_dir, "nav_history")), "price-dates"))


def volatility_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    return regimes.volatility_regimes(FundData(spark, data_dir).clean)


def fund_snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns and ranks of Direct Growth schemes, active or not, at every past month end, without hindsight."""
    fd = FundData(spark, data_dir, active_only=False)
    return snapshots.fund_snapshots(fd.prices, fd.universe, snapshots.last_month_end(fd.feed))


def similar_return_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return peers.similar_return_series(FundData(spark, data_dir).clean)


def category_return_index(spark: SparkSession, data_dir: str) -> DataFrame:
    fd = FundData(spark, data_dir)
    return peers.category_return_index(fd.clean, fd.universe)


def performance_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    fd = FundData(spark, data_dir)
    return peers.performance_persistence(metrics.annual_returns(fd.clean), fd.universe)


def plan_cost_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each fund's Direct plan earned a year beyond its Regular plan, whether or not they are active."""
    schemes = FundData(spark, data_dir, plan=None, active_only=False).universe.where(F.col("scheme_plan").isin("Direct", "Regular"))
    prices = typed_prices(series.restrict_to(read_table(spark, data_dir, "nav_history"), schemes))
    return peers.plan_cost_comparison(schemes, stage_table(series.valid_prices(prices), "plan-prices"))


# --------------------------------------------------------- profile and checks

def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return (quality.table_profile(read_table(spark, data_dir, "nav_history"), "nav_history")
            .unionByName(quality.table_profile(read_table(spark, data_dir, "scheme_master"), "scheme_master")))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return (quality.duplicate_rows(read_table(spark, data_dir, "nav_history"), "nav_history")
            .unionByName(quality.duplicate_rows(read_table(spark, data_dir, "scheme_master"), "scheme_master")))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = quality.duplicate_keys(read_table(spark, data_dir, "scheme_master"), ["scheme_code"])
    nav = quality.duplicate_keys(read_table(spark, data_dir, "nav_history"), ["scheme_code", "date"])
    return (cat.select(F.lit("scheme_master").alias("table_name"), "scheme_code",
                       F.lit(None).cast("date").alias("nav_date"), "occurrences")
            .unionByName(nav.select(F.lit("nav_history").alias("table_name"), "scheme_code",
                                    F.col("date").alias("nav_date"), "occurrences")))


def referential_match(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.referential_match(read_table(spark, data_dir, "nav_history"),
                                     read_table(spark, data_dir, "scheme_master"))


def model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.model_summary(read_table(spark, data_dir, "scheme_master"),
                                 read_table(spark, data_dir, "nav_history"))


def scheme_master_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.value_profile(read_table(spark, data_dir, "scheme_master"))


def eligible_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return _eligible(read_table(spark, data_dir, "scheme_master"))


def database_coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    fd = FundData(spark, data_dir)
    return quality.nav_coverage(fd.universe, fd.feed)


def input_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.input_validation_report(read_table(spark, data_dir, "nav_history"),
                                           read_table(spark, data_dir, "scheme_master"))


def approx_active_schemes_by_year(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct schemes with a valid price per fund house and year.

    The feed is first reduced to (scheme, year) with exact row counts by a
    partial aggregate, so a hot scheme never meets the catalogue join as raw
    rows; the distinct count per (fund house, year) is a HyperLogLog++ sketch.
    """
    fd = FundData(spark, data_dir)
    valid = fd.feed.where(quality.parse_nav(F.col("nav")) > 0)
    per = (valid.groupBy("scheme_code", F.year("date").cast("bigint").alias("year"))
           .agg(F.count(F.lit(1)).alias("_rows")))
    joined = per.join(fd.schemes.select("scheme_code", "amc"), "scheme_code", "inner")
    return joined.groupBy("amc", "year").agg(
        F.sum("_rows").cast("bigint").alias("price_rows"),
        F.approx_count_distinct("scheme_code", rsd).cast("bigint").alias("approx_schemes"))


# ------------------------------------------------------------------- logos

def normalize_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    return logos.normalize_domains(read_table(spark, data_dir, "fund_houses"))


def logo_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return logos.logo_candidates(read_table(spark, data_dir, "fetched_pages"))


def best_logo_per_page(spark: SparkSession, data_dir: str) -> DataFrame:
    cands = logos.logo_candidates(read_table(spark, data_dir, "fetched_pages"))
    return logos.best_logo(logos.score_logos(cands))


def verify_images(spark: SparkSession, data_dir: str) -> DataFrame:
    best = best_logo_per_page(spark, data_dir)
    return logos.verify_images(best, read_table(spark, data_dir, "image_responses"))


def merge_previous_logo_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return logos.merge_previous_results(read_table(spark, data_dir, "fund_houses"),
                                        read_table(spark, data_dir, "logo_history"))


def amc_logo_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """The logo mapping (the job writes it as CSV and reports status counts)."""
    return pipelines.logo_job(spark, data_dir, run_dir(spark, "logos")).tables["amc_logo_mapping"]


def logo_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    res = logos.logo_mapping(read_table(spark, data_dir, "fund_houses"),
                             read_table(spark, data_dir, "logo_history"),
                             read_table(spark, data_dir, "fetched_pages"),
                             read_table(spark, data_dir, "image_responses"))
    return logos.logo_status_summary(res)


# ---------------------------------------------------------------- refresh

def fund_analytics_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every job from the raw tables; returns the row count of each written table."""
    return pipelines.refresh_all(spark, data_dir, run_dir(spark, "refresh")).reports["output_row_counts"]
