"""Jobs that run a chain of operators and write their tables.

Each job takes an output folder, writes one Parquet dataset per table (replacing
an earlier run's), writes its checks and reports under ``reports/`` and returns
the written tables read back, so later steps start from stored data instead of
re-running the lineage. Reruns over the same inputs give the same rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from navlens.operators import continuity, dashboard, investigate, quality, ranking, series, summaries
from navlens.operators import metrics
from navlens.operators.logos import logo_mapping, logo_status_summary
from navlens.operators.universe import universe_summary
from navlens.plans.data import DEFAULT_AS_OF, FundData
from navlens.session import stage_table
from navlens.sources.export import export_tables, read_csv_table, write_csv_table
from navlens.sources.tables import price_dates, read_table, typed_prices


@dataclass
class JobResult:
    """Tables a job wrote and the reports it produced, read back from storage."""
    out_dir: str
    tables: dict[str, DataFrame] = field(default_factory=dict)
    reports: dict[str, DataFrame] = field(default_factory=dict)


def _write(spark: SparkSession, out_dir: str, tables: dict[str, DataFrame],
           reports: dict[str, DataFrame] | None = None) -> JobResult:
    paths = export_tables(tables, out_dir)
    rpaths = export_tables(reports or {}, f"{out_dir.rstrip('/')}/reports")
    return JobResult(out_dir,
                     {k: spark.read.parquet(p) for k, p in paths.items()},
                     {k: spark.read.parquet(p) for k, p in rpaths.items()})


def build_data_model(spark: SparkSession, data_dir: str, out_dir: str) -> JobResult:
    """Typed price and catalogue tables, with key and referential checks.

    Reports: repeated catalogue scheme codes; matched and unmatched price rows;
    scheme, active-scheme and price-row counts.
    """
    fd = FundData(spark, data_dir)
    tables = {"nav_master": typed_prices(fd.feed), "scheme_master": fd.catalogue}
    reports = {
        "repeated_scheme_codes": quality.duplicate_keys(fd.catalogue_raw, ["scheme_code"]),
        "referential_match": quality.referential_match(fd.feed, fd.catalogue_raw),
        "model_summary": quality.model_summary(fd.catalogue_raw, fd.feed),
    }
    return _write(spark, out_dir, tables, reports)


def load_catalogue_job(spark: SparkSession, data_dir: str, out_dir: str) -> JobResult:
    """The typed catalogue, written."""
    return _write(spark, out_dir, {"scheme_master": FundData(spark, data_dir).catalogue})


def fund_universe_job(spark: SparkSession, data_dir: str, out_dir: str, plan: str | None = "Direct",
                      option: str | None = "Growth") -> JobResult:
    """The analysis cohort, written, with its scheme and fund-house counts."""
    fd = FundData(spark, data_dir, plan=plan, option=option)
    return _write(spark, out_dir, {"fund_universe": fd.universe},
                  {"universe_summary": universe_summary(fd.universe)})


def daily_returns_job(spark: SparkSession, data_dir: str, out_dir: str) -> JobResult:
    """The universe return series, stored, with its size and span."""
    fd = FundData(spark, data_dir)
    res = _write(spark, out_dir, {"fund_daily_returns": fd.returns})
    stored = res.tables["fund_daily_returns"]
    res.reports.update(_write(spark, out_dir, {}, {"series_summary": series.series_summary(stored)}).reports)
    return res


def nav_break_job(spark: SparkSession, data_dir: str, out_dir: str, returns: DataFrame | None = None) -> JobResult:
    """Break events and excluded schemes, with per-type counts and the affected share."""
    fd = _stored_returns(spark, data_dir, out_dir, returns)
    res = _write(spark, out_dir, {"nav_discontinuities": fd.breaks})
    events = res.tables["nav_discontinuities"]
    excl = _write(spark, out_dir, {"excluded_schemes": series.excluded_schemes(events)})
    res.tables.update(excl.tables)
    res.reports.update(_write(spark, out_dir, {}, {
        "break_type_summary": series.break_type_summary(events),
        "exclusion_share": series.exclusion_share(fd.returns, excl.tables["excluded_schemes"]),
    }).reports)
    return res


def _stored_returns(spark: SparkSession, data_dir: str, out_dir: str, returns: DataFrame | None = None) -> FundData:
    """The fund tables over a stored return series: ``returns``, or else one written here."""
    fd = FundData(spark, data_dir)
    if returns is None:
        returns = _write(spark, out_dir, {"fund_daily_returns": fd.returns}).tables["fund_daily_returns"]
    return fd.with_stored_returns(returns)


def clean_analytics_job(spark: SparkSession, data_dir: str, out_dir: str, returns: DataFrame | None = None) -> JobResult:
    """Break-free analytics: per-scheme metrics, period returns and roll-ups.

    Writes fund_analytics, fund_annual_returns, fund_monthly_returns,
    fund_category_summary and fund_amc_summary; reports that no excluded scheme
    remains and the row count of each written table.
    """
    fd = _stored_returns(spark, data_dir, out_dir, returns)
    excluded = _write(spark, out_dir, {"excluded_schemes": fd.excluded}).tables["excluded_schemes"]
    clean = series.clean_returns(fd.returns, excluded)
    analytics = _write(spark, out_dir, {"fund_analytics": metrics.clean_fund_analytics(clean, fd.universe)}) \
        .tables["fund_analytics"]
    res = _write(spark, out_dir, {
        "fund_annual_returns": metrics.annual_returns(clean),
        "fund_monthly_returns": metrics.monthly_returns(clean),
        "fund_category_summary": summaries.category_summary(analytics),
        "fund_amc_summary": summaries.amc_summary(analytics),
    })
    res.tables["fund_analytics"] = analytics
    res.reports.update(_write(spark, out_dir, {}, {
        "exclusion_leaks": quality.exclusion_leaks(analytics, excluded),
        "output_row_counts": quality.output_row_counts(res.tables),
    }).reports)
    return res


def investor_analytics_job(spark: SparkSession, data_dir: str, out_dir: str) -> JobResult:
    """The ranked investor dataset with comparisons and fund-house summaries.

    Writes fund_performance, fund_risk, fund_analytics, fund_rankings,
    direct_regular_comparison, growth_idcw_comparison, amc_analytics and
    investor_fund_dataset; reports metric coverage. The per-scheme series
    profile is computed once over every active scheme (one pass over the feed)
    and stored; the Direct Growth results and the plan/option comparisons,
    which need the wider cohort, are both derived from it.
    """
    fd = FundData(spark, data_dir)
    wide = FundData(spark, data_dir, plan=None, option=None)
    profile = _write(spark, out_dir, {"fund_series_profile": metrics.investor_series_profile(wide.picks)}) \
        .tables["fund_series_profile"]
    cohort = profile.join(fd.universe.select("scheme_code"), "scheme_code", "left_semi")
    base = _write(spark, out_dir, {
        "fund_performance": metrics.fund_performance_from_profile(profile, fd.universe),
        "fund_risk": metrics.fund_risk_from_profile(cohort),
    })
    perf, risk = base.tables["fund_performance"], base.tables["fund_risk"]
    analytics = ranking.investor_metrics(perf, risk)
    ranked = _write(spark, out_dir, {"fund_analytics": analytics,
                                     "fund_rankings": ranking.fund_rankings(analytics)})
    rankings = ranked.tables["fund_rankings"]
    investor = ranking.investor_dataset(rankings)
    wide_perf = metrics.fund_performance_from_profile(profile, wide.universe)
    res = _write(spark, out_dir, {
        "investor_fund_dataset": investor,
        "direct_regular_comparison": summaries.direct_regular_comparison(wide_perf),
        "growth_idcw_comparison": summaries.growth_idcw_comparison(wide_perf),
    })
    res.tables.update(_write(spark, out_dir, {
        "amc_analytics": summaries.amc_analytics(res.tables["investor_fund_dataset"])}).tables)
    res.tables.update(base.tables)
    res.tables.update(ranked.tables)
    res.reports.update(_write(spark, out_dir, {}, {
        "metric_coverage": quality.metric_coverage(res.tables["investor_fund_dataset"])}).reports)
    return res


def enrich_dataset(spark: SparkSession, src: str, dst: str, data_dir: str,
                   as_of: str = DEFAULT_AS_OF) -> JobResult:
    """Add the fund age tier to an exported investor dataset, written to ``dst``.

    ``dst`` must differ from ``src``: the input is never overwritten while it is
    read. Rerunning on an enriched table replaces the tier column.
    """
    if src.rstrip("/") == dst.rstrip("/"):
        raise ValueError("the enriched dataset must be written to a new path")
    funds = spark.read.parquet(src)
    enriched = ranking.fund_age_tier(funds, FundData(spark, data_dir).catalogue, as_of)
    df = enriched.select(*ranking.ENRICHED_COLUMNS)
    df.write.mode("overwrite").parquet(dst)
    out = spark.read.parquet(dst)
    reports = export_tables({"age_tier_counts": ranking.age_tier_counts(out)}, f"{dst.rstrip('/')}_reports")
    return JobResult(dst, {"investor_fund_dataset": out},
                     {k: spark.read.parquet(p) for k, p in reports.items()})


def nesting_check_job(enriched: DataFrame, out_dir: str) -> JobResult:
    """Nesting violations and null rates of the headline metrics, written."""
    spark = enriched.sparkSession
    return _write(spark, out_dir, {"nesting_violations": quality.nesting_violations(enriched)},
                  {"null_rates": quality.null_rates(enriched)})


def logo_job(spark: SparkSession, data_dir: str, out_dir: str, resume_from: str | None = None) -> JobResult:
    """Pick and verify a logo per fund house and write the mapping as CSV.

    ``resume_from`` is an earlier run's mapping CSV. Its rows replace the fund-house
    table and hold what that run took from the history, so houses marked SUCCESS
    keep their logo and are not parsed again. Reports the total and the count per
    status.
    """
    mapping = (read_csv_table(spark, resume_from).select("amc", "domain", "logo_url", "status")
               if resume_from else read_table(spark, data_dir, "fund_houses"))
    history = read_table(spark, data_dir, "logo_history")
    result = logo_mapping(mapping, history.limit(0) if resume_from else history,
                          read_table(spark, data_dir, "fetched_pages"),
                          read_table(spark, data_dir, "image_responses"))
    stored = export_tables({"table": result}, f"{out_dir.rstrip('/')}/amc_logo_mapping_parquet")
    written = spark.read.parquet(stored["table"])
    write_csv_table(written, f"{out_dir.rstrip('/')}/amc_logo_mapping")
    reports = export_tables({"logo_status_summary": logo_status_summary(written)},
                            f"{out_dir.rstrip('/')}/reports")
    return JobResult(out_dir, {"amc_logo_mapping": written},
                     {k: spark.read.parquet(p) for k, p in reports.items()})


def outlier_job(spark: SparkSession, data_dir: str, out_dir: str, threshold: float = 0.25) -> JobResult:
    """Evidence on implausible 5-year returns.

    Writes the top funds with the number and size of their extreme moves, the
    prices behind their 5-year returns, those moves, and the prices around them.
    """
    fd = _stored_returns(spark, data_dir, out_dir)
    funds = _write(spark, out_dir, {"fund_metrics": fd.investor_metrics}).tables["fund_metrics"]
    top = _write(spark, out_dir, {"top_funds": dashboard.top_5y_outlier_screen(funds)}).tables["top_funds"]
    moves = investigate.large_moves(fd.returns, top, threshold)
    sizes = moves.groupBy("scheme_code").agg(F.count(F.lit(1)).alias("extreme_moves"), F.max(F.abs("daily_return")).alias("largest_move"))
    ranges = investigate.five_year_ranges(funds.join(top, "scheme_code", "left_semi"))
    return _write(spark, out_dir, {
        "outlier_screen": top.join(sizes, "scheme_code", "left").fillna(0, "extreme_moves").orderBy("position"),
        "price_slices": investigate.nav_slices(fd.returns, top, ranges),
        "extreme_moves": moves,
        "move_context": investigate.break_context(fd.returns, top, threshold),
    })


def performance_risk_job(spark: SparkSession, data_dir: str, out_dir: str, k: int = 10) -> JobResult:
    """The performance and risk page, and the category comparison as a table of its own."""
    funds = stage_table(FundData(spark, data_dir).shown_metrics)
    res = _write(spark, out_dir, {"category_comparison": dashboard.category_comparison(funds)})
    page = dashboard.performance_risk_page(funds, res.tables["category_comparison"], k)
    res.tables.update(_write(spark, out_dir, {"performance_risk_page": page}).tables)
    return res


def break_adjustment_job(spark: SparkSession, data_dir: str, out_dir: str) -> JobResult:
    """Prices restated across unit breaks, with the list of the schemes concerned."""
    res = _write(spark, out_dir, {"break_adjusted_nav": continuity.break_adjusted_nav(FundData(spark, data_dir).returns)})
    res.tables.update(_write(spark, out_dir, {"restated_schemes": continuity.restated_schemes(res.tables["break_adjusted_nav"])}).tables)
    return res


def reconciliation_job(spark: SparkSession, data_dir: str, out_dir: str, as_of: str = DEFAULT_AS_OF) -> JobResult:
    """The catalogue's dates and flags beside the feed's, with the number of differing schemes per field."""
    fd = FundData(spark, data_dir)
    found = continuity.catalogue_against_feed(fd.schemes, price_dates(fd.feed), as_of)
    res = _write(spark, out_dir, {"catalogue_feed_reconciliation": found})
    counts = continuity.reconciliation_counts(res.tables["catalogue_feed_reconciliation"])
    res.reports.update(_write(spark, out_dir, {}, {"differing_schemes": counts}).reports)
    return res


def quarantine_job(spark: SparkSession, data_dir: str, out_dir: str) -> JobResult:
    """Raw price rows that cannot be used, with the reason, written for review."""
    fd = FundData(spark, data_dir)
    return _write(spark, out_dir, {"nav_quarantine": quality.nav_quarantine(fd.feed, fd.catalogue_raw)})


def refresh_all(spark: SparkSession, data_dir: str, out_dir: str, as_of: str = DEFAULT_AS_OF) -> JobResult:
    """Every job from the raw tables to all exported tables, in order.

    Each job writes under its own sub-folder of ``out_dir``; a rerun replaces
    them and gives the same rows.
    """
    root = out_dir.rstrip("/")
    results = {
        "model": build_data_model(spark, data_dir, f"{root}/model"),
        "universe": fund_universe_job(spark, data_dir, f"{root}/universe"),
        "quarantine": quarantine_job(spark, data_dir, f"{root}/quarantine"),
        "returns": daily_returns_job(spark, data_dir, f"{root}/returns"),
    }
    results["breaks"] = nav_break_job(spark, data_dir, f"{root}/breaks",
                                      returns=results["returns"].tables["fund_daily_returns"])
    results["clean"] = clean_analytics_job(spark, data_dir, f"{root}/clean",
                                           returns=results["returns"].tables["fund_daily_returns"])
    results["investor"] = investor_analytics_job(spark, data_dir, f"{root}/investor")
    results["enriched"] = enrich_dataset(spark, f"{root}/investor/investor_fund_dataset",
                                         f"{root}/investor_enriched", data_dir, as_of)
    results["nesting"] = nesting_check_job(results["enriched"].tables["investor_fund_dataset"],
                                           f"{root}/nesting")
    dash = ranking.exclude_listed(results["enriched"].tables["investor_fund_dataset"],
                                  results["breaks"].tables["excluded_schemes"])
    results["dashboard"] = _write(spark, f"{root}/dashboard", {
        "dashboard_dataset": dash, "return_by_horizon": dashboard.return_by_horizon(dash)})
    tables = {f"{job}/{name}": df for job, r in results.items() for name, df in r.tables.items()}
    counts = quality.output_row_counts(tables)
    return _write(spark, root, {}, {"output_row_counts": counts}) if tables else JobResult(root)
