"""Physical plans keep the shape the reports are designed for."""

import pytest

from navlens.plans import jobs
from navlens.plans.data import FundData

LAZY_REPORTS = [
    "excluded_schemes", "clean_returns", "break_type_summary", "exclusion_share", "series_summary",
    "lookback_nav", "drawdown_series", "maximum_drawdown", "annual_returns", "monthly_returns",
    "risk_metrics", "performance_summary", "category_summary", "amc_summary", "clean_top_funds",
    "exclusion_leaks", "series_endpoints", "horizon_nav", "cagr_since_inception", "fund_performance",
    "fund_risk", "fund_rankings", "direct_regular_comparison", "growth_idcw_comparison", "amc_analytics",
    "category_distribution", "approx_category_cagr_medians", "metric_coverage", "top_amcs",
    "top_group_funds", "top_5y_outlier_screen", "age_tier_counts", "age_reconciliation", "null_rates",
    "dashboard_dataset", "return_by_horizon", "fund_vs_category", "overview_kpis",
    "tier_category_counts", "amc_landscape", "return_volatility_leaders", "suspect_schemes",
    "large_moves", "break_context", "table_profile", "duplicate_rows", "duplicate_keys",
    "referential_match", "model_summary", "scheme_master_profile", "eligible_by_category",
    "database_coverage_check", "input_validation_report", "approx_active_schemes_by_year",
    "nav_with_scheme", "normalize_domains", "merge_previous_logo_results",
]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonMapInArrow", "FlatMapGroupsInPandasWithState")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_REPORTS)
def test_no_pairs_and_no_python(spark, sf001, name):
    plan = plan_text(getattr(jobs, name)(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert not any(node in plan for node in PYTHON_NODES)


@pytest.mark.parametrize("name", ["direct_regular_comparison", "growth_idcw_comparison", "amc_analytics", "top_amcs"])
def test_schemes_are_counted_without_copying_rows(spark, sf001, name):
    assert "Expand" not in plan_text(getattr(jobs, name)(spark, sf001))


def test_only_logo_parsing_runs_python(spark, sf001):
    plan = plan_text(jobs.best_logo_per_page(spark, sf001))
    assert "MapInArrow" in plan and not any(node in plan for node in PYTHON_NODES if node != "ArrowEvalPython")


def test_clean_analytics_reads_only_needed_columns(spark, sf001):
    plan = plan_text(FundData(spark, sf001).clean_analytics)
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "published_at" in line]
    assert scans
    for line in scans:
        columns = line.split("FileScan parquet [")[1].split("]")[0]
        assert "scheme_name" not in columns and "isin" not in columns


def test_price_resolution_combines_before_the_shuffle(spark, sf001):
    from navlens.operators import metrics
    fd = FundData(spark, sf001)
    for df in (fd.clean_analytics, metrics.investor_series_profile(fd.picks)):
        import re
        assert re.search(r"partial_max\((CASE WHEN [^)]*\) THEN )?struct\(published_at", plan_text(df))


@pytest.mark.parametrize("name", ["duplicate_rows", "input_validation_report"])
def test_whole_rows_are_counted_only_after_the_shuffle(spark, sf001, name):
    """A combine before it would keep nearly every row that a task reads in memory."""
    lines = plan_text(getattr(jobs, name)(spark, sf001)).splitlines()
    scans = [i for i, ln in enumerate(lines) if "FileScan parquet" in ln and "published_at" in ln]
    assert scans
    for i in scans:
        below = next(k for k in range(i, -1, -1) if "Exchange" in lines[k])
        assert "published_at" in lines[below] and not any("Aggregate" in ln for ln in lines[below:i])


def test_series_profile_shuffles_prices_once_by_scheme(spark, sf001):
    """Dedupe shuffles on (scheme, date); the window and the profile share one
    exchange on scheme alone."""
    from navlens.operators import metrics
    fd = FundData(spark, sf001)
    plan = plan_text(metrics.clean_series_profile(fd.returns))
    by_scheme = [ln for ln in plan.splitlines() if "Exchange hashpartitioning(scheme_code" in ln
                 and "nav_date" not in ln]
    by_key = [ln for ln in plan.splitlines() if "Exchange hashpartitioning(scheme_code" in ln
              and "nav_date" in ln]
    assert len(by_scheme) == 1 and len(by_key) == 1


def test_clean_analytics_shuffles_the_feed_once_each_way(spark, sf001):
    """Dedupe on (scheme, date), then one exchange on scheme serves the return
    window, the break check, the profile windows and the aggregate."""
    import re
    plan = plan_text(FundData(spark, sf001).clean_analytics)
    by_key = re.findall(r"Exchange hashpartitioning\(scheme_code#\d+L, nav_date#\d+, \d+\)", plan)
    by_scheme = re.findall(r"Exchange hashpartitioning\(scheme_code#\d+L, \d+\)", plan)
    assert len(by_key) == 1 and len(by_scheme) == 1
