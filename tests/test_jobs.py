"""Jobs that write tables: reruns, new paths, CSV round trip, resume."""

import os

import pytest
from pyspark.sql import functions as F

from navlens.plans import pipelines
from navlens.operators.ranking import ENRICHED_COLUMNS


def test_rerun_replaces_and_gives_same_rows(spark, tiny, tmp_path):
    out = str(tmp_path / "returns")
    first = pipelines.daily_returns_job(spark, tiny, out).tables["fund_daily_returns"].collect()
    second = pipelines.daily_returns_job(spark, tiny, out).tables["fund_daily_returns"].collect()
    assert sorted(first) == sorted(second) and len(first) > 0


def test_clean_job_proves_exclusion_and_counts_tables(spark, sf001, tmp_path):
    res = pipelines.clean_analytics_job(spark, sf001, str(tmp_path / "clean"))
    leak = res.reports["exclusion_leaks"].collect()[0]
    assert leak.leaked_schemes == 0 and leak.passed
    counts = {r.table_name: r.rows for r in res.reports["output_row_counts"].collect()}
    assert set(counts) == {"fund_analytics", "fund_annual_returns", "fund_monthly_returns",
                           "fund_category_summary", "fund_amc_summary"}
    assert counts["fund_analytics"] == res.tables["fund_analytics"].count()


def test_enrichment_writes_to_a_new_path_and_replaces_the_tier(spark, sf001, tmp_path):
    inv = pipelines.investor_analytics_job(spark, sf001, str(tmp_path / "inv"))
    assert set(inv.tables) >= {"fund_performance", "fund_risk", "fund_analytics", "fund_rankings",
                               "direct_regular_comparison", "growth_idcw_comparison", "amc_analytics",
                               "investor_fund_dataset"}
    src = str(tmp_path / "inv" / "investor_fund_dataset")
    with pytest.raises(ValueError):
        pipelines.enrich_dataset(spark, src, src, sf001)
    once = pipelines.enrich_dataset(spark, src, str(tmp_path / "enriched"), sf001)
    twice = pipelines.enrich_dataset(spark, str(tmp_path / "enriched"), str(tmp_path / "enriched2"), sf001)
    assert once.tables["investor_fund_dataset"].columns == ENRICHED_COLUMNS
    assert twice.tables["investor_fund_dataset"].columns == ENRICHED_COLUMNS
    assert sorted(once.tables["investor_fund_dataset"].collect()) == sorted(
        twice.tables["investor_fund_dataset"].collect())
    tiers = once.reports["age_tier_counts"].collect()
    assert sum(r.schemes for r in tiers) == once.tables["investor_fund_dataset"].count()


def test_logo_job_writes_csv_and_resumes(spark, sf001, tmp_path):
    first = pipelines.logo_job(spark, sf001, str(tmp_path / "run1"))
    mapping = first.tables["amc_logo_mapping"]
    csv_dir = str(tmp_path / "run1" / "amc_logo_mapping")
    part = [f for f in os.listdir(csv_dir) if f.endswith(".csv")]
    with open(os.path.join(csv_dir, part[0]), encoding="utf-8") as fh:
        assert fh.readline().strip() == "amc,domain,logo_url,status"
    summary = first.reports["logo_status_summary"].collect()[0]
    assert summary.total == mapping.count() == 72
    assert summary.success + summary.unverified + summary.logo_not_found + summary.website_error \
        + summary.no_domain <= summary.total
    second = pipelines.logo_job(spark, sf001, str(tmp_path / "run2"), resume_from=csv_dir)
    done = mapping.where(F.upper(F.trim("status")) == "SUCCESS")
    again = second.tables["amc_logo_mapping"]
    kept = again.join(done.select("amc", F.col("logo_url").alias("u0"), F.col("status").alias("s0")), "amc")
    assert kept.count() == done.count()
    assert kept.where((F.col("logo_url") != F.col("u0")) | (F.col("status") != F.col("s0"))).count() == 0


def test_data_model_reports(spark, odd, tmp_path):
    res = pipelines.build_data_model(spark, odd, str(tmp_path / "model"))
    ref = res.reports["referential_match"].collect()[0]
    assert ref.total_rows == ref.matched_rows + ref.unmatched_rows == res.tables["nav_master"].count()
    assert res.reports["repeated_scheme_codes"].count() > 0
    assert res.tables["scheme_master"].count() == spark.read.parquet(os.path.join(odd, "scheme_master.parquet")).count()


def test_refresh_runs_every_job(spark, tiny, tmp_path):
    res = pipelines.refresh_all(spark, tiny, str(tmp_path / "all"))
    names = {r.table_name for r in res.reports["output_row_counts"].collect()}
    assert {"clean/fund_analytics", "investor/investor_fund_dataset", "enriched/investor_fund_dataset",
            "dashboard/dashboard_dataset", "breaks/excluded_schemes"} <= names
