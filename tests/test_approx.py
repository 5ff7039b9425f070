"""Approximate reports stay within their stated error of the exact answer."""

from pyspark.sql import functions as F
from pyspark.sql import Window

from navlens.operators import quality
from navlens.plans import jobs
from navlens.plans.data import FundData


def test_active_schemes_estimate_within_five_percent(spark, sf001, odd):
    for data_dir in (sf001, odd):
        est = jobs.approx_active_schemes_by_year(spark, data_dir)
        fd = FundData(spark, data_dir)
        valid = fd.feed.where(quality.parse_nav(F.col("nav")) > 0)
        exact = (valid.join(fd.schemes.select("scheme_code", "amc"), "scheme_code")
                 .groupBy("amc", F.year("date").cast("bigint").alias("year"))
                 .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("scheme_code").alias("exact")))
        both = est.join(exact, ["amc", "year"], "full").collect()
        assert all(r.price_rows == r.rows for r in both)
        close = [abs(r.approx_schemes - r.exact) <= 0.05 * r.exact for r in both]
        assert sum(close) >= 0.95 * len(close)


def test_category_median_rank_within_one_percent(spark, sf001):
    fd = FundData(spark, sf001)
    approx = jobs.approx_category_cagr_medians(spark, sf001)
    rows = fd.investor.where(F.col("cagr_3y").isNotNull())
    w = Window.partitionBy("category_group_clean", "category").orderBy("cagr_3y")
    ranked = rows.withColumn("r", F.row_number().over(w))
    joined = ranked.join(approx, ["category_group_clean", "category"], "inner") \
        .where(F.col("cagr_3y") == F.col("approx_median_3y_cagr"))
    per_group = joined.groupBy("category_group_clean", "category", "schemes").agg(F.min("r").alias("r")).collect()
    assert len(per_group) == approx.count()
    for g in per_group:
        target = -(-g.schemes // 2)
        assert abs(g.r - target) <= max(1, 0.01 * g.schemes)
