"""Properties: results ignore partitioning and row order; returns ignore scale."""

import os

from pyspark.sql import functions as F

from navlens.operators import series
from navlens.plans.data import FundData
from navlens.sources.tables import typed_prices


def _rows(df):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()), key=str)


def test_results_ignore_partitioning_and_order(spark, sf001, tmp_path):
    shuffled = str(tmp_path / "shuffled")
    os.makedirs(shuffled)
    feed = spark.read.parquet(os.path.join(sf001, "nav_history.parquet"))
    feed.orderBy(F.rand(3)).repartition(5).write.parquet(os.path.join(shuffled, "nav_history.parquet"))
    spark.read.parquet(os.path.join(sf001, "scheme_master.parquet")).repartition(3) \
        .write.parquet(os.path.join(shuffled, "scheme_master.parquet"))
    base = _rows(FundData(spark, sf001).clean_analytics)
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        again = _rows(FundData(spark, shuffled).clean_analytics)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert base == again


def test_returns_ignore_a_constant_scale(spark, sf001):
    """Doubling every price (exact in decimal) leaves every daily return unchanged."""
    prices = typed_prices(spark.read.parquet(os.path.join(sf001, "nav_history.parquet")))
    scaled = prices.withColumn("nav", (F.col("nav") * F.lit(2)).cast("decimal(18,4)"))
    a = series.daily_returns(series.valid_prices(prices)).select("scheme_code", "nav_date", "daily_return")
    b = series.daily_returns(series.valid_prices(scaled)).select(
        "scheme_code", "nav_date", F.col("daily_return").alias("scaled"))
    joined = a.join(b, ["scheme_code", "nav_date"], "full")
    assert joined.where(F.col("daily_return").isNull() != F.col("scaled").isNull()).count() == 0
    assert joined.count() == a.count() == b.count()
    worst = joined.agg(F.max(F.abs(F.col("daily_return") - F.col("scaled")))).first()[0]
    assert worst < 1e-12
