"""How late prices arrive, kept up to date from the streamed feed.

The stream keeps the earliest arrival of every price, a minimum, so neither repeated
nor late rows, nor their order, nor a restart changes the report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from navlens.functions.columns import parse_nav
from navlens.session import run_dir
from navlens.streaming.feed import feed_stream, read_state, start_state


def earliest_arrivals(rows: DataFrame) -> DataFrame:
    """When each price of some feed rows first arrived; rows without a price above 0 don't count."""
    return rows.where(parse_nav("nav") > 0).groupBy("scheme_code", F.col("date").alias("nav_date")).agg(F.min("published_at").alias("arrived"))


def lateness_by_week(arrivals: DataFrame) -> DataFrame:
    """Prices dated in each calendar week, and how many had arrived after 0, 3 and 7 days."""
    day = F.floor(F.unix_micros("arrived") / F.lit(86_400_000_000)).cast("int")  # in UTC
    delay = F.greatest(F.lit(0), day - F.unix_date("nav_date")).cast("bigint")
    return arrivals.select(F.trunc("nav_date", "week").alias("week_start"), delay.alias("delay")).groupBy("week_start").agg(
        F.count(F.lit(1)).alias("prices"), F.count_if(F.col("delay") == 0).alias("same_day"),
        F.count_if(F.col("delay") <= 3).alias("within_3_days"), F.count_if(F.col("delay") <= 7).alias("within_7_days"),
        F.max("delay").alias("longest_delay"))


def run_lateness(spark: SparkSession, feed_path: str, out_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream everything now in ``feed_path`` and report; a later call with the same ``out_dir`` resumes."""
    stream = feed_stream(spark, feed_path, max_files_per_trigger)
    start_state(earliest_arrivals(stream), out_dir).awaitTermination()
    return lateness_by_week(read_state(spark, out_dir).toDF("scheme_code", "nav_date", "arrived"))


def feed_lateness_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lateness per week after streaming the whole feed of ``data_dir``."""
    return run_lateness(spark, f"{data_dir.rstrip('/')}/nav_history.parquet", run_dir(spark, "lateness"))
