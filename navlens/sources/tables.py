"""Input tables: the raw price feed, the scheme catalogue and the logo-job inputs.

Tables live in one folder as ``<folder>/<name>.parquet`` (a file or a folder of
part files). The typed views here only rename and cast; they never drop rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from navlens.functions.columns import lenient_double, parse_nav
from navlens.sources.export import read_csv_table

# Typed price table (one row per feed row, repeats kept).
PRICE_COLUMNS = ["scheme_code", "nav_date", "nav", "scheme_name", "isin", "published_at"]

# Typed catalogue, in the order the reports use.
CATALOGUE_COLUMNS = [
    "scheme_code", "isin", "isin2", "scheme_name", "amc", "scheme_type", "category",
    "category_sub", "category_group_clean", "category_group", "scheme_plan", "scheme_option",
    "first_date", "last_date", "is_active", "is_stale", "txic_code", "aaum_cr_quarterly_avg",
    "aaum_quarter", "aaum_quarter_end", "latest_nav_date", "latest_nav",
]

_CATALOGUE_TEXT = ["isin", "isin2", "scheme_name", "amc", "scheme_type", "category",
                   "category_sub", "category_group_clean", "category_group", "scheme_plan",
                   "scheme_option", "txic_code", "aaum_quarter"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def load_price_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw price feed ``nav_history`` as delivered (nav is text)."""
    return read_table(spark, data_dir, "nav_history")


def typed_prices(feed: DataFrame) -> DataFrame:
    """Feed rows with ``date`` as ``nav_date`` and the nav text as ``decimal(18,4)``.

    Unreadable text becomes null; zero and negative prices are kept.
    """
    return feed.select(
        F.col("scheme_code").cast("bigint").alias("scheme_code"),
        F.col("date").cast("date").alias("nav_date"),
        parse_nav("nav").alias("nav"),
        "scheme_name",
        "isin",
        F.col("published_at").cast("timestamp").alias("published_at"),
    )


def price_dates(feed: DataFrame) -> DataFrame:
    """One row per scheme and date with a price above 0 in the feed."""
    return feed.where(parse_nav("nav") > 0).select("scheme_code", F.col("date").cast("date").alias("nav_date")).distinct()


def typed_catalogue(raw: DataFrame) -> DataFrame:
    """The supplier catalogue with declared types.

    ``nav_date`` and ``nav`` become ``latest_nav_date`` and ``latest_nav``; the
    asset figure and the latest price are read leniently as doubles. Plan, option
    and group text keep their case and spaces. Repeated rows are kept.
    """
    cols = {c: F.col(c).cast("string") for c in _CATALOGUE_TEXT}
    cols["scheme_code"] = F.col("scheme_code").cast("bigint")
    for c in ("first_date", "last_date", "aaum_quarter_end"):
        cols[c] = F.col(c).cast("date")
    for c in ("is_active", "is_stale"):
        cols[c] = F.col(c).cast("boolean")
    cols["aaum_cr_quarterly_avg"] = lenient_double(F.col("aaum_cr_quarterly_avg").cast("string"))
    cols["latest_nav_date"] = F.col("nav_date").cast("date")
    cols["latest_nav"] = lenient_double(F.col("nav").cast("string"))
    return raw.select(*[cols[c].alias(c) for c in CATALOGUE_COLUMNS])


def load_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed catalogue read from ``scheme_master``."""
    return typed_catalogue(read_table(spark, data_dir, "scheme_master"))


def catalogue_from_csv(spark: SparkSession, path: str) -> DataFrame:
    """The typed catalogue read from a CSV table as ``write_csv_table`` writes it."""
    return typed_catalogue(read_csv_table(spark, path))
