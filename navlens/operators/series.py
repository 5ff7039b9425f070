"""Price series: resolving repeated prices, daily returns, unit breaks, clean series.

A price series is keyed by (scheme_code, nav_date). Every per-scheme window here
is partitioned by ``scheme_code`` alone and runs only after repeated rows are
collapsed per (scheme_code, nav_date) with a partial (map-side) aggregate, so a
scheme that is re-sent many times costs one row per date in the window shuffle.
A scheme's series is bounded by the calendar (about 250 rows a year).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from navlens.functions.columns import ratio

KEY = ["scheme_code", "nav_date"]

# Unit-break bands on nav / previous_nav, bounds included, in reporting order:
# (lower, upper, break_type). Ratios such as 50 fall in no band.
BREAK_BANDS = (
    (8.0, 12.0, "x10"),
    (80.0, 120.0, "x100"),
    (0.08, 0.125, "/10"),
    (0.008, 0.0125, "/100"),
)


def scheme_window() -> Window:
    return Window.partitionBy("scheme_code").orderBy("nav_date")


def restrict_to(prices: DataFrame, schemes: DataFrame) -> DataFrame:
    """Price rows of the given schemes (a semi-join; never multiplies rows)."""
    return prices.join(schemes.select("scheme_code"), "scheme_code", "left_semi")


def price_picks(prices: DataFrame) -> DataFrame:
    """Both resolutions of each (scheme_code, nav_date) in one aggregate.

    ``nav`` is the nav of the latest published row (then the larger nav, a
    null nav lowest); ``valid_nav`` the same among rows with a nav above 0
    (null when the date has none). Computing both at once means the feed is
    scanned and shuffled once for every pipeline that needs either. The
    aggregate combines map-side before the shuffle, so repeated rows collapse
    where they are read.
    """
    row = F.struct("published_at", "nav")
    return (prices.groupBy(*KEY)
            .agg(F.max(row).alias("_all"), F.max(F.when(F.col("nav") > 0, row)).alias("_valid"))
            .select(*KEY, F.col("_all.nav").alias("nav"), F.col("_valid.nav").alias("valid_nav")))


def valid_prices(prices: DataFrame) -> DataFrame:
    """Resolved prices above 0: one row per (scheme_code, nav_date).

    Among the valid rows of a date the latest ``published_at`` wins, then the
    larger nav. Invalid rows (null, unreadable, zero, negative) never take part.
    """
    return (price_picks(prices).where(F.col("valid_nav").isNotNull())
            .select(*KEY, F.col("valid_nav").alias("nav")))


def resolved_prices(prices: DataFrame) -> DataFrame:
    """Resolved prices of every row: one row per (scheme_code, nav_date).

    The latest ``published_at`` wins, then the larger nav, a null nav lowest. A
    date whose winning row has a null nav keeps a null nav.
    """
    return price_picks(prices).select(*KEY, "nav")


def daily_returns(valid: DataFrame) -> DataFrame:
    """Return between consecutive valid prices of each scheme.

    ``previous_nav`` is the nav of the nearest earlier date however far back;
    both it and ``daily_return`` are null on a scheme's first date. Dates are
    not filled in.
    """
    prev = F.lag("nav").over(scheme_window())
    return (valid.withColumn("previous_nav", prev)
            .withColumn("daily_return", ratio("nav", "previous_nav") - F.lit(1.0))
            .select(*KEY, "nav", "previous_nav", "daily_return"))


def break_type(ratio_col, bands=BREAK_BANDS):
    expr = None
    for lower, upper, label in bands:
        cond = ratio_col.between(F.lit(lower), F.lit(upper))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def nav_breaks(returns: DataFrame, bands=BREAK_BANDS) -> DataFrame:
    """Rows whose ``nav / previous_nav`` lies in a unit-break band, with its type."""
    with_ratio = (returns.where(F.col("previous_nav").isNotNull())
                  .withColumn("ratio", ratio("nav", "previous_nav")))
    return (with_ratio.withColumn("break_type", break_type(F.col("ratio"), bands))
            .where(F.col("break_type").isNotNull())
            .select(*KEY, "previous_nav", "nav", "ratio", "break_type"))


def excluded_schemes(breaks: DataFrame) -> DataFrame:
    """Schemes with at least one break, their break count and first break date."""
    return (breaks.groupBy("scheme_code")
            .agg(F.count(F.lit(1)).alias("breaks"),
                 F.min("nav_date").alias("first_break_date")))


def clean_returns(returns: DataFrame, excluded: DataFrame) -> DataFrame:
    """The return series without any row of an excluded scheme (kept whole or absent)."""
    return returns.join(excluded.select("scheme_code"), "scheme_code", "left_anti")


def drop_broken_schemes(returns: DataFrame, bands=BREAK_BANDS) -> DataFrame:
    """The return series without any scheme that has a break, in one window pass.

    Equivalent to ``clean_returns(returns, excluded_schemes(nav_breaks(returns)))``
    but computed on the series' own scheme partitioning: a whole-scheme
    ``max`` of the break flag, so there is no second pass over the series and
    no list of schemes to ship to every task.
    """
    r = ratio("nav", "previous_nav")
    flag = (F.col("previous_nav").isNotNull() & break_type(r, bands).isNotNull()).cast("int")
    broken = F.max(flag).over(Window.partitionBy("scheme_code"))
    return returns.withColumn("_broken", broken).where(F.col("_broken") == 0).drop("_broken")


def break_type_summary(breaks: DataFrame) -> DataFrame:
    """Events and distinct schemes per break type."""
    return (breaks.groupBy("break_type")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_distinct("scheme_code").alias("schemes")))


def exclusion_share(returns: DataFrame, excluded: DataFrame) -> DataFrame:
    """Affected schemes, all schemes of the series and the affected share."""
    schemes = returns.select("scheme_code").distinct()
    flagged = schemes.join(
        excluded.select("scheme_code").distinct().withColumn("_hit", F.lit(1)),
        "scheme_code", "left")
    return flagged.agg(
        F.count("_hit").alias("affected_schemes"),
        F.count(F.lit(1)).alias("total_schemes"),
    ).withColumn("affected_share", F.try_divide(F.col("affected_schemes").cast("double"),
                                                F.col("total_schemes").cast("double")))


def series_summary(returns: DataFrame) -> DataFrame:
    """Rows, schemes, date span and non-null returns of a return series."""
    return returns.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("scheme_code").alias("schemes"),
        F.min("nav_date").alias("first_date"),
        F.max("nav_date").alias("last_date"),
        F.count("daily_return").alias("non_null_returns"),
    )
