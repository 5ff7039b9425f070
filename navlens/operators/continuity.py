"""Prices restated across unit breaks, missing prices, and the catalogue's dates against the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from navlens.functions.columns import ratio
from navlens.operators.series import BREAK_BANDS, break_type, scheme_window

# How many places the decimal point moves at each type of break.
BREAK_PLACES = {"x10": 1, "x100": 2, "/10": -1, "/100": -2}
# A scheme is active with a price this many days before the report date, and stale with this many prices.
ACTIVE_DAYS, STALE_PRICES = 45, 2


def break_adjusted_nav(returns: DataFrame) -> DataFrame:
    """Every price in the unit of its scheme's last one, with returns free of unit breaks.

    ``unit_exponent`` adds up the breaks that follow a date. The breaks at both ends
    of a one-day spike cancel, so they change the spike alone. Other jumps stay.
    """
    kind = F.when(F.col("previous_nav").isNotNull(), break_type(ratio("nav", "previous_nav"), BREAK_BANDS))
    places = F.create_map(*[F.lit(x) for pair in BREAK_PLACES.items() for x in pair])
    moved = F.coalesce(places[F.col("break_type")], F.lit(0)).cast("bigint")
    whole = Window.partitionBy("scheme_code")
    so_far = scheme_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    later = F.sum("_moved").over(whole) - F.sum("_moved").over(so_far)
    adjusted = F.col("nav").cast("double") * F.pow(F.lit(10.0), F.col("unit_exponent"))
    return (returns.withColumn("break_type", kind).withColumn("_moved", moved).withColumn("unit_exponent", later)
            .withColumn("adjusted_nav", adjusted)
            .withColumn("adjusted_return", F.col("adjusted_nav") / F.lag("adjusted_nav").over(scheme_window()) - 1)
            .select("scheme_code", "nav_date", "nav", "break_type", "unit_exponent", "adjusted_nav", "adjusted_return"))


def restated_schemes(adjusted: DataFrame) -> DataFrame:
    """Every scheme whose prices were restated, with its number of breaks."""
    return adjusted.where("break_type is not null").groupBy("scheme_code").agg(F.count(F.lit(1)).alias("breaks"))


def business_days(dates: DataFrame) -> DataFrame:
    """Dates with prices: ``is_open`` and ``day``, the number of open days up to the date.

    ``dates`` has one row per scheme and price date. The market was open if at least
    half of the schemes between their first and last price had one. The result has one
    row per date, so its running totals fit one task however many schemes there are.
    """
    whole = Window.partitionBy("scheme_code")
    marked = dates.select("nav_date", (F.col("nav_date") == F.min("nav_date").over(whole)).alias("_first"),
                          (F.col("nav_date") == F.max("nav_date").over(whole)).alias("_last"))
    days = marked.groupBy("nav_date").agg(F.count(F.lit(1)).alias("_priced"), F.count_if("_first").alias("_begun"),
                                          F.count_if("_last").alias("_ended"))
    up_to = Window.orderBy("nav_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = F.sum("_begun").over(up_to) - F.sum("_ended").over(up_to) + F.col("_ended")
    return days.withColumn("is_open", 2 * F.col("_priced") >= running) \
        .select("nav_date", "is_open", F.count_if("is_open").over(up_to).alias("day"))


def missing_price_days(dates: DataFrame) -> DataFrame:
    """Runs of business days without a price between a scheme's first and last price.

    ``dates`` is a stored table with one row per scheme and price date.
    """
    calendar = business_days(dates)
    placed = dates.join(calendar, "nav_date")
    earlier = scheme_window().rowsBetween(Window.unboundedPreceding, -1)
    ahead = F.col("day") - F.col("is_open").cast("int")  # business days before the date
    seen = F.coalesce(F.last(F.when(F.col("is_open"), F.col("day")), ignorenulls=True).over(earlier),
                      F.first(ahead).over(earlier), ahead)
    ends = F.col("is_open") | F.lead("nav_date").over(scheme_window()).isNull()
    gaps = placed.select("scheme_code", seen.alias("_seen"), ahead.alias("_ahead"), ends.alias("_ends")) \
        .where("_ends and _ahead > _seen").select("scheme_code", (F.col("_seen") + 1).alias("_from"), F.col("_ahead").alias("_to"))
    opened = calendar.where("is_open")
    return (gaps.join(opened.select(F.col("day").alias("_from"), F.col("nav_date").alias("gap_start")), "_from")
            .join(opened.select(F.col("day").alias("_to"), F.col("nav_date").alias("gap_end")), "_to")
            .select("scheme_code", "gap_start", "gap_end", (F.col("_to") - F.col("_from") + 1).alias("missing_days")))


def catalogue_against_feed(schemes: DataFrame, dates: DataFrame, as_of: str) -> DataFrame:
    """The catalogue's dates and flags of every scheme beside those that its prices up to ``as_of`` give.

    ``cohort_effect`` tells whether the right flag would bring a Direct Growth scheme into the analysed cohort or out of it.
    """
    day = F.lit(as_of).cast("date")
    feed = dates.where(F.col("nav_date") <= day).groupBy("scheme_code").agg(
        F.min("nav_date").alias("feed_first_date"), F.max("nav_date").alias("feed_last_date"), F.count(F.lit(1)).alias("price_dates"))
    active = F.coalesce(F.datediff(day, "feed_last_date") <= ACTIVE_DAYS, F.lit(False))
    both = schemes.join(feed, "scheme_code", "left").fillna(0, "price_dates").withColumn("expected_active", active) \
        .withColumn("expected_stale", F.col("price_dates").between(1, STALE_PRICES))
    in_cohort = (F.col("scheme_plan") == "Direct") & (F.col("scheme_option") == "Growth")
    effect = F.when(in_cohort & F.col("expected_active") & ~F.col("is_active"), "enters") \
        .when(in_cohort & ~F.col("expected_active") & F.col("is_active"), "leaves")
    return both.select("scheme_code", "is_active", "expected_active", "is_stale", "expected_stale", "first_date", "feed_first_date",
                       "last_date", "feed_last_date", "price_dates", effect.alias("cohort_effect"))


def reconciliation_counts(reconciled: DataFrame) -> DataFrame:
    """Number of schemes whose catalogue and feed differ, per flag and date."""
    pairs = {"is_active": "expected_active", "is_stale": "expected_stale", "first_date": "feed_first_date", "last_date": "feed_last_date"}
    counts = reconciled.agg(*[F.count_if(~F.col(a).eqNullSafe(F.col(b))).alias(a) for a, b in pairs.items()])
    return counts.unpivot([], list(pairs), "field", "differing_schemes")
