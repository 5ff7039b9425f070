"""Drill-down into implausible returns: extreme moves, their context, outlier funds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navlens.operators.topk import top_k

RETURN_COLUMNS = ["scheme_code", "nav_date", "previous_nav", "nav", "daily_return"]


def _big(threshold: float):
    return F.abs(F.col("daily_return")) > F.lit(float(threshold))


def large_moves(returns: DataFrame, schemes: DataFrame, threshold: float = 0.25) -> DataFrame:
    """Daily moves above ``threshold`` for the given schemes, with the move in percent."""
    rows = returns.join(schemes.select("scheme_code").distinct(), "scheme_code", "left_semi")
    return (rows.where(_big(threshold))
            .select(*RETURN_COLUMNS, F.round(F.col("daily_return") * 100, 1).alias("return_pct")))


def break_context(returns: DataFrame, schemes: DataFrame, threshold: float = 0.25,
                  days: int = 3) -> DataFrame:
    """Rows within ``days`` calendar days either side of each large move.

    Each event expands to its ``2 * days + 1`` candidate dates, which are then
    equi-joined to the series on (scheme_code, nav_date): the work grows with the
    number of events, never with events times a scheme's history. A row inside
    two overlapping windows appears once per event.
    """
    events = (returns.join(schemes.select("scheme_code").distinct(), "scheme_code", "left_semi")
              .where(_big(threshold))
              .select("scheme_code", F.col("nav_date").alias("event_date")))
    offsets = F.explode(F.sequence(F.lit(-int(days)), F.lit(int(days)))).alias("_offset")
    candidates = (events.select("scheme_code", "event_date", offsets)
                  .select("scheme_code", "event_date",
                          F.date_add("event_date", F.col("_offset")).alias("nav_date")))
    return (candidates.join(returns, ["scheme_code", "nav_date"], "inner")
            .select("scheme_code", "event_date", "nav_date", "previous_nav", "nav", "daily_return"))


def suspect_schemes(returns: DataFrame, threshold: float = 0.25, k: int = 30) -> DataFrame:
    """The ``k`` schemes with the largest extreme moves, and how many they have."""
    per = (returns.where(_big(threshold)).groupBy("scheme_code")
           .agg(F.count(F.lit(1)).alias("extreme_moves"),
                F.max(F.abs("daily_return")).alias("largest_move")))
    return (per.orderBy(F.col("largest_move").desc(), F.col("scheme_code").asc()).limit(k)
            .select("scheme_code", "extreme_moves", "largest_move"))


def largest_moves(returns: DataFrame, scheme_code: int, threshold: float = 0.02, k: int = 10) -> DataFrame:
    """One scheme's ``k`` biggest absolute daily moves above ``threshold``."""
    rows = returns.where((F.col("scheme_code") == F.lit(scheme_code)) & _big(threshold))
    order = [F.abs("daily_return").desc(), F.col("nav_date").asc()]
    return top_k(rows, order, k, RETURN_COLUMNS)


def _as_date(d):
    return F.lit(dt.date.fromisoformat(d) if isinstance(d, str) else d).cast("date")


def top_scheme_by(analytics: DataFrame, metric: str = "cagr_5y") -> DataFrame:
    """The scheme with the greatest non-null ``metric`` (ties to the smaller code)."""
    return (analytics.where(F.col(metric).isNotNull())
            .orderBy(F.col(metric).desc(), F.col("scheme_code").asc()).limit(1)
            .select("scheme_code"))


def nav_slices(returns: DataFrame, scheme: DataFrame, ranges) -> DataFrame:
    """Rows of the chosen scheme whose date lies in at least one inclusive range.

    ``ranges`` is a list of (start, end) dates or a DataFrame with ``scheme_code``,
    ``start_date`` and ``end_date`` columns.
    """
    rows = returns.join(scheme.select("scheme_code"), "scheme_code", "left_semi")
    if isinstance(ranges, DataFrame):
        hit = rows.join(ranges, (rows.scheme_code == ranges.scheme_code)
                        & rows.nav_date.between(ranges.start_date, ranges.end_date), "left_semi")
        return hit.select(*RETURN_COLUMNS)
    cond = F.lit(False)
    for start, end in ranges:
        cond = cond | F.col("nav_date").between(_as_date(start), _as_date(end))
    return rows.where(cond).select(*RETURN_COLUMNS)


def five_year_ranges(funds: DataFrame, days: int = 10) -> DataFrame:
    """Per fund, the ``days`` up to its 5-year lookback date and up to its latest price date."""
    ends = F.explode(F.array(F.add_months("latest_nav_date", -60), F.col("latest_nav_date"))).alias("end_date")
    return funds.select("scheme_code", ends).select("scheme_code", F.date_sub("end_date", days).alias("start_date"), "end_date")
