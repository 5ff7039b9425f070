"""How schemes move beside others: similar series, category indices, persistence of ranks, and the cost of a plan."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from navlens.functions.columns import ratio, strip_ws
from navlens.operators.groupwise import join_on_groups, peer_ranks
from navlens.operators.series import daily_returns, nav_breaks, scheme_window
from navlens.session import stage_table

# Common dates that two series need before their correlation counts.
LEAST_COMMON = 252
# Series of which one task compares every two; a block of daily returns takes about 10 MB.
BLOCK_SERIES = 256


def _correlations(days: list[np.ndarray], returns: list[np.ndarray], least_common: int) -> tuple[np.ndarray, np.ndarray]:
    """Common dates and correlation of every two series; NaN where either is constant on them."""
    axis = np.unique(np.concatenate(days))
    held, moves = np.zeros((2, len(days), len(axis)))
    for i, (d, r) in enumerate(zip(days, returns)):
        at = np.searchsorted(axis, d)
        held[i, at], moves[i, at] = 1, r - r.mean()
    common = held @ held.T
    sums, squares = moves @ held.T, (moves * moves) @ held.T  # of the row's series, over the dates of both
    with np.errstate(divide="ignore", invalid="ignore"):
        spread = squares - sums * sums / common
        found = (moves @ moves.T - sums * sums.T / common) / np.sqrt(spread * spread.T)
        doubtful = (common >= least_common) & (spread <= 1e-9 * squares)  # perhaps constant: rounding hides it
    for i, j in np.argwhere(doubtful | doubtful.T):
        both = (held[i] * held[j]) > 0
        if np.ptp(moves[i, both]) == 0 or np.ptp(moves[j, both]) == 0:
            found[i, j] = np.nan
    return common.astype(np.int64), np.clip(found, -1, 1)


def similar_return_series(clean: DataFrame, k: int = 10, least_common: int = LEAST_COMMON, block: int = BLOCK_SERIES) -> DataFrame:
    """The ``k`` other schemes whose daily returns correlate most with each scheme's own.

    Exact, ties by smaller partner code. Funds of one market can differ in correlation
    by so little that hashing finds no neighbours, so blocks of series are compared
    two by two: work grows with the square of the schemes, but a task holds two blocks
    and returns at most ``k`` partners per scheme.
    """
    series = stage_table(clean.where("daily_return is not null").groupBy("scheme_code").agg(
        F.array_sort(F.collect_list(F.struct(F.unix_date("nav_date").alias("day"), "daily_return"))).alias("s")), "return-series")
    blocks = max(1, -(-series.count() // block))
    own = F.pmod(F.xxhash64("scheme_code"), F.lit(blocks)).cast("int")
    dealt = series.select("scheme_code", F.col("s.day").alias("days"), F.col("s.daily_return").alias("returns"), own.alias("own"),
                          F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other"))
    dealt = dealt.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))

    def compared(part: pd.DataFrame) -> pd.DataFrame:
        codes, own = part["scheme_code"].to_numpy(), part["own"].to_numpy()
        common, found = _correlations(part["days"].tolist(), part["returns"].tolist(), least_common)
        counts = (common >= least_common) & np.isfinite(found)
        np.fill_diagonal(counts, False)
        if part["low"].iloc[0] != part["high"].iloc[0]:  # pairs inside a block are compared elsewhere
            counts &= own[:, None] != own[None, :]
        out = []
        for i, code in enumerate(codes):
            near = np.flatnonzero(counts[i])
            near = near[np.lexsort((codes[near], -found[i, near]))][:k]
            out.append(pd.DataFrame({"scheme_code": code, "partner_code": codes[near], "common_dates": common[i, near], "correlation": found[i, near]}))
        return pd.concat(out)

    best = dealt.groupBy("low", "high").applyInPandas(
        compared, "scheme_code bigint, partner_code bigint, common_dates bigint, correlation double")
    position = F.row_number().over(Window.partitionBy("scheme_code").orderBy(F.desc("correlation"), "partner_code"))
    return best.withColumn("position", position.cast("bigint")).where(F.col("position") <= k).select(
        "scheme_code", "partner_code", "position", "common_dates", "correlation")


def category_return_index(clean: DataFrame, universe: DataFrame) -> DataFrame:
    """A daily index per category group in which all of its schemes weigh the same.

    A scheme is a member after its first price and up to its last. A member without a
    price on a date counts as unchanged; its next return counts in full.
    """
    whole = scheme_window().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    marked = clean.select("scheme_code", "nav_date", "daily_return", (F.col("nav_date") == F.first("nav_date").over(whole)).alias("_first"),
                          (F.col("nav_date") == F.last("nav_date").over(whole)).alias("_last"))
    days = marked.join(universe.select("scheme_code", "category_group_clean"), "scheme_code").groupBy("category_group_clean", "nav_date").agg(
        F.sum("daily_return").alias("_sum"), F.count_if("_first").alias("_begun"), F.count_if("_last").alias("_ended"))
    of_group = Window.partitionBy("category_group_clean").orderBy("nav_date")
    before = of_group.rowsBetween(Window.unboundedPreceding, -1)
    members = F.coalesce(F.sum("_begun").over(before) - F.sum("_ended").over(before), F.lit(0))
    moved = F.coalesce(F.try_divide("_sum", "members"), F.lit(0.0))
    so_far = of_group.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.withColumn("members", members).withColumn("index_return", moved).select(
        "category_group_clean", "nav_date", "members", "index_return", (100 * F.product(1 + F.col("index_return")).over(so_far)).alias("index_level"))


def performance_persistence(annual: DataFrame, universe: DataFrame) -> DataFrame:
    """How schemes move between the return quarters of their category group from one calendar year to the next.

    Quarter 1 is the best. ``next_quarter`` is null for a scheme without a return in the
    following year; the latest year has no following one and only serves as such.
    """
    group = ["year", "category_group_clean"]
    rows = annual.select("scheme_code", "year", "annual_return").join(universe.select("scheme_code", "category_group_clean"), "scheme_code")
    ranked = stage_table(peer_ranks(rows, ["year", "scheme_code"], group, [("_rank", "annual_return", True)]), "year-ranks")
    sizes = ranked.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"))
    placed = join_on_groups(ranked, sizes, group).withColumn("quarter", (1 + F.floor(4 * (F.col("_rank") - 1) / F.col("_n"))).cast("bigint"))
    years = Window.partitionBy("scheme_code").orderBy("year")
    following = F.when(F.lead("year").over(years) == F.col("year") + 1, F.lead("quarter").over(years))
    latest = ranked.agg(F.max("year")).first()[0]
    moves = placed.withColumn("next_quarter", following).where(F.col("year") < F.lit(latest)) \
        .groupBy("category_group_clean", "quarter", "next_quarter").agg(F.count(F.lit(1)).alias("scheme_years"))
    return moves.withColumn("share", F.col("scheme_years") / F.sum("scheme_years").over(Window.partitionBy("category_group_clean", "quarter")))


def fund_name(scheme_name: str):
    """The part of a scheme's name before its first hyphen or en dash between white space."""
    return strip_ws(F.regexp_replace(scheme_name, r"(?s)\s[-–]\s.*$", ""))


def plan_cost_comparison(schemes: DataFrame, valid: DataFrame, least_days: int = 365) -> DataFrame:
    """Yearly growth of each fund's Direct and Regular plan over the dates that both have prices.

    ``valid`` is a stored table of resolved prices of the Growth schemes. Growth needs
    ``least_days`` and two histories without a unit break. A plan without a counterpart
    gets a row of its own.
    """
    growth = schemes.where("scheme_option = 'Growth'").withColumn("fund_name", fund_name("scheme_name"))
    direct, regular = (growth.where(F.col("scheme_plan") == plan).select("amc", "fund_name", F.col("scheme_code").alias(code))
                       for plan, code in (("Direct", "direct_code"), ("Regular", "regular_code")))
    pairs = stage_table(direct.join(regular, ["amc", "fund_name"], "full"), "plan-pairs")
    priced = valid.select(F.col("scheme_code").alias("direct_code"), "nav_date", F.col("nav").alias("d"))
    other = valid.select(F.col("scheme_code").alias("regular_code"), "nav_date", F.col("nav").alias("r"))
    prices = F.struct("nav_date", "d", "r")
    spans = pairs.join(priced, "direct_code").join(other, ["regular_code", "nav_date"]).groupBy("direct_code", "regular_code").agg(
        F.min(prices).alias("a"), F.max(prices).alias("b"))
    broken = nav_breaks(daily_returns(valid)).select("scheme_code").distinct()
    for code in ("direct_code", "regular_code"):
        spans = spans.join(broken.select(F.col("scheme_code").alias(code), F.lit(True).alias(f"_{code}")), code, "left")
    days = F.datediff("b.nav_date", "a.nav_date")
    fit = (days >= least_days) & F.col("_direct_code").isNull() & F.col("_regular_code").isNull()
    rates = [F.when(fit, F.pow(ratio(f"b.{p}", f"a.{p}"), F.try_divide(F.lit(365.25), days)) - 1).alias(name) for p, name in (("d", "direct_return"), ("r", "regular_return"))]
    found = spans.select("direct_code", "regular_code", F.col("a.nav_date").alias("start_date"), F.col("b.nav_date").alias("end_date"), *rates)
    return pairs.join(found, ["direct_code", "regular_code"], "left").select(
        "amc", "fund_name", "direct_code", "regular_code", "start_date", "end_date", "direct_return", "regular_return",
        (F.col("direct_return") - F.col("regular_return")).alias("yearly_gap"))
