"""Returns and ranks as they stood at past month ends, from only what was published by then."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navlens.functions.columns import growth_rate
from navlens.operators.groupwise import peer_ranks
from navlens.operators.series import BREAK_BANDS

HORIZONS = {1: "return_1y", 3: "cagr_3y", 5: "cagr_5y"}
# Days after its last price for which a scheme still counts.
LONGEST_SILENCE = 45
_ROWS = "scheme_code bigint, snapshot_date date, latest_nav_date date, units bigint, latest double, past1 double, past3 double, past5 double"


def known_prices(prices: DataFrame) -> DataFrame:
    """Valid prices by the month end at which they are first known: dated and published (UTC) by then.

    Of the rows of a date that become known together, the latest published counts,
    then the larger nav. A price that is sent again and again is one row a month.
    """
    published = F.date_from_unix_date(F.floor(F.unix_micros("published_at") / F.lit(86_400_000_000)).cast("int"))
    return prices.where("nav > 0").groupBy(
        "scheme_code", "nav_date", F.last_day(F.greatest("nav_date", published)).alias("known")).agg(
        F.max(F.struct("published_at", "nav")).alias("pick")).select("scheme_code", "nav_date", "known", "pick.nav")


def _has_break(navs: np.ndarray) -> bool:
    moves = navs[1:] / navs[:-1]
    return any(((moves >= low) & (moves <= high)).any() for low, high, _ in BREAK_BANDS)


def fund_snapshots(prices: DataFrame, schemes: DataFrame, last_snapshot, silence: int = LONGEST_SILENCE) -> DataFrame:
    """Per month end up to ``last_snapshot`` and scheme: latest price, returns and rank in the category group.

    ``prices`` are typed feed rows, ``schemes`` has one row per scheme. A scheme is left
    out while its known prices hold a unit break or end more than ``silence`` days earlier.
    A scheme's prices are bounded by the calendar, so one task replays them month by month.
    """
    final = np.datetime64(last_snapshot, "M")

    def replay(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["known", "day"])
        known = part["known"].to_numpy("datetime64[D]").astype("datetime64[M]")
        days, place = np.unique(part["day"].to_numpy("datetime64[D]"), return_inverse=True)
        # Dates as yyyymmdd: N years earlier is N * 10000 less, and 29 February then means 28 February.
        months = days.astype("datetime64[M]")
        number = (months.astype(int) // 12 + 1970) * 10_000 + (months.astype(int) % 12 + 1) * 100 + (days - months).astype(int) + 1
        navs, units = np.zeros(len(days)), np.zeros(len(days), np.int64)
        rows = []
        for month in np.arange(known[0], final + 1):
            new = slice(*np.searchsorted(known, [month, month + 1]))
            if new.start < new.stop or month == known[0]:
                navs[place[new]], units[place[new]] = part["nav"].iloc[new], part["units"].iloc[new]
                seen = np.flatnonzero(navs)
                broken = _has_break(navs[seen])
            last, end = seen[-1], (month + 1).astype("datetime64[D]") - 1
            if broken or (end - days[last]).astype(int) > silence:
                continue
            at = np.searchsorted(number[seen], [number[last] - 10_000 * n for n in HORIZONS], "right") - 1
            rows.append((part["scheme_code"].iloc[0], end, days[last], units[last], navs[last], *[navs[seen[i]] if i >= 0 else None for i in at]))
        out = pd.DataFrame(rows, columns=[c.split()[0] for c in _ROWS.split(", ")])
        return out.assign(**{c: pd.to_datetime(out[c]).dt.date for c in ("snapshot_date", "latest_nav_date")})

    rows = known_prices(prices).where(F.col("known") <= F.lit(last_snapshot)).select(
        "scheme_code", F.col("nav_date").cast("timestamp_ntz").alias("day"), F.col("known").cast("timestamp_ntz").alias("known"),
        F.col("nav").cast("double").alias("nav"), (F.col("nav") * 10_000).cast("bigint").alias("units"))
    found = rows.groupBy("scheme_code").applyInPandas(replay, _ROWS)
    exact = (F.col("units").cast("decimal(18,0)") * F.lit("0.0001").cast("decimal(4,4)")).cast("decimal(18,4)")
    returns = found.join(schemes.select("scheme_code", "category_group_clean"), "scheme_code").select(
        "snapshot_date", "scheme_code", "category_group_clean", "latest_nav_date", exact.alias("latest_nav"),
        *[growth_rate("latest", f"past{n}", n).alias(name) for n, name in HORIZONS.items()])
    ranked = peer_ranks(returns, ["snapshot_date", "scheme_code"], ["snapshot_date", "category_group_clean"], [("rank_3y", "cagr_3y", True)])
    return ranked.withColumn("rank_3y", F.when(F.col("cagr_3y").isNotNull(), F.col("rank_3y")))


def last_month_end(feed: DataFrame):
    """The last month end before the UTC date of the feed's latest row; null for an empty feed."""
    day = F.date_from_unix_date(F.floor(F.unix_micros(F.max("published_at")) / F.lit(86_400_000_000)).cast("int"))
    return feed.agg(F.date_sub(F.trunc(day, "month"), 1)).first()[0]
