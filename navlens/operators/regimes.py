"""Periods between which the risk of a return series changed."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from navlens.operators.metrics import TRADING_DAYS_PER_YEAR

# Fewest returns of a regime, the price of one more regime in units of ln(n), and the least variance that counts.
LEAST_RETURNS, PENALTY, LEAST_VARIANCE = 63, 3.0, 1e-12


def best_split(returns: np.ndarray, least: int = LEAST_RETURNS, penalty: float = PENALTY) -> list[int]:
    """Starts of the regimes with the least total cost.

    A regime of m returns costs m times the logarithm of their variance, plus the
    penalty. Between equal totals the one with fewer regimes, then earlier starts, wins.
    """
    n = len(returns)
    if n < 2 * least:
        return [0]
    moves = returns - returns.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (moves, moves * moves))
    total, regimes, start = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    total[0] = 0.0
    for end in range(least, n + 1):
        begins = np.arange(0, end - least + 1)
        m = end - begins
        mean = (sums[end] - sums[begins]) / m
        variance = (squares[end] - squares[begins]) / m - mean * mean
        costs = total[begins] + m * np.log(np.maximum(variance, LEAST_VARIANCE)) + penalty * math.log(n)
        equal = np.flatnonzero(costs <= costs.min() + 1e-9)
        best = equal[np.lexsort((equal, regimes[begins[equal]]))[0]]
        total[end], regimes[end], start[end] = costs[best], regimes[begins[best]] + 1, begins[best]
    starts, at = [], n
    while at:
        at = start[at]
        starts.append(int(at))
    return starts[::-1]


def volatility_regimes(clean: DataFrame, least: int = LEAST_RETURNS, penalty: float = PENALTY) -> DataFrame:
    """The regimes of each scheme's daily returns, with their dates and annualised volatility.

    A scheme's history is bounded by the calendar, so one task splits it as a whole.
    """
    def split(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("nav_date")
        returns, days = part["daily_return"].to_numpy(float), part["nav_date"].to_numpy()
        bounds = [*best_split(returns, least, penalty), len(returns)]
        return pd.DataFrame([{
            "scheme_code": part["scheme_code"].iloc[0], "regime": i, "start_date": days[a], "end_date": days[b - 1], "observations": b - a,
            "annualized_volatility": float(np.std(returns[a:b], ddof=1) * math.sqrt(TRADING_DAYS_PER_YEAR)) if b - a > 1 else None,
        } for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:]), 1)])

    rows = clean.where("daily_return is not null").select("scheme_code", "nav_date", "daily_return")
    return rows.groupBy("scheme_code").applyInPandas(
        split, "scheme_code bigint, regime bigint, start_date date, end_date date, observations bigint, annualized_volatility double")
