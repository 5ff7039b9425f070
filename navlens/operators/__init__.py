"""Composable ``DataFrame -> DataFrame`` operators.

* ``universe`` - cohort selection over the catalogue.
* ``series`` - resolved prices, daily returns, unit breaks, clean series.
* ``metrics`` - per-scheme returns, lookbacks, risk and drawdown.
* ``ranking`` - risk-adjusted ratios, peer ranks, age tiers.
* ``summaries`` - category and fund-house roll-ups.
* ``quality`` - profiling and validation checks.
* ``investigate`` - drill-down into extreme moves.
* ``dashboard`` - report tables behind the investor dashboard.
* ``logos`` - fund-house logo selection from fetched pages.
"""
