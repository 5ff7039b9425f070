"""Structured Streaming jobs over the price feed.

* ``feed.start_price_ingest`` - the price table, one stored row per scheme and
  date, and the changes that each batch made to it.
* ``feed.start_quarantine`` - feed rows without a usable price.
* ``feed.start_latest_prices`` - each scheme's latest valid price.
* ``feed.start_break_alerts`` - unit-break alerts that follow late rows.
* ``lateness.run_lateness`` - how late the prices of each week arrived.
"""
