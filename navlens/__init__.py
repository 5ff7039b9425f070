"""navlens: fund price analytics on Apache Spark.

Turns a raw daily price feed and a scheme catalogue into validated return
series, per-scheme return and risk metrics, peer rankings and category and
fund-house summaries, plus a companion job that picks each fund house's logo
from already-fetched web pages.

Layout:

* ``navlens.functions`` - Column-level helpers (lenient parsing, growth rates).
* ``navlens.sources`` - readers of the input tables and Parquet/CSV writers.
* ``navlens.operators`` - composable ``DataFrame -> DataFrame`` operators.
* ``navlens.plans`` - jobs that compose operators over a folder of tables and
  pipelines that write their results.
* ``navlens.streaming`` - Structured Streaming ingest of the price feed.
"""

__version__ = "0.1.0"
