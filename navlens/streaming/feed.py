"""Streaming ingest of the price feed and the views kept up to date from it.

Flow::

    raw feed --ingest--> price table (state, one row per scheme and date)
        |                    +--> changes (files) --> latest prices (state, per scheme and month)
        |                                       +--> unit breaks   (state, per scheme and year)
        +--> quarantine (files)

The tables are the state of streaming aggregations, which Spark keeps in RocksDB,
versions with every micro-batch and lets batch jobs read. So a key is stored once, a
batch rewrites only the keys it touches, and a restart goes on from the last committed
version. All of them keep a maximum: neither the order of rows, nor rows that come late
or again, change the result.

The number of state partitions is ``spark.sql.shuffle.partitions`` at a stream's first
start and stays fixed from then on: choose it for the size that the table will reach.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from navlens.functions.columns import parse_nav, ratio
from navlens.operators.series import BREAK_BANDS, break_type
from navlens.session import run_dir

# The stateful function below runs on workers; ship this module's code by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FEED_COLUMNS = ["scheme_code", "date", "nav", "scheme_name", "isin", "published_at"]
RESOLVED = ("scheme_code bigint, nav_date date, published_at timestamp, nav decimal(18,4), "
            "scheme_name string, isin string")
# How much of a backlog one micro-batch takes.
BATCH_BYTES = 64 << 30
_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


# ------------------------------------------------------------------ sources

def exact_glob(path: str) -> str:
    """A glob that matches exactly ``path``, so a single file can feed a stream.

    The file stream source takes folders or globs; bracketing the last
    character turns a plain path into a glob without widening what it matches.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw feed as a stream of the Parquet file or folder at ``path``.

    A micro-batch takes ``max_files_per_trigger`` files or, without it, files of about
    ``BATCH_BYTES``, so a long backlog is read in bounded steps.
    """
    schema = spark.read.parquet(path).schema
    limit = ("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else ("maxBytesPerTrigger", BATCH_BYTES)
    return spark.readStream.schema(schema).option(*limit).parquet(exact_glob(path))


def change_stream(spark: SparkSession, changes_dir: str) -> DataFrame:
    """The ingest's changes, one row per price that a batch touched, as a stream."""
    return spark.readStream.schema(RESOLVED).option("maxBytesPerTrigger", BATCH_BYTES).parquet(changes_dir)


# -------------------------------------------------------------------- state

def start_state(rows: DataFrame, checkpoint_dir: str, available_now: bool = True, on_change=None):
    """Keep the aggregated stream ``rows`` as a table; returns the running ``StreamingQuery``.

    ``on_change(changed_rows, batch_id)`` is called with the new values of the keys that
    a batch touched. It can be called again for a batch after a failure.
    """
    spark = rows.sparkSession
    writer = rows.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
    writer = writer.foreachBatch(on_change) if on_change else writer.format("noop")
    writer = writer.trigger(availableNow=True) if available_now else writer
    before = {name: spark.conf.get(name, None) for name in _STATE_CONF}
    try:  # a query keeps the settings with which it starts
        for name, value in _STATE_CONF.items():
            spark.conf.set(name, value)
        return writer.start()
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def read_state(spark: SparkSession, checkpoint_dir: str) -> DataFrame:
    """The last committed version of a table that ``start_state`` keeps: its keys, then its values."""
    return spark.read.format("statestore").load(checkpoint_dir).select("key.*", "value.*")


# ------------------------------------------------------------------- ingest

def resolved(feed: DataFrame) -> DataFrame:
    """One row per (scheme_code, date) among rows with a valid nav (> 0), as key and ``pick``.

    The latest ``published_at`` wins, then the larger nav; rows equal in both
    keep the larger scheme name, then ISIN, so the choice never depends on
    arrival order.
    """
    typed = feed.withColumn("nav", parse_nav("nav")).where("nav > 0")
    return typed.groupBy("scheme_code", F.col("date").alias("nav_date")).agg(
        F.max(F.struct("published_at", "nav", "scheme_name", "isin")).alias("pick"))


def start_price_ingest(feed: DataFrame, changes_dir: str, checkpoint_dir: str, available_now: bool = True):
    """Keep the price table, and add the prices that each batch touched to ``changes_dir``.

    A batch that is repeated after a failure adds its changes again; readers keep a maximum.
    """
    def write_changes(batch: DataFrame, batch_id: int) -> None:
        batch.select("scheme_code", "nav_date", "pick.*").write.mode("append").parquet(changes_dir)

    return start_state(resolved(feed), checkpoint_dir, available_now, write_changes)


def resolved_prices(spark: SparkSession, checkpoint_dir: str) -> DataFrame:
    """The price table: the latest published row per (scheme_code, nav_date)."""
    table = read_state(spark, checkpoint_dir).toDF("scheme_code", "nav_date", "pick")
    return table.select("scheme_code", "nav_date", "pick.nav", "pick.scheme_name", "pick.isin", "pick.published_at")


def start_quarantine(feed: DataFrame, quarantine_dir: str, checkpoint_dir: str, available_now: bool = True):
    """Write rows whose nav is null, unreadable, zero or negative, with their raw columns, exactly once."""
    ok = F.coalesce(parse_nav("nav") > 0, F.lit(False))
    writer = feed.where(~ok).select(*FEED_COLUMNS).writeStream.format("parquet").option("path", quarantine_dir) \
        .option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


# ------------------------------------------------------------ latest prices

def start_latest_prices(changes: DataFrame, checkpoint_dir: str, available_now: bool = True):
    """Keep the latest price and the set of price dates, one bit a day, of each scheme and month."""
    day = F.call_function("shiftleft", F.lit(1), F.dayofmonth("nav_date") - 1)
    months = changes.groupBy("scheme_code", F.trunc("nav_date", "month").alias("month")).agg(
        F.max(F.struct("nav_date", "published_at", "nav")), F.bit_or(day))
    return start_state(months, checkpoint_dir, available_now)


def latest_prices(spark: SparkSession, checkpoint_dir: str) -> DataFrame:
    """Each scheme's latest valid price and its number of price dates."""
    months = read_state(spark, checkpoint_dir).toDF("scheme_code", "month", "latest", "days")
    return months.groupBy("scheme_code").agg(
        F.max("latest").alias("latest"), F.sum(F.bit_count("days")).alias("price_dates")).select(
        "scheme_code", F.col("latest.nav_date").alias("latest_nav_date"), F.col("latest.nav").alias("latest_nav"),
        "latest.published_at", "price_dates")


# -------------------------------------------------------------- unit breaks

YEAR_STATE = "days array<int>, published array<bigint>, navs array<string>, breaks array<int>"


def _update_year(key, parts: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Merge changed prices into a scheme's year and note the places at which its unit breaks."""
    series = {}
    if state.exists:
        days, published, navs, _ = state.get
        series = {day: (at, float(nav), nav) for day, at, nav in zip(days, published, navs)}
    for part in parts:
        for day, at, nav in zip(part["day"].tolist(), part["published"].tolist(), part["nav"]):
            price = (at, float(nav), nav)
            series[day] = max(series.get(day, price), price)
    days = sorted(series)
    navs = [series[day][1] for day in days]
    breaks = [i for i in range(1, len(days)) if any(low <= navs[i] / navs[i - 1] <= high for low, high, _ in BREAK_BANDS)]
    state.update((days, [series[day][0] for day in days], [series[day][2] for day in days], breaks))
    yield pd.DataFrame({"scheme_code": [key[0]], "year": [key[1]], "breaks": [len(breaks)]})


def start_break_alerts(changes: DataFrame, checkpoint_dir: str, available_now: bool = True):
    """Keep each scheme's unit breaks current as rows, late ones too, arrive.

    The state of a scheme and year is at most one price a day.
    """
    rows = changes.select("scheme_code", F.year("nav_date").alias("year"), F.unix_date("nav_date").alias("day"),
                          F.unix_micros("published_at").alias("published"), F.col("nav").cast("string").alias("nav"))
    years = rows.groupBy("scheme_code", "year").applyInPandasWithState(
        _update_year, "scheme_code bigint, year int, breaks bigint", YEAR_STATE, "update", GroupStateTimeout.NoTimeout)
    return start_state(years, checkpoint_dir, available_now)


def break_alerts(spark: SparkSession, checkpoint_dir: str) -> DataFrame:
    """The current unit breaks: those noted within the years, and those between one year and the next."""
    def price(at):
        return F.struct(F.get("days", at).alias("day"), F.get("navs", at).cast("decimal(18,4)").alias("nav"))

    years = read_state(spark, checkpoint_dir).select("scheme_code", "year", "groupState.*")
    last = F.lag(price(F.size("days") - 1)).over(Window.partitionBy("scheme_code").orderBy("year"))
    inside = F.transform("breaks", lambda i: F.struct(price(i - 1).alias("previous"), price(i).alias("now")))
    between = F.array(F.struct(F.col("last").alias("previous"), price(F.lit(0)).alias("now")))
    pairs = years.withColumn("last", last).select("scheme_code", F.explode(F.concat(between, inside)).alias("pair"))
    return pairs.select(
        "scheme_code", F.date_from_unix_date("pair.now.day").alias("nav_date"),
        F.date_from_unix_date("pair.previous.day").alias("previous_nav_date"),
        F.col("pair.previous.nav").alias("previous_nav"), F.col("pair.now.nav").alias("nav"),
        ratio("pair.now.nav", "pair.previous.nav").alias("ratio")) \
        .withColumn("break_type", break_type(F.col("ratio"), BREAK_BANDS)).where("break_type is not null")


# ------------------------------------------------------------ run to the end

def run_feed(spark: SparkSession, feed_path: str, out_dir: str, views: tuple[str, ...] = (),
             max_files_per_trigger: int | None = None) -> dict[str, str]:
    """Run the ingest (and the chosen views) over everything now in ``feed_path``.

    ``views`` may name ``"latest"`` and ``"breaks"``. Everything lies under ``out_dir``,
    so calling this again resumes where the last run stopped. Returns where to read:
    ``prices`` and the views with their functions here, ``quarantine`` as Parquet.
    """
    root = out_dir.rstrip("/")
    state = f"{root}/_checkpoints"
    feed = feed_stream(spark, feed_path, max_files_per_trigger)
    paths = {"prices": f"{state}/ingest", "quarantine": f"{root}/quarantine"}
    running = [start_price_ingest(feed, f"{root}/changes", paths["prices"]),
               start_quarantine(feed, paths["quarantine"], f"{state}/quarantine")]
    for query in running:
        query.awaitTermination()
    starters = {"latest": start_latest_prices, "breaks": start_break_alerts}
    for view in views:
        paths[view] = f"{state}/{view}"
        starters[view](change_stream(spark, f"{root}/changes"), paths[view]).awaitTermination()
    return paths


def nav_feed_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolved prices after streaming the whole feed of ``data_dir``."""
    paths = run_feed(spark, f"{data_dir.rstrip('/')}/nav_history.parquet", run_dir(spark, "ingest"))
    return resolved_prices(spark, paths["prices"])


def nav_latest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scheme's latest valid price after streaming the whole feed."""
    paths = run_feed(spark, f"{data_dir.rstrip('/')}/nav_history.parquet", run_dir(spark, "latest"), views=("latest",))
    return latest_prices(spark, paths["latest"])


def nav_break_stream_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit-break alerts for every scheme after streaming the whole feed."""
    paths = run_feed(spark, f"{data_dir.rstrip('/')}/nav_history.parquet", run_dir(spark, "breaks"), views=("breaks",))
    return break_alerts(spark, paths["breaks"])
