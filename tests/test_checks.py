"""Each validation check fires on a planted fault; sources round-trip through files."""

import datetime as dt
import os

from pyspark.sql import functions as F

from navlens.operators import quality
from navlens.plans.data import FundData
from navlens.sources.export import read_csv_table, write_csv_table
from navlens.sources.tables import catalogue_from_csv, load_catalogue


def test_nesting_check_flags_planted_rows(spark):
    df = spark.createDataFrame(
        [(1, "a", 0.1, 0.1, 0.1), (2, "b", None, 0.1, 0.1), (3, "c", 0.1, None, 0.1), (4, "d", None, 0.2, None),
         (5, "e", None, None, None)],
        "scheme_code bigint, scheme_name string, return_1y double, cagr_3y double, cagr_5y double")
    got = {r.scheme_code: r.violation for r in quality.nesting_violations(df).collect()}
    assert got == {2: "5Y without 3Y or 1Y", 3: "5Y without 3Y or 1Y", 4: "3Y without 1Y"}


def test_exclusion_leak_is_reported(spark, sf001):
    fd = FundData(spark, sf001)
    leaked = fd.clean_analytics.select("scheme_code").unionByName(fd.excluded.select("scheme_code"))
    r = quality.exclusion_leaks(leaked, fd.excluded).collect()[0]
    assert r.leaked_schemes == fd.excluded.count() > 0 and r.passed is False
    ok = quality.exclusion_leaks(fd.clean_analytics, fd.excluded).collect()[0]
    assert ok.leaked_schemes == 0 and ok.passed


def test_quarantine_reasons(spark):
    # Made-up feed rows, one per failure kind, plus a usable row.
    ts = dt.datetime(2026, 1, 1)
    feed = spark.createDataFrame(
        [(9, dt.date(2026, 1, 1), "10.0", "x", None, ts), (1, dt.date(2026, 1, 1), " \t", "x", None, ts),
         (1, dt.date(2026, 1, 2), "N.A.", "x", None, ts), (1, dt.date(2026, 1, 3), "-1.5", "x", None, ts),
         (1, dt.date(2026, 1, 4), None, "x", None, ts), (1, dt.date(2026, 1, 5), " 12.5 ", "x", None, ts)],
        "scheme_code bigint, date date, nav string, scheme_name string, isin string, published_at timestamp")
    cat = spark.createDataFrame([(1,), (1,)], "scheme_code bigint")
    got = sorted((r.scheme_code, str(r.date), r.reason) for r in quality.nav_quarantine(feed, cat).collect())
    assert got == [(1, "2026-01-01", "missing"), (1, "2026-01-02", "unparseable"),
                   (1, "2026-01-03", "not_positive"), (1, "2026-01-04", "missing"),
                   (9, "2026-01-01", "unknown_scheme")]


def test_duplicate_checks_on_planted_repeats(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (1, None), (1, None), (2, "b")], "k bigint, v string")
    r = quality.duplicate_rows(df, "t").collect()[0]
    assert (r.rows, r.distinct_rows, r.repeated_rows) == (5, 3, 2)
    keys = {x.k: x.occurrences for x in quality.duplicate_keys(df, ["k"]).collect()}
    assert keys == {1: 4}


def test_csv_keeps_every_text(spark, tmp_path):
    texts = [None, "", " ", "\\N", "\\", "\\\\N", '"', 'a "b", c', "one\ntwo", "one\r\ntwo\r", "\n", ",", " x ", "é–漢", "null", "\\\"", "#x"]
    rows = [(str(i), a, b) for i, (a, b) in enumerate((a, b) for a in texts for b in texts)]
    path = write_csv_table(spark.createDataFrame(rows, "n string, a string, b string"), str(tmp_path / "texts"))
    assert sorted(map(tuple, read_csv_table(spark, path).collect())) == sorted(rows)


def test_catalogue_csv_round_trip(spark, odd, tmp_path):
    raw = spark.read.parquet(os.path.join(odd, "scheme_master.parquet"))
    as_text = raw.select(*[F.col(c).cast("string").alias(c) for c in raw.columns])
    path = write_csv_table(as_text, str(tmp_path / "scheme_master_csv"))
    from_csv = catalogue_from_csv(spark, path)
    from_parquet = load_catalogue(spark, odd)
    assert from_csv.schema == from_parquet.schema
    assert sorted(from_csv.collect(), key=str) == sorted(from_parquet.collect(), key=str)
    assert read_csv_table(spark, path).count() == raw.count()
