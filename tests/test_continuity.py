"""Restated prices, missing price days and catalogue checks on histories made up for these tests."""

import pytest

from navlens.operators import continuity
from navlens.plans import pipelines
from test_history import D, returns_of


def test_lasting_steps_are_restated_and_spikes_touch_only_themselves(spark):
    days = [f"2024-01-{d:02}" for d in range(1, 7)]
    step = list(zip(days, [10, 11, 1100, 1200, 120, 130]))  # times 100, then divided by 10
    spike = list(zip(days, [10, 10, 100, 10, 500, 500]))  # one day in tens, then a jump by 50 that is no break
    rows = continuity.break_adjusted_nav(returns_of(spark, step, spike)).orderBy("scheme_code", "nav_date").collect()
    assert [r.break_type for r in rows] == [None, None, "x100", None, "/10", None, None, None, "x10", "/10", None, None]
    assert [r.unit_exponent for r in rows] == [1, 1, -1, -1, 0, 0, 0, 0, -1, 0, 0, 0]
    assert [r.adjusted_nav for r in rows] == pytest.approx([100, 110, 110, 120, 120, 130, 10, 10, 10, 10, 500, 500])
    assert [r.adjusted_return for r in rows[6:]] == pytest.approx([None, 0, 0, 0, 49, 0])
    listed = continuity.restated_schemes(continuity.break_adjusted_nav(returns_of(spark, step, spike, step[:2])))
    assert sorted(map(tuple, listed.collect())) == [(1, 2), (2, 2)]


def test_gaps_skip_closed_days_and_reach_the_ends(spark):
    week = [f"2024-01-0{d}" for d in range(1, 10)]
    full = [d for i, d in enumerate(week) if i not in (3, 4)]  # the 4th and 5th are closed for most
    schemes = {1: full, 2: full, 3: full, 4: ["2024-01-04", "2024-01-07"], 5: ["2024-01-01", "2024-01-05", "2024-01-08"],
               6: ["2024-01-02"], 7: ["2024-01-03", "2024-01-05"]}
    dates = spark.createDataFrame([(code, D(day)) for code, days in schemes.items() for day in days], "scheme_code bigint, nav_date date")
    found = {(r.scheme_code, str(r.gap_start), str(r.gap_end), r.missing_days) for r in continuity.missing_price_days(dates).collect()}
    assert found == {(4, "2024-01-06", "2024-01-06", 1), (5, "2024-01-02", "2024-01-07", 4)}


def test_reconciliation_names_cohort_changes_and_counts_differences(spark):
    as_of = "2026-09-05"
    schemes = spark.createDataFrame([
        (1, "Direct", "Growth", True, False, D("2026-07-01"), D("2026-09-04")),  # right in all
        (2, "Direct", "Growth", False, False, None, D("2026-09-04")),  # active after all, first date missing
        (3, "Direct", "Growth", True, True, None, None),  # no prices
        (4, "direct", "Growth", True, False, D("2020-01-01"), D("2020-01-02")),  # outside the cohort
    ], "scheme_code bigint, scheme_plan string, scheme_option string, is_active boolean, is_stale boolean, first_date date, last_date date")
    dates = [(1, "2026-07-01"), (1, "2026-08-01"), (1, "2026-09-04"), (1, "2026-09-06"), (2, "2026-07-22"), (2, "2026-09-04"), (4, "2020-01-01"), (4, "2020-01-02")]
    feed = spark.createDataFrame([(c, D(d)) for c, d in dates], "scheme_code bigint, nav_date date")
    found = continuity.catalogue_against_feed(schemes, feed, as_of)
    rows = {r.scheme_code: r for r in found.collect()}
    assert {c: (r.expected_active, r.expected_stale, r.price_dates, r.cohort_effect) for c, r in rows.items()} == {
        1: (True, False, 3, None), 2: (True, True, 2, "enters"), 3: (False, False, 0, "leaves"), 4: (False, True, 2, None)}
    assert {r.field: r.differing_schemes for r in continuity.reconciliation_counts(found).collect()} == {
        "is_active": 3, "is_stale": 3, "first_date": 1, "last_date": 0}


def test_jobs_write_their_side_tables(spark, odd, tmp_path):
    tables = pipelines.break_adjustment_job(spark, odd, str(tmp_path / "restated")).tables
    breaks = pipelines.nav_break_job(spark, odd, str(tmp_path / "breaks")).tables["excluded_schemes"]
    assert sorted(map(tuple, tables["restated_schemes"].collect())) == sorted((r.scheme_code, r.breaks) for r in breaks.collect())
    counts = pipelines.reconciliation_job(spark, odd, str(tmp_path / "checked")).reports["differing_schemes"]
    assert counts.count() == 4
