"""Month-end snapshots show only what was known by then."""

from datetime import date, datetime, timedelta

from navlens.operators.snapshots import fund_snapshots

PRICES = "scheme_code long, nav_date date, nav decimal(18,4), published_at timestamp"


def snapshots(spark, rows, last=date(2024, 3, 31)):
    from decimal import Decimal
    prices = spark.createDataFrame([(s, d, None if n is None else Decimal(n), p) for s, d, n, p in rows], PRICES)
    schemes = spark.createDataFrame([(s, None) for s in sorted({r[0] for r in rows})], "scheme_code long, category_group_clean string")
    found = fund_snapshots(prices, schemes, last).collect()
    return {(r.scheme_code, r.snapshot_date): r for r in found}


def same_day(day):
    return datetime(day.year, day.month, day.day, 12)


def test_later_rows_leave_earlier_snapshots_alone(spark):
    old, new = date(2023, 1, 31), date(2024, 1, 31)
    found = snapshots(spark, [
        (1, old, "10", same_day(old)), (1, new, "12", same_day(new)),
        (1, new, "15", same_day(date(2024, 2, 10))),  # restated in February
        (1, date(2024, 1, 30), "9", same_day(date(2024, 3, 5))),  # arrived in March
        (1, new, None, same_day(date(2024, 3, 6)))])
    assert [(d, float(r.latest_nav)) for (_, d), r in sorted(found.items())] == [
        (date(2023, 1, 31), 10), (date(2023, 2, 28), 10), (date(2024, 1, 31), 12), (date(2024, 2, 29), 15)]
    assert abs(found[1, date(2024, 1, 31)].return_1y - 0.2) < 1e-12
    assert abs(found[1, date(2024, 2, 29)].return_1y - 0.5) < 1e-12


def test_a_break_hides_a_scheme_only_while_it_is_known(spark):
    days = [date(2024, 1, 30), date(2024, 2, 1), date(2024, 3, 1)]
    found = snapshots(spark, [(7, days[0], "10", same_day(days[0])), (7, days[1], "100", same_day(days[1])),
                              (7, days[1], "10.5", same_day(days[2])), (7, days[2], "11", same_day(days[2]))])
    assert sorted(d for _, d in found) == [date(2024, 1, 31), date(2024, 3, 31)]


def test_ties_share_a_rank_and_silent_schemes_drop_out(spark):
    start = date(2021, 1, 4)
    rows = [(s, day, nav, same_day(day)) for s, end in ((1, "20"), (2, "20"), (3, "15"), (4, "30"))
            for day, nav in ((start, "10"), (start + timedelta(days=1100 if s != 4 else 1050), end))]
    found = snapshots(spark, rows, date(2024, 1, 31))
    assert {s: r.rank_3y for (s, d), r in found.items() if d == date(2024, 1, 31)} == {1: 1, 2: 1, 3: 3}
    assert snapshots(spark, [(5, start, "0", same_day(start))]) == {}
