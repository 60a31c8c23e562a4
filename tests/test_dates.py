"""Date series with sticky month ends, month spines and date formats, on hand-made rows."""

from __future__ import annotations

import datetime as dt

import pytest

from tradeflow.functions.dates import generate_dates, long_date_ru, month_name_ru, month_spine, third_of_year


def _series(spark, start, end, part, increment=1):
    df = spark.createDataFrame([(1, start, end)], "id int, s timestamp_ntz, e timestamp_ntz")
    out = generate_dates(df, "s", "e", part, increment).orderBy("step").collect()
    return [r.value for r in out]


def _brute_force(start, end, part, increment=1):
    """Reference loop: add one step to the previous value, clamping to the month's last day."""
    import calendar

    values, cur = [], start
    while cur < end:
        values.append(dt.datetime(cur.year, cur.month, cur.day))
        if part == "day":
            cur = cur + dt.timedelta(days=increment)
        else:
            months = increment * (12 if part == "year" else 1)
            y, m = divmod(cur.month - 1 + months, 12)
            y, m = cur.year + y, m + 1
            d = min(cur.day, calendar.monthrange(y, m)[1])
            cur = cur.replace(year=y, month=m, day=d)
    return values


def test_demo_call_gives_17_months(spark):
    v = _series(spark, dt.datetime(2000, 7, 12), dt.datetime(2001, 12, 12), "month")
    assert len(v) == 17 and v[-1] == dt.datetime(2001, 11, 12)


def test_month_end_sticks(spark):
    v = _series(spark, dt.datetime(2021, 1, 31), dt.datetime(2021, 5, 1), " MONTH ")
    assert v == [dt.datetime(2021, 1, 31), dt.datetime(2021, 2, 28), dt.datetime(2021, 3, 28), dt.datetime(2021, 4, 28)]


def test_leap_day_sticks_yearly(spark):
    v = _series(spark, dt.datetime(2020, 2, 29), dt.datetime(2025, 1, 1), "year")
    assert v == [dt.datetime(2020, 2, 29)] + [dt.datetime(y, 2, 28) for y in range(2021, 2025)]


def test_time_of_day_counts_but_is_cut(spark):
    v = _series(spark, dt.datetime(2021, 1, 1, 10), dt.datetime(2021, 1, 2, 9), "day")
    assert v == [dt.datetime(2021, 1, 1)]


def test_empty_range(spark):
    assert _series(spark, dt.datetime(2021, 5, 1), dt.datetime(2021, 5, 1), "day") == []
    assert _series(spark, dt.datetime(2021, 6, 1), dt.datetime(2021, 5, 1), "month") == []


def test_bad_arguments_raise(spark):
    df = spark.createDataFrame([(dt.datetime(2021, 1, 1), dt.datetime(2021, 2, 1))], "s timestamp_ntz, e timestamp_ntz")
    with pytest.raises(ValueError):
        generate_dates(df, "s", "e", "week")
    with pytest.raises(ValueError):
        generate_dates(df, "s", "e", "day", 0)
    nulls = spark.createDataFrame([(None, dt.datetime(2021, 2, 1))], "s timestamp_ntz, e timestamp_ntz")
    with pytest.raises(Exception):
        generate_dates(nulls, "s", "e", "day").collect()


@pytest.mark.parametrize("part,increment", [("day", 1), ("day", 10), ("month", 1), ("month", 5), ("year", 1), ("year", 3)])
def test_matches_loop(spark, part, increment):
    starts = [dt.datetime(2019, 1, d, h) for d in (1, 28, 29, 30, 31) for h in (0, 13)] + [dt.datetime(2020, 2, 29, 5)]
    end = dt.datetime(2026, 3, 31, 6) if part != "day" else dt.datetime(2019, 6, 1)
    rows = [(i, s, end) for i, s in enumerate(starts)]
    df = spark.createDataFrame(rows, "id int, s timestamp_ntz, e timestamp_ntz")
    got = {}
    for r in generate_dates(df, "s", "e", part, increment).collect():
        got.setdefault(r.id, []).append((r.step, r.value))
    for i, s, e in rows:
        assert [v for _, v in sorted(got.get(i, []))] == _brute_force(s, e, part, increment)


def test_month_spine_strict_end(spark):
    a = spark.createDataFrame([(dt.date(2021, 1, 15), dt.date(2021, 3, 1))], "lo date, hi date")
    b = spark.createDataFrame([(dt.date(2021, 1, 15), dt.date(2021, 3, 2))], "lo date, hi date")
    same = spark.createDataFrame([(dt.date(2021, 1, 1), dt.date(2021, 1, 1))], "lo date, hi date")
    assert [r.month_start.month for r in month_spine(a).orderBy("month_start").collect()] == [1, 2]
    assert [r.month_start.month for r in month_spine(b).orderBy("month_start").collect()] == [1, 2, 3]
    assert [r.month_start for r in month_spine(same).collect()] == [dt.date(2021, 1, 1)]


def test_formats(spark):
    df = spark.createDataFrame([(dt.date(2013, 1, 1),), (dt.date(2016, 12, 31),), (dt.date(2014, 5, 9),)], "d date")
    rows = df.select(long_date_ru("d").alias("l"), month_name_ru("d").alias("m"), third_of_year("d").alias("t")).collect()
    assert [tuple(r) for r in rows] == [
        ("1 января 2013 г.", "январь", 1),
        ("31 декабря 2016 г.", "декабрь", 3),
        ("9 мая 2014 г.", "май", 2),
    ]
