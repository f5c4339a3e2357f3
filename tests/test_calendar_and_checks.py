"""Calendar attributes worked by hand, and checks that catch a planted fault."""

from datetime import date

from starmart.functions.calendar import dim_date
from starmart.operators import quality


def test_calendar_days(spark):
    days = {r.date_day: r for r in dim_date(spark).collect()}
    assert len(days) == 4017 and min(days) == date(1990, 1, 1) and max(days) == date(2000, 12, 30)
    leap = days[date(2000, 2, 29)]  # a Tuesday
    assert (leap.day_of_week, leap.day_of_week_iso, leap.day_of_week_name, leap.day_of_year) == (3, 2, "Tuesday", 60)
    assert (leap.week_start_date, leap.iso_week_start_date, leap.iso_week_of_year) == (date(2000, 2, 27), date(2000, 2, 28), 9)
    assert (leap.month_end_date, leap.quarter_end_date, leap.prior_year_date_day) == (date(2000, 2, 29), date(2000, 3, 31), date(1999, 2, 28))
    last = days[date(1998, 12, 31)]  # a Thursday in ISO week 53
    assert (last.iso_week_of_year, last.quarter_of_year, last.year_end_date) == (53, 4, date(1998, 12, 31))
    assert last.prior_year_over_year_date_day == date(1998, 1, 1)


def test_checks_catch_planted_faults(spark):
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (None, "c"), (9, None)], "k int, v string")
    parents = spark.createDataFrame([(1,), (2,), (2,), (None,)], "p int")
    assert [r.v for r in quality.not_null(rows, "k").collect()] == ["c"]
    assert [tuple(r) for r in quality.unique(rows, "k").collect()] == [(2, 2)]
    assert {tuple(r) for r in quality.primary_key(rows, ["k", "v"]).collect()} == {(2, "b", 2), (None, "c", 1), (9, None, 1)}
    assert [r.k for r in quality.foreign_key(rows, "k", parents, "p").collect()] == [9]
    assert [tuple(r) for r in quality.accepted_values(rows, "v", ["a", "b"]).collect()] == [("c", 1)]
