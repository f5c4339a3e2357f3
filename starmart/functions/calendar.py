"""Calendar: a date spine and day, week, period and prior-year attributes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.timeutil import as_date

# Calendar bounds of the warehouse's date dimension; the end is exclusive, so
# the last day is 2000-12-30.
CALENDAR_START = date(1990, 1, 1)
CALENDAR_END = date(2000, 12, 31)


def date_spine(spark: SparkSession, start: date | str, end: date | str) -> DataFrame:
    """One row per day from ``start`` up to but excluding ``end``: ``date_day``.

    The days are generated inside one ``sequence`` per row of a tiny range, so
    a long calendar is spread over several tasks rather than built on the
    driver.
    """
    s, e = as_date(start), as_date(end)
    if e <= s:
        return spark.range(0).select(F.lit(None).cast("date").alias("date_day"))
    years = list(range(s.year, e.year + 1))
    # One row per calendar year; each expands to its days inside [s, e).
    return (
        spark.createDataFrame([(y,) for y in years], "y int")
        .select(
            F.greatest(F.make_date("y", F.lit(1), F.lit(1)), F.lit(s)).alias("lo"),
            F.least(F.make_date(F.col("y") + 1, F.lit(1), F.lit(1)), F.lit(e)).alias("hi"),
        )
        .where(F.col("lo") < F.col("hi"))
        .select(F.explode(F.sequence("lo", F.date_sub("hi", 1))).alias("date_day"))
    )


def _week_start(d: Column) -> Column:
    # Sunday-based week: Sunday is day 1 of dayofweek.
    return F.date_sub(d, F.dayofweek(d) - 1)


def day_attributes(d: Column) -> list[Column]:
    return [
        F.date_sub(d, 1).alias("prior_date_day"),
        F.date_add(d, 1).alias("next_date_day"),
        F.dayofweek(d).alias("day_of_week"),
        (F.weekday(d) + 1).alias("day_of_week_iso"),
        F.date_format(d, "EEEE").alias("day_of_week_name"),
        F.date_format(d, "EEE").alias("day_of_week_name_short"),
        F.dayofmonth(d).alias("day_of_month"),
        F.dayofyear(d).alias("day_of_year"),
    ]


def week_attributes(d: Column) -> list[Column]:
    ws = _week_start(d)
    we = F.date_add(ws, 6)
    iws = F.date_trunc("week", d).cast("date")
    return [
        ws.alias("week_start_date"),
        we.alias("week_end_date"),
        (F.floor((F.dayofyear(we) - 1) / 7) + 1).cast("int").alias("week_of_year"),
        iws.alias("iso_week_start_date"),
        F.date_add(iws, 6).alias("iso_week_end_date"),
        F.weekofyear(d).alias("iso_week_of_year"),
    ]


def period_attributes(d: Column) -> list[Column]:
    qs = F.date_trunc("quarter", d).cast("date")
    return [
        F.month(d).alias("month_of_year"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "MMM").alias("month_name_short"),
        F.trunc(d, "month").alias("month_start_date"),
        F.last_day(d).alias("month_end_date"),
        F.quarter(d).alias("quarter_of_year"),
        qs.alias("quarter_start_date"),
        F.last_day(F.add_months(qs, 2)).alias("quarter_end_date"),
        F.year(d).alias("year_number"),
        F.trunc(d, "year").alias("year_start_date"),
        F.make_date(F.year(d), F.lit(12), F.lit(31)).alias("year_end_date"),
    ]


def prior_year_attributes(d: Column) -> list[Column]:
    py = F.add_months(d, -12)
    pyo = F.date_sub(d, 364)
    pws = _week_start(pyo)
    piws = F.date_trunc("week", pyo).cast("date")
    return [
        py.alias("prior_year_date_day"),
        F.trunc(py, "month").alias("prior_year_month_start_date"),
        F.last_day(py).alias("prior_year_month_end_date"),
        pyo.alias("prior_year_over_year_date_day"),
        pws.alias("prior_year_week_start_date"),
        F.date_add(pws, 6).alias("prior_year_week_end_date"),
        (F.floor((F.dayofyear(F.date_add(pws, 6)) - 1) / 7) + 1).cast("int").alias("prior_year_week_of_year"),
        piws.alias("prior_year_iso_week_start_date"),
        F.date_add(piws, 6).alias("prior_year_iso_week_end_date"),
        F.weekofyear(pyo).alias("prior_year_iso_week_of_year"),
    ]


def with_calendar_attributes(days: DataFrame, col: str = "date_day") -> DataFrame:
    """Add the 35 calendar attributes to a frame with a date column."""
    d = F.col(col)
    return days.select(
        d.alias("date_day"),
        *day_attributes(d),
        *week_attributes(d),
        *period_attributes(d),
        *prior_year_attributes(d),
    )


def dim_date(spark: SparkSession, start: date | str = CALENDAR_START, end: date | str = CALENDAR_END) -> DataFrame:
    """The date dimension: one row per day in ``[start, end)`` with its attributes."""
    return with_calendar_attributes(date_spine(spark, start, end))


def within_calendar(df: DataFrame, cols: list[str], start: date | str = CALENDAR_START,
                    end: date | str = CALENDAR_END) -> DataFrame:
    """Keep rows whose date columns all fall inside the calendar ``[start, end)``.

    Equivalent to inner joins with the date dimension on each column, because
    the calendar holds each day of the range exactly once; as a range filter it
    reaches the Parquet scan and needs no join.  Null dates drop out.
    """
    s, e = as_date(start), as_date(end)
    cond = None
    for c in cols:
        one = (F.col(c) >= F.lit(s)) & (F.col(c) < F.lit(e))
        cond = one if cond is None else cond & one
    return df.where(cond)
