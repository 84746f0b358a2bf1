"""Calendar tags as column expressions: ISO weekday, weekends, shopping holidays, US clock changes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def iso_weekday(d: Column) -> Column:
    """1 for Monday to 7 for Sunday."""
    return (F.weekday(d) + 1).cast("int")


def is_weekend(d: Column) -> Column:
    return F.weekday(d) >= 5


def _first_weekday_on_or_after(d: Column, dow: str) -> Column:
    return F.next_day(F.date_sub(d, 1), dow)


def black_friday(year: Column) -> Column:
    """The day after the fourth Thursday of November."""
    first_thu = _first_weekday_on_or_after(F.make_date(year, F.lit(11), F.lit(1)), "Thu")
    return F.date_add(first_thu, 22)


def cyber_monday(year: Column) -> Column:
    """Three days after Black Friday."""
    return F.date_add(black_friday(year), 3)


def is_us_clock_change(d: Column) -> Column:
    """Second Sunday of March or first Sunday of November."""
    y = F.year(d)
    spring = F.date_add(_first_weekday_on_or_after(F.make_date(y, F.lit(3), F.lit(1)), "Sun"), 7)
    autumn = _first_weekday_on_or_after(F.make_date(y, F.lit(11), F.lit(1)), "Sun")
    return (d == spring) | (d == autumn)


def roll_to_weekday(d: Column) -> Column:
    """Saturday and Sunday move to the next Monday; weekdays stay."""
    wd = F.weekday(d)
    return F.when(wd == 5, F.date_add(d, 2)).when(wd == 6, F.date_add(d, 1)).otherwise(d)
