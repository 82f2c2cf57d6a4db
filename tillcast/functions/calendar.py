"""Calendar fields used as model features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_of_week(date: Column) -> Column:
    """Weekday with Sunday 1 to Saturday 7."""
    return F.dayofweek(date)


def month_of_year(date: Column) -> Column:
    return F.month(date)
