"""Predicates that decide whether a raw unit value can be used.

A value is usable when it is present, a number and not negative. Zero is a
real value. ``NaN >= 0`` is true in Spark, so NaN needs its own test.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_missing(value: Column) -> Column:
    return value.isNull()


def is_nan(value: Column) -> Column:
    return value.isNotNull() & F.isnan(value)


def is_negative(value: Column) -> Column:
    # NaN compares above every number, so it never counts as negative.
    return value.isNotNull() & ~F.isnan(value) & (value < 0)


def is_usable(value: Column) -> Column:
    return value.isNotNull() & ~F.isnan(value) & (value >= 0)
