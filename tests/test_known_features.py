import datetime as dt

import pytest

from tests.conftest import assert_same_rows, duck
from tillcast.plans.features import build_features
from tillcast.plans.known_features import known_features, point_in_time_features
from tillcast.schemas import RAW_UNITS_SCHEMA
from tillcast.sql import statement

START = dt.date(2022, 1, 1)


def sale(i, units, delay_hours=30):
    """A sale of day ``i``, loaded some hours after the day began."""
    date = START + dt.timedelta(days=i)
    return (date, 1, 1, float(units), 0, dt.datetime.combine(date, dt.time()) + dt.timedelta(hours=delay_hours))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_sql(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    assert_same_rows(point_in_time_features(spark, tables), duck(tables), statement("tillcast.plans", "point_in_time_features"))


def test_prompt_loads_equal_plain_features(spark):
    raw = spark.createDataFrame([sale(i, i * i % 17) for i in range(40)], RAW_UNITS_SCHEMA)
    assert sorted(known_features(raw).collect()) == sorted(build_features(raw).collect())


def test_late_row_counts_once_loaded(spark):
    prompt = [sale(i, 10) for i in range(12) if i != 8]
    late = sale(8, 99, 24 * 3 + 12)  # at the limit of day 10, so known from day 11
    rows = {r.date.day - 1: r for r in known_features(spark.createDataFrame([*prompt, late], RAW_UNITS_SCHEMA)).collect()}
    assert sorted(rows) == [7, 9, 10, 11]
    assert rows[9].lag_1 == 10 and rows[10].roll_mean_7 == 10
    assert rows[11].roll_mean_7 == pytest.approx((6 * 10 + 99) / 7)


def test_no_rows(spark):
    assert known_features(spark.createDataFrame([], RAW_UNITS_SCHEMA)).count() == 0
