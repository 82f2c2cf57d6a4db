import pytest

from tests.conftest import assert_same_rows, duck
from tillcast.plans import evaluation, features, forecasting, synthetic
from tillcast.sql import statement

QUERIES = [
    ("standardized_features", evaluation.standardized_features),
    ("latest_feature_rows", forecasting.latest_rows_table),
    ("listed_panel", synthetic.listed_panel),
    ("raw_units_as_csv", features.raw_units_csv_roundtrip),
    ("store_day_features", features.features_csv_roundtrip),
    ("deployed_tensors", forecasting.model_state_roundtrip),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sku_backtest_matches_sql(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    assert_same_rows(evaluation.sku_forecast_backtest(spark, tables), duck(tables),
                     statement("tillcast.plans", "sku_forecast_backtest"))
