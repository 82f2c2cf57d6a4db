"""tillcast: Spark-native preparation and forecasting of daily retail demand series.

The package turns raw per-store, per-SKU daily unit sales into store-day
features, model sequences, backtests and next-day forecasts, all as Spark
DataFrame jobs:

- ``sources``: readers and writers for the raw tables, CSV uploads and JSON
  forecast requests.
- ``functions``: column expressions shared by the operators (cleaning
  predicates, calendar fields, seeded draws).
- ``operators``: composable ``DataFrame -> DataFrame`` steps (cleaning,
  daily totals, window features, splits, scaling, sequences, metrics,
  requests, synthetic data).
- ``model``: the recurrent forecaster as a NumPy kernel run inside Spark
  tasks, with its state stored as tables.
- ``plans``: end-to-end jobs that read tables, write outputs and return
  DataFrames.
- ``streaming``: Structured Streaming versions of the feature, audit,
  ingest and scoring jobs.
"""

from tillcast.schemas import FEATURE_ORDER, LOOKBACK

__all__ = ["FEATURE_ORDER", "LOOKBACK"]
