"""Declared schemas and the model's input contract."""

from __future__ import annotations

from pyspark.sql import types as T

# Model input features, in the order the network reads them.
FEATURE_ORDER = (
    "total_units",
    "any_promo",
    "dow",
    "month",
    "lag_1",
    "lag_7",
    "roll_mean_7",
    "roll_mean_28",
)
# Features carried as integers in requests and feature rows.
INT_FEATURES = ("any_promo", "dow", "month")
# Days of history the model reads for one forecast.
LOOKBACK = 14

RAW_UNITS_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("store_id", T.LongType()),
        T.StructField("sku_id", T.LongType()),
        T.StructField("units_sold", T.DoubleType()),
        T.StructField("promo_flag", T.IntegerType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

FEATURE_COLUMNS = (
    "store_id",
    "date",
    "total_units",
    "any_promo",
    "dow",
    "month",
    "lag_1",
    "lag_7",
    "roll_mean_7",
    "roll_mean_28",
)

FEATURES_SCHEMA = T.StructType(
    [
        T.StructField("store_id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("total_units", T.DoubleType()),
        T.StructField("any_promo", T.IntegerType()),
        T.StructField("dow", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("lag_1", T.DoubleType()),
        T.StructField("lag_7", T.DoubleType()),
        T.StructField("roll_mean_7", T.DoubleType()),
        T.StructField("roll_mean_28", T.DoubleType()),
    ]
)

HISTORY_RECORD = T.StructType(
    [
        T.StructField(name, T.IntegerType() if name in INT_FEATURES else T.DoubleType())
        for name in FEATURE_ORDER
    ]
)

FEED_COLUMNS = ("date", "store_id", "sku_id", "units_sold", "promo_flag")
