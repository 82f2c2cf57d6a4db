"""Split, scaling, sequence and metric jobs over the store-day features.

Every job starts from the flagship features built from the raw units table
and returns a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.operators.metrics import forecast_comparison, forecast_errors, naive_baseline
from tillcast.operators.scaling import fit_scaler, standardize
from tillcast.operators.sequences import build_sequences, holdout_sequences
from tillcast.operators.split import chronological_split, split_summary
from tillcast.plans.features import materialized_features, store_sku_features
from tillcast.session import cut_lineage
from tillcast.sources.tables import read_table


def split_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature rows labelled train or test by the global 60-day cutoff."""
    return chronological_split(materialized_features(spark, tables_dir))


def test_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_features(spark, tables_dir).filter(F.col("split") == "test")


def split_summary_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_summary(split_features(spark, tables_dir))


def fitted_scaler(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scaler fitted on training rows only."""
    split = split_features(spark, tables_dir)
    return fit_scaler(split.filter(F.col("split") == "train"))


def standardized_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    split = split_features(spark, tables_dir)
    return standardize(split, fit_scaler(split.filter(F.col("split") == "train")))


def training_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_sequences(standardized_features(spark, tables_dir))


def holdout_sequence_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return holdout_sequences(standardized_features(spark, tables_dir))


def rolling_mean_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout errors of the trailing 7-row mean, pooled over stores."""
    return forecast_errors(test_rows(spark, tables_dir), "total_units", "roll_mean_7")


def store_error_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store: trailing-mean errors and the naive 7-row lag's MAE."""
    return forecast_comparison(
        test_rows(spark, tables_dir), "total_units", "roll_mean_7", "lag_7", by=("store_id",)
    )


def naive_baseline_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return naive_baseline(test_rows(spark, tables_dir))


def baseline_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Improvement of the trailing 7-row mean over the naive 7-row lag."""
    return forecast_comparison(
        test_rows(spark, tables_dir), "total_units", "roll_mean_7", "lag_7"
    ).select("mae", "baseline_mae", "improvement_pct")


def sku_forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store and SKU listing: holdout errors of the trailing 7-row mean
    and the naive 7-row lag on the same rows, over the store-SKU features.
    The cutoff is the latest feature date of all listings minus 60 days."""
    features = cut_lineage(store_sku_features(spark, tables_dir))
    test = chronological_split(features).filter(F.col("split") == "test")
    return forecast_comparison(
        test, "total_units", "roll_mean_7", "lag_7", by=("store_id", "sku_id")
    )


def feature_drift(holdout: DataFrame, scaler: DataFrame) -> DataFrame:
    """Mean and deviation of each scaled feature over ``holdout`` against the
    scaler's. One aggregate over all features; without rows they are null."""
    names = [r["feature"] for r in scaler.select("feature").collect()]  # the model's inputs
    found = holdout.agg(
        F.count(F.lit(1)).alias("n"),
        F.map_from_arrays(
            F.array(*[F.lit(n) for n in names]),
            F.array(*[F.struct(F.avg(n).alias("mean"), F.stddev_pop(n).alias("std")) for n in names]),
        ).alias("by_feature"),
    )
    of_feature = F.col("by_feature")[F.col("feature")]
    scale = F.when(F.col("scale") != 0, F.col("scale"))
    return scaler.join(F.broadcast(found)).select(
        "feature",
        "position",
        "n",
        F.col("mean").alias("train_mean"),
        F.col("scale").alias("train_scale"),
        of_feature["mean"].alias("holdout_mean"),
        of_feature["std"].alias("holdout_std"),
        ((of_feature["mean"] - F.col("mean")) / scale).alias("mean_shift"),
        (of_feature["std"] / scale).alias("scale_ratio"),
    )


def feature_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the holdout rows lie from what the deployed model was trained on."""
    return feature_drift(test_rows(spark, tables_dir), read_table(spark, tables_dir, "feature_scalers"))
