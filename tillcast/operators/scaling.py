"""Feature standardisation fitted on training rows.

The scaler holds one mean and one scale per model feature: a table whose
size is fixed by the feature list, never by the data, so it is always safe
to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.schemas import FEATURE_ORDER


def fit_scaler(train: DataFrame, features: Sequence[str] = FEATURE_ORDER) -> DataFrame:
    """Mean and population standard deviation per feature, pooled over all
    series; a zero deviation gives scale 1. One global aggregate with a
    partial per task, then one row per feature with its position."""
    stats = train.agg(
        *[F.avg(F.col(f).cast("double")).alias(f"m{i}") for i, f in enumerate(features)],
        *[F.stddev_pop(F.col(f).cast("double")).alias(f"s{i}") for i, f in enumerate(features)],
    )
    rows = [
        F.struct(
            F.lit(f).alias("feature"),
            F.lit(i).cast("int").alias("position"),
            F.col(f"m{i}").alias("mean"),
            F.when(F.col(f"s{i}") == 0, F.lit(1.0)).otherwise(F.col(f"s{i}")).alias("scale"),
        )
        for i, f in enumerate(features)
    ]
    return stats.select(F.inline(F.array(*rows)))


def scaler_values(scaler: DataFrame) -> dict[str, tuple[float, float]]:
    """The scaler's ``(mean, scale)`` per feature: one small row per feature."""
    return {r["feature"]: (r["mean"], r["scale"]) for r in scaler.collect()}


def standardize(
    df: DataFrame,
    scaler: DataFrame,
    features: Sequence[str] = FEATURE_ORDER,
    keep: Sequence[str] = ("store_id", "date", "split"),
) -> DataFrame:
    """Replace each feature by ``(value - mean) / scale`` in double precision.
    The scaler's numbers enter the plan as literals."""
    values = scaler_values(scaler)
    return df.select(
        *keep,
        *[
            (
                (F.col(f).cast("double") - F.lit(values[f][0]).cast("double"))
                / F.lit(values[f][1]).cast("double")
            ).alias(f)
            for f in features
        ],
    )


def unstandardize(z, mean, scale):
    """Column expression ``z * scale + mean``: back to original units."""
    return z * scale + mean
