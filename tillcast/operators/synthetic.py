"""Synthetic daily sales for load tests, backtests and data-quality tests.

Every value is computed on the executors from a row's keys and a seed:
uniform draws come from ``xxhash64(seed, tag, keys)``, normal draws from two
uniforms by the Box-Muller transform. A rerun gives the same table however
the data is partitioned. The seasonal profile (one row per day) is the only
side that is broadcast; its size is fixed by the date range.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.session import cut_lineage

# Demand model parameters.
ANNUAL_AMPLITUDE = 0.35
ANNUAL_PHASE = 1.2
DAYS_PER_YEAR = 365.25
WEEKEND_FACTOR = 1.25  # Friday to Sunday
WEEKDAY_FACTOR = 0.95
YEARLY_GROWTH = 0.05
NOISE_SD = 0.15
PROMO_RATE = 0.03
PROMO_LIFT = (1.4, 2.2)
FAULT_RATE = 0.002

_TWO_53 = float(2**53)


def uniform(seed: int, tag: str, *keys: Column) -> Column:
    """A uniform draw in (0, 1) fixed by the seed, a tag and the keys."""
    h = F.xxhash64(F.lit(seed), F.lit(tag), *keys)
    return (F.pmod(h, F.lit(2**53)).cast("double") + 0.5) / F.lit(_TWO_53)


def normal(seed: int, tag: str, *keys: Column) -> Column:
    """A standard normal draw (Box-Muller over two uniforms)."""
    u1 = uniform(seed, tag + ".1", *keys)
    u2 = uniform(seed, tag + ".2", *keys)
    return F.sqrt(-2.0 * F.log(u1)) * F.cos(2.0 * math.pi * u2)


def date_spine(spark: SparkSession, start: str = "2022-01-01", end: str = "2025-12-31") -> DataFrame:
    """One row per day from ``start`` to ``end``, both included."""
    return spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))).alias("date")
    )


def seasonal_profile(dates: DataFrame, first_year: int) -> DataFrame:
    """Annual, weekly and trend factors per day. The weekly bump covers
    Friday to Sunday; the trend steps up once a year from ``first_year``."""
    weekday = F.weekday("date")  # Monday 0 .. Sunday 6
    return dates.select(
        "date",
        (1 + ANNUAL_AMPLITUDE * F.sin(2 * math.pi * F.dayofyear("date") / DAYS_PER_YEAR + ANNUAL_PHASE))
        .alias("annual"),
        F.when(weekday.isin(4, 5, 6), WEEKEND_FACTOR).otherwise(WEEKDAY_FACTOR).alias("weekly"),
        (1 + YEARLY_GROWTH * (F.year("date") - F.lit(first_year))).alias("trend"),
    )


def panel_grid(
    pairs: DataFrame,
    stores: DataFrame,
    skus: DataFrame,
    start: str = "2022-01-01",
    end: str = "2025-12-31",
    rows_per_partition: int = 2_000_000,
) -> DataFrame:
    """Every listed (store, SKU) pair on every day from ``start`` to ``end``,
    with base demand ``traffic_factor * popularity``. Pairs whose store or
    SKU is not in its master table are left out.

    Each pair row generates its own days. The pair list is small, so the
    shuffle that finds it may be coalesced into very few partitions; it is
    checkpointed and spread over enough partitions for the expanded grid
    (about ``rows_per_partition`` rows each) before the days are generated.
    """
    listed = cut_lineage(
        pairs.select("store_id", "sku_id").distinct()
        .join(stores.select("store_id", "traffic_factor"), "store_id")
        .join(skus.select("sku_id", "popularity"), "sku_id")
    )
    n_days = (date.fromisoformat(end) - date.fromisoformat(start)).days + 1
    parts = max(
        listed.sparkSession.sparkContext.defaultParallelism,
        math.ceil(listed.count() * n_days / rows_per_partition),
    )
    days = F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))
    return listed.repartition(parts).select(
        F.explode(days).alias("date"),
        "store_id",
        "sku_id",
        (F.col("traffic_factor") * F.col("popularity")).cast("double").alias("base"),
    )


def synthesize_sales(grid: DataFrame, profile: DataFrame, seed: int = 42) -> DataFrame:
    """Units per grid row: base x annual x weekly x trend x N(1, sd) noise x
    promotion lift, clipped at 0 and rounded half to even."""
    keys = (F.col("store_id"), F.col("sku_id"), F.col("date"))
    promo = uniform(seed, "promo", *keys) < PROMO_RATE
    lo, hi = PROMO_LIFT
    lift = F.when(promo, lo + (hi - lo) * uniform(seed, "lift", *keys)).otherwise(1.0)
    noise = 1.0 + NOISE_SD * normal(seed, "noise", *keys)
    demand = F.col("base") * F.col("annual") * F.col("weekly") * F.col("trend")
    with_days = grid.join(F.broadcast(profile), "date")
    return with_days.select(
        "date",
        "store_id",
        "sku_id",
        F.bround(F.greatest(F.lit(0.0), demand * noise * lift), 0).alias("units_sold"),
        promo.cast("int").alias("promo_flag"),
        demand.alias("demand"),
        lift.alias("lift"),
    )
