"""Synthetic sales jobs: the listed panel, generated sales and planted faults."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from tillcast.operators.cleaning import clean_sales
from tillcast.operators.faults import FAULT_RATE, inject_faults
from tillcast.operators.synthetic import date_spine, panel_grid, seasonal_profile, synthesize_sales
from tillcast.session import cut_lineage, fresh_dir
from tillcast.sources.tables import read_raw_units, read_table

START, END = "2022-01-01", "2025-12-31"


def listed_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (store, SKU) pair seen in the raw units and present in both
    master tables, on every day of the calendar, with its base demand."""
    return panel_grid(
        read_raw_units(spark, tables_dir).select("store_id", "sku_id"),
        read_table(spark, tables_dir, "store_master"),
        read_table(spark, tables_dir, "sku_master"),
        START,
        END,
    )


def synthetic_sales(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Generated raw sales with planted faults, before writing."""
    dates = date_spine(spark, START, END)
    sales = synthesize_sales(
        listed_panel(spark, tables_dir), seasonal_profile(dates, int(START[:4])), seed
    )
    # Generated once and checkpointed: choosing the faulty rows reads it
    # several times.
    clean = cut_lineage(sales.select("date", "store_id", "sku_id", "units_sold", "promo_flag"))
    return inject_faults(clean, FAULT_RATE, seed)


def synthetic_sales_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the synthetic raw table, replacing earlier output, and return it."""
    path = fresh_dir(spark, "synthetic_sales")
    synthetic_sales(spark, tables_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def faulted_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean raw units with a fixed share of planted missing and negative units."""
    return inject_faults(clean_sales(read_raw_units(spark, tables_dir)))
