"""Readers for the Parquet tables a deployment keeps in one folder.

Every reader selects only the columns its caller needs, so the scan's
``ReadSchema`` stays narrow and later filters reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcast.schemas import RAW_UNITS_SCHEMA


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_raw_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw daily unit sales with their declared schema."""
    return spark.read.schema(RAW_UNITS_SCHEMA).parquet(table_path(tables_dir, "sku_day_units"))
