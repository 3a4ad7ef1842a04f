"""Reading the raw Parquet tables that the jobs start from.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Readers return lazy DataFrames; Catalyst prunes columns and pushes filters
into the scan, so callers select only what they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SHOP_TABLES = (
    "categories",
    "shop_employees",
    "shop_customers",
    "products",
    "shop_orders",
    "order_lines",
)
WORKFORCE_TABLES = ("countries", "locations", "departments", "jobs", "staff")
CARD_TABLE = "card_txns"


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` in a data folder."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw table from a data folder."""
    return spark.read.parquet(table_path(base_dir, name))


def read_tables(spark: SparkSession, base_dir: str, names) -> dict[str, DataFrame]:
    """Read several raw tables, by name."""
    return {name: read_table(spark, base_dir, name) for name in names}
