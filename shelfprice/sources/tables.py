"""Reading the named Parquet tables of a data folder, and writing versions of new ones.

A data folder holds one Parquet dataset per table (``<name>.parquet``).
Parquet carries its schema, so nothing is inferred; filters and column
selections applied later are pushed into the scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "category_dim", "price_history", "shop_pages", "snapshot_rows", "refresh_log",
    "sample_baseline", "list_actions", "search_log", "market_prices", "search_picks", "option_pages",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of the folder as a DataFrame."""
    return spark.read.parquet(table_path(data_dir, name))


def write_version(df: DataFrame, root: str, name: str, version: int) -> str:
    """Write ``df`` as version ``version`` of dataset ``name`` under ``root``."""
    path = f"{root}/{name}/version={version}"
    df.write.mode("errorifexists").parquet(path)
    return path
