"""Cross-store matching jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import matching as M
from ..operators.deals import deal_history as follow_deals
from ..session import ensure_checkpoint_dir
from ..sources.tables import read_table


def product_match_across_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every store's product with the shared key of its cross-store cluster."""
    ensure_checkpoint_dir(spark)
    return M.match_products(read_table(spark, data_dir, "price_history"))


def cross_store_deals(spark: SparkSession, data_dir: str, discount: float = 0.3) -> DataFrame:
    """Products whose sealed-case price is far below the other stores' median."""
    ensure_checkpoint_dir(spark)
    return M.cross_store_deals(M.match_products(read_table(spark, data_dir, "price_history")), discount)


def price_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per matched product, how far sealed-case prices differ between stores."""
    ensure_checkpoint_dir(spark)
    return M.price_dispersion(M.match_products(read_table(spark, data_dir, "price_history")))


def deal_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each store sold a product far below the other stores' median."""
    return follow_deals(read_table(spark, data_dir, "market_prices"))
