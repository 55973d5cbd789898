"""Browsing-view jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import catalog as C
from ..operators import history as H
from ..sources.tables import read_table

DEFAULT_SEARCH_BASE = "https://shop.example/search?q="


def _view(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.price_trend(read_table(spark, data_dir, "price_history"))


def filter_catalog(spark: SparkSession, data_dir: str, category: str | None = "almacen.html", priced_only: bool = True) -> DataFrame:
    """Current rows of a category that show at least one price."""
    return C.filter_catalog(_view(spark, data_dir), category, priced_only).select(*C.FILTER_COLUMNS)


def browse_catalog(spark: SparkSession, data_dir: str, sort: str = "default", limit: int = 500) -> DataFrame:
    """Per store, the first products in browsing order and the match count."""
    return C.browse_catalog(_view(spark, data_dir), sort=sort, limit=limit)


def catalog_report(spark: SparkSession, data_dir: str, search_base: str = DEFAULT_SEARCH_BASE) -> DataFrame:
    """Report rows with labels, money texts, trend marks and search links."""
    return C.catalog_report(_view(spark, data_dir), read_table(spark, data_dir, "category_dim"), search_base)


def category_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories of the current view with labels and product counts."""
    return C.category_facets(_view(spark, data_dir), read_table(spark, data_dir, "category_dim"))


def price_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store, the five cheapest and five dearest comparable bulk prices."""
    return C.price_extremes(_view(spark, data_dir))


def stock_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock and price availability per store and category."""
    return C.stock_availability(_view(spark, data_dir))


def price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile per category and unit."""
    return C.price_quantiles(_view(spark, data_dir))


def approx_distinct_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct products ever observed per store and category."""
    return C.approx_distinct_skus(read_table(spark, data_dir, "price_history"))


def trend_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products and trend counts per store and overall."""
    return C.trend_coverage(_view(spark, data_dir))
