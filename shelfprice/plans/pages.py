"""Page extraction and crawl jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import crawl as K
from ..operators import extract as X
from ..operators.pooling import extract_pack_options as read_packs
from ..session import new_run_dir
from ..sources.snapshots import latest_full_snapshot
from ..sources.tables import read_table, write_version
from .snapshots import overwrite_partitions


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_pages")


def extract_cards(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per product card of the landed listing pages.

    Every page is parsed once, into ``parsed_pages``. ``page_card_counts``
    reports each page's number of cards, so pages without any stand out.
    """
    root = out_dir or new_run_dir(spark, "cards")
    parsed = spark.read.parquet(write_version(X.parsed_listing_pages(_pages(spark, data_dir)), root, "parsed_pages", 1))
    write_version(X.page_card_counts(parsed), root, "page_card_counts", 1)
    return X.cards_of(parsed)


def classify_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock label of each extracted card."""
    return X.classify_stock(X.extract_cards(_pages(spark, data_dir))).select(
        "page_id", "position", "in_stock", "stock_status"
    )


def extract_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk and loose prices read after their labels on each card."""
    return X.extract_prices(X.extract_cards(_pages(spark, data_dir))).select(
        "page_id", "position", "bulk_price", "single_price"
    )


def impute_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card prices after filling from exactly two distinct amounts."""
    priced = X.extract_prices(X.extract_cards(_pages(spark, data_dir)))
    return X.impute_prices(priced).select("page_id", "position", "bulk_price", "single_price", "imputed")


def extract_detail_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prices and stock text of each landed product detail page."""
    return X.extract_detail_pages(_pages(spark, data_dir))


def discover_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category listing URLs per store from sitemaps, with configured fallback."""
    return X.discover_categories(_pages(spark, data_dir), read_table(spark, data_dir, "category_dim"))


def extract_nav_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct same-site menu links of each landed page."""
    return X.extract_nav_links(_pages(spark, data_dir))


def assemble_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """End page and completeness of each category crawl."""
    return K.assemble_crawl(K.page_status(_pages(spark, data_dir)))


def crawl_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products per crawled category and which categories to retry."""
    return K.crawl_summary(K.assemble_crawl(K.page_status(_pages(spark, data_dir))))


def build_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised catalog of every crawl run, cut at each category's end."""
    return K.build_catalog(_pages(spark, data_dir), read_table(spark, data_dir, "category_dim"))


def audit_unparsed_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards mentioning a sealed-case price that still have no bulk price."""
    return X.audit_unparsed_prices(X.priced_cards(_pages(spark, data_dir)))


def audit_page_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card layout matches and price/SKU presence per listing page."""
    return X.audit_page_layout(_pages(spark, data_dir))


def audit_price_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text around the dollar signs of unpriced products' detail pages."""
    products = latest_full_snapshot(read_table(spark, data_dir, "snapshot_rows"))
    return X.audit_price_context(products, _pages(spark, data_dir))


def initial_catalog_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """First load: discover categories, crawl them, write one dataset per category, report coverage.

    Of several crawls of a category the newest with products counts. Writes the catalog partitioned by store and category under ``out_dir``
    (default: a fresh folder in the shared work folder), then reports unit
    coverage per store and category from what was written.
    """
    pages = _pages(spark, data_dir)
    categories = read_table(spark, data_dir, "category_dim")
    found = X.discover_categories(pages, categories).select("store", "category").distinct()
    crawled = K.build_catalog(pages, categories).join(found, ["store", "category"], "left_semi")
    newest = crawled.groupBy("store", "category").agg(F.max("run_id").alias("run_id"))
    catalog = crawled.join(newest, ["store", "category", "run_id"], "left_semi")
    target = out_dir or new_run_dir(spark, "initial-load")
    filled = overwrite_partitions(catalog, f"{target}/catalog", ["store", "category"])
    written = spark.read.parquet(f"{target}/catalog") if filled else catalog.limit(0)
    unit = F.col("unit")
    return written.groupBy("store", "category").agg(
        F.count(F.lit(1)).alias("n_products"),
        F.count_if(unit.isNotNull()).alias("n_normalized"),
        F.count_if(unit.isNull()).alias("n_unmatched"),
        (F.lit(100.0) * F.count_if(unit.isNotNull()) / F.count(F.lit(1))).alias("pct_normalized"),
        F.count_if(unit == "kg").alias("n_kg"),
        F.count_if(unit == "L").alias("n_litre"),
    )



def extract_pack_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack sizes and sealed-case size of each product card, from the pages' option pickers."""
    return read_packs(read_table(spark, data_dir, "option_pages"))
