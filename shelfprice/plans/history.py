"""History jobs over a folder of tables: trends, dedup, as-of, lookups, backfill."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import history as H
from ..operators import normalize as N
from ..operators import quality as Q
from ..operators.periods import product_periods as condense
from ..operators.price_levels import store_price_levels as compare_stores
from ..session import ensure_checkpoint_dir, new_run_dir
from ..sources.tables import read_table, write_version

DEFAULT_LOOKUP_CATEGORY = "almacen.html"
MEDIAN_PARTS = 1024
SHORT_TREND_COLUMNS = ["store", "sku", "obs_id", "bulk_norm", "prev_bulk_norm", "trend", "scraped_at"]


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_history")


def median_timestamp(df: DataFrame, column: str):
    """The lower median of a timestamp column (a value of the column, null without any).

    Exact: the range that holds it is cut into ``MEDIAN_PARTS`` parts, whose rows are
    counted, until the part with the median is one microsecond long. That takes at
    most six passes over the column and never gathers its values.
    """
    times = df.select(F.unix_micros(F.col(column).cast("timestamp")).alias("t")).where("t is not null")
    low, high, n = times.agg(F.min("t"), F.max("t"), F.count("t")).first()
    if not n:
        return None
    rank = (n + 1) // 2
    while low < high:
        width = (high - low) // MEDIAN_PARTS + 1
        part = F.floor((F.col("t") - low) / F.lit(width)).cast("bigint")
        inside = times.where(F.col("t").between(low, high))
        for number, rows in sorted(inside.groupBy(part).count().collect()):
            if rank <= rows:
                low, high = low + number * width, min(high, low + (number + 1) * width - 1)
                break
            rank -= rows
    return df.sparkSession.range(1).select(F.timestamp_micros(F.lit(low)).cast("timestamp_ntz")).first()[0]


def price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest observation per store and SKU with previous comparable price and trend."""
    return H.price_trend(_history(spark, data_dir))


def history_dedup(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """History without repeated loads, with the number of copies of each row.

    Written as a new version of the history table and read back.
    """
    deduped = H.history_dedup(_history(spark, data_dir))
    return spark.read.parquet(write_version(deduped, out_dir or new_run_dir(spark, "history-dedup"), "history", 1))


def price_trend_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trend view over deduplicated history, so reloaded files no longer read as 'same'."""
    deduped = H.history_dedup(_history(spark, data_dir)).drop("copies")
    return H.price_trend(deduped, keep=["obs_id", "bulk_norm", "scraped_at"]).select(
        *SHORT_TREND_COLUMNS, "n_obs"
    )


def trend_as_of(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The trend view as of a load time (default: the median ``loaded_at``)."""
    history = _history(spark, data_dir)
    if as_of is None:
        as_of = median_timestamp(history, "loaded_at")
    return H.trend_as_of(history, as_of).select(*SHORT_TREND_COLUMNS)


def price_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every move of a product's comparable bulk price beyond one cent."""
    return H.price_change_events(_history(spark, data_dir))


def history_lookup_category_day(spark: SparkSession, data_dir: str, category: str | None = None, day=None) -> DataFrame:
    """All rows of one category scraped on one day (default: the median scrape day)."""
    history = _history(spark, data_dir)
    if day is None:
        day = median_timestamp(history, "scraped_at").date()
    rows = H.history_lookup_category_day(history, category or DEFAULT_LOOKUP_CATEGORY, day)
    return rows.select("obs_id", "store", "sku", "name", "category", "bulk_price", "single_price", "scraped_at")


def history_lookup_sku(history: DataFrame, requests: DataFrame) -> DataFrame:
    """All history of each requested store and SKU."""
    return H.history_lookup_sku(history, requests).select(
        "obs_id", "store", "sku", "name", "bulk_price", "single_price", "bulk_norm", "scraped_at", "loaded_at"
    )


def extract_pack_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows with folded names and the five pack-size measures."""
    h = _history(spark, data_dir).select("obs_id", "store", "sku", "name", "category")
    return N.extract_pack_sizes(h)


def normalize_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit and per-unit prices detected from each history row's name."""
    h = _history(spark, data_dir).select("obs_id", "store", "sku", "name", "bulk_price", "single_price")
    return N.normalize_catalog(h)


def normalize_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each history row's bulk price in its category's target unit."""
    h = _history(spark, data_dir).select("obs_id", "store", "sku", "name", "category", "bulk_price")
    return N.normalize_by_category(h, read_table(spark, data_dir, "category_dim"))


def renormalize_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """All of history with unit, base quantity and both comparable prices recomputed."""
    return N.renormalize_history(_history(spark, data_dir))


def normalization_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage of detected units over history as stored."""
    return Q.normalization_coverage(_history(spark, data_dir))


def history_backfill(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Renormalise all of history into a new table version and report its coverage.

    The new version is written under ``out_dir`` (default: a fresh folder in
    the shared work folder) partitioned by scrape date; the coverage is
    computed by reading that version back, so the report describes what was
    written.
    """
    target = out_dir or new_run_dir(spark, "history-backfill")
    renormalized = N.renormalize_history(_history(spark, data_dir))
    (
        renormalized.withColumn("scrape_date", F.to_date("scraped_at"))
        .repartition("scrape_date")
        .sortWithinPartitions("store", "sku")
        .write.mode("errorifexists")
        .partitionBy("scrape_date")
        .parquet(f"{target}/history")
    )
    written = spark.read.parquet(f"{target}/history")
    return Q.normalization_coverage(written)


def product_periods(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The periods in which each product's listing stayed the same, written as a table."""
    root = out_dir or new_run_dir(spark, "product-periods")
    return spark.read.parquet(write_version(condense(_history(spark, data_dir)), root, "product_periods", 1))


def store_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """How dear each store is per month, judged by the products it shares with others."""
    ensure_checkpoint_dir(spark)
    return compare_stores(read_table(spark, data_dir, "market_prices"))
