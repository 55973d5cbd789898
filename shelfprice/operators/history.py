"""Price history: latest price with trend, deduplication, lookups, loads.

The history table is keyed by store and SKU (no branch). Its rows are ordered
per key by ``scraped_at`` then ``obs_id``, newest first.

Scale notes. One key can be hot (a store whose cards carry no SKU shares one
empty-SKU key). ``price_trend`` therefore ranks with ``row_number <= 2``,
which Spark turns into a partial ``WindowGroupLimit`` *before* the shuffle,
so at most two rows per key and map task cross the network; the per-key
count is a separate partially aggregated ``count`` on the same partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import plain_decimal
from ..sources.snapshots import iso_local_timestamp, store_from_file_name

HISTORY_COLUMNS = [
    "obs_id", "store", "branch", "sku", "name", "category", "stock_status", "bulk_price",
    "single_price", "unit", "base_qty", "bulk_norm", "single_norm", "product_url", "scraped_at",
]
LATEST_COLUMNS = [
    "obs_id", "name", "category", "stock_status", "bulk_price", "single_price", "unit",
    "bulk_norm", "single_norm", "product_url", "scraped_at",
]
TREND_TOLERANCE = 0.01


def trend_label(now: F.Column, prev: F.Column, tol: float = TREND_TOLERANCE) -> F.Column:
    """``up`` / ``down`` beyond the tolerance, else ``same``; null if a side is null."""
    return (
        F.when(now.isNull() | prev.isNull(), F.lit(None).cast("string"))
        .when(now > prev + tol, "up")
        .when(now < prev - tol, "down")
        .otherwise("same")
    )


def price_trend(history: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Latest row per (store, sku), the previous ``bulk_norm`` and the trend.

    ``keep`` selects the latest row's columns to copy (default: all the
    catalog columns). ``prev_bulk_norm`` is the second-newest row's value even
    when null. ``n_obs`` counts the key's rows, repeated loads included.
    """
    keep = keep or LATEST_COLUMNS
    carried = keep if "bulk_norm" in keep else [*keep, "bulk_norm"]
    order = Window.partitionBy("store", "sku").orderBy(F.col("scraped_at").desc(), F.col("obs_id").desc())
    needed = sorted(set(carried) | {"store", "sku", "scraped_at", "obs_id"}, key=history.columns.index)
    ranked = history.select(*needed).withColumn("_rn", F.row_number().over(order)).where(F.col("_rn") <= 2)
    top = ranked.groupBy("store", "sku").agg(
        F.min_by(F.struct(*carried), F.col("_rn")).alias("_latest"),
        F.max(F.when(F.col("_rn") == 2, F.col("bulk_norm"))).alias("prev_bulk_norm"),
    )
    counts = history.groupBy("store", "sku").agg(F.count(F.lit(1)).alias("n_obs"))
    trend = trend_label(F.col("_latest.bulk_norm"), F.col("prev_bulk_norm"))
    return top.join(counts, ["store", "sku"]).select(
        "store", "sku", *[F.col(f"_latest.{c}").alias(c) for c in keep], "prev_bulk_norm",
        trend.alias("trend"), "n_obs",
    )


def history_dedup(history: DataFrame) -> DataFrame:
    """Collapse repeated loads: rows equal in every column but load id and time.

    Keeps the earliest load (smallest ``loaded_at``, then ``obs_id``) and
    counts the group in ``copies``. Null equals null here, as grouping keys
    do. Running it on its own output changes nothing.
    """
    content = [c for c in history.columns if c not in ("obs_id", "loaded_at")]
    kept = history.groupBy(*content).agg(
        F.min_by(F.struct("obs_id", "loaded_at"), F.struct("loaded_at", "obs_id")).alias("_k"),
        F.count(F.lit(1)).alias("copies"),
    )
    return kept.select(
        *[F.col("_k.obs_id").alias("obs_id") if c == "obs_id" else
          F.col("_k.loaded_at").alias("loaded_at") if c == "loaded_at" else F.col(c)
          for c in history.columns],
        "copies",
    )


def trend_as_of(history: DataFrame, as_of) -> DataFrame:
    """The trend view as it stood at load time ``as_of`` (later loads ignored)."""
    visible = history.where(F.col("loaded_at") <= F.lit(as_of).cast("timestamp_ntz"))
    return price_trend(visible, keep=["obs_id", "bulk_norm", "scraped_at"])


def price_change_events(history: DataFrame, tol: float = TREND_TOLERANCE) -> DataFrame:
    """Every step where ``bulk_norm`` moved by more than ``tol`` from the row before.

    The empty SKU is not a product and is excluded before the window, so the
    hot empty-SKU key never reaches a single task.
    """
    w = Window.partitionBy("store", "sku").orderBy("scraped_at", "obs_id")
    rows = history.where(F.col("sku") != "").select("store", "sku", "obs_id", "scraped_at", "bulk_norm")
    prev = F.lag(F.struct("obs_id", "scraped_at", "bulk_norm")).over(w)
    stepped = rows.withColumn("_prev", prev)
    change = F.col("bulk_norm") - F.col("_prev.bulk_norm")
    return stepped.where(F.abs(change) > tol).select(
        "store", "sku", "obs_id", "scraped_at", "bulk_norm",
        F.col("_prev.obs_id").alias("prev_obs_id"),
        F.col("_prev.scraped_at").alias("prev_scraped_at"),
        F.col("_prev.bulk_norm").alias("prev_bulk_norm"),
        change.alias("change"),
        F.when(change > 0, "up").otherwise("down").alias("direction"),
    )


def history_lookup_sku(history: DataFrame, requests: DataFrame) -> DataFrame:
    """All rows of each requested (store, sku), exact text match.

    A left-semi join: repeated requests return their rows once, and no
    request column is carried, so the join never multiplies rows.
    """
    return history.join(requests.select("store", "sku"), ["store", "sku"], "left_semi")


def history_lookup_category_day(history: DataFrame, category: str, day) -> DataFrame:
    """All rows of one category scraped on one calendar day (local time).

    Written as a half-open timestamp range so Parquet statistics and a
    date-partitioned layout can skip files.
    """
    start = F.lit(day).cast("date").cast("timestamp_ntz")
    end = F.date_add(F.lit(day).cast("date"), 1).cast("timestamp_ntz")
    return history.where(
        (F.col("category") == category) & (F.col("scraped_at") >= start) & (F.col("scraped_at") < end)
    )


def conform_history(records: DataFrame) -> DataFrame:
    """Project loose snapshot records onto the history fields.

    Text fields default to ``''``; prices accept only plain decimal text;
    an empty unit is null; the three derived fields are null (snapshot files
    do not carry them); ``scraped_at`` accepts ``T`` or a space; a null
    store is taken from the file name. ``obs_id`` is
    a stable 63-bit hash of file name and line, flagged negative so it never
    collides with the loader's positive ids.
    """
    def text(c: str) -> F.Column:
        return F.coalesce(F.col(c), F.lit(""))

    store = F.coalesce(F.col("store"), store_from_file_name(F.col("file_name")))
    obs_id = -F.xxhash64("file_name", "line_no").bitwiseAND(F.lit(0x3FFFFFFFFFFFFFFF)) - 1
    return records.select(
        obs_id.alias("obs_id"),
        store.alias("store"),
        text("branch").alias("branch"),
        text("sku").alias("sku"),
        text("name").alias("name"),
        text("category").alias("category"),
        text("stock_status").alias("stock_status"),
        plain_decimal("bulk_price").alias("bulk_price"),
        plain_decimal("single_price").alias("single_price"),
        F.when(F.col("unit") != "", F.col("unit")).alias("unit"),
        F.lit(None).cast("double").alias("base_qty"),
        F.lit(None).cast("double").alias("bulk_norm"),
        F.lit(None).cast("double").alias("single_norm"),
        text("product_url").alias("product_url"),
        iso_local_timestamp(F.col("scraped_at")).alias("scraped_at"),
        "file_name",
        "line_no",
    )


# DuckDB statement of the latest-price-with-trend view, used to check price_trend.
LATEST_PRICE_WITH_TREND_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY store, sku ORDER BY scraped_at DESC, obs_id DESC) AS rn,
         count(*) OVER (PARTITION BY store, sku) AS n_obs
  FROM price_history)
SELECT a.store, a.sku, a.obs_id, a.name, a.category, a.stock_status, a.bulk_price, a.single_price,
       a.unit, a.bulk_norm, a.single_norm, a.product_url, a.scraped_at,
       b.bulk_norm AS prev_bulk_norm,
       CASE WHEN a.bulk_norm IS NULL OR b.bulk_norm IS NULL THEN NULL
            WHEN a.bulk_norm > b.bulk_norm + 0.01::DOUBLE THEN 'up'
            WHEN a.bulk_norm < b.bulk_norm - 0.01::DOUBLE THEN 'down'
            ELSE 'same' END AS trend,
       a.n_obs::BIGINT AS n_obs
FROM ranked a LEFT JOIN ranked b ON a.store = b.store AND a.sku = b.sku AND b.rn = 2
WHERE a.rn = 1
"""

# DuckDB statement of history without repeated loads.
DEDUPLICATED_HISTORY_SQL = """
SELECT arg_min(obs_id, (loaded_at, obs_id)) AS obs_id, store, branch, sku, name, category, stock_status,
       bulk_price, single_price, unit, base_qty, bulk_norm, single_norm, product_url, scraped_at,
       min(loaded_at) AS loaded_at, count(*)::BIGINT AS copies
FROM price_history
GROUP BY ALL
"""

# DuckDB statement of the trend view over deduplicated history.
DEDUPLICATED_TREND_SQL = """
WITH d AS (""" + DEDUPLICATED_HISTORY_SQL + """),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY store, sku ORDER BY scraped_at DESC, obs_id DESC) AS rn,
         count(*) OVER (PARTITION BY store, sku) AS n_obs
  FROM d)
SELECT a.store, a.sku, a.obs_id, a.bulk_norm, b.bulk_norm AS prev_bulk_norm,
       CASE WHEN a.bulk_norm IS NULL OR b.bulk_norm IS NULL THEN NULL
            WHEN a.bulk_norm > b.bulk_norm + 0.01::DOUBLE THEN 'up'
            WHEN a.bulk_norm < b.bulk_norm - 0.01::DOUBLE THEN 'down'
            ELSE 'same' END AS trend,
       a.scraped_at, a.n_obs::BIGINT AS n_obs
FROM ranked a LEFT JOIN ranked b ON a.store = b.store AND a.sku = b.sku AND b.rn = 2
WHERE a.rn = 1
"""

# DuckDB statement of the trend view as of the median load time.
TREND_AS_OF_MEDIAN_LOAD_SQL = """
WITH cut AS (SELECT quantile_disc(loaded_at, 0.5) AS as_of FROM price_history),
kept AS (SELECT p.* FROM price_history p, cut WHERE p.loaded_at <= cut.as_of),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY store, sku ORDER BY scraped_at DESC, obs_id DESC) AS rn
  FROM kept)
SELECT a.store, a.sku, a.obs_id, a.bulk_norm, b.bulk_norm AS prev_bulk_norm,
       CASE WHEN a.bulk_norm IS NULL OR b.bulk_norm IS NULL THEN NULL
            WHEN a.bulk_norm > b.bulk_norm + 0.01::DOUBLE THEN 'up'
            WHEN a.bulk_norm < b.bulk_norm - 0.01::DOUBLE THEN 'down'
            ELSE 'same' END AS trend,
       a.scraped_at
FROM ranked a LEFT JOIN ranked b ON a.store = b.store AND a.sku = b.sku AND b.rn = 2
WHERE a.rn = 1
"""

# DuckDB statement of comparable-price moves beyond one cent.
PRICE_MOVES_SQL = """
WITH s AS (
  SELECT store, sku, obs_id, scraped_at, bulk_norm,
         lag(obs_id) OVER w AS prev_obs_id, lag(scraped_at) OVER w AS prev_scraped_at,
         lag(bulk_norm) OVER w AS prev_bulk_norm
  FROM price_history WHERE sku <> ''
  WINDOW w AS (PARTITION BY store, sku ORDER BY scraped_at, obs_id))
SELECT store, sku, obs_id, scraped_at, bulk_norm, prev_obs_id, prev_scraped_at, prev_bulk_norm,
       bulk_norm - prev_bulk_norm AS change,
       CASE WHEN bulk_norm > prev_bulk_norm THEN 'up' ELSE 'down' END AS direction
FROM s WHERE abs(bulk_norm - prev_bulk_norm) > 0.01::DOUBLE
"""

# DuckDB statement of one category's rows on the median scrape day.
CATEGORY_DAY_ROWS_SQL = """
WITH d AS (SELECT CAST(quantile_disc(scraped_at, 0.5) AS DATE) AS day FROM price_history)
SELECT obs_id, store, sku, name, category, bulk_price, single_price, scraped_at
FROM price_history, d
WHERE category = 'almacen.html' AND scraped_at >= d.day AND scraped_at < d.day + INTERVAL 1 DAY
"""
