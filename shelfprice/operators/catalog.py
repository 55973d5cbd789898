"""The browsing view over the latest prices: filters, orders, reports, counts.

Input is the ``price_trend`` result ("the view": one row per store and
SKU). Top-k per store uses ``row_number <= k``, which Spark plans as a
partial ``WindowGroupLimit`` before the shuffle, so a store holding a third
of all products still sends only k rows per map task to its final sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import fold, money_text, percent_encode, trim_unicode

FILTER_COLUMNS = ["store", "sku", "name", "category", "bulk_price", "single_price", "bulk_norm", "trend"]


def _present(price: F.Column) -> F.Column:
    """A price counts as shown when non-null and non-zero."""
    return price.isNotNull() & (price != 0)


def filter_catalog(view: DataFrame, category: str | None = None, priced_only: bool = True) -> DataFrame:
    """Rows of an optional category that show at least one price."""
    out = view
    if category is not None:
        out = out.where(F.col("category") == category)
    if priced_only:
        out = out.where(_present(F.col("bulk_price")) | _present(F.col("single_price")))
    return out


# Sort orders of the browsing table. Column sorts treat null as larger than
# any value (last ascending, first descending); the two price presets put
# nulls last either way.
SORTS = {
    "default": lambda: [F.col("bulk_norm").asc_nulls_last(), F.col("sku").asc()],
    "bulk_norm_desc": lambda: [F.col("bulk_norm").desc_nulls_last(), F.col("sku").asc()],
    "name": lambda: [F.col("name").asc(), F.col("sku").asc()],
}
SORTABLE = ("name", "category", "bulk_price", "single_price", "bulk_norm", "single_norm")


def sort_order(sort: str = "default", descending: bool = False) -> list[F.Column]:
    """Order columns for a preset name or a sortable column."""
    if sort in SORTS:
        return SORTS[sort]()
    if sort not in SORTABLE:
        raise ValueError(f"unknown sort {sort!r}")
    c = F.col(sort)
    primary = c.desc_nulls_first() if descending else c.asc_nulls_last()
    return [primary, F.col("sku").asc()]


def browse_catalog(view: DataFrame, sort: str = "default", descending: bool = False, limit: int = 500) -> DataFrame:
    """Per store, the first ``limit`` priced products in the chosen order.

    ``n_matches`` is the store's number of matching rows before the cut.
    """
    rows = filter_catalog(view)
    w = Window.partitionBy("store").orderBy(*sort_order(sort, descending))
    top = rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= limit)
    counts = rows.groupBy("store").agg(F.count(F.lit(1)).alias("n_matches"))
    return top.join(counts, "store").select(
        "store", "rank", "sku", "name", "bulk_norm", "bulk_price", "single_price", "n_matches"
    )


TREND_MARKS = {"up": "▲", "down": "▼", "same": "="}


def catalog_report(view: DataFrame, categories: DataFrame, search_base: str) -> DataFrame:
    """Report rows: label, money texts with unit, trend mark, critical flag, search link.

    ``categories`` is the fixed category dimension and is broadcast.
    """
    dim = F.broadcast(categories.select("category", F.col("label").alias("_label")).dropDuplicates(["category"]))
    v = view.join(dim, "category", "left")

    def price_text(c: str) -> F.Column:
        p = F.when(F.col(c) != 0, F.col(c))
        return F.when(p.isNull(), F.lit("sin dato")).otherwise(money_text(p))

    def norm_text(c: str) -> F.Column:
        unit = F.coalesce(F.col("unit"), F.lit(""))
        text = F.when(unit != "", F.concat(money_text(F.col(c)), F.lit("/"), unit)).otherwise(money_text(F.col(c)))
        return F.when(F.col(c).isNull() | (F.col(c) == 0), F.lit("—")).otherwise(text)

    mark = F.coalesce(
        F.when(F.col("trend") == "up", TREND_MARKS["up"])
        .when(F.col("trend") == "down", TREND_MARKS["down"])
        .when(F.col("trend") == "same", TREND_MARKS["same"]),
        F.lit(""),
    )
    return v.select(
        "store", "sku", "name",
        F.coalesce(F.col("_label"), F.col("category")).alias("label"),
        price_text("bulk_price").alias("bulk_text"),
        price_text("single_price").alias("single_text"),
        norm_text("bulk_norm").alias("bulk_norm_text"),
        norm_text("single_norm").alias("single_norm_text"),
        mark.alias("trend_mark"),
        F.coalesce(fold(F.col("stock_status")).contains("critica"), F.lit(False)).alias("critical"),
        F.concat(F.lit(search_base), percent_encode(F.col("sku"))).alias("search_url"),
    )


def category_facets(view: DataFrame, categories: DataFrame) -> DataFrame:
    """Distinct categories of the view with labels and product counts, sorted."""
    counts = view.groupBy("category").agg(F.count(F.lit(1)).alias("n_products"))
    dim = F.broadcast(categories.select("category", F.col("label").alias("_label")).dropDuplicates(["category"]))
    return (
        counts.join(dim, "category", "left")
        .select("category", F.coalesce(F.col("_label"), F.col("category")).alias("label"), "n_products")
        .orderBy("category")
    )


def price_extremes(view: DataFrame, k: int = 5) -> DataFrame:
    """Per store the k cheapest and k dearest ``bulk_norm``; lists may overlap."""
    priced = view.where(F.col("bulk_norm").isNotNull()).select("store", "sku", "name", "unit", "bulk_norm")
    cheap_w = Window.partitionBy("store").orderBy(F.col("bulk_norm").asc(), F.col("sku").asc())
    dear_w = Window.partitionBy("store").orderBy(F.col("bulk_norm").desc(), F.col("sku").asc())
    cheap = priced.withColumn("rank", F.row_number().over(cheap_w)).where(F.col("rank") <= k)
    dear = priced.withColumn("rank", F.row_number().over(dear_w)).where(F.col("rank") <= k)
    cols = ["store", "list", "rank", "sku", "name", "unit", "bulk_norm"]
    return cheap.withColumn("list", F.lit("cheapest")).select(*cols).unionByName(
        dear.withColumn("list", F.lit("dearest")).select(*cols)
    )


def stock_availability(view: DataFrame) -> DataFrame:
    """Per store and category: in stock, out, critical and unpriced counts."""
    status = trim_unicode(fold(F.coalesce(F.col("stock_status"), F.lit(""))))
    no_price = ~(_present(F.col("bulk_price")) | _present(F.col("single_price")))
    agg = view.groupBy("store", "category").agg(
        F.count(F.lit(1)).alias("n_products"),
        F.count_if(status == "en stock").alias("n_in_stock"),
        F.count_if(status.isin("sin stock", "agotado")).alias("n_out"),
        F.count_if(status.contains("disponibilidad critica")).alias("n_critical"),
        F.count_if(no_price).alias("n_no_price"),
    )
    return agg.withColumn("share_no_price", F.col("n_no_price") / F.col("n_products"))


def price_quantiles(view: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50 and p90 of ``bulk_norm`` per category and unit.

    ``percentile_approx`` keeps a mergeable sketch per group (partial
    aggregation, bounded memory); rank error is at most n / accuracy.
    """
    rows = view.where(F.col("bulk_norm").isNotNull() & F.col("unit").isNotNull())
    agg = rows.groupBy("category", "unit").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("bulk_norm", [0.5, 0.9], accuracy).alias("_q"),
    )
    return agg.select("category", "unit", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def approx_distinct_skus(history: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per store and category: exact row count, HyperLogLog++ distinct SKUs."""
    sku = F.when(F.col("sku") != "", F.col("sku"))
    return history.groupBy("store", "category").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct(sku, rsd).cast("double").alias("approx_skus"),
    )


def trend_coverage(view: DataFrame) -> DataFrame:
    """Products and trend counts per store, plus an all-stores row (store null)."""
    return view.rollup("store").agg(
        F.count(F.lit(1)).alias("n_products"),
        F.count("trend").alias("n_with_trend"),
        F.count_if(F.col("trend") == "up").alias("n_up"),
        F.count_if(F.col("trend") == "down").alias("n_down"),
        F.count_if(F.col("trend") == "same").alias("n_same"),
    )


def _over_view(body: str) -> str:
    from .history import LATEST_PRICE_WITH_TREND_SQL

    return "WITH view AS (" + LATEST_PRICE_WITH_TREND_SQL + ")\n" + body


# DuckDB statement of priced current rows of the 'almacen.html' category.
PRICED_CATEGORY_ROWS_SQL = _over_view("""
SELECT store, sku, name, category, bulk_price, single_price, bulk_norm, trend FROM view
WHERE category = 'almacen.html'
  AND ((bulk_price IS NOT NULL AND bulk_price <> 0) OR (single_price IS NOT NULL AND single_price <> 0))
""")

# DuckDB statement of the first 500 priced products per store in default order.
DEFAULT_BROWSING_PAGE_SQL = _over_view("""
, f AS (SELECT * FROM view
        WHERE (bulk_price IS NOT NULL AND bulk_price <> 0) OR (single_price IS NOT NULL AND single_price <> 0)),
r AS (SELECT *, row_number() OVER (PARTITION BY store ORDER BY bulk_norm ASC NULLS LAST, sku COLLATE "C") AS rank,
             count(*) OVER (PARTITION BY store) AS n_matches FROM f)
SELECT store, rank::INT AS rank, sku, name, bulk_norm, bulk_price, single_price, n_matches::BIGINT AS n_matches
FROM r WHERE rank <= 500
""")

# DuckDB statement of the category facets of the current view.
CATEGORY_FACETS_SQL = _over_view("""
SELECT v.category, coalesce(d.label, v.category) AS label, count(*)::BIGINT AS n_products
FROM view v LEFT JOIN category_dim d ON d.category = v.category
GROUP BY v.category, d.label ORDER BY v.category COLLATE "C"
""")

# DuckDB statement of the five cheapest and dearest comparable prices per store.
PRICE_EXTREMES_SQL = _over_view("""
, p AS (SELECT store, sku, name, unit, bulk_norm FROM view WHERE bulk_norm IS NOT NULL),
c AS (SELECT *, row_number() OVER (PARTITION BY store ORDER BY bulk_norm ASC, sku COLLATE "C") AS rank FROM p),
d AS (SELECT *, row_number() OVER (PARTITION BY store ORDER BY bulk_norm DESC, sku COLLATE "C") AS rank FROM p)
SELECT store, 'cheapest' AS list, rank::INT AS rank, sku, name, unit, bulk_norm FROM c WHERE rank <= 5
UNION ALL
SELECT store, 'dearest' AS list, rank::INT AS rank, sku, name, unit, bulk_norm FROM d WHERE rank <= 5
""")

# DuckDB statement of stock and price availability per store and category.
STOCK_AVAILABILITY_SQL = _over_view("""
, s AS (SELECT *, trim(lower(strip_accents(coalesce(stock_status, '')))) AS st,
               NOT ((bulk_price IS NOT NULL AND bulk_price <> 0) OR (single_price IS NOT NULL AND single_price <> 0)) AS np
        FROM view)
SELECT store, category, count(*)::BIGINT AS n_products,
       count_if(st = 'en stock')::BIGINT AS n_in_stock,
       count_if(st IN ('sin stock', 'agotado'))::BIGINT AS n_out,
       count_if(st LIKE '%disponibilidad critica%')::BIGINT AS n_critical,
       count_if(np)::BIGINT AS n_no_price,
       count_if(np)::DOUBLE / count(*) AS share_no_price
FROM s GROUP BY store, category
""")

# DuckDB statement of trend coverage per store and overall.
TREND_COVERAGE_SQL = _over_view("""
SELECT store, count(*)::BIGINT AS n_products, count(trend)::BIGINT AS n_with_trend,
       count(*) FILTER (WHERE trend = 'up')::BIGINT AS n_up, count(*) FILTER (WHERE trend = 'down')::BIGINT AS n_down,
       count(*) FILTER (WHERE trend = 'same')::BIGINT AS n_same
FROM view GROUP BY ROLLUP (store)
""")
