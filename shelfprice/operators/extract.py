"""Extraction jobs over landed shop pages: cards, stock, prices, audits.

Only reading HTML runs in Python (``sources.pages``). Stock labels, label
prices, imputation and the audits are array expressions on the card tokens,
evaluated JVM-side per row; card token arrays are short (a dozen tokens).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import last_path_segment, money
from ..sources import pages as P
from .dimension import with_each_category

PAGE_SIZE = 96
CARD_META = ["page_id", "store", "branch", "run_id", "category_url", "page_no", "fetched_at"]
CARD_COLUMNS = [
    "page_id", "store", "branch", "run_id", "category_url", "category", "page_no", "position", "sku",
    "name", "product_url", "scraped_at", "tokens",
]

# Shop wording of the price labels and stock states (lower case).
BULK_LABEL = "precio unitario por bulto cerrado"
LOOSE_LABEL = "precio unitario"
IN_STOCK = "en stock"
OUT_OF_STOCK = ("sin stock", "agotado")
CRITICAL = ("disponibilidad critica", "disponibilidad crítica")


def parsed_listing_pages(shop_pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """One pass over listing pages: a summary row per page plus a row per card."""
    return placed_cards(P.read_cards(P.listing_pages(shop_pages), carry=CARD_META), page_size)


def placed_cards(rows: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Rows of listing pages with their category and each card's position in it."""
    return rows.withColumn("category", last_path_segment("category_url")).withColumn(
        "position", (F.col("page_no") - 1) * page_size + F.col("card_index")
    )


def extract_cards(shop_pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """One row per product card of every successful listing fetch."""
    return cards_of(parsed_listing_pages(shop_pages, page_size))


def cards_of(parsed: DataFrame) -> DataFrame:
    """The cards among the rows of ``parsed_listing_pages``."""
    return parsed.where(F.col("card_index").isNotNull()).withColumnRenamed("fetched_at", "scraped_at").select(
        *CARD_COLUMNS
    )


def page_card_counts(parsed: DataFrame) -> DataFrame:
    """Card count of every page in ``parsed_listing_pages``, zero included."""
    return parsed.where(F.col("card_index").isNull()).select(
        "page_id", "store", "run_id", "category", "page_no", "fetched_at", "n_cards"
    )


def _stock(tokens: F.Column) -> F.Column:
    """Struct(in_stock, stock_status) from the last token matching a stock rule."""
    tagged = F.transform(tokens, lambda t: F.struct(F.lower(t).alias("l"), t.alias("t")))

    def rule(x):
        return (x["l"] == IN_STOCK) | x["l"].isin(*OUT_OF_STOCK) | x["l"].contains(CRITICAL[0]) | x["l"].contains(
            CRITICAL[1]
        )

    last = F.try_element_at(F.filter(tagged, rule), F.lit(-1))
    in_stock = F.when(last["l"] == IN_STOCK, F.lit(True)).when(last["l"].isin(*OUT_OF_STOCK), F.lit(False))
    status = F.when(last.isNull(), F.lit("")).when(last["l"] == IN_STOCK, F.lit("En stock")).otherwise(last["t"])
    return F.struct(in_stock.cast("boolean").alias("in_stock"), status.alias("stock_status"))


def classify_stock(cards: DataFrame) -> DataFrame:
    """Adds ``in_stock`` and ``stock_status``: the last matching token decides."""
    return cards.withColumn("_stock", _stock(F.col("tokens"))).select(
        "*", F.col("_stock.in_stock").alias("in_stock"), F.col("_stock.stock_status").alias("stock_status")
    ).drop("_stock")


def _label_prices(tokens: F.Column) -> F.Column:
    """Struct(bulk, single): per label kind, the last label whose next two tokens give an amount.

    Only the tokens after a label are read as amounts, which costs more than finding the labels.
    """

    def kind_at(t, i):
        lower = F.lower(t)
        kind = F.when(lower.contains(BULK_LABEL), F.lit("bulk")).when(
            lower.startswith(LOOSE_LABEL) & ~lower.contains("bulto"), F.lit("single")
        )
        return F.struct(kind.alias("k"), i.alias("i"))

    def with_amount(x):
        value = F.coalesce(money(F.get(tokens, x["i"] + 1)), money(F.get(tokens, x["i"] + 2)))
        return F.struct(x["k"].alias("k"), value.alias("v"))

    labels = F.filter(F.transform(tokens, kind_at), lambda x: x["k"].isNotNull())
    labelled = F.filter(F.transform(labels, with_amount), lambda x: x["v"].isNotNull())

    def last_of(kind):
        return F.try_element_at(F.filter(labelled, lambda x: x["k"] == kind), F.lit(-1))["v"]

    return F.struct(last_of("bulk").alias("bulk"), last_of("single").alias("single"))


def extract_prices(cards: DataFrame) -> DataFrame:
    """Adds ``bulk_price`` and ``single_price`` read after their labels."""
    priced = cards.withColumn("_p", _label_prices(F.col("tokens")))
    return priced.select(
        "*", F.col("_p.bulk").alias("bulk_price"), F.col("_p.single").alias("single_price")
    ).drop("_p")


def impute_prices(priced: DataFrame) -> DataFrame:
    """Fill missing prices when the ``$`` tokens show exactly two distinct amounts.

    The lower fills a missing bulk price and the higher a missing loose
    price; existing values never change. Adds ``imputed``.
    """
    dollars = F.filter("tokens", lambda t: t.startswith("$"))
    amounts = F.array_distinct(F.filter(F.transform(dollars, money), lambda v: v.isNotNull()))
    staged = priced.withColumn("_amts", amounts)
    two = F.size("_amts") == 2
    bulk = F.coalesce("bulk_price", F.when(two, F.array_min("_amts")))
    single = F.coalesce("single_price", F.when(two, F.array_max("_amts")))
    imputed = two & (F.col("bulk_price").isNull() | F.col("single_price").isNull())
    return staged.withColumn("imputed", imputed).withColumn("bulk_price", bulk).withColumn(
        "single_price", single
    ).drop("_amts")


def priced_cards(shop_pages: DataFrame) -> DataFrame:
    """Cards with stock, label prices and imputation applied."""
    return price_cards(extract_cards(shop_pages))


def price_cards(cards: DataFrame) -> DataFrame:
    """Extracted cards with their stock state and prices."""
    return impute_prices(extract_prices(classify_stock(cards)))


def extract_detail_pages(shop_pages: DataFrame) -> DataFrame:
    """One row of stock text and label prices per product detail page fetch."""
    detail = shop_pages.where((F.col("kind") == "detail") & F.col("fetch_ok") & F.col("body").isNotNull())
    tokens = P.read_page_tokens(detail, carry=["page_id", "store", "url", "fetched_at"])
    priced = tokens.withColumn("_stock", _stock(F.col("tokens"))).withColumn("_p", _label_prices(F.col("tokens")))
    return priced.select(
        "page_id", "store", "url",
        F.col("_stock.stock_status").alias("stock_status"),
        F.col("_p.bulk").alias("bulk_price"),
        F.col("_p.single").alias("single_price"),
        "fetched_at",
    )


def discover_categories(shop_pages: DataFrame, categories: DataFrame, only: str | None = None) -> DataFrame:
    """Category listing URLs per store from its sitemaps, with a configured fallback.

    Kept: ``loc`` texts ending in ``.html`` without the branch marker
    ``/sucursal_``. A store whose sitemaps yield none gets one default URL
    per configured category on its sitemap's host. ``only`` keeps URLs
    containing that text.
    """
    sitemaps = shop_pages.where((F.col("kind") == "sitemap") & F.col("fetch_ok"))
    locs = P.sitemap_locs(sitemaps.where(F.col("body").isNotNull()))
    kept = locs.where(F.col("loc").endswith(".html") & ~F.col("loc").contains("/sucursal_")).select(
        "store", F.col("loc").alias("category_url")
    ).distinct().withColumn("source", F.lit("sitemap"))
    origin = F.regexp_extract(F.col("url"), r"^([A-Za-z][A-Za-z0-9+.-]*://[^/]+)", 1)
    hosts = sitemaps.select("store", origin.alias("origin")).distinct()
    lacking = hosts.join(kept.select("store").distinct(), "store", "left_anti")
    # one default URL per store lacking sitemap entries and configured category
    defaults = with_each_category(lacking, categories).select(
        "store", F.concat("origin", F.lit("/"), "category").alias("category_url"), F.lit("default").alias("source")
    )
    out = kept.unionByName(defaults)
    if only:
        out = out.where(F.col("category_url").contains(only))
    return out.select("store", "category_url", last_path_segment("category_url").alias("category"), "source")


def extract_nav_links(shop_pages: DataFrame) -> DataFrame:
    """Distinct same-site menu links per landed HTML page."""
    html_pages = shop_pages.where(F.col("fetch_ok") & F.col("body").isNotNull() & (F.col("kind") != "sitemap"))
    return P.read_nav_links(html_pages, carry=["page_id"])


def audit_unparsed_prices(cards: DataFrame) -> DataFrame:
    """Every card that mentions a sealed-case price yet has no bulk price."""
    text = F.array_join("tokens", " | ")
    return cards.where(F.lower(text).contains("bulto cerrado") & F.col("bulk_price").isNull()).select(
        "page_id", "position", "store", "sku", "name", text.alias("text")
    )


def audit_page_layout(shop_pages: DataFrame) -> DataFrame:
    """Per listing page: matches of the six card layouts, and ``$`` / ``sku`` presence."""
    listing = shop_pages.where((F.col("kind") == "listing") & F.col("body").isNotNull())
    flagged = listing.withColumn("has_dollar", F.col("body").contains("$")).withColumn(
        "has_sku", F.lower("body").contains("sku")
    )
    return P.read_layout_counts(flagged, carry=["page_id", "has_dollar", "has_sku"]).select(
        "page_id", "n_li_item_product", "n_li_product_item", "n_div_product_item", "n_sku_attr",
        "n_grid_item", "n_product_product_item", "has_dollar", "has_sku",
    )


def _suffixes(url: F.Column) -> F.Column:
    """Every suffix of a URL, longest first (so an equi-join can test 'ends with')."""
    n = F.length(url)
    return F.transform(F.sequence(F.lit(1), F.greatest(n, F.lit(1))), lambda i: F.substring(url, i, 1 << 20))


def audit_price_context(products: DataFrame, shop_pages: DataFrame, max_signs: int = 6) -> DataFrame:
    """Text around the first ``$`` signs of each unpriced product's detail pages.

    ``products`` are catalog rows (``file_store``, ``file_name``,
    ``line_no``, ``sku``, ``product_url``, ``bulk_price``). A page matches
    when its store equals ``file_store`` and its URL ends with the
    product URL; that test is an equi-join on (store, URL suffix), so no
    product is paired with every page of its store.
    """
    wanted = products.where(F.col("bulk_price").isNull() & (F.col("product_url") != "")).select(
        F.col("file_store").alias("store"), "file_name", "line_no", "sku", F.col("product_url").alias("suffix")
    )
    detail = shop_pages.where((F.col("kind") == "detail") & F.col("fetch_ok") & F.col("body").isNotNull())
    keys = detail.select("page_id", "store", F.explode(F.array_distinct(_suffixes(F.col("url")))).alias("suffix"))
    pairs = wanted.join(keys, ["store", "suffix"]).select("page_id", "file_name", "line_no", "sku")
    with_body = pairs.join(detail.select("page_id", "body"), "page_id")
    pieces = F.split(F.col("body"), r"\$")
    offsets = F.transform(
        F.sequence(F.lit(1), F.least(F.size(pieces) - 1, F.lit(max_signs))),
        lambda k: F.struct(
            k.alias("n"),
            (F.aggregate(F.slice(pieces, 1, k), F.lit(0), lambda acc, x: acc + F.length(x)) + k - 1).alias("p"),
        ),
    )
    signs = with_body.where(F.size(pieces) > 1).select(
        "page_id", "file_name", "line_no", "sku", "body", F.explode(offsets).alias("o")
    )
    p = F.col("o.p")
    start = F.greatest(p - 80, F.lit(0))
    raw = F.substring(F.col("body"), start + 1, p + 60 - start)
    cleaned = F.regexp_replace(F.regexp_replace(raw, "<[^>]+>", " "), r"(?U)\s+", " ")
    return signs.select(
        "page_id", "file_name", "line_no", "sku", F.col("o.n").cast("int").alias("n"),
        F.regexp_replace(cleaned, r"(?U)^\s+|\s+$", "").alias("context"),
    )
