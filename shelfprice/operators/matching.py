"""Cross-store product matching and the deals it enables.

SKUs mean something only within a store, so comparing one product across
stores needs a shared key. ``match_products`` builds it in four steps, all
DataFrame operations:

1. Items. One row per distinct (store, sku, cleaned name) of history, with
   the latest prices. Names are folded, blanks collapsed and the marketing
   tail after `` - `` cut. History is first reduced per raw name (a partial
   aggregate), so the text work runs once per distinct name, not per row.
2. Candidate pairs. Graph nodes are distinct cleaned names, blocked by their
   first word (the product type) and detected pack size. A name's character
   trigrams are ordered by how many names of its block hold them. Two names
   as similar as ``threshold`` must share one of their first, rarest
   trigrams, so only names that do are paired: no similar pair is missed.
3. Verified links. A pair links when the exact Jaccard similarity of its
   trigrams reaches ``threshold``.
4. Clusters. Connected components over the links.

``cross_store_deals`` then reduces each cluster to one price per store (so a
cluster holds at most as many rows as there are stores) and flags stores
priced far below the median of the other stores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import collapse_ws, fold
from .components import connected_components
from .normalize import normalize_catalog

THRESHOLD = 0.8
SEP = "\u001f"

MATCH_COLUMNS = [
    "match_id", "store", "sku", "name", "match_name", "unit", "base_qty", "bulk_price", "single_price",
    "scraped_at", "cluster_size", "n_stores",
]


def clean_name(name: F.Column) -> F.Column:
    """Folded name with blanks collapsed and any `` - `` marketing tail cut."""
    folded = collapse_ws(fold(F.coalesce(name, F.lit(""))))
    return F.regexp_replace(folded, r" - .*$", "")


def trigrams(text: F.Column) -> F.Column:
    """Distinct character trigrams of a text (the text itself when shorter)."""
    n = F.length(text)
    grams = F.transform(F.sequence(F.lit(1), F.greatest(n - 2, F.lit(1))), lambda i: F.substring(text, i, 3))
    return F.array_distinct(grams)


def jaccard(a: F.Column, b: F.Column) -> F.Column:
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))


def product_items(history: DataFrame) -> DataFrame:
    """Distinct (store, sku, cleaned name) items with latest prices and pack size."""
    latest = F.struct("scraped_at", "obs_id", "name", "bulk_price", "single_price")
    by_raw = history.groupBy("store", "sku", "name").agg(F.max(latest).alias("_l"))
    cleaned = by_raw.withColumn("match_name", clean_name(F.col("name")))
    items = cleaned.groupBy("store", "sku", "match_name").agg(F.max("_l").alias("_l"))
    flat = items.select(
        "store", "sku", "match_name",
        F.col("_l.name").alias("name"), F.col("_l.bulk_price").alias("bulk_price"),
        F.col("_l.single_price").alias("single_price"), F.col("_l.scraped_at").alias("scraped_at"),
    )
    sized = normalize_catalog(flat, name_col="match_name").drop("bulk_norm", "single_norm")
    return sized.withColumn("item", F.concat_ws(SEP, "store", "sku", "match_name"))


def blocked_names(items: DataFrame) -> DataFrame:
    """(match_name, block, grams) of every distinct non-empty name.

    Items sharing a cleaned name fall into one cluster by construction, and
    the block (first word, unit, pack size) is a function of the name.
    """
    names = items.where(F.col("match_name") != "").select("match_name", "unit", "base_qty").distinct()
    block = F.concat_ws(
        SEP, F.split(F.col("match_name"), " ").getItem(0),
        F.coalesce(F.col("unit"), F.lit("")), F.coalesce(F.col("base_qty").cast("string"), F.lit("")),
    )
    return names.select("match_name", block.alias("block"), trigrams(F.col("match_name")).alias("grams"))


def verified_links(names: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Links (src, dst) between all names of one block whose trigram Jaccard similarity reaches ``threshold``."""
    entries = names.select("match_name", "block", F.size("grams").alias("n"), F.explode("grams").alias("gram"))
    holders = entries.groupBy("block", "gram").agg(F.count(F.lit(1)).alias("holders"))
    by_rarity = Window.partitionBy("match_name").orderBy("holders", "gram")
    ranked = entries.join(holders, ["block", "gram"]).withColumn("place", F.row_number().over(by_rarity))
    # a similar name can lack at most n - ceil(threshold * n) of a name's trigrams
    rare = ranked.where((F.col("place") <= F.col("n") - F.ceil(F.col("n") * threshold - 1e-9) + 1) & (F.col("holders") > 1))
    rare = rare.select("match_name", "block", "gram", "n").checkpoint()
    other = rare.select("block", "gram", F.col("match_name").alias("dst"), F.col("n").alias("m"))
    near_sizes = F.least("n", "m") >= F.greatest("n", "m") * threshold - 1e-9
    pairs = rare.join(other, ["block", "gram"]).where((F.col("match_name") < F.col("dst")) & near_sizes)
    pairs = pairs.select(F.col("match_name").alias("src"), "dst").distinct()
    left = names.select(F.col("match_name").alias("src"), F.col("grams").alias("_a"))
    right = names.select(F.col("match_name").alias("dst"), F.col("grams").alias("_b"))
    return pairs.join(left, "src").join(right, "dst").where(jaccard(F.col("_a"), F.col("_b")) >= threshold).select("src", "dst")


def match_products(history: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Every item with ``match_id``, the shared key of its cross-store cluster.

    Items whose name links to nothing form their own cluster (an empty
    cleaned name is never matched). ``cluster_size`` and
    ``n_stores`` count the cluster's items and distinct stores.
    """
    items = product_items(history).checkpoint()
    links = verified_links(blocked_names(items), threshold)
    labels = connected_components(links)
    labelled = items.join(labels.withColumnRenamed("node", "match_name"), "match_name", "left").withColumn(
        "_label", F.when(F.col("match_name") == "", F.col("item")).otherwise(F.coalesce("label", "match_name"))
    )
    sizes = labelled.groupBy("_label").agg(
        F.count(F.lit(1)).alias("cluster_size"), F.count_distinct("store").alias("n_stores"),
    )
    return labelled.join(sizes, "_label").withColumn("match_id", F.xxhash64("_label")).select(*MATCH_COLUMNS)


def cross_store_deals(matched: DataFrame, discount: float = 0.3, min_other_stores: int = 1) -> DataFrame:
    """Stores whose latest sealed-case price is far below the other stores' median.

    One price per (cluster, store): the store's lowest positive bulk price in
    the cluster. The median of the other stores is exact: the cluster's
    prices are sorted in one array (at most one entry per store, a bound
    independent of the data volume), the store's own entry is removed and
    the middle of the rest taken. A deal is a price at least ``discount``
    (a fraction) below that median with at least ``min_other_stores`` others.
    """
    priced = matched.where(F.col("bulk_price") > 0)
    per_store = priced.groupBy("match_id", "store").agg(
        F.min(F.struct("bulk_price", "sku", "name")).alias("_best"),
    ).select("match_id", "store", F.col("_best.bulk_price").alias("bulk_price"),
             F.col("_best.sku").alias("sku"), F.col("_best.name").alias("name"))
    cluster = Window.partitionBy("match_id")
    with_all = per_store.withColumn("_prices", F.array_sort(F.collect_list("bulk_price").over(cluster)))
    pos = F.array_position(F.col("_prices"), F.col("bulk_price")).cast("int")
    n = F.size("_prices")
    others = F.concat(F.slice("_prices", 1, pos - 1), F.slice("_prices", pos + 1, n))
    m = n - 1
    lo = F.element_at(F.col("_others"), F.floor((m - 1) / 2).cast("int") + 1)
    hi = F.element_at(F.col("_others"), F.floor(m / 2).cast("int") + 1)
    staged = with_all.withColumn("_others", others).where(m >= F.greatest(F.lit(min_other_stores), F.lit(1)))
    rated = staged.withColumn("others_median", (lo + hi) / 2).withColumn("n_other_stores", m)
    deals = rated.where(F.col("bulk_price") <= F.col("others_median") * (1 - discount))
    return deals.select(
        "match_id", "store", "sku", "name", "bulk_price", "others_median", "n_other_stores",
        (1 - F.col("bulk_price") / F.col("others_median")).alias("discount"),
    )


def price_dispersion(matched: DataFrame, min_stores: int = 2) -> DataFrame:
    """Spread of one matched product's sealed-case price across stores.

    Each store counts once, with its lowest positive bulk price in the
    cluster, so a store listing the product under several SKUs does not
    weigh more. Per cluster seen in at least ``min_stores`` stores: the
    number of stores, min, exact median, max, the population coefficient
    of variation (standard deviation over mean) and max over min. Both
    aggregations are keyed by cluster, and the median sorts at most one
    price per store, a bound independent of the data volume.
    """
    priced = matched.where(F.col("bulk_price") > 0)
    per_store = priced.groupBy("match_id", "store").agg(
        F.min("bulk_price").alias("bulk_price"), F.min("name").alias("name"),
    )
    spread = per_store.groupBy("match_id").agg(
        F.count(F.lit(1)).alias("n_stores"),
        F.min("name").alias("name"),
        F.min("bulk_price").alias("min_price"),
        F.median("bulk_price").alias("median_price"),
        F.max("bulk_price").alias("max_price"),
        (F.stddev_pop("bulk_price") / F.avg("bulk_price")).alias("coef_variation"),
    ).where(F.col("n_stores") >= F.greatest(F.lit(min_stores), F.lit(2)))
    return spread.select(
        "match_id", "name", "n_stores", "min_price", "median_price", "max_price", "coef_variation",
        (F.col("max_price") / F.col("min_price")).alias("max_over_min"),
    )
