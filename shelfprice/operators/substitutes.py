"""Find the most similar priced product for each listed product without a price.

Similar means sharing many words. A product's rarest word gives a first
candidate, and its similarity bounds how few of the product's words the best
candidate can share, so only the rarest words need looking up to find it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .search import words_of


def _has_price() -> Column:
    return F.coalesce(F.col("bulk_price") != 0, F.lit(False)) | F.coalesce(F.col("single_price") != 0, F.lit(False))


def substitute_unpriced_items(lines: DataFrame, view: DataFrame) -> DataFrame:
    """One row per listed product without a price, with the most similar one that has one.

    Candidates are of the same store and category and have a SKU. Similarity is
    the number of words that both names share, divided by that in either; equal
    ones go by the smallest SKU. Without a shared word there is no substitute.
    """
    listed = lines.groupBy("store", "sku").agg(F.count_distinct("user_id").alias("n_users"))
    words = F.array_distinct(words_of(F.coalesce("name", F.lit(""))))
    products = view.select("store", "sku", "name", "category", "bulk_price", "single_price", words.alias("words"))
    items = products.where(~_has_price()).join(listed, ["store", "sku"])
    offers = products.where(_has_price() & (F.col("sku") != "") & F.col("category").isNotNull()).select(
        "store", "category", F.struct(F.col("sku").alias("alt_sku"), F.col("name").alias("alt_name"), F.col("bulk_price").alias("alt_bulk_price"),
                                      F.col("single_price").alias("alt_single_price"), "words").alias("offer"),
    )
    index = offers.select("store", "category", F.explode("offer.words").alias("word"), "offer")
    frequency = index.groupBy("store", "category", "word").agg(F.count(F.lit(1)).alias("n_offers"))
    # an item's words that any offer has, rarest first
    rarest = Window.partitionBy("store", "sku").orderBy("n_offers", "word")
    asked = items.select("store", "sku", "category", "words", F.explode("words").alias("word")).join(frequency, ["store", "category", "word"])
    asked = asked.select("store", "sku", "category", "words", "word", F.row_number().over(rarest).alias("place"), F.count(F.lit(1)).over(Window.partitionBy("store", "sku")).alias("n_known"))
    first = _best(asked.where("place = 1"), index).select("store", "sku", F.col("best.similarity").alias("least"))
    # to be at least as similar, an offer shares this many of all words, so it has one of the rarest of the others
    shared = F.ceil(F.col("least") * F.size("words") - F.lit(1e-9))
    best = _best(asked.join(first, ["store", "sku"]).where(F.col("place") <= F.col("n_known") - shared + 1), index)
    return items.join(best, ["store", "sku"], "left").select(
        "store", "sku", "name", "n_users", "best.offer.alt_sku", "best.offer.alt_name", "best.similarity", "best.offer.alt_bulk_price", "best.offer.alt_single_price",
    )


def _best(asked: DataFrame, index: DataFrame) -> DataFrame:
    """(store, sku, best): the most similar offer that has one of the words asked for."""
    pairs = asked.join(index, ["store", "category", "word"])
    similarity = F.size(F.array_intersect("words", "offer.words")) / F.size(F.array_union("words", "offer.words"))
    scored = pairs.select("store", "sku", F.struct((-similarity).alias("distance"), F.col("offer.alt_sku")).alias("_order"), F.struct(similarity.alias("similarity"), "offer").alias("_best"))
    return scored.groupBy("store", "sku").agg(F.min_by("_best", "_order").alias("best"))
