"""Sealed cases shared by people who each want a few loose pieces."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.pages import read_pack_options
from .timeline import total_before

PRODUCT = ["store", "sku"]


def extract_pack_options(option_pages: DataFrame, carry: list[str] = ("page_id",)) -> DataFrame:
    """Each card of every page with the pack sizes on offer and its sealed case's size.

    The case is the smallest pack of more than one piece; null if there is none.
    """
    case = F.array_min(F.filter("pack_options", lambda n: n > 1))
    return read_pack_options(option_pages, carry).withColumn("case_size", case)


def case_sizes(option_pages: DataFrame) -> DataFrame:
    """Pieces per sealed case of each store's products, from the newest page that tells."""
    cards = extract_pack_options(option_pages, ["page_id", "store", "fetched_at"]).where(F.col("case_size").isNotNull())
    newest = F.struct("fetched_at", "page_id", -F.col("case_size"))
    return cards.groupBy(*PRODUCT).agg(F.max_by("case_size", newest).alias("case_size"))


def _usable(price: str) -> F.Column:
    # NaN sorts above infinity
    return (F.col(price) > 0) & (F.col(price) < F.lit(float("inf")))


def group_purchases(lines: DataFrame, option_pages: DataFrame, view: DataFrame) -> DataFrame:
    """Who gets how many pieces of the whole cases that a product's loose buyers fill together.

    Pieces go to those who listed the product first; the last one served may get
    fewer than asked for. ``saving`` is what a user's pieces cost less than
    loose ones, null without both prices; it is negative where a case costs more.
    """
    loose = lines.where((F.col("mode") == "single") & (F.col("sku") != "")).select(
        *PRODUCT, "user_id", "qty", "added_at"
    ).join(case_sizes(option_pages), PRODUCT)
    cases = loose.groupBy(*PRODUCT).agg(
        F.floor(F.sum(F.col("qty").cast("bigint")) / F.first("case_size")).alias("n_cases")
    ).where(F.col("n_cases") > 0)
    queued = total_before(loose, PRODUCT, ["added_at", "user_id"], "qty", "_served").join(cases, PRODUCT)
    pieces = F.least(F.col("qty").cast("bigint"), F.col("n_cases") * F.col("case_size") - F.col("_served"))
    served = queued.withColumn("pieces", pieces).where(F.col("pieces") > 0)
    saving = F.when(_usable("single_price") & _usable("bulk_price"),
                    F.col("pieces") * (F.col("single_price") - F.col("bulk_price")))
    prices = view.select(*PRODUCT, "single_price", "bulk_price")
    return served.join(prices, PRODUCT, "left").select(
        *PRODUCT, "user_id", "qty", "pieces", "case_size", "n_cases", saving.alias("saving")
    )
