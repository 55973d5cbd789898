"""A monthly price index for the products that a store's users keep on their lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .deals import real_price


def cost_of_living_index(lines: DataFrame, history: DataFrame) -> DataFrame:
    """Per store and month, the cost of its users' list items and a chained index of it.

    A product's price in a month is its newest positive, finite loose price up
    to the month's end. Months are those in which the store has any history row,
    from the first with a priced item on. The index is 100 in that month, then
    moves with the cost of the products that were priced in the month before.
    """
    month = F.to_date(F.date_trunc("month", "scraped_at"))
    basket = lines.groupBy("store", "sku").agg(F.sum("qty").alias("qty"))
    priced = history.select("store", "sku", "scraped_at", "obs_id", real_price(F.col("single_price")).alias("price"), month.alias("since")).where("price is not null")
    newest = priced.join(basket, ["store", "sku"]).groupBy("store", "sku", "qty", "since").agg(F.max_by("price", F.struct("scraped_at", "obs_id")).alias("price"))
    by_product = Window.partitionBy("store", "sku").orderBy("since")
    spells = newest.withColumn("_until", F.lead("since").over(by_product))
    # a store's months are at most as many as the history has
    months = history.where("scraped_at is not null").groupBy("store").agg(F.sort_array(F.collect_set(month)).alias("_months"))
    held = F.filter("_months", lambda m: (m >= F.col("since")) & (F.col("_until").isNull() | (m < F.col("_until"))))
    monthly = spells.join(months, "store").select("store", "sku", "qty", "price", F.explode(held).alias("month"))
    before = F.lag("price").over(Window.partitionBy("store", "sku").orderBy("month"))
    costs = monthly.withColumn("_before", before).groupBy("store", "month").agg(
        F.count(F.lit(1)).alias("n_items"), F.sum(F.col("qty") * F.col("price")).alias("basket_cost"),
        F.sum(F.when(F.col("_before").isNotNull(), F.col("qty") * F.col("price"))).alias("_now"), F.sum(F.col("qty") * F.col("_before")).alias("_then"),
    )
    chained = F.product(F.coalesce(F.col("_now") / F.col("_then"), F.lit(1.0))).over(Window.partitionBy("store").orderBy("month"))
    return costs.select("store", "month", "n_items", "basket_cost", (100 * chained).alias("price_index"))
