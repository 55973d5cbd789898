"""Overall price level of stores that carry different products, month by month.

In each month the logarithm of every price is split into an effect of its store
and one of its product, by least squares. The products' effects drop out of the
equations, which leaves one unknown per store and month. They are solved for all
months at once by conjugate gradients: a step is two joins and two aggregations
over the prices, so neither the stores nor the products of a month ever have to
fit into one task. A month needs at most about as many steps as it has stores,
and usually about ten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components

STORE = ["month", "store"]
PRODUCT = ["month", "barcode"]
TOLERANCE = 1e-12
MONTH_CHARS = len("2025-01-01")


def monthly_prices(sightings: DataFrame) -> DataFrame:
    """Each store's newest usable price per barcode and month, as ``log_price``."""
    price = F.col("bulk_price")
    # NaN sorts above infinity
    usable = sightings.where(F.col("barcode").isNotNull() & (price > 0) & (price < F.lit(float("inf"))))
    newest = usable.groupBy(F.trunc("seen_at", "month").alias("month"), "store", "barcode").agg(
        F.max_by("bulk_price", F.struct("seen_at", "sighting_id")).alias("_price")
    )
    return newest.select(*STORE, "barcode", F.log("_price").alias("log_price"))


def _above_products(prices: DataFrame, value: str) -> DataFrame:
    """Per store and month, the sum of how far its rows' ``value`` lies above their product's mean."""
    means = prices.groupBy(*PRODUCT).agg(F.avg(value).alias("_mean"))
    return prices.join(means, PRODUCT).groupBy(*STORE).agg(F.sum(F.col(value) - F.col("_mean")).alias("_above"))


def store_effects(shared: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Least-squares store effects per month, from products that several stores price.

    They are fixed only up to a constant per group of linked stores. One row per
    month comes to the driver in each step: its two step lengths.
    """
    spark = shared.sparkSession
    weights = shared.groupBy(*STORE).agg(F.count(F.lit(1)).alias("_weight"))
    zero = F.lit(0.0)
    state = _above_products(shared, "log_price").join(weights, STORE).select(
        *STORE, "_weight", F.col("_above").alias("_rest"), zero.alias("effect"), zero.alias("_way"), zero.alias("_way_image")
    )
    first, last = {}, {}
    while True:
        state = state.withColumn("_scaled", F.col("_rest") / F.col("_weight")).checkpoint()
        image = _above_products(shared.join(state.select(*STORE, "_scaled"), STORE), "_scaled")
        state = state.join(image.withColumnRenamed("_above", "_image"), STORE).checkpoint()
        sums = state.groupBy("month").agg(
            F.sum(F.col("_rest") * F.col("_scaled")).alias("rest"), F.sum(F.col("_image") * F.col("_scaled")).alias("bend"),
        ).collect()
        steps = []
        for month, rest, bend in sums:
            start = first.setdefault(month, rest)
            turn, length = 0.0, 0.0
            if rest > start * tolerance**2:
                if month in last:
                    turn = rest / last[month][0]
                    bend -= turn * rest / last[month][1]
                if bend > 0:
                    length = rest / bend
                    last[month] = (rest, length)
            steps.append((month, turn, length))
        if not any(length for _, _, length in steps):
            return state.select(*STORE, "effect")
        # a month that is done takes steps of length zero
        state = state.join(spark.createDataFrame(steps, "month date, _turn double, _length double"), "month").withColumns({
            "_way": F.col("_scaled") + F.col("_turn") * F.col("_way"),
            "_way_image": F.col("_image") + F.col("_turn") * F.col("_way_image"),
        }).select(
            *STORE, "_weight", (F.col("_rest") - F.col("_length") * F.col("_way_image")).alias("_rest"),
            (F.col("effect") + F.col("_length") * F.col("_way")).alias("effect"), "_way", "_way_image",
        )


def link_groups(shared: DataFrame) -> DataFrame:
    """Stores linked by common products in a month; each group is named by its smallest store."""
    node = F.concat_ws(" ", F.col("month").cast("string"), "store")
    nodes = shared.select(*PRODUCT, node.alias("src"))
    hubs = nodes.groupBy(*PRODUCT).agg(F.min("src").alias("dst"))
    labels = connected_components(nodes.join(hubs, PRODUCT).select("src", "dst").distinct())

    def store_of(column: str) -> F.Column:
        return F.expr(f"substring({column}, {MONTH_CHARS + 2})")

    return labels.select(
        F.substring("node", 1, MONTH_CHARS).cast("date").alias("month"), store_of("node").alias("store"),
        store_of("label").alias("link_group"),
    )


def store_price_levels(sightings: DataFrame) -> DataFrame:
    """Price level per month and store; 100 is the mean of the stores it can be compared with.

    Only products that several stores price in a month tell how dear a store is. A
    store that has none is a group of its own, at 100.
    """
    prices = monthly_prices(sightings).checkpoint()
    sellers = prices.groupBy(*PRODUCT).agg(F.count(F.lit(1)).alias("_sellers"))
    counted = prices.join(sellers, PRODUCT).checkpoint()
    shared = counted.where(F.col("_sellers") > 1).select(*PRODUCT, "store", "log_price")
    stores = counted.groupBy(*STORE).agg(
        F.count(F.lit(1)).alias("n_products"), F.count_if(F.col("_sellers") > 1).alias("n_shared")
    )
    grouped = store_effects(shared).join(link_groups(shared), STORE).checkpoint()
    centres = grouped.groupBy("month", "link_group").agg(F.avg("effect").alias("_centre"))
    levels = grouped.join(centres, ["month", "link_group"]).select(
        *STORE, "link_group", (F.lit(100.0) * F.exp(F.col("effect") - F.col("_centre"))).alias("price_level")
    )
    return stores.join(levels, STORE, "left").select(
        *STORE, F.coalesce("price_level", F.lit(100.0)).alias("price_level"), "n_products", "n_shared",
        F.coalesce("link_group", "store").alias("link_group"),
    )
