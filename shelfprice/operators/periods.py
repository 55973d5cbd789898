"""Price history condensed into periods in which a product's listing stayed the same.

A plain window per product would put all rows of a product into one task. So rows
are first joined into periods within each product's weeks, and then across weeks.
Only a week's first two periods and its last one can touch other weeks: the first may
continue an earlier one, which then ends where the second starts, and the last may go
on. Only these meet by product. The table is shuffled once and its periods once more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .timeline import SLICE, nearest_values

PRODUCT = ["store", "sku"]
LISTING = ["name", "category", "stock_status", "bulk_price", "single_price", "product_url"]


def product_periods(history: DataFrame) -> DataFrame:
    """One row per product and stretch of equal listings, with the time it was in force.

    ``valid_from`` and ``last_seen`` are the times of its first and last row,
    ``valid_to`` is when the next period starts (null for the last one). So the
    listing at any time is the one row with ``valid_from <= t < valid_to``. Of rows
    with the same time the one loaded last counts. Rows without a store or SKU are no product.
    """
    in_week = [*PRODUCT, "_week"]
    dealt = history.where(F.col("store").isNotNull() & (F.col("sku") != "")).select(
        *PRODUCT, F.date_trunc(SLICE, "scraped_at").alias("_week"), "scraped_at", "obs_id", *LISTING
    ).repartition(*in_week)
    seen = dealt.groupBy(*in_week, "scraped_at").agg(F.max_by(F.struct(*LISTING), "obs_id").alias("_listing"))
    never = F.lit(None).cast("timestamp_ntz")
    weekly = _joined(seen.select(
        *in_week, F.col("scraped_at").alias("valid_from"), never.alias("valid_to"),
        F.col("scraped_at").alias("last_seen"), never.alias("_left"), "_listing",
    ), in_week)
    place = F.row_number().over(Window.partitionBy(*in_week).orderBy("valid_from"))
    inner = (place > 2) & F.col("valid_to").isNotNull()
    periods = _joined(weekly.withColumn("_inner_week", F.when(inner, F.col("_week"))).drop("_week"), [*PRODUCT, "_inner_week"])
    return periods.select(
        *PRODUCT, "valid_from", "valid_to", "last_seen", *[F.col(f"_listing.{c}").alias(c) for c in LISTING]
    )


def _joined(periods: DataFrame, key: list[str]) -> DataFrame:
    """Neighbouring periods of a key with equal listings as one, which ends when the next one starts.

    ``_left`` is when the listing before a period was last seen. Where it or
    ``valid_to`` is set already, that change is known and stays.
    """
    whole = Window.partitionBy(*key).orderBy("valid_from").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    near = nearest_values(
        periods.withColumn("_newest", F.max("last_seen").over(whole)), key, ["valid_from"],
        {"_before": F.struct("last_seen", "_listing")}, slice_by=None,
    )
    changed = F.col("_before").isNull() | ~F.col("_listing").eqNullSafe(F.col("_before._listing"))
    starts = near.where(F.col("_left").isNotNull() | changed).withColumn("_left", F.coalesce("_left", "_before.last_seen"))
    ended = nearest_values(
        starts, key, ["valid_from"], {"_next": F.struct("valid_from", "_left")}, after=True, slice_by=None
    )
    # a row without a time comes first, but nothing is known to end it
    following = F.when(F.col("valid_from").isNotNull(), F.col("_next"))
    last_seen = F.when(F.col("valid_to").isNull(), F.coalesce(following["_left"], "_newest")).otherwise(F.col("last_seen"))
    return ended.select(
        *[c for c in periods.columns if c not in ("valid_to", "last_seen")],
        F.coalesce("valid_to", following["valid_from"]).alias("valid_to"), last_seen.alias("last_seen"),
    )
