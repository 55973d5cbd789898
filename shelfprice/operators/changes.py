"""Compare successive versions of each store's catalog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.snapshots import is_full_snapshot, stamp_from_file_name, store_from_file_name, typed_snapshot

PRICE_TOLERANCE = 0.01


def snapshot_versions(rows: DataFrame) -> DataFrame:
    """Full snapshot files numbered per store by their stamp; of equal stamps the greatest name counts."""
    files = rows.select("file_name").distinct().where(is_full_snapshot(F.col("file_name")))
    files = files.groupBy(store_from_file_name(F.col("file_name")).alias("file_store"), stamp_from_file_name(F.col("file_name")).alias("_stamp")).agg(
        F.max("file_name").alias("file_name"),
    )
    return files.select("file_store", "file_name", F.row_number().over(Window.partitionBy("file_store").orderBy("_stamp")).alias("version"))


def _some_price() -> Column:
    """The sealed-case price, or the loose one; zero is no price."""
    return F.coalesce(*(F.when(F.col(c) != 0, F.col(c)) for c in ("bulk_price", "single_price")))


def catalog_changes(rows: DataFrame) -> DataFrame:
    """Products added, removed or changed between each full snapshot and the store's one before it.

    Every product's versions stand in one window, so each is compared with the
    one before it, and a gap between two is a removal and an addition. Of a
    SKU's rows in a file the last line counts.
    """
    versions = snapshot_versions(rows)
    typed = typed_snapshot(rows.where(is_full_snapshot(F.col("file_name")))).where("sku != ''")
    values = F.struct("category", F.col("product_url").alias("url"), _some_price().alias("price"))
    products = typed.groupBy("file_name", "sku").agg(F.max_by(values, "line_no").alias("new")).join(versions, "file_name")
    by_product = Window.partitionBy("file_store", "sku").orderBy("version")
    steps = products.select(
        "file_store", "sku", "version", "new", F.lag(F.struct("version", "new")).over(by_product).alias("_before"),
        F.lead("version").over(by_product).alias("_next"),
    )
    follows = F.coalesce(F.col("_before.version") == F.col("version") - 1, F.lit(False))
    here = steps.where("version > 1").select(
        "file_store", "sku", "version", F.when(follows, F.col("_before.new")).alias("old"), "new",
    )
    gone = steps.where(F.col("_next").isNull() | (F.col("_next") > F.col("version") + 1)).select(
        "file_store", "sku", (F.col("version") + 1).alias("version"), F.col("new").alias("old"),
        F.when(F.lit(False), F.col("new")).alias("new"),
    )
    both = F.col("old").isNotNull() & F.col("new").isNotNull()
    flag = lambda condition: F.coalesce(both & condition, F.lit(False))
    compared = here.unionByName(gone).select(
        "file_store", "sku", "version",
        F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed").alias("change"),
        flag(F.col("old.category") != F.col("new.category")).alias("moved"),
        flag((F.col("old.url") != "") & (F.col("new.url") != "") & (F.col("old.url") != F.col("new.url"))).alias("relinked"),
        flag(F.abs(F.col("old.price") - F.col("new.price")) > PRICE_TOLERANCE).alias("repriced"),
        *(F.col(f"{side}.{c}").alias(f"{side}_{c}") for c in ("category", "url", "price") for side in ("old", "new")),
    ).where("change != 'changed' or moved or relinked or repriced")
    # after a store's last snapshot nothing was removed: there is no such version
    return compared.join(versions, ["file_store", "version"]).select(
        "file_store", "file_name", "sku", "change", "moved", "relinked", "repriced",
        "old_category", "new_category", "old_url", "new_url", "old_price", "new_price",
    )
