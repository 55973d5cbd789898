"""What people list, in figures that suppliers may see."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEWEST_USERS = 5
LEVELS = {"product": ["store", "sku"], "category": ["store", "category"], "store": ["store"]}


def anonymous_demand(lines: DataFrame, view: DataFrame, fewest: int = FEWEST_USERS) -> DataFrame:
    """Demand per product, category or store, with no figure from fewer than ``fewest`` users.

    Every list line counts in one row only, at the first level where its group has
    enough users, so no difference of rows tells about a smaller group. Lines
    that no level can hold are left out.
    """
    left = lines.join(view.select("store", "sku", "category"), ["store", "sku"], "left")
    report = None
    for level, key in LEVELS.items():
        named = F.lit(True) if level != "category" else F.col("category").isNotNull()
        groups = left.where(named).groupBy(*key).agg(
            F.count_distinct("user_id").alias("n_users"),
            F.count(F.lit(1)).alias("n_lines"),
            F.count_if(F.col("mode") == "bulk").alias("n_bulk"),
            F.sum(F.col("qty").cast("bigint")).alias("total_qty"),
            F.first("category").alias("_category"),
        ).where(F.col("n_users") >= fewest)
        rows = groups.select(
            F.lit(level).alias("level"), "store",
            (F.lit(None).cast("string") if level == "store" else F.col("_category")).alias("category"),
            (F.col("sku") if level == "product" else F.lit(None).cast("string")).alias("sku"),
            "n_users", "n_lines", "n_bulk", "total_qty",
        )
        report = rows if report is None else report.unionByName(rows)
        # a null category matches no group, so its lines go on to the next level
        left = left.join(groups.select(*key), key, "left_anti")
    return report
