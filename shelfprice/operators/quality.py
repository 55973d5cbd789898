"""Data quality profiles of catalogs and history.

All counts are one aggregation pass (partial on each map task, then final),
with exact distinct counts where the profile needs them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def normalization_coverage(history: DataFrame) -> DataFrame:
    """One row: rows with and without a unit, percentages, kg / litre / item counts."""
    unit = F.col("unit")
    agg = history.agg(
        F.count(F.lit(1)).alias("n_total"),
        F.count_if(unit.isNotNull()).alias("n_normalized"),
        F.count_if(unit.isNull()).alias("n_unmatched"),
        F.count_if(unit == "kg").alias("n_kg"),
        F.count_if(unit == "L").alias("n_litre"),
        F.count_if(unit.isin("unidad", "each")).alias("n_each"),
    )

    def pct(c: str) -> F.Column:
        return F.when(F.col("n_total") > 0, F.lit(100.0) * F.col(c) / F.col("n_total"))

    return agg.select(
        "n_total", "n_normalized", "n_unmatched",
        pct("n_normalized").alias("pct_normalized"),
        pct("n_unmatched").alias("pct_unmatched"),
        "n_kg", "n_litre", "n_each",
    )


def catalog_quality(typed: DataFrame, key: str = "file_name") -> DataFrame:
    """Per file: rows, rows without SKU, without bulk price, and duplicated SKUs.

    A blank-only SKU counts as present; duplicates are non-empty SKU rows
    minus distinct non-empty SKUs (exact, case-sensitive).
    """
    sku = F.col("sku")
    has_sku = sku.isNotNull() & (sku != "")
    return typed.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(~has_sku | sku.isNull()).alias("n_no_sku"),
        F.count_if(F.col("bulk_price").isNull()).alias("n_no_bulk_price"),
        (F.count_if(has_sku) - F.count_distinct(F.when(has_sku, sku))).alias("n_duplicates"),
    )


def unnormalized_sample(snapshot: DataFrame, n: int = 15) -> DataFrame:
    """Per store, the first ``n`` names (by category, then line) with no unit."""
    w = Window.partitionBy("file_store").orderBy("category", "line_no", "file_name")
    rows = snapshot.where(F.col("unit").isNull()).select("file_store", "category", "line_no", "file_name", "name")
    return rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n).select(
        "file_store", "rank", "category", "line_no", "name"
    )


# DuckDB statement of unit coverage over history as stored.
UNIT_COVERAGE_SQL = """
SELECT count(*)::BIGINT AS n_total,
       count(unit)::BIGINT AS n_normalized,
       count_if(unit IS NULL)::BIGINT AS n_unmatched,
       CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(unit) / count(*) END AS pct_normalized,
       CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count_if(unit IS NULL) / count(*) END AS pct_unmatched,
       count_if(unit = 'kg')::BIGINT AS n_kg,
       count_if(unit = 'L')::BIGINT AS n_litre,
       count_if(unit IN ('unidad', 'each'))::BIGINT AS n_each
FROM price_history
"""
