"""Text folding and report texts on built rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from shelfprice.functions.text import fold
from shelfprice.operators.catalog import catalog_report


def test_fold_drops_marks_of_all_scripts(spark):
    rows = spark.createDataFrame([("Paños",), ("ガ",), ("한글",), ("ΆΒ",)], "t string")
    assert [r[0] for r in rows.select(fold("t")).collect()] == ["panos", "カ", "한글", "αβ"]


def test_report_shows_zero_prices_as_missing(spark):
    view = spark.createDataFrame(
        [("s", "1", "n", "c", 0.0, 5.0, 0.0, 5.0, "kg", "up", "En stock")],
        "store string, sku string, name string, category string, bulk_price double, single_price double, "
        "bulk_norm double, single_norm double, unit string, trend string, stock_status string",
    )
    dim = spark.createDataFrame([("c", "Label")], "category string, label string")
    row = catalog_report(view, dim, "https://shop.example/?q=").first()
    assert (row.label, row.bulk_text, row.bulk_norm_text) == ("Label", "sin dato", "—")
    assert row.single_norm_text.endswith("/kg") and not row.critical
