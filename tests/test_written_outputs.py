"""Outputs that jobs write beside their result, read back. All rows are made up for the tests."""

from __future__ import annotations

from datetime import datetime

import pytest

from shelfprice.plans import history, pages

CARD = """<ul><li class="item product-item"><a href="https://shop.test/yerba.html">Yerba 1 kg</a><span>SKU</span><span>100</span>
<span>Precio unitario por bulto cerrado</span><span>$ 970,38</span></li></ul>"""


def save(spark, folder, name, schema, rows):
    """A table of a data folder; columns that a row doesn't name are null."""
    values = [tuple(row.get(c) for c in schema.fieldNames()) for row in rows]
    spark.createDataFrame(values, schema).write.parquet(f"{folder}/{name}.parquet")


@pytest.fixture
def shop(spark, sf0001, tmp_path):
    schema = lambda name: spark.read.parquet(f"{sf0001}/{name}.parquet").schema
    page = {"kind": "listing", "store": "s", "run_id": "r1", "category_url": "https://shop.test/almacen.html", "fetch_ok": True}
    save(spark, tmp_path, "shop_pages", schema("shop_pages"), [
        page | {"page_id": 1, "page_no": 1, "body": CARD, "fetched_at": datetime(2025, 1, 1)},
        page | {"page_id": 2, "page_no": 2, "body": "<p>Sin productos</p>", "fetched_at": datetime(2025, 1, 1)},
    ])
    save(spark, tmp_path, "refresh_log", schema("refresh_log"), [{"store": "s", "category": "almacen.html"}])
    save(spark, tmp_path, "sample_baseline", schema("sample_baseline"), [{"store": "s", "category": "almacen.html", "sku": "100", "price": 900.0}])
    return str(tmp_path)


def test_pages_without_cards_are_reported(spark, shop):
    cards = pages.extract_cards(spark, shop, f"{shop}/out").collect()
    counts = spark.read.parquet(f"{shop}/out/page_card_counts/version=1").collect()
    assert [(c.page_id, c.position, c.sku) for c in cards] == [(1, 1, "100")]
    assert {r.page_id: r.n_cards for r in counts} == {1: 1, 2: 0}


def test_deduplicated_history_is_written(spark, odd, tmp_path):
    result = history.history_dedup(spark, odd, str(tmp_path))
    written = spark.read.parquet(f"{tmp_path}/history/version=1")
    loaded = spark.read.parquet(f"{odd}/price_history.parquet")
    assert result.inputFiles() == written.inputFiles()
    assert written.agg({"copies": "sum"}).first()[0] == loaded.count()
    assert written.count() == loaded.drop("obs_id", "loaded_at").distinct().count()
