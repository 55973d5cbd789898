"""Catalogs built from crawled pages: where they end, and which crawl a first load takes."""

from __future__ import annotations

import datetime as dt

import pytest
from shelfprice.plans import pages as plans

PAGES = (
    "page_id bigint, store string, branch string, run_id string, kind string, category_url string, url string, "
    "page_no int, fetch_ok boolean, fetched_at timestamp_ntz, body string"
)
SHOP = "https://shop.example"
OLD, NEW = "20250801T030000", "20250802T030000"


def cards(*skus):
    # made-up cards in the shop's layout
    return "<ul>" + "".join(
        f'<li class="item product product-item"><a href="/p-{sku}.html">ARROZ {sku} 500 GR</a>'
        f'<form data-product-sku="{sku}"></form><span>En stock</span>'
        "<span>Precio unitario:</span><span>$ 100,00</span></li>" for sku in skus) + "</ul>"


def page(number, run, category, page_no, body, ok=True, minute=0):
    url = f"{SHOP}/{category}"
    return (number, "s", "b", run, "listing", url, url, page_no, ok, dt.datetime(2025, 8, 1, 3, minute), body)


@pytest.fixture(scope="module")
def shop(spark):
    rows = [
        page(1, OLD, "almacen.html", 1, cards("A", "B", "C")), page(2, OLD, "almacen.html", 2, cards("late")),
        page(3, NEW, "almacen.html", 1, cards("A"), minute=1), page(4, NEW, "almacen.html", 1, cards("A", "D"), minute=2),
        page(5, OLD, "bebidas.html", 1, cards("E", "E")), page(6, NEW, "bebidas.html", 1, "<p>error</p>", ok=False),
        (7, "s", "b", NEW, "sitemap", None, f"{SHOP}/sitemap.xml", None, True, dt.datetime(2025, 8, 2), "<urlset></urlset>"),
    ]
    dim = [("almacen.html", "Almacén", 1, "kg"), ("bebidas.html", "Bebidas", 2, "L")]
    return spark.createDataFrame(rows, PAGES), spark.createDataFrame(dim, "category string, label string, ordinal int, target_unit string")


def test_first_load_takes_the_newest_crawl_with_products(spark, shop, tmp_path):
    for name, table in zip(("shop_pages", "category_dim"), shop):
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    report = plans.initial_catalog_load(spark, str(tmp_path), f"{tmp_path}/out")
    assert {r["category"]: r["n_products"] for r in report.collect()} == {"almacen.html": 2, "bebidas.html": 2}
    written = spark.read.parquet(f"{tmp_path}/out/catalog").select("category", "sku").collect()
    assert sorted(tuple(r) for r in written) == [
        ("almacen.html", "A"), ("almacen.html", "D"), ("bebidas.html", "E"), ("bebidas.html", "E")]
