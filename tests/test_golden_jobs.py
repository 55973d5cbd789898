"""Hand-traced cases for crawl completeness, the next category to refresh and
snapshot quality counts."""

from __future__ import annotations

import datetime as dt

import pytest
from shelfprice.operators import quality as Q

STATUS_SCHEMA = "store string, run_id string, category string, page_no int, fetch_ok boolean, n_cards int"


def test_snapshot_quality_counts(spark):
    typed = spark.createDataFrame(
        [("f", "1", 10.0), ("f", "1", None), ("f", "1", 12.0), ("f", "2", 5.0), ("f", "", 7.0), ("g", None, 1.0)],
        "file_name string, sku string, bulk_price double",
    )
    got = {r["file_name"]: r for r in Q.catalog_quality(typed).collect()}
    f = got["f"]
    assert (f["n_rows"], f["n_no_sku"], f["n_duplicates"], f["n_no_bulk_price"]) == (5, 1, 2, 1)
    assert (got["g"]["n_no_sku"], got["g"]["n_duplicates"]) == (1, 0)


PAGE_SCHEMA = (
    "page_id bigint, store string, branch string, run_id string, kind string, category_url string, url string, "
    "page_no int, fetch_ok boolean, fetched_at timestamp_ntz, body string"
)


def _card(sku: str, bulk: float, single: float) -> str:
    # a made-up card in the shop's layout, for the test
    def money(v):
        return f"$ {v:.2f}".replace(".", ",")

    return (
        f'<li class="item product product-item"><a href="/p-{sku}.html">PRODUCTO {sku}</a>'
        f'<form data-product-sku="{sku}"></form><span>En stock</span>'
        f"<span>Precio unitario por bulto cerrado:</span><span>{money(bulk)}</span>"
        f"<span>Precio unitario:</span><span>{money(single)}</span></li>"
    )
