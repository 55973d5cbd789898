"""Hand-traced cases for the scalar rules: numbers, pack sizes, comparable prices,
cards, stock, trends, list folding and basket pricing."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from shelfprice.functions.text import money
from shelfprice.operators import extract as X
from shelfprice.operators import history as H
from shelfprice.operators import lists as L


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9)


GRAMS = [
    ("harina de trigo 000 caserita x 1 kg", 1000), ("CHOCOLATE 24X10 GR", 240), ("Arroz 500 Kg", None),
    ("Picada especial x kg.", 1000), ("harina 50 kg", 50000), ("azucar 3x1 kg", 3000),
    ("papas 2 kilos", 2000), ("papas 3x2 kilos", 2000), ("harina 000 x 1 kg", None),
    ("queso 0.750 kg", None), ("queso 500 gramos", None), ("galletas 100 gr x 3", 100),
]
MILLILITRES = [
    ("GASEOSA 6X500 ML", 3000), ("VINO 1.125 CC", 1125), ("AMARGO 1,35 CC", None), ("soda 2, 255 L", 2255),
    ("agua 6 x 1,5 lt", 9000), ("esencia 5 ml", 5), ("agua 51 l", None),
]
COUNTS = [
    ("Huevos 6 U", 6), ("Té 25 Un", 25), ("huevos x 30", 30), ("jugo x 15 g", None), ("te 20 saquitos", 20),
    ("esponja 1 unidad", None), ("esponja max 3", 3), ("papel 4 x 80 metros", 80),
]
METRES = [
    ("4 x 80 metros", 320), ("x4 80 mts", 320), ("30 m x 4 un", 120), ("30 m 4 un", 120),
    ("megamax x 120 mts", 120), ("film 1.000 m", 1),
]
SHEETS = [
    ("3 x 60 paños", 180), ("200 paños x 1 un", 200), ("360 Paños x 3 Un", 360), ("180 paños x 3", 540),
    ("60 paños 3 un", 180), ("50 paños", 50),
]


def test_money_text(spark):
    cases = [("$ 1.949,90", 1949.9), ("1", 1.0), ("12.5", 125.0), ("$", None), ("", None), ("consultar", None)]
    df = spark.createDataFrame(cases, "t string, want double")
    for r in df.select("want", money("t").alias("got")).collect():
        assert close(r["got"], r["want"]), r


# A made-up listing page in the shop's card layout, for the test.
CARD_PAGE = """<html><body><ul>
<li class="item product product-item">
  <a href="/cacao-101.html"><img src="c.jpg"></a>
  <a href="/cacao-101.html">CACAO 800 GR</a>
  <form data-product-sku="101"></form><span>En stock</span>
  <span>Precio unitario por bulto cerrado:</span><span>$&nbsp;6.400,00</span>
  <span>Precio unitario:</span><span>$</span><span>7.200,00</span>
</li>
</ul></body></html>"""

PAGE_SCHEMA = (
    "page_id bigint, store string, branch string, run_id string, kind string, category_url string, url string, "
    "page_no int, fetch_ok boolean, fetched_at timestamp_ntz, body string"
)


def test_card_extraction(spark):
    t = dt.datetime(2025, 7, 15, 3, 0)
    pages = spark.createDataFrame([
        (1, "s", "b", "20250715T030000", "listing", "https://shop/almacen.html", "https://shop/almacen.html?p=1",
         1, True, t, CARD_PAGE),
        (2, "s", "b", "20250715T030000", "listing", "https://shop/almacen.html", "https://shop/almacen.html?p=2",
         2, False, t, None),
    ], PAGE_SCHEMA)
    cards = X.extract_cards(pages)
    rows = cards.collect()
    assert len(rows) == 1
    card = rows[0]
    assert (card["sku"], card["name"], card["product_url"], card["category"]) == (
        "101", "CACAO 800 GR", "/cacao-101.html", "almacen.html"
    )
    stock = X.classify_stock(cards).first()
    assert (stock["in_stock"], stock["stock_status"]) == (True, "En stock")
    prices = X.extract_prices(cards).first()
    assert close(prices["bulk_price"], 6400.0) and close(prices["single_price"], 7200.0)


BULK, LOOSE = "Precio unitario por bulto cerrado:", "Precio unitario:"


@pytest.mark.parametrize("tokens,bulk,single,imputed_bulk,imputed_single", [
    ([BULK, LOOSE, "$ 120,00"], 120.0, 120.0, 120.0, 120.0),
    ([LOOSE, "PRESENTACIÓN", "1", "8"], None, 1.0, None, 1.0),
    (["$ 120,00", "$ 100,00", "$ 120,00"], None, None, 100.0, 120.0),
    (["$ 120,00", "$ 100,00", "$ 90,00"], None, None, None, None),
    ([BULK, "oferta", "hoy", "$ 100,00"], None, None, None, None),
])
def test_label_prices(spark, tokens, bulk, single, imputed_bulk, imputed_single):
    cards = spark.createDataFrame([(1, 1, tokens)], "page_id bigint, position int, tokens array<string>")
    got = X.extract_prices(cards).first()
    assert close(got["bulk_price"], bulk) and close(got["single_price"], single), got
    filled = X.impute_prices(X.extract_prices(cards)).first()
    assert close(filled["bulk_price"], imputed_bulk) and close(filled["single_price"], imputed_single), filled


@pytest.mark.parametrize("tokens,in_stock,status", [
    (["EN STOCK"], True, "En stock"), (["Agotado"], False, "Agotado"),
    (["En stock", "Disponibilidad Crítica"], None, "Disponibilidad Crítica"), (["nada"], None, ""),
])
def test_stock(spark, tokens, in_stock, status):
    cards = spark.createDataFrame([(1, 1, tokens)], "page_id bigint, position int, tokens array<string>")
    got = X.classify_stock(cards).first()
    assert (got["in_stock"], got["stock_status"]) == (in_stock, status)


@pytest.mark.parametrize("norms,trend", [
    ([100, 110], "up"), ([100, 90], "down"), ([100, 100.005], "same"), ([50, 100, 100], "same"),
    ([100], None), ([100, None, 110], None),
])
def test_trend(spark, norms, trend):
    base = dt.datetime(2025, 1, 6)
    rows = [(i, "s", "k", "n", None if v is None else float(v), base + dt.timedelta(days=i)) for i, v in enumerate(norms)]
    hist = spark.createDataFrame(rows, "obs_id bigint, store string, sku string, name string, bulk_norm double, scraped_at timestamp_ntz")
    got = H.price_trend(hist, keep=["obs_id", "bulk_norm"]).first()
    assert got["trend"] == trend and got["obs_id"] == len(norms) - 1


EVENT_SCHEMA = (
    "event_id bigint, user_id bigint, store string, sku string, name string, action string, qty int, mode string, "
    "single_price double, bulk_price double, created_at timestamp_ntz, received_at timestamp_ntz"
)


@pytest.mark.parametrize("actions,want", [
    ([("add", None, None), ("set_qty", 3, None), ("set_mode", None, "bulk")], (3, "bulk")),
    ([("add", None, None), ("set_qty", 0, None)], (1, "single")),
    ([("add", None, None), ("remove", None, None), ("set_qty", 5, None)], None),
    ([("add", None, None), ("set_qty", 4, None), ("remove", None, None), ("add", None, None)], (1, "single")),
])
def test_list_folding(spark, actions, want):
    base = dt.datetime(2025, 3, 1)
    # events delivered in reverse order, one of them twice, to show order and repeats do not matter
    rows = [
        (i, 7, "s", "k", "n", a, q, m, None, None, base + dt.timedelta(minutes=i), base + dt.timedelta(days=1))
        for i, (a, q, m) in enumerate(actions)
    ]
    rows = list(reversed(rows)) + [rows[0]]
    events = spark.createDataFrame(rows, EVENT_SCHEMA)
    hist = spark.createDataFrame([("s", "k")], "store string, sku string")
    got = L.current_lists(events, hist).collect()
    if want is None:
        assert got == []
    else:
        assert len(got) == 1 and (got[0]["qty"], got[0]["mode"]) == want


def test_basket_pricing(spark):
    t = dt.datetime(2025, 3, 1)
    lines = spark.createDataFrame([
        (1, "s", "a", 3, "bulk", t), (1, "s", "b", 2, "single", t), (1, "s", "c", 1, "single", t),
    ], "user_id bigint, store string, sku string, qty int, mode string, added_at timestamp_ntz")
    view = spark.createDataFrame([
        ("s", "a", "A", 80.0, 100.0), ("s", "b", "B", 50.0, None), ("s", "c", "C", None, None),
    ], "store string, sku string, name string, bulk_price double, single_price double")
    priced = L.price_basket(lines, view)
    subtotal = {r["sku"]: r["subtotal"] for r in priced.collect()}
    assert close(subtotal["a"], 240.0) and close(subtotal["b"], 100.0) and subtotal["c"] is None
    total = L.basket_totals(priced).first()
    assert close(total["total"], 340.0) and total["n_lines"] == 3


def test_cheapest_store_matches_names_across_tails(spark):
    t = dt.datetime(2025, 3, 1)
    # made-up list line and offers for the test: one store adds a marketing tail and odd blanks
    priced = spark.createDataFrame(
        [(1, "a", "1", "HARINA LUMIA 1 KG", 2, "single", 120.0)],
        "user_id bigint, store string, sku string, name string, qty int, mode string, unit_price double",
    )
    view = spark.createDataFrame([
        ("a", "1", "HARINA LUMIA 1 KG", 100.0, 120.0),
        ("b", "7", "harina  lumia 1 kg - PRODUCTO DE ORIGEN NACIONAL", 90.0, 100.0),
        ("c", "8", "HARINA LUMIA 5 KG", 10.0, 10.0),
    ], "store string, sku string, name string, bulk_price double, single_price double")
    got = L.cheapest_store_per_line(priced, view).first()
    assert (got["best_store"], got["best_sku"], got["best_unit_price"]) == ("b", "7", 100.0)
    assert close(got["saving"], 40.0)
