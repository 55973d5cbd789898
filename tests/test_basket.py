"""Best single store for a whole list: built rows and brute force over the tables."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from shelfprice.operators import history as H
from shelfprice.operators import lists as L
from shelfprice.sources.tables import read_table

PRICED = "user_id bigint, store string, sku string, name string, qty int, mode string, unit_price double, subtotal double"
VIEW = "store string, sku string, name string, bulk_price double, single_price double"


def test_best_store_built_rows(spark):
    # made-up lists and offers for the test: a cheap store that lacks a line,
    # an offer with no price, a name that cleans to nothing and a user nobody serves
    priced = spark.createDataFrame([
        (1, "a", "1", "HARINA LUMIA 1 KG", 2, "single", 120.0, 240.0),
        (1, "a", "2", "YERBA NORVIA 1 KG", 1, "bulk", 300.0, 300.0),
        (2, "a", "1", "HARINA LUMIA 1 KG", 1, "bulk", 100.0, 100.0),
        (2, "a", "9", "   ", 1, "bulk", None, None),
        (3, "z", "5", "AZUCAR SOLA 1 KG", 1, "bulk", 50.0, 50.0),
    ], PRICED)
    view = spark.createDataFrame([
        ("a", "1", "HARINA LUMIA 1 KG", 100.0, 120.0),
        ("a", "2", "YERBA NORVIA 1 KG", 300.0, 320.0),
        ("b", "7", "harina  lumia 1 kg", 90.0, 100.0),
        ("b", "8", "YERBA NORVIA 1 KG", 280.0, None),
        ("c", "3", "HARINA LUMIA 1 KG", 10.0, 10.0),
        ("d", "4", "YERBA NORVIA 1 KG", 0.0, None),
    ], VIEW)
    got = {r["user_id"]: r for r in L.basket_best_store(priced, view).collect()}
    u1 = got[1]
    assert (u1["best_store"], u1["n_lines"], u1["n_carried"], u1["n_missing"]) == ("b", 2, 2, 0)
    assert math.isclose(u1["best_total"], 480.0) and math.isclose(u1["saving"], 60.0)
    u2 = got[2]
    assert (u2["best_store"], u2["n_carried"], u2["n_missing"], u2["best_total"], u2["saving"]) == ("c", 1, 1, 10.0, None)
    u3 = got[3]
    assert (u3["best_store"], u3["n_carried"], u3["n_missing"], u3["best_total"]) == (None, 0, 1, None)


def brute_best(lines, offers):
    """Try every store for every user; rank by lines carried, total, store."""
    best_offer = {}
    for o in offers.itertuples():
        for mode, price in (("bulk", o.as_bulk), ("single", o.as_single)):
            if price == price and price is not None:
                k = (o.key, o.store, mode)
                best_offer[k] = min(best_offer.get(k, math.inf), price)
    stores = sorted(set(offers.store))
    out = {}
    for uid, g in lines.groupby("user_id"):
        ranked = []
        for s in stores:
            n, total = 0, 0.0
            for ln in g.itertuples():
                p = best_offer.get((ln.key, s, "bulk" if ln.mode == "bulk" else "single"))
                if ln.key and p is not None:
                    n, total = n + 1, total + p * ln.qty
            if n:
                ranked.append((-n, total, s))
        out[uid] = (len(g), min(ranked)[2] if ranked else None, -min(ranked)[0] if ranked else 0,
                    min(ranked)[1] if ranked else None)
    return out


def test_best_store_equal_brute_force(spark, sf001):
    history = read_table(spark, sf001, "price_history")
    view = H.price_trend(history).cache()
    priced = L.price_basket(L.current_lists(read_table(spark, sf001, "list_actions"), history), view).cache()
    lines = priced.withColumn("key", L.product_key(F.col("name"))).toPandas()
    offers = L.keyed_offers(view).toPandas().rename(columns={"_key": "key", "_as_bulk": "as_bulk", "_as_single": "as_single"})
    want = brute_best(lines, offers)
    got = {r["user_id"]: r for r in L.basket_best_store(priced, view).collect()}
    assert set(got) == set(want)
    for uid, (n, store, carried, total) in want.items():
        r = got[uid]
        assert (r["n_lines"], r["best_store"], r["n_carried"]) == (n, store, carried), uid
        assert (r["best_total"] is None) == (total is None)
        if total is not None:
            assert math.isclose(r["best_total"], total, rel_tol=1e-9)
