"""Cross-store matching and deals, against brute force on built rows and the tables."""

from __future__ import annotations

import collections
import datetime as dt
import itertools

import numpy as np

from shelfprice.operators import history as H
from shelfprice.operators import matching as M
from shelfprice.sources.tables import read_table

HIST_SCHEMA = (
    "obs_id bigint, store string, sku string, name string, bulk_price double, single_price double, "
    "scraped_at timestamp_ntz"
)


def _history(spark, rows):
    t = dt.datetime(2025, 2, 1)
    return spark.createDataFrame(
        [(i, s, k, n, b, None, t + dt.timedelta(hours=i)) for i, (s, k, n, b) in enumerate(rows)], HIST_SCHEMA
    )


def _grams(s: str) -> set[str]:
    return {s[i:i + 3] for i in range(max(len(s) - 2, 1))}


def brute_clusters(items) -> dict[str, str]:
    """Union-find over every pair of one block whose trigram Jaccard reaches the threshold."""
    parent = {i: i for i in items.item}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    blocks = collections.defaultdict(list)
    for r in items.itertuples():
        if r.match_name:
            qty = None if r.base_qty != r.base_qty else r.base_qty
            blocks[(r.match_name.split(" ")[0], r.unit, qty)].append(r)
    for members in blocks.values():
        for a, b in itertools.combinations(members, 2):
            ga, gb = _grams(a.match_name), _grams(b.match_name)
            if len(ga & gb) / len(ga | gb) >= M.THRESHOLD:
                parent[find(a.item)] = find(b.item)
    return {i: find(i) for i in items.item}


def same_cluster_pairs(assign: dict) -> set:
    groups = collections.defaultdict(list)
    for k, v in assign.items():
        groups[v].append(k)
    return {tuple(sorted(p)) for g in groups.values() for p in itertools.combinations(sorted(g), 2)}


def spark_assignment(matched) -> dict:
    pdf = matched.toPandas()
    keys = pdf.store + M.SEP + pdf.sku + M.SEP + pdf.match_name
    return dict(zip(keys, pdf.match_id))


def test_matching_built_rows(spark):
    # made-up products for the test: case, blanks, accents and marketing tails differ by store
    rows = [
        ("a", "1", "HARINA LUMIA FRUTILLA 400 GR", 100.0),
        ("b", "9", "harina  lumia frutilla 400 gr ", 120.0),
        ("c", "", "Harina Lumia Frutilla 400 Gr - PRODUCTO DE ORIGEN NACIONAL", 130.0),
        ("a", "2", "HARINA LUMIA INTEGRAL 400 GR", 100.0),
        ("b", "3", "HARINA LUMIA FRUTILLA 1 KG", 200.0),
        ("a", "4", "POLENTA SOL DE ABRIL SABOR LIMON", 50.0),
        ("b", "5", "CACAO SOL DE ABRIL SABOR LIMON", 50.0),
        ("a", "6", "", 10.0),
        ("b", "7", "", 10.0),
        ("c", "", "CAFÉ PAMPILLA INTEGRAL 1,5 KG", 300.0),
        ("c", "", "cafe pampilla integral 1,5 kg", 310.0),
    ]
    matched = M.match_products(_history(spark, rows))
    got = {(r["store"], r["sku"], r["match_name"]): r for r in matched.collect()}
    assert len(got) == 10
    flour = {got[k]["match_id"] for k in got if k[2] == "harina lumia frutilla 400 gr"}
    assert len(flour) == 1 and got[("a", "1", "harina lumia frutilla 400 gr")]["n_stores"] == 3
    others = [got[("a", "2", "harina lumia integral 400 gr")], got[("b", "3", "harina lumia frutilla 1 kg")]]
    assert all(o["match_id"] not in flour and o["cluster_size"] == 1 for o in others)
    assert got[("a", "4", "polenta sol de abril sabor limon")]["match_id"] != got[("b", "5", "cacao sol de abril sabor limon")]["match_id"]
    assert got[("a", "6", "")]["match_id"] != got[("b", "7", "")]["match_id"]
    # the two spellings of one product in one store fold to one item with the latest row's name
    coffee = got[("c", "", "cafe pampilla integral 1,5 kg")]
    assert coffee["name"] == "cafe pampilla integral 1,5 kg" and coffee["cluster_size"] == 1


def test_matching_equals_brute_force(spark, sf001):
    history = read_table(spark, sf001, "price_history")
    items = M.product_items(history).toPandas()
    want = same_cluster_pairs(brute_clusters(items))
    got = same_cluster_pairs(spark_assignment(M.match_products(history)))
    assert got == want


def test_connected_components_chain(spark):
    links = spark.createDataFrame([(f"n{i:02d}", f"n{i + 1:02d}") for i in range(20)] + [("x", "y")], "src string, dst string")
    labels = {r["node"]: r["label"] for r in M.connected_components(links).collect()}
    assert {labels[f"n{i:02d}"] for i in range(21)} == {"n00"}
    assert labels["x"] == labels["y"] == "x"


def brute_deals(matched, discount: float):
    pdf = matched.toPandas()
    pdf = pdf[pdf.bulk_price > 0]
    best = pdf.groupby(["match_id", "store"]).bulk_price.min().reset_index()
    out = set()
    for mid, g in best.groupby("match_id"):
        for r in g.itertuples():
            rest = g[g.store != r.store].bulk_price.to_numpy()
            if len(rest) >= 1:
                med = float(np.median(rest))
                if r.bulk_price <= med * (1 - discount):
                    out.add((mid, r.store, round(r.bulk_price, 6), round(med, 6)))
    return out


def test_deals_built_rows(spark):
    # made-up prices for the test: one store far below the rest, ties, zero and null prices
    rows = [
        ("a", "1", "ACEITE GIRASOL 1,5 LT", 50.0), ("b", "2", "aceite girasol 1,5 lt", 100.0),
        ("c", "3", "Aceite Girasol 1,5 Lt", 110.0), ("d", "4", "ACEITE GIRASOL 1,5 LT", 100.0),
        ("e", "5", "ACEITE GIRASOL 1,5 LT", 0.0), ("f", "6", "ACEITE GIRASOL 1,5 LT", None),
        ("a", "7", "YERBA NORVIA 1 KG", 100.0), ("b", "8", "YERBA NORVIA 1 KG", 100.0),
    ]
    matched = M.match_products(_history(spark, rows))
    deals = M.cross_store_deals(matched, discount=0.3).collect()
    assert [(d["store"], d["bulk_price"], d["others_median"], d["n_other_stores"]) for d in deals] == [("a", 50.0, 100.0, 3)]
    assert abs(deals[0]["discount"] - 0.5) < 1e-12


def test_deals_equal_brute_force(spark, sf001):
    matched = M.match_products(read_table(spark, sf001, "price_history")).cache()
    got = {
        (r["match_id"], r["store"], round(r["bulk_price"], 6), round(r["others_median"], 6))
        for r in M.cross_store_deals(matched, discount=0.1).collect()
    }
    assert got == brute_deals(matched, 0.1)


def brute_dispersion(matched):
    pdf = matched.toPandas()
    pdf = pdf[pdf.bulk_price > 0]
    best = pdf.groupby(["match_id", "store"]).bulk_price.min().reset_index()
    out = {}
    for mid, g in best.groupby("match_id"):
        p = g.bulk_price.to_numpy()
        if len(p) >= 2:
            out[mid] = (len(p), p.min(), float(np.median(p)), p.max(), p.std() / p.mean())
    return out


def test_dispersion_built_rows(spark):
    # made-up prices for the test: a store listing the product twice, a zero and a null price
    rows = [
        ("a", "1", "ACEITE GIRASOL 1,5 LT", 50.0), ("a", "9", "Aceite Girasol 1,5 Lt", 80.0),
        ("b", "2", "aceite girasol 1,5 lt", 100.0), ("c", "3", "ACEITE GIRASOL 1,5 LT", 150.0),
        ("d", "4", "ACEITE GIRASOL 1,5 LT", 0.0), ("e", "5", "ACEITE GIRASOL 1,5 LT", None),
        ("a", "7", "YERBA NORVIA 1 KG", 100.0),
    ]
    got = M.price_dispersion(M.match_products(_history(spark, rows))).collect()
    assert len(got) == 1
    r = got[0]
    assert (r["n_stores"], r["min_price"], r["median_price"], r["max_price"], r["max_over_min"]) == (3, 50.0, 100.0, 150.0, 3.0)
    assert abs(r["coef_variation"] - float(np.std([50.0, 100.0, 150.0]) / 100.0)) < 1e-12


def test_dispersion_equal_brute_force(spark, sf001):
    matched = M.match_products(read_table(spark, sf001, "price_history")).cache()
    got = {r["match_id"]: r for r in M.price_dispersion(matched).collect()}
    want = brute_dispersion(matched)
    assert set(got) == set(want)
    for mid, (n, lo, med, hi, cv) in want.items():
        r = got[mid]
        assert r["n_stores"] == n
        assert np.allclose([r["min_price"], r["median_price"], r["max_price"], r["coef_variation"]], [lo, med, hi, cv])


def test_lookup_semi_join(spark):
    # made-up history rows for the test, with a hot empty-SKU key
    rows = [("s", "A", "x", 1.0), ("s", "a", "y", 1.0), ("s", "", "z", 1.0), ("s", "", "w", 1.0), ("t", "A", "v", 1.0)]
    hist = _history(spark, rows)
    requests = spark.createDataFrame([("s", "A"), ("s", "A"), ("s", ""), ("q", "none"), ("s", " A")], "store string, sku string")
    got = sorted(r["obs_id"] for r in H.history_lookup_sku(hist, requests).collect())
    assert got == [0, 2, 3]
