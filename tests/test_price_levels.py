"""Store price levels against a dense least-squares solution."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pytest

from shelfprice.operators.price_levels import store_price_levels
from shelfprice.sources.tables import read_table

SCHEMA = "sighting_id bigint, barcode bigint, store string, bulk_price double, seen_at timestamp_ntz"


def solved(rows):
    """Levels from the full matrix of store and barcode effects, month by month."""
    newest = {}
    for r in sorted(rows, key=lambda r: (r["seen_at"], r["sighting_id"])):
        if r["barcode"] is not None and r["bulk_price"] and 0 < r["bulk_price"] < math.inf:
            newest[r["seen_at"].date().replace(day=1), r["store"], r["barcode"]] = math.log(r["bulk_price"])
    months = defaultdict(list)
    for (month, store, barcode), price in newest.items():
        months[month].append((store, barcode, price))
    out = {}
    for month, prices in months.items():
        stores, barcodes = sorted({p[0] for p in prices}), sorted({p[1] for p in prices})
        matrix = np.zeros((len(prices), len(stores) + len(barcodes)))
        group = {s: s for s in stores}
        sellers = defaultdict(set)
        for i, (store, barcode, _) in enumerate(prices):
            matrix[i, stores.index(store)] = matrix[i, len(stores) + barcodes.index(barcode)] = 1
            sellers[barcode].add(store)
        for linked in sellers.values():
            names = {group[s] for s in linked}
            group = {s: min(names) if g in names else g for s, g in group.items()}
        effects = np.linalg.lstsq(matrix, np.array([p[2] for p in prices]), rcond=None)[0][:len(stores)]
        for i, store in enumerate(stores):
            centre = np.mean([effects[j] for j, s in enumerate(stores) if group[s] == group[store]])
            own = [b for s, b, _ in prices if s == store]
            out[month, store] = (
                100 * math.exp(effects[i] - centre), len(own), sum(len(sellers[b]) > 1 for b in own), group[store])
    return out


def check(got, want):
    assert len(got) == len(want)
    for r in got:
        level, *rest = want[r["month"], r["store"]]
        assert r["price_level"] == pytest.approx(level, rel=1e-8)
        assert [r["n_products"], r["n_shared"], r["link_group"]] == rest


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_levels_equal_the_dense_solution(spark, folder, request):
    sightings = read_table(spark, request.getfixturevalue(folder), "market_prices")
    check(store_price_levels(sightings).collect(), solved(sightings.collect()))


def test_chains_islands_and_unusable_prices(spark):
    # made-up prices: a long chain of stores, a pair apart from it, a store with products of its own
    noise = np.random.default_rng(7)
    day = dt.datetime(2025, 2, 3)
    rows = [(i, i // 2, f"chain-{(i + 1) // 2:02}", float(noise.uniform(50, 150)), day) for i in range(24)]
    rows += [(100, 900, "pair-a", 10.0, day), (101, 900, "pair-b", 40.0, day), (102, 901, "alone", 5.0, day),
             (103, 900, "chain-00", math.nan, day), (104, 900, "chain-00", math.inf, day), (105, None, "chain-00", 3.0, day),
             (106, 900, "pair-a", 20.0, day + dt.timedelta(days=40)), (107, 900, "pair-b", 0.0, day + dt.timedelta(days=40))]
    table = spark.createDataFrame(rows, SCHEMA)
    got = store_price_levels(table).collect()
    check(got, solved(table.collect()))
    level = {(r["month"].month, r["store"]): r["price_level"] for r in got}
    assert (level[2, "pair-a"], level[2, "pair-b"], level[2, "alone"]) == pytest.approx((50, 200, 100))
    assert level[3, "pair-a"] == 100


def test_no_prices_no_levels(spark):
    assert store_price_levels(spark.createDataFrame([], SCHEMA)).count() == 0
