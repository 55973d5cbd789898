"""Jobs that join shopping lists, searches and prices, against plain versions. Rows are made up for the tests, or from the given tables."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import date, datetime

import pytest

from shelfprice.functions.text import fold
from shelfprice.operators.cost_of_living import cost_of_living_index
from shelfprice.operators.history import price_trend
from shelfprice.operators.lists import current_lists
from shelfprice.operators.substitutes import substitute_unpriced_items
from shelfprice.sources.tables import read_table

HISTORY = "obs_id long, store string, sku string, single_price double, scraped_at timestamp_ntz"


def plain_index(lines: list, history: list) -> dict:
    """Every month's prices looked up anew for every product."""
    result = {}
    for store in {r.store for r in lines}:
        basket = defaultdict(int)
        for line in lines:
            if line.store == store:
                basket[line.sku] += line.qty
        rows = sorted((r for r in history if r.store == store), key=lambda r: (r.scraped_at, r.obs_id))
        before = index = None
        for month in sorted({(r.scraped_at.year, r.scraped_at.month) for r in rows}):
            prices = {}
            for r in rows:
                if r.sku in basket and r.single_price and 0 < r.single_price < math.inf and (r.scraped_at.year, r.scraped_at.month) <= month:
                    prices[r.sku] = r.single_price
            if not prices:
                continue
            index = 100.0 if before is None else index * sum(basket[s] * prices[s] for s in before) / sum(basket[s] * before[s] for s in before)
            before = prices
            result[store, date(*month, 1)] = (len(prices), sum(basket[s] * p for s, p in prices.items()), index)
    return result


def assert_index(got, lines, history):
    want = plain_index(lines, history)
    assert {(r.store, r.month): r.n_items for r in got} == {key: value[0] for key, value in want.items()}
    for r in got:
        assert (r.basket_cost, r.price_index) == pytest.approx(want[r.store, r.month][1:], rel=1e-9)


def test_new_products_do_not_move_the_index(spark):
    day = lambda month, n=5: datetime(2025, month, n)
    rows = [
        (1, "s", "a", 10.0, day(2)), (2, "s", "b", None, day(1)), (3, "s", "b", 50.0, day(3)), (4, "s", "a", 11.0, day(4)), (5, "s", "a", 12.0, day(4)),
        (6, "s", "a", 0.0, day(4, 9)), (7, "s", "other", 1.0, day(5)), (8, "s", "a", float("inf"), day(7)), (9, "t", "a", 1.0, day(1)),
    ]
    history = spark.createDataFrame(rows, HISTORY)
    lines = spark.createDataFrame([("s", "a", 1), ("s", "a", 1), ("s", "b", 3), ("s", "never", 9)], "store string, sku string, qty int")
    got = cost_of_living_index(lines, history).orderBy("month").collect()
    assert [(r.month.month, r.n_items, r.basket_cost) for r in got] == [(2, 1, 20.0), (3, 2, 170.0), (4, 2, 174.0), (5, 2, 174.0), (7, 2, 174.0)]
    assert [r.price_index for r in got] == pytest.approx([100, 100, 100 * 174 / 170, 100 * 174 / 170, 100 * 174 / 170])
    assert_index(got, lines.collect(), history.collect())


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_index_and_substitutes_of_the_given_tables(spark, folder, request):
    folder = request.getfixturevalue(folder)
    history = read_table(spark, folder, "price_history")
    lines = current_lists(read_table(spark, folder, "list_actions"), history)
    assert_index(cost_of_living_index(lines, history).collect(), lines.collect(), history.select(*(c.split()[0] for c in HISTORY.split(", "))).collect())
    view = price_trend(history)
    got = substitute_unpriced_items(lines, view)
    rows = view.withColumn("folded", fold("name")).collect()
    assert sorted(map(tuple, got.collect()), key=str) == plain_substitutes(lines.collect(), rows)


def plain_substitutes(lines: list, view: list) -> list[tuple]:
    """Every listed product compared with all candidates."""
    users, result = defaultdict(set), []
    for line in lines:
        users[line.store, line.sku].add(line.user_id)
    for item in view:
        if (item.store, item.sku) not in users or item.bulk_price or item.single_price:
            continue
        best = (0.0, "", (None,) * 5)
        for r in view:
            if r.store == item.store and r.category == item.category and r.category is not None and r.sku and (r.bulk_price or r.single_price):
                a, b = set((item.folded or "").split()), set((r.folded or "").split())
                similarity = len(a & b) / len(a | b) if a & b else 0
                if similarity > best[0] or 0 < similarity == best[0] and r.sku < best[1]:
                    best = similarity, r.sku, (r.sku, r.name, similarity, r.bulk_price, r.single_price)
        result.append((item.store, item.sku, item.name, len(users[item.store, item.sku]), *best[2]))
    return sorted(result, key=str)


def test_substitutes_of_made_up_names(spark):
    names = ["x y rare", "X  common Ñ", "common n x", "common", "other words", None, "rare"]
    view = [("s", str(k), name, "c", 1.0 if k % 3 else None, None) for k, name in enumerate(names * 4)] + [("s", "", "x y rare", "c", 1.0, None), ("s", "n", "x", None, None, 0.0)]
    view = spark.createDataFrame(view, "store string, sku string, name string, category string, bulk_price double, single_price double")
    lines = spark.createDataFrame([("s", r.sku, u) for r in view.collect() for u in (1, 1, 2)], "store string, sku string, user_id long")
    got = sorted(map(tuple, substitute_unpriced_items(lines, view).collect()), key=str)
    assert got == plain_substitutes(lines.collect(), view.withColumn("folded", fold("name")).collect())
    assert ("s", "0", "x y rare", 2, "14", "x y rare", 1.0, 1.0, None) in got
