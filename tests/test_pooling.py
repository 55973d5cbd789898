"""Pack options read from pages, and sealed cases shared by loose buyers."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

import pytest

from shelfprice.operators.history import price_trend
from shelfprice.operators.lists import current_lists
from shelfprice.operators.pooling import extract_pack_options, group_purchases
from shelfprice.sources.tables import read_table

PAGES = "page_id bigint, store string, url string, fetched_at timestamp_ntz, body string"
LINES = "user_id bigint, store string, sku string, qty int, mode string, added_at timestamp_ntz"
NOW = dt.datetime(2025, 5, 1)


def picker(product, *labels, code="presentacion"):
    attributes = [{"codigo": "color", "opciones": [{"etiqueta": "99 tonos"}]},
                  {"opciones": [{"etiqueta": label} for label in labels], "codigo": code}]
    text = json.dumps({f"#opciones-{product}": {"selector": {"atributos": attributes}}})
    return f'<script type="text/x-selector">{text}</script>'


def card(product, sku):
    return f'<li class="item product-item" data-product-id="{product}" data-product-sku="{sku}"><b>x 500</b>'


def test_pack_options_of_a_page(spark):
    # made-up page: pickers before and after their cards, two for one card, one cut off, one without a card
    body = (
        picker(2, "x 12", "caja 6 x 4", "suelto") + "<ul>" + card(1, "A") + "</li>" + card(2, "B") + card(3, "C") + card(4, "D&amp;E")
        + '<li class="product-item">none</li><li class="other" data-product-id="1">no card</li></ul>'
        + picker(2, "1 un.", "x 12") + picker(3, "x 10")[:-30] + "</script>" + picker(4, "12", code="peso") + picker(9, "x 8")
        + '<script type="text/x-selector">[1, 2]</script><script>{"#opciones-1": 5}</script>'
        + '<script type="text/x-selector">{"#opciones-1": {"selector": null}}</script>'
    )
    rows = [(1, "s", "u", NOW, body), (2, "s", "u", NOW, None), (3, "s", "u", NOW, "")]
    got = extract_pack_options(spark.createDataFrame(rows, PAGES)).orderBy("position").collect()
    assert [tuple(r) for r in got] == [
        (1, 1, "1", "A", [], None), (1, 2, "2", "B", [1, 6, 12], 6), (1, 3, "3", "C", [], None),
        (1, 4, "4", "D&E", [], None), (1, 5, None, None, [], None),
    ]


def shared_out(lines, cards, pages, view):
    """Pieces per line, handed out one product at a time."""
    newest = {}
    for c in cards:
        if c["case_size"]:
            at = (*pages[c["page_id"]][1:], -c["case_size"])
            key = (pages[c["page_id"]][0], c["sku"])
            newest[key] = max(newest.get(key, (at, 0)), (at, c["case_size"]))
    queues = defaultdict(list)
    for line in lines:
        if line["mode"] == "single" and line["sku"] and (line["store"], line["sku"]) in newest:
            queues[line["store"], line["sku"]].append(line)
    out = set()
    for key, queue in queues.items():
        size = newest[key][1]
        cases = sum(line["qty"] for line in queue) // size
        left = cases * size
        loose, bulk = view[key]
        for line in sorted(queue, key=lambda line: (line["added_at"], line["user_id"])):
            pieces = min(left, line["qty"])
            left -= pieces
            if pieces:
                saving = round(pieces * (loose - bulk), 6) if loose and bulk else None
                out.add((*key, line["user_id"], line["qty"], pieces, size, cases, saving))
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_shares_equal_handing_out_one_by_one(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    history, options = read_table(spark, data_dir, "price_history"), read_table(spark, data_dir, "option_pages")
    lines, view = current_lists(read_table(spark, data_dir, "list_actions"), history), price_trend(history)
    pages = {r["page_id"]: (r["store"], r["fetched_at"], r["page_id"]) for r in options.collect()}
    prices = {(r["store"], r["sku"]): (r["single_price"], r["bulk_price"]) for r in view.collect()}
    got = group_purchases(lines, options, view).collect()
    rows = {(*r[:7], None if r["saving"] is None else round(r["saving"], 6)) for r in got}
    assert len(rows) == len(got)
    assert rows == shared_out(lines.collect(), extract_pack_options(options).collect(), pages, prices)


def test_last_one_served_gets_the_rest(spark):
    # made-up lists: 6 + 3 + 4 pieces wanted, cases of 5
    lines = [(3, "s", "A", 4, "single", NOW + dt.timedelta(days=40)), (2, "s", "A", 3, "single", NOW),
             (1, "s", "A", 6, "single", NOW), (4, "s", "A", 50, "bulk", NOW), (5, "s", "B", 4, "single", NOW)]
    body = card(1, "A") + card(2, "B") + picker(1, "x 5", "x 1") + picker(2, "x 5")
    got = group_purchases(
        spark.createDataFrame(lines, LINES), spark.createDataFrame([(1, "s", "u", NOW, body)], PAGES),
        spark.createDataFrame([("s", "A", 10.0, 12.0)], "store string, sku string, single_price double, bulk_price double"),
    ).orderBy("user_id").collect()
    assert [(r["user_id"], r["pieces"], r["n_cases"], r["saving"]) for r in got] == [(1, 6, 2, -12.0), (2, 3, 2, -6.0), (3, 1, 2, -2.0)]
