"""Shared demand figures: counted once, never from too few people."""

from __future__ import annotations

from collections import defaultdict

from shelfprice.operators.demand import anonymous_demand
from shelfprice.operators.history import price_trend
from shelfprice.operators.lists import current_lists
from shelfprice.sources.tables import read_table


def counted(lines, category_of, fewest):
    """The report's rows, level by level in plain Python."""
    left, out = list(lines), set()
    for level in ("product", "category", "store"):
        groups = defaultdict(list)
        for line in left:
            category = category_of[line["store"], line["sku"]]
            if level == "product":
                groups[line["store"], category, line["sku"]].append(line)
            elif level == "store":
                groups[line["store"], None, None].append(line)
            elif category is not None:
                groups[line["store"], category, None].append(line)
        for key, group in groups.items():
            users = {line["user_id"] for line in group}
            if len(users) >= fewest:
                bulk = sum(line["mode"] == "bulk" for line in group)
                out.add((level, *key, len(users), len(group), bulk, sum(line["qty"] for line in group)))
                left = [line for line in left if line not in group]
    return out


def test_report_equals_plain_counting(spark, sf001):
    history = read_table(spark, sf001, "price_history")
    lines, view = current_lists(read_table(spark, sf001, "list_actions"), history), price_trend(history)
    category_of = {(r["store"], r["sku"]): r["category"] for r in view.collect()}
    for fewest in (2, 5, 20):
        got = [tuple(r) for r in anonymous_demand(lines, view, fewest).collect()]
        assert len(got) == len(set(got))
        assert set(got) == counted(lines.collect(), category_of, fewest)


def test_lines_without_category_count_for_the_store(spark):
    # made-up lines: one popular product, rare ones with and without a category
    lines = [(u, "s", "hit", 2, "bulk") for u in range(5)]
    lines += [(u, "s", f"rare-{u}", 1, "single") for u in range(5)]
    lines += [(u, "s", f"bare-{u}", 3, "single") for u in range(6)]
    lines += [(1, "t", "hit", 1, "single")]
    view = [("s", "hit", "a"), ("t", "hit", "a")]
    view += [("s", f"rare-{u}", "a") for u in range(5)] + [("s", f"bare-{u}", None) for u in range(6)]
    report = anonymous_demand(
        spark.createDataFrame(lines, "user_id bigint, store string, sku string, qty int, mode string"),
        spark.createDataFrame(view, "store string, sku string, category string"),
    )
    assert {tuple(r) for r in report.collect()} == {
        ("product", "s", "a", "hit", 5, 5, 5, 10), ("category", "s", "a", None, 5, 5, 0, 5),
        ("store", "s", None, None, 6, 6, 0, 18),
    }
