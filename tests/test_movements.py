"""The log of list actions against a replay of every event."""

from __future__ import annotations

import datetime as dt

import pytest

from shelfprice.operators.lists import current_lists
from shelfprice.operators.movements import list_movements
from shelfprice.plans import lists as plans
from shelfprice.sources.tables import read_table

COLUMNS = ["event_id", "effect", "old_qty", "old_mode", "new_qty", "new_mode"]


def replayed(events, known):
    """Effect and values around each event, one event at a time."""
    once = {}
    for e in sorted(events, key=lambda e: e["received_at"]):
        once.setdefault(e["event_id"], e)
    items, out = {}, {}
    for e in sorted(once.values(), key=lambda e: (e["created_at"], e["event_id"])):
        item = (e["user_id"], e["store"], e["sku"])
        old = new = items.get(item)
        if item[1:] not in known:
            effect = "unknown"
        elif e["action"] == "add":
            effect, new = "added", (1, "single")
        elif old is None:
            effect = "ignored"
        elif e["action"] == "remove":
            effect, new = "removed", None
        elif e["action"] == "set_qty":
            effect, new = "qty_changed", (max(e["qty"] or 1, 1), old[1])
        else:
            effect, new = "mode_changed", (old[0], e["mode"])
        items[item] = new
        out[e["event_id"]] = (effect, *(old or (None, None)), *(new or (None, None)))
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_movements_equal_a_replay(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    events, history = read_table(spark, data_dir, "list_actions"), read_table(spark, data_dir, "price_history")
    known = {tuple(r) for r in history.select("store", "sku").distinct().collect()}
    got = list_movements(events, history).select(*COLUMNS).collect()
    assert len(got) == len({r["event_id"] for r in got})
    assert {r[0]: tuple(r[1:]) for r in got} == replayed(events.collect(), known)


def test_last_values_are_the_current_lists(spark, sf001):
    events, history = read_table(spark, sf001, "list_actions"), read_table(spark, sf001, "price_history")
    last = {}
    for r in sorted(list_movements(events, history).collect(), key=lambda r: (r["created_at"], r["event_id"])):
        last[r["user_id"], r["store"], r["sku"]] = (r["new_qty"], r["new_mode"])
    listed = {tuple(r[:3]): (r["qty"], r["mode"]) for r in current_lists(events, history).collect()}
    assert {item: v for item, v in last.items() if v[0] is not None} == listed


def test_changes_while_unlisted_leave_no_trace(spark):
    # made-up actions, weeks apart and in no order of arrival
    steps = [("set_qty", 7, None), ("add", 1, "single"), ("set_mode", None, None), ("set_qty", -2, None),
             ("remove", None, None), ("set_mode", None, "bulk"), ("add", 1, "single"), ("set_mode", None, "bulk")]
    start = dt.datetime(2025, 3, 1)
    events = [(i, 1, "s", "1", action, qty, mode, start + dt.timedelta(days=9 * i), start + dt.timedelta(days=300 - i))
              for i, (action, qty, mode) in enumerate(steps)]
    table = spark.createDataFrame(events, (
        "event_id bigint, user_id bigint, store string, sku string, action string, qty int, mode string, "
        "created_at timestamp_ntz, received_at timestamp_ntz"))
    got = list_movements(table, spark.createDataFrame([("s", "1")], "store string, sku string")).orderBy("event_id")
    assert [tuple(r)[5:] for r in got.collect()] == [
        ("ignored", None, None, None, None), ("added", None, None, 1, "single"), ("mode_changed", 1, "single", 1, None),
        ("qty_changed", 1, None, 1, None), ("removed", 1, None, None, None), ("ignored", None, None, None, None),
        ("added", None, None, 1, "single"), ("mode_changed", 1, "single", 1, "bulk"),
    ]


def test_failed_actions_are_also_logged_apart(spark, sf0001, tmp_path):
    moves = plans.list_movements(spark, sf0001, str(tmp_path))
    errors = spark.read.parquet(f"{tmp_path}/list_errors/version=1")
    assert errors.count() == moves.where("effect in ('unknown', 'ignored')").count()
    assert {r[0] for r in errors.select("effect").distinct().collect()} <= {"unknown", "ignored"}
