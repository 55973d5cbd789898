"""Refresh state, category sources, event stamps and the daily run, on hand-made rows."""

from __future__ import annotations

import datetime as dt

import pytest

from shelfprice.operators import lists as L
from shelfprice.sources.tables import read_table

DAY = [dt.datetime(2025, 1, d) for d in range(1, 10)]
STATE = "store string, category string, ordinal int, sample_pages int, refreshed_at timestamp_ntz, last_result string"
BASELINE = "store string, category string, sku string, price double"


def _tuples(rows):
    return sorted((tuple(r) for r in rows.collect()), key=repr)


@pytest.fixture(scope="module")
def snapshot_files(spark, sf0001):
    """Two full snapshots and category files of store s; t has only a full one."""
    lines = [
        ("catalogo_s_completo_20250101_000000.csv", 1, "a", "stale"), ("catalogo_s_completo_20250102_000000.csv", 1, "a", "full a"),
        ("catalogo_s_completo_20250102_000000.csv", 2, "b", "full b"), ("catalogo_t_completo_20250101_000000.csv", 1, "a", "t a"),
        ("rubro_a_s_20241201_000000.csv", 1, "a", "older file"), ("rubro_a_s_20241202_000000.csv", 1, "a", "file"),
        ("rubro_a_s_20241202_000000.csv", 2, "a", "file"),
    ]
    given = read_table(spark, sf0001, "snapshot_rows")
    made = spark.createDataFrame(lines, "file_name string, line_no int, category string, name string")
    return given.limit(0).unionByName(made, allowMissingColumns=True)


def test_events_get_the_prices_in_force(spark):
    hour = lambda day, h: DAY[day] + dt.timedelta(hours=h)
    history = spark.createDataFrame(
        [(1, "s", "x", hour(0, 8), "first", 1.0, None), (2, "s", "x", hour(3, 8), "tie, smaller id", 2.0, 1.0),
         (3, "s", "x", hour(3, 8), "tie", None, 3.0), (4, "s", "x", hour(3, 12), "later", 4.0, 4.0), (5, "t", "x", hour(0, 0), "other store", 5.0, 5.0)],
        "obs_id bigint, store string, sku string, scraped_at timestamp_ntz, name string, bulk_price double, single_price double")
    times = {1: hour(0, 7), 2: hour(0, 8), 3: hour(3, 7), 4: hour(3, 8), 5: hour(3, 11), 6: hour(8, 0)}
    events = spark.createDataFrame([(i, DAY[8], "s", "x", t) for i, t in times.items()] + [(4, DAY[7], "s", "x", times[4]), (9, DAY[8], "s", "y", DAY[8])],
                                   "event_id bigint, received_at timestamp_ntz, store string, sku string, created_at timestamp_ntz")
    got = [(r.event_id, r.hist_obs_id, r.hist_name, r.hist_bulk_price) for r in L.stamp_list_events(events, history).collect()]
    tie = (3, "tie", None)
    assert sorted(got, key=repr) == [
        (1, None, None, None), (2, 1, "first", 1.0), (3, 1, "first", 1.0), (4, *tie), (4, *tie), (5, *tie), (6, 4, "later", 4.0), (9, None, None, None)]
