"""Sketch-based aggregates against exact answers, within their stated error."""

from __future__ import annotations

import math

from oracle import duck
from shelfprice.plans import catalog


def test_approx_distinct_skus_close_to_exact(spark, sf001):
    got = {(r["store"], r["category"]): (r["n_rows"], r["approx_skus"]) for r in catalog.approx_distinct_skus(spark, sf001).collect()}
    exact = duck(sf001).execute(
        "SELECT store, category, count(*), count(DISTINCT nullif(sku, '')) FROM price_history GROUP BY ALL"
    ).fetchall()
    assert len(got) == len(exact)
    for store, category, n_rows, n_skus in exact:
        rows, approx = got[(store, category)]
        assert rows == n_rows
        # HyperLogLog++ at rsd 0.01: allow five standard errors
        assert abs(approx - n_skus) <= max(2, 0.05 * n_skus), (store, category, approx, n_skus)


def test_price_quantiles_within_rank_error(spark, sf001):
    view = catalog._view(spark, sf001).where("bulk_norm IS NOT NULL AND unit IS NOT NULL")
    values = {}
    for r in view.select("category", "unit", "bulk_norm").collect():
        values.setdefault((r["category"], r["unit"]), []).append(r["bulk_norm"])
    got = catalog.price_quantiles(spark, sf001).collect()
    assert len(got) == len(values)
    for r in got:
        xs = sorted(values[(r["category"], r["unit"])])
        n = len(xs)
        assert r["n"] == n
        tol = max(1, math.ceil(n / 10_000))
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * n)
            lo, hi = xs[max(0, target - 1 - tol)], xs[min(n - 1, target - 1 + tol)]
            assert lo <= v <= hi, (r["category"], r["unit"], q, v, lo, hi)
