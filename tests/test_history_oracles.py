"""History and catalog jobs against their DuckDB statements, on two table folders."""

from __future__ import annotations

import pytest

from shelfprice.operators import catalog as catalog_ops
from shelfprice.operators import history as history_ops
from shelfprice.operators import quality as quality_ops
from shelfprice.plans import catalog, history

CASES = [
    (history.price_trend, history_ops.LATEST_PRICE_WITH_TREND_SQL),
    (history.history_dedup, history_ops.DEDUPLICATED_HISTORY_SQL),
    (history.price_trend_dedup, history_ops.DEDUPLICATED_TREND_SQL),
    (history.trend_as_of, history_ops.TREND_AS_OF_MEDIAN_LOAD_SQL),
    (history.price_change_events, history_ops.PRICE_MOVES_SQL),
    (history.history_lookup_category_day, history_ops.CATEGORY_DAY_ROWS_SQL),
    (history.normalization_coverage, quality_ops.UNIT_COVERAGE_SQL),
    (catalog.filter_catalog, catalog_ops.PRICED_CATEGORY_ROWS_SQL),
    (catalog.browse_catalog, catalog_ops.DEFAULT_BROWSING_PAGE_SQL),
    (catalog.category_facets, catalog_ops.CATEGORY_FACETS_SQL),
    (catalog.price_extremes, catalog_ops.PRICE_EXTREMES_SQL),
    (catalog.stock_availability, catalog_ops.STOCK_AVAILABILITY_SQL),
    (catalog.trend_coverage, catalog_ops.TREND_COVERAGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    from oracle import assert_same_rows

    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), sql, data_dir)
