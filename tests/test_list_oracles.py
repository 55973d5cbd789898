"""List analytics against their DuckDB statements, on two table folders."""

from __future__ import annotations

import pytest

from shelfprice.operators import lists as list_ops
from shelfprice.plans import lists


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_list_update_frequency(spark, request, folder):
    from oracle import assert_same_rows

    data_dir = request.getfixturevalue(folder)
    assert_same_rows(lists.list_update_frequency(spark, data_dir), list_ops.LIST_UPDATE_FREQUENCY_SQL, data_dir)
