"""Price analytics for wholesale grocery catalogs, as Spark DataFrame jobs.

The package turns landed shop pages and catalog snapshot files into product
tables, reads pack sizes from product names to compare prices per kilogram,
litre, item, metre or sheet, keeps a price history with trends, decides which
categories need a refresh, audits extraction quality, searches catalogs with
typo tolerance and prices shopping lists.

Layout:

* ``functions``  Column expressions (text folding, money, pack sizes) and the
  small per-page HTML helper used inside ``mapInArrow``.
* ``sources``    Readers and writers: tables, snapshot files, landed pages.
* ``operators``  DataFrame -> DataFrame jobs, composable with ``transform``.
* ``plans``      End-to-end jobs of ``(spark, data_dir)`` over a folder of tables.
* ``streaming``  Structured Streaming versions of the incremental jobs.
"""

import sys as _sys

from .functions.workers import ship_by_value as _ship_by_value

__all__ = ["functions", "sources", "operators", "plans", "streaming"]

# Python helpers used inside tasks (HTML reading, search distances, stream
# state) travel with the tasks, so executors need no installed copy.
_ship_by_value(_sys.modules[__name__])
