"""Looking back, ahead and adding up along a key's rows in time.

A plain window puts all rows of a key into one task, which is slow when one
product or item holds a large part of the table. Here every key is cut into
time slices: windows run within a slice, and what a row needs from other slices
comes from a table of one row per key and slice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLICE = "week"


def nearest_values(rows: DataFrame, key: list[str], order: list[str], values: dict[str, F.Column],
                   after: bool = False, slice_by: str | None = SLICE) -> DataFrame:
    """Each row with, per name in ``values``, that column's nearest non-null value among its key's earlier rows.

    ``order`` sorts a key's rows without ties; its first column is a timestamp.
    With ``after``, later rows count instead of earlier ones. Without ``slice_by``
    all rows of a key stay together, for keys that never hold a large part of the table.
    """
    here = {name: f"_{name}_here" for name in values}
    if slice_by is None:
        in_order, step = Window.partitionBy(*key).orderBy(*order), "lead" if after else "lag"
        found = [F.expr(f"{step}({h}) ignore nulls").over(in_order).alias(n) for n, h in here.items()]
        return rows.withColumns({here[n]: v for n, v in values.items()}).select(*rows.columns, *found)
    cut = rows.withColumn("_slice", F.date_trunc(slice_by, order[0])).withColumns({here[n]: v for n, v in values.items()})
    direction, outermost = (F.desc, F.min_by) if after else (F.asc, F.max_by)

    def nearest(column: str, partition: list[str], by: list[str]) -> F.Column:
        passed = Window.partitionBy(*partition).orderBy(*[direction(c) for c in by])
        return F.last(column, ignorenulls=True).over(passed.rowsBetween(Window.unboundedPreceding, -1))

    edges = cut.groupBy(*key, "_slice").agg(
        *[outermost(h, F.when(F.col(h).isNotNull(), F.struct(*order))).alias(h) for h in here.values()]
    )
    carried = edges.select(*key, "_slice", *[nearest(h, key, ["_slice"]).alias(f"_{n}_carried") for n, h in here.items()])
    near = cut.withColumns({f"_{n}_near": nearest(h, [*key, "_slice"], order) for n, h in here.items()})
    found = [F.coalesce(f"_{n}_near", f"_{n}_carried").alias(n) for n in values]
    return near.join(carried, [*key, "_slice"], "left").select(*rows.columns, *found)


def total_before(rows: DataFrame, key: list[str], order: list[str], amount: str, name: str,
                 slice_by: str = SLICE) -> DataFrame:
    """Each row with the sum of ``amount`` over its key's earlier rows as ``name`` (0 for the first)."""
    cut = rows.withColumn("_slice", F.date_trunc(slice_by, order[0]))

    def earlier(column: str, partition: list[str], by: list[str]) -> F.Column:
        passed = Window.partitionBy(*partition).orderBy(*by).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(column).over(passed), F.lit(0))

    sums = cut.groupBy(*key, "_slice").agg(F.sum(amount).alias("_sum"))
    carried = sums.select(*key, "_slice", earlier("_sum", key, ["_slice"]).alias("_carried"))
    near = cut.withColumn("_near", earlier(amount, [*key, "_slice"], order))
    return near.join(carried, [*key, "_slice"]).select(*rows.columns, (F.col("_near") + F.col("_carried")).alias(name))
