"""Shopping lists: folding list events, pricing baskets, stamping events.

List state is three last-writer-wins registers per (user, store, SKU):
presence (last add or remove), quantity (last add or set_qty) and mode
(last add or set_mode), each ordered by device time then event id. Every
register is a ``max_by`` aggregate, so folding is one partially aggregated
``groupBy``, independent of arrival order, batching and redelivery (a
repeated event has the same ordering key and value).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import dotted_amount
from .matching import clean_name

LIST_KEY = ["user_id", "store", "sku"]
LIST_COLUMNS = ["user_id", "store", "sku", "qty", "mode", "added_at", "updated_at"]
REGISTER_COLUMNS = LIST_KEY + [
    "presence", "presence_at", "qty_reg", "qty_at", "mode_reg", "mode_at", "added_at", "updated_at",
]


def known_products(history: DataFrame) -> DataFrame:
    """Distinct (store, sku) pairs ever observed (partial aggregation per task)."""
    return history.select("store", "sku").distinct()


def list_registers(events: DataFrame) -> DataFrame:
    """Fold events into the per-item registers (mergeable with ``merge_registers``)."""
    action = F.col("action")
    at = F.struct("created_at", "event_id")
    is_pres = action.isin("add", "remove")
    is_qty = action.isin("add", "set_qty")
    is_mode = action.isin("add", "set_mode")
    qty = F.when(action == "add", F.lit(1)).otherwise(
        F.when(F.col("qty").isNull() | (F.col("qty") < 1), F.lit(1)).otherwise(F.col("qty"))
    )
    mode = F.when(action == "add", F.lit("single")).otherwise(F.col("mode"))
    return events.groupBy(*LIST_KEY).agg(
        F.max_by(F.when(is_pres, action == "add"), F.when(is_pres, at)).alias("presence"),
        F.max(F.when(is_pres, at)).alias("presence_at"),
        F.max_by(F.when(is_qty, qty), F.when(is_qty, at)).alias("qty_reg"),
        F.max(F.when(is_qty, at)).alias("qty_at"),
        F.max_by(F.when(is_mode, mode), F.when(is_mode, at)).alias("mode_reg"),
        F.max(F.when(is_mode, at)).alias("mode_at"),
        F.max(F.when(action == "add", F.col("created_at"))).alias("added_at"),
        F.max("created_at").alias("updated_at"),
    )


def merge_registers(a: DataFrame, b: DataFrame) -> DataFrame:
    """Merge two register tables: each register keeps its latest write."""
    u = a.select(*REGISTER_COLUMNS).unionByName(b.select(*REGISTER_COLUMNS))
    return u.groupBy(*LIST_KEY).agg(
        F.max_by("presence", "presence_at").alias("presence"), F.max("presence_at").alias("presence_at"),
        F.max_by("qty_reg", "qty_at").alias("qty_reg"), F.max("qty_at").alias("qty_at"),
        F.max_by("mode_reg", "mode_at").alias("mode_reg"), F.max("mode_at").alias("mode_at"),
        F.max("added_at").alias("added_at"), F.max("updated_at").alias("updated_at"),
    )


def lists_from_registers(registers: DataFrame) -> DataFrame:
    """Present items only, with quantity and mode."""
    return registers.where(F.coalesce("presence", F.lit(False))).select(
        *LIST_KEY, F.col("qty_reg").cast("int").alias("qty"), F.col("mode_reg").alias("mode"), "added_at", "updated_at"
    )


def current_lists(events: DataFrame, history: DataFrame) -> DataFrame:
    """Each user's present list; events for products never seen are dropped."""
    known = events.join(known_products(history), ["store", "sku"], "left_semi")
    return lists_from_registers(list_registers(known))


def _present(c: str) -> F.Column:
    return F.when(F.col(c) != 0, F.col(c))


def price_basket(lines: DataFrame, view: DataFrame) -> DataFrame:
    """Price each list line by its mode from the current view; subtotal = price x qty."""
    prices = view.select("store", "sku", "name", _present("bulk_price").alias("_bulk"), _present("single_price").alias("_single"))
    joined = lines.join(prices, ["store", "sku"])
    unit = F.when((F.col("mode") == "bulk") & F.col("_bulk").isNotNull(), F.col("_bulk")).otherwise(
        F.coalesce("_single", "_bulk")
    )
    return joined.withColumn("unit_price", unit).select(
        "user_id", "store", "sku", "name", "qty", "mode", "unit_price",
        (F.col("unit_price") * F.col("qty")).alias("subtotal"),
        F.col("unit_price").isNotNull().alias("priced"),
        "added_at",
    )


BULK_TAG = " [PACK CERRADO]"


def basket_totals(priced: DataFrame) -> DataFrame:
    """Per user: lines, unpriced lines, exact decimal total and the itemised text."""
    money = F.concat(F.lit(" — $"), dotted_amount(F.round(F.col("subtotal"), 2)))
    entry = F.concat(
        F.coalesce("name", F.lit("")),
        F.when(F.col("mode") == "bulk", F.lit(BULK_TAG)).otherwise(F.lit("")),
        F.lit(" x"), F.col("qty").cast("string"),
        F.when(F.col("priced"), money).otherwise(F.lit("")),
    )
    exact = F.col("subtotal").cast("decimal(38,10)")
    agg = priced.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("subtotal").isNull()).alias("n_unpriced"),
        F.sum(exact).alias("_sum"),
        F.array_sort(F.collect_list(F.struct("added_at", "sku", entry.alias("e")))).alias("_items"),
    )
    return agg.select(
        "user_id", "n_lines", "n_unpriced",
        F.coalesce(F.round("_sum", 2), F.lit(0)).cast("decimal(18,2)").alias("total"),
        F.array_join(F.transform("_items", lambda x: x["e"]), "\n").alias("items"),
    )


def stamp_list_events(events: DataFrame, history: DataFrame, bucket: str = "day") -> DataFrame:
    """Each event with the latest history row of its product at or before it.

    A backward, inclusive as-of join written as windows. Rows are first
    placed in (store, sku, time bucket) partitions, so a product with a long
    history is spread over many tasks; the last history row of earlier
    buckets is then carried forward on a table of one row per bucket.
    """
    payload = F.struct(
        F.col("obs_id").alias("hist_obs_id"), F.col("name").alias("hist_name"),
        F.col("bulk_price").alias("hist_bulk_price"), F.col("single_price").alias("hist_single_price"),
    )
    h = history.select(
        "store", "sku", F.col("scraped_at").alias("_t"), F.lit(0).alias("_kind"), "obs_id",
        payload.alias("_p"), F.lit(None).cast("bigint").alias("event_id"),
        F.lit(None).cast("timestamp_ntz").alias("received_at"),
    )
    e = events.select(
        "store", "sku", F.col("created_at").alias("_t"), F.lit(1).alias("_kind"), F.lit(None).cast("bigint").alias("obs_id"),
        F.lit(None).cast(payload_type(history)).alias("_p"), "event_id", "received_at",
    )
    rows = h.unionByName(e).withColumn("_b", F.date_trunc(bucket, "_t"))
    within = Window.partitionBy("store", "sku", "_b").orderBy("_t", "_kind", "obs_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    stamped = rows.withColumn("_in", F.last("_p", ignorenulls=True).over(within)).where(F.col("_kind") == 1)
    per_bucket = rows.groupBy("store", "sku", "_b").agg(
        F.max_by("_p", F.when(F.col("_kind") == 0, F.struct("_t", "obs_id"))).alias("_last")
    )
    earlier = Window.partitionBy("store", "sku").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.withColumn("_carry", F.last("_last", ignorenulls=True).over(earlier)).select(
        "store", "sku", "_b", "_carry"
    )
    out = stamped.join(carried, ["store", "sku", "_b"], "left").withColumn("_s", F.coalesce("_in", "_carry"))
    return out.select(
        "event_id", "received_at", "store", "sku", F.col("_t").alias("created_at"),
        F.col("_s.hist_obs_id").alias("hist_obs_id"), F.col("_s.hist_name").alias("hist_name"),
        F.col("_s.hist_bulk_price").alias("hist_bulk_price"), F.col("_s.hist_single_price").alias("hist_single_price"),
    )


def payload_type(history: DataFrame) -> str:
    types = dict(history.dtypes)
    return (
        f"struct<hist_obs_id:{types['obs_id']},hist_name:{types['name']},"
        f"hist_bulk_price:{types['bulk_price']},hist_single_price:{types['single_price']}>"
    )


def popular_list_products(lines: DataFrame, view: DataFrame) -> DataFrame:
    """Products on the most lists per store, with quantities and bulk lines."""
    agg = lines.groupBy("store", "sku").agg(
        F.count_distinct("user_id").alias("n_users"),
        F.sum("qty").cast("bigint").alias("total_qty"),
        F.count_if(F.col("mode") == "bulk").alias("n_bulk"),
    )
    named = agg.join(view.select("store", "sku", "name"), ["store", "sku"], "left")
    w = Window.partitionBy("store").orderBy(F.col("n_users").desc(), F.col("sku").asc())
    return named.withColumn("rank", F.row_number().over(w)).select(
        "store", "sku", "name", "n_users", "total_qty", "n_bulk", "rank"
    )


def first_delivery(events: DataFrame) -> DataFrame:
    """Each event once: its earliest delivery (later deliveries are repeats)."""
    cols = events.columns
    firsts = events.groupBy("event_id").agg(F.min_by(F.struct(*cols), F.col("received_at")).alias("_e"))
    return firsts.select(*[F.col(f"_e.{c}").alias(c) for c in cols])


def list_update_frequency(events: DataFrame) -> DataFrame:
    """Per user: events, adds, removes, active days and events per active day."""
    once = first_delivery(events)
    agg = once.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(F.col("action") == "add").alias("n_adds"),
        F.count_if(F.col("action") == "remove").alias("n_removes"),
        F.count_distinct(F.to_date("created_at")).alias("active_days"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    )
    return agg.withColumn("events_per_day", F.col("n_events") / F.col("active_days"))


def mode_preference(lines: DataFrame, view: DataFrame) -> DataFrame:
    """Per store and category: list lines buying sealed cases versus loose."""
    joined = lines.join(view.select("store", "sku", "category"), ["store", "sku"])
    agg = joined.groupBy("store", "category").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("mode") == "bulk").alias("n_bulk"),
        F.count_if(F.col("mode") == "single").alias("n_single"),
    )
    return agg.withColumn("bulk_share", F.col("n_bulk") / F.col("n_lines"))


def product_key(name: F.Column) -> F.Column:
    """A cross-store product key: the cleaned name (folded, blanks collapsed,
    marketing tail cut), which still carries the pack size."""
    return clean_name(name)


def keyed_offers(view: DataFrame) -> DataFrame:
    """Current offers keyed by cleaned product name, with a price for each purchase mode.

    A store without a price for the line's mode sells in the other mode:
    ``_as_bulk`` falls back to the loose price and ``_as_single`` to the
    sealed-case price. Rows whose name cleans to nothing are dropped.
    """
    bulk, single = _present("bulk_price"), _present("single_price")
    return view.withColumn("_key", product_key(F.col("name"))).where(F.col("_key") != "").select(
        "_key", "store", "sku",
        F.coalesce(bulk, single).alias("_as_bulk"),
        F.coalesce(single, bulk).alias("_as_single"),
    )


def cheapest_store_per_line(priced: DataFrame, view: DataFrame) -> DataFrame:
    """For each list line, the store selling the same product cheapest, and the saving.

    Products are matched across stores by ``product_key``. Each key's
    cheapest offer per purchase mode is one aggregate (partial per task),
    joined to the lines on the key; no line is paired with every offer.
    """
    offers = keyed_offers(view)
    best = offers.groupBy("_key").agg(
        F.min_by(
            F.struct("store", "sku", F.col("_as_bulk").alias("price")),
            F.when(F.col("_as_bulk").isNotNull(), F.struct("_as_bulk", "store", "sku")),
        ).alias("_b"),
        F.min_by(
            F.struct("store", "sku", F.col("_as_single").alias("price")),
            F.when(F.col("_as_single").isNotNull(), F.struct("_as_single", "store", "sku")),
        ).alias("_s"),
    )
    lines = priced.withColumn("_key", product_key(F.col("name")))
    joined = lines.join(best, "_key", "left")
    pick = F.when(F.col("mode") == "bulk", F.col("_b")).otherwise(F.col("_s"))
    best_price = pick["price"]
    return joined.select(
        "user_id", "store", "sku", "name", "qty", "mode", "unit_price",
        pick["store"].alias("best_store"), pick["sku"].alias("best_sku"), best_price.alias("best_unit_price"),
        F.when(F.col("unit_price").isNotNull() & best_price.isNotNull(),
               (F.col("unit_price") - best_price) * F.col("qty")).alias("saving"),
    )


def basket_best_store(priced: DataFrame, view: DataFrame) -> DataFrame:
    """Per user, the one store that prices the whole current list cheapest.

    Every line is matched to each store's cheapest offer of the same
    product (``product_key``) in the line's mode, at most one offer per
    store. Stores are ranked by most lines carried, then lowest total for
    those lines, then store name, so a store that leaves lines out never
    beats one that carries the whole list. ``n_missing`` counts the lines
    the chosen store does not carry; ``saving`` compares its total with the
    list as priced now and is set only when it carries every line. Users
    whose lines no store carries keep a row with no store. Line totals per
    (user, store) are summed map-side before the shuffle.
    """
    per_store = keyed_offers(view).groupBy("_key", "store").agg(
        F.min("_as_bulk").alias("_bulk"), F.min("_as_single").alias("_single"),
    )
    lines = priced.withColumn("_key", product_key(F.col("name")))
    users = lines.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("subtotal").alias("current_total"),
        F.count("subtotal").alias("_n_priced"),
    )
    matched = lines.where(F.col("_key") != "").select("user_id", "_key", "qty", "mode").join(per_store, "_key")
    unit = F.when(F.col("mode") == "bulk", F.col("_bulk")).otherwise(F.col("_single"))
    carried = matched.withColumn("_unit", unit).where(F.col("_unit").isNotNull())
    store_totals = carried.groupBy("user_id", "store").agg(
        F.count(F.lit(1)).alias("n_carried"), F.sum(F.col("_unit") * F.col("qty")).alias("total"),
    )
    best = store_totals.groupBy("user_id").agg(
        F.min_by(
            F.struct("store", "n_carried", "total"),
            F.struct((-F.col("n_carried")).alias("_m"), "total", "store"),
        ).alias("_b")
    )
    out = users.join(best, "user_id", "left")
    n_carried = F.coalesce(F.col("_b.n_carried"), F.lit(0)).cast("long")
    missing = F.col("n_lines") - n_carried
    return out.select(
        "user_id", "n_lines", F.col("_b.store").alias("best_store"), n_carried.alias("n_carried"),
        missing.alias("n_missing"), F.col("_b.total").alias("best_total"), "current_total",
        F.when((missing == 0) & (F.col("_n_priced") == F.col("n_lines")),
               F.col("current_total") - F.col("_b.total")).alias("saving"),
    )


# Per-user change frequency over first deliveries, as DuckDB SQL.
LIST_UPDATE_FREQUENCY_SQL = """
WITH once AS (
    SELECT * FROM list_actions
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1
)
SELECT user_id,
       count(*) AS n_events,
       count(*) FILTER (WHERE action = 'add') AS n_adds,
       count(*) FILTER (WHERE action = 'remove') AS n_removes,
       count(DISTINCT CAST(created_at AS DATE)) AS active_days,
       min(created_at) AS first_at,
       max(created_at) AS last_at,
       count(*) / count(DISTINCT CAST(created_at AS DATE)) AS events_per_day
FROM once
GROUP BY user_id
"""
