"""The log of shopping-list actions: what each one did to its item."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .lists import LIST_KEY, known_products
from .timeline import nearest_values

EFFECTS = {"add": "added", "remove": "removed", "set_qty": "qty_changed", "set_mode": "mode_changed"}


def list_movements(events: DataFrame, history: DataFrame) -> DataFrame:
    """One row per event with its effect and the item's quantity and mode before and after.

    Events count in the order of the device's clock, whatever order they arrived
    in, and once if they were delivered twice. Changing or removing an item that
    isn't listed is ``ignored``; a product that its store never had is ``unknown``.

    An added item starts anew, so what a listed item holds is the last value
    written to it: nothing that was ignored in between can show.
    """
    sent = events.groupBy("event_id").agg(
        F.min_by(F.struct(*LIST_KEY, "created_at", "action", "qty", "mode"), "received_at").alias("_e")
    ).select("event_id", "_e.*")
    known = sent.join(known_products(history).withColumn("_known", F.lit(True)), ["store", "sku"], "left")
    action = F.col("action")
    qty = F.when(action == "add", 1).when(action == "set_qty", F.greatest(F.coalesce("qty", F.lit(1)), F.lit(1)))
    # in a struct, a mode that was set to null still counts as written
    mode = F.when(action == "add", F.struct(F.lit("single").alias("mode"))).when(action == "set_mode", F.struct("mode"))
    states = nearest_values(known, LIST_KEY, ["created_at", "event_id"], {
        "_listed": F.when(action.isin("add", "remove"), action == "add"), "_qty": qty, "_mode": mode,
    })
    listed = F.coalesce(F.col("_known") & F.col("_listed"), F.lit(False))
    effect = F.when(F.col("_known").isNull(), "unknown").when((action != "add") & ~listed, "ignored")
    for name, result in EFFECTS.items():
        effect = effect.when(action == name, result)
    after = F.col("effect").isin("added", "qty_changed", "mode_changed")
    return states.withColumns({
        "effect": effect.otherwise("ignored"),
        "old_qty": F.when(listed, F.col("_qty")).cast("int"),
        "old_mode": F.when(listed, F.col("_mode.mode")),
    }).select(
        "event_id", "user_id", "store", "sku", "created_at", "effect", "old_qty", "old_mode",
        F.when(after, F.coalesce(qty, "old_qty")).cast("int").alias("new_qty"),
        F.when(after, F.when(mode.isNotNull(), mode["mode"]).otherwise(F.col("old_mode"))).alias("new_mode"),
    )
