"""Shopping-list jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import history as H
from ..operators import lists as L
from ..operators.cost_of_living import cost_of_living_index as index_costs
from ..operators.demand import anonymous_demand
from ..operators.movements import list_movements as log_movements
from ..operators.pooling import group_purchases as pool_purchases
from ..operators.substitutes import substitute_unpriced_items as find_substitutes
from ..session import new_run_dir
from ..sources.tables import read_table, write_version


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "list_actions")


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_history")


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.current_lists(_events(spark, data_dir), _history(spark, data_dir))


def _view(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.price_trend(_history(spark, data_dir))


def current_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's present shopping list."""
    return _lines(spark, data_dir)


def price_basket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each list line priced by its purchase mode from the current catalog."""
    return L.price_basket(_lines(spark, data_dir), _view(spark, data_dir))


def basket_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: lines, unpriced lines, total and the itemised list."""
    return L.basket_totals(L.price_basket(_lines(spark, data_dir), _view(spark, data_dir)))


def stamp_list_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each list event with the catalog name and prices in force when it happened."""
    return L.stamp_list_events(_events(spark, data_dir), _history(spark, data_dir))


def popular_list_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most common products on current lists, per store."""
    return L.popular_list_products(_lines(spark, data_dir), _view(spark, data_dir))


def list_update_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each user changes their list."""
    return L.list_update_frequency(_events(spark, data_dir))


def mode_preference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sealed-case versus loose buying per store and category."""
    return L.mode_preference(_lines(spark, data_dir), _view(spark, data_dir))


def cheapest_store_per_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each list line, the cheapest store for the same product and the saving."""
    view = _view(spark, data_dir)
    return L.cheapest_store_per_line(L.price_basket(_lines(spark, data_dir), view), view)


def basket_best_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, the single store that prices the whole current list cheapest."""
    view = _view(spark, data_dir)
    return L.basket_best_store(L.price_basket(_lines(spark, data_dir), view), view)


def cost_of_living_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly price index per store of what its users keep on their lists."""
    return index_costs(_lines(spark, data_dir), _history(spark, data_dir))


def substitute_unpriced_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each listed product without a price, the most similar one with a price."""
    return find_substitutes(_lines(spark, data_dir), _view(spark, data_dir))


def list_movements(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """What every list action did to its item.

    Written as ``list_movements``; actions on unknown products or unlisted items
    also go to ``list_errors``, for whoever looks after the list's clients.
    """
    root = out_dir or new_run_dir(spark, "list-movements")
    moves = log_movements(_events(spark, data_dir), _history(spark, data_dir))
    written = spark.read.parquet(write_version(moves, root, "list_movements", 1))
    write_version(written.where(written.effect.isin("unknown", "ignored")), root, "list_errors", 1)
    return written


def anonymous_demand_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What people list, in figures that never rest on fewer than five of them."""
    return anonymous_demand(_lines(spark, data_dir), _view(spark, data_dir))


def group_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loose pieces on people's lists pooled into sealed cases, with each one's saving."""
    return pool_purchases(_lines(spark, data_dir), read_table(spark, data_dir, "option_pages"), _view(spark, data_dir))
