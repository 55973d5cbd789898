"""Shipping Python helpers to executors with the task closures.

Registering a module "by value" makes cloudpickle send its code with each
task, so executors need no installed copy of this package.
"""

from __future__ import annotations

from types import ModuleType


def ship_by_value(*modules: ModuleType) -> None:
    from pyspark import cloudpickle

    for module in modules:
        try:
            cloudpickle.register_pickle_by_value(module)
        except ValueError:
            pass
