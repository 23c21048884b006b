"""Predefined reports and jobs over a directory of tables.

A plan is a function of `(spark, path)` that reads the tables it needs from an export or a warehouse, applies the
library's DataFrame functions with default settings, and returns a DataFrame. It never modifies its input tables:
any writes go to the warehouse at `output`, by default a new directory in the cluster's shared directory.

Most plans are followed by an equivalent DuckDB reference query. The tests compare their results.
"""

from __future__ import annotations

from importlib import import_module
from pkgutil import iter_modules
from types import ModuleType

_HELPER_MODULES = ("defaults", "sql_parts")


def plan_modules() -> list[ModuleType]:
    """Import and return the modules whose public functions are plans."""
    names = (
        module.name
        for module in iter_modules(__path__)
        if module.name not in _HELPER_MODULES
    )
    return [import_module(f"{__name__}.{name}") for name in names]
