"""Discovery of report functions in the `plans` and `models` packages."""

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame

from isotherm import models, plans


def discover_reports() -> dict[str, Callable[..., DataFrame]]:
    """Return all public `(spark, source, ...) -> DataFrame` functions, keyed by name."""
    modules = [
        import_module(f"{package.__name__}.{module.name}")
        for package in (plans, models)
        for module in iter_modules(package.__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
        and inspect.signature(function).return_annotation is DataFrame
    }
