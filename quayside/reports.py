"""Query discovery. A query takes ``(spark, location, ...)`` and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame

_QUERY_PACKAGES = (
    "models",
    "quality",
    "analytics",
    "forecasting",
    "plans",
    "streaming",
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public queries in the library, keyed by function name."""
    queries = {}
    for package in (import_module(f"quayside.{name}") for name in _QUERY_PACKAGES):
        for module_info in iter_modules(package.__path__, f"{package.__name__}."):
            for name, member in vars(import_module(module_info.name)).items():
                if (
                    _is_query(member)
                    and member.__module__ == module_info.name
                    and name[0] != "_"
                ):
                    queries[name] = member
    return queries


def _is_query(member: object) -> bool:
    if not inspect.isfunction(member):
        return False
    signature = inspect.signature(member)
    leading_params = list(signature.parameters)[:2]
    return (
        leading_params == ["spark", "location"]
        and signature.return_annotation == "DataFrame"
    )
