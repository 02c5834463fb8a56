"""All named queries, found in the ``queries`` module of each package."""

import inspect
from collections.abc import Callable, Iterable
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = ("catalog", "star", "plans", "reports", "analytics", "streaming", "models")


def discover_queries(
    packages: Iterable[str] = PACKAGES,
) -> dict[str, Callable[..., DataFrame]]:
    """Each query by name. All take a session and a data folder, and some take options."""
    modules = [import_module(f"footfall.{package}.queries") for package in packages]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
