"""Catalog of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gustline.plans import (
    archive,
    estimates,
    learning,
    network,
    quality,
    reports,
    serving,
    stations,
    streams,
    weather,
)

MODULES = (
    stations,
    reports,
    archive,
    serving,
    weather,
    quality,
    network,
    estimates,
    learning,
    streams,
)


@dataclass(frozen=True)
class Query:
    """A query function, its description, and its equivalent SQL, if any."""

    run: Callable[[SparkSession, str], DataFrame]
    purpose: str
    sql: str | None


def discover_queries() -> dict[str, Query]:
    """Return a Query for each public function in the plan modules, keyed by name."""
    return {
        name: Query(
            function,
            inspect.getdoc(function),
            getattr(module, f"{name.upper()}_SQL", None),
        )
        for module in MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and name[0] != "_"
    }
