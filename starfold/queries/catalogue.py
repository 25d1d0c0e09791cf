"""Registry of the predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from starfold.queries import (
    affinity,
    datasets,
    directory,
    estimates,
    insights,
    integrity,
    layouts,
    learning,
    loading,
    reports,
    splits,
    streams,
)

_MODULES = (
    loading,
    integrity,
    reports,
    insights,
    layouts,
    splits,
    datasets,
    directory,
    affinity,
    learning,
    estimates,
    streams,
)


class Query(NamedTuple):
    """A predefined query and its equivalent SQL, if any."""

    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None


def all_queries() -> dict[str, Query]:
    """Return a ``Query`` for every public function in the query modules, keyed by name."""
    return {
        name: Query(function, getattr(module, f"{name.upper()}_SQL", None))
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
