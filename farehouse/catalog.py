"""Catalog of named queries. Each takes a SparkSession and a dataset directory and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from farehouse.analytics import queries as analytics
from farehouse.audits import queries as audits
from farehouse.models import queries as models
from farehouse.plans import queries as plans
from farehouse.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions of every package's ``queries`` module, keyed by name."""
    return {
        name: function
        for module in (plans, analytics, audits, streaming, models)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
