"""Registry of built-in jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marginbook.queries import (
    accounting,
    checks,
    exports,
    filings,
    incremental,
    lookups,
    positions,
    predictions,
    slices,
    streams,
    uploads,
)

_MODULES = (
    exports,
    uploads,
    slices,
    positions,
    lookups,
    incremental,
    checks,
    filings,
    accounting,
    streams,
    predictions,
)


def discover_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    return {
        name: job
        for module in _MODULES
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }
