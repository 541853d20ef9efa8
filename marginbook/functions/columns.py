"""Small helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import cache, wraps
from typing import ParamSpec, TypeVar

from pyspark.sql import Column
from pyspark.sql import functions as F

Arguments = ParamSpec("Arguments")
Built = TypeVar("Built")


def reusable(build: Callable[Arguments, Built]) -> Callable[Arguments, Built]:
    """Memoize an expression builder for calls without Column arguments, such as column names.

    Each step of building an expression is a round trip to the JVM, and thousands of them add up
    to seconds per job. Callers must not mutate the cached result.
    """
    cached_build = cache(build)

    @wraps(build)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> Built:
        has_column = any(
            isinstance(value, Column) for value in (*args, *kwargs.values())
        )
        return (build if has_column else cached_build)(*args, **kwargs)

    return wrapper


@reusable
def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive ``withColumn`` expression so downstream filters do not recompute it.

    Spark inlines a projected expression into every filter that references it, but does not inline
    the output of a generator, even one that yields a single row.
    """
    return F.explode(F.array(value))


def let_bind(value: Column, build: Callable[[Column], Column]) -> Column:
    """Build an expression that evaluates ``value`` once, however often ``build`` references it."""
    return F.transform(F.array(value), build)[0]


def names_matching_conditions(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in mapping order."""
    return F.array_compact(
        F.array(*(F.when(cond, name) for name, cond in conditions.items()))
    )
