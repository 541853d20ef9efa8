"""Shared model utilities: deterministic training sets and feature scaling."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginbook.functions.times import MINUTE, to_micros, micros_between

_ROWS_PER_PARTITION = 200_000
# Round fitted parameters so that results do not depend on floating-point summation order.
_DECIMAL_PLACES = 9


def steady(value: float) -> float:
    return round(float(value), _DECIMAL_PLACES)


def holding_minutes() -> Column:
    """Return a block's duration in minutes, or 0 if its last fill is dated before its first."""
    return F.greatest(
        micros_between("start_ts", "end_ts") / to_micros(MINUTE), F.lit(0.0)
    )


def standardize_columns(
    df: DataFrame, columns: Sequence[str]
) -> tuple[int, list[Column]]:
    """Return the row count and each column scaled to mean 0 and variance 1, or 0 if constant."""
    moments = (F.struct(F.avg(name), F.stddev_pop(name)) for name in columns)
    row_count, *moments = df.agg(F.count("*"), *moments).first()

    def standardize(name: str, mean: float | None, stddev: float | None) -> Column:
        if not steady(stddev or 0):
            return F.lit(0.0)
        return (F.col(name) - steady(mean)) / steady(stddev)

    return row_count, [
        standardize(name, *stats) for name, stats in zip(columns, moments, strict=True)
    ]


def build_training_set(
    df: DataFrame,
    row_count: int,
    keys: Sequence[str],
    features: Sequence[Column],
    *extra_cols: Column,
) -> DataFrame:
    """Build feature vectors whose partitioning and order depend on the data, not the cluster."""
    num_partitions = max(1, math.ceil(row_count / _ROWS_PER_PARTITION))
    vector = array_to_vector(F.array(*features)).alias("features")
    return (
        df.repartition(num_partitions, *keys)
        .sortWithinPartitions(*keys)
        .select(vector, *extra_cols)
    )
