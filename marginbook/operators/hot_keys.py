"""Detect skewed (hot) keys, such as a market maker's account, with too many rows for one task."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marginbook.session import task_slots

# Row count at which a key is hot. Defaults to the average rows per task slot, clamped to bounds.
HOT_KEY_ROWS_CONF = "spark.marginbook.hotKeyRows"

_MIN_HOT_KEY_ROWS = 50_000
_MAX_NON_HOT_KEY_ROWS = 1_000_000
_TARGET_SAMPLE_HITS = 200
# Each segment is a third of the average rows per slot, so a third of all rows keeps every core busy.
_SEGMENTS_PER_SHARE = 3
# These two limits bound all hot key data that is collected or broadcast. A key beyond the limit
# has under 1/10,000 of the rows and is processed without splitting, like any non-hot key.
_MAX_HOT_KEYS = 10_000
_MAX_SEGMENTS = 50_000
_ROWS_PER_TASK = 250_000


@dataclass(frozen=True)
class HotKeys:
    """The values of the key ``columns`` that have at least ``threshold`` rows.

    Hot keys only affect how rows are partitioned across tasks. Results are the same for any set of
    hot keys, so an estimate is sufficient and an input's hot keys can be reused downstream.
    ``tasks`` is set if the total row count is too large for the session's shuffle partitions.
    """

    columns: tuple[str, ...]
    hashes: tuple[int, ...] = ()
    segments: int = 1
    threshold: float = 0
    row_count: float = 0
    tasks: int | None = None

    @classmethod
    def find(
        cls, rows: DataFrame, *columns: str, threshold: float | None = None
    ) -> HotKeys:
        """Detect hot keys from a small sample of the key columns, as range partitioning does."""
        min_rows = (
            threshold
            or _get_configured_threshold(rows.sparkSession)
            or _MIN_HOT_KEY_ROWS
        )
        fraction = min(1.0, _TARGET_SAMPLE_HITS / min_rows)
        sample = rows.select(*columns).sample(fraction, seed=0)
        return cls.weigh(sample, F.lit(1 / fraction), *columns, threshold=threshold)

    @classmethod
    def weigh(
        cls,
        df: DataFrame,
        weight: Column,
        *columns: str,
        threshold: float | None = None,
    ) -> HotKeys:
        """Detect hot keys from weighted data, where each row of ``df`` represents ``weight`` rows."""
        spark = df.sparkSession
        threshold = threshold or _get_configured_threshold(spark)
        top_keys = (
            df.select(F.xxhash64(*columns).alias("key"), weight.alias("row_count"))
            .rollup("key")
            .agg(F.sum("row_count").alias("row_count"))
            .where(F.col("row_count") >= (threshold or _MIN_HOT_KEY_ROWS))
            .orderBy(F.desc("row_count"))
            .limit(_MAX_HOT_KEYS + 1)
        )
        key_counts = dict(top_keys.collect())
        total_rows = key_counts.pop(None, 0)
        rows_per_slot = total_rows / task_slots(spark)
        tasks = (
            math.ceil(total_rows / _ROWS_PER_TASK)
            if rows_per_slot > _ROWS_PER_TASK
            else None
        )
        rows_per_slot = min(rows_per_slot, _MAX_NON_HOT_KEY_ROWS)
        threshold = threshold or max(_MIN_HOT_KEY_ROWS, rows_per_slot)
        hot_counts = {
            key: count for key, count in key_counts.items() if count >= threshold
        }
        hot_rows = sum(hot_counts.values())
        target_segments = math.ceil(
            _SEGMENTS_PER_SHARE * hot_rows / max(threshold, rows_per_slot)
        )
        segments = max(1, min(target_segments, _MAX_SEGMENTS))
        return cls(
            columns, tuple(sorted(hot_counts)), segments, threshold, hot_rows, tasks
        )

    def __bool__(self) -> bool:
        return bool(self.hashes)

    @property
    def matches(self) -> Column:
        """A predicate that is true for rows with a hot key."""
        if not self:
            return F.lit(False)
        columns = ", ".join(f"`{name}`" for name in self.columns)
        hashes = ", ".join(f"{value}L" for value in self.hashes)
        return F.expr(f"xxhash64({columns}) IN ({hashes})")

    def sized(self, rows: DataFrame, *keys: str) -> DataFrame:
        """Repartition by the grouping ``keys`` if needed, so task size does not grow with the input."""
        return rows.repartition(self.tasks, *keys) if self.tasks else rows

    def attach(
        self, rows: DataFrame, summary: DataFrame, on: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join ``rows`` to a summary with few rows per key, salting hot keys to reduce skew."""
        if not self:
            return rows.join(summary, list(on), how)
        num_salts = F.when(self.matches, self.segments).otherwise(1)
        salted = rows.withColumn("_salt", F.pmod(F.hash("*"), num_salts))
        replicated = summary.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def detect_hot_accounts(*tables: DataFrame) -> HotKeys:
    """Detect hot accounts across the union of the given tables."""
    accounts = reduce(DataFrame.union, (table.select("account_id") for table in tables))
    return HotKeys.find(accounts, "account_id")


def _get_configured_threshold(spark: SparkSession) -> int | None:
    setting = spark.conf.get(HOT_KEY_ROWS_CONF, None)
    return int(setting) if setting else None
