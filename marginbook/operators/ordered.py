"""Skew-tolerant running aggregates over ordered groups.

A window processes each group in a single task, which is sufficient for non-hot keys. Rows with hot
keys are instead range-partitioned into consecutive segments. Each segment is windowed separately,
and the aggregate of the preceding segments is joined in from a small carry table. This is the
two-level prefix sum of Blelloch, "Prefix Sums and Their Applications" (1990).
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DecimalType

from marginbook.functions import money
from marginbook.functions.columns import as_column
from marginbook.operators.hot_keys import HotKeys
from marginbook.storage.scratch import persist_eagerly, materialize

SEGMENT = "_segment"

_SAMPLES_PER_SEGMENT = 30


class Fold(ABC):
    """An aggregate that can be computed per segment and then merged. All folds ignore nulls."""

    def __init__(self, value: Column | str):
        self.value = as_column(value)

    @abstractmethod
    def along(self, value: Column) -> Column:
        """Return the aggregate expression for an ordered window."""

    def of_segment(self, sort_key: Column, descending: bool) -> Column:
        """Return the aggregate expression for a ``groupBy``, where row order is not guaranteed."""
        return self.along(self.value)

    def across(self, partials: Column, segment_window: WindowSpec) -> Column:
        """Combine per-segment partial aggregates over a window of segments."""
        return self.along(partials).over(segment_window)

    @abstractmethod
    def merge(self, earlier: Column, later: Column, data_type: DataType) -> Column:
        """Merge the partial aggregates of two consecutive row ranges."""


class Total(Fold):
    def along(self, value: Column) -> Column:
        return F.sum(value)

    def merge(self, earlier: Column, later: Column, data_type: DataType) -> Column:
        earlier = earlier.cast(data_type)
        total = (
            money.add(earlier, later, data_type)
            if isinstance(data_type, DecimalType)
            else earlier + later
        )
        return (
            F.when(earlier.isNull(), later)
            .when(later.isNull(), earlier)
            .otherwise(total)
        )


class Count(Total):
    """Count the rows that match a condition, or all rows by default; 0 if there are none."""

    def __init__(self, condition: Column | None = None):
        super().__init__(F.lit(1) if condition is None else F.when(condition, 1))


class Max(Fold):
    def along(self, value: Column) -> Column:
        return F.max(value)

    def merge(self, earlier: Column, later: Column, data_type: DataType) -> Column:
        return F.greatest(earlier, later)


class Min(Fold):
    def along(self, value: Column) -> Column:
        return F.min(value)

    def merge(self, earlier: Column, later: Column, data_type: DataType) -> Column:
        return F.least(earlier, later)


class First(Fold):
    def along(self, value: Column) -> Column:
        return F.first(value, ignorenulls=True)

    def of_segment(self, sort_key: Column, descending: bool) -> Column:
        agg_func = F.max_by if descending else F.min_by
        return agg_func(self.value, F.when(self.value.isNotNull(), sort_key))

    def merge(self, earlier: Column, later: Column, data_type: DataType) -> Column:
        return F.coalesce(earlier, later)


class Last(Fold):
    def along(self, value: Column) -> Column:
        return F.last(value, ignorenulls=True)

    def of_segment(self, sort_key: Column, descending: bool) -> Column:
        return First(self.value).of_segment(sort_key, not descending)

    def merge(self, earlier: Column, later: Column, data_type: DataType) -> Column:
        return F.coalesce(later, earlier)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted ascending by columns that are unique within a group.

    ``whole`` holds the groups that are each processed by a single task. ``split`` holds the rows of
    ``hot`` keys with their segment id, or None if there are no hot keys. These rows are shuffled
    once, into one partition per segment, and persisted for reuse by all folds.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    hot: HotKeys
    whole: DataFrame
    split: DataFrame | None = None
    is_backwards: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        hot_keys: HotKeys,
    ) -> OrderedGroups:
        """Group and order the rows. The columns of ``hot_keys`` must be a subset of ``keys``."""
        if not set(hot_keys.columns) <= set(keys):
            raise ValueError(
                f"hot keys on {hot_keys.columns} would tear groups of {tuple(keys)} apart"
            )
        if not hot_keys:
            return cls(tuple(keys), tuple(order_by), hot_keys, df)
        return cls.of_parts(
            df.where(~hot_keys.matches),
            df.where(hot_keys.matches),
            keys,
            order_by,
            hot_keys,
        )

    @classmethod
    def of_parts(
        cls,
        non_hot_df: DataFrame,
        hot_df: DataFrame | None,
        keys: Sequence[str],
        order_by: Sequence[str],
        hot_keys: HotKeys,
    ) -> OrderedGroups:
        """Like ``of``, for rows that are already split into non-hot and hot keys."""
        return cls((), (), hot_keys, non_hot_df, hot_df).regroup(keys, order_by)

    @classmethod
    def of_distinct(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        id_col: str,
        hot_keys: HotKeys,
        observed: DataFrame | None = None,
    ) -> OrderedGroups:
        """Group the rows, then order and deduplicate each group by ``id_col``.

        Deduplication reuses the sort that the windows already require. It runs before the shuffle
        only if the duplicates of a single row would fill an entire segment.

        Hot keys require several passes. ``observed``, if given, must contain the same rows as ``df``.
        It is used only for the first pass, because an observation blocks predicate pushdown.
        """
        first_pass_df = df if observed is None else observed

        def deduplicate(subset_df: DataFrame, *extra_keys: str) -> DataFrame:
            previous_id = F.lag(id_col).over(
                Window.partitionBy(*keys, *extra_keys).orderBy(id_col)
            )
            flagged_df = subset_df.withColumn(
                "_is_copy", previous_id.eqNullSafe(F.col(id_col))
            )
            return flagged_df.where(~F.col("_is_copy")).drop("_is_copy")

        non_hot_df = hot_keys.sized(
            df.where(~hot_keys.matches) if hot_keys else first_pass_df, *keys
        )
        groups = cls(tuple(keys), (id_col,), hot_keys, deduplicate(non_hot_df))
        if not hot_keys:
            return groups
        hot_df = df.where(hot_keys.matches)
        sort_key = F.struct(*keys, id_col)
        bounds = _sample_segment_bounds(
            first_pass_df.where(hot_keys.matches), sort_key, hot_keys
        )
        if len(set(bounds)) < len(bounds):
            hot_df = hot_df.distinct()
        hot_df = deduplicate(_partition_by_segment(hot_df, sort_key, bounds), SEGMENT)
        return replace(groups, split=persist_eagerly(hot_df))

    @property
    def rows(self) -> DataFrame:
        if self.split is None:
            return self.whole
        return self.whole.unionByName(self.split.drop(SEGMENT))

    def map(self, transform: Callable[[DataFrame], DataFrame]) -> OrderedGroups:
        """Apply a transformation, which must not combine rows from different groups.

        If it drops the segment column by selecting or aggregating, ``regroup`` before the next fold.
        """
        hot_df = None if self.split is None else transform(self.split)
        return replace(self, whole=transform(self.whole), split=hot_df)

    def with_columns(self, **columns: Column) -> OrderedGroups:
        return self.map(lambda df: df.withColumns(columns))

    def where(self, condition: Column) -> OrderedGroups:
        return self.map(lambda df: df.where(condition))

    def regroup(self, keys: Sequence[str], order_by: Sequence[str]) -> OrderedGroups:
        """Change the grouping keys or sort order, preserving which rows are treated as hot."""
        groups = OrderedGroups(tuple(keys), tuple(order_by), self.hot, self.whole)
        if self.split is None:
            return groups
        hot_df = self.split.drop(SEGMENT)
        sort_key = F.struct(*keys, *order_by)
        hot_df = _partition_by_segment(
            hot_df, sort_key, _sample_segment_bounds(hot_df, sort_key, self.hot)
        )
        return replace(
            groups,
            split=persist_eagerly(
                hot_df.sortWithinPartitions(*keys, SEGMENT, *order_by)
            ),
        )

    def held(self) -> OrderedGroups:
        """Eagerly persist the non-hot rows for reuse. Hot rows are already persisted."""
        return replace(self, whole=persist_eagerly(self.whole))

    def within(self, *columns: str) -> OrderedGroups:
        """Add grouping keys, keeping the sort order and avoiding another shuffle."""
        return replace(self, keys=(*self.keys, *columns))

    def ordered_by(self, *columns: str) -> OrderedGroups:
        """Replace the sort columns. The new columns must produce the same row order."""
        return replace(self, order=columns)

    def backwards(self) -> OrderedGroups:
        """Reverse the sort direction, so that ``preceding`` aggregates the following rows."""
        return replace(self, is_backwards=not self.is_backwards)

    def running(self, **folds: Fold) -> OrderedGroups:
        """Add running aggregates over the preceding rows and the current row."""
        return self._fold(folds, Window.currentRow)

    def running_money(self, **amounts: money.WideDecimal) -> OrderedGroups:
        """Add exact running sums, both as ``WideDecimal`` parts and as single money columns.

        A money column is null only on rows where the sum overflows it; later rows are unaffected.
        """
        part_totals = {
            f"{name}_{part}": Total(value)
            for name, amount in amounts.items()
            for part, value in vars(amount).items()
        }
        narrowed_cols = {name: money.narrowed(name) for name in amounts}
        return self.running(**part_totals).with_columns(**narrowed_cols)

    def preceding(self, **folds: Fold) -> OrderedGroups:
        """Add aggregates over the preceding rows, excluding the current row."""
        return self._fold(folds, -1)

    def overall(self, **folds: Fold) -> OrderedGroups:
        """Add aggregates over each row's entire group."""
        return self._fold(folds, Window.unboundedFollowing)

    def _fold(self, folds: Mapping[str, Fold], frame_end: int) -> OrderedGroups:
        def apply_window(df: DataFrame, keys: Sequence[str]) -> DataFrame:
            window = self._window(keys, self.order, frame_end)
            return df.withColumns(
                {
                    name: fold.along(fold.value).over(window)
                    for name, fold in folds.items()
                }
            )

        result = replace(self, whole=apply_window(self.whole, self.keys))
        if self.split is not None:
            partial_df = apply_window(self.split, [*self.keys, SEGMENT])
            hot_df = self._across_segments(
                partial_df, folds, frame_end == Window.unboundedFollowing
            )
            result = replace(result, split=hot_df)
        count_cols = [name for name, fold in folds.items() if isinstance(fold, Count)]
        if not count_cols:
            return result
        return result.with_columns(
            **{name: F.coalesce(name, F.lit(0)) for name in count_cols}
        )

    def _across_segments(
        self, partial_df: DataFrame, folds: Mapping[str, Fold], is_overall: bool
    ) -> DataFrame:
        """Merge segment-local aggregates with the carry from the group's other segments."""
        sort_key = F.struct(*self.order)
        segment_aggs = self.split.groupBy(*self.keys, SEGMENT).agg(
            *(
                fold.of_segment(sort_key, self.is_backwards).alias(name)
                for name, fold in folds.items()
            )
        )
        group_window = self._window(self.keys, [SEGMENT], Window.unboundedFollowing)
        carry_window = (
            group_window if is_overall else self._window(self.keys, [SEGMENT], -1)
        )
        carry_cols = (
            fold.across(F.col(name), carry_window).alias(name)
            for name, fold in folds.items()
        )
        # Wrap the join key in a struct to make the join null-safe.
        join_key = F.struct(*self.keys, SEGMENT)
        carry_df = segment_aggs.select(
            join_key.alias("_address"),
            F.struct(*carry_cols).alias("_carry"),
            (F.count("*").over(group_window) > 1).alias("_is_cut"),
        )
        # Each range bound splits at most one group, so this averages under two rows per segment.
        carry_df = materialize(carry_df.where("_is_cut").drop("_is_cut"), "carries")

        def merge_carry(name: str, fold: Fold) -> Column:
            carry = F.col("_carry")[name]
            data_type = partial_df.schema[name].dataType
            if is_overall:
                return F.coalesce(carry, F.col(name))
            return fold.merge(carry, F.col(name), data_type)

        return (
            partial_df.join(
                F.broadcast(carry_df), join_key == F.col("_address"), "left"
            )
            .withColumns(
                {name: merge_carry(name, fold) for name, fold in folds.items()}
            )
            .drop("_address", "_carry")
        )

    def _window(
        self, keys: Sequence[str], order_by: Sequence[str], frame_end: int
    ) -> WindowSpec:
        direction = F.desc if self.is_backwards else F.asc
        window = Window.partitionBy(*keys).orderBy(*map(direction, order_by))
        return window.rowsBetween(Window.unboundedPreceding, frame_end)


def _sample_segment_bounds(
    df: DataFrame, sort_key: Column, hot_keys: HotKeys
) -> list[str]:
    """Sample the lower bound of every segment except the first, returned in order as JSON."""
    fraction = min(1.0, _SAMPLES_PER_SEGMENT * hot_keys.segments / hot_keys.row_count)
    sample = df.select(sort_key.alias("place")).sample(fraction, seed=0)
    tiles = sample.withColumn(
        "tile", F.ntile(hot_keys.segments).over(Window.orderBy("place"))
    )
    # Collects only one row per segment to the driver.
    lower_bounds = tiles.groupBy("tile").agg(F.to_json(F.min("place"))).collect()
    return [bound for _, bound in sorted(lower_bounds)[1:]]


def _partition_by_segment(
    df: DataFrame, sort_key: Column, bounds: list[str]
) -> DataFrame:
    """Repartition rows by segment, assigned by binary search over the bounds.

    For any bounds, the segment id never decreases as the sort key increases.
    """
    bounds_type = ArrayType(df.select(sort_key).schema.toNullable()[0].dataType)
    lower_bounds = F.from_json(F.lit(f"[{','.join(bounds)}]"), bounds_type)

    def advance(segment: Column, step: Column) -> Column:
        has_reached_bound = F.try_element_at(lower_bounds, segment + step) <= sort_key
        return F.when(has_reached_bound, segment + step).otherwise(segment)

    steps = [1 << power for power in range(len(bounds).bit_length(), -1, -1)]
    segment = F.aggregate(F.lit(steps), F.lit(0), advance)
    return df.withColumn(SEGMENT, segment).repartitionById(len(bounds) + 1, SEGMENT)


def as_of_join(
    events: DataFrame,
    marks: DataFrame,
    keys: Sequence[str],
    time_col: str,
    hot_keys: HotKeys,
) -> DataFrame:
    """Join each event to the latest ``mark`` for its key at or before the event time.

    Both inputs must contain ``keys`` and ``time_col``. Among marks with the same time, the one with
    the highest ``tie`` is used. Events need a ``tie`` column only if a large number may share a
    time, so that they can be distributed across segments.
    """
    timeline = marks.withColumn("_is_event", F.lit(False)).unionByName(
        events.withColumn("_is_event", F.lit(True)), allowMissingColumns=True
    )
    groups = OrderedGroups.of(timeline, keys, [time_col, "_is_event", "tie"], hot_keys)
    return (
        groups.running(_latest=Last("mark"))
        .rows.where("_is_event")
        .select(*events.columns, F.col("_latest").alias("mark"))
    )


def numbered(df: DataFrame, order_by: Sequence[Column], output_col: str) -> DataFrame:
    """Add a global 1-based row number in the given order, without a single-partition window."""
    partitioned_df = df.repartitionByRange(*order_by).withColumn(
        SEGMENT, F.spark_partition_id()
    )
    partitioned_df = materialize(partitioned_df, "ranges")
    # Collects only one count per partition to the driver.
    counts = dict(partitioned_df.groupBy(SEGMENT).count().collect())
    sizes = (
        counts.get(partition_id, 0) for partition_id in range(max(counts, default=0))
    )
    offsets = F.lit(list(accumulate(sizes, initial=0))).cast("array<long>")
    local_row_number = F.row_number().over(
        Window.partitionBy(SEGMENT).orderBy(*order_by)
    )
    return partitioned_df.withColumn(
        output_col, offsets[F.col(SEGMENT)] + local_row_number
    ).drop(SEGMENT)
