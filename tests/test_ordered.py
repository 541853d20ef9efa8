import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from marginbook.operators.hot_keys import HotKeys
from marginbook.operators.ordered import (
    SEGMENT,
    Count,
    First,
    Max,
    Last,
    Min,
    OrderedGroups,
    Total,
    numbered,
)
from marginbook.operators.totals import with_group_aggregates
from tests.support import assert_same_rows, records, make_skew_session

ROW_SCHEMA = "key string, place long, value long"


@pytest.fixture(scope="module")
def rows():
    """Return skewed rows with two hot keys (one of them null) and long runs of null values."""
    rng = random.Random(1)
    return [
        (rng.choice(["big"] * 20 + [None] * 10 + ["a", "b"]), sort_key, value)
        for sort_key in range(300)
        for value in [
            rng.randint(-9, 9) if rng.random() < 0.7 and sort_key // 60 % 2 else None
        ]
    ]


def folds():
    return {
        "total": Total("value"),
        "positive": Count(F.col("value") > 0),
        "highest": Max("value"),
        "lowest": Min("value"),
        "first": First("value"),
        "last": Last("value"),
    }


def reference_window_aggregates(rows, in_frame):
    for current_idx, (key, sort_key, value) in enumerate(rows):
        frame_values = [
            other[2]
            for idx, other in enumerate(rows)
            if other[0] == key and other[2] is not None and in_frame(idx, current_idx)
        ]
        yield {
            "key": key,
            "place": sort_key,
            "value": value,
            "total": sum(frame_values) if frame_values else None,
            "positive": sum(value > 0 for value in frame_values),
            "highest": max(frame_values, default=None),
            "lowest": min(frame_values, default=None),
            "first": frame_values[0] if frame_values else None,
            "last": frame_values[-1] if frame_values else None,
        }


def test_window_aggregates_match_reference_in_both_directions(either_way, rows):
    df = either_way.createDataFrame(rows, ROW_SCHEMA)
    groups = OrderedGroups.of(df, ["key"], ["place"], HotKeys.find(df, "key"))
    for ordered_groups, ordered_rows in (
        (groups, rows),
        (groups.backwards(), rows[::-1]),
    ):
        for aggregate, in_frame in (
            (ordered_groups.running, lambda idx, current_idx: idx <= current_idx),
            (ordered_groups.preceding, lambda idx, current_idx: idx < current_idx),
            (ordered_groups.overall, lambda idx, current_idx: True),
        ):
            assert_same_rows(
                records(aggregate(**folds()).rows),
                reference_window_aggregates(ordered_rows, in_frame),
            )


def test_hot_key_is_split_across_partitions_by_default(spark):
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 5_000).alias("key")
    df = spark.range(600_000).select(key, "id")
    hot_keys = HotKeys.find(df, "key")
    split_df = OrderedGroups.of(df, ["key"], ["id"], hot_keys).split
    partitions = records(split_df.groupBy("key", F.spark_partition_id()).count())
    assert {partition["key"] for partition in partitions} == {-1}
    assert max(partition["count"] for partition in partitions) < 600_000 / 16


def test_uniformly_distributed_keys_are_not_hot(spark):
    assert not HotKeys.find(
        spark.range(600_000).select((F.col("id") % 50).alias("key")), "key"
    )


def test_duplicate_rows_are_dropped_before_causing_skew(spark):
    session = make_skew_session(spark)
    df = session.createDataFrame(
        [("a", 1, 5)] * 200 + [("a", 2, 6), ("b", 1, 7)] * 2, ROW_SCHEMA
    )
    groups = OrderedGroups.of_distinct(df, ["key"], "place", HotKeys.find(df, "key"))
    assert groups.split.select(SEGMENT).count() == 2
    totals_df = groups.running(total=Total("value")).rows
    assert sorted(row.total for row in totals_df.collect()) == [5, 7, 11]


def test_salted_join_keeps_every_row_once(spark, rows):
    session = make_skew_session(spark)
    df = session.createDataFrame(rows, ROW_SCHEMA)
    summary_df = session.createDataFrame(
        [("big", 1), ("a", 2)], "key string, extra long"
    )
    joined_df = HotKeys.find(df, "key").attach(df, summary_df, ["key"], "left")
    expected = Counter((*row, {"big": 1, "a": 2}.get(row[0])) for row in rows)
    assert Counter(map(tuple, joined_df.collect())) == expected


def test_group_aggregates_keep_hot_key_split_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = session.range(9000).withColumn("key", F.greatest("id", F.lit(8989)))
    aggregates = {"size": (F.sum, F.lit(1)), "lowest": (F.min, "id")}
    aggregated_df = with_group_aggregates(
        df, ["key"], ["id"], having=F.col("size") > 1, **aggregates
    )
    partitions = (
        aggregated_df.groupBy("key", "size", "lowest", F.spark_partition_id())
        .count()
        .collect()
    )
    assert {row[:3] for row in partitions} == {(8989, 8990, 0)}
    assert (
        sum(row["count"] for row in partitions)
        == 8990
        > 2 * max(row["count"] for row in partitions)
    )


def test_rejects_hot_key_columns_outside_group_keys(spark):
    with pytest.raises(ValueError, match="tear"):
        OrderedGroups.of(spark.range(1), ["id"], ["id"], HotKeys(("other",)))


def test_global_row_numbers_follow_sort_order(spark):
    ranked_df = numbered(spark.range(500), [F.desc("id")], "rank")
    assert sorted(map(tuple, ranked_df.collect())) == [
        (value, 500 - value) for value in range(500)
    ]
