"""Tests that task count, not task size, grows with the input and that results are unchanged."""

from pyspark.sql import functions as F

from marginbook.operators import hot_keys
from marginbook.queries import accounting
from tests.support import fill, format_rows, write_tables


def assert_more_tasks_and_same_rows(query, spark, folder, monkeypatch):
    """Check the query on input where account 0 is a hot key and every fill is duplicated."""
    session = spark.newSession()
    session.conf.set(hot_keys.HOT_KEY_ROWS_CONF, "100")
    fills = [
        fill(fill_id, 1, account_id=max(fill_id - 60, 0), fee=1)
        for fill_id in range(260)
    ]
    data_dir = write_tables(folder, {"fills": fills * 2})
    expected = format_rows(query(session, data_dir))
    monkeypatch.setattr(hot_keys, "task_slots", lambda _: 8)
    monkeypatch.setattr(hot_keys, "_ROWS_PER_TASK", 20)
    result_df = query(session, data_dir).withColumn("task", F.spark_partition_id())
    lines, partition_ids = zip(
        *(line.rsplit(",", 1) for line in format_rows(result_df)), strict=True
    )
    assert sorted(lines) == expected and len(set(partition_ids)) > 20


def test_compaction_task_count_scales_with_fills(spark, tmp_path, monkeypatch):
    assert_more_tasks_and_same_rows(
        accounting.trades_ledger_compact, spark, tmp_path, monkeypatch
    )


def test_negative_balance_task_count_scales_with_input(spark, tmp_path, monkeypatch):
    query = accounting.negative_balance_spells
    assert_more_tasks_and_same_rows(query, spark, tmp_path, monkeypatch)
