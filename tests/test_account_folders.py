"""Test that a single task writes each account's folder and accounts are spread across tasks."""

import pytest
from pyspark.sql import functions as F

from marginbook.functions.times import Period
from marginbook.plans import layouts
from marginbook.plans.export import LedgerExport
from marginbook.storage.editions import Edition
from tests.support import fill, table

ACCOUNTS = 12


@pytest.fixture
def export(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    fills = [fill(i, 1, account_id=i % ACCOUNTS, market=f"A{i}-USD") for i in range(48)]
    return LedgerExport(fills=table(session, "fills", fills))


def assert_one_writer_per_account(spark, output_dir, dataset):
    """Assert that each account is written by one task and that more than one task writes.

    Each task lists its output in a separate manifest file, so the file name identifies the task.
    """
    manifest_df = Edition.current(spark, output_dir).read_table(dataset)
    writers = set(manifest_df.select("account_id", F.input_file_name()).collect())
    assert len(writers) == ACCOUNTS and len({task for _, task in writers}) > 1


def test_audit_tables_are_written_by_one_task_per_account(spark, export, tmp_path):
    export.deliver(tmp_path, layouts.TRADE_DATA)
    assert_one_writer_per_account(spark, tmp_path, layouts.TRADE_DATA.name)
