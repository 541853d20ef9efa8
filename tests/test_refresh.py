"""Test that a refresh produces the same files as a full export. Failures and corruption are simulated."""

import os
import shutil
from decimal import Decimal

import pytest
from pyarrow import fs

from marginbook.plans import layouts
from marginbook.plans.export import LedgerExport
from marginbook.storage.task_files import TaskAttempt, TaskFolder
from tests.support import fill, table

TRADES_ONLY = [layouts.TRADES]


def transfer(account_id, **overrides):
    return {
        "transfer_id": account_id,
        "account_id": account_id,
        "debit_amount": Decimal(5),
        **overrides,
    }


def payment(account_id, amount):
    return {
        "account_id": account_id,
        "effective_at": "2023-01-01T00:00:00Z",
        "payment": amount,
    }


def make_three_account_export(spark, **options):
    rows = [fill(account_id, 1, account_id=account_id) for account_id in (1, 2, 3)]
    return LedgerExport(fills=table(spark, "fills", rows), **options)


@pytest.mark.parametrize("offered", ["links", "copies", "neither"])
def test_file_reuse_prefers_hard_link_and_falls_back_to_copy(
    tmp_path, monkeypatch, offered
):
    def raise_unsupported(*_):
        raise OSError("not supported")

    class NoCopyFileSystem(fs.LocalFileSystem):
        copy_file = raise_unsupported

    if offered != "links":
        monkeypatch.setattr(os, "link", raise_unsupported)
    if offered == "neither":
        monkeypatch.setattr(fs, "LocalFileSystem", NoCopyFileSystem)
    source, target = (
        TaskFolder("LocalFileSystem", str(tmp_path / name), {}, "drafts")
        for name in "ab"
    )
    source.write("own/file.csv", [b"content"])
    for _ in ("first attempt", "second attempt"):
        with TaskAttempt(target) as attempt:
            attempt.take_over(source, "own/file.csv")
    (reused_file,) = (tmp_path / "b/own").iterdir()
    assert reused_file.read_bytes() == b"content"
    assert reused_file.samefile(tmp_path / "a/own/file.csv") == (offered == "links")
