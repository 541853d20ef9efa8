"""Test task commit and abort, part-file merging, byte-range pruning and export input scans.

All failures are simulated.
"""

import os
from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import Observation
from pyspark.sql import functions as F

from marginbook.functions.times import Period
from marginbook.plans import layouts
from marginbook.plans.export import LedgerExport
from marginbook.plans.fingerprints import Fingerprint, run_with_checksums
from marginbook.sources import byte_ranges, listing
from marginbook.storage import csv_output, file_parts, file_ranges
from marginbook.storage.editions import Edition
from marginbook.storage.folder import Folder
from marginbook.storage.task_files import TaskAttempt, TaskFolder, staged
from tests.support import (
    fill,
    local_path,
    make_skew_session,
    table,
    format_rows,
    read_written_files,
)

FIRST_DAY = date(2022, 1, 1)


def list_output_files(root):
    paths = (str(path.relative_to(root)) for path in root.rglob("*") if path.is_file())
    return {
        path
        for path in paths
        if not path.startswith(("_tables", "_finished", "_state"))
    }


def test_task_output_is_hidden_until_commit_and_removed_on_abort(spark, tmp_path):
    with staged(Folder.at(spark, tmp_path)) as folder:
        with pytest.raises(RuntimeError, match="lost"), TaskAttempt(folder) as attempt:
            attempt.write([b"kept"], "a/first.csv")
            assert not (tmp_path / "a").exists()
            attempt.commit()
            attempt.write([b"dropped"], "a/second.csv")
            raise RuntimeError("lost")
        assert list_output_files(tmp_path) == {"a/first.csv"}
        TaskAttempt(folder).write([b"its process was killed"], "a/third.csv")
    assert [path.name for path in tmp_path.iterdir()] == ["a"]


def test_worker_crash_mid_write_leaves_no_orphan_files(
    either_way, tmp_path, monkeypatch
):
    original_runs = csv_output._runs

    def crash_on_first_attempt(batches):
        for run in original_runs(batches):
            yield run
            if run.place == 1 and TaskContext.get().attemptNumber() == 0:
                os._exit(1)

    monkeypatch.setattr(csv_output, "_runs", crash_on_first_attempt)
    fills = table(either_way, "fills", [fill(fill_id, 1) for fill_id in range(70)])
    edition = LedgerExport(fills=fills).run(tmp_path, [layouts.TRADES])
    (text,) = read_written_files(edition).values()
    assert text.count("\n") == 71
    assert list_output_files(local_path(edition)) == set(
        format_rows(edition.read_table("Trades"), "path")
    )


def test_failed_job_leaves_no_partial_ledger(spark, tmp_path):
    fills = table(spark, "fills", [fill(fill_id, 1) for fill_id in range(400)])
    tables = LedgerExport(fills=fills).csv_tables(layouts.TRADES)
    failing_line = F.when(F.col("fill_id") == 0, F.raise_error("lost")).otherwise(
        tables.line
    )
    with pytest.raises(PySparkException, match="lost"):
        Edition.begin(spark, tmp_path).write_csv(
            "Trades", replace(tables, line=failing_line)
        )
    assert not list(tmp_path.glob("*/account_id=*"))


@pytest.mark.parametrize(
    "storage", ["offsets", "concatenation", "neither", "losing writes"]
)
def test_part_merge_streams_only_as_a_fallback(spark, tmp_path, monkeypatch, storage):
    stream_calls = spark.sparkContext.accumulator(0)
    original_stream = file_parts._streamed

    def counting_stream(folder, parts):
        stream_calls.add(1)
        return original_stream(folder, parts)

    def fake_concatenate(folder, first, *others):
        root = Path(folder.path.removeprefix("file:"))
        with (root / first).open("ab") as target:
            for name in others:
                target.write((root / name).read_bytes())
                (root / name).unlink()

    class LossyShutil:
        @staticmethod
        def copyfileobj(source, target, _):
            target.write(bytes(source.size()))

    monkeypatch.setattr(file_parts, "_streamed", counting_stream)
    if storage in ("concatenation", "neither"):
        monkeypatch.setattr(TaskFolder, "is_mounted", False)
        monkeypatch.setattr(
            Folder, "can_concatenate", lambda _: storage == "concatenation"
        )
        monkeypatch.setattr(Folder, "concatenate", fake_concatenate)
    if storage == "losing writes":
        monkeypatch.setattr(file_parts, "shutil", LossyShutil)
    fills = table(
        make_skew_session(spark, 60), "fills", [fill(n, n) for n in range(1, 100)]
    )
    (text,) = read_written_files(
        LedgerExport(fills=fills).run(tmp_path, [layouts.TRADES])
    ).values()
    assert [int(line.split(",")[3]) for line in text.splitlines()[1:]] == list(
        range(99, 0, -1)
    )
    assert stream_calls.value == (storage in ("neither", "losing writes"))


@pytest.fixture(scope="module")
def history(spark, tmp_path_factory):
    """Export six fills a day for two years, with one five-month block and one undated fill."""

    def amount_for(fill_id):
        return {1500: 2, 2401: -2}.get(fill_id, 1 - fill_id % 2 * 2)

    def timestamp_for(fill_id):
        return f"{FIRST_DAY + timedelta(fill_id // 6)}T12:00:00Z"

    rows = [
        fill(fill_id, amount_for(fill_id), created_at=timestamp_for(fill_id))
        for fill_id in range(4380)
    ]
    rows += [
        fill(5000, 1, created_at="soon"),
        fill(-2, 1, market="B"),
        fill(-1, -1, market="B"),
    ]
    export = LedgerExport(fills=table(make_skew_session(spark, 3000), "fills", rows))
    datasets = [layouts.TRADES, layouts.TRADE_DATA, layouts.USDC_LOANS]
    return export.run(tmp_path_factory.mktemp("history"), datasets)


@pytest.fixture
def both_ways(spark, monkeypatch):
    """Return a helper that slices with and without range pruning and compares the bytes read."""
    bytes_read = spark.sparkContext.accumulator(0)
    original_read = byte_ranges._whole_lines

    def counting_read(*args, **kwargs):
        content, stop = original_read(*args, **kwargs)
        bytes_read.add(len(content))
        return content, stop

    def select_all_ranges(files_df, *_):
        return files_df.withColumn("needed", F.col("ranges"))

    def run(slice_fn, *args):
        monkeypatch.setattr(byte_ranges, "_whole_lines", counting_read)
        pruned_result = slice_fn(*args)
        pruned_bytes = bytes_read.value
        monkeypatch.setattr(file_ranges, "with_needed_ranges", select_all_ranges)
        full_scan_result = slice_fn(*args)
        assert 0 < pruned_bytes < 0.25 * (bytes_read.value - pruned_bytes)
        return pruned_result, full_scan_result

    return run


@pytest.mark.parametrize(
    "layout", [layouts.TRADES, layouts.USDC_LOANS], ids=lambda layout: layout.name
)
def test_fresh_export_computes_checksums_without_extra_scan(
    either_way, tmp_path, monkeypatch, layout
):
    payment = {"account_id": 1, "effective_at": "2023-01-01 00:00:00"}
    inputs = (
        table(either_way, "transfers", [{"transfer_id": 1, "account_id": 1}]),
        table(either_way, "funding_payments", [payment]),
        table(
            either_way,
            "fills",
            [fill(fill_id, 1) for fill_id in range(40)] + [fill(50, 0)],
        ),
    )
    expected_origin = LedgerExport(*inputs).origin
    monkeypatch.setattr(Fingerprint, "scanned", None)
    edition = LedgerExport(*inputs).run(
        tmp_path, [layouts.TRANSFERS, layouts.FUNDING, layout]
    )
    assert edition.origin() == expected_origin and expected_origin["fills"][0] == 41


def test_checksums_fall_back_to_scan_when_partition_is_double_counted(
    spark, monkeypatch
):
    fingerprint = Fingerprint(spark.range(10, numPartitions=2), ["id"])
    fingerprint.for_a_pass().collect()
    assert len(fingerprint._observation.get["first_rows"]) == 2
    monkeypatch.setattr(
        Observation, "get", {"sums": [15, 0, 0], "first_rows": [0, 2**33, 2**33]}
    )
    assert fingerprint.observed() == fingerprint.scanned()


def test_checksums_fall_back_to_scan_when_job_fails(spark):
    fingerprint = Fingerprint(spark.range(10, numPartitions=2), ["id"])
    recorded = []

    def failing_job():
        fingerprint.for_a_pass().select(
            F.assert_true(F.col("id") < 9, "lost")
        ).collect()

    with pytest.raises(PySparkException, match="lost"):
        run_with_checksums(
            spark, [failing_job], {"numbers": fingerprint}, recorded.append
        )
    assert recorded == [{"numbers": fingerprint.scanned()}]


def test_deliver_does_not_leak_cached_rdds(either_way, tmp_path):
    def get_cached_rdd_ids():
        return set(either_way.sparkContext._jsc.getPersistentRDDs().keys())

    cached_before = get_cached_rdd_ids()
    fills = table(either_way, "fills", [fill(n, 1) for n in range(40)])
    assert LedgerExport(fills=fills).deliver(tmp_path, layouts.TRADES).count() == 40
    assert get_cached_rdd_ids() <= cached_before


def test_small_files_of_an_account_are_read_in_order_by_one_task(spark, tmp_path):
    paths = [
        f"account_id={account_id}/{name}.csv"
        for account_id in range(4)
        for name in "fedcba"
    ]
    folder = TaskFolder.of(Folder.at(spark, tmp_path))
    for path in paths:
        folder.write(path, [b"a\n"])
    range_rows = [(path, 0, 2) for path in paths]
    ranges_df = spark.createDataFrame(range_rows, "path string, start long, end long")
    reads = (
        byte_ranges.read_ranges(ranges_df, folder)
        .select(F.spark_partition_id(), "path")
        .collect()
    )
    assert sorted(path for _, path in reads) == sorted(paths) and reads == sorted(reads)
    assert (
        len({(partition_id, os.path.dirname(path)) for partition_id, path in reads})
        == 4
    )


def test_small_files_are_prefetched_before_first_read(tmp_path, monkeypatch):
    folder = TaskFolder("LocalFileSystem", str(tmp_path))
    calls = []
    original_reader = TaskFolder.reader
    for name in "ab":
        (tmp_path / name).write_text(f"header\n{name}\n")

    def spy_reader(folder, path):
        calls.append(f"read {path}")
        return original_reader(folder, path)

    monkeypatch.setattr(os, "posix_fadvise", lambda *_: calls.append("ask"))
    monkeypatch.setattr(TaskFolder, "reader", spy_reader)
    ranges = pa.record_batch({"path": ["a", "b"], "start": [7, 7], "end": [9, 9]})
    (batch,) = byte_ranges._read(folder, [ranges])
    assert batch["content"].to_pylist() == ["a\n", "b\n"]
    assert calls == ["ask", "ask", "read a", "read b"]


def test_output_directory_is_created_only_once(tmp_path, monkeypatch):
    created_dirs, original_mkdir = [], os.mkdir

    def spy_mkdir(path, *mode):
        created_dirs.append(Path(path).name)
        original_mkdir(path, *mode)

    monkeypatch.setattr(os, "mkdir", spy_mkdir)
    with TaskAttempt(TaskFolder("LocalFileSystem", str(tmp_path))) as attempt:
        for name in "abc":
            attempt.write([b"header\n", name.encode()], f"Output/{name}.csv")
    assert created_dirs == ["Output"]
    assert list_output_files(tmp_path) == {f"Output/{name}.csv" for name in "abc"}


def test_small_directories_are_listed_in_one_batch(tmp_path):
    folder = TaskFolder("LocalFileSystem", str(tmp_path))
    names = list("abcdef")
    for name in names:
        folder.write(f"{name}/ledger.csv", [b"a\n"])
    (batch,) = listing._list_children(folder, [pa.record_batch({"path": names})])
    assert batch["path"].to_pylist() == [f"{name}/ledger.csv" for name in names]
