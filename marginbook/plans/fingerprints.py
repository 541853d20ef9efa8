"""Input table checksums, collected as observed metrics to avoid an extra scan."""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce
from threading import Event, Lock, get_ident

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marginbook.session import run_concurrently

Checksums = list[int | None]

# Spark reports an observation shortly after its job finishes, unless the event is dropped.
_POLLS, _POLL_SECONDS = 500, 0.02
_ROWS_PER_PARTITION = 2**33


class Fingerprint:
    """A row count and two checksums over the given columns, all independent of row order."""

    def __init__(self, table: DataFrame, columns: Sequence[str]):
        self._table = table.select(*columns)
        # Spark's hashes skip nulls, so add null flags to detect a value moving to an adjacent null column.
        hash_inputs = (*columns, *map(F.isnull, columns))
        self._hashes = {
            "_short": F.hash(*hash_inputs),
            "_long": F.xxhash64(*hash_inputs),
        }
        self._sums = F.array(F.count("*"), F.sum("_short"), F.bit_xor("_long")).alias(
            "sums"
        )
        self._observation = Observation()
        self._handing_out = Lock()
        self.reading_thread: int | None = None

    def for_a_pass(self) -> DataFrame:
        """Return the selected columns for a full scan. Only the first caller's job collects checksums."""
        with self._handing_out:
            if self.reading_thread is not None:
                return self._table
            self.reading_thread = get_ident()
        hashed_df = self._table.withColumns(
            self._hashes | {"_row": F.monotonically_increasing_id()}
        )
        first_row_ids = F.collect_list(
            F.when(F.col("_row") % _ROWS_PER_PARTITION == 0, F.col("_row"))
        )
        observed_df = hashed_df.observe(
            self._observation, self._sums, first_row_ids.alias("first_rows")
        )
        return observed_df.select(*self._table.columns)

    def scanned(self) -> Checksums:
        """Compute the checksums with a dedicated table scan."""
        return self._table.withColumns(self._hashes).agg(self._sums).first()[0]

    def by(self, key: str) -> DataFrame:
        """Compute per-key checksums as ``sums``, using map-side partial aggregation."""
        return self._table.withColumns(self._hashes).groupBy(key).agg(self._sums)

    def observed(self) -> Checksums:
        """Return the checksums observed during a successful pass.

        Falls back to a table scan if Spark dropped the metrics, as it does when it prunes an empty
        stage, or if a partition was counted twice because its executor was lost.
        """
        java_observation = self._observation._jo
        for _ in range(_POLLS):
            if java_observation.future().isCompleted():
                break
            time.sleep(_POLL_SECONDS)
        if (
            not java_observation.future().isCompleted()
            or not java_observation.getRow().size()
        ):
            return self.scanned()
        checksums, first_row_ids = self._observation.get.values()
        return (
            checksums
            if len(set(first_row_ids)) == len(first_row_ids)
            else self.scanned()
        )


def compute_checksums_by_key(
    key: str, fingerprints: Mapping[str, Fingerprint]
) -> DataFrame:
    """Return one row per key with a ``checksums`` field per table, null if the table lacks the key."""
    table_dfs = (
        fingerprint.by(key).withColumn("table", F.lit(name))
        for name, fingerprint in fingerprints.items()
    )
    sums_by_table = F.map_from_entries(F.collect_list(F.struct("table", "sums"))).alias(
        "sums"
    )
    checksums = F.struct(*(F.col("sums")[name].alias(name) for name in fingerprints))
    grouped_df = reduce(DataFrame.union, table_dfs).groupBy(key).agg(sums_by_table)
    return grouped_df.select(key, checksums.alias("checksums"))


def combine_checksums(checksums_by_key: DataFrame) -> dict[str, Checksums]:
    """Roll up ``compute_checksums_by_key`` output to the checksums a full scan of each table gives."""

    def aggregate_table(name: str) -> Column:
        row_count, hash32, hash64 = (F.col(name)[i] for i in range(3))
        return F.array(
            F.zeroifnull(F.sum(row_count)), F.sum(hash32), F.bit_xor(hash64)
        ).alias(name)

    flattened_df = checksums_by_key.select("checksums.*")
    return (
        flattened_df.agg(*map(aggregate_table, flattened_df.columns)).first().asDict()
    )


def total_row_count(checksums_by_key: DataFrame) -> Column:
    """Return each key's row count across all tables, given ``compute_checksums_by_key`` output."""
    table_names = checksums_by_key.schema["checksums"].dataType.names
    return sum(F.zeroifnull(F.col("checksums")[name][0]) for name in table_names)


def run_with_checksums(
    spark: SparkSession,
    jobs: Sequence[Callable],
    fingerprints: Mapping[str, Fingerprint],
    record_checksums: Callable[[dict[str, Checksums]], None],
) -> list:
    """Run jobs concurrently and record the checksums once the jobs that observe them finish.

    Once a job fails, no further observed metrics are trusted. Any missing checksums are computed
    with a table scan so that the failed run can still be resumed.
    """
    checksums, has_failed, lock = {}, Event(), Lock()

    def collect_checksums(
        get_checksums: Callable[[Fingerprint], Checksums], names: set[str]
    ) -> None:
        with lock:
            new_checksums = {
                name: get_checksums(fingerprints[name])
                for name in names - checksums.keys()
            }
            checksums.update(new_checksums)
            if new_checksums and len(checksums) == len(fingerprints):
                record_checksums(checksums)

    def run_job(job: Callable) -> object:
        try:
            result = job()
        except Exception:
            has_failed.set()
            raise
        tables_read = {
            name
            for name, fingerprint in fingerprints.items()
            if fingerprint.reading_thread == get_ident()
        }
        if not has_failed.is_set():
            collect_checksums(Fingerprint.observed, tables_read)
        return result

    try:
        return run_concurrently(spark, [partial(run_job, job) for job in jobs])
    finally:
        collect_checksums(Fingerprint.scanned, set(fingerprints))
