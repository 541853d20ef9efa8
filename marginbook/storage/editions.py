"""Versioned job output that is replaced atomically and can be resumed after an interruption.

Each job run writes a new ``edition-NNNNNN`` folder inside the output folder. The latest complete
edition is the job's output, so a rerun replaces the previous one atomically and a failed run
replaces nothing. The ``CURRENT`` file points to that edition for readers outside this library.
Older editions are retained until their owner deletes them.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marginbook.storage.csv_output import CsvTables, WrittenFiles
from marginbook.storage.folder import Folder
from marginbook.storage.scratch import scratch_scope

CURRENT = "CURRENT"

_EDITION_NAME_PATTERN = re.compile(r"edition-([0-9]{6})")
_TABLE_NAME_PATTERN = re.compile(r"[^\W_][\w -]*")


@dataclass(frozen=True)
class Edition:
    """Named tables and CSV datasets, each visible only once its commit record is published.

    ``run_no`` is 1 for the run that created the edition, and higher for runs that resume it.
    """

    folder: Folder
    run_no: int = 1

    @classmethod
    def begin(cls, spark: SparkSession, output_path: str) -> Edition:
        existing = cls._all(spark, output_path)
        number = (
            int(_EDITION_NAME_PATTERN.fullmatch(existing[-1].folder.name)[1]) + 1
            if existing
            else 1
        )
        edition = cls(Folder.at(spark, output_path) / f"edition-{number:06d}")
        edition._state.publish("begun", {})
        return edition

    @classmethod
    def resume(
        cls, spark: SparkSession, output_path: str, origin: dict[str, Any]
    ) -> Edition:
        """Resume the latest edition, which must have the same origin.

        Start a new edition if none exists or the latest stopped before recording its origin.
        """
        latest = next(reversed(cls._all(spark, output_path)), None)
        recorded = latest and latest.origin()
        if not recorded:
            return cls.begin(spark, output_path)
        changed = [
            name for name in recorded | origin if recorded.get(name) != origin.get(name)
        ]
        if changed:
            raise ValueError(
                f"cannot resume {latest.folder.path} with other {', '.join(changed)}"
            )
        return cls(
            latest.folder,
            max(map(latest.written_in_run, latest.finished()), default=0) + 1,
        )

    @classmethod
    def current(cls, spark: SparkSession, output_path: str) -> Edition:
        """Return the latest complete edition, which is the one readers should use."""
        for edition in reversed(cls._all(spark, output_path)):
            if edition.is_complete():
                return edition
        raise FileNotFoundError(f"{output_path} holds no complete edition")

    @classmethod
    def numbered(cls, spark: SparkSession, output_path: str, number: int) -> Edition:
        """Return a complete edition by number, even if it has since been replaced."""
        edition = cls(Folder.at(spark, output_path) / f"edition-{number:06d}")
        if not edition.is_complete():
            raise FileNotFoundError(f"{output_path} holds no complete edition {number}")
        return edition

    @classmethod
    def standings(
        cls, spark: SparkSession, output_path: str
    ) -> list[tuple[Edition, str]]:
        """List all editions in order, each with its status.

        The status is ``current``, ``resumable``, ``replaced`` or ``abandoned``. Replaced and
        abandoned editions are no longer read, so their owner can delete them.
        """
        editions = cls._all(spark, output_path)
        complete = [edition for edition in editions if edition.is_complete()]

        def get_status(edition: Edition) -> str:
            if edition in complete:
                return "current" if edition == complete[-1] else "replaced"
            return "resumable" if edition == editions[-1] else "abandoned"

        return [(edition, get_status(edition)) for edition in editions]

    @classmethod
    def _all(cls, spark: SparkSession, output_path: str) -> list[Edition]:
        root = Folder.at(spark, output_path)
        return [
            cls(root / name)
            for name in root.names()
            if _EDITION_NAME_PATTERN.fullmatch(name)
        ]

    @property
    def spark(self) -> SparkSession:
        return self.folder.spark

    @property
    def _state(self) -> Folder:
        return self.folder / "_state"

    @property
    def _finished(self) -> Folder:
        return self.folder / "_finished"

    @property
    def _tables(self) -> Folder:
        return self.folder / "_tables"

    def is_complete(self) -> bool:
        return "complete" in self._state.names()

    def complete(self) -> Edition:
        """Mark this edition as complete and update the ``CURRENT`` pointer."""
        if not self.is_complete():
            self._state.publish("complete", {})
        output_folder = self.folder.parent
        output_folder.write_text(
            CURRENT, f"{self.current(self.spark, output_folder.path).folder.name}\n"
        )
        return self

    def origin(self) -> dict[str, Any] | None:
        """Return the edition's provenance metadata, or None if it has not been recorded."""
        return self._state.record("origin") if "origin" in self._state.names() else None

    def record_origin(self, origin: dict[str, Any]) -> None:
        self._state.publish("origin", origin)

    def finished(self) -> list[str]:
        """Return the names of the fully written tables and datasets."""
        return self._finished.names()

    def datasets(self) -> list[str]:
        """Return the names of the finished tables that are CSV manifests."""

        def get_columns(name: str) -> set[str]:
            return {
                column["name"]
                for column in self._finished.record(name)["schema"]["fields"]
            }

        return [
            name
            for name in self.finished()
            if {"path", "header", "ranges"} <= get_columns(name)
        ]

    def written_in_run(self, name: str) -> int:
        return self._finished.record(name)["run_no"]

    def write_table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Write a DataFrame as a Parquet table and publish its commit record."""
        if not _TABLE_NAME_PATTERN.fullmatch(name):
            raise ValueError(
                f"use letters, digits, spaces, '_' and '-' in a name, not {name!r}"
            )
        table = self._tables.fresh(name)
        df.write.parquet(table.path, partitionBy=list(partition_by) or None)
        record = {
            "table": table.name,
            "schema": df.schema.jsonValue(),
            "run_no": self.run_no,
        }
        self._finished.publish(name, record)

    def write_csv(self, name: str, tables: CsvTables) -> None:
        """Write CSV files and store their manifest as the table ``name``."""
        with scratch_scope(), tables.writing(self.folder) as manifest:
            self.write_table(name, manifest)

    def read_table(self, *names: str) -> DataFrame:
        """Read one or more finished tables that share a schema."""
        unfinished = sorted(set(names) - set(self.finished()))
        if unfinished:
            raise FileNotFoundError(
                f"not finished in {self.folder.path}: {', '.join(unfinished)}"
            )
        records = [self._finished.record(name) for name in names]
        paths = [(self._tables / record["table"]).path for record in records]
        return self.spark.read.schema(
            StructType.fromJson(records[0]["schema"])
        ).parquet(*paths)

    def read_csv(self, *names: str) -> WrittenFiles:
        """Return the files of one or more finished CSV datasets."""
        return WrittenFiles.of(self.read_table(*names), self.folder)
