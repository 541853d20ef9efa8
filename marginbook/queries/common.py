"""Shared defaults and I/O helpers for the built-in jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from marginbook.functions.times import Period
from marginbook.operators.positions import Positions
from marginbook.plans.export import LedgerExport
from marginbook.plans.layouts import DATASETS, Layout
from marginbook.sources.csv_files import CsvFiles, read_files
from marginbook.sources.tables import read_table
from marginbook.storage.editions import Edition
from marginbook.storage.scratch import create_scratch_folder, scratch_scope

TAX_YEAR = Period.year(2023)


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    return output or create_scratch_folder(spark, "output").path


def read_exports(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read the transfers, funding payments and fills tables, in that order."""
    return (
        read_table(spark, data_dir, "transfers"),
        read_table(spark, data_dir, "funding_payments"),
        read_table(spark, data_dir, "fills"),
    )


@scratch_scope()
def export_history(
    spark: SparkSession,
    data_dir: str,
    output: str,
    datasets: Sequence[Layout] = DATASETS,
) -> Edition:
    """Write the datasets (all nine by default), then release intermediate results."""
    return LedgerExport(*read_exports(spark, data_dir)).run(output, datasets)


def read_positions(spark: SparkSession, data_dir: str) -> Positions:
    return Positions(read_table(spark, data_dir, "fills"))


def read_uploads(spark: SparkSession, data_dir: str) -> CsvFiles:
    return read_files(spark, data_dir, "upload_files")
