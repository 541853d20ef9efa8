"""Validate customer-uploaded exports, select the latest files and parse them into typed rows."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from marginbook.functions.columns import reusable
from marginbook.functions.money import read_number
from marginbook.sources.csv_files import (
    CsvFiles,
    field,
    source_file_columns,
    header_position,
)
from marginbook.sources.tables import SCHEMAS

ACCEPTED = "accepted"


@dataclass(frozen=True)
class ExportKind:
    """A kind of exchange export and the mapping from its CSV header names to table columns."""

    file_name: str
    table: str
    required: Mapping[str, str]
    optional: Mapping[str, str]
    id_column: str | None = None

    @property
    def columns(self) -> dict[str, str]:
        return {**self.required, **self.optional}


# File names and header names as the exchange writes them.
TRANSFERS_FILE = ExportKind(
    "Transfers.csv",
    "transfers",
    required={
        "createdAt": "created_at",
        "type": "transfer_type",
        "debitAsset": "debit_asset",
        "creditAsset": "credit_asset",
        "debitAmount": "debit_amount",
        "creditAmount": "credit_amount",
        "transactionHash": "transaction_hash",
    },
    optional={
        "status": "status",
        "confirmedAt": "confirmed_at",
        "fromAddress": "from_address",
        "toAddress": "to_address",
    },
    id_column="transfer_id",
)
FUNDING_FILE = ExportKind(
    "Funding.csv",
    "funding_payments",
    required={"effectiveAt": "effective_at", "payment": "payment"},
    optional={"market": "market"},
)
TRADES_FILE = ExportKind(
    "Trades.csv",
    "fills",
    required={
        "createdAt": "created_at",
        "market": "market",
        "side": "side",
        "size": "fill_size",
        "price": "price",
        "fee": "fee",
    },
    optional={"liquidity": "liquidity", "type": "order_type"},
    id_column="fill_id",
)
EXPORT_KINDS = {
    kind.file_name: kind for kind in (TRANSFERS_FILE, FUNDING_FILE, TRADES_FILE)
}


def get_export_kind(file_name: str) -> ExportKind:
    if file_name not in EXPORT_KINDS:
        raise ValueError(
            f"unknown export {file_name!r}; use one of {', '.join(EXPORT_KINDS)}"
        )
    return EXPORT_KINDS[file_name]


@reusable
def _missing_columns() -> Column:
    def required_headers(kind: ExportKind) -> Column:
        return F.when(F.col("file_name") == kind.file_name, F.lit(list(kind.required)))

    return F.array_except(
        F.coalesce(*map(required_headers, EXPORT_KINDS.values())), "header"
    )


@reusable
def _validation_status() -> Column:
    return (
        F.when(~F.col("file_name").isin(*EXPORT_KINDS), "unknown_name")
        .when(F.col("header").isNull(), "empty")
        .when(F.size(_missing_columns()) > 0, "missing_columns")
        .otherwise(ACCEPTED)
    )


def verdicts(uploads: CsvFiles) -> DataFrame:
    """Return the validation result for each file, based only on its name and header."""
    missing = F.nullif(F.array_join(_missing_columns(), ","), F.lit(""))
    return uploads.files().select(
        *source_file_columns(uploads.catalog),
        "account_id",
        "file_name",
        "uploaded_at",
        _validation_status().alias("verdict"),
        missing.alias("missing_columns"),
    )


def filter_accepted(uploads: CsvFiles) -> CsvFiles:
    return uploads.where(_validation_status() == ACCEPTED)


def get_rejected_files(validation_results: DataFrame) -> DataFrame:
    return validation_results.where(F.col("verdict") != ACCEPTED)


def upload_order() -> Column:
    """Return a sort key that ranks newer uploads higher, breaking ties by highest ``file_id``."""
    return F.struct("uploaded_at", "file_id")


def get_latest_files(validation_results: DataFrame) -> DataFrame:
    """Return the latest accepted file per account and file name from the ``verdicts`` output."""
    return (
        validation_results.where(F.col("verdict") == ACCEPTED)
        .groupBy("account_id", "file_name")
        .agg(F.max(upload_order()).alias("newest"))
        .select("account_id", "file_name", "newest.*")
    )


def find_missing_files(validation_results: DataFrame) -> DataFrame:
    """Return the exports with no accepted file, for each account with at least one upload."""
    accepted_names = F.collect_set(
        F.when(F.col("verdict") == ACCEPTED, F.col("file_name"))
    )
    missing_names = F.array_except(F.lit(list(EXPORT_KINDS)), accepted_names)
    return (
        validation_results.groupBy("account_id")
        .agg(missing_names.alias("lacking"))
        .select("account_id", F.explode("lacking").alias("file_name"))
    )


def parse_typed_records(uploads: CsvFiles, kind: ExportKind) -> DataFrame:
    """Parse the files of one export kind into the column names and types of its table.

    Exports list their newest row first, so the id used for ordering is the negated ``source_row``.
    Unknown columns pass through in ``extra_names`` and ``extra_values``. A malformed record has
    ``is_broken`` set and keeps only its raw ``line``.
    """

    def parse_field(header_name: str, column: str) -> Column:
        target_type = SCHEMAS[kind.table][column].dataType
        text = field(header_name)
        value = (
            read_number(text, target_type)
            if isinstance(target_type, DecimalType)
            else text
        )
        return value.alias(column)

    def extract_extras(array_col: str) -> Column:
        return F.transform(
            "extra_places", lambda pos: F.coalesce(F.get(array_col, pos - 1), F.lit(""))
        )

    known_positions = F.array(
        *(header_position(name).cast("int") for name in kind.columns)
    )
    extra_positions = F.array_except(
        F.sequence(F.lit(1), F.size("header")), known_positions
    )
    id_cols = [(-F.col("source_row")).alias(kind.id_column)] if kind.id_column else []
    return (
        uploads.named(kind.file_name)
        .with_columns(extra_places=extra_positions)
        .records()
        .select(
            *source_file_columns(uploads.catalog),
            "source_row",
            "account_id",
            "uploaded_at",
            *id_cols,
            *(
                parse_field(header_name, column)
                for header_name, column in kind.columns.items()
            ),
            extract_extras("header").alias("extra_names"),
            extract_extras("fields").alias("extra_values"),
            "is_broken",
            F.when(F.col("is_broken"), F.col("line")).alias("line"),
        )
    )


def drop_malformed_records(records: DataFrame) -> DataFrame:
    return records.where(~F.col("is_broken")).drop("is_broken", "line")
