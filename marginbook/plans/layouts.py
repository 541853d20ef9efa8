"""Layouts of the nine export datasets: output folders and header-to-column mappings."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from marginbook.functions.csv_text import quote, quote_header_name, typed_field
from marginbook.functions.times import read_time
from marginbook.operators.ordered import OrderedGroups
from marginbook.operators.slicing import LEDGER_DATE
from marginbook.storage.csv_output import CsvTables, sanitize_file_name

LEDGER_FOLDER = "Output"
ALL_PAIRS = "ALL"
# Key columns that identify an exported file or its slice.
FILE_KEYS = ("account_id", "dataset", "pair")
# Header of the audit table's row number column.
ROW_NUMBER = ""
# Marks a placeholder row that writes no record and only ensures that its group gets a file.
HEADER_ONLY = "_header_only"

# Only matching pair names are used verbatim, so that no two file names differ only by case.
_SAFE_PAIR_FILENAME_PATTERN = r"\A[A-Z0-9][A-Z0-9-]*\.csv\z"


@dataclass(frozen=True)
class FileFormat:
    """Format options specific to the tax tool: the name of its date header."""

    date_header: str = LEDGER_DATE


@dataclass(frozen=True)
class Layout:
    """Output layout of a dataset with one file per account, or per account and pair.

    ``columns`` maps each header, in file order, to its source column. With ``has_extras``, extra
    input columns are written before the last column. ``dated_by`` is the timestamp or string
    column used for date slicing, and ``block`` is the column used to trim a slice.
    """

    name: str
    columns: Mapping[str, str]
    is_per_pair: bool = False
    has_extras: bool = False
    dated_by: str | None = "ledger_date"
    block: str | None = None

    def csv_tables(self, groups: OrderedGroups, file_format: FileFormat) -> CsvTables:
        """Map the groups to ``account_id=<id>/Output/<name>.csv`` or ``.../<name>/<pair>.csv``."""
        schema = groups.whole.schema
        header_names = [
            file_format.date_header if name == LEDGER_DATE else name
            for name in self.columns
        ]
        header = [F.lit(quote_header_name(name)) for name in header_names]
        fields = [
            typed_field(column, schema[column].dataType)
            for column in self.columns.values()
        ]
        if self.has_extras:
            header.insert(-1, F.transform("extra_names", quote))
            fields.insert(-1, F.transform("extra_values", quote))
        line = F.concat_ws(",", *fields)
        if HEADER_ONLY in schema.names:
            line = F.when(F.col(HEADER_ONLY).isNull(), line)
        folder, file_name, pair = self._place()
        return CsvTables(
            groups,
            path=F.concat_ws("/", partition_dir("account_id"), folder, file_name),
            header=F.concat_ws(",", *header),
            line=line,
            described={
                "account_id": F.col("account_id"),
                "dataset": F.lit(self.name),
                "pair": pair,
                "folder": folder,
                "file_name": file_name,
            },
            time=self._time(schema),
            block=F.col(self.block) if self.block else F.lit(None),
        )

    def _time(self, schema: StructType) -> Column:
        if self.dated_by is None:
            return F.lit(None)
        is_string = isinstance(schema[self.dated_by].dataType, StringType)
        return read_time(self.dated_by) if is_string else F.col(self.dated_by)

    def _place(self) -> tuple[Column, Column, Column]:
        name, pair = F.lit(self.name), F.col("pair")
        if self.is_per_pair:
            return (
                sanitize_file_name(name),
                sanitize_file_name(pair, ".csv", _SAFE_PAIR_FILENAME_PATTERN),
                pair,
            )
        return F.lit(LEDGER_FOLDER), sanitize_file_name(name, ".csv"), F.lit(ALL_PAIRS)


def partition_dir(id_column: str) -> Column:
    """Return a Hive-style partition directory name such as ``account_id=7``."""
    return F.concat(F.lit(f"{id_column}="), F.col(id_column).cast("string"))


def date_place() -> Column:
    """Return the date's 1-based index in an exported ``header``: first, or after the row number."""
    return F.when(F.get("header", 0) == ROW_NUMBER, 2).otherwise(1)


def amount_place() -> Column:
    """Return the 1-based index of the amount (received amount if two-sided) in an exported ``header``."""
    amount_header = F.when(is_two_sided(), "Received Amount").otherwise("Amount")
    # Search from the end, because a passthrough input column may have the same name.
    return F.size("header") + 1 - F.array_position(F.reverse("header"), amount_header)


def is_two_sided() -> Column:
    """Return whether the ``dataset`` has received and sent amounts rather than one signed amount."""
    return F.col("dataset").isin(
        [layout.name for layout in DATASETS if "Sent Amount" in layout.columns]
    )


# Dataset names and headers must match the tax tool's import format.
_TRADE_HEADERS = {
    LEDGER_DATE: "ledger_date",
    "Pair": "pair",
    "Side": "side",
    "Amount": "amount",
    "Price": "price",
    "Total": "total",
    "Fee Amount": "fee_amount",
    "Fee Currency": "fee_currency",
}
_LOAN_HEADERS = {
    "Date": "ledger_date",
    "Received Amount": "received_amount",
    "Received Currency": "received_currency",
    "Sent Amount": "sent_amount",
    "Sent Currency": "sent_currency",
    "Label": "label",
}

TRANSFERS = Layout(
    "Transfers",
    {
        LEDGER_DATE: "ledger_date",
        "Currency": "currency",
        "creditAsset": "credit_asset",
        "creditAmount": "credit_amount",
        "TxHash": "tx_hash",
        "status": "status",
        "confirmedAt": "confirmed_at",
        "fromAddress": "from_address",
        "toAddress": "to_address",
        "Amount": "amount",
    },
    has_extras=True,
)
DEPOSIT_SWAPS = Layout(
    "Deposit_Swaps",
    {
        "Date": "swap_date",
        "Sent Amount": "sent_amount",
        "Sent Currency": "sent_currency",
        "Received Amount": "received_amount",
        "Received Currency": "received_currency",
        "TxHash": "tx_hash",
        "Fee Amount": "fee_amount",
        "Fee Currency": "fee_currency",
        "Label": "label",
        "Description": "description",
    },
    dated_by="swap_date",
)
FUNDING = Layout(
    "Funding",
    {
        LEDGER_DATE: "ledger_date",
        "Amount": "amount",
        "Label": "label",
        "Currency": "currency",
        "Description": "description",
    },
)
TRADES = Layout("Trades", _TRADE_HEADERS)
USDC_LOANS = Layout("USDC_Loans", _LOAN_HEADERS)
CRYPTO_LOANS = Layout("Crypto_Loans", _LOAN_HEADERS)
TRADE_DATA = Layout(
    "Trade_Data",
    {
        ROW_NUMBER: "row_no",
        **_TRADE_HEADERS,
        "Pair": "traded_pair",
        "Running Sum": "running_sum",
        "Block": "block_no",
    },
    is_per_pair=True,
    block="block_no",
)
BUY_SIDE_DATA = Layout("Buy_Side_Data", _LOAN_HEADERS, is_per_pair=True)
SELL_SIDE_DATA = Layout("Sell_Side_Data", _LOAN_HEADERS, is_per_pair=True)

DIRECT_LEDGERS = (TRANSFERS, DEPOSIT_SWAPS, FUNDING, TRADES)
TAX_LEDGERS = (*DIRECT_LEDGERS, USDC_LOANS, CRYPTO_LOANS)
PAIR_DATASETS = (TRADE_DATA, BUY_SIDE_DATA, SELL_SIDE_DATA)
POSITION_DATASETS = (USDC_LOANS, CRYPTO_LOANS, *PAIR_DATASETS)
DATASETS = (*DIRECT_LEDGERS, *POSITION_DATASETS)
