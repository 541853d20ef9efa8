"""Reconcile customer-submitted folders by checking that their files are consistent with each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginbook.functions.columns import evaluate_once
from marginbook.functions.money import (
    POSITION_TYPE,
    WideDecimal,
    absolute,
    read_number,
    round_half_even,
)
from marginbook.functions.times import read_time
from marginbook.operators.fills import BUY, SELL
from marginbook.operators.hot_keys import HotKeys, detect_hot_accounts
from marginbook.operators.loans import build_loan_legs, is_opened_on_side
from marginbook.operators.ordered import Count, OrderedGroups
from marginbook.operators.positions import (
    BLOCK_KEYS,
    POSITION_KEYS,
    borrowed_currency,
    assign_block_numbers,
    peak_cash,
)
from marginbook.operators.slicing import LEDGER_DATE
from marginbook.sources.csv_files import CsvFiles, field, source_file_columns

# The ledger folder, and a mapping from each per-pair folder to the ledger with the same records.
_LEDGER_FOLDER = "Output"
_TRADES = "Trades.csv"
_USDC_LOANS = "USDC_Loans.csv"
_CRYPTO_LOANS = "Crypto_Loans.csv"
_LEDGER_BY_PAIR_DATASET = {
    "Trade_Data": _TRADES,
    "Buy_Side_Data": _USDC_LOANS,
    "Sell_Side_Data": _CRYPTO_LOANS,
}
# Columns that appear only in the audit table.
_AUDIT_HEADERS = ("", "Running Sum", "Block")

_AMOUNT_COLUMNS = ("received_amount", "sent_amount")
_LEG_COLUMNS = (
    "ledger_date",
    _AMOUNT_COLUMNS[0],
    "received_currency",
    _AMOUNT_COLUMNS[1],
    "sent_currency",
    "label",
)


def normalize_records(files: CsvFiles) -> DataFrame:
    """Return the records of the ledgers and their per-pair files, each with a ``content`` hash.

    The hash covers the non-empty named fields. Timestamps and numbers are parsed first, so
    quoting, formatting and column order do not affect it. It is null for separator rows.
    """
    folder = F.col("folder")
    file_name = F.col("file_name")
    ledger_file_name = F.when(
        (folder == _LEDGER_FOLDER) & file_name.isin(*_LEDGER_BY_PAIR_DATASET.values()),
        file_name,
    )
    pair_ledger_names = (
        F.when(folder == dataset, ledger)
        for dataset, ledger in _LEDGER_BY_PAIR_DATASET.items()
    )
    compared_headers = F.array_sort(
        F.array_except("header", F.lit(list(_AUDIT_HEADERS)))
    )

    def get_field(header_name: Column) -> Column:
        return F.get(
            "fields", (F.array_position("header", header_name) - 1).cast("int")
        )

    def normalize_field(header_name: Column) -> Column:
        text = get_field(header_name)
        parsed_by_type = {
            "time": F.unix_micros(read_time(text)),
            "number": read_number(text),
            "": text,
        }
        value = F.coalesce(
            *(
                F.concat(F.lit(f"{tag}:"), parsed)
                for tag, parsed in parsed_by_type.items()
            )
        )
        return F.array(header_name, value)

    records = (
        files.with_columns(
            ledger_name=F.coalesce(ledger_file_name, *pair_ledger_names),
            compared=compared_headers,
        )
        .where(file_name.endswith(".csv") & F.col("ledger_name").isNotNull())
        .records()
        .withColumn(
            "filled",
            evaluate_once(F.filter("compared", lambda header: get_field(header) != "")),
        )
    )
    content_hash = F.sha2(F.to_json(F.transform("filled", normalize_field)), 256)
    return records.select(
        *_provenance_columns(records),
        "ledger_name",
        (folder == _LEDGER_FOLDER).alias("in_ledger"),
        F.when(F.size("filled") > 0, content_hash).alias("content"),
    )


def find_unmatched_records(records: DataFrame) -> DataFrame:
    """Return the ``normalize_records`` rows found only in a ledger or only in its per-pair files.

    Identical records are matched one-to-one in file order, and any surplus is unmatched.
    """
    in_ledger = F.col("in_ledger")
    keys = ["account_id", "ledger_name", "content"]
    order_by = ["file_id", "source_row"]
    non_empty = records.dropna(subset="content").select(
        *keys, *order_by, in_ledger, "file_name"
    )
    is_unmatched = F.when(
        in_ledger, F.col("ledger_place") > F.col("in_pair_files")
    ).otherwise(F.col("pair_place") > F.col("in_ledgers"))
    only_in = F.when(in_ledger, "ledger").otherwise("pair_files").alias("only_in")
    return (
        OrderedGroups.of(non_empty, keys, order_by, HotKeys.find(non_empty, *keys))
        .running(ledger_place=Count(in_ledger), pair_place=Count(~in_ledger))
        .overall(in_ledgers=Count(in_ledger), in_pair_files=Count(~in_ledger))
        .rows.where(is_unmatched)
        .select(*order_by, "account_id", "ledger_name", only_in, "file_name")
    )


def parse_filed_records(files: CsvFiles, date_header: str = LEDGER_DATE) -> DataFrame:
    """Parse each account's trades ledger and two loan ledgers into typed records.

    If an account has several files with the same name, the one with the highest ID is used.
    Invalid trades get a non-null ``reason``.
    """
    is_trade = F.col("file_name") == _TRADES
    is_ledger = (F.col("folder") == _LEDGER_FOLDER) & F.col("file_name").isin(
        *_LEDGER_BY_PAIR_DATASET.values()
    )
    files_by_name = files.where(is_ledger).files().groupBy("account_id", "file_name")
    latest_files = files.where(is_ledger).only(
        files_by_name.agg(F.max("file_id").alias("file_id"))
    )
    records = latest_files.records()
    parsed = records.select(
        *_provenance_columns(records),
        read_time(F.when(is_trade, field(date_header)).otherwise(field("Date"))).alias(
            _LEG_COLUMNS[0]
        ),
        field("Pair").alias("pair"),
        field("Side").alias("side"),
        read_number(field("Amount")).alias("amount"),
        read_number(field("Total")).alias("total"),
        read_number(field("Received Amount")).alias("received_amount"),
        field("Received Currency").alias("received_currency"),
        read_number(field("Sent Amount")).alias("sent_amount"),
        field("Sent Currency").alias("sent_currency"),
        field("Label").alias("label"),
    )
    reason = (
        F.when(F.col("ledger_date").isNull(), "bad_time")
        .when(F.col("pair").isNull(), "no_pair")
        .when(~F.col("side").isin(BUY, SELL).eqNullSafe(True), "bad_side")
        .when(F.col("amount").isNull(), "bad_amount")
        .when(F.col("total").isNull(), "bad_total")
    )
    return parsed.withColumn("reason", F.when(is_trade & ~F.col("is_broken"), reason))


def find_invalid_trades(records: DataFrame) -> DataFrame:
    """Return the source location and reason of each trade that ``parse_filed_records`` flagged."""
    return records.dropna(subset="reason").select(
        *source_file_columns(records), "source_row", "reason"
    )


def find_misstated_loans(records: DataFrame) -> DataFrame:
    """Return the loan legs whose filed count differs from the count implied by the filed trades.

    Expects the output of ``parse_filed_records``. Amounts are compared to eight decimal places.
    """
    valid = records.where(~F.col("is_broken") & F.col("reason").isNull())
    is_trade = F.col("file_name") == _TRADES
    is_filed = F.col("is_filed")
    ledger = (
        F.when(is_opened_on_side(BUY), _USDC_LOANS)
        .otherwise(_CRYPTO_LOANS)
        .alias("file_name")
    )
    expected = build_loan_legs(_derive_implied_loans(valid.where(is_trade))).select(
        "account_id", ledger, *_LEG_COLUMNS
    )
    filed = valid.where(~is_trade).select(*expected.columns)
    return (
        expected.withColumn("is_filed", F.lit(False))
        .union(filed.withColumn("is_filed", F.lit(True)))
        .withColumns(
            {name: round_half_even(name, POSITION_TYPE) for name in _AMOUNT_COLUMNS}
        )
        .groupBy(
            "account_id",
            F.substring_index("file_name", ".", 1).alias("dataset"),
            *_LEG_COLUMNS,
        )
        .agg(
            F.count_if(~is_filed).alias("expected_count"),
            F.count_if(is_filed).alias("filed_count"),
        )
        .where(F.col("expected_count") != F.col("filed_count"))
    )


def _derive_implied_loans(trades: DataFrame) -> DataFrame:
    """Derive loans from trades as filed, where side, amount and total may be inconsistent."""
    trades = trades.withColumn("fill_id", -F.col("source_row"))
    trades = trades.select(
        *POSITION_KEYS, "fill_id", "ledger_date", "side", "amount", "total"
    )
    running_positions = (
        OrderedGroups.of(
            trades, POSITION_KEYS, ["fill_id"], detect_hot_accounts(trades)
        )
        .running_money(net_position=WideDecimal.of("amount"))
        .with_columns(running_sum=round_half_even("net_position", POSITION_TYPE))
    )

    def aggregate_loans(block_trades: DataFrame) -> DataFrame:
        open_side = F.min_by("side", "fill_id")
        return block_trades.groupBy(*BLOCK_KEYS).agg(
            open_side.alias("open_side"),
            F.min_by("ledger_date", "fill_id").alias("start_ts"),
            F.max_by("ledger_date", "fill_id").alias("end_ts"),
            borrowed_currency(open_side == BUY).alias("currency"),
            F.when(open_side == BUY, peak_cash())
            .otherwise(absolute(F.min("units")))
            .alias("principal"),
        )

    blocks = assign_block_numbers(running_positions).within("block_no")
    return (
        blocks.running_money(
            cash=WideDecimal.of("total"), units=WideDecimal.of("amount")
        )
        .map(aggregate_loans)
        .rows
    )


def _provenance_columns(records: DataFrame) -> list[Column | str]:
    """Return the columns that identify a record's source, plus the raw line if it is malformed."""
    line = F.when(F.col("is_broken"), F.col("line")).alias("line")
    return [
        *source_file_columns(records),
        "source_row",
        "account_id",
        "file_name",
        "is_broken",
        line,
    ]
