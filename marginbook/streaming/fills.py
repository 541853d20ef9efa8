"""Streaming jobs on fills: the trades ledger, positions, closed loans and links to deposits."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from marginbook.functions.columns import evaluate_once
from marginbook.functions.money import (
    POSITION_TYPE,
    QUANTITY_TYPE,
    WideDecimal,
    narrowed,
    round_half_even,
)
from marginbook.functions.times import HOUR, floor_time, read_time, shift
from marginbook.operators import ledgers
from marginbook.operators.fills import (
    FILL_KEYS,
    normalize_trades,
    unusable_fills,
    get_valid_trades,
    with_ledger_values,
)
from marginbook.operators.hot_keys import HotKeys, detect_hot_accounts
from marginbook.operators.positions import BLOCK_KEYS, POSITION_KEYS
from marginbook.plans.stored_ledgers import StoredLoans
from marginbook.session import run_concurrently
from marginbook.storage.keyed_table import KeyedTable, Load, by_account, by_days
from marginbook.storage.scratch import materialize
from marginbook.streaming.base import StreamJob, append_writer, foreach_batch_writer

_JOIN_KEYS = ("account_id", "hour")
_DEPOSIT_COLUMNS = (*_JOIN_KEYS, "transfer_id", "deposited_at", "credit_amount")
_TRADE_COLUMNS = (*_JOIN_KEYS, "fill_id", "filled_at", "pair", "total")
# fill_id comes first so that scans of data sorted by these columns can skip older fills.
_TRADE_KEY_COLUMNS = ("fill_id", "account_id", "pair", "side")
_TRADE_VALUE_COLUMNS = ("filled_at", "amount", "price", "fee")
_LAST_FILL_COLUMNS = {
    "last_fill_id": "fill_id",
    "last_price": "price",
    "last_fill_at": "ledger_date",
}


class TradesLedgerStream(StreamJob):
    """Appends fills to the trades ledger, dropping duplicates no matter how late they arrive."""

    feeds = ("fills",)

    def writers(self, fills: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "trades_ledger": append_writer(
                ledgers.build_trades_ledger(fills), f"{self.path}/ledger"
            )
        }

    def read(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/ledger")


class _ValidFillsStream(StreamJob):
    """Base class for jobs that need valid fills. Invalid fills are quarantined in ``unusable``."""

    feeds = ("fills",)

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.unusable = KeyedTable(
            spark, f"{path}/unusable_fills", FILL_KEYS, by_account()
        )

    def _set_aside(self, load: Load, fills: DataFrame) -> None:
        self.unusable.merge(load, unusable_fills(fills))


class PositionsStream(_ValidFillsStream):
    """Maintains the position for each account and pair, including flat positions.

    Duplicates can arrive arbitrarily late, so processed fills are tracked in the ``counted`` table
    rather than in streaming state, which would grow without bound and be reloaded on every restart.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.positions = KeyedTable(
            spark, f"{path}/position_sums", POSITION_KEYS, by_account()
        )
        self.counted = KeyedTable(
            spark, f"{path}/counted_fills", _TRADE_KEY_COLUMNS, by_account()
        )

    def writers(self, fills: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "position_sums": foreach_batch_writer(fills, self._take),
            "unusable_fills": foreach_batch_writer(fills, self._set_aside),
        }

    def _take(self, load: Load, fills: DataFrame) -> None:
        trades = materialize(self._uncounted(fills), "new")
        deltas = _to_position_deltas(with_ledger_values(trades))
        existing_positions = self.positions.read_near(deltas).select(*deltas.columns)
        # Write positions first: a retry skips any fills already marked as processed.
        self.positions.merge(load, _merge_position_deltas(existing_positions, deltas))
        self.counted.append(load, trades.select(*_TRADE_KEY_COLUMNS))

    def _uncounted(self, fills: DataFrame) -> DataFrame:
        """Return deduplicated valid trades, excluding those processed in earlier batches."""
        processed_keys = self.counted.read_near(normalize_trades(fills)).select(
            *_TRADE_KEY_COLUMNS
        )
        (min_fill_id,) = fills.agg(F.min("fill_id")).first()
        processed_keys = processed_keys.where(
            F.col("fill_id").isNull() | (F.col("fill_id") >= F.lit(min_fill_id))
        )
        incoming_trades = get_valid_trades(fills).select(
            *_TRADE_KEY_COLUMNS, *_TRADE_VALUE_COLUMNS
        )
        combined_df = incoming_trades.unionByName(
            processed_keys, allowMissingColumns=True
        )
        value_aggs = (F.first(name).alias(name) for name in _TRADE_VALUE_COLUMNS)
        return (
            detect_hot_accounts(fills, processed_keys)
            .sized(combined_df, *FILL_KEYS)
            .groupBy(*_TRADE_KEY_COLUMNS)
            .agg(*value_aggs, F.every(F.col("amount").isNotNull()).alias("is_new"))
            .where("is_new")
            .drop("is_new")
        )

    def read(self) -> DataFrame:
        net_position = round_half_even("net_amount", POSITION_TYPE)
        return self.positions.read().select(
            *POSITION_KEYS,
            "fill_count",
            net_position.alias("net_position"),
            (net_position != 0).alias("is_open"),
            narrowed("total").alias("net_total"),
            *_LAST_FILL_COLUMNS,
        )


def _to_position_deltas(trades: DataFrame) -> DataFrame:
    """Convert each trade to a position delta. Sums stay exact, so rounding happens only once."""
    return trades.select(
        *POSITION_KEYS,
        F.lit(1).cast("long").alias("fill_count"),
        F.col("amount").cast(QUANTITY_TYPE).alias("net_amount"),
        *WideDecimal.of("total").columns("total"),
        *(F.col(source).alias(name) for name, source in _LAST_FILL_COLUMNS.items()),
    )


def _merge_position_deltas(existing_positions: DataFrame, new: DataFrame) -> DataFrame:
    """Add the ``new`` deltas to the existing positions and return only the affected positions."""
    flagged_deltas = new.withColumn("is_new", F.lit(True))
    return (
        flagged_deltas.unionByName(existing_positions, allowMissingColumns=True)
        .groupBy(*POSITION_KEYS)
        .agg(
            F.sum("fill_count").alias("fill_count"),
            F.sum("net_amount").alias("net_amount"),
            *WideDecimal.named("total").summed().columns("total"),
            *(
                F.max_by(name, "last_fill_id").alias(name)
                for name in _LAST_FILL_COLUMNS
            ),
            F.bool_or("is_new").alias("is_new"),
        )
        .where("is_new")
        .drop("is_new")
    )


class ClosedLoansStream(_ValidFillsStream):
    """Publishes each loan when its block closes, and corrects loans invalidated by late fills.

    A late fill can change every subsequent block, so fills are stored in a table rather than in
    per-position state, which would grow too large for a hot account.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.loans = StoredLoans(spark, path)

    def writers(self, fills: DataFrame) -> dict[str, DataStreamWriter]:
        return {"loans": foreach_batch_writer(fills, self._take)}

    def _take(self, load: Load, fills: DataFrame) -> None:
        steps = self.loans.refresh, self._set_aside
        run_concurrently(self.spark, [partial(step, load, fills) for step in steps])

    def read(self) -> DataFrame:
        columns = (
            "first_fill_id",
            "open_side",
            "start_ts",
            "end_ts",
            "currency",
            "principal",
        )
        return (
            self.loans.table.read()
            .where(~F.col("is_open"))
            .select(*BLOCK_KEYS, *columns)
        )


class DepositFillsStream(StreamJob):
    """Joins each deposit to its account's fills in the next hour, regardless of arrival order.

    These trades may be funded by new collateral, which implied loans do not account for. Rows can
    arrive arbitrarily late, so both sides are stored in tables partitioned by day rather than in
    join state, and each batch reads only the affected partitions.
    """

    feeds = ("transfers", "fills")

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        daily_partitioning = by_days("hour")
        self.deposits = KeyedTable(
            spark, f"{path}/deposits", ["hour", "transfer_id"], daily_partitioning
        )
        self.trades = KeyedTable(
            spark, f"{path}/trades", ["hour", "fill_id"], daily_partitioning
        )
        link_keys = ["transfer_id", "fill_id"]
        self.links = KeyedTable(spark, f"{path}/links", link_keys, by_days("filled_at"))

    def writers(
        self, transfers: DataFrame, fills: DataFrame
    ) -> dict[str, DataStreamWriter]:
        # Adding the hour to the join key reduces skew from hot accounts and keeps lookups small.
        deposit_hour = floor_time("deposited_at", HOUR)
        deposits = (
            transfers.where(ledgers.has_transfer_type(ledgers.DEPOSIT))
            .withColumn("deposited_at", evaluate_once(read_time("created_at")))
            .dropna(subset="deposited_at")
            .withColumn(
                "hour", F.explode(F.array(deposit_hour, shift(deposit_hour, HOUR)))
            )
            .select(*_DEPOSIT_COLUMNS)
        )
        trades = with_ledger_values(get_valid_trades(fills))
        trades = trades.withColumn("hour", floor_time("filled_at", HOUR)).select(
            *_TRADE_COLUMNS
        )
        events = deposits.unionByName(trades, allowMissingColumns=True)
        return {"links": foreach_batch_writer(events, self._take)}

    def _take(self, load: Load, batch_df: DataFrame) -> None:
        batch_df = materialize(batch_df, "arrivals")

        def get_existing_and_new_rows(
            table: KeyedTable, columns: tuple[str, ...]
        ) -> tuple[DataFrame, DataFrame]:
            existing_df = table.read_near(batch_df).select(*columns)
            incoming_df = batch_df.dropna(subset=table.keys).select(*columns)
            # The join already co-locates duplicates, so deduplicating needs no extra shuffle.
            return existing_df, materialize(
                incoming_df.join(existing_df, list(table.keys), "anti").distinct(),
                "new",
            )

        join_sides = (self.deposits, _DEPOSIT_COLUMNS), (self.trades, _TRADE_COLUMNS)
        (existing_deposits, new_deposits), (existing_trades, new_trades) = (
            run_concurrently(
                self.spark,
                [partial(get_existing_and_new_rows, *side) for side in join_sides],
            )
        )
        all_deposits = new_deposits.unionByName(existing_deposits)
        hot_keys = HotKeys.find(new_trades.unionByName(existing_trades), *_JOIN_KEYS)
        # Write links first: a retry no longer sees rows as new once either side has stored them.
        links = _link(all_deposits, new_trades, hot_keys).union(
            _link(new_deposits, existing_trades, hot_keys)
        )
        self.links.append(load, links)
        appends = (self.deposits, new_deposits), (self.trades, new_trades)
        run_concurrently(
            self.spark, [partial(table.append, load, df) for table, df in appends]
        )

    def read(self) -> DataFrame:
        return self.links.read()


def _link(deposits: DataFrame, trades: DataFrame, hot: HotKeys) -> DataFrame:
    deposited_at = F.col("deposited_at")
    filled_at = F.col("filled_at")
    id_columns = ("transfer_id", "fill_id", "account_id")
    return (
        hot.attach(trades, deposits, _JOIN_KEYS)
        .where((filled_at >= deposited_at) & (filled_at < shift(deposited_at, HOUR)))
        .select(*id_columns, deposited_at, filled_at, "credit_amount", "pair", "total")
    )
