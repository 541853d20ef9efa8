"""Streaming watchlists of unsettled transfers and months that need to be restated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from marginbook.functions.columns import evaluate_once
from marginbook.functions.times import read_time, utc_day, utc_month
from marginbook.operators import ledgers
from marginbook.plans.stored_ledgers import get_latest_transfers
from marginbook.storage.keyed_table import KeyedTable, Load, by_account, by_id_range
from marginbook.streaming.base import StreamJob, upsert_writer

# The exchange's status values for unsettled transfers.
UNSETTLED_STATUSES = ("PENDING", "QUEUED")
# Number of days after month end during which a month stays open for late-arriving rows.
GRACE_DAYS = 5


class PendingTransfersStream(StreamJob):
    """Tracks transfers whose latest status is unsettled. Stale updates do not change the status."""

    feeds = ("transfer_updates",)

    def __init__(self, spark: SparkSession, path: str, transfers: DataFrame):
        """Seed the watchlist from the initial ``transfers`` records, unless it already exists."""
        super().__init__(spark, path)
        id_partitioning = by_id_range("transfer_id")
        self.pending = KeyedTable(
            spark, f"{path}/pending_transfers", ["transfer_id"], id_partitioning
        )
        initial_transfers = transfers.withColumn("listings", F.lit(0).cast("long"))
        self.pending.merge(
            Load("transfers"), _to_watchlist_entries(initial_transfers), _is_settled()
        )

    def writers(self, updates: DataFrame) -> dict[str, DataStreamWriter]:
        latest = get_latest_transfers(updates.dropDuplicates(["update_id"]))
        return {
            "pending_transfers": upsert_writer(
                _to_watchlist_entries(latest), self.pending, _is_settled()
            )
        }

    def read(self) -> DataFrame:
        return self.pending.read()


def _is_settled() -> Column:
    return ~F.col("status").isin(*UNSETTLED_STATUSES).eqNullSafe(True)


def _to_watchlist_entries(transfers: DataFrame) -> DataFrame:
    return ledgers.transfers_ledger(transfers, keep=["listings"]).select(
        "transfer_id",
        "account_id",
        F.upper("status").alias("status"),
        "ledger_date",
        "currency",
        "amount",
        F.col("listings").alias("listing_count"),
    )


class RestatedMonthsStream(StreamJob):
    """Counts, per account and month, the rows that arrived after the month was closed."""

    feeds = ("fills", "funding_payments", "transfers")

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        keys = ["account_id", "month_start"]
        self.months = KeyedTable(spark, f"{path}/restated_months", keys, by_account())

    def writers(
        self, fills: DataFrame, funding: DataFrame, transfers: DataFrame
    ) -> dict[str, DataStreamWriter]:
        late_rows_by_kind = {
            "late_fills": _filter_late_rows(fills, "created_at").dropDuplicates(
                ["account_id", "fill_id"]
            ),
            "late_payments": _filter_late_rows(funding, "effective_at"),
            "late_transfers": _filter_late_rows(transfers, "created_at"),
        }
        late_fills, late_payments, late_transfers = (
            df.select(
                "account_id", "month_start", "received_at", F.lit(kind).alias("kind")
            )
            for kind, df in late_rows_by_kind.items()
        )
        monthly_counts = (
            late_fills.union(late_payments)
            .union(late_transfers)
            .groupBy("account_id", "month_start")
            .agg(
                *(
                    F.count_if(F.col("kind") == kind).alias(kind)
                    for kind in late_rows_by_kind
                ),
                F.max("received_at").alias("last_received_at"),
            )
        )
        return {"restated_months": upsert_writer(monthly_counts, self.months)}

    def read(self) -> DataFrame:
        return self.months.read()


def _filter_late_rows(df: DataFrame, event_time_col: str) -> DataFrame:
    cutoff_date = F.date_add(F.add_months("month_start", 1), GRACE_DAYS)
    with_month_df = df.withColumn(
        "month_start", evaluate_once(utc_month(read_time(event_time_col)))
    )
    return with_month_df.where(utc_day("received_at") >= cutoff_date)
