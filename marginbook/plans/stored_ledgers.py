"""Persisted ledger and loan tables that are updated by incremental loads.

Loads are idempotent: each has a name, and a table skips any load it has already applied. It is
therefore always safe to rerun a load, including after a partial failure.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginbook.functions.money import WideDecimal
from marginbook.operators import ledgers
from marginbook.operators.carry_over import (
    INCREMENTAL_LOAN_COLUMNS,
    compute_incremental_loans,
    get_block_end_state,
)
from marginbook.operators.fills import FILL_COLUMNS, pair_of, get_valid_trades
from marginbook.operators.hot_keys import detect_hot_accounts
from marginbook.operators.positions import POSITION_KEYS, Positions
from marginbook.session import run_concurrently
from marginbook.storage.keyed_table import (
    KeyedTable,
    Load,
    by_account,
    by_days,
    by_id_range,
)
from marginbook.storage.scratch import materialize, scratch_scope

FUNDING_KEYS = ("account_id", "ledger_date")
LOAN_KEYS = (*POSITION_KEYS, "first_fill_id")

_LOAN_VALUE_COLUMNS = [
    name for name in INCREMENTAL_LOAN_COLUMNS if name not in LOAN_KEYS
]
_VERSIONS = ("old", "new")


def get_latest_transfers(updates: DataFrame) -> DataFrame:
    """Return each transfer's latest record by ``update_id``, with a ``listings`` update count."""
    value_columns = [name for name in ledgers.TRANSFER_COLUMNS if name != "transfer_id"]
    return (
        updates.groupBy("transfer_id")
        .agg(
            F.max_by(F.struct(*value_columns), "update_id").alias("listing"),
            F.max("update_id").alias("last_update_id"),
            F.count("*").alias("listings"),
        )
        .select("transfer_id", "listing.*", "last_update_id", "listings")
    )


class StoredTransfers:
    """Persisted transfers ledger, with confirmations and corrections applied as upserts."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(
            spark, path, ["transfer_id"], by_id_range("transfer_id")
        )

    def add_transfers(self, load: Load, transfers: DataFrame) -> None:
        """Store initial transfer records. Any update takes precedence over them."""
        self._merge(
            load, transfers.withColumn("last_update_id", F.lit(None).cast("long"))
        )

    def add_updates(self, load: Load, updates: DataFrame) -> None:
        """Upsert transfer updates, keeping the highest ``update_id`` regardless of load order."""
        self._merge(load, get_latest_transfers(updates))

    def _merge(self, load: Load, transfers: DataFrame) -> None:
        incoming = ledgers.transfers_ledger(transfers, keep=["last_update_id"])
        stored_id = F.col("stored_update_id")
        stored = self.table.read_near(incoming).select(
            "transfer_id", F.col("last_update_id").alias("stored_update_id")
        )
        upserts = incoming.join(
            stored.where(stored_id.isNotNull()), "transfer_id", "left"
        ).where(stored_id.isNull() | (F.col("last_update_id") > stored_id))
        self.table.merge(load, upserts.select(*incoming.columns))


class StoredFunding:
    """Persisted daily funding ledger. Stores exact daily sums so amounts are rounded only once."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, FUNDING_KEYS, by_days("ledger_date", 30))

    @scratch_scope()
    def add_payments(self, load: Load, funding: DataFrame) -> None:
        """Add payments to the daily totals, recomputing only the affected days."""
        totals = ledgers.aggregate_daily_funding(funding).drop("payment_count")
        if self.table.exists():
            totals = materialize(totals, "totals")
            existing = self.table.read_near(totals).join(
                totals, list(FUNDING_KEYS), "left_semi"
            )
            totals = (
                totals.unionByName(existing.select(*totals.columns))
                .groupBy(*FUNDING_KEYS)
                .agg(*WideDecimal.named("paid").summed().columns("paid"))
            )
        exact_sum_columns = [
            name for name in totals.columns if name not in FUNDING_KEYS
        ]
        self.table.merge(load, ledgers.label_funding(totals, keep=exact_sum_columns))

    def changes_since(self, load: Load) -> DataFrame:
        """Compare every stored daily amount with its value in the snapshot after ``load``."""
        previous = F.col("previous_amount")
        snapshot = self.table.read(after=load).withColumnRenamed(
            "amount", "previous_amount"
        )
        change_kind = (
            F.when(previous.isNull(), "inserted")
            .when(previous != F.col("amount"), "updated")
            .otherwise("unchanged")
        )
        return (
            self.table.read()
            .join(snapshot.select(*FUNDING_KEYS, previous), list(FUNDING_KEYS), "left")
            .select(
                *FUNDING_KEYS,
                "amount",
                "label",
                previous,
                change_kind.alias("change_kind"),
            )
        )


class StoredLoans:
    """Persisted implied loans, keyed by the first fill of each block, and their fill history."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, f"{path}/loans", LOAN_KEYS, by_account())
        # Append-only and not deduplicated. The sort order lets scans skip earlier fills.
        self.history = KeyedTable(spark, f"{path}/fills", ["fill_id"], by_account())

    def refresh(self, load: Load, new_fills: DataFrame) -> None:
        """Append fills to the history and incrementally update the loans to match it.

        A late-arriving fill is ordered by id and may split, merge or reopen blocks, but blocks
        that end before it remain valid. Only positions with new fills are therefore recomputed,
        starting from their last valid block, which is continued if it is open. The history is read
        only for accounts with a late fill, and only from the first invalidated block onward.
        """
        new_fills = new_fills.select(*FILL_COLUMNS)
        steps = self._refresh_loans, self.history.append
        run_concurrently(
            self.table.spark, [partial(step, load, new_fills) for step in steps]
        )

    @scratch_scope()
    def _refresh_loans(self, load: Load, new_fills: DataFrame) -> None:
        if self.table.has_applied(load):
            return
        if not self.table.exists():
            self.table.append(
                load, Positions(new_fills).blocks.select(*INCREMENTAL_LOAN_COLUMNS)
            )
            return
        first_new_id = F.min("fill_id").alias("first_new_id")
        changed_positions = (
            get_valid_trades(new_fills).groupBy(*POSITION_KEYS).agg(first_new_id)
        )
        changed_positions = materialize(changed_positions, "touched")
        candidates = self.table.read_near(changed_positions)
        affected = detect_hot_accounts(candidates).attach(
            candidates, changed_positions, POSITION_KEYS
        )
        affected = materialize(affected, "affected")
        is_valid = F.col("last_fill_id") < F.col("first_new_id")
        # Materialize both inputs because the recomputation reads them several times.
        earlier_fills, restart_states = run_concurrently(
            self.table.spark,
            [
                lambda: materialize(
                    self._fills_from(affected.where(~is_valid)), "overturned"
                ),
                lambda: materialize(
                    _find_restart_states(affected.where(is_valid), changed_positions),
                    "restarts",
                ),
            ],
        )
        fills = new_fills.union(earlier_fills)
        new_loans = compute_incremental_loans(
            restart_states, fills, detect_hot_accounts(fills), new_positions=False
        )
        changes = _diff_loans(
            affected.where(~is_valid | F.col("is_open")), new_loans, _LOAN_VALUE_COLUMNS
        )
        self.table.merge(
            load,
            changes.select(*LOAN_KEYS, "new.*"),
            delete_when=F.col("block_no").isNull(),
        )

    def _fills_from(self, invalidated_blocks: DataFrame) -> DataFrame:
        """Read each position's stored fills from its first invalidated block onward."""
        start_ids = invalidated_blocks.groupBy(*POSITION_KEYS).agg(
            F.min("first_fill_id").alias("start_id")
        )
        start_ids = materialize(start_ids, "starts")
        (min_start_id,) = start_ids.agg(F.min("start_id")).first()
        candidates = self.history.read_near(start_ids).where(
            F.col("fill_id") >= F.lit(min_start_id)
        )
        return (
            detect_hot_accounts(candidates)
            .attach(
                candidates.withColumn("pair", pair_of("market")),
                start_ids,
                POSITION_KEYS,
            )
            .where(F.col("fill_id") >= F.col("start_id"))
            .select(*FILL_COLUMNS)
        )

    def changes_since(self, load: Load) -> DataFrame:
        """Return loans inserted, updated or deleted since ``load``, ignoring block renumbering."""
        tracked_columns = ("end_ts", "principal", "is_open")
        old = self.table.read(after=load)
        new = self.table.read()
        change_kind = (
            F.when(F.col("old").isNull(), "inserted")
            .when(F.col("new").isNull(), "deleted")
            .otherwise("updated")
        )
        return _diff_loans(old, new, ["currency", "start_ts", *tracked_columns]).select(
            "first_fill_id",
            *POSITION_KEYS,
            F.coalesce("new.currency", "old.currency").alias("currency"),
            F.coalesce("new.start_ts", "old.start_ts").alias("start_ts"),
            change_kind.alias("change_kind"),
            *(
                F.col(version)[name].alias(f"{version}_{name}")
                for name in tracked_columns
                for version in _VERSIONS
            ),
        )


def _find_restart_states(
    valid_blocks: DataFrame, changed_positions: DataFrame
) -> DataFrame:
    """Return each changed position's state after its last valid block, or nulls if it has none."""
    states = get_block_end_state(valid_blocks)
    value_columns = [name for name in states.columns if name not in POSITION_KEYS]
    return (
        states.unionByName(
            changed_positions.select(*POSITION_KEYS), allowMissingColumns=True
        )
        .groupBy(*POSITION_KEYS)
        .agg(*(F.max_by(name, "last_fill_id").alias(name) for name in value_columns))
    )


def _diff_loans(old: DataFrame, new: DataFrame, value_columns: list[str]) -> DataFrame:
    """Return loans whose values differ, with both versions in the ``old`` and ``new`` structs."""
    old = old.select(*LOAN_KEYS, F.struct(*value_columns).alias("old"))
    new = new.select(*LOAN_KEYS, F.struct(*value_columns).alias("new"))
    return old.join(new, list(LOAN_KEYS), "full").where(
        ~F.col("old").eqNullSafe(F.col("new"))
    )
