"""Reports on implied loans. Each takes ``Positions.blocks``, which has one row per loan."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginbook.functions.money import WideDecimal, is_too_high, narrowed, zero
from marginbook.functions.times import Period, is_before, utc_day, utc_year
from marginbook.operators.hot_keys import HotKeys
from marginbook.operators.journal import BALANCE_KEYS
from marginbook.operators.loans import lent_at, repaid_at
from marginbook.operators.ordered import OrderedGroups, Total
from marginbook.operators.positions import BLOCK_KEYS


def _compute_loan_deltas(loans: DataFrame, time_col: str) -> DataFrame:
    """Compute the net change in ``loans`` and ``owed`` at each ``begins`` and ``ends`` time."""
    is_start = F.col("step") > 0
    event_time = F.when(is_start, F.col("begins")).otherwise(F.col("ends"))
    return (
        loans.withColumn("step", F.explode(F.array(F.lit(1), F.lit(-1))))
        .groupBy(*BALANCE_KEYS, event_time.alias(time_col))
        .agg(
            F.count_if(is_start).alias("starts"),
            F.sum("step").alias("loans"),
            *WideDecimal.of("principal")
            .negated_unless(is_start)
            .summed()
            .columns("owed"),
        )
    )


def compute_peak_exposure(blocks: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Compute the peak outstanding principal per account and currency across overlapping loans."""
    loans = blocks.withColumns({"begins": lent_at(), "ends": repaid_at()}).where(
        "begins < ends"
    )
    earliest_peak = F.struct(
        is_too_high("outstanding"), "outstanding", -F.unix_micros("at"), "at"
    )
    return (
        OrderedGroups.of(
            _compute_loan_deltas(loans, "at"), BALANCE_KEYS, ["at"], hot_keys
        )
        .running(running_loans=Total("loans"))
        .running_money(outstanding=WideDecimal.named("owed"))
        .rows.groupBy(*BALANCE_KEYS)
        .agg(
            F.sum("starts").alias("loan_count"),
            F.max(earliest_peak)["outstanding"].alias("peak_principal"),
            F.max(earliest_peak)["at"].alias("peak_at"),
            F.max("running_loans").alias("most_loans"),
        )
    )


def compute_daily_outstanding_loans(blocks: DataFrame, period: Period) -> DataFrame:
    """Compute the end-of-day loan count, borrower count and outstanding principal per currency.

    To avoid exploding loans into daily rows, each adds a delta on its first day and reverses it on
    its last. An account counts as a borrower while it has at least one outstanding loan.
    """
    first_day = F.lit(period.start)
    end_exclusive = F.date_add(F.lit(period.end), 1)
    start_day = F.least(F.greatest(utc_day("start_ts"), first_day), end_exclusive)
    close_day = F.least(F.when(~F.col("is_open"), utc_day("end_ts")), end_exclusive)
    loans = blocks.withColumns(
        {"begins": start_day, "ends": F.greatest(start_day, close_day)}
    )

    # Both windows process only a few rows per day of the period, regardless of the number of loans.
    account_window = Window.partitionBy(*BALANCE_KEYS).orderBy("report_day")
    currency_window = Window.partitionBy("currency").orderBy("report_day")
    active_loans = F.sum("loans").over(account_window)
    borrower_delta = (active_loans > 0).cast("long") - (
        active_loans - F.col("loans") > 0
    ).cast("long")
    day = F.col("report_day")
    measures = ("loans", "borrowers", "owed_whole", "owed_rest")
    intervals = (
        _compute_loan_deltas(loans, "report_day")
        .withColumn("borrowers", borrower_delta)
        .groupBy("currency", "report_day")
        .agg(*(F.sum(name).alias(name) for name in measures))
        .select(
            "currency",
            day.alias("changed_on"),
            F.when(F.row_number().over(currency_window) == 1, first_day)
            .otherwise(day)
            .alias("since"),
            F.coalesce(
                F.date_sub(F.lead(day).over(currency_window), 1), end_exclusive
            ).alias("until"),
            *(F.sum(name).over(currency_window).alias(name) for name in measures),
        )
        .withColumn("owed", narrowed("owed"))
    )
    is_effective = day >= F.col("changed_on")
    return (
        intervals.withColumn("report_day", F.explode(F.sequence("since", "until")))
        .where(day < end_exclusive)
        .select(
            "currency",
            "report_day",
            F.when(is_effective, F.col("loans")).otherwise(0).alias("loan_count"),
            F.when(is_effective, F.col("borrowers"))
            .otherwise(0)
            .alias("account_count"),
            F.when(is_effective, F.col("owed"))
            .otherwise(zero())
            .alias("principal_sum"),
        )
    )


def find_loans_crossing_period(blocks: DataFrame, period: Period) -> DataFrame:
    """Find loans that have only one leg within the period, or that span the entire period."""
    has_loan = period.contains("loan_at")
    has_repayment = period.contains("repaid_at")
    spans_start = is_before("loan_at", period.start) & ~is_before(
        "repaid_at", period.start
    )
    overlap_type = (
        F.when(has_loan & ~has_repayment, "loan_only")
        .when(has_repayment & ~has_loan, "repayment_only")
        .when(spans_start, "spans_period")
    )
    return (
        blocks.select(
            *BLOCK_KEYS,
            "currency",
            "principal",
            lent_at().alias("loan_at"),
            repaid_at().alias("repaid_at"),
        )
        .withColumn("cut_kind", overlap_type)
        .dropna(subset="cut_kind")
    )


def get_largest_loans(blocks: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the largest loans per currency and year. Each task shuffles only its local top N."""
    group_cols = ("currency", "tax_year")
    rank_window = Window.partitionBy(*group_cols).orderBy(
        F.desc("principal"), "first_fill_id", "account_id"
    )
    return (
        blocks.withColumn("tax_year", utc_year("start_ts"))
        .withColumn("loan_rank", F.row_number().over(rank_window))
        .where(F.col("loan_rank") <= top_n)
        .select(
            *group_cols, "loan_rank", *BLOCK_KEYS, "start_ts", "principal", "is_open"
        )
    )
