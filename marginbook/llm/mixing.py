"""Mix sources to target weights using full copies and Pareto order sampling.

A source whose target is 1.6 times its size contributes one full copy of every document, plus a
sample for the remaining 0.6. Each document gets an inclusion probability and a uniform random
number, and is ranked by the odds of the random number divided by the inclusion odds. The sample
takes the lowest ranks (Rosén, "On Sampling with Probability Proportional to Size", 1997), so its
size is fixed in advance rather than random.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginbook.llm.frames import unique_column_name
from marginbook.storage.scratch import materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Bin counts of the successively finer rank histograms used to locate each sample's cutoff.
_RANK_BINS = (2**8, 2**16)
_MAX_BROADCAST_SOURCES = 100_000


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing sources.

    ``weights`` is either a mapping by source, where unlisted sources get 0, or a sequence cycled
    over the sources in code point order with nulls last. The overall budget is ``total`` times the
    corpus size. Each source is capped at ``most_copies`` times its own size, and any excess is
    redistributed to the others. Inclusion probabilities scale with size to the power
    ``length_bias``. ``fixed_in`` sets whether the sample size is fixed in ``words`` or in
    ``documents`` (the sum of the inclusion probabilities).
    """

    weights: Mapping[str | None, float] | Sequence[float]
    total: float = 1.0
    most_copies: int = 1
    length_bias: float = 0.5
    fixed_in: Literal["words", "documents"] = "words"
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if min(weights, default=-1) < 0 or self.total < 0 or self.most_copies < 1:
            raise ValueError(f"{self} is out of range")


def word_count(col_name: str = "text") -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(col_name, F.lit(_WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )


def with_mix(
    docs: DataFrame, config: MixConfig, size: Column | None = None
) -> DataFrame:
    """Add each row's ``size`` and ``copies``, and its source's ``source_size`` and ``target``.

    Size defaults to the word count. When the sample size is fixed in words, each source is within
    half a document of its target. A null ``source`` is treated as a separate source, and documents
    of size 0 appear only in the full copies. Rows with the same id, source and size are sampled
    together. The result depends on the data and the seed, but not on row order or partitioning.
    Null text has size 0, and empty input returns no rows. Other columns pass through unless they
    share a name with one of the four added columns.
    """
    mix_col = unique_column_name(docs, "mix")
    planned = _with_sampling_plan(
        docs, config, word_count() if size is None else size, mix_col
    )
    output_cols = {
        name: F.col(mix_col)[name]
        for name in ("size", "source_size", "target", "copies")
    }
    return planned.withColumns(output_cols).drop(mix_col)


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Repeat each row by its ``copies`` from ``with_mix``, adding a zero-based ``copy_no``.

    A null source is treated as a separate source. Null or empty text has size 0, and long text is
    not truncated. Rows with the same id, source and size are sampled together. Empty input returns
    no rows. Other columns pass through, except that an existing ``copy_no`` is overwritten.
    """
    mix_col = unique_column_name(docs, "mix")
    copies = F.col(mix_col)["copies"]
    copy_numbers = F.when(copies > 0, F.sequence(F.lit(0), copies - 1))
    planned = _with_sampling_plan(docs, config, word_count(), mix_col)
    return planned.withColumn("copy_no", F.explode(copy_numbers)).drop(mix_col)


def _with_sampling_plan(
    docs: DataFrame, config: MixConfig, size: Column, output_col: str
) -> DataFrame:
    """Compute per-source sampling plans from id, source and size, and join them onto ``docs``."""
    size = F.greatest(size.cast("long"), F.lit(0))
    unit = F.struct(
        F.col("doc_id").alias("doc_id"),
        F.col("source").cast("string").alias("source"),
        size.alias("size"),
    )
    units = materialize(docs.select(unit.alias("unit")).select("unit.*"), "sizes")
    allocations = materialize(
        _compute_source_allocations(units.groupBy("source", "size").count(), config),
        "shares",
    )
    should_broadcast = allocations.count() <= _MAX_BROADCAST_SOURCES

    def join_on_source(
        df: DataFrame, lookup: DataFrame, struct_col: str, how: str = "inner"
    ) -> DataFrame:
        packed = lookup.select(F.struct("*").alias(struct_col))
        condition = (
            F.col("source").cast("string").eqNullSafe(F.col(struct_col)["source"])
        )
        return df.join(
            F.broadcast(packed) if should_broadcast else packed, condition, how
        )

    ranked = join_on_source(units, allocations, "share").select(
        "source",
        _pareto_rank(F.struct(*units.columns), F.col("share.scale"), config).alias(
            "rank"
        ),
        _sample_contribution(config).alias("measure"),
        F.col("share.sample_size").alias("missing"),
    )
    for num_bins in _RANK_BINS:
        binned = ranked.withColumn("bin", F.floor(F.col("rank") * num_bins))
        with_boundary = join_on_source(
            binned, materialize(_find_boundary_bins(binned), "edges"), "edge"
        )
        boundary_rows = with_boundary.where(F.col("bin") == F.col("edge.bin"))
        ranked = boundary_rows.select(
            "source", "rank", "measure", "edge.missing", "bin"
        )
    plans = join_on_source(allocations, _find_rank_cutoffs(ranked), "found", "left")
    plans = plans.select(
        *allocations.columns, F.coalesce("found.cutoff", F.lit(1.0)).alias("cutoff")
    )

    plan_col = unique_column_name(docs, "plan")
    doc_unit = F.col(output_col)
    plan = F.col(plan_col)
    rank = _pareto_rank(doc_unit, plan["scale"], config)
    mix = F.struct(
        doc_unit["size"].alias("size"),
        plan["source_size"].alias("source_size"),
        plan["target"].alias("target"),
        (plan["whole"] + (rank < plan["cutoff"]).cast("int")).alias("copies"),
    )
    planned = join_on_source(
        docs.withColumn(output_col, unit), materialize(plans, "plans"), plan_col
    )
    return planned.withColumn(output_col, mix).drop(plan_col)


def _compute_source_allocations(histogram: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's ``target``, ``whole`` copies, ``sample_size`` and probability ``scale``.

    The scale is chosen so that the sample's expected word count equals the target minus the full
    copies. Targets are allocated from one total per source, so the histograms stay distributed.
    """
    size = F.col("size")
    source_size = F.col("source_size")
    target = F.col("target")
    total_words = size * F.col("count")
    sources = histogram.groupBy("source").agg(F.sum(total_words).alias("source_size"))
    sources = _water_fill(
        sources.withColumn("weight", _source_weight(config.weights)),
        within=[],
        tie="source",
        room=source_size * config.most_copies,
        amount=F.sum(source_size).over(Window.partitionBy()) * float(config.total),
    ).withColumn("target", F.least(F.col("room"), F.col("level") * F.col("weight")))
    full_copies = F.coalesce(F.floor(F.try_divide(target, source_size)), F.lit(0))
    targets = sources.select(
        F.col("source").alias("of"), source_size, target, full_copies.alias("whole")
    )
    sizes = histogram.join(targets, F.col("source").eqNullSafe(F.col("of")))
    sizes = _water_fill(
        sizes.withColumn("weight", total_words * _sampling_weight(size, config)),
        within=["source"],
        tie="size",
        room=total_words,
        amount=target - F.col("whole") * source_size,
    )
    expected_size = (
        F.col("count")
        * _inclusion_probability(size, F.col("level"), config)
        * _sample_contribution(config)
    )
    return sizes.groupBy("source", source_size, target, "whole").agg(
        F.max("level").alias("scale"),
        # Sum as decimals so the result does not depend on row order.
        F.sum(expected_size.cast("decimal(28,9)")).alias("sample_size"),
    )


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    source = F.col("source")
    if isinstance(weights, Mapping):
        cases = (
            F.when(source.eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return F.coalesce(*cases, F.lit(0.0))
    source_index = F.row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
    return F.lit([float(weight) for weight in weights])[source_index % len(weights)]


def _water_fill(
    df: DataFrame, within: list[str], tie: str, room: Column, amount: Column
) -> DataFrame:
    """Add the water-filling ``level`` at which ``least(room, level * weight)`` sums to ``amount``.

    Rows saturate in order of capacity (``room``) per unit of weight. For each row, treating earlier
    rows as saturated and the rest as uncapped gives a lower bound on the level. The bound is exact
    for one of the rows, so the maximum is the solution.
    """
    group_window = Window.partitionBy(*within)
    reverse_window = group_window.orderBy(
        F.try_divide("room", "weight").desc_nulls_first(), tie
    )
    uncapped_weight = F.sum("weight").over(reverse_window)
    saturated_capacity = F.sum("room").over(group_window) - F.sum("room").over(
        reverse_window
    )
    return (
        df.withColumns({"room": room, "amount": amount})
        .withColumn(
            "level", F.try_divide(F.col("amount") - saturated_capacity, uncapped_weight)
        )
        .withColumn("level", F.greatest(F.max("level").over(group_window), F.lit(0.0)))
    )


def _sampling_weight(size: Column, config: MixConfig) -> Column:
    return F.when(size > 0, F.pow(size, config.length_bias)).otherwise(0.0)


def _inclusion_probability(size: Column, scale: Column, config: MixConfig) -> Column:
    return F.least(scale * _sampling_weight(size, config), F.lit(1.0))


def _sample_contribution(config: MixConfig) -> Column:
    """Return a document's contribution to the sample size."""
    return F.col("size") if config.fixed_in == "words" else F.lit(1)


def _pareto_rank(unit: Column, scale: Column, config: MixConfig) -> Column:
    """Rank a document by the ratio of its random odds to its inclusion odds.

    The ratio q is returned as q / (1 + q), which preserves order and ranges from 0 (always sampled)
    to 1 (never sampled).
    """
    inclusion_prob = _inclusion_probability(unit["size"], scale, config)
    hash_bits = F.xxhash64(
        F.lit(config.seed), unit["doc_id"], unit["source"], unit["size"]
    )
    uniform = (F.shiftrightunsigned(hash_bits, 12) + 0.5) * 2.0**-52
    numerator = uniform * (1 - inclusion_prob)
    denominator = (1 - uniform) * inclusion_prob
    return numerator / (numerator + denominator)


def _find_boundary_bins(binned: DataFrame) -> DataFrame:
    """Find the bin containing each source's cutoff and the quota still ``missing`` at its start."""
    contribution = F.col("measure")
    remaining = F.col("missing")
    running_total = F.sum(contribution).over(
        Window.partitionBy("source").orderBy("bin")
    )
    return (
        binned.groupBy("source", "missing", "bin")
        .agg(F.sum(contribution).alias("measure"))
        .withColumn("missing", remaining - (running_total - contribution))
        .where((remaining >= 0) & (remaining < contribution))
        .select("source", "bin", "missing")
    )


def _find_rank_cutoffs(boundary_rows: DataFrame) -> DataFrame:
    """Find each source's cutoff: the first rank to overshoot by at least half its contribution."""
    contribution = F.col("measure")
    ranks = boundary_rows.groupBy("source", "bin", "missing", "rank").agg(
        F.sum(contribution).alias("measure")
    )
    running_total = F.sum(contribution).over(
        Window.partitionBy("source").orderBy("rank")
    )
    overshoots = running_total - contribution / 2 >= F.col("missing")
    bin_end = F.least((F.col("bin") + 1) / _RANK_BINS[-1], F.lit(1.0))
    candidates = ranks.withColumn(
        "cutoff", F.when(overshoots, F.col("rank")).otherwise(bin_end)
    )
    return candidates.groupBy("source").agg(F.min("cutoff").alias("cutoff"))
