"""Rank each row by id within its group, using bitmaps instead of a sort.

Each group's ids are stored as a compressed bitmap that holds only non-empty 64-bit words. Tasks
build partial bitmaps from their own rows, which are merged with a bitwise OR. A rank directory
stores the cumulative popcount before each word, so an id's rank is one lookup plus the popcount
of the lower bits in its word.

The directory is hierarchical, with as many levels of blocks as the id range requires. A block has
at most 1,024 entries, which bounds each window partition regardless of group size or sparsity.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginbook.operators.hot_keys import HotKeys
from marginbook.operators.ordered import Count, OrderedGroups
from marginbook.storage.scratch import materialize

_WORD_BITS = 6
_BLOCK_BITS = 10
# Rows with a null id are counted in a sentinel word that sorts last and has no bits set.
_MAX_WORD_INDEX = 2 ** (64 - _WORD_BITS)
_WORD_KEY_COLUMNS = ["group", "word"]


class RankIndex:
    """Bitmap rank index over materialized rows with a ``doc_id`` and a non-null ``group``."""

    def __init__(self, rows: DataFrame):
        self._columns = rows.columns
        self._rows = rows.withColumn("word", _word_index())
        bitmaps_df = self._rows.groupBy(*_WORD_KEY_COLUMNS).agg(
            F.zeroifnull(F.bit_or(_shift_to_bit_position())).alias("bits"),
            F.count("*").alias("rows"),
        )
        unmarked_count = (F.col("rows") - F.bit_count("bits")).alias("unmarked")
        self._words = materialize(
            bitmaps_df.select(*_WORD_KEY_COLUMNS, "bits", unmarked_count), "bitmaps"
        )
        min_word, max_word, max_unmarked = self._words.agg(
            F.min("word"), F.max("word"), F.max("unmarked")
        ).first()
        self._varying_bits = ((min_word or 0) ^ (max_word or 0)).bit_length()
        self.has_ties = bool(max_unmarked)

    def ranked(self, tiebreakers: Sequence[str]) -> DataFrame:
        """Return the rows with their 0-based rank (``position``) and group size (``width``).

        A bitmap cannot distinguish duplicate or null ids. Only words containing such rows fall
        back to a sort, by id and then by the ``tiebreakers`` columns, which must be unique.
        """
        counts_df = self._words.withColumn(
            "count", F.bit_count("bits") + F.col("unmarked")
        )
        directory_df = _build_rank_directory(counts_df, self._varying_bits)
        rank_in_word = F.bit_count(
            F.col("bits").bitwiseAND(F.bitwise_not(_shift_to_bit_position(-1)))
        )
        if not self.has_ties:
            return self._placed(
                self._rows.join(directory_df, _WORD_KEY_COLUMNS), rank_in_word
            )

        hot_keys = HotKeys.weigh(counts_df, F.col("count"), *_WORD_KEY_COLUMNS)
        joined_df = materialize(
            hot_keys.attach(self._rows, directory_df, _WORD_KEY_COLUMNS), "located"
        )
        tied_groups = OrderedGroups.of(
            joined_df.where("unmarked > 0"),
            _WORD_KEY_COLUMNS,
            ["doc_id", *tiebreakers],
            hot_keys,
        )
        ranked_ties_df = self._placed(
            tied_groups.preceding(below=Count()).rows, F.col("below")
        )
        return self._placed(joined_df.where("unmarked = 0"), rank_in_word).union(
            ranked_ties_df
        )

    def _placed(self, joined_df: DataFrame, rank_in_word: Column) -> DataFrame:
        return joined_df.select(
            *self._columns, (F.col("before") + rank_in_word).alias("position"), "width"
        )


def _build_rank_directory(counts_df: DataFrame, varying_bits: int) -> DataFrame:
    """Add each group's exclusive prefix sum (``before``) and total (``width``) of ``count``."""
    counts_df = counts_df.withColumn("block", F.shiftright("word", _BLOCK_BITS))
    block_window = Window.partitionBy("group", "block")
    running_window = block_window.orderBy("word").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    counts_df = counts_df.withColumn(
        "before", F.sum("count").over(running_window) - F.col("count")
    )
    if varying_bits <= _BLOCK_BITS:
        return counts_df.withColumn("width", F.sum("count").over(block_window))
    blocks_df = (
        counts_df.groupBy("group", "block").sum("count").toDF("group", "word", "count")
    )
    parent_df = _build_rank_directory(blocks_df, varying_bits - _BLOCK_BITS).select(
        *_WORD_KEY_COLUMNS, "before", "width"
    )
    joined_df = counts_df.join(
        parent_df.toDF("group", "block", "base", "width"), ["group", "block"]
    )
    return joined_df.withColumn("before", F.col("base") + F.col("before")).drop("base")


def _word_index() -> Column:
    """Return the id's bitmap word index, offset so that the most negative id is in word 0."""
    index = F.shiftright("doc_id", _WORD_BITS) + _MAX_WORD_INDEX // 2
    return F.coalesce(index, F.lit(_MAX_WORD_INDEX))


def _shift_to_bit_position(mask: int = 1) -> Column:
    """Left-shift ``mask`` to the id's bit position within its word."""
    return F.expr(f"shiftleft({mask}L, int(doc_id & {2**_WORD_BITS - 1}))")
