"""Group rare spelling variants of a word under its canonical form.

Words of a given length share a frequency-vector trie with words one letter shorter, and a task
searches the trie for all pairs at edit distance 1. An oversized trie is split by edit position
without losing any pairs: if the edit is in one half of the word, the other half is identical, so
only words that match on that half need to be compared. Splitting repeats while a trie is still
oversized. Tasks return one summary per word and trie rather than the pairs themselves.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginbook.llm.frames import Batches, map_batches, sanitize_text, rebatch_by_key
from marginbook.llm.frequency_trie import (
    FrequencyTrie,
    code_points,
    single_edit_positions,
)
from marginbook.operators.hot_keys import HotKeys
from marginbook.session import task_slots
from marginbook.storage.scratch import (
    materialize,
    materialize_in,
    create_scratch_folder,
    scratch_scope,
)

# Within these bounds, a trie holds at most half of a task's even share of the words.
_SMALL_TRIE, _LARGE_TRIE = 256, 20_000
_SEARCH_BATCH_BYTES = 2**23

_NEIGHBOR_SUMMARY_SCHEMA = pa.schema(
    {
        "word": pa.string(),
        "n_near": pa.int64(),
        "best_n": pa.int64(),
        "best": pa.string(),
    }
)


@dataclass(frozen=True)
class VariantRule:
    """Criteria for which words are compared and when one is a variant of another.

    Words are maximal runs of the character class ``letters`` that have at least ``shortest`` code
    points and occur at least ``fewest`` times. A canonical form must be at least ``ratio`` times
    as frequent as its variant.
    """

    letters: str = r"[A-Za-zÀ-ÿ]"
    shortest: int = 7
    fewest: int = 2
    ratio: float = 10

    def __post_init__(self) -> None:
        if self.shortest < 1 or self.fewest < 1 or self.ratio <= 1:
            raise ValueError(f"{self} is out of range")


def word_occurrences(docs: DataFrame, rule: VariantRule = VariantRule()) -> DataFrame:
    """Return a ``doc_id`` and ``word`` row for each run of letters that meets the minimum length.

    Only A to Z are lowercased. Texts are not truncated, duplicate rows are counted again, and null
    or empty texts produce no words. Null ids are preserved. Other columns are ignored, regardless
    of their names.
    """
    pattern = f"(?<!{rule.letters}){rule.letters}{{{rule.shortest},}}+"
    matches = docs.select(
        "doc_id", F.explode(F.regexp_extract_all(sanitize_text(), F.lit(pattern), 0))
    )
    # ``lower`` is much faster, but also changes non-ASCII letters, so use it only on ASCII words.
    translated = F.translate("col", string.ascii_uppercase, string.ascii_lowercase)
    lowercased = F.when(
        F.octet_length("col") == F.length("col"), F.lower("col")
    ).otherwise(translated)
    return matches.select("doc_id", lowercased.alias("word"))


def word_counts(occurrences: DataFrame) -> DataFrame:
    """Return the count ``n`` of each ``word``, keeping rare words so crawls can be summed."""
    return occurrences.groupBy("word").agg(F.count("*").alias("n"))


def group_variants(
    occurrences: DataFrame,
    rule: VariantRule = VariantRule(),
    trie_words: int | None = None,
) -> DataFrame:
    """Return ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for each distinct ``word``.

    Two words are neighbors if they differ by exactly one inserted, deleted or substituted code
    point. A word's canonical ``form`` is its most frequent neighbor, with ties broken by code point
    order, provided that neighbor is frequent enough; otherwise ``form`` and ``form_n`` are null.
    ``root`` is the last word in the chain of forms. Null words are ignored, words may be of any
    length, and empty input produces no rows. ``trie_words`` only affects how work is partitioned.
    """
    return group_variants_from_counts(
        occurrences.select("word", F.lit(1).alias("n")), rule, trie_words
    )


def group_variants_from_counts(
    counts: DataFrame, rule: VariantRule = VariantRule(), trie_words: int | None = None
) -> DataFrame:
    """Run ``group_variants`` on stored ``word_counts``, so a growing corpus is read only once.

    Counts are summed per word before the minimum frequency is applied. A null ``n`` is ignored.
    """
    spark = counts.sparkSession
    # As a filter, the length check would be pushed below the aggregation and compute each word twice.
    total = F.when(F.length("word") >= rule.shortest, F.sum("n"))
    word_totals = counts.groupBy("word").agg(total.alias("n"))
    output_folder = create_scratch_folder(spark, "forms")
    with scratch_scope():
        words = materialize(word_totals.where(F.col("n") >= rule.fewest), "words")
        num_words, max_count = words.agg(F.count("*"), F.max("n")).first()
        default_trie_words = min(
            max(num_words // task_slots(spark), _SMALL_TRIE), _LARGE_TRIE
        )
        num_partitions = max(task_slots(spark), num_words // (50 * _LARGE_TRIE))
        entries = _assign_tries(words, trie_words or default_trie_words).repartition(
            num_partitions, "trie"
        )
        summaries = map_batches(
            entries.sortWithinPartitions("trie"),
            _search_neighbors,
            _NEIGHBOR_SUMMARY_SCHEMA,
        )
        forms = materialize_in(
            _choose_canonical_forms(words, summaries, rule), output_folder
        )
    max_chain_length = math.log((max_count or rule.fewest) / rule.fewest, rule.ratio)
    return _with_roots(forms, rule, max_chain_length).select(
        "word", "form", "root", "n", "n_near", "form_n"
    )


def _assign_tries(words: DataFrame, max_trie_words: int) -> DataFrame:
    """Return one row for each word and each ``trie`` it belongs to.

    A trie covers the pairs whose longer word has ``length`` code points and whose first mismatch
    is in the range [``low``, ``high``). Its words are identical outside that range.
    """
    word_length = F.length("word")
    length = F.col("length")
    low = F.col("low")
    high = F.col("high")
    trie_key = F.xxhash64(
        length, low, high, F.left("word", low), F.right("word", length - high)
    )
    middle = F.shiftright(low + high, 1)
    is_upper = F.col("is_upper")
    both_halves = F.explode(F.lit([False, True]))
    half_bounds = {
        "low": F.when(is_upper, middle).otherwise(low),
        "high": F.when(is_upper, high).otherwise(middle),
    }
    entries = words.withColumn(
        "length", F.explode(F.array(word_length, word_length + 1))
    )
    entries = entries.withColumns({"low": F.lit(0), "high": length}).withColumn(
        "trie", trie_key
    )
    assigned_dfs = []
    while hot_keys := HotKeys.find(
        entries.where(high - low > 1), "trie", threshold=max_trie_words
    ):
        assigned_dfs.append(entries.where(~hot_keys.matches))
        exploded = entries.where(hot_keys.matches).withColumn("is_upper", both_halves)
        entries = (
            exploded.withColumns(half_bounds)
            .drop("is_upper")
            .withColumn("trie", trie_key)
        )
    return reduce(DataFrame.union, assigned_dfs, entries)


def _search_neighbors(batches: Batches) -> Iterator[dict]:
    """Yield each word's neighbor count and best neighbor per trie, processing whole tries."""
    for entries in rebatch_by_key(batches, "trie", "word", _SEARCH_BATCH_BYTES):
        # Sort so that the best neighbor is the one with the lowest row index.
        entries = entries.sort_by([("n", "descending"), ("word", "ascending")])
        words = code_points(entries["word"].combine_chunks())
        length, low, high = (
            entries[name].to_numpy() for name in ("length", "low", "high")
        )
        is_longer = words.sizes == length
        neighbor_counts = np.zeros(len(words), np.int64)
        best_neighbors = np.full(len(words), len(words))
        for left, right in FrequencyTrie(
            words, entries["trie"].to_numpy()
        ).candidates():
            has_longer_word = is_longer[left] | is_longer[right]
            left = left[has_longer_word]
            right = right[has_longer_word]
            edit_positions = single_edit_positions(words, left, right)
            is_neighbor = (low[left] <= edit_positions) & (edit_positions < high[left])
            for src, dst in ((left, right), (right, left)):
                np.add.at(neighbor_counts, src[is_neighbor], 1)
                np.minimum.at(best_neighbors, src[is_neighbor], dst[is_neighbor])
        matched_rows = np.flatnonzero(neighbor_counts)
        yield {
            "word": entries["word"].take(matched_rows),
            "n_near": neighbor_counts[matched_rows],
            "best_n": entries["n"].take(best_neighbors[matched_rows]),
            "best": entries["word"].take(best_neighbors[matched_rows]),
        }


def _choose_canonical_forms(
    words: DataFrame, summaries: DataFrame, rule: VariantRule
) -> DataFrame:
    candidate = F.struct((-F.col("best_n")).alias("rank"), "best", "best_n")
    merged = (
        words.unionByName(summaries, allowMissingColumns=True)
        .groupBy("word")
        .agg(
            F.max("n").alias("n"),
            F.zeroifnull(F.sum("n_near")).alias("n_near"),
            F.min(F.when(F.col("best").isNotNull(), candidate)).alias("top"),
        )
    )
    form = F.when(F.col("top.best_n") >= rule.ratio * F.col("n"), F.col("top"))
    return merged.withColumns({"form": form["best"], "form_n": form["best_n"]}).drop(
        "top"
    )


def _with_roots(
    forms: DataFrame, rule: VariantRule, max_chain_length: float
) -> DataFrame:
    """Add ``root`` by pointer doubling over the few words frequent enough to be canonical forms."""

    def follow_pointers(df: DataFrame, pointers: DataFrame) -> DataFrame:
        joined = df.join(
            pointers.select("word", "root").toDF("root", "further"), "root", "left"
        )
        return joined.withColumn("root", F.coalesce("further", "root")).drop("further")

    initial_roots = forms.withColumn("root", F.coalesce("form", "word"))
    is_form_candidate = F.col("n") >= rule.ratio * rule.fewest
    pointers = initial_roots.where(
        is_form_candidate & F.col("form").isNotNull()
    ).select("word", "root")
    hops = 1
    while 1 + hops < math.floor(max_chain_length + 1e-9):
        pointers, hops = (
            materialize(follow_pointers(pointers, pointers), "jumps"),
            2 * hops,
        )
    return follow_pointers(initial_roots, pointers)
