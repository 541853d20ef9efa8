"""Exact deduplication in three stages, so that large duplicate groups do not skew a single task.

Each task first deduplicates its own rows. The surviving rows are merged by digest and salt, then
by digest alone, so the final task sees at most one row of a group per salt. The digest is only a
partitioning key: every stage compares the full normalized text, so collisions cause no false merges.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Callable
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginbook.llm.arrays import sizes_to_offsets
from marginbook.llm.frames import Batches, text_slices
from marginbook.llm.words import WHITESPACE, encode_utf8
from marginbook.session import task_slots

DigestFn = Callable[[bytes], str]

_LOCAL_DEDUP_BYTES = 8 * 2**20


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def exact_duplicate_groups(docs: DataFrame, digest: DigestFn = sha256) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for each input row.

    Texts of any length are duplicates if they are identical after removing ASCII whitespace, so
    null, empty and blank texts form one group. Each group keeps the text with the most code points,
    breaking ties by smallest id, nulls last. Exactly one row per group is kept, even if that row is
    repeated. Empty input returns no rows, and other columns are ignored regardless of name.
    """
    salted_df = _deduplicate_within_salts(docs.select("doc_id", "text"), digest)
    salted_df = salted_df.withColumns(
        {"salt_winner": F.col("winner"), "won_salt": F.col("has_won")}
    )
    # Only each salt's winner gets the global result, so propagate it to that winner's duplicates.
    global_result = F.max(
        F.when(F.col("won_salt"), F.struct("winner.doc_id", "copies"))
    ).over(Window.partitionBy("digest", "salt", "salt_winner"))
    return (
        _deduplicate_across_salts(salted_df)
        .withColumn("outcome", global_result)
        .select("*", F.posexplode("members").alias("place", "doc_id"))
        .select(
            "doc_id",
            F.col("outcome.doc_id").alias("keep_id"),
            F.col("outcome.copies").alias("group_size"),
            (F.col("has_won") & (F.col("place") == 0)).alias("kept"),
            "digest",
        )
    )


def drop_exact_duplicates(docs: DataFrame, digest: DigestFn = sha256) -> DataFrame:
    """Return the rows that ``exact_duplicate_groups`` keeps, with all columns unchanged."""
    salt_winners_df = _deduplicate_within_salts(docs, digest).where("has_won")
    return _deduplicate_across_salts(salt_winners_df).where("has_won").select("row.*")


def _deduplicate_locally(docs: DataFrame, digest: DigestFn) -> DataFrame:
    """Return the top-ranked ``row`` of each local duplicate group, with its ids as ``members``."""
    rank = F.struct(
        (-F.coalesce(F.length("text"), F.lit(0))).alias("shortness"),
        F.col("doc_id").isNull().alias("lacks_id"),
        F.col("doc_id").alias("doc_id"),
        F.xxhash64("text").alias("spelling"),
    )
    ranked_df = docs.select(rank.alias("rank"), F.struct("*").alias("row"))
    # Sorting clusters duplicates, puts the top-ranked row first, and makes retries deterministic.
    ranked_df = ranked_df.sortWithinPartitions("rank.shortness", "rank")
    schema = ranked_df.withColumns(
        {"digest": F.lit(""), "members": F.array("rank.doc_id")}
    ).schema
    text_field = [name.lower() for name in docs.columns].index("text")
    return ranked_df.mapInArrow(
        partial(_deduplicate_batches, digest, text_field), schema
    )


def _deduplicate_batches(
    digest: DigestFn, text_field: int, batches: Batches
) -> Batches:
    for batch in batches:
        texts = batch["row"].field(text_field)
        for chunk in text_slices(texts, _LOCAL_DEDUP_BYTES):
            positions_by_content = defaultdict(list)
            for position, text in enumerate(encode_utf8(texts[chunk]), chunk.start):
                positions_by_content[text.translate(None, WHITESPACE)].append(position)
            offsets = sizes_to_offsets(
                [len(positions) for positions in positions_by_content.values()]
            )
            grouped_positions = np.concatenate(list(positions_by_content.values()))
            members = pa.ListArray.from_arrays(
                offsets, batch["rank"].field("doc_id").take(grouped_positions)
            )
            winners = batch.take(grouped_positions[offsets[:-1]])
            digests = pa.array([digest(content) for content in positions_by_content])
            yield winners.append_column("digest", digests).append_column(
                "members", members
            )


def _deduplicate_within_salts(docs: DataFrame, digest: DigestFn) -> DataFrame:
    salted_df = _deduplicate_locally(docs, digest).withColumns(
        {
            "salt": F.pmod(F.xxhash64("rank"), F.lit(task_slots(docs.sparkSession))),
            "copies": F.size("members").cast("long"),
            "has_won": F.lit(True),
        }
    )
    return _merge(salted_df, "salt")


def _deduplicate_across_salts(salted_df: DataFrame) -> DataFrame:
    """Merge the per-salt winners in one bucket. Other rows keep their salt to avoid skew."""
    bucket = F.when(F.col("has_won"), -1).otherwise(F.col("salt"))
    return _merge(salted_df.withColumn("lane", bucket), "lane")


def _merge(df: DataFrame, bucket_col: str) -> DataFrame:
    """Pick a ``winner`` among equal texts per digest and bucket, and null out the others' ``row``."""
    normalized_text = reduce(
        lambda text, char: F.replace(text, F.lit(char)),
        WHITESPACE.decode(),
        F.coalesce("row.text", F.lit("")),
    )
    rank_window = Window.partitionBy("digest", bucket_col, "content").orderBy("rank")
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        df.repartition("digest", bucket_col)
        .withColumn("content", normalized_text)
        .withColumns(
            {
                "has_won": F.col("has_won") & (F.row_number().over(rank_window) == 1),
                "winner": F.first("rank").over(group_window),
                "copies": F.sum("copies").over(group_window),
            }
        )
        .withColumn("row", F.when(F.col("has_won"), F.col("row")))
        .drop("content")
    )
