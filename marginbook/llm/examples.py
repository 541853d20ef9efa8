"""Bounded, deterministic sampling of labelled texts for training classifiers."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginbook.llm.frames import sanitize_text
from marginbook.storage.scratch import materialize, scratch_scope

MAX_CLASSES = 1_000

_OVERSAMPLING_FACTOR = 2


@dataclass(frozen=True)
class SampleLimit:
    """Cap on training data collected to the driver: ``rows`` whole texts, ``size`` total bytes."""

    rows: int = 20_000
    size: int = 24 * 2**20


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, limit: SampleLimit
) -> tuple[pa.Array, np.ndarray]:
    """Run ``sample_examples`` on the documents labelled 0 or 1 in a separate table.

    Up to ``limit.rows`` ids per class are sampled first and broadcast, so the corpus is scanned
    once and never shuffled. Null ids and other labels are ignored; a document with both labels is
    an example of both classes.
    """

    def sample_ids(label: int) -> DataFrame:
        ids_df = (
            labels.where(F.col(label_col).cast("int") == label)
            .select("doc_id")
            .dropna()
            .distinct()
        )
        sampled_df = ids_df.orderBy(F.xxhash64("doc_id")).limit(limit.rows)
        return sampled_df.withColumn("label", F.lit(label))

    sampled_ids_df = F.broadcast(sample_ids(0).union(sample_ids(1)))
    labelled_df = (
        docs.select("doc_id", "text")
        .join(sampled_ids_df, "doc_id")
        .select("text", "label")
    )
    with scratch_scope():
        return sample_examples(materialize(labelled_df, "examples"), limit)


def sample_examples(
    labelled_df: DataFrame, limit: SampleLimit
) -> tuple[pa.Array, np.ndarray]:
    """Sample distinct texts and their labels, in an order that depends only on their content.

    Classes are interleaved until the limit is reached, so rare classes stay represented. A text of
    any length is included if it fits in the remaining byte budget when it is reached.
    """
    labelled_df = labelled_df.select(sanitize_text().alias("text"), "label").dropna(
        subset="label"
    )
    class_counts = labelled_df.groupBy("label").count().limit(MAX_CLASSES + 1).collect()
    if len(class_counts) > MAX_CLASSES:
        raise ValueError(f"cannot learn more than {MAX_CLASSES} classes")
    if not class_counts:
        return pa.array([], pa.string()), np.array([])

    class_size = F.create_map(*(F.lit(value) for row in class_counts for value in row))[
        F.col("label")
    ]
    candidates_df = labelled_df.withColumns(
        {
            "turn": F.shiftrightunsigned(F.xxhash64("text", "label"), 11)
            * 2.0**-53
            * class_size,
            "size": F.octet_length("text"),
        }
    )
    # Each class has about one row per unit of "turn", so drop high values before the shuffle.
    candidates_df = candidates_df.where(
        F.col("turn") < limit.rows * _OVERSAMPLING_FACTOR
    )
    top_keys = (
        candidates_df.select("turn", "size")
        .distinct()
        .orderBy("turn")
        .limit(limit.rows)
        .toArrow()
    )
    selected_indices, remaining_bytes = [], limit.size
    for index, size in enumerate(top_keys["size"].to_pylist()):
        if size <= remaining_bytes:
            selected_indices.append(index)
            remaining_bytes -= size
    selected_keys_df = labelled_df.sparkSession.createDataFrame(
        top_keys.take(pa.array(selected_indices, pa.int64()))
    )
    sample = (
        candidates_df.join(F.broadcast(selected_keys_df), ["turn", "size"], "left_semi")
        .distinct()
        .toArrow()
    )
    sample = sample.sort_by("turn")
    return sample["text"].combine_chunks(), sample["label"].to_numpy()
