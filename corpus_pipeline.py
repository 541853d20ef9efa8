"""Build a training mix from raw documents: filter, deduplicate, decontaminate and mix.

Each stage takes the Spark session, the previous stage's output, and the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. All stages but the last only filter rows.

Null text is treated as empty and a null source as a separate source; rows with a null id are never
near duplicates. Texts are not truncated. Duplicate rows are deduplicated by the second stage and
treated identically by the others. Ties between duplicates are broken by smallest id, and thresholds
are inclusive. Empty tables pass through, as do extra columns of any name, except that ``copy_no``
is overwritten.

When run as a script, takes the input directory and a new output directory for the mix.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from marginbook.llm.contamination import drop_contaminated
from marginbook.llm.exact_duplicates import drop_exact_duplicates
from marginbook.llm.mixing import mix_sources
from marginbook.llm.near_duplicates import drop_near_duplicates
from marginbook.llm.queries import TRAINING_MIX, read_corpus_table, train_toxicity_model
from marginbook.llm.similarity import SimilarityConfig
from marginbook.llm.toxicity import filter_toxic_docs
from marginbook.session import build_session
from marginbook.storage.scratch import (
    materialize_in,
    create_scratch_folder,
    scratch_scope,
)


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labels table."""
    return filter_toxic_docs(docs, train_toxicity_model(spark, sf_dir))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring whitespace differences and treating null as empty."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each cluster linked by 80% five-word shingle similarity."""
    return drop_near_duplicates(docs, SimilarityConfig(width=5, threshold=0.8))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, even with up to 20% of its words changed."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights, with one row per copy and a ``copy_no``."""
    return mix_sources(docs, TRAINING_MIX)


STAGES = [
    ("toxicity", toxicity),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("mixing", mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages, materializing each result as Parquet in the shared scratch directory.

    Each result is released as soon as the next is written, so at most two exist at a time.
    """

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return read_corpus_table(spark, sf_dir)
        *upstream, (name, stage) = stages
        stage_dir = create_scratch_folder(spark, name)
        with scratch_scope():
            return materialize_in(stage(spark, run_stages(upstream), sf_dir), stage_dir)

    return run_stages(STAGES)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "source", help="folder of the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="new folder that gets the mix as Parquet")
    args = parser.parse_args()
    run(build_session(), args.source).write.parquet(args.output)


if __name__ == "__main__":
    main()
