"""Predefined corpus jobs over a directory of Parquet tables, each taking ``(spark, data_dir)``.

The directory contains ``documents``, ``labels``, ``benchmark`` and ``pages``. Jobs that train a
model hold out a deterministic subset of documents by id and flag those rows, so accuracy can be
evaluated from the output.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marginbook.llm import warc
from marginbook.llm.contamination import with_benchmark_matches
from marginbook.llm.exact_duplicates import exact_duplicate_groups
from marginbook.llm.language import fit_language_model, with_language
from marginbook.llm.linear import LinearModel
from marginbook.llm.mixing import MixConfig, with_mix, word_count
from marginbook.llm.near_duplicates import near_duplicate_groups
from marginbook.llm.personal_data import with_personal_data
from marginbook.llm.quality import fit_quality_model, with_quality
from marginbook.llm.repeats import remove_repeated_spans
from marginbook.llm.similarity import SimilarityConfig
from marginbook.llm.token_ids import TokenizerConfig
from marginbook.llm.token_store import write_tokens
from marginbook.llm.toxicity import fit_toxicity_model, with_toxicity
from marginbook.storage.scratch import materialize, create_scratch_folder

BASE_PII_KINDS = ("email", "ip", "card", "phone")
TRAINING_MIX = MixConfig(weights=(5, 2, 1), total=1.5, most_copies=2)
TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 0


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest for the four base PII kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        def format_span(span: Column) -> Column:
            return F.concat_ws(":", span["kind"], span["start"], span["end"])

        return F.array_join(F.transform(spans, format_span), ",")

    return with_personal_data(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_PII_KINDS
        ),
        F.sha2(format_spans(filter_spans(*BASE_PII_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> LinearModel:
    """Train the toxicity classifier on the labelled documents outside the holdout set."""
    train_labels = read_corpus_table(spark, data_dir, "labels").where(
        ~_in_fold(1, of=3)
    )
    return fit_toxicity_model(read_corpus_table(spark, data_dir), train_labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being toxic, holding out a third of the labels."""
    scored = with_toxicity(
        read_corpus_table(spark, data_dir), train_toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id", _in_fold(1, of=3).alias("held_out"), "score", "predicted"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _in_fold(2, of=4)
    predictions = with_language(docs, fit_language_model(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being high quality, holding out a quarter of the labels."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _in_fold(2, of=4)
    model = fit_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels").where(~held_out)
    )
    scored = with_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a 0.85 similarity threshold on three-word shingles."""
    similarity_config = SimilarityConfig(width=3, threshold=0.85)
    return near_duplicate_groups(read_corpus_table(spark, data_dir), similarity_config)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, over all copies."""
    docs = read_corpus_table(spark, data_dir)
    sizes = materialize(
        docs.select("doc_id", "source", word_count().alias("size")), "sizes"
    )
    mixed = with_mix(sizes, TRAINING_MIX, F.col("size"))
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical apart from whitespace, and identify the one to keep."""
    groups = exact_duplicate_groups(read_corpus_table(spark, data_dir))
    return groups.withColumnRenamed("digest", "text_sha256")


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives with deduplicated payloads, and list the records written."""
    output = output or create_scratch_folder(spark, "archives").path
    warc.write_archives(read_corpus_table(spark, data_dir, "pages"), output)

    def header_as_long(column: str, name: str) -> Column:
        return F.col(column)[name.lower()].cast("long")

    content_length = header_as_long("http_fields", "Content-Length")
    size = F.when(F.col("record_type") == "revisit", content_length).otherwise(
        F.length("payload")
    )
    return warc.read_archives(spark, output).select(
        header_as_long("warc_fields", warc.PAGE_ID).alias("page_id"),
        size.alias("payload_bytes"),
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        header_as_long("warc_fields", warc.REFERS_TO_PAGE_ID).alias("refers_to"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, and list each match with its distance."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    formatted_matches = F.transform(
        "matches", lambda match: F.concat_ws(":", match.item_id, match.distance)
    )
    return with_benchmark_matches(read_corpus_table(spark, data_dir), benchmark).select(
        "doc_id",
        (F.size("matches") > 0).alias("contaminated"),
        F.size("matches").cast("long").alias("n_items"),
        F.array_min("matches.distance").alias("least_distance"),
        F.array_join(formatted_matches, ",").alias("items"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; return counts and a digest of the rest."""
    zero = F.lit(0).cast("long")
    removed_bytes = F.aggregate(
        "removed", zero, lambda acc, span: acc + span.end - span.start
    )
    return remove_repeated_spans(read_corpus_table(spark, data_dir), window=50).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), zero).alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def write_and_list_tokens(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Write all documents to a token store, then read back each one's offset, length and checksum.

    ``tokenizer_path`` defaults to the byte-level BPE tokenizer in ``$TOKENIZER_DIR``.
    """
    tokenizer_path = tokenizer_path or os.path.join(
        os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    tokenizer_config = TokenizerConfig.from_file(tokenizer_path, EOS_TOKEN_ID)
    output = output or create_scratch_folder(spark, "tokens").path
    stored = write_tokens(
        read_corpus_table(spark, data_dir), output, tokenizer_config
    ).read(packed=True)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
