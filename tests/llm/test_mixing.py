import random
from collections import Counter, defaultdict
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from marginbook.llm.mixing import MixConfig, mix_sources, with_mix, word_count
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    collect_rows,
    with_conflicting_columns,
)

RECIPE = MixConfig(weights=(5, 2, 1), total=1.5, most_copies=2)


def reference_targets(sizes, weights):
    targets, budget = {}, 1.5 * sum(sizes.values())
    while True:
        uncapped = {
            source: weights[source] for source in sizes if source not in targets
        }
        share = (budget - sum(targets.values())) / sum(uncapped.values())
        capped = {
            name: 2 * sizes[name]
            for name in uncapped
            if share * uncapped[name] > 2 * sizes[name]
        }
        if not capped:
            return targets | {
                source: share * weight for source, weight in uncapped.items()
            }
        targets |= capped


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(0)
    sources = ["B"] * 10 + ["a"] * 150 + ["b"] * 600 + ["é"] * 200 + [None] * 150
    rows = [
        (n, "word\n" * int(rng.lognormvariate(3, 1)), source)
        for n, source in enumerate(sources)
    ]
    rows += [
        (None, "no id", "a"),
        (-1, None, "void"),
        (-2, "", "void"),
        rows[300],
        rows[300],
    ]
    return with_conflicting_columns(documents(spark, rows, "source"))


@pytest.fixture(scope="module")
def mixed(docs):
    return collect_rows(with_mix(docs, RECIPE))


def test_sources_reach_redistributed_targets(mixed):
    by_source = defaultdict(list)
    for row in mixed:
        assert row["size"] == len((row["text"] or "").split())
        by_source[row["source"]].append(row)
    sizes = {
        source: sum(row["size"] for row in rows) for source, rows in by_source.items()
    }
    targets = reference_targets(
        sizes, {"B": 5, "a": 2, "b": 1, "void": 5, "é": 2, None: 1}
    )
    assert targets["B"] == 2 * sizes["B"] and targets["b"] < 2 * sizes["b"]
    for source, rows in by_source.items():
        assert {row["source_size"] for row in rows} == {sizes[source]}
        assert all(row["target"] == pytest.approx(targets[source]) for row in rows)
        sampled_size = sum(row["size"] * row["copies"] for row in rows)
        assert (
            abs(sampled_size - targets[source]) <= max(row["size"] for row in rows) / 2
        )
        full_copies = targets[source] // max(sizes[source], 1)
        assert {row["copies"] for row in rows} <= {full_copies, min(full_copies + 1, 2)}
    assert_conflicting_columns_preserved(mixed)


def test_mixed_corpus_matches_copy_counts_regardless_of_partitioning(docs, mixed):
    corpus = collect_rows(mix_sources(docs.repartition(5), RECIPE))
    expected = Counter(
        (row["doc_id"], copy_no) for row in mixed for copy_no in range(row["copies"])
    )
    assert Counter((row["doc_id"], row["copy_no"]) for row in corpus) == expected
    assert_conflicting_columns_preserved(corpus)


def test_fixed_count_sample_follows_inclusion_probabilities(spark):
    id_col = F.col("id")
    docs = spark.range(6300, numPartitions=3).select(
        id_col.alias("doc_id"),
        F.when(id_col < 6000, "web").otherwise("unwanted").alias("source"),
    )
    size = F.when(F.col("source") == "web", F.lit([1, 4, 95])[F.col("doc_id") % 3])
    # Inclusion probabilities of 0.1, 0.4 and 1 sample 96.7% of the words in expectation.
    config = MixConfig({"web": 1}, total=0.967, length_bias=1, fixed_in="documents")
    copies_by_size = dict(
        with_mix(docs, config, size).groupBy("size").sum("copies").collect()
    )
    assert (
        copies_by_size[1] + copies_by_size[4] == 1000
        and copies_by_size[95] == 2000
        and copies_by_size[0] == 0
    )
    assert copies_by_size[1] == pytest.approx(200, abs=40)


def test_sample_is_prefix_of_full_sort_by_pareto_rank(docs, mixed):
    hash_col = F.xxhash64(F.lit(RECIPE.seed), "doc_id", "source", word_count())
    random_bits = dict(
        docs.select("doc_id", F.shiftrightunsigned(hash_col, 12)).collect()
    )
    for source in ("a", "b", "é", None):
        rows = [row for row in mixed if row["source"] == source and row["size"]]
        full_copies, remainder = divmod(rows[0]["target"], rows[0]["source_size"])
        low, high = 0.0, 1.0
        for _ in range(60):
            scale = (low + high) / 2
            expected = sum(
                row["size"] * min(scale * row["size"] ** 0.5, 1) for row in rows
            )
            low, high = (scale, high) if expected < remainder else (low, scale)

        def pareto_rank(row):
            uniform = (random_bits[row["doc_id"]] + 0.5) / 2**52
            probability = min(high * row["size"] ** 0.5, 1)
            return uniform / (1 - uniform) * (1 - probability) / probability

        cumulative_size = 0
        for _, group in groupby(sorted(rows, key=pareto_rank), pareto_rank):
            tied_rows = list(group)
            size = sum(row["size"] for row in tied_rows)
            assert {row["copies"] for row in tied_rows} == {
                full_copies + (cumulative_size + size / 2 < remainder)
            }
            cumulative_size += size


def test_word_count_is_not_truncated_for_long_texts(spark):
    rows = [(1, "word " * 400_000, "a"), (2, "x" * 10**6, "a")]
    mixed_df = with_mix(
        documents(spark, rows, "source"), MixConfig([1], total=2, most_copies=2)
    )
    assert sorted(mixed_df.select("size", "copies").collect()) == [(1, 2), (400_000, 2)]


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(documents(spark, [], "source"), RECIPE).count() == 0
