"""Tests for spelling variant grouping. All words and misspellings are synthetic."""

import random
from collections import Counter
from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marginbook.llm.frequency_trie import (
    FrequencyTrie,
    code_points,
    single_edit_positions,
    frequency_vectors,
)
from marginbook.llm.spelling import (
    VariantRule,
    group_variants_from_counts,
    group_variants,
    word_counts,
    word_occurrences,
)
from tests.llm import brute_force
from tests.llm.support import EDGE_CASE_TEXTS, documents, with_conflicting_columns

WORDS = st.lists(
    st.text("abé🙂", max_size=5) | st.text("abcdefghijklmnopqrstuvw", max_size=3),
    min_size=2,
    max_size=40,
    unique=True,
)


@settings(max_examples=200, deadline=None)
@given(WORDS)
def test_trie_search_finds_exactly_the_pairs_within_edit_budget(texts):
    words = code_points(pa.array(texts))
    roots = np.arange(len(texts)) % 2
    vectors = frequency_vectors(words).astype(int)
    expected = [
        (i, j)
        for i, j in combinations(range(len(texts)), 2)
        for delta in [vectors[i] - vectors[j]]
        if roots[i] == roots[j] and delta.clip(0).sum() <= 1 >= (-delta).clip(0).sum()
    ]
    pairs = (
        pair
        for batch in FrequencyTrie(words, roots).candidates()
        for pair in zip(*batch)
    )
    assert sorted(tuple(sorted(pair)) for pair in pairs) == expected


@settings(max_examples=200, deadline=None)
@given(WORDS)
def test_verification_accepts_exactly_one_edit(texts):
    left, right = np.indices((len(texts), len(texts))).reshape(2, -1)
    for a, b, pos in zip(
        left, right, single_edit_positions(code_points(pa.array(texts)), left, right)
    ):
        a, b = texts[a], texts[b]
        assert (pos >= 0) == brute_force.is_one_edit_apart(a, b)
        assert pos < 0 or (a[:pos] == b[:pos] and a[pos : pos + 1] != b[pos : pos + 1])


@pytest.mark.parametrize("trie_words", [10**6, 12])
def test_variants_match_brute_force_regardless_of_trie_partitioning(spark, trie_words):
    rng = random.Random(0)
    base_words = ["".join(rng.choices("abÿ", k=rng.randint(1, 7))) for _ in range(500)]
    base_words += [
        f"sameprefix{''.join(suffix)}" for suffix in permutations("abcde", 4)
    ]
    base_words += ["z" * 300, "z" * 301, "z" * 150 + "y" + "z" * 150]
    words = [
        word for word in base_words for _ in range(int(rng.paretovariate(1.2)) + 1)
    ]
    rule = VariantRule(shortest=2, fewest=3, ratio=1.5)
    occurrences = documents(spark, [(1, word) for word in [*words, None]]).toDF(
        "doc_id", "word"
    )
    groups = group_variants(occurrences, rule, trie_words)
    assert Counter(map(tuple, groups.collect())) == brute_force.spelling_variants(
        words, 2, 3, 1.5
    )


def test_variants_resolve_transitively_to_root_and_ties_break_by_sort_order(spark):
    counts = {
        "Spelling": 2000,
        "speling": 200,
        "spelinng": 20,
        "spelinngs": 2,
        "once" * 2: 1,
    }
    counts |= {
        "tiedwordb": 20,
        "tiedwordÀ": 20,
        "tiedword": 2,
        "almostx": 19,
        "almosty": 2,
    }
    rows = [(None, f"{word},1" * count) for word, count in counts.items()]
    rows += [
        *enumerate(EDGE_CASE_TEXTS),
        (9, "a" * 70_001),
        (9, "a" * 70_001),
        (6, EDGE_CASE_TEXTS[6]),
    ]
    docs = with_conflicting_columns(documents(spark, rows, "word", "col", "n"))
    assert sorted(map(tuple, group_variants(word_occurrences(docs)).collect())) == [
        ("a" * 70_000, None, "a" * 70_000, 2, 1, None),
        ("a" * 70_001, None, "a" * 70_001, 2, 1, None),
        ("almostx", None, "almostx", 19, 1, None),
        ("almosty", None, "almosty", 2, 1, None),
        ("speling", "spelling", "spelling", 200, 2, 2000),
        ("spelinng", "speling", "spelling", 20, 2, 200),
        ("spelinngs", "spelinng", "spelling", 2, 1, 20),
        ("spelling", None, "spelling", 2000, 1, None),
        ("tiedword", "tiedwordb", "tiedwordb", 2, 2, 20),
        ("tiedwordb", None, "tiedwordb", 20, 2, None),
        ("tiedwordÀ", None, "tiedwordÀ", 20, 2, None),
    ]


def test_counts_are_summed_across_crawls_before_filtering_rare_words(spark):
    texts = [
        "Speling tiny tiny " + "SPELLING " * 12,
        "speling oncemore " + "spelling " * 8,
    ]
    first_df, second_df = (
        word_counts(word_occurrences(documents(spark, [(1, t)]))) for t in texts
    )
    edge_case_df = spark.sql("VALUES ('spelling', NULL), (NULL, 5L), ('short', 9L)")
    assert sorted(
        map(
            tuple,
            group_variants_from_counts(
                first_df.union(second_df).union(edge_case_df)
            ).collect(),
        )
    ) == [
        ("speling", "spelling", "spelling", 2, 1, 20),
        ("spelling", None, "spelling", 20, 1, None),
    ]


def test_lowercases_only_ascii_letters(spark):
    occurrences = word_occurrences(documents(spark, [(1, "INDICATE ÀÉÎTINGß")]))
    assert [row.word for row in occurrences.collect()] == ["indicate", "ÀÉÎtingß"]


def test_empty_input_returns_no_words(spark):
    assert group_variants(word_occurrences(documents(spark, []))).count() == 0
