import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from marginbook.llm.arrays import merge_spans, batch_slices
from marginbook.llm.frames import rebatch_by_key
from marginbook.llm.words import (
    TokenizedTexts,
    exact_shingle_sets,
    hash_ngrams,
    shingle_sets,
    encode_utf8,
)
from tests.llm import brute_force

TEXTS = st.lists(st.none() | st.text("aAbé\0 \n\u00a0", max_size=40), max_size=6)


@settings(deadline=None)
@given(TEXTS)
def test_token_hashes_are_equal_iff_tokens_are_equal(texts):
    contents = encode_utf8(pa.array(texts, pa.string()))
    hashes = TokenizedTexts.split(contents).hashes()
    assert hashes.sizes.tolist() == [len(content.split()) for content in contents]
    tokens = [token for content in contents for token in content.split()]
    assert (
        len(set(zip(tokens, hashes.values)))
        == len(set(tokens))
        == len(set(hashes.values))
    )


@settings(deadline=None)
@given(TEXTS, st.integers(1, 5), st.sampled_from([shingle_sets, exact_shingle_sets]))
def test_shingle_set_intersections_match_brute_force(texts, width, shingle_fn):
    hashed_sets = [set(row) for row in shingle_fn(pa.array(texts, pa.string()), width)]
    reference_sets = [brute_force.shingles(text, width) for text in texts]
    actual, expected = (
        [len(a & b) for a in sets for b in sets]
        for sets in (hashed_sets, reference_sets)
    )
    assert actual == expected


def test_normalized_tokens_ignore_unicode_case_and_punctuation():
    actual, expected = TokenizedTexts.plain(
        pa.array(["«Été», dit-IL… oui!", "été dit il oui"])
    ).hashes()
    assert actual.tolist() == expected.tolist()


def test_skip_grams_ignore_skipped_token_and_differ_from_bigrams():
    token_hashes = TokenizedTexts.split([b"a x b", b"a y b", b"a b"]).hashes()
    skip_grams = hash_ngrams(token_hashes, (0, 2))
    bigrams = hash_ngrams(token_hashes, (0, 1))
    assert skip_grams[0].tolist() == skip_grams[1].tolist() != bigrams[2].tolist()
    assert skip_grams[2].tolist() == []


def test_merges_overlapping_and_adjacent_spans():
    starts, ends = merge_spans(np.array([9, 0, 1, 5, 20]), np.array([12, 5, 3, 8, 21]))
    assert list(zip(starts, ends)) == [(0, 8), (9, 12), (20, 21)]


def test_batch_slices_cover_every_row_once():
    assert list(batch_slices([4, 4, 4, 50, 0, 1], 10)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 6),
    ]
    assert list(batch_slices([], 10)) == []


def test_rebatch_keeps_each_key_in_one_batch():
    table = pa.table({"key": [1, 1, 1, 2, 3, 3, 3, 3, 3, 4], "text": ["x" * 500] * 10})
    batches = rebatch_by_key(iter(table.to_batches(2)), "key", "text", budget=1)
    assert [batch["key"].to_pylist() for batch in batches] == [
        [1] * 3,
        [2],
        [3] * 5,
        [4],
    ]
