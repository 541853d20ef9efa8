import random
from collections import Counter
from dataclasses import astuple

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marginbook.llm.anchors import Segments
from marginbook.llm.repeats import remove_repeated_spans
from marginbook.llm.suffix_array import build_suffix_array
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    apply_random_edits,
    random_text,
    collect_rows,
    with_conflicting_columns,
)

REPETITIVE_CHUNKS = st.lists(
    st.sampled_from([b"a", b"ab", b"\0", b"\xff", b"a" * 70]), max_size=25
)


@settings(max_examples=500, deadline=None)
@given(st.binary(max_size=60) | REPETITIVE_CHUNKS.map(b"".join))
def test_suffix_array_matches_sorted_suffixes(data):
    assert build_suffix_array(data).tolist() == sorted(
        range(len(data)), key=lambda offset: data[offset:]
    )


@settings(deadline=None)
@given(st.lists(REPETITIVE_CHUNKS.map(b"".join), max_size=4), st.integers(16, 50))
def test_segments_cover_each_window_once_and_equal_windows_share_an_anchor(
    texts, window
):
    segments = Segments.of(texts, window)
    covered = []
    anchors = {}
    for row, start, count, anchor in zip(*astuple(segments)):
        for offset in range(start, start + count):
            covered.append((row, offset))
            assert (
                anchors.setdefault(texts[row][offset : offset + window], anchor)
                == anchor
            )
    window_counts = [len(text) - window + 1 for text in texts]
    assert covered == [
        (row, offset)
        for row, count in enumerate(window_counts)
        for offset in range(count)
    ]


@pytest.mark.parametrize(
    ("window", "hot_count", "group_bytes"),
    [(50, 5000, 2**20), (50, 20, 2**20), (17, 45, 400)],
)
def test_span_removal_matches_brute_force(spark, window, hot_count, group_bytes):
    rng = random.Random(window)
    long_text = random_text(rng, 3000)
    boilerplate = random_text(rng, 20)
    texts = [
        *(
            apply_random_edits(rng, long_text, num_edits)
            for num_edits in (0, 0, 5, 200)
        ),
        *(
            f"{random_text(rng, 3)}é{boilerplate[n % 30 :]}{random_text(rng, 4)}"
            for n in range(80)
        ),
        *(f"<{long_text[100 * n : 100 * n + window - 2 + n % 4]}>" for n in range(40)),
        *(
            "".join(rng.choices(["ab", "abb", "é"], k=rng.randrange(90)))
            for _ in range(60)
        ),
        *("a" * (window + extra) for extra in (-1, 0, 1, 200)),
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(texts)
    repeated_text = random_text(rng, 30)
    rows = [
        *enumerate(texts),
        (500, long_text),
        (500, long_text),
        (500, repeated_text * 2),
        (None, long_text),
    ]
    rows += [(-(2**63), boilerplate[40:]), (2**63 - 1, repeated_text)]
    docs = with_conflicting_columns(documents(spark, rows))
    result = collect_rows(remove_repeated_spans(docs, window, hot_count, group_bytes))
    assert Counter(
        (
            row["doc_id"],
            tuple(tuple(span.values()) for span in row["removed"]),
            row["kept_bytes"],
        )
        for row in result
    ) == Counter(brute_force.without_repeats(rows, window))
    assert_conflicting_columns_preserved(result)


def test_empty_input_and_texts_shorter_than_window_are_unchanged(spark):
    assert remove_repeated_spans(documents(spark, [])).count() == 0
    result = collect_rows(
        remove_repeated_spans(documents(spark, [(1, "same"), (2, "same"), (3, None)]))
    )
    assert sorted(row["kept_bytes"] for row in result) == [b"", b"same", b"same"]
