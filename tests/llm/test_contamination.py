import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marginbook.llm import contamination
from marginbook.llm.contamination import (
    EditBudget,
    SeedIndex,
    drop_contaminated,
    least_distance,
    with_benchmark_matches,
)
from marginbook.storage.scratch import materialize
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    random_text,
    collect_rows,
    with_conflicting_columns,
)

SYMBOLS = st.integers(0, 3)


def make_benchmark(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


@settings(max_examples=300, deadline=None)
@given(st.lists(SYMBOLS, min_size=1, max_size=80), st.lists(SYMBOLS, max_size=90))
def test_bit_parallel_distance_matches_dynamic_programming(pattern, text):
    assert least_distance(pattern, [text]) == brute_force.least_distance(pattern, text)


@pytest.mark.parametrize(
    ("error_rate", "block_bytes"), [(0.2, 2**20), (0.25, 700), (0, 2**20)]
)
def test_matches_all_items_within_edit_budget(spark, error_rate, block_bytes):
    rng = random.Random(0)

    def make_repetitive_text(count):
        return " ".join(rng.choices(["the", "of", "a"], k=count))

    items = list(
        enumerate(
            [
                *(random_text(rng, n) for n in (5, 9, 20, 70)),
                *map(make_repetitive_text, (12, 15)),
            ]
        )
    )
    items.append((92, "the of"))
    texts = [make_repetitive_text(40) for _ in range(20)] + [
        f"{random_text(rng, rng.randrange(3))} {apply_random_edits(rng, text, edits)} {random_text(rng, edits % 2)}"
        for _, text in items
        for edits in range(0, len(text.split()) // 2, 1 + len(text) // 200)
    ]
    expected = [
        [
            {"item_id": item_id, "distance": distance}
            for item_id, item in items
            if (distance := brute_force.least_distance(item.split(), text.split()))
            <= error_rate * len(item.split())
        ]
        for text in texts
    ]
    benchmark_df = make_benchmark(spark, [*items, items[0], (90, None), (91, "...")])
    docs = documents(spark, enumerate(texts))
    matched_df = with_benchmark_matches(
        docs, benchmark_df, EditBudget(error_rate), block_bytes
    )
    assert [
        row["matches"] for row in collect_rows(matched_df.orderBy("doc_id"))
    ] == expected


def test_drops_only_contaminated_rows(spark):
    item = "What is the capital of the small moon colony?"
    obfuscated_text = (
        "filler " * 30_000 + "WHAT is\nthe “capital” of the small moon-colony"
    )
    clean_rows = [
        (None, text) for text in [*EDGE_CASE_TEXTS, "What is the capital of this?"] * 2
    ]
    docs = with_conflicting_columns(
        documents(spark, [*clean_rows, (1, obfuscated_text), (None, item)], "matches")
    )
    assert (
        collect_rows(drop_contaminated(docs, make_benchmark(spark, [(None, item)])))
        == collect_rows(docs)[:-2]
    )
    assert (
        drop_contaminated(docs, make_benchmark(spark, [])).count()
        == len(clean_rows) + 2
    )
    assert (
        drop_contaminated(
            documents(spark, []), make_benchmark(spark, [(1, item)])
        ).count()
        == 0
    )


def test_matches_short_items_and_cjk_text(spark):
    items = [
        (1, "Who wrote Paradise Lost?"),
        (2, "下列哪一项不是光合作用的产物？"),
        (3, "zebra"),
    ]
    texts = [
        "Quiz: who wrote “Paradise Lost”",
        "Who wrote Paradise Regained?",
        "考试题目：下列哪一项不是光合作用的产物？答案略。",
        "考试题目下列哪一个不是光合作用的产物答案略",
        "下列哪些城市不是省会？",
        "a zebra",
    ]
    matched_df = with_benchmark_matches(
        documents(spark, enumerate(texts)), make_benchmark(spark, items)
    )
    matches = [
        list(map(tuple, row.matches)) for row in matched_df.orderBy("doc_id").collect()
    ]
    assert matches == [[(1, 0)], [], [(2, 0)], [(2, 1)], [], [(3, 0)]]


def test_common_phrase_does_not_trigger_distance_computation(monkeypatch):
    rng = random.Random(1)
    phrase = "which of the following is"
    distance_calls = []
    items = [f"{phrase} {random_text(rng, 15)}" for _ in range(5000)]
    index = SeedIndex(pa.table({"item_id": range(5000), "text": items}), EditBudget())

    def spy_least_distance(pattern, passages):
        distance_calls.append(pattern)
        return least_distance(pattern, passages)

    monkeypatch.setattr(contamination, "least_distance", spy_least_distance)
    clean_texts = [
        f"{random_text(rng, 30)} {phrase} {random_text(rng, 30)}" for _ in range(20)
    ]
    partial_item = " ".join(items[3].split()[:12])
    matches = index.matches(
        pa.array([*clean_texts, partial_item, items[7]])
    ).to_pylist()
    assert (
        matches == [*[[]] * 21, [{"item_id": 7, "distance": 0}]]
        and len(distance_calls) == 1
    )


def test_multi_block_benchmark_materializes_only_matches(spark, monkeypatch):
    rng, materialized_dfs = random.Random(2), []
    items = [(item_id, random_text(rng, 12)) for item_id in range(12)]
    rows = [*enumerate(EDGE_CASE_TEXTS), *[(None, f"{items[2][1]} {items[9][1]}")] * 2]

    def spy_materialize(df, purpose):
        materialized_dfs.append(materialize(df, purpose))
        return materialized_dfs[-1]

    monkeypatch.setattr(contamination, "materialize", spy_materialize)
    docs = with_conflicting_columns(documents(spark, rows, "matches_key"))
    matched_df = with_benchmark_matches(
        docs, make_benchmark(spark, items), block_bytes=500
    )
    assert matched_df.columns == [*docs.columns, "matches"]
    assert sorted(len(row["matches"]) for row in collect_rows(matched_df)) == [
        0
    ] * 8 + [2, 2]
    assert (
        len(materialized_dfs) == 3 and sum(df.count() for df in materialized_dfs) == 2
    )
    assert not any("text" in df.columns for df in materialized_dfs)
