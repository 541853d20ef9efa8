import random
from collections import Counter

import duckdb
import pytest

from marginbook.llm.exact_duplicates import (
    drop_exact_duplicates,
    exact_duplicate_groups,
    sha256,
)
from marginbook.llm.sql import EXACT_DUPLICATES_SQL
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    collect_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("aB \t\n\v\f\r ", k=rng.randint(1, 7))) for _ in range(400)
    ]
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS, *["one hot text"] * 300]))
    rows += [
        (-1, "twice"),
        (-1, "twice"),
        (None, "twice"),
        (None, "alone"),
        (7, "second text"),
    ]
    rng.shuffle(rows)
    return documents(spark, rows)


@pytest.fixture(scope="module")
def expected(docs):
    with duckdb.connect() as connection:
        connection.register("documents", docs.toArrow())
        return connection.sql(EXACT_DUPLICATES_SQL).fetchall()


def test_groups_match_reference_sql(docs, expected):
    assert Counter(map(tuple, exact_duplicate_groups(docs).collect())) == Counter(
        expected
    )


def test_hash_collisions_do_not_merge_groups(docs, expected):
    groups = exact_duplicate_groups(
        docs, digest=lambda content: str(len(content) % 2)
    ).collect()
    assert Counter(row[:4] for row in groups) == Counter(row[:4] for row in expected)


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    docs = documents(spark, [(1, "é b"), (3, "é  b"), (2, "é\t\nb"), (4, "É b")])
    digest = sha256("éb".encode())
    assert sorted(map(tuple, exact_duplicate_groups(docs).collect()))[:3] == [
        (1, 2, 3, False, digest),
        (2, 2, 3, True, digest),
        (3, 2, 3, False, digest),
    ]


def test_drop_exact_duplicates_returns_retained_rows_unchanged(spark, docs, expected):
    deduplicated_rows = collect_rows(
        drop_exact_duplicates(with_conflicting_columns(docs))
    )
    assert Counter(row["doc_id"] for row in deduplicated_rows) == Counter(
        row[0] for row in expected if row[3]
    )
    assert {(row["doc_id"], row["text"]) for row in deduplicated_rows} <= set(
        map(tuple, docs.collect())
    )
    assert_conflicting_columns_preserved(deduplicated_rows)
    empty_df = documents(spark, [])
    assert (
        drop_exact_duplicates(empty_df).count()
        == exact_duplicate_groups(empty_df).count()
        == 0
    )
