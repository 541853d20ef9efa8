"""Tests for Merkle manifests. The modified rows are synthetic test data."""

import random
from collections import Counter

import pytest

from marginbook.llm.bitmap_rank import RankIndex
from marginbook.llm.merkle import Manifest, TreeShape, proof_digest, write_manifest
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    collect_rows,
    with_conflicting_columns,
)
from tests.support import make_skew_session

FIELDS = ("doc_id", "text", "lang")


def expected_proofs(rows, fan_out):
    leaves = [(row[2], row[0], brute_force.leaf_hash(*row)) for row in rows]
    return brute_force.build_manifest(leaves, fan_out)


def listed(proofs_df):
    return Counter(
        (*row[:5], tuple(map(tuple, row.proof))) for row in proofs_df.collect()
    )


def test_ranks_match_sort_order_for_dense_and_sparse_ids(spark):
    rng = random.Random(0)
    groups = {
        "dense": range(-200, 200),
        "sparse": [rng.randrange(-(2**63), 2**63) for _ in range(300)],
        "edges": [-(2**63), -65, -64, -1, 0, 63, 64, 2**16 - 1, 2**16, 2**63 - 1],
    }
    df = documents(
        spark, [(doc_id, group) for group, ids in groups.items() for doc_id in ids]
    )
    index = RankIndex(df.toDF("doc_id", "group"))
    assert not index.has_ties
    assert set(map(tuple, index.ranked([]).collect())) == {
        (doc_id, group, position, len(ids))
        for group, ids in groups.items()
        for position, doc_id in enumerate(sorted(ids))
    }


@pytest.mark.parametrize(
    ("fan_out", "sizes"),
    [(8, [1, 2, 8, 9, 64, 65, 512, 513, 1025, 3]), (8, [1]), (23, [530, *[1] * 30])],
)
def test_proofs_match_reference_tree_at_boundary_sizes(spark, tmp_path, fan_out, sizes):
    langs = [None, "", "é", "Z", "🙂", "\uffff", *(f"l{i}" for i in range(40))]
    row_langs = [lang for lang, size in zip(langs, sizes) for _ in range(size)]
    ids = random.Random(1).sample(range(10**6), len(row_langs))
    rows = [(doc_id, f"text {doc_id}", lang) for doc_id, lang in zip(ids, row_langs)]
    write_manifest(
        documents(spark, rows, "lang"), tmp_path, TreeShape(FIELDS, fan_out=fan_out)
    )
    manifest = Manifest(spark, tmp_path)
    expected = expected_proofs(rows, fan_out)
    assert listed(manifest.proofs()) == Counter(expected)
    assert manifest.root == expected[0][4]


def test_edge_case_and_duplicate_rows_each_get_a_verifiable_leaf(spark, tmp_path):
    rows = [(i, text, "aa") for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(3, f"tie {i % 30}", "aa") for i in range(60)] + [(3, "x", "bb")]
    rows += [(None, f"no id {i}", None) for i in range(40)] + [(900, "far", "aa")]
    docs = documents(
        make_skew_session(spark), rows, "lang", "group", "word", "leaf", "position"
    )
    manifest = write_manifest(
        with_conflicting_columns(docs), tmp_path, TreeShape(FIELDS)
    )
    assert listed(manifest.proofs()) == Counter(expected_proofs(rows, 8))
    assert [row["verified"] for row in collect_rows(manifest.verify(docs))] == [
        True
    ] * len(rows)


def test_only_unchanged_rows_pass_verification(spark, tmp_path):
    rows = [(i, "" if i == 2 else "Text", f"l{i % 2}") for i in range(40)]
    manifest = write_manifest(
        documents(spark, rows, "lang"), tmp_path, TreeShape(FIELDS)
    )
    candidate_rows = [
        rows[0],
        (1, "text", "l1"),
        (2, None, "l0"),
        (3, "Text", "l0"),
        (99, "Text", "l1"),
    ]
    results = manifest.verify(documents(spark, candidate_rows, "lang")).orderBy(
        "doc_id"
    )
    results = collect_rows(results.withColumn("siblings", proof_digest("proof")))
    assert [row["verified"] for row in results] == [True, False, False, False, False]
    proofs = {entry[0]: entry[-1] for entry in expected_proofs(rows, 8)}
    for row, candidate in zip(results[:3], candidate_rows):
        proof = proofs[row["doc_id"]]
        assert row["folded_root"] == brute_force.root_from_proof(
            brute_force.leaf_hash(*candidate), proof
        )
        assert row["siblings"] == brute_force.sha256(*map("".join, proof))
    assert [(row["leaf"], row["folded_root"]) for row in results[3:]] == [
        (None, None)
    ] * 2


def test_empty_manifest_has_no_root_and_is_not_overwritten(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no finished manifest"):
        Manifest(spark, tmp_path)
    empty_df = documents(spark, [], "lang")
    manifest = write_manifest(empty_df, tmp_path, TreeShape(FIELDS))
    assert manifest.root is None and manifest.proofs().count() == 0
    assert (
        not manifest.verify(documents(spark, [(1, "new", "aa")], "lang"))
        .first()
        .verified
    )
    with pytest.raises(FileExistsError):
        write_manifest(empty_df, tmp_path, TreeShape(FIELDS))


def reference_diff(old, new):
    removed, added = (
        Counter(row[0] for row in (Counter(left) - Counter(right)).elements())
        for left, right in ((old, new), (new, old))
    )
    change_types = {
        (True, False): "removed",
        (False, True): "added",
        (True, True): "altered",
    }
    changed = removed | added
    return {
        (
            doc_id,
            change_types[doc_id in removed, doc_id in added],
            removed[doc_id],
            added[doc_id],
        )
        for doc_id in changed
    }


def test_version_diff_matches_row_diff_and_skips_identical_tiles(spark, tmp_path):
    unchanged = [(i, "Text", "aa") for i in range(1100)]
    unchanged += [(2000 + i, text, None) for i, text in enumerate(EDGE_CASE_TEXTS)]
    old = [
        *unchanged,
        (1500, "", "aa"),
        (1501, "gone", "aa"),
        (1502, "moved", "aa"),
        (None, "a", "bb"),
    ]
    new = [
        *unchanged,
        (1500, None, "aa"),
        (1502, "moved", "cc"),
        (1503, "new", "aa"),
        (None, "b", "bb"),
    ]
    old = old + [(1504, "copy", "bb")] * 3
    new = new + [(1504, "copy", "bb")]
    versions = {"old": old, "new": new, "empty": []}
    old_manifest, new_manifest, empty_manifest = (
        write_manifest(
            documents(spark, rows, "lang"), tmp_path / name, TreeShape(FIELDS)
        )
        for name, rows in versions.items()
    )

    def collect_diff(diff_df):
        return set(map(tuple, diff_df.collect()))

    new_df = with_conflicting_columns(documents(spark, new, "lang", "net", "leaf"))
    assert collect_diff(old_manifest.differences(new_df)) == reference_diff(old, new)
    assert collect_diff(new_manifest.changes_since(old_manifest)) == reference_diff(
        old, new
    )
    assert collect_diff(empty_manifest.changes_since(new_manifest)) == reference_diff(
        new, []
    )
    assert collect_diff(new_manifest.changes_since(new_manifest)) == set()
    assert new_manifest._leaves_apart_from(old_manifest).count() == len(
        new
    ) - 1024 - len(EDGE_CASE_TEXTS)
    new_manifest.shape = TreeShape(FIELDS, fan_out=2)
    with pytest.raises(ValueError, match="cannot compare"):
        new_manifest.changes_since(old_manifest)
