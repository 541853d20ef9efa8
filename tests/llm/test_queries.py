"""Tests for the predefined corpus jobs and the pipeline, run on the sample tables."""

import base64
import hashlib
import zlib
from collections import Counter, defaultdict

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from marginbook.llm import queries
from marginbook.llm.sql import EXACT_DUPLICATES_SQL
from marginbook.storage.scratch import materialize
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    collect_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


def read_stored_rows(data_dir, table_name, *columns):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]


def result(job, spark, data_dir):
    return Counter(map(tuple, job(spark, data_dir).collect()))


def sha256(content):
    return hashlib.sha256(content).hexdigest()


def test_personal_data_spans(spark, data_dir):
    texts = dict(read_stored_rows(data_dir, "documents", "doc_id", "text"))
    rows = collect_rows(queries.personal_data_spans(spark, data_dir))
    assert len(rows) == len(texts)
    for row in rows:
        spans = brute_force.find_base_spans(texts[row["doc_id"]])
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        assert row["base_sha256"] == sha256(serialized.encode()) and row[
            "spans"
        ].startswith(serialized)
        assert all(
            row[f"n_{kind}"] == serialized.count(kind)
            for kind in queries.BASE_PII_KINDS
        )


@pytest.mark.parametrize(
    ("job", "table", "truth", "guess", "fold", "accuracy"),
    [
        (queries.toxicity_scores, "labels", "toxic", "predicted", (3, 1), 0.9),
        (queries.quality_scores, "labels", "quality", "predicted", (4, 2), 0.98),
        (queries.language_predictions, "documents", "lang", "lang_pred", (4, 2), 0.98),
    ],
)
def test_held_out_accuracy(spark, data_dir, job, table, truth, guess, fold, accuracy):
    labels = dict(read_stored_rows(data_dir, table, "doc_id", truth))
    rows = collect_rows(job(spark, data_dir))
    for row in rows:
        assert row["held_out"] == (
            zlib.crc32(str(row["doc_id"]).encode()) % fold[0] == fold[1]
        )
    test_rows = [row for row in rows if row["held_out"] and row["doc_id"] in labels]
    assert (
        sum(row[guess] == labels[row["doc_id"]] for row in test_rows)
        >= accuracy * len(test_rows)
        > 0
    )


def test_held_out_toxicity_recall_and_precision(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels = dict(read_stored_rows(data_dir, "labels", "doc_id", "toxic"))
    rows = collect_rows(queries.toxicity_scores(spark, data_dir).where("held_out"))
    confusion_matrix = Counter(
        (labels.get(row["doc_id"]), row["predicted"]) for row in rows
    )
    true_pos = confusion_matrix[1, 1]
    false_neg = confusion_matrix[1, 0]
    false_pos = confusion_matrix[0, 1]
    assert true_pos >= 0.9 * (true_pos + false_neg) and true_pos >= 0.9 * (
        true_pos + false_pos
    )


def test_held_out_labels_do_not_leak_into_training(spark, data_dir, tmp_path):
    flipped_labels = [
        {"doc_id": doc_id, "toxic": toxic ^ (zlib.crc32(str(doc_id).encode()) % 3 == 1)}
        for doc_id, toxic in read_stored_rows(data_dir, "labels", "doc_id", "toxic")
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    baseline_model, flipped_model = (
        queries.train_toxicity_model(spark, path) for path in (data_dir, str(tmp_path))
    )
    assert baseline_model.weights.tolist() == flipped_model.weights.tolist()


def test_exact_duplicates(spark, data_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        expected = Counter(connection.sql(EXACT_DUPLICATES_SQL).fetchall())
    assert result(queries.exact_duplicates, spark, data_dir) == expected


def test_exact_duplicates_match_python_reference(spark, data_dir):
    groups, expected = defaultdict(list), Counter()
    for doc_id, text in read_stored_rows(data_dir, "documents", "doc_id", "text"):
        groups[b"".join(text.encode().split())].append((-len(text), doc_id))
    for content, members in groups.items():
        _, keep_id = min(members)
        for _, doc_id in members:
            expected[
                doc_id, keep_id, len(members), doc_id == keep_id, sha256(content)
            ] += 1
    assert result(queries.exact_duplicates, spark, data_dir) == expected


def test_near_duplicates(spark, data_dir):
    rows = read_stored_rows(data_dir, "documents", "doc_id", "text")
    expected = brute_force.near_duplicate_groups(rows, 3, 0.85)
    assert result(queries.near_duplicates, spark, data_dir) == expected


def test_repeated_passages(spark, data_dir):
    rows = read_stored_rows(data_dir, "documents", "doc_id", "text")
    expected = Counter()
    for doc_id, spans, kept_bytes in brute_force.without_repeats(rows, 50):
        removed_size = sum(end - start for start, end in spans)
        expected[
            doc_id,
            len(kept_bytes) + removed_size,
            removed_size,
            len(spans),
            sha256(kept_bytes),
        ] += 1
    assert result(queries.repeated_passages, spark, data_dir) == expected


def test_benchmark_contamination(spark, data_dir):
    items = read_stored_rows(data_dir, "benchmark", "item_id", "text")
    expected = Counter()
    for doc_id, text in read_stored_rows(data_dir, "documents", "doc_id", "text"):
        matches = [f"{item_id}:0" for item_id, item in sorted(items) if item in text]
        expected[
            doc_id,
            bool(matches),
            len(matches),
            0 if matches else None,
            ",".join(matches),
        ] += 1
    assert result(queries.benchmark_contamination, spark, data_dir) == expected


def test_archived_pages(spark, tmp_path):
    pages = {
        "page_id": [4, 2, 3, 1],
        "url": ["http://a.test"] * 4,
        "html": ["é", "é", None, ""],
    }
    pq.write_table(pa.table(pages), tmp_path / "pages.parquet")
    html_digest, empty_digest = (
        base64.b32encode(hashlib.sha1(t.encode()).digest()).decode() for t in ("é", "")
    )
    assert sorted(result(queries.archived_pages, spark, str(tmp_path)).elements()) == [
        (1, 0, empty_digest, "response", None),
        (2, 2, html_digest, "response", None),
        (3, 0, empty_digest, "revisit", 1),
        (4, 2, html_digest, "revisit", 2),
    ]


def test_archived_sample_pages_match_python_reference(spark, data_dir):
    responses, expected = {}, Counter()
    for page_id, html in sorted(read_stored_rows(data_dir, "pages", "page_id", "html")):
        payload = (html or "").encode()
        first_page_id = responses.setdefault(payload, page_id)
        type_and_ref = (
            ("response", None)
            if first_page_id == page_id
            else ("revisit", first_page_id)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected[page_id, len(payload), digest, *type_and_ref] += 1
    assert result(queries.archived_pages, spark, data_dir) == expected


def test_source_mix(spark, data_dir):
    rows = collect_rows(queries.source_mix(spark, data_dir))
    assert all(row["taken"] in (0, row["size"], 2 * row["size"]) for row in rows)
    sampled_size, total_size = (
        sum(row[name] for row in rows) for name in ("taken", "size")
    )
    assert sampled_size == pytest.approx(1.5 * total_size, rel=0.01)


def test_each_pipeline_stage_processes_previous_stage_output(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    edge_case_df = documents(
        spark, [*enumerate(EDGE_CASE_TEXTS, 10**6), (None, "no id"), (None, "no id")]
    )
    docs = queries.read_corpus_table(spark, data_dir).unionByName(
        edge_case_df, allowMissingColumns=True
    )
    docs = with_conflicting_columns(docs)
    stage_outputs = {}
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
        assert docs.drop("copy_no").dtypes == input_dtypes
        rows = collect_rows(docs)
        assert_conflicting_columns_preserved(rows)
        stage_outputs[name] = [(row["doc_id"], row["text"]) for row in rows]

    labels = read_stored_rows(data_dir, "labels", "doc_id", "toxic")
    retained_counts = Counter(
        toxic for doc_id, toxic in labels if doc_id in dict(stage_outputs["toxicity"])
    )
    total_counts = Counter(toxic for _, toxic in labels)
    assert (
        retained_counts[0] >= 0.95 * total_counts[0]
        and retained_counts[1] <= 0.5 * total_counts[1]
    )

    def count_normalized_texts(stage_name):
        return Counter(
            b"".join((text or "").encode().split())
            for _, text in stage_outputs[stage_name]
        )

    assert count_normalized_texts("exact_dedup") == Counter(
        set(count_normalized_texts("toxicity"))
    )
    groups = brute_force.near_duplicate_groups(stage_outputs["exact_dedup"], 5, 0.8)
    assert set(dict(stage_outputs["near_dedup"])) == {
        group[0] for group in groups if group[3]
    }
    items = [item for (item,) in read_stored_rows(data_dir, "benchmark", "text")]
    uncontaminated = {
        row
        for row in stage_outputs["near_dedup"]
        if not any(item in (row[1] or "") for item in items)
    }
    assert (
        set(stage_outputs["mixing"])
        < set(stage_outputs["decontamination"])
        == uncontaminated
    )


def test_pipeline_handles_empty_tables(spark, data_dir, tmp_path):
    for name in ("documents.parquet", "labels.parquet", "benchmark.parquet"):
        pq.write_table(
            pq.read_schema(f"{data_dir}/{name}").empty_table(), tmp_path / name
        )
    mixed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert mixed_df.count() == 0 and mixed_df.columns[-1] == "copy_no"
