import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from marginbook.llm.examples import SampleLimit, sample_examples, sample_labelled_docs
from marginbook.llm.language import (
    LanguageModel,
    ConvNet,
    fit_language_model,
    with_language,
)
from marginbook.llm.linear import NUM_HASH_BUCKETS, LinearModel
from marginbook.llm.quality import (
    NbSvmParams,
    fit_quality_model,
    log_count_ratios,
    with_quality,
)
from marginbook.llm.toxicity import (
    FtrlParams,
    filter_toxic_docs,
    fit_toxicity_model,
    compute_g_statistics,
    with_toxicity,
)
from tests.llm.brute_force import ngram_hashes, splitmix64, word_hash
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    collect_rows,
    with_conflicting_columns,
    random_words,
)

VOCABULARY = random_words(random.Random(1), 300)
# Synthetic toxic words and languages.
TOXIC_WORDS = ["zzyx", "qqorv", "jjuxt"]
ALPHABETS = {"aa": "aeiklmnt", "bb": "aeoprstu", "cc": "абвгдеик"}
EDGE_CASE_ROWS = [(None, text) for text in EDGE_CASE_TEXTS * 2]


def random_sentence(rng, count=30):
    return " ".join(rng.choices(VOCABULARY, k=count))


def make_labels(spark, label_column, rows):
    return spark.createDataFrame(
        [*rows, (None, 1), (0, None), (-5, 1)], f"doc_id long, {label_column} int"
    )


def test_ftrl_matches_reference_update_rule():
    rng = random.Random(0)
    learner = FtrlParams(0.5, 1.0, 0.2, 0.1, epochs=2, fewest_steps=0)
    rows = [np.array(rng.sample(range(6), 3)) for _ in range(20)]
    labels = np.array([int(0 in row) for row in rows])
    z = np.zeros(6)
    n = np.zeros(6)
    shuffle_rng = np.random.default_rng(0)

    def compute_weight(i):
        thresholded = z[i] - np.sign(z[i]) * 0.2 if abs(z[i]) > 0.2 else 0
        return -thresholded / ((1 + n[i] ** 0.5) / 0.5 + 0.1)

    for example in [*shuffle_rng.permutation(20), *shuffle_rng.permutation(20)]:
        gradient = (
            1 / (1 + np.exp(-sum(map(compute_weight, rows[example])))) - labels[example]
        )
        for i in rows[example]:
            z[i] += gradient - (
                (n[i] + gradient**2) ** 0.5 - n[i] ** 0.5
            ) / 0.5 * compute_weight(i)
            n[i] += gradient**2
    assert learner.fit(rows, labels, 6) == pytest.approx(
        [compute_weight(i) for i in range(6)]
    )


def test_toxicity_model_is_sparse_and_detects_toxic_words_at_any_position(spark):
    rng = random.Random(2)
    rows = [
        (n, random_sentence(rng) + f" {rng.choice(TOXIC_WORDS)}" * (n % 4 == 0))
        for n in range(600)
    ]
    labels = make_labels(spark, "toxic", [(n, int(n % 4 == 0)) for n in range(400)])
    model = fit_toxicity_model(documents(spark, rows + EDGE_CASE_ROWS), labels)
    assert len(model.slots) < 100

    held_out = [
        *rows[400:],
        (1000, random_sentence(rng, 20_000) + " «Zzyx!»"),
        *EDGE_CASE_ROWS,
    ]
    docs = with_conflicting_columns(documents(spark, held_out, "score"))
    scored = collect_rows(with_toxicity(docs, model))
    is_toxic = [doc_id is not None and doc_id % 4 == 0 for doc_id, _ in held_out]
    assert [row["predicted"] for row in scored] == is_toxic
    assert all(0 <= row["score"] <= 1 for row in scored)
    assert_conflicting_columns_preserved(scored)
    clean_rows = [row for row, toxic in zip(collect_rows(docs), is_toxic) if not toxic]
    assert collect_rows(filter_toxic_docs(docs, model)) == clean_rows


def toxicity_families(text):
    tokens = [word.encode() for word in re.findall(r"[^\W_]+", text.lower())]
    hashes = list(map(word_hash, tokens))
    yield from (ngram_hashes(hashes, offsets) for offsets in ((0,), (0, 1), (0, 2)))
    for size in (4, 5, 6, 7, 8):
        yield [
            splitmix64(word_hash(word[:size]) + (len(word) > size + 3))
            for word in tokens
        ]


def quality_families(text):
    def hash_word_shape(word, previous):
        char_classes = re.sub(
            rb"[a-z\x80-\xff]", b"a", re.sub(rb"[A-Z]", b"A", b" " + word)
        )
        char_classes = re.sub(rb"[0-9]", b"0", char_classes)
        return splitmix64(
            int.from_bytes([word == previous, char_classes[1], *char_classes[-2:]])
        )

    tokens = text.encode().split()
    hashes = list(map(word_hash, tokens))
    shapes = list(map(hash_word_shape, tokens, [None, *tokens]))
    yield from (hashes, ngram_hashes(hashes, (0, 1)))
    yield from (ngram_hashes(shapes, range(size)) for size in (1, 2, 3))


@pytest.mark.parametrize(
    ("scored", "families"),
    [(with_toxicity, toxicity_families), (with_quality, quality_families)],
)
def test_linear_scores_match_reference_implementation(spark, scored, families):
    rng = random.Random(5)
    weights = np.random.default_rng(0).normal(0, 0.2, NUM_HASH_BUCKETS + 1)
    weights[:-1:2] = 0
    texts = [
        "",
        "one",
        "A a A A, 12 éÉ extraordinarily-so!",
        *(random_sentence(rng) for _ in range(60)),
    ]
    expected = []
    for text in texts:
        buckets = {
            (feature + n) % NUM_HASH_BUCKETS
            for n, family in enumerate(families(text))
            for feature in family
        }
        expected.append(
            1 / (1 + np.exp(-weights[-1] - sum(weights[bucket] for bucket in buckets)))
        )
    model = LinearModel.sparse(np.arange(NUM_HASH_BUCKETS, dtype=np.int32), weights)
    rows = collect_rows(scored(documents(spark, enumerate(texts)), model))
    assert [row["score"] for row in rows] == pytest.approx(expected, abs=1e-5)
    assert scored(documents(spark, []), model).count() == 0


def test_g_statistic_matches_formula():
    counts = np.array([[0, 30, 300], [10, 10, 100]])
    cells = [(10, 2.5), (300, 292.5), (90, 97.5)]
    g_statistic = 2 * sum(
        observed * np.log(observed / expected) for observed, expected in cells
    )
    assert compute_g_statistics(counts) == pytest.approx([g_statistic, 0, 0], abs=0.01)


def reference_language_probabilities(network, text):
    """Compute language probabilities by looping over each window, position and filter."""
    data, total = b" " + text.lower().encode(), 0
    for start in range(0, len(data), 124):
        window = data[start : start + 128].ljust(128, b"\0")
        patches = [
            network.embedding[list(window[i : i + 5])].ravel() for i in range(124)
        ]
        max_activations = [
            max(patch @ weights for patch in patches) for weights in network.filters.T
        ]
        pooled = np.maximum(max_activations + network.filter_bias, 0)
        exp_logits = np.exp(pooled @ network.output + network.output_bias)
        total += (
            exp_logits
            / exp_logits.sum()
            * (sum(byte >= ord("a") for byte in window) + 1e-6)
        )
    return total / total.sum()


def test_language_scores_match_reference_implementation(spark):
    np_rng = np.random.default_rng(3)
    rng = random.Random(3)
    network = ConvNet.untrained(3, 2, np_rng)
    network = network._replace(
        output=network.output * 100, filter_bias=np_rng.normal(size=6)
    )
    sizes = [0, 1, 4, 121, 122, 123, 126, 127, 128, 246, 247, 5000]
    texts = ["Z" + "".join(rng.choices("abcXYZ 12.", k=size)) for size in sizes]
    texts += ["Жар éß🙂" * 40, "a" + "0" * 400]
    model = LanguageModel(("aa", "bb", "cc"), network)
    rows = collect_rows(with_language(documents(spark, enumerate(texts)), model))
    assert len(rows) == len(texts)
    for row in rows:
        probabilities = reference_language_probabilities(network, row["text"])
        assert row["lang_pred"] == model.languages[probabilities.argmax()]
        assert row["score"] == pytest.approx(probabilities.max(), abs=1e-5)


def test_language_tie_resolves_to_first_language(spark):
    network = ConvNet.untrained(2, 2, np.random.default_rng(0))
    zero_network = ConvNet(*(layer * 0 for layer in network))
    predictions_df = with_language(
        documents(spark, [(1, "text")]), LanguageModel(("aa", "bb"), zero_network)
    )
    assert tuple(predictions_df.select("lang_pred", "score").first()) == ("aa", 0.5)


def test_log_count_ratio_sign_indicates_class():
    rows = [np.array([0, 2]), np.array([1, 2])] * 5
    labels = np.array([1, 0] * 5)
    ratios = log_count_ratios(rows, labels, 4, smoothing=1)
    assert ratios == pytest.approx([np.log(6), -np.log(6), 0, 0])


def test_dual_descent_minimizes_hinge_loss():
    rng = np.random.default_rng(0)
    rows = [np.append(np.flatnonzero(rng.random(7) < 0.4), 7) for _ in range(40)]
    scale = rng.normal(size=8)
    signs = rng.choice([-1, 1], 40)
    weights = NbSvmParams(cost=0.5, tolerance=1e-6, most_epochs=5000).descend(
        rows, scale, signs
    )

    def loss(w):
        margins = [sign * (w[row] @ scale[row]) for row, sign in zip(rows, signs)]
        return w @ w / 2 + 0.5 * sum(max(0, 1 - margin) for margin in margins)

    assert all(
        loss(weights + step) > loss(weights) for step in rng.normal(0, 0.02, (200, 8))
    )


def test_quality_model_generalizes_to_unseen_words(spark):
    rng = random.Random(3)

    def make_text(doc_id):
        words = random_words(rng, rng.randint(10, 60))
        low_quality_variants = {
            0: [f"{word.upper()}!!" for word in words],
            1: sorted(words * 4),
        }
        return " ".join(low_quality_variants.get(doc_id % 6, words))

    rows = [(doc_id, make_text(doc_id)) for doc_id in range(450)]
    labels = make_labels(spark, "quality", [(n, int(n % 6 > 1)) for n in range(300)])
    model = fit_quality_model(documents(spark, rows + EDGE_CASE_ROWS), labels)
    scored = collect_rows(
        with_quality(
            with_conflicting_columns(documents(spark, rows[300:] + EDGE_CASE_ROWS)),
            model,
        )
    )
    assert [row["predicted"] for row in scored[:150]] == [
        n % 6 > 1 for n in range(300, 450)
    ]
    assert all(0 <= row["score"] <= 1 for row in scored)
    assert_conflicting_columns_preserved(scored)


def test_convnet_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ConvNet(*(layer.astype(float) for layer in ConvNet.untrained(3, 2, rng)))
    network.output[:] = rng.normal(size=network.output.shape)
    windows = rng.integers(0, 256, (4, 20)).astype(np.uint8)
    classes = np.array([0, 1, 2, 1])

    def loss():
        return -np.log(network.probabilities(windows)[np.arange(4), classes]).mean()

    for layer, gradient in zip(network, network.gradients(windows, classes)):
        step = rng.normal(0, 1e-7, layer.shape) * (layer != 0 if layer.any() else 1)
        loss_before = loss()
        layer += step
        assert loss() - loss_before == pytest.approx((gradient * step).sum(), rel=1e-3)


def test_language_prediction_uses_full_text(spark):
    rng = random.Random(4)

    def make_text(lang, count):
        return " ".join(random_words(rng, count, ALPHABETS[lang]))

    rows = [(n, make_text(lang, 25), lang) for n, lang in enumerate([*ALPHABETS] * 70)]
    invalid_rows = [(None, None, "dd"), (1, "123", "dd"), (2, "abc", None)]
    model = fit_language_model(
        documents(spark, rows[:150] + invalid_rows, "lang"), steps=150
    )
    assert model.languages == ("aa", "bb", "cc")

    mixed_row = (500, f"{make_text('aa', 300)} {make_text('bb', 20_000).upper()}", "bb")
    no_letter_rows = [(None, text, "und") for text in (None, "", " \n", "12 -- 🙂")]
    docs = with_conflicting_columns(
        documents(spark, [*rows[150:], mixed_row, mixed_row, *no_letter_rows], "lang")
    )
    predictions = collect_rows(with_language(docs, model))
    assert all(row["lang_pred"] == row["lang"] for row in predictions)
    assert all(0.5 < row["score"] <= 1 for row in predictions[:-4])
    assert [row["score"] for row in predictions[-4:]] == [0] * 4
    assert_conflicting_columns_preserved(predictions)


def test_models_fit_on_empty_input_return_neutral_predictions(spark):
    empty_df = documents(spark, [], "lang")
    docs = documents(spark, [(1, "some text")])
    labels = make_labels(spark, "toxic", []).withColumn("quality", F.col("toxic"))
    toxicity_model = fit_toxicity_model(empty_df, labels)
    language_model = fit_language_model(empty_df)
    assert with_toxicity(docs, toxicity_model).first().score == 0.5
    assert with_quality(docs, fit_quality_model(empty_df, labels)).first().score == 0.5
    assert with_language(docs, language_model).first().lang_pred == "und"
    assert (
        collect_rows(
            with_language(with_toxicity(empty_df, toxicity_model), language_model)
        )
        == []
    )


def test_sample_is_bounded_deterministic_and_keeps_rare_class(spark):
    rows = [(n, f"text {n:05d}", "rare" if n < 10 else "common") for n in range(1000)]
    labelled_df = documents(spark, rows + rows[500:501] * 300, "label")
    texts, labels = sample_examples(labelled_df, SampleLimit(rows=60, size=400))
    assert len(set(texts.to_pylist())) == len(texts) == 40
    assert list(labels).count("rare") == 10
    assert (
        sample_examples(labelled_df.repartition(5), SampleLimit(rows=30))[0]
        == texts[:30]
    )


def test_sample_labelled_docs_scans_corpus_once(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs = documents(spark, [(n, f"text {n}") for n in range(100)])
    labels = spark.range(30).select(
        F.col("id").alias("doc_id"), (F.col("id") % 3).alias("toxic")
    )
    instrumented_df = docs.mapInArrow(count_rows, docs.schema)
    texts, classes = sample_labelled_docs(
        instrumented_df, labels, "toxic", SampleLimit()
    )
    expected = {f"text {n}": n % 3 for n in range(30) if n % 3 < 2}
    assert dict(zip(texts.to_pylist(), classes)) == expected
    assert rows_read.value == 100
