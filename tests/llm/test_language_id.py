"""Tests for the byte-level CNN: numerical correctness, held-out accuracy and edge cases."""

from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from idcohort.dataset import Dataset
from idcohort.llm import (
    filter_by_language,
    identify_language,
    queries,
    train_language_model,
)
from idcohort.llm.byte_cnn import WINDOW_BYTES, ByteCnn, iter_window_batches
from idcohort.llm.support.tasks import to_text_buffer
from tests.llm.corpora import (
    TEXT_SCHEMA,
    assert_passed_through,
    edge_case_documents,
    random_text,
    with_clashing_columns,
)

# Synthetic languages, distinguished by their alphabets.
ALPHABETS = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "αβγδεζ"}
LABELLED_TEXTS = [
    (lang, random_text(n, 30, letters))
    for lang, letters in ALPHABETS.items()
    for n in range(30)
]
LABELLED_TEXTS += [
    (None, "unlabelled"),
    ("dd", None),
    ("dd", "123"),
    *LABELLED_TEXTS[:1] * 50,
]


@pytest.fixture(scope="module")
def model(frame):
    return train_language_model(
        frame(LABELLED_TEXTS, "lang string, text string"), steps=60
    )


def reference_probabilities(network: ByteCnn, windows: np.ndarray) -> np.ndarray:
    one_hot = np.eye(256)[windows]
    conv_outputs = [
        np.einsum(
            "wob,obf->wf", one_hot[:, offset : offset + network.reach], network.kernels
        )
        for offset in range(WINDOW_BYTES)
    ]
    features = np.maximum(np.max(conv_outputs, axis=0) + network.filter_bias, 0)
    exp_logits = np.exp(features @ network.class_weights + network.class_bias)
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def test_probabilities_and_gradients_match_reference_convolution():
    rng = np.random.default_rng(0)
    network = ByteCnn.untrained(3, (1, 2, 5), 2, rng)
    windows = rng.integers(
        256, size=(4, WINDOW_BYTES + network.reach - 1), dtype=np.uint8
    )
    labels = np.array([0, 1, 2, 0])
    assert np.allclose(
        network.probabilities(windows), reference_probabilities(network, windows)
    )

    def compute_loss() -> float:
        return -np.log(
            reference_probabilities(network, windows)[range(4), labels]
        ).mean()

    params = (
        network.kernels,
        network.filter_bias,
        network.class_weights,
        network.class_bias,
    )
    for param, gradient in zip(params, network.gradients(windows, labels)):
        max_index = np.abs(gradient).argmax()
        base_loss = compute_loss()
        param.flat[max_index] += 1e-4
        assert (compute_loss() - base_loss) / 1e-4 == pytest.approx(
            gradient.flat[max_index], rel=0.02
        )


def test_windows_cover_every_byte_once():
    texts = ["", "Short", random_text(1, 9000), "x" * WINDOW_BYTES]
    reconstructed = [b""] * len(texts)
    for batch in iter_window_batches(*to_text_buffer(pa.array(texts)), reach=4):
        for content, row, size in zip(batch.content, batch.rows, batch.sizes):
            reconstructed[row] += content[:size].tobytes()
    assert reconstructed == [text.lower().encode() for text in texts]


def test_training_is_independent_of_row_order_and_partitioning(frame, model):
    reordered_df = frame(LABELLED_TEXTS[::-1], "lang string, text string").repartition(
        5
    )
    retrained = train_language_model(with_clashing_columns(reordered_df), steps=60)
    assert retrained.languages == model.languages == tuple(ALPHABETS)
    assert np.array_equal(retrained.network.kernels, model.network.kernels)


def test_handles_edge_case_rows(frame, model):
    mostly_greek = f"{random_text(1, 20_000, ALPHABETS['aa'])} {random_text(2, 200_000, ALPHABETS['cc'])}"
    rows = [*edge_case_documents(), (9, "12 + 3 = 🙂"), (10, mostly_greek)]
    docs = with_clashing_columns(frame(rows, TEXT_SCHEMA), "lang_pred", "score")
    result = identify_language(docs, model).collect()
    assert_passed_through(result, rows)
    for row in result:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (ALPHABETS if has_letter else ["und"])
        assert 1 / 3 <= row.score <= 1 if has_letter else row.score == 0
    assert [row.lang_pred for row in result if row.doc_id == 10] == ["cc"]


def test_filters_by_language_and_min_score(frame, model):
    rows = [
        (n, random_text("new", 40, letters))
        for n, letters in enumerate(ALPHABETS.values())
    ]
    mixed_row = (3, f"{rows[0][1]} {rows[1][1]}")
    docs = with_clashing_columns(frame([*rows, mixed_row, (4, None)], TEXT_SCHEMA))
    filtered_df = filter_by_language(
        docs, model, languages={"aa", "bb", "und"}, min_score=0.8
    )
    assert_passed_through(filtered_df.collect(), rows[:2])


def test_prediction_is_robust_to_language_neutral_content(frame):
    numeric_text = "12 345 6789 " * 40
    training_rows = [
        (lang, f"{text} {numeric_text}")
        for lang, text in LABELLED_TEXTS
        if lang in ALPHABETS
    ]
    model = train_language_model(
        frame(training_rows, "lang string, text string"), steps=100
    )
    prediction = model.predict(
        pa.array([random_text("new", 60, ALPHABETS["bb"]) + numeric_text * 5])
    )[0].as_py()
    assert prediction["language"] == "bb" and prediction["score"] > 0.8


def test_predicts_undetermined_when_trained_without_labels(frame):
    docs = frame([(None, "some text")], "lang string, text string")
    assert identify_language(docs, train_language_model(docs)).first()[2:] == ("und", 0)


def test_held_out_accuracy(spark, tables):
    true_labels = dict(
        Dataset(spark, tables).table("documents").select("doc_id", "lang").collect()
    )
    result = queries.predicted_languages(spark, tables).collect()
    assert sorted(row.doc_id for row in result) == sorted(true_labels)
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 3 == 1) for row in result
    )
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in result if row.held_out]
        )
        > 0.95
    )
