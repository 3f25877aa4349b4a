"""Tests for the masked language model: token counts, numerical correctness and training."""

import math
import re
from collections import Counter
from random import Random
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from idcohort.dataset import Dataset
from idcohort.llm import queries, score_documents, train_masked_model
from idcohort.llm.vocabulary import hash_tokens
from idcohort.llm.window_network import WindowNetwork
from tests.llm.corpora import (
    TEXT_SCHEMA,
    assert_passed_through,
    edge_case_documents,
    with_clashing_columns,
)

TOKEN_PATTERN = re.compile(rb"[a-z0-9\x80-\xff]+|\S")
SMALL_MODEL_PARAMS = {
    "vocabulary_size": 25,
    "mask_share": 1,
    "waves": 2,
    "lot_windows": 5000,
}


def sequential_text(seed: int) -> str:
    """Generate synthetic text in which each word determines the next, followed by one rare token."""
    start = Random(seed).randrange(20)
    return " ".join(f"w{(start + step) % 20}" for step in range(60)) + f" rare{seed}"


CORPUS = [*((n, sequential_text(n)) for n in range(400)), (None, None), (0, "")]


@pytest.fixture(scope="module")
def model(frame):
    return train_masked_model(frame(CORPUS, TEXT_SCHEMA), **SMALL_MODEL_PARAMS)


@pytest.fixture
def network():
    untrained = WindowNetwork.untrained(
        np.array([50, 20, 20, 5, 3, 1, 1]), 2, 4, seed=0
    )
    noise = np.random.default_rng(0).normal(0, 0.5, untrained.weights.shape)
    return WindowNetwork(untrained.tree, untrained.reach, untrained.weights + noise)


def test_tokenizes_into_words_and_single_punctuation_marks():
    texts = [
        "The cat, the CAT!",
        "",
        "été--x9",
        "s",
        " \n",
        *(t or "" for _, t in edge_case_documents()),
    ]
    hashes, offsets = hash_tokens(pa.array(texts))
    tokens = [TOKEN_PATTERN.findall(text.encode().lower()) for text in texts]
    assert np.diff(offsets).tolist() == list(map(len, tokens))
    flat_tokens = [token for doc_tokens in tokens for token in doc_tokens]
    assert (
        len(set(zip(flat_tokens, hashes))) == len(set(flat_tokens)) == len(set(hashes))
    )


def test_center_token_probabilities_sum_to_one(network):
    windows = np.array(
        [[network.blank, 3, center_token, 0, 6] for center_token in range(7)]
    )
    assert np.exp(network.log_probabilities(windows)).sum() == pytest.approx(1)


def test_gradient_matches_finite_differences(network):
    windows = np.random.default_rng(1).integers(7, size=(9, 5))
    rows, gradient = network.gradient(windows)
    expected = np.zeros_like(network.weights)
    baseline = network.log_probabilities(windows).sum()
    for index in np.ndindex(expected.shape):
        network.weights[index] += 1e-6
        expected[index] = (network.log_probabilities(windows).sum() - baseline) / 1e-6
        network.weights[index] -= 1e-6
    assert np.allclose(gradient, expected[rows], atol=1e-3)
    assert np.allclose(np.delete(expected, rows, axis=0), 0, atol=1e-6)


def test_vocabulary_counts_every_corpus_token(model):
    counts = sorted(
        Counter(" ".join(text or "" for _, text in CORPUS).split()).values()
    )[::-1]
    assert model.vocabulary.counts.tolist() == [*counts[:25], sum(counts[25:]) + 1]


def test_held_out_predictions_use_left_and_right_context(model):
    token_ids = model.vocabulary.numbers(
        hash_tokens(pa.array([sequential_text(1000)]))[0]
    )[:60]
    windows = sliding_window_view(token_ids, 5)
    baseline = model.network.log_probabilities(windows).mean()
    assert baseline > math.log(0.8)
    for context in (slice(0, 2), slice(3, 5)):
        corrupted = windows.copy()
        corrupted[:, context] = np.roll(windows[:, context], 7, axis=0)
        assert model.network.log_probabilities(corrupted).mean() < baseline - 0.5


def test_training_is_independent_of_row_order_and_partitioning(frame, model):
    retrained = train_masked_model(
        frame(CORPUS[::-1], TEXT_SCHEMA).repartition(3), **SMALL_MODEL_PARAMS
    )
    assert np.array_equal(retrained.network.weights, model.network.weights)


def test_weight_averaging_is_independent_of_aggregation_depth(
    frame, model, monkeypatch
):
    monkeypatch.setattr("idcohort.llm.lm_scoring._FAN_IN", 2)
    retrained = train_masked_model(frame(CORPUS, TEXT_SCHEMA), **SMALL_MODEL_PARAMS)
    assert np.allclose(retrained.network.weights, model.network.weights, atol=1e-3)


@pytest.mark.usefixtures("either_join")
def test_rare_tokens_are_scored_by_corpus_frequency(frame, model):
    words = [f"rare{n}" for n in range(400)]
    token_ids = model.vocabulary.numbers(hash_tokens(pa.array(words))[0])
    rows = [(1, word) for word, token_id in zip(words, token_ids) if token_id == 25] + [
        (2, "unseen")
    ]
    result = sorted(score_documents(frame(rows, TEXT_SCHEMA), model).collect())
    *seen_once_scores, unseen_score = [row.pseudo_log_likelihood for row in result]
    assert seen_once_scores == pytest.approx(
        [unseen_score + math.log(10)] * 395, abs=1e-4
    )


def test_scoring_does_not_force_broadcast_of_unbounded_tables(frame, model):
    with patch("pyspark.sql.functions.broadcast", side_effect=MemoryError):
        result = score_documents(frame(CORPUS, TEXT_SCHEMA), model).collect()
    assert Counter(row.n_tokens for row in result) == {61: 400, 0: 2}


def test_edge_case_document_scores_equal_sum_of_token_scores(frame, model):
    rows = [*edge_case_documents(), (9, sequential_text(2000))]
    docs = with_clashing_columns(frame(rows, TEXT_SCHEMA), "n_tokens").coalesce(1)
    result = score_documents(docs, model).collect()
    assert_passed_through(result, rows)
    counts = Counter(hash_tokens(pa.array([text or "" for _, text in CORPUS]))[0])
    total_rare_count = sum(sorted(counts.values())[:-25]) + 1
    for row in result:
        hashes, _ = hash_tokens(pa.array([row.text or ""]))
        if not len(hashes):
            assert (row.n_tokens, row.pseudo_log_likelihood, row.pseudo_perplexity) == (
                0,
                0,
                None,
            )
            continue
        token_ids = model.vocabulary.numbers(hashes)
        padded = np.pad(token_ids, 2, constant_values=model.network.blank)
        log_probs = model.network.log_probabilities(sliding_window_view(padded, 5))
        rare_probs = [
            counts.get(token, 0.1) / total_rare_count
            for token in hashes[token_ids == 25]
        ]
        log_likelihood = math.fsum(log_probs) + math.fsum(map(math.log, rare_probs))
        assert row.pseudo_log_likelihood == pytest.approx(log_likelihood, rel=1e-4)
        assert row.pseudo_perplexity == pytest.approx(
            math.exp(-log_likelihood / len(hashes)), rel=1e-3
        )


def test_query_scores_every_token_of_every_document(spark, tables):
    docs = Dataset(spark, tables).table("documents").collect()
    result = queries.pseudo_likelihoods(spark, tables).collect()
    expected = [
        (doc.doc_id, len(TOKEN_PATTERN.findall(doc.text.encode().lower())))
        for doc in docs
    ]
    assert sorted(row[:2] for row in result) == sorted(expected)
    assert all(1 < row.pseudo_perplexity < math.inf for row in result)
