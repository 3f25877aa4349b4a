"""Tests for LSH near-duplicate detection against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from idcohort.llm import embedding_groups
from idcohort.llm.embedding_dedup import PStableLsh
from tests.llm.corpora import (
    assert_passed_through,
    brute_force_components,
    with_clashing_columns,
)

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def random_vectors_at_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Return a random unit vector with exactly the given cosine similarity to each input unit vector."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


@pytest.mark.parametrize("rows", [100, 10**6])
def test_recall_at_threshold_holds_across_table_sizes(rows):
    rng = np.random.default_rng(0)
    lsh = PStableLsh.tuned(0.93, 0.99, rows, seed=0)
    vectors = l2_normalize(rng.normal(size=(3000, 64)))
    hash_tables = range(lsh.tables)
    neighbors = random_vectors_at_cosine(vectors, 0.93, rng)
    codes = lsh.codes(vectors, hash_tables)
    assert np.array_equal(lsh.codes(vectors[:7], range(2, 5)), codes[:7, 2:5])
    assert (codes == lsh.codes(neighbors, hash_tables)).any(axis=1).mean() > 0.98
    assert (codes[1:] == codes[:-1]).mean() * rows < 50


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("options", [{}, {"block_rows": 16, "shuffle_bytes": 800_000}])
def test_edge_counts_and_components_match_brute_force(frame, options):
    rng = np.random.default_rng(1)
    base = l2_normalize(rng.normal(size=(150, 32)))
    chain = [base[:1]]
    for _ in range(12):
        chain.append(random_vectors_at_cosine(chain[-1], 0.95, rng))
    dense_cluster = random_vectors_at_cosine(
        np.repeat(base[1:2], 150, axis=0), 0.975, rng
    )
    near = random_vectors_at_cosine(base[:60], 0.931, rng)
    far = random_vectors_at_cosine(base[60:], 0.929, rng)
    vectors = np.concatenate(
        [base, *chain, dense_cluster, near * 7, far, base[:9], base[:3]]
    )
    vectors = vectors.astype(np.float32).astype(float)
    labels = (rng.random(len(vectors)) < 0.1).astype(int)
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    components = brute_force_components(
        list(range(len(vectors))), lambda a, b: adjacency[a, b]
    )

    rows = list(zip(range(len(vectors)), vectors.tolist(), labels.tolist()))
    df = frame(rows, VECTOR_SCHEMA.replace("double", "float"))
    result = embedding_groups(df, recall=0.9999, **options).drop("embedding", "label")
    expected = [
        (n, adjacency[n].sum() - 1, min(members), min(members) == n)
        for n, members in enumerate(components)
    ]
    assert sorted(result.collect()) == expected


def test_handles_edge_case_rows(frame):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    isolated_rows = [(n, vector, 0) for n, vector in enumerate(invalid_vectors * 2)]
    isolated_rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0, 0.0], 0),
    ]
    isolated_rows += [(23, [1.0] * 5000, 0), (None, [0.0, 1.0], 0)]
    connected_rows = [
        *[(31, [1.0, 0.0], 0)] * 2,
        (30, [1e300, 1e298], 0),
        (None, [1e-300, 0.0], 0),
    ]
    df = with_clashing_columns(
        frame(isolated_rows + connected_rows, VECTOR_SCHEMA), "n_links", "kept"
    )
    result = embedding_groups(df).collect()
    assert_passed_through(result, isolated_rows + connected_rows)
    actual = {(row.vec_id, row.n_links, row.component_id, row.kept) for row in result}
    singletons = {
        (vec_id, 0, vec_id, vec_id is not None) for vec_id, _, _ in isolated_rows
    }
    assert actual == singletons | {
        (31, 3, 30, False),
        (30, 3, 30, True),
        (None, 3, 30, False),
    }


def test_compares_all_rows_without_label_column(frame):
    df = frame([(1, [1.0, 0.0], 1), (2, [1.0, 0.1], None)], VECTOR_SCHEMA)
    assert {
        row.component_id for row in embedding_groups(df, label_col=None).collect()
    } == {1}
