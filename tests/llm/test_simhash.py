"""Tests for SimHash fingerprints and groups against a bitwise, all-pairs reference implementation."""

import re
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from idcohort.dataset import Dataset
from idcohort.llm import drop_near_duplicates, queries, simhash_groups
from idcohort.llm.simhash import build_fingerprint_edges
from tests.llm.corpora import (
    TEXT_SCHEMA,
    assert_extra_columns_preserved,
    assert_passed_through,
    brute_force_components,
    edge_case_documents,
    random_text,
    min_non_null,
    with_clashing_columns,
)


def fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def expected_groups(docs: list) -> list[tuple]:
    fingerprints = [fingerprint(doc.text) for doc in docs]
    components = brute_force_components(
        fingerprints, lambda a, b: (a ^ b).bit_count() <= 3
    )
    return [
        (
            doc.doc_id,
            f"{value:016x}",
            min_non_null(docs[member].doc_id for member in component),
        )
        for doc, value, component in zip(docs, fingerprints, components)
    ]


def distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3, 4])
def test_edges_connect_fingerprints_within_max_hamming_distance(
    frame, monkeypatch, max_distance
):
    monkeypatch.setattr("idcohort.llm.simhash._FINGERPRINTS_PER_PASS", 200)
    rng, values = Random(max_distance), set()
    for base in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(150))]:
        bit_flips = (rng.sample(range(64), rng.randint(1, 5)) for _ in range(2))
        values |= {base, *(base ^ sum(1 << bit for bit in bits) for bits in bit_flips)}
    signed_values = [value - (value >> 63 << 64) for value in values]
    fingerprints_df = frame([(value,) for value in signed_values], "fingerprint long")
    edges = set(
        map(tuple, build_fingerprint_edges(fingerprints_df, max_distance).collect())
    )
    assert all(0 < distance(a, b) <= max_distance for a, b in edges)
    actual = brute_force_components(
        signed_values, lambda a, b: (min(a, b), max(a, b)) in edges
    )
    assert actual == brute_force_components(
        signed_values, lambda a, b: distance(a, b) <= max_distance
    )


@pytest.mark.usefixtures("no_broadcast")
def test_handles_edge_case_rows(frame):
    rows = [
        *edge_case_documents(),
        (9, "Two\vWORDS"),
        (10, " two  words\f"),
        (11, "ÉA"),
        (12, "éa"),
    ]
    docs = with_clashing_columns(
        frame(rows, TEXT_SCHEMA), "fingerprint", "component_id"
    )
    result = simhash_groups(docs).collect()
    assert_passed_through(result, rows)
    assert [
        (row.doc_id, row.fingerprint, row.component_id) for row in result
    ] == expected_groups(result)


def test_drop_near_duplicates_keeps_one_row_per_group(frame):
    text = random_text("copied", 3000)
    duplicates = [(None, text), (31, f"{text} more"), (30, text.upper()), (30, text)]
    docs = with_clashing_columns(
        frame([*edge_case_documents(), *duplicates], TEXT_SCHEMA)
    )
    result = drop_near_duplicates(docs).collect()
    assert sorted(str(row.doc_id) for row in result) == "-8 1 30 4 5 6 7 7 None".split()
    assert_extra_columns_preserved(result)


def test_query_matches_brute_force(spark, tables):
    expected = expected_groups(Dataset(spark, tables).table("documents").collect())
    assert sorted(queries.near_duplicate_texts(spark, tables).collect()) == sorted(
        expected
    )
