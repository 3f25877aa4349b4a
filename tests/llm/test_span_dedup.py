"""Tests for hash-based suffix sorting and span deduplication against brute-force references."""

from collections import Counter
from hashlib import sha256
from itertools import compress, groupby, pairwise
from os.path import commonprefix
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from idcohort.dataset import Dataset
from idcohort.llm import queries, remove_repeated_spans
from idcohort.llm.anchors import find_anchored_segments
from idcohort.llm.suffix_sort import Suffixes
from idcohort.llm.support.hashing import HASH_BASE
from idcohort.llm.support.tasks import to_text_buffer
from tests.llm.corpora import (
    TEXT_SCHEMA,
    assert_passed_through,
    edge_case_documents,
    random_text,
    with_clashing_columns,
)


def reference_span_dedup(
    texts: list[str | None], min_bytes: int
) -> list[tuple[list, bytes]]:
    """Return each text's removed spans and remaining bytes, computed by counting every sliding window."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(t[start : start + min_bytes])
        for t in encoded
        for start in range(len(t) - min_bytes + 1)
    )
    results = []
    for text in encoded:
        keep_mask = bytearray(b"\1" * len(text))
        for start in range(len(text) - min_bytes + 1):
            if counts[hash(text[start : start + min_bytes])] > 1:
                keep_mask[start : start + min_bytes] = bytes(min_bytes)
        runs = groupby(range(len(text)), keep_mask.__getitem__)
        removed_runs = [list(run) for is_kept, run in runs if not is_kept]
        results.append(
            (
                [(run[0], run[-1] + 1) for run in removed_runs],
                bytes(compress(text, keep_mask)),
            )
        )
    return results


def assert_matches_reference(result: list, min_bytes: int) -> None:
    actual = [
        (list(map(tuple, row.removed_spans)), bytes(row.kept_bytes)) for row in result
    ]
    assert actual == reference_span_dedup([row.text for row in result], min_bytes)


# A hash base of 1 forces collisions between anagrams.
@pytest.mark.parametrize("base", [HASH_BASE, 1])
@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.text("ab\0", max_size=12), min_size=1, max_size=20), min_size=1
    )
)
def test_suffix_sort_is_exact_even_when_hashes_collide(base, buckets):
    strings = [string for bucket in buckets for string in bucket]
    data, offsets = to_text_buffer(pa.array([*strings, "end"]))
    bucket_offsets = np.cumsum([0, *map(len, buckets)])
    order, lcp = Suffixes(data, offsets[:-2], np.diff(offsets)[:-1]).sort(
        bucket_offsets, base
    )
    assert [strings[n] for n in order] == [
        s for bucket in buckets for s in sorted(bucket)
    ]
    expected_lcps = [
        [-1, *(len(commonprefix(pair)) for pair in pairwise(sorted(b)))]
        for b in buckets
    ]
    assert lcp.tolist() == [length for lengths in expected_lcps for length in lengths]


@pytest.mark.parametrize(
    "text", ["a" * 300_000, "abc" * 100_000, random_text(1, 50_000)], ids=len
)
def test_anchored_segment_count_is_bounded(text):
    blocks = find_anchored_segments(
        *to_text_buffer(pa.array([text])), window=400, anchor=100
    )
    assert sum(len(block["row"]) for block in blocks) < len(text) / 100


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("size, bucket_rows", [(16, 4096), (16, 3), (40, 20)])
def test_removes_overlapping_periodic_and_high_frequency_spans(
    frame, size, bucket_rows
):
    rng = Random(size)
    parts = [random_text(n, 9) for n in range(6)] + [
        "ab" * 50,
        "é" * 45,
        "-" * 70,
        "xyz" * 30,
    ]

    def sample_fragment() -> str:
        part = rng.choice([*parts, "".join(rng.choices("ab", k=60))])
        return part[rng.randrange(20) : len(part) - rng.randrange(20)]

    texts = [
        "".join(sample_fragment() for _ in range(rng.randint(0, 5))) for _ in range(90)
    ]
    rows = list(enumerate([*texts, *texts[:1] * 40, "q" * size, "r" * (size + 1)]))
    docs = frame(rows, TEXT_SCHEMA).repartition(3)
    result = remove_repeated_spans(docs, min_bytes=size, bucket_rows=bucket_rows)
    assert_matches_reference(result.collect(), size)


def test_handles_edge_case_rows_and_min_bytes_boundary(frame):
    passage = random_text(1, 99)[:400]
    shorter = random_text(2, 99)[:399]
    split = random_text(3, 99)[:400]
    rows = edge_case_documents() + [
        (10, f"<{passage}>{shorter}<"),
        (11, f"({shorter}){passage}"),
        (12, split[:200]),
        (13, split[200:]),
        (14, split),
        (15, random_text("long", 200_000)[-500:]),
    ]
    docs = with_clashing_columns(
        frame(rows, TEXT_SCHEMA), "removed_spans", "kept_bytes"
    )
    result = remove_repeated_spans(docs.coalesce(1)).collect()
    assert_passed_through(result, rows)
    assert_matches_reference(result, 400)
    assert sorted(row.doc_id for row in result if row.removed_spans) == [
        5,
        6,
        6,
        10,
        11,
        15,
    ]


def test_query_matches_brute_force(spark, tables):
    docs = Dataset(spark, tables).table("documents").collect()
    expected = []
    for doc, (spans, kept_bytes) in zip(
        docs, reference_span_dedup([doc.text for doc in docs], 400)
    ):
        size = len(doc.text.encode())
        expected.append(
            (
                doc.doc_id,
                size,
                size - len(kept_bytes),
                len(spans),
                sha256(kept_bytes).hexdigest(),
            )
        )
    assert sorted(queries.repeated_span_removals(spark, tables).collect()) == sorted(
        expected
    )
