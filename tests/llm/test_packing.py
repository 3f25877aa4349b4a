"""Tests for tokenization against the reference tokenizer and bin packing against exhaustive search."""

from collections import Counter, defaultdict
from itertools import accumulate, permutations
from pathlib import Path
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from idcohort.dataset import Dataset
from idcohort.llm import (
    assemble_sequences,
    pack_pieces,
    queries,
    tokenize_pieces,
    tokenizer_file,
)
from idcohort.llm.bin_packing import best_fit_decreasing, compute_lower_bound
from idcohort.llm.tokenizing import TOKEN_DTYPE, Encoder
from tests.llm.corpora import (
    TEXT_SCHEMA,
    assert_passed_through,
    edge_case_documents,
    with_clashing_columns,
)

PIECE_SCHEMA = "doc_id long, piece int, length long"
FRAGMENTS = [
    *"aZé'sΣJ\u030c\u0301 \t\n\x1c\x85\u00a0\u20281.,\0🙂İß!?",
    "the",
    "<|endoftext|>",
]


def expected_pieces(rows: list) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_file(queries.TOKENIZER_FILE))
    pieces = []
    for doc_id, text, *_ in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0],
            TOKEN_DTYPE,
        )
        for piece_index, start in enumerate(range(0, len(ids), 2048)):
            piece = ids[start : start + 2048]
            pieces.append((doc_id, piece_index, start, len(piece), piece.tobytes()))
    return pieces


def count_sequences(packed_rows: list, capacity: int) -> int:
    """Return the number of sequences, asserting that each is contiguous and within capacity."""
    sequences = defaultdict(list)
    for row in packed_rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= capacity
    return len(sequences)


def optimal_bin_count(lengths: list[int], capacity: int) -> int:
    def count_next_fit_bins(ordered_lengths: tuple) -> int:
        bins, remaining = 0, 0
        for length in ordered_lengths:
            bins, remaining = (
                (bins, remaining - length)
                if length <= remaining
                else (bins + 1, capacity - length)
            )
        return bins

    return min(map(count_next_fit_bins, set(permutations(lengths))))


@pytest.mark.parametrize(
    "name, by_word", [(queries.TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_cached_encoding_matches_reference_tokenizer(monkeypatch, name, by_word):
    monkeypatch.setattr("idcohort.llm.tokenizing._CACHED_WORDS", 50)
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    encoder = Encoder(Path(tokenizer_file(name)).read_text("utf-8"))
    assert encoder.works_by_word == by_word

    @settings(deadline=None, database=None, derandomize=True, max_examples=300)
    @given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
    def assert_token_ids_match(texts: list[str]) -> None:
        ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected

    assert_token_ids_match()


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(st.integers(1, 30), st.lists(st.integers(0, 29), max_size=7))
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(capacity, raw_lengths):
    lengths = np.array([value % capacity + 1 for value in raw_lengths], int)
    bins, offsets = best_fit_decreasing(lengths, capacity)
    lower_bound = compute_lower_bound(np.bincount(lengths, minlength=capacity + 1))
    optimum = optimal_bin_count(list(lengths), capacity)
    assert lengths.sum() / capacity <= lower_bound <= optimum <= len(set(bins))

    loads = []
    for length in sorted(lengths, reverse=True):
        best_fit_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        loads = [
            *(Counter(loads) - Counter([best_fit_load])).elements(),
            best_fit_load + length,
        ]
    assert sorted(np.bincount(bins, lengths)) == sorted(loads)
    assert (offsets + lengths <= capacity).all()


def test_lower_bound_is_tighter_than_total_length_bound():
    assert compute_lower_bound(np.bincount([35] * 20, minlength=101)) == 10
    assert compute_lower_bound(np.bincount([70] * 10 + [40] * 4, minlength=101)) == 12


def test_exchanges_reduce_sequence_count_regardless_of_input_order(frame):
    rng = Random(0)
    rows = [(n, 0, rng.randint(15, 55)) for n in range(300)]
    options = {"max_tokens": 100, "partition_rows": 20}
    baseline = pack_pieces(frame(rows, PIECE_SCHEMA), exchanges=0, **options).collect()
    with_exchanges = pack_pieces(
        frame(rows, PIECE_SCHEMA), exchanges=4, **options
    ).collect()
    assert sorted(row[:3] for row in with_exchanges) == rows
    assert any(row.pack_gap for row in baseline)
    assert count_sequences(with_exchanges, 100) < count_sequences(baseline, 100)
    for partition in {row.pack_partition for row in with_exchanges}:
        partition_rows = [
            row for row in with_exchanges if row.pack_partition == partition
        ]
        lower_bound = compute_lower_bound(
            np.bincount([row.length for row in partition_rows], minlength=101)
        )
        assert {row.pack_gap for row in partition_rows} == {
            count_sequences(partition_rows, 100) - lower_bound
        }
    reordered_df = pack_pieces(
        frame(rows[::-1], PIECE_SCHEMA).repartition(3), exchanges=4, **options
    )
    assert sorted(reordered_df.collect()) == sorted(with_exchanges)


def test_pieces_with_invalid_lengths_get_null_sequence_id(frame):
    rows = [(1, 0, None), (2, 0, 0), (3, 0, 11), (None, None, 10), (4, 0, 5), (4, 0, 5)]
    pieces = with_clashing_columns(frame(rows, PIECE_SCHEMA), "offset", "sequence_id")
    result = pack_pieces(pieces, max_tokens=10).collect()
    assert_passed_through(result, rows)
    assert {row.doc_id for row in result if row.sequence_id is None} == {1, 2, 3}
    assert (
        count_sequences([row for row in result if row.sequence_id is not None], 10) == 2
    )


def test_edge_case_rows_round_trip_through_packed_sequences(frame):
    rows = [*edge_case_documents(), (9, "a " * 2047), (10, "a " * 2048)]
    docs = with_clashing_columns(frame(rows, TEXT_SCHEMA), "piece", "length", "ids")
    packed_df = pack_pieces(
        tokenize_pieces(docs, tokenizer_file(queries.TOKENIZER_FILE))
    )
    sequences = {
        row.sequence_id: bytes(row.ids)
        for row in assemble_sequences(packed_df).collect()
    }
    result = packed_df.collect()
    assert count_sequences(result, 2048) == len(sequences)
    unpacked = [
        (*r[:4], sequences[r.sequence_id][4 * r.offset :][: 4 * r.length])
        for r in result
    ]
    assert Counter(unpacked) == Counter(expected_pieces(rows))


def test_query_packing_is_near_optimal(spark, tables):
    pieces = expected_pieces(Dataset(spark, tables).table("documents").collect())
    result = queries.packed_pieces(spark, tables).collect()
    assert sorted(row[:5] for row in result) == sorted(
        (*p[:4], crc32(p[4])) for p in pieces
    )
    assert (
        count_sequences(result, 2048)
        <= 1.005 * sum(row.length for row in result) / 2048 + 1
    )
