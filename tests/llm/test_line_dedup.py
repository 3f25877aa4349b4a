"""Tests for suffix array construction and line deduplication against brute-force references."""

from collections import Counter
from os.path import commonprefix
from random import Random
from unittest.mock import patch

import pytest

from idcohort.llm import remove_repeated_lines
from idcohort.llm.suffix_array import compute_lcp_intervals, suffix_array
from idcohort.llm.support.frames import checkpoint
from tests.helpers import largest_task_share
from tests.llm.corpora import (
    TEXT_SCHEMA,
    assert_extra_columns_preserved,
    edge_case_documents,
    with_clashing_columns,
)


def reference_line_dedup(rows: list[tuple], min_lines: int, long_line: int) -> Counter:
    seen, cleaned = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        lines, removed = (text or "").split("\n"), set()
        non_blank_indices = [index for index, line in enumerate(lines) if line.strip()]
        for start, first_index in enumerate(non_blank_indices):
            for run_length in {
                min_lines,
                1 if len(lines[first_index].strip()) >= long_line else min_lines,
            }:
                run_indices = non_blank_indices[start : start + run_length]
                run = tuple(lines[index].strip() for index in run_indices)
                if len(run) == run_length:
                    removed.update(
                        range(first_index, run_indices[-1] + 1) if run in seen else ()
                    )
                    seen.add(run)
        deduped_text = "\n".join(
            line for index, line in enumerate(lines) if index not in removed
        )
        cleaned[doc_id, text] = (doc_id, text and deduped_text, tuple(sorted(removed)))
    return Counter(cleaned[row] for row in rows)


def count_outcomes(result: list) -> Counter:
    return Counter((row.doc_id, row.text, tuple(row.removed_lines)) for row in result)


def test_suffix_array_and_lcp_intervals_match_brute_force(frame, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = Random(1)
    sequences = [
        rng.choices([-5, 2, 9], [6, 3, 1], k=rng.randint(1, 20)) for _ in range(40)
    ]
    sequences += [sequences[0], [2] * 8, [2] * 27, [2, 9] * 11, [2, 9] * 10 + [9], []]
    suffix_df = suffix_array(
        frame(list(enumerate(sequences)), "seq int, symbols array<long>")
    )

    sorted_suffixes = sorted(
        (s[pos:], seq, pos) for seq, s in enumerate(sequences) for pos in range(len(s))
    )
    lcp = [0] + [
        len(commonprefix([a[0], b[0]]))
        for a, b in zip(sorted_suffixes, sorted_suffixes[1:])
    ]
    expected = [
        (rank, seq, pos, lcp[rank])
        for rank, (_, seq, pos) in enumerate(sorted_suffixes)
    ]
    assert sorted(suffix_df.select("rank", "seq", "pos", "lcp").collect()) == expected
    assert suffix_df.select("part").distinct().count() > 3

    expected_intervals = {
        (seq, pos, depth, max(start for start in range(rank + 1) if lcp[start] < depth))
        for rank, seq, pos, _ in expected
        for depth in (1, 5)
    }
    assert (
        set(map(tuple, compute_lcp_intervals(suffix_df, [1, 5]).collect()))
        == expected_intervals
    )


@pytest.mark.usefixtures("no_broadcast")
def test_prefix_doubling_distributes_skewed_pair_across_tasks(frame, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    sequences = frame(
        [(n, [0, 0, 0, n]) for n in range(1, 400)], "seq int, symbols array<long>"
    )
    with patch(
        "idcohort.llm.suffix_array.checkpoint", wraps=checkpoint
    ) as checkpoint_spy:
        assert suffix_array(sequences).count() == 4 * 399
    first_doubling_df = checkpoint_spy.call_args_list[1].args[0]
    assert largest_task_share(first_doubling_df) < 0.4


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("min_lines", [1, 3])
def test_line_dedup_matches_sequential_scan(frame, min_lines):
    rng = Random(min_lines)
    lines = ["a", "b", " b\r", "c", "d", "e", "", " ", "a long line", "A"]
    texts = [
        rng.choices([*lines, f"own {n}"], k=rng.randint(0, 12)) for n in range(120)
    ]
    rows = list(
        enumerate(
            "\n".join(text) for text in texts + texts[:9] + [["x", "y", "z"]] * 60
        )
    )
    result = remove_repeated_lines(
        frame(rows, TEXT_SCHEMA), min_lines=min_lines, long_line=10
    ).collect()
    assert count_outcomes(result) == reference_line_dedup(rows, min_lines, 10)


def test_deduplicates_short_lines_between_unique_lines(frame):
    rows = [(n, f"above {n}\nnotice\nbelow {n}") for n in range(12)]
    rows += [
        (20, "twice\nown"),
        (21, "other\n twice"),
        (22, "a\nb"),
        (23, "a\n\nb\nrest"),
    ]
    result = remove_repeated_lines(frame(rows, TEXT_SCHEMA)).collect()
    changed = {row.doc_id: row.text for row in result if row.removed_lines}
    assert changed == {n: f"above {n}\nbelow {n}" for n in range(1, 12)} | {
        21: "other",
        23: "rest",
    }


@pytest.mark.parametrize("long_line, lone", [(200, {}), (1, {22: [0, 2]})])
def test_handles_edge_case_rows(frame, long_line, lone):
    long_text = "\n".join(f"line {index}" for index in range(60_000))
    rows = [
        *edge_case_documents(),
        (None, "head\nfoot"),
        *[(20, "head\nfoot\nbody")] * 2,
        (21, f"{long_text}\nhead\n\nfoot\n"),
        (22, "head\nother\nfoot"),
    ]
    docs = with_clashing_columns(frame(rows, TEXT_SCHEMA), "removed_lines")
    result = remove_repeated_lines(docs, long_line=long_line).collect()
    assert count_outcomes(result) == reference_line_dedup(rows, 2, long_line)
    changed = {row.doc_id: row.removed_lines for row in result if row.removed_lines}
    assert changed == {None: [0, 1], 21: [60_000, 60_001, 60_002], **lone}
    assert_extra_columns_preserved(result)
