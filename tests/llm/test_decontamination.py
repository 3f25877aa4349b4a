"""Tests for benchmark decontamination. All questions and documents are synthetic."""

import re
from unittest.mock import patch

import pytest

from idcohort.dataset import Dataset
from idcohort.llm import decontaminate, decontamination, flag_contamination, queries
from tests.helpers import explain_plan
from tests.llm.corpora import (
    TEXT_SCHEMA,
    assert_passed_through,
    edge_case_documents,
    random_text,
    with_clashing_columns,
)

ITEM_SCHEMA = "item_id long, text string"
QUESTION_TEMPLATE = (
    "{} walks {} {} with {} and then {} walks {} {} without {} before resting at home"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Mia", 12, "km", "Tom", "Mia", 3, "km", "Tom"
)


@pytest.fixture(scope="module")
def benchmark(frame):
    short_question = "which river flows through the capital"
    items = [
        (1, ORIGINAL_QUESTION),
        (1, ORIGINAL_QUESTION),
        (2, random_text("item", 40)),
        (3, short_question),
        (4, None),
    ]
    return frame(
        [*items, (5, ""), (6, "one"), (None, random_text("unnumbered", 15))],
        ITEM_SCHEMA,
    )


@pytest.mark.usefixtures("either_join")
def test_flags_copies_and_consistently_reparameterised_items(frame, benchmark):
    words = random_text("item", 40).split()
    cases = {
        f"Some text. {ORIGINAL_QUESTION}? More text.": ([1], False),
        ORIGINAL_QUESTION.upper().replace(" ", "!!\n"): ([1], False),
        QUESTION_TEMPLATE.format(
            "Raj", "2,500.5", "ft", "Zoë", "Raj", "two", "ft", "Zoë"
        ): ([1], True),
        QUESTION_TEMPLATE.format("Raj", 5, "miles", "Ann", "Bob", 7, "hours", "Eve"): (
            [],
            False,
        ),
        QUESTION_TEMPLATE.format("Raj", 5, "miles", "Raj", "Raj", 7, "miles", "Raj"): (
            [],
            False,
        ),
        " ".join(words[20:30]): ([2], False),
        " ".join(words[20:29]): ([], False),
        f"Which river flows through the capital? {ORIGINAL_QUESTION}": ([1, 3], False),
        "which river flows through the town": ([], False),
    }
    result = flag_contamination(
        frame(list(enumerate(cases)), TEXT_SCHEMA), benchmark
    ).collect()
    assert {row.text: (row.item_ids, row.reparameterised) for row in result} == cases
    assert all(row.contaminated == bool(row.item_ids) for row in result)


@pytest.mark.usefixtures("either_join")
def test_flags_reparameterised_items_with_few_fixed_tokens(frame):
    race_template = "{} runs {} km in {} minutes. {} runs {} km in {} minutes."
    series_template = "{} {} {} {} {} {} has a smaller sum than {} {} {} {} {} {} {}"
    items = [
        race_template.format("Tom", 5, 30, "Ann", 8, 40) + " Who is faster?",
        series_template.format(*range(13)),
        "Add 1 kg, 2 kg, 3 kg and 4 kg.",
        "What is 12 plus 30?",
    ]
    cases = {
        race_template.format("Tom", 6, 31, "Ann", 9, 41) + " Who is faster?": [0],
        f"so {race_template.format('Raj', 6, 31, 'Eve', 9, 41)} they rest": [0],
        race_template.format("Raj", 6, 31, "Raj", 9, 41) + " Who is faster?": [],
        "Tom swims 6 km in 31 minutes. Ann rows 9 km in 41 minutes. Who is faster?": [],
        f"77 78 {series_template.format(*range(50, 63))} 79": [1],
        "first this: Add 9 kg, 8 kg, 7 kg and 6 kg. Then rest": [2],
        "Buy 9 ft, 8 ft, 7 ft and 6 ft.": [],
        "What is 7 plus 9?": [3],
        "Postage is 7 plus 9": [],
        "": [],
        None: [],
    }
    docs_df = frame(list(enumerate(cases)), TEXT_SCHEMA)
    benchmark_df = frame(list(enumerate(items)), ITEM_SCHEMA)
    result = sorted(flag_contamination(docs_df, benchmark_df).collect())
    assert {row.text: row.item_ids for row in result} == cases
    assert [row.matched_tokens for row in result if row.reparameterised] == [
        17,
        14,
        18,
        10,
        5,
    ]


def test_numeric_sequences_require_exact_match(frame):
    numeric_text = " ".join(map(str, range(20)))
    docs_df = frame(
        [(1, numeric_text), (2, " ".join(map(str, range(50, 70))))], TEXT_SCHEMA
    )
    assert [
        row.doc_id
        for row in decontaminate(
            docs_df, frame([(1, numeric_text)], ITEM_SCHEMA)
        ).collect()
    ] == [2]


def test_handles_edge_case_rows(frame, benchmark):
    contaminated_rows = [
        (7, f"{random_text(1, 200_000)} {ORIGINAL_QUESTION}"),
        *[(None, random_text("unnumbered", 15))] * 2,
    ]
    rows = edge_case_documents() + contaminated_rows
    docs_df = with_clashing_columns(
        frame(rows, TEXT_SCHEMA), "contaminated", "item_ids"
    )
    result = flag_contamination(docs_df, with_clashing_columns(benchmark)).collect()
    assert_passed_through(result, rows)
    assert_passed_through(
        [row for row in result if row.contaminated], contaminated_rows
    )
    assert_passed_through(
        decontaminate(docs_df, benchmark).collect(), edge_case_documents()
    )


def test_empty_benchmark_keeps_all_documents(frame):
    assert (
        decontaminate(
            frame([(1, ORIGINAL_QUESTION)], TEXT_SCHEMA), frame([], ITEM_SCHEMA)
        ).count()
        == 1
    )


def test_query_matches_ngram_reference_without_python_udfs(spark, tables):
    def extract_ngrams(text: str, n: int) -> set:
        words = re.findall(r"\w+", text.upper())
        return set(zip(*(words[offset:] for offset in range(n))))

    dataset = Dataset(spark, tables)
    items = dataset.table("benchmark").collect()
    docs = dataset.table("documents").collect()
    benchmark_ngrams = set().union(*(extract_ngrams(item.text, 10) for item in items))
    expected = {
        doc.doc_id: not benchmark_ngrams.isdisjoint(extract_ngrams(doc.text, 10))
        for doc in docs
    }
    with patch.object(
        decontamination, "checkpoint", wraps=decontamination.checkpoint
    ) as checkpoint_spy:
        result_df = queries.benchmark_leaks(spark, tables)
    assert any(expected.values())
    assert dict(result_df.select("doc_id", "contaminated").collect()) == expected
    for df in [result_df, *(call.args[0] for call in checkpoint_spy.call_args_list)]:
        assert not re.search(
            "Python|Pandas|Arrow|Cartesian|NestedLoop", explain_plan(df)
        )
