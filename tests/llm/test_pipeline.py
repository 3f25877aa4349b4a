"""Per-stage and end-to-end tests for the corpus pipeline. All documents are synthetic."""

from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from idcohort.llm import queries, tokenizer_file
from idcohort.llm.tokenizing import TOKEN_DTYPE
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    edge_case_documents,
    random_text,
    with_clashing_columns,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = random_text("item", 30)
STAGES = dict(corpus_pipeline.PIPELINE_STAGES)


@pytest.fixture
def folder(frame, tmp_path):
    frame([(1, BENCHMARK_ITEM)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


@pytest.fixture
def documents(frame):
    def build_documents(texts: list[tuple]):
        rows = [
            (doc_id, text, "aa" if doc_id else None, None, len(text or ""))
            for doc_id, text in texts
        ]
        return frame(rows, DOCUMENT_SCHEMA)

    return build_documents


def test_pipeline_applies_all_stages_end_to_end(spark, documents, folder):
    header = "first header line\nsecond header line"
    article = random_text("article", 3000)
    expected_texts = {
        1: f"{header}\n{random_text(1, 50)}",
        2: article,
        3: random_text(3, 50),
    }
    texts = {
        **expected_texts,
        3: f"{header}\n{expected_texts[3]}",
        4: "12345 ???",
        5: expected_texts[1],
        6: f"{article} ending",
        7: f"{random_text(7, 50)} {BENCHMARK_ITEM}",
    }
    documents(list(texts.items())).write.parquet(f"{folder}/documents.parquet")
    token_bytes = dict.fromkeys(expected_texts, b"")
    for row in sorted(corpus_pipeline.run_pipeline(spark, folder).collect()):
        token_bytes[row.doc_id] += row.ids
    tokenizer = Tokenizer.from_file(tokenizer_file(queries.TOKENIZER_FILE))
    for doc_id, text in expected_texts.items():
        assert np.frombuffer(token_bytes[doc_id], TOKEN_DTYPE).tolist() == [
            *tokenizer.encode(text).ids,
            0,
        ]


def test_language_id_on_unlabelled_corpus_drops_only_texts_without_letters(
    spark, frame, folder
):
    texts = [random_text(1, 50), "東京", "12345 ???", "", None]
    docs = frame(
        [(n, text, None, None, None) for n, text in enumerate(texts)], DOCUMENT_SCHEMA
    )
    result = STAGES["language_id"](spark, docs, folder).collect()
    assert sorted(row.doc_id for row in result) == [0, 1]


def test_line_dedup_updates_n_chars_and_drops_emptied_documents(
    spark, documents, folder
):
    docs = documents([(1, "a\nb"), (2, "a\nb\n"), (3, "é\na\nb")])
    result = STAGES["line_dedup"](spark, docs, folder).select(
        "doc_id", "text", "n_chars"
    )
    assert sorted(result.collect()) == [(1, "a\nb", 3), (3, "é", 1)]


@pytest.mark.parametrize(
    "name, dropped",
    [
        ("language_id", [1, 2, 3, None]),
        ("line_dedup", []),
        ("simhash_near_dedup", [2, 3, 6, None]),
        ("decontamination", []),
    ],
)
def test_filter_stages_handle_edge_case_rows(spark, documents, folder, name, dropped):
    docs = with_clashing_columns(documents(edge_case_documents()))
    docs = docs.withColumns(
        dict.fromkeys(["score", "removed_lines", "fingerprint"], docs["key"])
    )
    result = STAGES[name](spark, docs, folder)
    assert result.dtypes == docs.dtypes
    rows = result.collect()
    assert Counter([row.doc_id for row in rows] + dropped) == Counter(
        doc_id for doc_id, _ in edge_case_documents()
    )
    assert_extra_columns_preserved(rows)


def test_packing_stage_handles_edge_case_rows(spark, documents, folder):
    docs = with_clashing_columns(documents(edge_case_documents()), "length")
    first_pieces = (
        STAGES["best_fit_packing"](spark, docs, folder).filter("piece = 0").collect()
    )
    assert Counter(row.doc_id for row in first_pieces) == Counter(
        doc_id for doc_id, _ in edge_case_documents()
    )


def test_empty_input_produces_no_sequences(spark, documents, folder):
    documents([]).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run_pipeline(spark, folder).collect() == []
