"""Tests for the utilities shared by the corpus operators."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from idcohort.llm.support.frames import checkpoint, digest, add_row_numbers
from idcohort.llm.support.hashing import PrefixHashes
from idcohort.llm.support.tasks import (
    to_binary_array,
    prepare_workers,
    to_text_buffer,
    iter_text_chunks,
    rebatch_by_key,
)
from idcohort.llm.support.word_cache import WordCache
from tests.helpers import largest_task_share

deterministic_settings = settings(deadline=None, database=None, derandomize=True)


@deterministic_settings
@given(st.lists(st.integers(0, 9)), st.lists(st.integers(0, 30)), st.integers(1, 8))
def test_rebatch_by_key_never_splits_groups(keys, split_points, batch_size):
    rows = pa.record_batch({"key": pa.array(sorted(keys), pa.int64())})
    bounds = sorted(min(offset, len(keys)) for offset in [0, *split_points, len(keys)])
    batches = (rows[start:stop] for start, stop in pairwise(bounds))
    rebatched = [
        batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key", batch_size)
    ]
    assert [key for batch in rebatched for key in batch] == sorted(keys)
    assert all(first[-1] < second[0] for first, second in pairwise(rebatched))
    assert all(len(batch) <= batch_size or len(set(batch)) == 1 for batch in rebatched)


@deterministic_settings
@given(st.lists(st.binary(max_size=9)))
def test_text_chunks_round_trip_through_buffer(values):
    texts = pa.array(values, pa.binary())
    chunks = [
        to_binary_array(*to_text_buffer(texts[rows]))
        for rows in iter_text_chunks(texts, 6)
    ]
    assert [value for chunk in chunks for value in chunk.to_pylist()] == values


@deterministic_settings
@given(st.lists(st.lists(st.text("aé\0", max_size=30))))
def test_word_cache_matches_uncached_results(lookups):
    cache = WordCache(lambda word: word.encode() * 2 + b"!", slots=5)
    for words in lookups * 2:
        values = cache.get(pa.array(words, pa.string())).to_pylist()
        assert values == [word.encode() * 2 + b"!" for word in words]


def test_equal_substrings_have_equal_hashes_across_buffers():
    first, second = (
        PrefixHashes(np.frombuffer(data, np.uint8)) for data in (b"banana", b"xxnan")
    )
    hashes = first.of_all(3)
    assert hashes[1] == hashes[3] and len(set(hashes)) == 3
    assert second.of(np.array([2]), 3) == hashes[2]


def test_digest_distinguishes_nulls_and_column_boundaries(frame):
    rows = [
        (None, ""),
        ("", None),
        (None, None),
        ("", ""),
        ("a", "b"),
        ("ab", ""),
        ("-", None),
    ]
    assert (
        frame(rows * 2, "a string, b string")
        .select(digest("a", "b"))
        .distinct()
        .count()
        == 7
    )


def test_add_row_numbers_orders_skewed_group_across_tasks(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(5000).withColumn("late", col("id") >= 100)
    numbered = add_row_numbers(df, ["id"], group=["late"])
    assert all(row.number == row.id - 100 * row.late for row in numbered.collect())
    assert largest_task_share(numbered) < 0.5


def test_checkpoint_restores_session_config_on_error(spark, configure):
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    configure({conf_key: "false"})
    with pytest.raises(PySparkException):
        checkpoint(spark.range(1).select(col("id") / 0), "failing")
    assert spark.conf.get(conf_key) == "false"


def test_prepare_workers_respects_configured_batch_size(spark, configure):
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    configure({conf_key: "20m"})
    prepare_workers(spark)
    assert spark.conf.get(conf_key) == "20m"
    spark.conf.unset(conf_key)
    prepare_workers(spark)
    assert int(spark.conf.get(conf_key)) < 8 << 20
