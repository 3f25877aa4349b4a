"""Tests for weighted hash tree sharding: row distribution, rebalancing, slots and output files."""

from collections import Counter
from dataclasses import replace
from zlib import crc32

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from idcohort.dataset import Dataset
from idcohort.llm import (
    Shard,
    ShardTree,
    assign_shards,
    assign_slots,
    queries,
    write_shards,
)
from tests.helpers import list_data_files, largest_task_share, explain_plan
from tests.llm.corpora import (
    TEXT_SCHEMA,
    assert_passed_through,
    edge_case_documents,
    with_clashing_columns,
)

TREE = ShardTree.regular(24)
NUM_ROWS = 48_000


def count_shard_moves(
    spark, new_tree: ShardTree, old_tree: ShardTree = TREE
) -> Counter:
    """Count the keys reassigned between the two trees, by (old shard, new shard)."""
    assignments_df = spark.range(NUM_ROWS).select(
        [tree.shard_of(col("id")) for tree in (old_tree, new_tree)]
    )
    return Counter((old, new) for old, new in assignments_df.collect() if old != new)


def reweight_shard(shard_id: int, weight: float) -> ShardTree:
    return ShardTree(
        replace(s, weight=weight) if s.number == shard_id else s for s in TREE.shards
    )


def assert_contiguous_slots(result: list) -> None:
    shard_sizes = Counter(row.shard for row in result)
    expected_slots = {
        (shard, slot) for shard, size in shard_sizes.items() for slot in range(size)
    }
    assert {(row.shard, row.slot) for row in result} == expected_slots


def test_distributes_rows_by_weight_without_shuffle(spark):
    shards = [
        Shard(7, "north", "a", 1),
        Shard(3, "north", "a", 2),
        Shard(0, "north", "b", 5),
    ]
    tree = ShardTree([*shards, Shard(9, "south", "a", 4), Shard(4, "west", "a", 0)])
    sharded_df = assign_shards(spark.range(NUM_ROWS), tree, key_col="id")
    expected = {s.number: NUM_ROWS * s.weight / 12 for s in tree.shards if s.weight}
    assert dict(sharded_df.groupBy("shard").count().collect()) == pytest.approx(
        expected, rel=0.05
    )
    assert "Exchange" not in explain_plan(
        sharded_df
    ) and "from_json" not in explain_plan(sharded_df)


@pytest.mark.parametrize("count", [1, 4, 23, 24, 25])
def test_adding_shard_moves_only_its_share_of_rows(spark, count):
    moves = count_shard_moves(
        spark, ShardTree.regular(count + 1), ShardTree.regular(count)
    )
    assert {new for _, new in moves} == {count}
    assert moves.total() == pytest.approx(NUM_ROWS / (count + 1), rel=0.1)


def test_out_of_service_shard_rows_are_redistributed_evenly(spark):
    moves = count_shard_moves(
        spark, ShardTree(replace(s, in_service=s.number != 13) for s in TREE.shards)
    )
    expected = {
        (13, shard_id): NUM_ROWS / 24 / 23 for shard_id in range(24) if shard_id != 13
    }
    assert moves == pytest.approx(expected, rel=0.4)


def test_rows_move_only_into_subtrees_with_increased_weight(spark):
    moves = count_shard_moves(spark, reweight_shard(13, 3))
    assert moves
    for old, new in moves:
        subtree_size = next(size for size in (8, 4, 1) if old // size != new // size)
        assert new // subtree_size == 13 // subtree_size


def test_rows_move_only_out_of_subtrees_with_decreased_weight(spark):
    moves = count_shard_moves(spark, reweight_shard(13, 0))
    assert moves
    for old, new in moves:
        subtree_size = next(size for size in (8, 4, 1) if old // size != new // size)
        assert old // subtree_size == 13 // subtree_size and new != 13


@pytest.mark.parametrize("weights", [[], [0], [1, -1], [float("nan")], [float("inf")]])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError, match="weights"):
        ShardTree(
            Shard(shard_id, "region", "rack", weight)
            for shard_id, weight in enumerate(weights)
        )


def test_handles_edge_case_rows(frame):
    docs = with_clashing_columns(
        frame(edge_case_documents(), TEXT_SCHEMA), "shard", "slot"
    )
    result = assign_slots(assign_shards(docs, TREE)).collect()
    assert_passed_through(result, edge_case_documents())
    assert_contiguous_slots(result)
    assert len({(row.doc_id, row.shard) for row in result}) == len(
        {row.doc_id for row in result}
    )


def test_slot_assignment_distributes_skewed_null_keys_across_tasks(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(8000, numPartitions=8).select(
        lit(None).cast("long").alias("doc_id")
    )
    assignments_df = assign_slots(assign_shards(df, TREE))
    assert_contiguous_slots(assignments_df.collect())
    assert largest_task_share(assignments_df) < 0.5


def test_parallel_shard_writes_preserve_slot_order(spark, configure, tmp_path):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(3000).toDF("doc_id")
    tree = ShardTree.regular(2)
    write_shards(df, tree, f"{tmp_path}/shards")
    assignments = assign_slots(assign_shards(df, tree)).orderBy("slot").collect()
    assert_contiguous_slots(assignments)
    for shard in (0, 1):
        files = sorted(list_data_files(f"{tmp_path}/shards/shard={shard}"))
        written_ids = [
            doc_id
            for file in files
            for doc_id in pq.read_table(file)["doc_id"].to_pylist()
        ]
        assert len(files) > 1 and written_ids == [
            row.doc_id for row in assignments if row.shard == shard
        ]


def test_query_assigns_every_document_to_a_shard(spark, tables):
    docs = Dataset(spark, tables).table("documents").collect()
    result = queries.document_shards(spark, tables).collect()
    expected = [
        (d.doc_id, len(d.text.encode()) + 8, crc32(d.text.encode()), "key")
        for d in docs
    ]
    assert sorted(row[:4] for row in result) == sorted(expected)
    assert {row.shard for row in result} == set(range(24))
    assert all(row.grown_shard in (row.shard, 24) for row in result)
    assert_contiguous_slots(result)
