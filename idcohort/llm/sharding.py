"""Shard rows using a weighted hash tree of regions, racks and shards.

Each row is routed from the root to a leaf. At each level, every child is scored by hashing the
row's key with the child's name and scaling by its weight, and the lowest score is selected
(weighted rendezvous hashing; see Weil et al., "CRUSH", SC 2006). A child's score is independent of
its siblings, so when weights change, rows move only into subtrees whose weight increased or out of
subtrees whose weight decreased.

Scores are exponentially distributed. An out-of-service shard keeps its weight in the tree, but
where it would be selected, its rack and region are penalized by the score difference to their best
in-service shard. Every other shard's total score is unchanged, so only the rows of the
out-of-service shard are reassigned.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    col,
    get,
    lit,
    log,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
)

from idcohort.llm.support.frames import (
    complex_literal,
    add_row_numbers,
    unused_column_name,
    deterministic_uniform,
)

_CHILDREN_SCHEMA = (
    "array<array<struct<node:int,name:string,weight:double,gaps:boolean>>>"
)


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree. While ``in_service``, it gets rows in proportion to its ``weight``."""

    number: int
    region: str
    rack: str
    weight: float = 1.0
    in_service: bool = True


class ShardTree:
    """Shards grouped into racks and regions, each weighted by the sum of its shard weights."""

    def __init__(self, shards: Iterable[Shard]) -> None:
        self.shards = tuple(shards)
        if len({shard.number for shard in self.shards}) < len(self.shards):
            raise ValueError("shard numbers must be unique")
        if not all(0 <= shard.weight < math.inf for shard in self.shards):
            raise ValueError("weights must be finite and not negative")
        if not any(shard.weight for shard in self.shards if shard.in_service):
            raise ValueError("the weights of the shards in service add up to nothing")

    @classmethod
    def regular(
        cls, num_shards: int, racks_per_region: int = 2, shards_per_rack: int = 4
    ) -> ShardTree:
        """Build equal-weight shards 0 to ``num_shards`` - 1, filling racks and regions in order.

        The last region is padded with out-of-service shards, so adding a shard only ever moves rows
        to the new shard.
        """
        padded_count = num_shards + -num_shards % (racks_per_region * shards_per_rack)
        racks = [number // shards_per_rack for number in range(padded_count)]
        return cls(
            Shard(
                n,
                f"region-{rack // racks_per_region}",
                f"rack-{rack}",
                in_service=n < num_shards,
            )
            for n, rack in enumerate(racks)
        )

    def shard_of(self, key: Column, seed: int = 0) -> Column:
        """Return the shard number for a key. Keys are hashed as strings; null is a distinct key."""
        key_hash = xxhash64(lit(seed), key.cast("string"))
        levels = [complex_literal(level, _CHILDREN_SCHEMA) for level in self._levels()]

        def compute_score(child: Column) -> Column:
            return (
                -log(deterministic_uniform(key_hash, child["name"])) / child["weight"]
            )

        def select_child(depth: int, parent: Column) -> Column:
            def build_candidate(child: Column) -> Column:
                penalty = when(
                    child["gaps"], compute_penalty(depth + 1, child["node"])
                ).otherwise(0.0)
                return struct(
                    (compute_score(child) + penalty).alias("wait"),
                    child["node"].alias("node"),
                )

            return array_min(transform(get(levels[depth], parent), build_candidate))

        def compute_penalty(depth: int, parent: Column) -> Column:
            if depth == len(levels):
                return lit(math.inf)
            min_score = array_min(transform(get(levels[depth], parent), compute_score))
            return select_child(depth, parent)["wait"] - min_score

        node = lit(0)
        for depth in range(len(levels)):
            node = select_child(depth, node)["node"]
        return node

    def _levels(self) -> list[list[list[dict]]]:
        """List each node's children by level. ``node`` is a next-level index or a shard number."""
        levels, parents = [], {(): 0}
        for depth in (1, 2, 3):
            subtrees: dict[tuple, list[Shard]] = defaultdict(list)
            for shard in self.shards:
                if shard.weight:
                    subtrees[(shard.region, shard.rack, shard.number)[:depth]].append(
                        shard
                    )
            nodes = {
                path: path[2] if depth == 3 else n for n, path in enumerate(subtrees)
            }
            children: list[list[dict]] = [[] for _ in parents]
            for path, leaves in subtrees.items():
                child = {
                    "node": nodes[path],
                    "name": "/".join(map(str, path)),
                    "weight": math.fsum(leaf.weight for leaf in leaves),
                    "gaps": not all(leaf.in_service for leaf in leaves),
                }
                children[parents[path[:-1]]].append(child)
            levels.append(children)
            parents = nodes
        return levels


def assign_shards(
    df: DataFrame, tree: ShardTree, *, key_col: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Add or replace ``shard``, without a shuffle.

    Assignment depends only on the key, so texts may be null, empty, very long or duplicated. Rows
    with the same key share a shard, as do all rows with a null key. Empty input produces empty
    output.
    """
    return df.withColumn("shard", tree.shard_of(col(key_col), seed))


def assign_slots(
    sharded: DataFrame, *, key_col: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Add or replace ``slot``: the row's index within its ``shard``, contiguous from 0.

    Rows are ordered pseudorandomly by key hash. Rows with equal or null keys get consecutive
    slots in unspecified order. Numbering within each shard is distributed across multiple tasks.
    """
    packed = sharded.select(
        "shard",
        _shuffle_sort_key(key_col, seed).alias("draw"),
        col(key_col).alias("key"),
        struct("*").alias("row"),
    )
    row_number_col = unused_column_name(sharded, "number")
    numbered = add_row_numbers(packed, ["draw", "key"], group=["shard"])
    unpacked = numbered.select("row.*", col("number").alias(row_number_col))
    return unpacked.withColumn("slot", col(row_number_col)).drop(row_number_col)


def write_shards(
    df: DataFrame, tree: ShardTree, path: str, *, key_col: str = "doc_id", seed: int = 0
) -> None:
    """Write one Parquet partition ``shard=<n>`` per shard under ``path``, which must not exist.

    Each shard is written by multiple tasks. Reading its files in task-number order yields the rows
    in slot order.
    """
    sharded = assign_shards(df, tree, key_col=key_col, seed=seed)
    sort_keys = [
        "shard",
        _shuffle_sort_key(key_col, seed),
        key_col,
        spark_partition_id(),
    ]
    sharded.orderBy(sort_keys).write.partitionBy("shard").parquet(path)


def _shuffle_sort_key(key_col: str, seed: int) -> Column:
    return xxhash64(lit("slot"), lit(seed), col(key_col).cast("string"))
