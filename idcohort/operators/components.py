"""Connected components by randomised contraction (Boegeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from idcohort.operators.joins import JoinStrategy, broadcast_join, choose_join_strategy
from idcohort.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every non-isolated ``node`` with a representative node of its ``component``.

    ``edges`` is an undirected edge list with the columns ``a`` and ``b``.

    At each level, nodes get a new random rank and each merges into the lowest-ranked node among
    itself and its neighbours. This shrinks the graph by a constant factor, so a chain of n nodes
    takes about log n levels, and the total cost is little more than that of the first level.
    """
    edges = materialize(_deduplicate_edges(edges), "edges")
    levels, join = [], None
    while not edges.isEmpty():
        representatives = materialize(
            _select_representatives(edges, level=len(levels)), "leaders"
        )
        # Levels only shrink, so skip the size check once one is small enough to broadcast.
        join = join if join is broadcast_join else choose_join_strategy(representatives)
        levels.append((representatives, join))
        for endpoint in ("a", "b"):
            edges = _relabel_nodes(edges, endpoint, representatives, join)
        edges = materialize(_deduplicate_edges(edges), "edges")

    roots = edges.toDF("node", "leader")
    for representatives, join in reversed(levels):
        roots = _relabel_nodes(representatives, "leader", roots, join)
    return roots.withColumnRenamed("leader", "component")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    non_loops = edges.filter(col("a") != col("b"))
    return non_loops.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _select_representatives(edges: DataFrame, level: int) -> DataFrame:
    def rank_node(endpoint: str) -> Column:
        return struct(
            xxhash64(endpoint, lit(level)).alias("rank"), col(endpoint).alias("node")
        )

    min_endpoint = least(rank_node("a"), rank_node("b")).alias("first")
    candidates = edges.select(explode(array("a", "b")).alias("node"), min_endpoint)
    return candidates.groupBy("node").agg(F.min("first")["node"].alias("leader"))


def _relabel_nodes(
    df: DataFrame, column: str, representatives: DataFrame, join: JoinStrategy
) -> DataFrame:
    """Replace each node in ``column`` with its representative, if it has one."""
    joined = join(df, representatives.toDF(column, "_leader"), [column], "left")
    return joined.withColumn(column, coalesce("_leader", column)).drop("_leader")
