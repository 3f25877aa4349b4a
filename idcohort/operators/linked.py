"""Cluster sampling of devices that share accounts, so that a user's devices are sampled together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from idcohort.functions.draw import is_sampled
from idcohort.operators.components import connected_components
from idcohort.operators.joins import choose_join_strategy
from idcohort.params import (
    DEFAULT_FRACTION,
    DEFAULT_ID_COL,
    DEFAULT_SEED,
    check_fraction,
)
from idcohort.sources.scratch import materialize


def sample_linked_ids(
    events: DataFrame,
    fraction: float = DEFAULT_FRACTION,
    seed: int = DEFAULT_SEED,
    *,
    hub_above: int = 20,
    id_col: str = DEFAULT_ID_COL,
    link_col: str = "account_id",
) -> DataFrame:
    """Return every ID with its ``group_id``, ``group_size`` and a ``drawn`` flag for sampled groups.

    IDs that share a value of ``link_col``, directly or transitively, form a group identified by
    its smallest ID. An ID or account with more than ``hub_above`` distinct links is treated as a
    placeholder rather than a user, and its links are ignored.
    """
    check_fraction(fraction)
    pairs = materialize(
        events.select(id_col, link_col).dropna(subset=id_col).distinct(), "pairs"
    )
    links = _remove_hubs(pairs.dropna(), hub_above)
    min_id = F.min(id_col).over(Window.partitionBy(link_col))
    edges = links.select(col(id_col).alias("a"), min_id.alias("b"))
    nodes = materialize(
        connected_components(edges).withColumnRenamed("node", id_col), "groups"
    )

    groups = nodes.groupBy("component").agg(
        F.min(id_col).alias("group_id"), count("*").alias("group_size")
    )
    linked = choose_join_strategy(nodes)(nodes, groups, ["component"], "inner")
    return (
        pairs.select(id_col)
        .distinct()
        .join(linked, id_col, "left")
        .select(
            id_col,
            coalesce("group_id", id_col).alias("group_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
        .withColumn("drawn", is_sampled("group_id", fraction, seed))
    )


def _remove_hubs(pairs: DataFrame, max_degree: int) -> DataFrame:
    columns = pairs.columns
    degrees = pairs.groupingSets([[column] for column in columns], *columns).count()
    hubs = materialize(degrees.filter(col("count") > max_degree), "hubs")
    join, links = choose_join_strategy(hubs), pairs
    for column in columns:
        links = join(links, hubs.select(column).dropna(), [column], "left_anti")
    return links
