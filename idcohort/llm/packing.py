"""Pack document pieces into training sequences and report the optimality gap.

Pieces are distributed round-robin across partitions, and each partition is packed with best-fit
decreasing. A partition that meets its lower bound is provably optimal and final. The remaining
partitions are merged in pairs, and their partially filled sequences are repacked.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    shiftright,
    sort_array,
    struct,
)

from idcohort.llm.bin_packing import best_fit_decreasing, compute_lower_bound
from idcohort.llm.support.frames import (
    checkpoint,
    add_row_numbers,
    unused_column_name,
    union_all,
    join_results,
)
from idcohort.llm.support.tasks import prepare_workers

_PLACEMENT_SCHEMA = (
    "key long, length long, sequence_id long, offset long, "
    "pack_partition long, pack_gap long, full boolean"
)
_OUTPUT_COLS = ("sequence_id", "offset", "pack_partition", "pack_gap")


def pack_pieces(
    pieces: DataFrame,
    *,
    max_tokens: int = 2048,
    partition_rows: int = 20_000,
    exchanges: int = 3,
) -> DataFrame:
    """Bin-pack pieces (``doc_id``, ``piece``, ``length``) into sequences of up to ``max_tokens``.

    Adds or replaces ``sequence_id``, ``offset`` (contiguous from 0), ``pack_partition`` and
    ``pack_gap``, the number of sequences by which that partition exceeds its lower bound. Other
    columns pass through and are shuffled at most once. A partition starts with up to
    ``partition_rows`` pieces and can double in size in each of the ``exchanges`` merge rounds.

    Ties on length are broken by ID and piece, so input order and partitioning do not affect the
    result. IDs may be null or duplicated; every row gets its own placement. Rows whose length is
    null or not between 1 and ``max_tokens`` are not packed and get null outputs. Empty input
    produces empty output.
    """
    if min(max_tokens, partition_rows) < 1:
        raise ValueError("max_tokens and partition_rows must be positive")
    prepare_workers(pieces.sparkSession)
    key_col = unused_column_name(pieces, "key")
    keyed_pieces = checkpoint(
        pieces.withColumn(key_col, monotonically_increasing_id()), "pieces"
    )
    items = keyed_pieces.select(
        col(key_col).alias("key"), col("length").cast("long"), "doc_id", "piece"
    )
    items = items.where(col("length").between(1, max_tokens))

    # Round-robin assignment in length order gives every partition the same length distribution.
    num_partitions = max(1, -(-items.count() // partition_rows))
    initial_placements = add_row_numbers(items, ["length", "doc_id", "piece"]).select(
        "key",
        "length",
        col("number").alias("sequence_id"),
        lit(0).cast("long").alias("offset"),
        (col("number") % num_partitions).alias("pack_partition"),
        lit(False).alias("full"),
    )
    placements = _repack_partitions(initial_placements, max_tokens)
    finalized = []
    for _ in range(min(exchanges, (num_partitions - 1).bit_length())):
        partition_pairs = _pair_partitions(placements)
        if partition_pairs.count() < 2:
            break
        finalized.append(placements.where(col("pack_gap") == 0))
        merged = placements.join(partition_pairs, "pack_partition").withColumn(
            "pack_partition", col("pair")
        )
        placements = _repack_partitions(merged.drop("pair"), max_tokens)

    all_placements = union_all([*finalized, placements]).select("key", *_OUTPUT_COLS)
    packed = join_results(
        keyed_pieces,
        col(key_col),
        all_placements,
        lambda row: {c: row[c] for c in _OUTPUT_COLS},
    )
    return packed.drop(key_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate piece ``ids`` per ``sequence_id`` and collect ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _pair_partitions(placements: DataFrame) -> DataFrame:
    """Pair partitions that exceed their lower bound. ``pair`` is the smaller partition ID."""
    partitions_with_gap = (
        placements.where(col("pack_gap") > 0).select("pack_partition").distinct()
    )
    pair_window = Window.partitionBy(shiftright("number", 1))
    pair_id = F.min("pack_partition").over(pair_window).alias("pair")
    return add_row_numbers(partitions_with_gap, ["pack_partition"]).select(
        "pack_partition", pair_id
    )


def _repack_partitions(placements: DataFrame, capacity: int) -> DataFrame:
    def repack(partition: pd.DataFrame) -> pd.DataFrame:
        return _repack_partition(partition, capacity)

    return checkpoint(
        placements.groupBy("pack_partition").applyInPandas(repack, _PLACEMENT_SCHEMA),
        "packing",
    )


def _repack_partition(placements: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Repack a partition's partially filled sequences and compute its optimality gap.

    The existing packing is kept if repacking would need more sequences. New sequences reuse the
    IDs of those they replace. Initially, each piece is its own sequence.
    """
    placements = placements.sort_values(["sequence_id", "offset"], ignore_index=True)
    to_repack = placements[~placements["full"]]
    bins, offsets = best_fit_decreasing(to_repack["length"].to_numpy(), capacity)
    reusable_ids = to_repack["sequence_id"].unique()
    if bins.max(initial=0) < len(reusable_ids):
        placements.loc[to_repack.index, ["sequence_id", "offset"]] = np.column_stack(
            [reusable_ids[bins], offsets]
        )
    lower_bound = compute_lower_bound(
        np.bincount(placements["length"], minlength=capacity + 1)
    )
    return placements.assign(
        pack_gap=placements["sequence_id"].nunique() - lower_bound,
        full=placements.groupby("sequence_id")["length"].transform("sum") == capacity,
    )
