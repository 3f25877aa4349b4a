"""In-place row deletion from a store, used to erase IDs and to lower a sampling fraction."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, isnull

from idcohort.sources.rewrite import recover_rewrites, rewrite
from idcohort.sources.scratch import materialize
from idcohort.sources.store import Store

log = logging.getLogger(__name__)

REMOVED_ID_COL = "_removed_id"

RowMarker = Callable[[DataFrame], DataFrame]
"""Adds ``REMOVED_ID_COL`` to stored rows: the ID that triggers the row's deletion, or null to keep it."""


def remove_rows(
    store: Store, mark_rows: RowMarker, id_col: str, max_files: int | None = None
) -> DataFrame:
    """Delete marked rows, rewriting only the partitions that contain them.

    Finding those partitions reads only the ID column. An interrupted run loses no unmarked rows,
    and a rerun completes the deletion. Returns each partition's ``src``, ``dt``, ``rows_before``
    and count of distinct ``removed_ids``.
    """
    recover_rewrites(store, max_files)
    stored_df = store.read_all(id_col)
    counts = (
        mark_rows(stored_df)
        .groupBy("src", "dt")
        .agg(
            count("*").alias("rows_before"),
            count_distinct(REMOVED_ID_COL).alias("removed_ids"),
        )
    )
    counts = materialize(counts, "removal-counts")
    partitions = store.partitions_of(counts.filter(col("removed_ids") > 0))
    if partitions:
        retained = (
            mark_rows(store.read(stored_df.schema, partitions))
            .filter(isnull(REMOVED_ID_COL))
            .drop(REMOVED_ID_COL)
        )
        rewrite(store, retained, max_files=max_files, covers=partitions)
    log.info("rewrote %d folders of %s", len(partitions), store.path)
    return counts
