"""Recoverable in-place rewrites of a store's partitions.

Spark overwrites a partition in two steps, and a failure between them leaves the partition missing.
That is harmless when a rerun can recompute the rows, but here the store is their only source. The
new rows are therefore backed up inside the store's folder first and kept until the overwrite
completes. While the backup is pending, all other reads and writes of the store fail.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import DataFrame

from idcohort.sources.saved_copies import (
    create_backup_folder,
    list_pending_backups,
    set_pending,
)
from idcohort.sources.store import Partition, Store

log = logging.getLogger(__name__)


def rewrite(
    store: Store,
    rows: DataFrame,
    *,
    max_files: int | None = None,
    covers: Iterable[Partition] = (),
) -> int:
    """Overwrite partitions like ``Store.write``, first saving a backup for ``recover_rewrites``."""
    spark = store.spark
    unguarded_store = replace(store, guarded=False)
    backup = create_backup_folder(spark, store.path)
    rows.write.mode("append").parquet(backup.path)
    set_pending(spark, backup.path, True)
    backup_rows = spark.read.schema(rows.schema).parquet(backup.path)
    num_written = unguarded_store.write(
        backup_rows, "replace", max_files=max_files, covers=covers
    )
    set_pending(spark, backup.path, False)
    backup.remove()
    return num_written


def recover_rewrites(store: Store, max_files: int | None = None) -> None:
    """Apply pending backups from interrupted rewrites. Call this before reading for a rewrite.

    The backups belong to earlier runs, so they are marked as applied and left in place.
    """
    spark = store.spark
    unguarded_store = replace(store, guarded=False)
    for backup_path in list_pending_backups(spark, store.path):
        unguarded_store.write(
            spark.read.parquet(backup_path), "replace", max_files=max_files
        )
        set_pending(spark, backup_path, False)
        log.warning("recovered a stopped rewrite; %s is no longer needed", backup_path)
