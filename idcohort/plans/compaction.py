"""Deduplicate IDs and compact small files left in a cohort store by repeated appends."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, isnull, lit

from idcohort.params import DEFAULT_ID_COL, DEFAULT_MAX_FILES, check_positive
from idcohort.sources.rewrite import recover_rewrites, rewrite
from idcohort.sources.scratch import materialize
from idcohort.sources.store import Store

log = logging.getLogger(__name__)


def compact_cohorts(
    spark: SparkSession,
    cohort_path: str,
    *,
    id_col: str = DEFAULT_ID_COL,
    max_files: int = DEFAULT_MAX_FILES,
) -> DataFrame:
    """Compact the store in place, removing null and duplicate IDs from each cohort.

    Returns each cohort's ``rows_before``, ``null_rows``, ``repeated_rows`` and ``rows_after``.
    Cohorts with no nulls or duplicates and at most ``max_files`` files are not rewritten.

    An interrupted run loses no members: they are backed up before any partition changes, and the
    next run restores them first. Until then, other jobs reject the store.
    """
    check_positive("max_files", max_files)
    store = Store(spark, cohort_path)
    recover_rewrites(store, max_files)
    cohorts = store.read_all(id_col)
    file_path = col("_metadata.file_path") if store.sources() else lit("")
    counts_before = cohorts.groupBy("src", "dt").agg(
        count("*").alias("rows_before"),
        count_if(isnull(id_col)).alias("null_rows"),
        (count(id_col) - count_distinct(id_col)).alias("repeated_rows"),
        count_distinct(file_path).alias("files"),
    )
    counts_before = materialize(counts_before, "cohort-counts")
    needs_cleanup = col("null_rows") + col("repeated_rows") > 0
    target_partitions = store.partitions_of(
        counts_before.filter(needs_cleanup | (col("files") > max_files))
    )
    if target_partitions:
        members = store.read(cohorts.schema, target_partitions).dropna(subset=id_col)
        members = members.dropDuplicates(["src", "dt", id_col])
        rewrite(store, members, max_files=max_files, covers=target_partitions)
    log.info("rewrote %d cohorts of %s", len(target_partitions), cohort_path)

    counts_after = (
        store.read(cohorts.schema)
        .groupBy("src", "dt")
        .agg(count("*").alias("rows_after"))
    )
    return (
        counts_before.drop("files")
        .join(counts_after, ["src", "dt"], "left")
        .fillna(0, "rows_after")
    )
