"""Erase opted-out devices from the cohort store and the record store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StringType, StructType

from idcohort.functions.device_ids import normalize_id, rejection_reason
from idcohort.operators.joins import choose_join_strategy
from idcohort.params import DEFAULT_ID_COL, DEFAULT_MAX_FILES, check_positive
from idcohort.plans.removal import REMOVED_ID_COL, RowMarker, remove_rows
from idcohort.sources.events import key_schema
from idcohort.sources.files import (
    check_paths_disjoint,
    list_names,
    list_unfinished_writes,
)
from idcohort.sources.saved_copies import list_backups
from idcohort.sources.scratch import materialize, staged
from idcohort.sources.store import Store


def erase_ids(
    spark: SparkSession,
    opted_out: DataFrame,
    cohort_path: str,
    record_path: str,
    *,
    id_col: str = DEFAULT_ID_COL,
    max_files: int = DEFAULT_MAX_FILES,
) -> DataFrame:
    """Erase opted-out devices from all partitions of both stores, ignoring ID case and padding.

    Invalid device IDs, such as the placeholder, are ignored. Partitions with no matching rows are
    not rewritten, and erased rows are never written to staging copies. An interrupted run loses no
    other rows, and a rerun completes the erasure.

    Returns ``rows_before``, ``rows_after`` and the distinct count ``erased_ids`` per ``store``,
    ``src`` and ``dt``. If files left by an earlier interrupted job still contain an opted-out
    device, the run ends with an error listing the directories to delete.
    """
    check_paths_disjoint(spark, cohort_path, record_path)
    check_positive("max_files", max_files)
    valid_ids = opted_out.filter(rejection_reason(id_col).isNull())
    with staged(
        valid_ids.select(normalize_id(id_col).alias(REMOVED_ID_COL)).distinct(),
        "opted-out",
    ) as ids:
        lookup_df = ids.withColumn("_standard_id", col(REMOVED_ID_COL))
        join = choose_join_strategy(lookup_df)

        def mark_for_removal(df: DataFrame) -> DataFrame:
            normalized = df.withColumn("_standard_id", normalize_id(id_col))
            return join(normalized, lookup_df, ["_standard_id"], "left").drop(
                "_standard_id"
            )

        # Erase from cohorts first so that daily runs cannot re-extract an erased member.
        cohort_counts = _erase_from_store(
            "cohorts", Store(spark, cohort_path), mark_for_removal, id_col, max_files
        )
        record_counts = _erase_from_store(
            "records", Store(spark, record_path), mark_for_removal, id_col, None
        )
        _require_no_residual_rows(
            spark, [cohort_path, record_path], mark_for_removal, id_col
        )
    # Unlike a join, groupBy treats null keys as equal, so the null-date partition's counts combine.
    by_partition = cohort_counts.union(record_counts).groupBy("store", "src", "dt")
    report = by_partition.agg(
        F.sum("rows_before").alias("rows_before"),
        F.sum("rows_after").alias("rows_after"),
        F.sum("removed_ids").alias("erased_ids"),
    )
    return materialize(report, "erasure-report")


def _erase_from_store(
    store_name: str,
    store: Store,
    row_marker: RowMarker,
    id_col: str,
    max_files: int | None,
) -> DataFrame:
    """Erase marked rows and return each partition's before and after counts as separate rows."""
    counts_before = remove_rows(store, row_marker, id_col, max_files)
    row_counts = store.count_rows(key_schema(id_col, StringType()))
    counts_after = row_counts.withColumnRenamed("count", "rows_after")
    counts = counts_before.unionByName(counts_after, allowMissingColumns=True).fillna(0)
    return counts.withColumn("store", lit(store_name))


def _require_no_residual_rows(
    spark: SparkSession, paths: list[str], row_marker: RowMarker, id_col: str
) -> None:
    """Raise if directories left by other runs contain erased rows. They are never deleted here."""
    reader = spark.read.schema(StructType().add(id_col, StringType()))
    reader = reader.options(recursiveFileLookup=True, ignoreCorruptFiles=True)
    residual_dirs = [
        directory
        for path in paths
        for directory in [
            *list_backups(spark, path),
            *list_unfinished_writes(spark, path),
        ]
        if list_names(spark, directory)
        and not row_marker(reader.parquet(f"{directory}/*"))
        .dropna(subset=REMOVED_ID_COL)
        .isEmpty()
    ]
    if residual_dirs:
        raise RuntimeError(
            f"stopped runs left erased rows behind; delete {', '.join(residual_dirs)}"
        )
