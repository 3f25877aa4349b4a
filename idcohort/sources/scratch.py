"""Intermediate tables, kept in the shared folder that ``spark.checkpoint.dir`` names.

A written table outlives any executor, cuts the lineage of iterative jobs and tells the optimiser
its true size.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from idcohort.sources.files import ManagedFolder


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder accessible to all executors and deleted on application exit."""
    folder = ManagedFolder(spark, _get_shared_root(spark), label)
    folder.remove_at_exit()
    return folder.path


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` as a temporary Parquet table that is deleted on application exit."""
    return _write_and_reopen(rows, create_scratch_folder(rows.sparkSession, label))


@contextmanager
def staged(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Materialize ``rows`` as a temporary Parquet table for the duration of a ``with`` block."""
    folder = ManagedFolder(
        rows.sparkSession, _get_shared_root(rows.sparkSession), label
    )
    try:
        yield _write_and_reopen(rows, folder.path)
    finally:
        folder.remove()


def _write_and_reopen(rows: DataFrame, path: str) -> DataFrame:
    rows.write.mode("append").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="idcohort-"))
    return sc.getCheckpointDir()
