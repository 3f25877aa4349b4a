"""Multiset operations on event rows, which have no unique key and may be heavily duplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, explode, least, lit, sequence, struct

_COPIES_PER_BATCH = 10_000


def count_copies(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """Count each distinct ``row`` in ``expected`` and ``stored``. Nulls compare as equal."""
    row = struct(expected.columns).alias("row")
    combined = expected.select(row, lit(False).alias("found")).union(
        stored.select(row, lit(True))
    )
    return combined.groupBy("row").agg(
        count_if(~col("found")).alias("expected"), count_if("found").alias("stored")
    )


def find_missing_copies(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """Compute ``expected.exceptAll(stored)``, distributing a row's duplicates across tasks."""
    missing_count = (col("expected") - col("stored")).alias("shortfall")
    missing = count_copies(expected, stored).select("row", missing_count)
    return repeat_rows(missing, "shortfall", spread=True).select("row.*")


def repeat_rows(df: DataFrame, count_col: str, *, spread: bool = False) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, then drop that column.

    Copies are generated in bounded batches. ``spread`` repartitions the batches across tasks.
    """
    batch_starts = sequence(lit(1), count_col, lit(_COPIES_PER_BATCH))
    batches = df.filter(col(count_col) > 0).withColumn("_first", explode(batch_starts))
    if spread:
        batches = batches.repartition(*batches.columns)
    copy_indices = sequence(
        "_first", least(col("_first") + (_COPIES_PER_BATCH - 1), count_col)
    )
    return batches.withColumn("_copy", explode(copy_indices)).drop(
        count_col, "_first", "_copy"
    )
