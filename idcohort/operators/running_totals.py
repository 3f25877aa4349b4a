"""Running totals in hash order, for groups too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, left, lit

from idcohort.params import DEFAULT_ID_COL

_BUCKET_DIGITS = 3
_ROWS_SORTED_WHOLE = 200_000


def running_totals(
    ids: DataFrame,
    group_cols: Sequence[str],
    sort_key: Column,
    *,
    weight: Column | int = 1,
    up_to: Column | int | None = None,
    largest_group: int | None = None,
    id_col: str = DEFAULT_ID_COL,
) -> DataFrame:
    """Compute the cumulative sum of ``weight`` per group, ordered by ``sort_key``, then by ID.

    Adds ``running``, the sum up to and including the current row, and ``total``, the group sum.

    A window partitioned by group would sort all of a source's IDs in one task. Instead, each group
    is split into 4,096 even buckets by key prefix. Only the bucket sums are ordered per group, and
    each bucket is then sorted independently and offset by the sum of the preceding buckets.

    Args:
        ids: One row per group and ID. The group columns must not contain nulls.
        sort_key: A uniformly distributed hex string, such as a sampling hash.
        weight: A positive number per row.
        up_to: Inclusive upper bound on the running total of returned rows. It may reference
            ``total`` and the group columns. Buckets that start beyond it are pruned before sorting.
        largest_group: Upper bound on the rows per group, if known. Small groups skip bucketing.
    """
    keyed = ids.withColumns({"_key": sort_key, "_weight": lit(weight)})
    if largest_group is not None and largest_group <= _ROWS_SORTED_WHOLE:
        with_totals = _add_running_totals(keyed, group_cols, id_col)
    else:
        with_totals = _add_bucketed_running_totals(keyed, group_cols, up_to, id_col)
    within_limit = (
        with_totals if up_to is None else with_totals.filter(col("running") <= up_to)
    )
    return within_limit.select(*ids.columns, "running", "total")


def _add_running_totals(
    keyed: DataFrame, group_cols: Sequence[str], id_col: str
) -> DataFrame:
    group_window = Window.partitionBy(*group_cols)
    weight_sum = F.sum("_weight")
    ordered_window = group_window.orderBy("_key", id_col)
    return keyed.withColumns(
        {
            "running": weight_sum.over(ordered_window),
            "total": weight_sum.over(group_window),
        }
    )


def _add_bucketed_running_totals(
    keyed: DataFrame, group_cols: Sequence[str], up_to: Column | int | None, id_col: str
) -> DataFrame:
    # A nullable join key would make Spark add a null check that hashes every event in the scan.
    keyed = keyed.withColumn(
        "_slice", coalesce(left("_key", lit(_BUCKET_DIGITS)), lit(""))
    )
    group_window = Window.partitionBy(*group_cols)
    buckets = (
        keyed.groupBy("_slice", *group_cols)
        .agg(F.sum("_weight").alias("_sum"))
        .withColumn(
            "_before", F.sum("_sum").over(group_window.orderBy("_slice")) - col("_sum")
        )
        .withColumn("total", F.sum("_sum").over(group_window))
    )
    eligible_buckets = (
        buckets if up_to is None else buckets.filter(col("_before") < up_to)
    )
    bucket_window = Window.partitionBy("_slice", *group_cols).orderBy("_key", id_col)
    running_total = col("_before") + F.sum("_weight").over(bucket_window)
    return keyed.join(eligible_buckets, ["_slice", *group_cols]).withColumn(
        "running", running_total
    )
