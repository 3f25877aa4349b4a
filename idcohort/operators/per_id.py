"""Apply per-ID transformations in partitions whose size does not grow with the table.

Most IDs have too few rows in any one file to benefit from map-side aggregation. Aggregating first
then only builds a hash table as large as the input split, and shuffles at every step.

The session option ``spark.idcohort.rowsPerTask`` sets the approximate number of rows per task.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, xxhash64

from idcohort.params import DEFAULT_ID_COL, check_positive

ROWS_PER_TASK_CONF = "spark.idcohort.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 400_000

# Fraction of rows sampled to estimate sizes. A poor estimate affects performance, not correctness.
_PROBE_FRACTION = 0.01


def apply_per_id(
    df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    id_col: str = DEFAULT_ID_COL,
) -> DataFrame:
    """Return ``transform(df)`` for a transformation that processes each ID independently.

    Rows are repartitioned by ID, with the partition count scaled to the row count. Groupings and
    windows keyed by the ID need no further shuffle, unless they follow ``unpivot`` or grouping sets.

    Skewed IDs that would fill half a task alone are processed separately, without repartitioning,
    so ``transform`` should begin with an aggregation that reduces them map-side.
    """
    spark = df.sparkSession
    rows_per_task = int(spark.conf.get(ROWS_PER_TASK_CONF, str(DEFAULT_ROWS_PER_TASK)))
    check_positive(ROWS_PER_TASK_CONF, rows_per_task)
    id_hash = xxhash64(id_col)
    sample = df.sample(_PROBE_FRACTION, seed=0).select(id_hash.alias("fingerprint"))
    estimated_counts = sample.rollup("fingerprint").agg(
        (count("*") / _PROBE_FRACTION).alias("rows")
    )
    # Collects at most two IDs per task, plus the rollup total, whose fingerprint is null.
    skewed_counts = dict(
        estimated_counts.filter(col("rows") > rows_per_task / 2).collect()
    )
    num_partitions = max(
        math.ceil(skewed_counts.pop(None, 0) / rows_per_task),
        spark.sparkContext.defaultParallelism,
    )
    if not skewed_counts:
        return transform(df.repartition(num_partitions, id_col))
    is_skewed = id_hash.isin(list(skewed_counts))
    repartitioned = df.filter(~is_skewed).repartition(num_partitions, id_col)
    return transform(repartitioned).unionByName(transform(df.filter(is_skewed)))
