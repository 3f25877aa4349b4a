"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    from_json,
    lit,
    monotonically_increasing_id,
    sha2,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    substring,
    unhex,
    xxhash64,
)

from idcohort.operators.joins import JoinStrategy
from idcohort.sources.scratch import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# monotonically_increasing_id() stores the row number in these low bits and the partition ID above.
_ROW_BITS = 33


def checkpoint(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to the shared checkpoint folder and clean up the upstream shuffle files."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(rows, label)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def digest(*values: Column | str) -> Column:
    """Return a non-null 128-bit hash of the values as strings, distinguishing null from empty."""
    hashes = [sha2(_to_column(value).cast("string"), 256) for value in values]
    concatenated = concat(*[coalesce(hashed, lit("-")) for hashed in hashes])
    return coalesce(unhex(substring(sha2(concatenated, 256), 1, 32)), lit(b""))


def deterministic_uniform(*values: Column | str) -> Column:
    """Hash the values to a deterministic pseudorandom number in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*values), 12) + 0.5) / float(1 << 52)


def precedence_key(identifier: Column | str, *tie_breakers: str) -> Column:
    """Build a sort key that orders rows by ID, nulls last, and then by ``tie_breakers``."""
    value = _to_column(identifier)
    return struct(value.isNull().alias("no_id"), value.alias("id"), *tie_breakers)


def complex_literal(value: object, schema: str) -> Column:
    """Build a large literal from lists and dictionaries, sending it to the JVM in a single call."""
    return from_json(lit(json.dumps(value)), schema)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def unused_column_name(rows: DataFrame, name: str) -> str:
    """Return a column name that does not collide with any column in ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def with_outputs(
    rows: DataFrame, value: Column, build_outputs: Callable[[Column], dict[str, Column]]
) -> DataFrame:
    """Compute ``value`` once per row, and add or replace the columns derived from it."""
    temp_col = unused_column_name(rows, "value")
    return (
        rows.withColumn(temp_col, value)
        .withColumns(build_outputs(col(temp_col)))
        .drop(temp_col)
    )


def join_results(
    rows: DataFrame,
    key: Column,
    results: DataFrame,
    build_outputs: Callable[[Column], dict[str, Column]],
    join: JoinStrategy = DataFrame.join,
) -> DataFrame:
    """Left join ``results`` on ``key``, and add or replace the columns derived from each match.

    ``results`` must have at most one row per ``key``. ``build_outputs`` receives that row as a
    struct, with null fields if there is no match. Input columns are packed into a struct during
    the join to avoid name collisions.
    """
    packed = rows.select(key.alias("key"), struct("*").alias("row"))
    temp_col = unused_column_name(rows, "result")
    joined = join(packed, results, ["key"], "left")
    unpacked = joined.select("row.*", struct(*results.columns).alias(temp_col))
    return unpacked.withColumns(build_outputs(col(temp_col))).drop(temp_col)


def add_row_numbers(
    rows: DataFrame, order_by: Sequence[str], group: Sequence[str] = ()
) -> DataFrame:
    """Add a consecutive, zero-based ``number`` per group without sorting a group in a single task.

    Rows are range partitioned, and ``part`` holds each row's partition ID. Only offsets derived
    from row counts are broadcast: at most one per shuffle partition plus one per group. The group
    columns must therefore have low cardinality (e.g. shards) and contain no nulls.
    """
    # Break ties by input partition ID so that heavily repeated sort keys are also split up.
    sorted_rows = rows.orderBy(*group, *order_by, spark_partition_id())
    rows_with_ids = sorted_rows.withColumn("number", monotonically_increasing_id())
    ordered = checkpoint(rows_with_ids, "ordered").withColumn(
        "part", shiftright("number", _ROW_BITS)
    )
    partition_stats = ordered.groupBy("part", *group).agg(
        count("*").alias("size"), F.min("number").alias("first")
    )
    preceding_count = F.sum("size").over(
        Window.partitionBy(*group).orderBy("part")
    ) - col("size")
    offsets = partition_stats.select(
        "part", *group, (preceding_count - col("first")).alias("shift")
    )
    joined = ordered.join(broadcast(offsets), ["part", *group])
    return joined.select(
        *rows.columns, "part", (col("number") + col("shift")).alias("number")
    )


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value
