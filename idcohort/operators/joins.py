"""Skew-safe joins of a large table to a lookup table, where one key may hold a third of the rows.

Placeholder IDs and dominant sources make such skew the norm. A lookup table whose measured size is
within the limit is broadcast to avoid a shuffle. A larger one uses a shuffle join in which the
most skewed keys are salted.

The session option ``spark.idcohort.broadcastBytes`` sets the limit. Unlike Spark's own threshold,
which relies on estimates from file sizes, it applies to the measured in-memory size.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import BooleanType, DateType, NumericType

from idcohort.functions.dates import day_span, in_span
from idcohort.functions.spread import get_shuffle_partitions, slot
from idcohort.sources.scratch import materialize

JoinType = Literal["inner", "left", "left_semi", "left_anti"]
JoinStrategy = Callable[[DataFrame, DataFrame, Sequence[str], JoinType], DataFrame]

BROADCAST_BYTES_CONF = "spark.idcohort.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 128 << 20

# Memory per row and per field in a broadcast hash table, excluding string data.
_ROW_BYTES = 32
_FIELD_BYTES = 8

# Fraction of rows sampled to detect skewed keys. Missing one affects performance, not correctness.
_PROBE_FRACTION = 0.01
_MAX_SALTED_KEYS = 200


class TableSize(NamedTuple):
    """A table's row count and its in-memory size in bytes when broadcast."""

    rows: int
    bytes: int

    def fits_broadcast(self, spark: SparkSession) -> bool:
        """Return whether a table of this size is within the broadcast limit."""
        limit = get_broadcast_limit(spark)
        return limit > 0 and self.bytes <= limit


def skew_safe_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: JoinType = "inner"
) -> DataFrame:
    """Equi-join using a broadcast or salting to avoid skew. Preserves the column order of ``rows``.

    ``lookup`` is evaluated eagerly to measure it, so materialize it first if it is expensive.
    The same pass finds the range of its date keys, so that dates that cannot match are pruned.
    """
    date_keys = [
        key for key in keys if isinstance(lookup.schema[key].dataType, DateType)
    ]
    size_bytes, *spans = lookup.agg(
        _estimate_bytes(lookup), *[day_span(key, key) for key in date_keys]
    ).first()
    if how in ("inner", "left_semi"):
        for key, span in zip(date_keys, spans):
            rows = rows.filter(in_span(span, key))
    join = (
        broadcast_join
        if size_bytes <= get_broadcast_limit(lookup.sparkSession)
        else salted_join
    )
    return join(rows, lookup, keys, how)


def choose_join_strategy(lookup: DataFrame) -> JoinStrategy:
    """Measure a table and return a join strategy, reusable for any table of at most that size."""
    return broadcast_join if fits_broadcast(lookup) else salted_join


def fits_broadcast(lookup: DataFrame) -> bool:
    """Measure the table and return whether it is within the broadcast limit."""
    limit = get_broadcast_limit(lookup.sparkSession)
    return limit > 0 and lookup.agg(_estimate_bytes(lookup)).first()[0] <= limit


def size_aggregates(df: DataFrame) -> list[Column]:
    """Return aggregate expressions for the fields of the table's ``TableSize``."""
    return [count("*").alias("rows"), _estimate_bytes(df).alias("bytes")]


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum in-memory size of a broadcast table, in bytes."""
    return int(spark.conf.get(BROADCAST_BYTES_CONF, str(DEFAULT_BROADCAST_BYTES)))


def broadcast_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: JoinType
) -> DataFrame:
    """Broadcast and join a lookup table that has passed ``fits_broadcast``."""
    return _join(rows, broadcast(lookup), keys, how)


def salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: JoinType
) -> DataFrame:
    """Run a shuffle join, salting skewed keys to distribute them across all shuffle partitions.

    Only the lookup rows of those keys are replicated. A stream cannot be sampled for skewed keys,
    so adaptive query execution splits its skewed partitions in each batch instead.
    """
    if rows.isStreaming:
        # Spark splits a partition only if no aggregation shares the other side's shuffle.
        return _join(rows, materialize(lookup, "stream-lookup"), keys, how)
    skewed_hashes = _find_skewed_key_hashes(rows.sample(_PROBE_FRACTION, seed=0), keys)
    if not skewed_hashes:
        return _join(rows, lookup, keys, how)
    num_salts = get_shuffle_partitions(rows.sparkSession)
    # Equal values of different types hash differently, so cast both sides to the same types.
    is_skewed = xxhash64(
        *[col(k).try_cast(rows.schema[k].dataType) for k in keys]
    ).isin(skewed_hashes)
    salted_rows = rows.withColumn(
        "_salt", when(is_skewed, slot(num_salts)).otherwise(0)
    )
    salts = sequence(lit(0), when(is_skewed, num_salts - 1).otherwise(0))
    salted_lookup = lookup.withColumn("_salt", explode(salts))
    return _join(salted_rows, salted_lookup, [*keys, "_salt"], how).drop("_salt")


def _find_skewed_key_hashes(sample: DataFrame, keys: Sequence[str]) -> list[int]:
    counts = sample.groupBy(xxhash64(*keys).alias("fingerprint")).count()
    frequent_keys = counts.filter(col("count") > 1).orderBy(desc("count"))
    return [row.fingerprint for row in frequent_keys.take(_MAX_SALTED_KEYS)]


def _join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: JoinType
) -> DataFrame:
    aliases = {key: f"_lookup_{key}" for key in keys}
    condition = [col(key) == col(alias) for key, alias in aliases.items()]
    return rows.join(lookup.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def _estimate_bytes(df: DataFrame) -> Column:
    row_bytes = lit(_ROW_BYTES + _FIELD_BYTES * len(df.columns))
    for field in df.schema:
        if not isinstance(field.dataType, (NumericType, DateType, BooleanType)):
            row_bytes += coalesce(octet_length(col(field.name).cast("string")), lit(0))
    return coalesce(F.sum(row_bytes), lit(0))
