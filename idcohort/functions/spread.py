"""Salting helpers for distributing a skewed key across multiple tasks."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import lit, pmod, spark_partition_id


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def slot(num_buckets: Column | int) -> Column:
    """Return a salt in [0, ``num_buckets``) to combine with a potentially skewed shuffle key.

    The salt is derived from the input partition ID. Unlike a row hash, it also distributes large
    numbers of identical rows. Unlike a random number or row counter, it is independent of row
    order, so a task retried after executor loss sends each row to the same shuffle partition.
    """
    return pmod(spark_partition_id(), lit(num_buckets))
