"""Predefined queries that read and write partitioned stores using the standard tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, input_file_name, lit, year

from idcohort.dataset import WEEK, Dataset
from idcohort.operators.selection import filter_valid_sources
from idcohort.plans.relayout import run_relayout


def all_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the main event store, validating and casting its key columns."""
    return Dataset(spark, sf_dir).events


def pings_of_source_folder(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read one source partition, taking ``src`` from the path and preserving its leading zero."""
    data = Dataset(spark, sf_dir)
    return data.ping_store().read(data.pings.schema, [("0417",)])


def delivery_folder_contents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each partition of a store partitioned by year, source and delivery date."""
    data = Dataset(spark, sf_dir)
    events = data.event_store().read(
        data.events.withColumn("year", year("dt_log")).schema
    )
    by_partition = events.groupBy("src", "dt_log", col("year").alias("log_year"))
    return by_partition.agg(
        count("*").alias("records"),
        count_distinct("did").alias("ids"),
        F.min("dt").alias("min_dt"),
        F.max("dt").alias("max_dt"),
    )


def days_after_appends(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count stored pings per day after three appends, the last duplicating one day's delivery."""
    data = Dataset(spark, sf_dir)
    pings = filter_valid_sources(data.pings)
    store = data.new_store("pings")
    delivery_date = col("dt_log")
    cutoff = lit(WEEK.end)
    for batch_filter in (
        delivery_date <= cutoff,
        delivery_date > cutoff,
        delivery_date == cutoff,
    ):
        store.write(pings.filter(batch_filter))
    by_day = store.read(pings.schema).groupBy("src", "dt")
    return by_day.agg(
        count("*").alias("records"), count_distinct("ping_id").alias("ping_ids")
    )


def days_after_relayout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report rows, spend and files per day after repartitioning events by source and event date."""
    data = Dataset(spark, sf_dir)
    store = data.new_store("events")
    run_relayout(spark, data.event_path, store.path)
    events = store.read(data.events.schema).withColumn("file", input_file_name())
    return events.groupBy("src", "dt").agg(
        count("*").alias("records"),
        F.sum("price").alias("price_sum"),
        count_distinct("file").alias("files"),
    )
