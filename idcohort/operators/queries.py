"""Predefined selection, sampling and extraction queries on the standard tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from idcohort.dataset import (
    ALL_SOURCES_DAY,
    DAY,
    NEXT_WEEK,
    PING_SOURCE,
    PREVIOUS_WEEK,
    SOURCE,
    TWO_WINDOW_SAMPLING,
    WEEK,
    Dataset,
)
from idcohort.operators.designs import (
    sample_by_activity,
    sample_fixed_size,
    sample_within_budget,
)
from idcohort.operators.extraction import (
    extract_from_stores,
    extract_records,
    join_cohort_rows,
)
from idcohort.operators.linked import sample_linked_ids
from idcohort.operators.panel import maintain_panel
from idcohort.operators.sampling import sample_ids, sample_records, sample_weekly
from idcohort.operators.selection import (
    normalize_events,
    select_candidates,
    select_distinct_ids,
    select_event_ids,
    select_events,
    select_weekly_candidates,
)
from idcohort.params import DateRange, Draw
from idcohort.sources.events import read_source_folder


def events_of_week(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the events in an inclusive date range."""
    return select_events(Dataset(spark, sf_dir).events, WEEK)


def events_of_source(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the events for one source. The quote in its name is treated literally."""
    return select_events(Dataset(spark, sf_dir).events, src="o'feed")


def events_of_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one day's events across all sources."""
    return select_events(Dataset(spark, sf_dir).events, DAY)


def events_of_source_and_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one day's events for one source, the input to a daily run."""
    return select_events(Dataset(spark, sf_dir).events, DAY, SOURCE)


def id_sightings_of_week(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ID and source of a week's events, the only input a weekly run needs."""
    return select_event_ids(events_of_week(spark, sf_dir))


def distinct_ids_of_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distinct IDs per source across all dates."""
    return select_distinct_ids(Dataset(spark, sf_dir).events)


def dated_candidates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a week's distinct IDs per source, with its last day as the cohort date."""
    return select_candidates(Dataset(spark, sf_dir).events, WEEK)


def listed_ids_of_cohort(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ID column of one stored cohort, including duplicates and nulls."""
    return Dataset(spark, sf_dir).cohort.select("did")


def weekly_cohort(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a deterministic 5% sample of the main source's IDs for one week."""
    return sample_ids(Dataset(spark, sf_dir).events, WEEK, src=SOURCE)


def cohorts_of_week(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one week's cohort per source. IDs are sampled consistently across sources."""
    return sample_ids(Dataset(spark, sf_dir).events, WEEK)


def cohort_sizes_of_week(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the sampled IDs per source for one week."""
    return (
        cohorts_of_week(spark, sf_dir)
        .groupBy("src", "dt")
        .agg(count("*").alias("members"))
    )


def cohort_of_source_folder(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample 10% of the IDs in one source directory, inferring the source from the path."""
    source_dir = Dataset(spark, sf_dir).ping_store().folder((PING_SOURCE,))
    return sample_ids(read_source_folder(spark, source_dir), PREVIOUS_WEEK, Draw(0.1))


def rotating_cohorts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample each source and week independently, so no ID is tracked indefinitely."""
    return sample_weekly(Dataset(spark, sf_dir).events, Draw(method="rotating"))


def bernoulli_cohort(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample a week's cohort with Spark's seeded sampler instead of hash-based sampling."""
    return sample_ids(
        Dataset(spark, sf_dir).events, WEEK, Draw(method="bernoulli"), SOURCE
    )


def customer_cohort(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample 10% of customers with open orders in a year, showing that any table can be used."""
    orders = normalize_events(
        Dataset(spark, sf_dir).table("orders"), "o_orderdate", "o_orderstatus"
    )
    year = DateRange("1996-01-01", "1996-12-31")
    return sample_ids(orders, year, Draw(0.1), src="O", id_col="o_custkey")


def fixed_size_cohorts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample 100 IDs per source and week, so small and large sources are equally represented."""
    return sample_fixed_size(
        select_weekly_candidates(Dataset(spark, sf_dir).events), size=100
    )


def cohorts_by_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a weighted sample of 5% of low-, 20% of medium- and all high-activity IDs."""
    return sample_by_activity(
        Dataset(spark, sf_dir).events, WEEK, {1: 0.05, 3: 0.2, 20: 1.0}
    )


def cohorts_within_budget(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample as many IDs per source as fit, with all their records, in 5% of its weekly volume."""
    return sample_within_budget(Dataset(spark, sf_dir).events, WEEK, one_in=20)


def linked_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group devices linked by shared accounts and sample 5% of the groups."""
    return sample_linked_ids(Dataset(spark, sf_dir).events)


def topped_up_panels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain a panel of 5% of each source's IDs, replenished weekly."""
    return maintain_panel(Dataset(spark, sf_dir).events, one_in=20)


def daily_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract one day's records for a stored cohort from its own source."""
    data = Dataset(spark, sf_dir)
    return extract_records(data.events, data.cohort, DAY, SOURCE)


def daily_records_of_all_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract one day's records for a stored cohort from all sources."""
    data = Dataset(spark, sf_dir)
    return extract_records(data.events, data.cohort, ALL_SOURCES_DAY)


def records_per_listing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join one day's records to cohort rows, showing the fan-out from a duplicated cohort."""
    data = Dataset(spark, sf_dir)
    return join_cohort_rows(select_events(data.events, DAY, SOURCE), data.cohort)


def records_of_both_stores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Union a cohort's events and location pings for the following week."""
    data = Dataset(spark, sf_dir)
    common_cols = ["did", "src", "dt", "ts", "app_id"]
    events = data.events.select(
        col("event_id").alias("record_id"), *common_cols, "price"
    )
    pings = data.pings.select(
        col("ping_id").alias("record_id"), *common_cols, "geo.lat", "geo.lon"
    )
    stores = {"device_events": events, "location_pings": pings}
    return extract_from_stores(stores, data.cohort, NEXT_WEEK)


def two_window_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a week's events for 20% of the devices seen in any source the previous week."""
    return sample_records(
        Dataset(spark, sf_dir).events, PREVIOUS_WEEK, WEEK, TWO_WINDOW_SAMPLING
    )


def two_window_user_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply two-window sampling to a table with user IDs and timestamps but no date column."""
    events = normalize_events(Dataset(spark, sf_dir).table("events"), "ts")
    id_window = DateRange("2024-01-08", "2024-01-14")
    record_window = DateRange("2024-01-15", "2024-01-21")
    return sample_records(
        events, id_window, record_window, TWO_WINDOW_SAMPLING, "user_id"
    ).drop("dt")
