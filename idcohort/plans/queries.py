"""Predefined job runs on the standard tables. Each returns the job's stored output or report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit
from pyspark.sql.types import LongType, StructField, StructType

from idcohort.dataset import (
    ALL_SOURCES_DAY,
    COHORT_SCHEMA,
    DAY,
    MIXED_ID_FORMAT_SOURCE,
    NEXT_WEEK,
    PING_SOURCE,
    PREVIOUS_WEEK,
    SOURCE,
    TRIAL_SOURCE,
    TWO_WINDOW_SAMPLING,
    WEEK,
    Dataset,
)
from idcohort.functions.dates import in_date_range
from idcohort.operators.extraction import keep_members
from idcohort.operators.selection import select_events, filter_valid_sources
from idcohort.params import DEFAULT_FRACTION, DEFAULT_ID_COL, DateRange, Day, Draw
from idcohort.plans.daily import run_daily, run_daily_backfill
from idcohort.plans.fraction_change import (
    change_fractions,
    select_following_week_records,
)
from idcohort.plans.job import CohortJob
from idcohort.plans.late_merge import run_late_merge
from idcohort.plans.registry import MemberRegistry
from idcohort.plans.requests import run_daily_requests, run_weekly_requests
from idcohort.plans.two_window import run_two_window
from idcohort.plans.weekly import (
    run_weekly,
    run_weekly_all_sources,
    run_weekly_backfill,
    run_weekly_checked,
    run_weekly_on_folder,
)
from idcohort.sources.files import exists
from idcohort.sources.scratch import materialize, create_scratch_folder
from idcohort.sources.store import Store


def stored_weekly_cohort(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the weekly job to store a 5% sample of the main source's IDs for one week."""
    data = Dataset(spark, sf_dir)
    cohort_store = data.new_store("cohorts")
    run_weekly(spark, data.event_path, SOURCE, cohort_store.path, WEEK)
    return cohort_store.read(COHORT_SCHEMA)


def cohorts_from_source_folders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the weekly job on two source partition folders, whose files have no source column."""
    data = Dataset(spark, sf_dir)
    ping_store = data.ping_store()
    cohort_store = data.new_store("cohorts")
    for src in (PING_SOURCE, "0417"):
        run_weekly_on_folder(
            spark, ping_store.folder((src,)), cohort_store.path, PREVIOUS_WEEK
        )
    return cohort_store.read(COHORT_SCHEMA)


def cohorts_of_configured_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample one week's cohorts for all configured sources, using per-source settings."""
    data = Dataset(spark, sf_dir)
    settings = data.table("source_settings")
    cohort_store = data.new_store("cohorts")
    run_weekly_all_sources(spark, data.event_path, settings, cohort_store.path, WEEK)
    return cohort_store.read(COHORT_SCHEMA)


def cohort_of_checked_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample normalized IDs from a source with mixed ID formats, quarantining invalid rows."""
    cohort_store = _build_validated_cohort(Dataset(spark, sf_dir))
    return cohort_store.read(
        StructType([*COHORT_SCHEMA, StructField("records", LongType())])
    )


def cohorts_after_reruns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store three weekly cohorts, then overwrite one twice and another with an empty sample."""
    data = Dataset(spark, sf_dir)
    cohort_store = data.new_store("cohorts")
    initial_runs = [(PREVIOUS_WEEK, 0.05), (WEEK, 0.2), (NEXT_WEEK, 0.05)]
    reruns = [(WEEK, 0.1), (WEEK, 0.1), (NEXT_WEEK, 0.0)]
    for window, fraction in initial_runs + reruns:
        draw = Draw(fraction)
        run_weekly(
            spark,
            data.event_path,
            SOURCE,
            cohort_store.path,
            window,
            draw,
            mode="replace",
        )
    return cohort_store.read(COHORT_SCHEMA)


def backfilled_cohorts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill cohorts for every source and week in the event history."""
    data = Dataset(spark, sf_dir)
    cohort_store = data.new_store("cohorts")
    run_weekly_backfill(spark, data.event_path, cohort_store.path)
    return cohort_store.read(COHORT_SCHEMA)


def weekly_request_outcomes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run a batch of weekly requests and return the outcome of each."""
    data = Dataset(spark, sf_dir)
    requests = data.table("weekly_requests")
    cohort_store = data.new_store("cohorts")
    return run_weekly_requests(spark, data.event_path, requests, cohort_store.path)


def stored_daily_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the daily job to store one day's records for the members of a stored cohort."""
    return _run_daily_stage(Dataset(spark, sf_dir), DAY, all_sources=False)


def stored_records_of_all_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the daily job to extract records from all sources for one source's cohort."""
    return _run_daily_stage(Dataset(spark, sf_dir), ALL_SOURCES_DAY, all_sources=True)


def records_of_checked_cohort(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the following week's records for a cohort of normalized IDs, matching any ID format."""
    data = Dataset(spark, sf_dir)
    cohort_store = _build_validated_cohort(data)
    record_store = data.new_store("records")
    job_args = (
        spark,
        data.event_path,
        MIXED_ID_FORMAT_SOURCE,
        cohort_store.path,
        record_store.path,
    )
    run_daily(*job_args, WEEK.end, NEXT_WEEK, any_spelling=True)
    return record_store.read(data.events.schema)


def backfilled_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill records for the full event history, using the cohort active on each day."""
    data = Dataset(spark, sf_dir)
    record_store = data.new_store("records")
    run_daily_backfill(spark, data.event_path, data.cohort_path, record_store.path)
    return record_store.read(data.events.withColumn("cohort_dt", col("dt")).schema)


def daily_request_outcomes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run a batch of daily requests and return the outcome of each."""
    data = Dataset(spark, sf_dir)
    requests = data.table("daily_requests")
    record_store = data.new_store("records")
    return run_daily_requests(
        spark, data.event_path, requests, data.cohort_path, record_store.path
    )


def days_after_late_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a week's daily row counts before and after merging late-arriving data twice."""
    data = Dataset(spark, sf_dir)
    record_store = data.new_store("records")
    schema = data.events.schema
    on_time = select_events(filter_valid_sources(data.events), NEXT_WEEK).filter(
        col("dt_log") <= col("dt")
    )
    record_store.write(
        keep_members(on_time, select_events(data.cohorts, WEEK.end), also_by=["src"])
    )
    initial_counts = (
        record_store.read(schema)
        .groupBy("src", "dt")
        .agg(count("*").alias("first_records"))
    )
    initial_counts = materialize(initial_counts, "first-load")

    for _ in range(2):
        run_late_merge(
            spark,
            data.event_path,
            data.cohort_path,
            record_store.path,
            WEEK.end,
            NEXT_WEEK,
        )

    return (
        record_store.read(schema)
        .groupBy("src", "dt")
        .agg(count("*").alias("records"), count_distinct("did").alias("ids"))
        .join(initial_counts, ["src", "dt"], "left")
        .fillna(0, "first_records")
        .withColumn("late_records", col("records") - col("first_records"))
        .select("src", "dt", "first_records", "late_records", "records", "ids")
    )


def records_of_weekly_cohort(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run both stages: store a weekly cohort, then its members' records for a later day."""
    return _run_both_stages(Dataset(spark, sf_dir), WEEK, DAY)


def records_from_store_root(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run both stages for two sources on one year of a store partitioned by delivery date."""
    data = Dataset(spark, sf_dir)
    year_path = data.event_store().folder((WEEK.end.year,))
    cohort_store = data.new_store("cohorts")
    record_store = data.new_store("records")
    for src in (SOURCE, TRIAL_SOURCE) if exists(spark, year_path) else ():
        job = CohortJob(spark, year_path, src, cohort_store.path, record_store.path)
        job.run_weekly(WEEK.start, WEEK.end)
        job.run_daily(WEEK.end, DAY)
    return record_store.read(data.events.schema)


def records_of_monthly_cohort(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run both stages on monthly windows: extract October's records for September's cohort."""
    september = DateRange("2018-09-01", "2018-09-30")
    october = DateRange("2018-10-01", "2018-10-31")
    return _run_both_stages(Dataset(spark, sf_dir), september, october)


def records_of_account_cohort(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run both stages keyed by account ID to track sampled users across all their devices."""
    return _run_both_stages(
        Dataset(spark, sf_dir), WEEK, NEXT_WEEK, fraction=0.2, id_col="account_id"
    )


def stored_two_window_pings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract a week's pings for IDs sampled from the previous week, in one run on a source folder."""
    data = Dataset(spark, sf_dir)
    source_folder = data.ping_store().folder((PING_SOURCE,))
    record_store = data.new_store("records")
    run_two_window(
        spark,
        source_folder,
        record_store.path,
        PREVIOUS_WEEK,
        WEEK,
        TWO_WINDOW_SAMPLING,
    )
    return record_store.read(data.pings.schema)


def member_registry(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the registry of all sampled IDs, loading cohorts out of order and replaying the last batch."""
    cohorts = Dataset(spark, sf_dir).cohorts
    registry = MemberRegistry(spark, create_scratch_folder(spark, "registry"))
    before_week = col("dt") < lit(NEXT_WEEK.start)
    after_week = col("dt") > lit(NEXT_WEEK.end)
    for date_filter in (
        before_week,
        after_week,
        in_date_range(NEXT_WEEK),
        in_date_range(NEXT_WEEK),
    ):
        registry.load(cohorts.filter(date_filter))
    return registry.read()


def cohorts_after_fraction_change(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Change a 10% sample to per-source fractions and report each cohort's size and record counts."""
    data = Dataset(spark, sf_dir)
    initial_draw = Draw(0.1)
    cohort_store = data.new_store("cohorts")
    record_store = data.new_store("records")
    run_weekly_backfill(spark, data.event_path, cohort_store.path, initial_draw)
    record_store.write(
        select_following_week_records(data.events, cohort_store.read(COHORT_SCHEMA))
    )
    settings = data.table("source_settings")
    store_paths = (cohort_store.path, record_store.path)
    return change_fractions(
        spark, data.event_path, settings, *store_paths, initial_draw.fraction
    )


def _build_validated_cohort(data: Dataset) -> Store:
    cohort_store = data.new_store("cohorts")
    quarantine_store = data.new_store("quarantine")
    job_args = (
        data.spark,
        data.event_path,
        MIXED_ID_FORMAT_SOURCE,
        cohort_store.path,
        quarantine_store.path,
    )
    run_weekly_checked(*job_args, WEEK, Draw(0.2))
    return cohort_store


def _run_daily_stage(data: Dataset, day: Day, all_sources: bool) -> DataFrame:
    cohort_store = data.cohort_store()
    record_store = data.new_store("records")
    job = CohortJob(
        data.spark, data.event_path, SOURCE, cohort_store.path, record_store.path
    )
    job.run_daily(WEEK.end, day, all_sources=all_sources)
    return record_store.read(data.events.schema)


def _run_both_stages(
    data: Dataset,
    window: DateRange,
    days: Day | DateRange,
    fraction: float = DEFAULT_FRACTION,
    id_col: str = DEFAULT_ID_COL,
) -> DataFrame:
    cohort_store = data.new_store("cohorts")
    record_store = data.new_store("records")
    job = CohortJob(
        data.spark,
        data.event_path,
        SOURCE,
        cohort_store.path,
        record_store.path,
        id_col=id_col,
    )
    job.run_weekly(window.start, window.end, fraction)
    job.run_daily(window.end, days)
    return record_store.read(data.events.schema)
