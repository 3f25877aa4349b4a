"""Predefined queries that run the streaming jobs on the standard tables.

Each replays a full table out of order, restarts the job partway, and returns the stored output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from idcohort.dataset import (
    COHORT_SCHEMA,
    NEXT_WEEK,
    PREVIOUS_WEEK,
    TWO_WINDOW_SAMPLING,
    WEEK,
    Dataset,
)
from idcohort.operators.cohorts import CohortHistory
from idcohort.sources.scratch import create_scratch_folder
from idcohort.streaming.monitoring import DailyCounts, LastSeen
from idcohort.streaming.replay import StreamJob, replay
from idcohort.streaming.sampling import start_daily_records, start_weekly_ids
from idcohort.streaming.two_window import TwoWindowStream

_KEY_COLUMNS = ["did", "src", "dt", "dt_log"]


def streamed_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the daily extraction as a stream, using the cohort in effect on each event's date."""
    dataset = Dataset(spark, sf_dir)
    store = dataset.new_store("records")
    history = CohortHistory(dataset.cohorts)
    _run_stream_job(
        partial(start_daily_records, cohorts=history, record_path=store.path),
        dataset.events,
    )
    return store.read(dataset.events.schema)


def streamed_cohorts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build weekly cohorts incrementally from a stream of pings."""
    dataset = Dataset(spark, sf_dir)
    store = dataset.new_store("cohorts")
    _run_stream_job(
        partial(start_weekly_ids, cohort_path=store.path),
        dataset.pings.select(_KEY_COLUMNS),
    )
    return store.read(COHORT_SCHEMA)


def streamed_two_window_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run two-window sampling with most records arriving before the week that qualifies their IDs."""
    dataset = Dataset(spark, sf_dir)
    record_path = create_scratch_folder(spark, "records")
    sampling = TWO_WINDOW_SAMPLING
    job = TwoWindowStream(
        record_path, PREVIOUS_WEEK, WEEK, sampling.fraction, sampling.seed
    )
    _run_stream_job(job.start, dataset.events)
    return job.read(spark, dataset.events.schema)


def live_daily_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the live table of sampled volume per source and day."""
    dataset = Dataset(spark, sf_dir)
    table = DailyCounts(dataset.cohorts, create_scratch_folder(spark, "daily-counts"))
    _run_stream_job(table.start, dataset.events.select(*_KEY_COLUMNS, "price"))
    return table.read()


def live_last_seen(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the live table of each sampled ID's last-seen time and source."""
    dataset = Dataset(spark, sf_dir)
    table = LastSeen(dataset.cohorts, create_scratch_folder(spark, "last-seen"))
    _run_stream_job(table.start, dataset.events.select(*_KEY_COLUMNS, "ts"))
    return table.read()


def _run_stream_job(job: StreamJob, df: DataFrame) -> None:
    delivery_date = col("dt_log")
    is_oldest = delivery_date <= lit(PREVIOUS_WEEK.end)
    is_newest = delivery_date > lit(NEXT_WEEK.end)
    work_path = create_scratch_folder(df.sparkSession, "stream")
    replay(job, [df.filter(~is_oldest & ~is_newest), df.filter(is_newest)], work_path)
    replay(job, [df.filter(is_oldest)], work_path)
