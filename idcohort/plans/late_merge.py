"""Merge late-arriving records into date partitions that were already extracted."""

from __future__ import annotations

import logging
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from idcohort.operators.copies import find_missing_copies
from idcohort.operators.extraction import keep_members
from idcohort.operators.selection import (
    select_deliveries,
    select_events,
    filter_valid_sources,
)
from idcohort.params import DEFAULT_ID_COL, DateRange, Day
from idcohort.sources.cohorts import read_cohorts
from idcohort.sources.events import read_events, require_columns
from idcohort.sources.files import check_paths_disjoint
from idcohort.sources.store import Store

log = logging.getLogger(__name__)


def run_late_merge(
    spark: SparkSession,
    event_path: str,
    cohort_path: str,
    record_path: str,
    cohort_date: Day,
    days: Day | DateRange,
    *,
    deliveries: Day | DateRange | None = None,
    id_col: str = DEFAULT_ID_COL,
) -> int:
    """Append the records for ``days`` that arrived after their event date and are not yet stored.

    Each source is extracted with its own cohort for ``cohort_date``. ``deliveries`` limits the run
    to specific delivery dates (``dt_log``), such as those since the last run.

    Rows have no unique key, so full rows are compared and duplicates are preserved: a row delivered
    three times and stored once is appended twice. The job is append-only and idempotent, and a
    rerun after an interruption appends the remaining rows. Returns the number of rows written.
    """
    check_paths_disjoint(spark, event_path, cohort_path, record_path)
    events = filter_valid_sources(
        read_events(spark, event_path, id_col=id_col, days=days)
    )
    require_columns(events, ["dt_log"], f"the event store {event_path}")
    cohorts = select_events(
        read_cohorts(spark, cohort_path, events.schema[id_col]), cohort_date
    )
    late_events = _select_late_arrivals(events, deliveries)
    expected_records = keep_members(late_events, cohorts, id_col, also_by=["src"])

    store = Store(spark, record_path)
    partition_records = store.read(
        expected_records.schema, product(store.sources(), DateRange.of(days).days())
    )
    existing_records = _select_late_arrivals(partition_records, deliveries)
    rows_written = store.write(
        expected_records
        if existing_records.isEmpty()
        else find_missing_copies(expected_records, existing_records)
    )
    log.info("added %d late records of %s to %s", rows_written, days, record_path)
    return rows_written


def _select_late_arrivals(
    df: DataFrame, deliveries: Day | DateRange | None
) -> DataFrame:
    return select_deliveries(df, deliveries).filter(col("dt_log") > col("dt"))
