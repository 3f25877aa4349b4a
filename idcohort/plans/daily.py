"""Daily stage: extract and write the records for members of stored cohorts.

See ``Store.write`` for ``mode``. With ``replace``, a run overwrites its date partitions even when
it finds no records, so reruns are idempotent.
"""

from __future__ import annotations

import logging
from itertools import product

from pyspark.sql import SparkSession

from idcohort.operators.cohorts import (
    find_days_without_cohort,
    build_member_roster,
    with_cohort_in_force,
)
from idcohort.operators.extraction import keep_members, keep_members_in_any_spelling
from idcohort.operators.selection import filter_valid_sources
from idcohort.params import (
    DEFAULT_ID_COL,
    DateRange,
    Day,
    WriteMode,
    check_source,
    parse_day,
)
from idcohort.plans.reporting import PartialRun, report_skipped
from idcohort.sources.cohorts import read_cohort, read_cohorts
from idcohort.sources.events import read_events
from idcohort.sources.files import check_paths_disjoint
from idcohort.sources.store import Store

log = logging.getLogger(__name__)


def run_daily(
    spark: SparkSession,
    event_path: str,
    src: str,
    cohort_path: str,
    record_path: str,
    cohort_date: Day,
    days: Day | DateRange,
    *,
    all_sources: bool = False,
    any_spelling: bool = False,
    deliveries: Day | DateRange | None = None,
    id_col: str = DEFAULT_ID_COL,
    mode: WriteMode = "append",
) -> int:
    """Write one cohort's records for a day or date range and return the row count.

    The cohort is identified by ``src`` and ``cohort_date``.

    Args:
        all_sources: Extract the members' records from all sources instead of only ``src``.
        any_spelling: Ignore case and padding when matching device IDs. Required for cohorts
            written by ``run_weekly_checked``.
        deliveries: Read only these delivery dates (``dt_log``). If omitted, a store partitioned by
            delivery date is scanned in full, since any partition may hold a given day's events.
    """
    check_paths_disjoint(spark, event_path, cohort_path, record_path)
    check_source(src)
    cohort_date = parse_day(cohort_date)
    days = DateRange.of(days)
    src_filter = None if all_sources else src
    events = read_events(
        spark, event_path, src_filter, id_col, days=days, deliveries=deliveries
    )
    cohort = read_cohort(spark, cohort_path, src, cohort_date, events.schema[id_col])
    filter_members = keep_members_in_any_spelling if any_spelling else keep_members
    records = filter_members(filter_valid_sources(events), cohort, id_col)

    store = Store(spark, record_path)
    target_partitions = product(store.sources() if all_sources else [src], days.days())
    rows_written = store.write(records, mode, covers=target_partitions)
    if not rows_written and cohort.isEmpty():
        log.warning("%s holds no cohort of %r dated %s", cohort_path, src, cohort_date)
    log.info("stored %d records of %s in %s", rows_written, days, record_path)
    return rows_written


def run_daily_backfill(
    spark: SparkSession,
    event_path: str,
    cohort_path: str,
    record_path: str,
    *,
    id_col: str = DEFAULT_ID_COL,
    mode: WriteMode = "append",
) -> PartialRun:
    """Backfill all sources and days in one pass, using the latest cohort preceding each day.

    Records include that cohort's date as ``cohort_dt``. Days with no earlier cohort are skipped
    and listed, with their record counts, in a report written alongside the records.
    """
    check_paths_disjoint(spark, event_path, cohort_path, record_path)
    events = filter_valid_sources(read_events(spark, event_path, id_col=id_col))
    cohorts = read_cohorts(spark, cohort_path, events.schema[id_col])
    events_with_cohort_dt = with_cohort_in_force(events, cohorts)
    records = build_member_roster(cohorts, id_col).keep(events_with_cohort_dt)
    rows_written = Store(spark, record_path).write(
        records, mode, covers=events_with_cohort_dt
    )
    log.info(
        "stored %d records of all sources and days in %s", rows_written, record_path
    )

    skipped_days = find_days_without_cohort(events, cohorts)
    return report_skipped(
        "days without an earlier cohort", skipped_days, record_path, rows_written
    )
