"""Multi-day extraction that can resume after an interruption at any point."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from datetime import date, timedelta
from functools import partial

from pyspark.sql import SparkSession

from idcohort.params import (
    DEFAULT_ID_COL,
    DateRange,
    Day,
    check_positive,
    check_source,
    parse_day,
)
from idcohort.plans.daily import run_daily
from idcohort.sources.cohorts import cohort_exists
from idcohort.sources.files import check_paths_disjoint
from idcohort.sources.ledger import DayLedger

log = logging.getLogger(__name__)


def run_daily_resumable(
    spark: SparkSession,
    event_path: str,
    src: str,
    cohort_path: str,
    record_path: str,
    cohort_date: Day,
    days: Day | DateRange,
    *,
    days_per_step: int = 1,
    on_stored: Callable[[date], None] | None = None,
    id_col: str = DEFAULT_ID_COL,
) -> int:
    """Run the daily job for the unfinished ``days`` and return the number of records written.

    Finished days are neither read nor written again. Existing output for unfinished days is
    overwritten. Days processed before their cohort existed are reprocessed once it does.

    Args:
        days_per_step: Maximum number of consecutive days per scan of the events. Larger batches
            mean fewer scans, but more work to redo after an interruption.
        on_stored: Callback invoked with each day once its records are written, e.g. for validation
            or notification. The day is marked finished only if the callback returns.
    """
    check_paths_disjoint(spark, event_path, cohort_path, record_path)
    check_source(src)
    check_positive("days_per_step", days_per_step)
    cohort_date = parse_day(cohort_date)
    has_cohort = cohort_exists(spark, cohort_path, src, cohort_date)
    ledger = DayLedger(spark, record_path, src, cohort_date, has_cohort)
    pending_days = [
        day for day in DateRange.of(days).days() if not ledger.is_finished(day)
    ]
    log.info("%d days of %s are left to extract", len(pending_days), days)

    extract = partial(
        run_daily, spark, event_path, src, cohort_path, record_path, cohort_date
    )
    rows_written = 0
    for batch in _batch_consecutive_days(pending_days, days_per_step):
        for day in batch:
            ledger.mark_started(day)
        rows_written += extract(
            DateRange(batch[0], batch[-1]), id_col=id_col, mode="replace"
        )
        for day in batch:
            if on_stored:
                on_stored(day)
            ledger.mark_finished(day)
    return rows_written


def _batch_consecutive_days(
    days: list[date], max_batch_size: int
) -> Iterator[list[date]]:
    """Split sorted days into batches of at most ``max_batch_size`` consecutive days."""
    batch: list[date] = []
    for day in days:
        if batch and (len(batch) == max_batch_size or day - batch[-1] > timedelta(1)):
            yield batch
            batch = []
        batch.append(day)
    if batch:
        yield batch
