"""The weekly stage: sample IDs and store them as a cohort dated with the window's last day.

See ``Store.write`` for ``mode`` and ``max_files``. In ``replace`` mode, a run overwrites its cohort
partition even if the sample is empty, so reruns are idempotent. ``excluded`` lists IDs that must
not enter a cohort, such as test devices.
"""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count

from idcohort.functions.device_ids import normalize_id, rejection_reason
from idcohort.functions.draw import is_sampled
from idcohort.operators.joins import skew_safe_join
from idcohort.operators.sampling import (
    sample_population,
    sample_ids,
    sample_weekly,
    exclude_ids,
)
from idcohort.operators.selection import (
    select_ids_by_week,
    select_event_ids,
    count_records_per_id,
    filter_valid_sources,
    with_cohort_date,
)
from idcohort.params import (
    DEFAULT_DRAW,
    DEFAULT_ID_COL,
    DEFAULT_MAX_FILES,
    DateRange,
    Draw,
    WriteMode,
    check_positive,
    check_source,
)
from idcohort.plans.reporting import PartialRun, report_skipped
from idcohort.plans.validation import check_settings, is_ok
from idcohort.sources.events import read_events, read_source_folder, split_source_folder
from idcohort.sources.files import check_paths_disjoint
from idcohort.sources.store import Store

log = logging.getLogger(__name__)

DEFAULT_FOLDER_DRAW = Draw(fraction=0.1)


class ValidatedRun(NamedTuple):
    """Row counts from a run with ID validation."""

    usable_rows: int
    quarantined_rows: int
    ids_stored: int


def run_weekly(
    spark: SparkSession,
    event_path: str,
    src: str,
    cohort_path: str,
    window: DateRange,
    draw: Draw = DEFAULT_DRAW,
    *,
    excluded: DataFrame | None = None,
    deliveries: DateRange | None = None,
    id_col: str = DEFAULT_ID_COL,
    mode: WriteMode = "append",
    max_files: int = DEFAULT_MAX_FILES,
) -> int:
    """Sample and store the cohort for one source, and return its size.

    ``deliveries`` restricts the run to a range of delivery dates, as in ``run_daily``.
    """
    check_paths_disjoint(spark, event_path, cohort_path)
    check_source(src)
    events = read_events(
        spark, event_path, src, id_col, days=window, deliveries=deliveries
    )
    cohort = exclude_ids(
        sample_ids(events, window, draw, id_col=id_col), excluded, id_col
    )
    return _store_cohort(cohort, cohort_path, src, window, mode, max_files)


def run_weekly_on_folder(
    spark: SparkSession,
    source_folder: str,
    cohort_path: str,
    window: DateRange,
    draw: Draw = DEFAULT_FOLDER_DRAW,
    *,
    id_col: str = DEFAULT_ID_COL,
    mode: WriteMode = "append",
    max_files: int = DEFAULT_MAX_FILES,
) -> int:
    """Sample and store the cohort for one ``src=`` partition folder, and return its size."""
    check_paths_disjoint(spark, source_folder, cohort_path)
    _, src = split_source_folder(source_folder)
    events = read_source_folder(spark, source_folder, id_col, days=window)
    cohort = sample_ids(events, window, draw, id_col=id_col)
    return _store_cohort(cohort, cohort_path, src, window, mode, max_files)


def run_weekly_checked(
    spark: SparkSession,
    event_path: str,
    src: str,
    cohort_path: str,
    quarantine_path: str,
    window: DateRange,
    draw: Draw = DEFAULT_DRAW,
    *,
    id_col: str = DEFAULT_ID_COL,
    mode: WriteMode = "append",
    max_files: int = DEFAULT_MAX_FILES,
) -> ValidatedRun:
    """Sample from normalized device IDs and quarantine rows without a valid device ID.

    Otherwise, a device with two ID formats has two chances of being sampled, and a placeholder ID can
    pull a tenth of all records into the sample. The cohort also stores each ID's number of ``records``.
    Quarantined rows are unchanged except for an added ``reason`` column.
    """
    check_paths_disjoint(spark, event_path, cohort_path, quarantine_path)
    check_source(src)
    check_positive("max_files", max_files)
    events = read_events(spark, event_path, src, id_col, days=window)
    reason = rejection_reason(id_col)

    observation = Observation()
    observed_events = events.observe(observation, count("*").alias("rows"))
    invalid_events = observed_events.filter(reason.isNotNull()).withColumn(
        "reason", reason
    )
    partitions = [(src, day) for day in window.days()]
    quarantined_count = Store(spark, quarantine_path).write(
        invalid_events, mode, covers=partitions
    )
    # Spark prunes empty stages from the plan along with their observations, so fall back to count().
    valid_count = (
        observation.get["rows"] - quarantined_count
        if quarantined_count
        else events.count()
    )
    log.info(
        "%d rows are usable, %d went to %s",
        valid_count,
        quarantined_count,
        quarantine_path,
    )

    valid_events = events.filter(reason.isNull()).withColumn(
        id_col, normalize_id(id_col)
    )
    population = with_cohort_date(
        count_records_per_id(valid_events, "src", id_col=id_col), window.end
    )
    cohort = sample_population(population, draw, id_col)
    rows_written = _store_cohort(cohort, cohort_path, src, window, mode, max_files)
    return ValidatedRun(valid_count, quarantined_count, rows_written)


def run_weekly_all_sources(
    spark: SparkSession,
    event_path: str,
    settings: DataFrame,
    cohort_path: str,
    window: DateRange,
    *,
    id_col: str = DEFAULT_ID_COL,
    mode: WriteMode = "append",
) -> PartialRun:
    """Sample and store cohorts for all configured sources in one pass over the events.

    ``settings`` has one row per ``src``, with ``frac``, ``salt`` and ``num_files``, where null
    means the default. Sources with invalid or missing settings are skipped and listed, with the
    reason as ``status``, in a report stored alongside the cohorts.
    """
    check_paths_disjoint(spark, event_path, cohort_path)
    events = read_events(spark, event_path, id_col=id_col, days=window)
    validated = check_settings(settings)
    valid_settings = validated.filter(is_ok()).drop("status")

    sampled_ids = (
        skew_safe_join(select_event_ids(events, id_col), valid_settings, ["src"])
        .filter(is_sampled(id_col, col("frac"), col("salt")))
        .select(id_col, "src", "num_files")
        .distinct()
    )
    cohorts = with_cohort_date(sampled_ids, window.end)
    partitions = with_cohort_date(valid_settings, window.end)
    rows_written = Store(spark, cohort_path).write(
        cohorts, mode, max_files="num_files", covers=partitions
    )
    log.info("stored %d IDs of all configured sources in %s", rows_written, cohort_path)

    sources = validated.join(events.select("src").distinct(), "src", "full")
    skipped = (
        sources.select("src", "status").fillna("no_settings", "status").filter(~is_ok())
    )
    return report_skipped("sources", skipped, cohort_path, rows_written)


def run_weekly_backfill(
    spark: SparkSession,
    event_path: str,
    cohort_path: str,
    draw: Draw = DEFAULT_DRAW,
    *,
    excluded: DataFrame | None = None,
    id_col: str = DEFAULT_ID_COL,
    mode: WriteMode = "append",
    max_files: int = DEFAULT_MAX_FILES,
) -> int:
    """Sample and store cohorts for every source and Sunday-to-Saturday week in one pass."""
    check_paths_disjoint(spark, event_path, cohort_path)
    events = filter_valid_sources(read_events(spark, event_path, id_col=id_col))
    cohorts = exclude_ids(sample_weekly(events, draw, id_col), excluded, id_col)
    partitions = select_ids_by_week(events, id_col)
    rows_written = Store(spark, cohort_path).write(
        cohorts, mode, max_files=max_files, covers=partitions
    )
    log.info("stored %d IDs of all sources and weeks in %s", rows_written, cohort_path)
    return rows_written


def _store_cohort(
    cohort: DataFrame,
    path: str,
    src: str,
    window: DateRange,
    mode: WriteMode,
    max_files: int,
) -> int:
    store = Store(cohort.sparkSession, path)
    partitions = [(src, window.end)]
    rows_written = store.write(
        cohort, mode, max_files=max_files, few_partitions=True, covers=partitions
    )
    log.info(
        "stored %d IDs of %r, drawn from %s, in %s", rows_written, src, window, path
    )
    return rows_written
