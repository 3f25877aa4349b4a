"""Sampling and extraction in a single run, for ad hoc samples that need no stored cohort."""

from __future__ import annotations

import logging

from pyspark.sql import SparkSession

from idcohort.operators.sampling import sample_records
from idcohort.operators.selection import select_events, filter_valid_sources
from idcohort.params import (
    DEFAULT_DRAW,
    DEFAULT_ID_COL,
    DEFAULT_MAX_FILES,
    DateRange,
    Draw,
    WriteMode,
)
from idcohort.sources.events import read_events, read_source_folder
from idcohort.sources.files import check_paths_disjoint
from idcohort.sources.store import Store

log = logging.getLogger(__name__)


def run_two_window(
    spark: SparkSession,
    event_path: str,
    record_path: str,
    id_window: DateRange,
    record_window: DateRange,
    draw: Draw = DEFAULT_DRAW,
    *,
    id_col: str = DEFAULT_ID_COL,
    mode: WriteMode = "append",
    max_files: int | None = DEFAULT_MAX_FILES,
) -> int:
    """Sample IDs from ``id_window`` and write all their records from ``record_window``.

    ``event_path`` is a store root or one ``src=`` partition folder. Returns the number of rows written.
    """
    check_paths_disjoint(spark, event_path, record_path)
    reader = read_source_folder if "/src=" in event_path else read_events
    bounds = [id_window.start, id_window.end, record_window.start, record_window.end]
    events = reader(
        spark, event_path, id_col=id_col, days=DateRange(min(bounds), max(bounds))
    )
    records = filter_valid_sources(
        sample_records(events, id_window, record_window, draw, id_col)
    )
    partitions = filter_valid_sources(select_events(events, record_window))
    rows_written = Store(spark, record_path).write(
        records, mode, max_files=max_files, covers=partitions
    )
    log.info("stored %d records of %s in %s", rows_written, record_window, record_path)
    return rows_written
