"""Copy an event store into a read-optimized layout, partitioned by source and event date."""

from __future__ import annotations

import logging

from pyspark.sql import SparkSession
from pyspark.sql.functions import ceil, coalesce, count, least, lit, unix_date

from idcohort.operators.joins import skew_safe_join
from idcohort.operators.selection import filter_valid_sources
from idcohort.params import DEFAULT_ID_COL, DEFAULT_MAX_FILES, WriteMode, check_positive
from idcohort.sources.events import read_events
from idcohort.sources.files import check_paths_disjoint
from idcohort.sources.scratch import staged
from idcohort.sources.store import Store

log = logging.getLogger(__name__)

# Sentinel epoch day for null dates, since null join keys never match.
_NULL_DATE_SENTINEL = -(2**31)


def run_relayout(
    spark: SparkSession,
    event_path: str,
    store_path: str,
    *,
    id_col: str = DEFAULT_ID_COL,
    mode: WriteMode = "append",
    max_files: int = DEFAULT_MAX_FILES,
    rows_per_file: int = 250_000,
) -> int:
    """Write all events to ``store_path``, partitioned by ``src`` and ``dt``, and return the row count.

    Each partition is counted first and gets one file per ``rows_per_file`` rows, up to ``max_files``.
    Large partitions are therefore written in parallel, and small ones avoid producing many small files.
    """
    check_paths_disjoint(spark, event_path, store_path)
    check_positive("max_files", max_files)
    check_positive("rows_per_file", rows_per_file)
    events = filter_valid_sources(read_events(spark, event_path, id_col=id_col))
    events = events.withColumn(
        "_day", coalesce(unix_date("dt"), lit(_NULL_DATE_SENTINEL))
    )
    partition_keys = ["src", "_day"]
    num_files = least(ceil(count("*") / rows_per_file), lit(max_files))
    with staged(
        events.groupBy(partition_keys).agg(num_files.alias("_files")), "folder-sizes"
    ) as file_counts:
        events_with_file_counts = skew_safe_join(
            events, file_counts, partition_keys
        ).drop("_day")
        rows_written = Store(spark, store_path).write(
            events_with_file_counts, mode, max_files="_files"
        )
    log.info("copied %d events to %s", rows_written, store_path)
    return rows_written
