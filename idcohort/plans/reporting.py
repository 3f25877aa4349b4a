"""Job result reporting and logging."""

from __future__ import annotations

import logging
from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.sql import DataFrame

from idcohort.sources.files import ManagedFolder, join_path

log = logging.getLogger(__name__)


class PartialRun(NamedTuple):
    """The result of a job that skips inputs it cannot process."""

    rows_written: int
    skipped: DataFrame
    report_path: str


def report_skipped(
    item_label: str, skipped: DataFrame, store_path: str, rows_written: int
) -> PartialRun:
    """Write ``skipped`` to a new folder under the store's ``_skipped`` and log its row count."""
    spark = skipped.sparkSession
    timestamp = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%SZ}"
    report_path = ManagedFolder(
        spark, join_path(store_path, "_skipped"), timestamp
    ).path
    skipped.write.mode("append").parquet(report_path)
    report = spark.read.schema(skipped.schema).parquet(report_path)
    if skipped_count := report.count():
        log.warning(
            "skipped %d %s; they are listed in %s",
            skipped_count,
            item_label,
            report_path,
        )
    return PartialRun(rows_written, report, report_path)
