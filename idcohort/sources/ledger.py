"""Persistent per-day completion markers for a record store."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import SparkSession

from idcohort.sources.files import join_path, partition_name, read_text, write_text


@dataclass(frozen=True)
class DayLedger:
    """Tracks a source's completed days, with one marker file per day naming the cohort used.

    Markers are stored in a subfolder of the record store that Parquet readers skip. Data files
    cannot serve as markers: a completed day may have none, and an incomplete day may have some.

    A day completed while its cohort was missing is treated as incomplete once the cohort exists.
    """

    spark: SparkSession
    record_path: str
    src: str
    cohort_date: date
    cohort_exists: bool = True

    def is_finished(self, day: date) -> bool:
        """Return whether the day's latest extraction completed and used this cohort."""
        marker_text = read_text(self.spark, self._marker(day))
        return marker_text in (self.cohort_date.isoformat(), self._note)

    def mark_started(self, day: date) -> None:
        """Invalidate any existing completion marker before the day's records change."""
        write_text(self.spark, self._marker(day), "started")

    def mark_finished(self, day: date) -> None:
        """Mark the day's records as fully written."""
        write_text(self.spark, self._marker(day), self._note)

    @property
    def _note(self) -> str:
        return self.cohort_date.isoformat() + ("" if self.cohort_exists else " absent")

    def _marker(self, day: date) -> str:
        src_partition = partition_name("src", self.src)
        return join_path(self.record_path, "_ledger", src_partition, day.isoformat())
