"""Run the weekly and daily stages for one source with a shared configuration."""

from __future__ import annotations

from dataclasses import KW_ONLY, dataclass
from typing import Any

from pyspark.sql import SparkSession

from idcohort.params import (
    DEFAULT_FRACTION,
    DEFAULT_ID_COL,
    DEFAULT_MAX_FILES,
    DEFAULT_SEED,
    DateRange,
    Day,
    Draw,
    DrawMethod,
    WriteMode,
)
from idcohort.plans.daily import run_daily
from idcohort.plans.weekly import run_weekly


@dataclass(frozen=True)
class CohortJob:
    """Input path, output paths and sampling configuration for one source.

    The stages share only the cohort store, so they can run in separate Spark applications.
    """

    spark: SparkSession
    event_path: str
    src: str
    cohort_path: str
    record_path: str
    _: KW_ONLY
    id_col: str = DEFAULT_ID_COL
    seed: int = DEFAULT_SEED
    method: DrawMethod = "hash"
    mode: WriteMode = "append"
    max_files: int = DEFAULT_MAX_FILES

    def run_weekly(
        self, start: Day, end: Day, fraction: float = DEFAULT_FRACTION, **options: Any
    ) -> int:
        """Sample the IDs seen from ``start`` to ``end`` and write them as the cohort dated ``end``.

        The range can be any length, such as a month. Returns the cohort size. ``options``
        (``excluded`` and ``deliveries``) are forwarded to ``weekly.run_weekly``.
        """
        return run_weekly(
            self.spark,
            self.event_path,
            self.src,
            self.cohort_path,
            DateRange(start, end),
            Draw(fraction, self.seed, self.method),
            id_col=self.id_col,
            mode=self.mode,
            max_files=self.max_files,
            **options,
        )

    def run_daily(self, cohort_date: Day, days: Day | DateRange, **options: Any) -> int:
        """Write a stored cohort's records for a day or date range and return the row count.

        ``options`` (``all_sources``, ``any_spelling`` and ``deliveries``) are forwarded to
        ``daily.run_daily``.
        """
        return run_daily(
            self.spark,
            self.event_path,
            self.src,
            self.cohort_path,
            self.record_path,
            cohort_date,
            days,
            id_col=self.id_col,
            mode=self.mode,
            **options,
        )
