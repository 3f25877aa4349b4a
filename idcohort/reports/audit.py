"""Reconcile a stored extract against its expected records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from idcohort.operators.copies import count_copies
from idcohort.operators.extraction import keep_members
from idcohort.operators.selection import select_events
from idcohort.params import DateRange, Day


def audit_records(
    stored: DataFrame,
    events: DataFrame,
    cohorts: DataFrame,
    cohort_date: Day,
    days: Day | DateRange,
) -> DataFrame:
    """Count the ``expected``, ``stored``, ``missing`` and ``surplus`` rows per source and day.

    Expected rows are the records in ``days`` whose ID is in their source's cohort for ``cohort_date``.
    Full rows are compared, including duplicates, so a missing row and a duplicate do not cancel out.
    """
    cohort = select_events(cohorts, cohort_date)
    expected = keep_members(select_events(events, days), cohort, also_by=["src"])
    row_counts = count_copies(expected, select_events(stored, days))
    count_diff = col("expected") - col("stored")
    return row_counts.groupBy("row.src", "row.dt").agg(
        F.sum("expected").alias("expected"),
        F.sum("stored").alias("stored"),
        F.sum(greatest(count_diff, lit(0))).alias("missing"),
        F.sum(greatest(-count_diff, lit(0))).alias("surplus"),
    )
