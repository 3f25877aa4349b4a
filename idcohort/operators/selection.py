"""Filter events by source and date, and select their distinct IDs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from idcohort.functions.dates import date_literal, week_ending, in_date_range
from idcohort.params import DEFAULT_ID_COL, DateRange, Day, parse_day


def normalize_events(
    df: DataFrame, time_col: str, src_col: str | None = None
) -> DataFrame:
    """Derive ``dt`` and ``src`` from an event table's time and source columns."""
    events = df.withColumn("dt", col(time_col).cast("date"))
    return (
        events
        if src_col is None
        else events.withColumn("src", col(src_col).cast("string"))
    )


def select_events(
    events: DataFrame, days: Day | DateRange | None = None, src: str | None = None
) -> DataFrame:
    """Filter events by date and source. Passing None skips the corresponding filter."""
    if days is not None:
        events = events.filter(in_date_range(days))
    if src is not None:
        events = events.filter(col("src") == src)
    return events


def select_deliveries(
    events: DataFrame, deliveries: Day | DateRange | None
) -> DataFrame:
    """Filter events by delivery date (``dt_log``). Passing None skips the filter."""
    return (
        events
        if deliveries is None
        else events.filter(in_date_range(deliveries, "dt_log"))
    )


def filter_valid_sources(df: DataFrame) -> DataFrame:
    """Drop rows whose source is null or empty and so cannot name a partition directory."""
    return df.filter(col("src") != "")


def select_event_ids(events: DataFrame, id_col: str = DEFAULT_ID_COL) -> DataFrame:
    """Select the ID and source of each event, dropping null IDs as they cannot be tracked."""
    return events.select(id_col, "src").filter(col(id_col).isNotNull())


def select_distinct_ids(events: DataFrame, id_col: str = DEFAULT_ID_COL) -> DataFrame:
    """Return the distinct IDs per source."""
    return select_event_ids(events, id_col).distinct()


def with_cohort_date(ids: DataFrame, cohort_date: Day) -> DataFrame:
    """Set the ``dt`` partition column to the cohort date."""
    return ids.withColumn("dt", date_literal(parse_day(cohort_date)))


def select_candidates(
    events: DataFrame,
    window: DateRange,
    src: str | None = None,
    id_col: str = DEFAULT_ID_COL,
) -> DataFrame:
    """Return the sampling population: each source's IDs in ``window``, with its end as ``dt``."""
    return with_cohort_date(
        select_distinct_ids(select_events(events, window, src), id_col), window.end
    )


def select_ids_by_week(events: DataFrame, id_col: str = DEFAULT_ID_COL) -> DataFrame:
    """Select the ID, source and week-ending Saturday (as ``dt``), dropping null IDs and dates."""
    return events.dropna(subset=[id_col, "dt"]).select(
        id_col, "src", week_ending().alias("dt")
    )


def select_weekly_candidates(
    events: DataFrame, id_col: str = DEFAULT_ID_COL
) -> DataFrame:
    """Return the ``select_candidates`` population for every source and Sunday-to-Saturday week."""
    return select_ids_by_week(events, id_col).distinct()


def count_records_per_id(
    events: DataFrame, *group_cols: str, id_col: str = DEFAULT_ID_COL
) -> DataFrame:
    """Count rows per non-null ID and ``group_cols``, as ``records``.

    Partial aggregation runs before the shuffle, so each task emits few rows even for hot keys.
    """
    events_with_id = events.filter(col(id_col).isNotNull())
    return events_with_id.groupBy(id_col, *group_cols).agg(count("*").alias("records"))
