"""Extract the records of cohort members, leaving all event columns unchanged."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from idcohort.functions.device_ids import normalize_id
from idcohort.operators.cohorts import CohortHistory, with_cohort_in_force
from idcohort.operators.copies import repeat_rows
from idcohort.operators.joins import choose_join_strategy
from idcohort.operators.roster import IdLookup
from idcohort.operators.selection import select_events
from idcohort.params import DEFAULT_ID_COL, DateRange, Day


def keep_members(
    events: DataFrame,
    cohort: DataFrame,
    id_col: str = DEFAULT_ID_COL,
    *,
    also_by: Sequence[str] = (),
) -> DataFrame:
    """Semi-join events to the cohort on the ID and any ``also_by`` columns.

    Duplicate IDs in the cohort do not add rows.
    """
    return IdLookup(cohort, id_col, also_by=also_by).keep(events)


def keep_members_in_any_spelling(
    events: DataFrame, cohort: DataFrame, id_col: str = DEFAULT_ID_COL
) -> DataFrame:
    """Keep the events whose device ID is in the cohort, ignoring case and padding."""
    normalized_id = normalize_id(id_col).alias("_standard_id")
    lookup = IdLookup(cohort.select(normalized_id), "_standard_id")
    return lookup.keep(events.select("*", normalized_id)).drop("_standard_id")


def extract_records(
    events: DataFrame,
    cohort: DataFrame,
    days: Day | DateRange,
    src: str | None = None,
    id_col: str = DEFAULT_ID_COL,
) -> DataFrame:
    """Return the members' records for a day or date range, from ``src`` (default: all sources)."""
    return keep_members(select_events(events, days, src), cohort, id_col)


def extract_history(
    events: DataFrame, cohorts: DataFrame | CohortHistory, id_col: str = DEFAULT_ID_COL
) -> DataFrame:
    """Return records whose ID is in their source's latest earlier cohort, adding its ``cohort_dt``.

    A ``CohortHistory`` uses the ID column it was built with, and ``id_col`` is ignored.
    """
    history = (
        cohorts
        if isinstance(cohorts, CohortHistory)
        else CohortHistory(cohorts, id_col)
    )
    return history.roster.keep(with_cohort_in_force(events, history.calendar))


def extract_from_stores(
    stores: Mapping[str, DataFrame],
    cohort: DataFrame,
    days: Day | DateRange,
    id_col: str = DEFAULT_ID_COL,
) -> DataFrame:
    """Return the members' records from the union of several event tables.

    ``origin`` holds the table name. Columns missing from a table are filled with nulls.
    """
    tagged = [
        events.select(lit(name).alias("origin"), "*") for name, events in stores.items()
    ]
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged
    )
    return extract_records(combined, cohort, days, id_col=id_col)


def join_cohort_rows(
    events: DataFrame, cohort: DataFrame, id_col: str = DEFAULT_ID_COL
) -> DataFrame:
    """Inner join on the ID, returning each event once per matching cohort row.

    This reproduces extracts made from a cohort that was written twice. Cohort rows are counted
    per ID first, so duplicates increase the size of the output but not of the join.
    """
    cohort_ids = cohort.select(id_col, lit(1).alias("_listings"))
    counts = cohort_ids.groupBy(id_col).agg(F.sum("_listings").alias("_listings"))
    return repeat_rows(
        choose_join_strategy(cohort_ids)(events, counts, [id_col], "inner"), "_listings"
    )
