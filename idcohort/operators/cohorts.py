"""Views of a cohort table, and helpers for joining events to cohorts.

A cohort is identified by ``src`` and ``dt``. Its members are its distinct non-null IDs, so it may
be empty. Outputs name the cohort date ``cohort_dt`` to distinguish it from an event's ``dt``.

Events are joined to cohorts in two steps: the small cohort calendar assigns each event to a
cohort, and then a plain equi-join checks membership. A range join on ID and date would instead
compare each event with every cohort its ID has ever belonged to.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    date_add,
    explode,
    get,
    isnotnull,
    lit,
    log2,
    sequence,
    sort_array,
    when,
)

from idcohort.functions.counting import sum_if
from idcohort.functions.dates import date_literal
from idcohort.operators.joins import (
    TableSize,
    choose_join_strategy,
    size_aggregates,
    skew_safe_join,
)
from idcohort.operators.roster import IdLookup
from idcohort.params import DEFAULT_ID_COL
from idcohort.sources.scratch import materialize

COHORT_KEYS = ["src", "cohort_dt"]

# The ID comes first because Spark sorts fastest when the leading key has high cardinality.
MEMBER_KEYS = [DEFAULT_ID_COL, *COHORT_KEYS]

# Day offsets relative to the cohort date.
SAMPLING_WEEK_OFFSETS = range(-6, 1)
FOLLOWING_WEEK_OFFSETS = range(1, 8)


def select_cohort_rows(cohorts: DataFrame, id_col: str = DEFAULT_ID_COL) -> DataFrame:
    """Select the ID, ``src`` and ``cohort_dt``, keeping duplicate and null IDs."""
    return cohorts.select(id_col, "src", col("dt").alias("cohort_dt"))


def members(cohorts: DataFrame, id_col: str = DEFAULT_ID_COL) -> DataFrame:
    """Return one row per cohort and member."""
    return select_cohort_rows(cohorts, id_col).dropna().distinct()


def build_member_roster(
    cohorts: DataFrame, id_col: str = DEFAULT_ID_COL, size: TableSize | None = None
) -> IdLookup:
    """Build a cohort membership lookup for events that have a ``cohort_dt`` column."""
    return IdLookup(
        select_cohort_rows(cohorts, id_col), id_col, also_by=COHORT_KEYS, size=size
    )


def count_cohort_members(cohorts: DataFrame, id_col: str = DEFAULT_ID_COL) -> DataFrame:
    """Count the ``members`` of each non-empty cohort."""
    return (
        members(cohorts, id_col).groupBy(COHORT_KEYS).agg(count("*").alias("members"))
    )


def explode_cohort_days(cohorts: DataFrame, offsets: range) -> DataFrame:
    """Return one row per cohort and day offset, with ``dt`` set to the cohort date plus the offset."""
    offset_array = sequence(lit(offsets[0]), lit(offsets[-1]), lit(offsets.step))
    return (
        cohorts.select("src", col("dt").alias("cohort_dt"))
        .distinct()
        .withColumn("offset", explode(offset_array))
        .select(*COHORT_KEYS, date_add("cohort_dt", "offset").alias("dt"))
    )


def join_cohort_dates(
    events: DataFrame, cohorts: DataFrame, offsets: range
) -> DataFrame:
    """Join each event to every cohort of its source where ``dt - cohort_dt`` is in ``offsets``.

    Adds ``cohort_dt``. Does not check whether the event's ID is a member.
    """
    return skew_safe_join(events, explode_cohort_days(cohorts, offsets), ["src", "dt"])


class CohortCalendar:
    """Each source's sorted cohort dates, computed and measured once.

    If ``id_col`` is given, the same scan computes the ``size`` of the full membership lookup.
    """

    def __init__(self, cohorts: DataFrame, id_col: str | None = None) -> None:
        dates = sort_array(collect_set("dt")).alias("_dates")
        if id_col is None:
            self._dates = materialize(cohorts.groupBy("src").agg(dates), "calendar")
            self.size = None
        else:
            self._dates, self.size = _compute_calendar_and_size(cohorts, dates, id_col)
        self._join = choose_join_strategy(self._dates)

    def with_cohort_in_force(self, events: DataFrame) -> DataFrame:
        """Add ``cohort_dt``, the date of the source's latest cohort before the event date.

        Events with no earlier cohort are dropped. The date is found by binary search.
        """

        def advance_index(index: Column, bit: Column) -> Column:
            next_index = index + call_function("shiftleft", lit(1), bit)
            return when(get("_dates", next_index) < col("dt"), next_index).otherwise(
                index
            )

        bits = sequence(log2(F.size("_dates")).cast("int"), lit(0))
        calendars = self._dates.withColumn("_bits", bits)
        joined = self._join(events, calendars, ["src"], "inner")
        eligible_events = joined.filter(col("dt") > get("_dates", 0))
        latest_date = get("_dates", aggregate("_bits", lit(0), advance_index))
        # A nullable date would make Spark repeat the search for a null check before each join.
        cohort_date = coalesce(latest_date, date_literal(date.min))
        return eligible_events.withColumn("cohort_dt", cohort_date).drop(
            "_dates", "_bits"
        )


class CohortHistory:
    """A cohort table's ``calendar`` and membership lookup (``roster``), reusable across extractions."""

    def __init__(self, cohorts: DataFrame, id_col: str = DEFAULT_ID_COL) -> None:
        self.calendar = CohortCalendar(cohorts, id_col)
        self.roster = build_member_roster(cohorts, id_col, self.calendar.size)


def with_cohort_in_force(
    events: DataFrame, cohorts: DataFrame | CohortCalendar
) -> DataFrame:
    """Apply ``CohortCalendar.with_cohort_in_force`` using a cohort table or a prebuilt calendar."""
    calendar = (
        cohorts if isinstance(cohorts, CohortCalendar) else CohortCalendar(cohorts)
    )
    return calendar.with_cohort_in_force(events)


def filter_referenced_cohorts(df: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Keep the cohorts that ``df`` references by ``src`` and ``cohort_dt``, pruning other partitions."""
    cohort_keys = df.select("src", col("cohort_dt").cast("string")).distinct().collect()
    sources, days = ({key[i] for key in cohort_keys} for i in (0, 1))
    partition_filter = col("src").isin(sources) & col("dt").isin(
        [lit(d).cast("date") for d in days]
    )
    exact_filter = concat_ws(" ", "dt", "src").isin(
        [f"{day} {src}" for src, day in cohort_keys]
    )
    return cohorts.filter(partition_filter & exact_filter)


def find_days_without_cohort(events: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Count the ``records`` of each ``src`` and ``dt`` that has no earlier cohort."""
    daily_counts = (
        events.dropna(subset="dt").groupBy("src", "dt").agg(count("*").alias("records"))
    )
    first_cohorts = cohorts.groupBy("src").agg(F.min("dt").alias("first_cohort"))
    no_earlier_cohort = col("dt") <= coalesce("first_cohort", "dt")
    return (
        daily_counts.join(first_cohorts, "src", "left")
        .filter(no_earlier_cohort)
        .drop("first_cohort")
    )


def _compute_calendar_and_size(
    cohorts: DataFrame, dates: Column, id_col: str
) -> tuple[DataFrame, TableSize]:
    """Compute the calendar and membership lookup size. Null IDs count only toward the calendar."""
    groups = cohorts.groupBy("src", "dt", isnotnull(id_col).alias("has_id"))
    sizes = groups.agg(*size_aggregates(cohorts.select(id_col, "src", "dt")))
    source_totals = [
        sum_if(col("has_id"), name).alias(name) for name in TableSize._fields
    ]
    totals = [coalesce(F.sum(name), lit(0)).alias(name) for name in TableSize._fields]
    observation = Observation()
    sources = (
        sizes.groupBy("src").agg(dates, *source_totals).observe(observation, *totals)
    )
    return materialize(sources.drop(*TableSize._fields), "calendar"), TableSize(
        **observation.get
    )
