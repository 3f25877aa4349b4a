"""Sample a fraction of IDs. Sampling is per ID, so event volume does not bias selection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from idcohort.functions.draw import is_sampled
from idcohort.operators.extraction import keep_members
from idcohort.operators.joins import skew_safe_join
from idcohort.operators.selection import (
    select_candidates,
    select_events,
    select_weekly_candidates,
)
from idcohort.params import DEFAULT_DRAW, DEFAULT_ID_COL, DateRange, Draw
from idcohort.sources.scratch import materialize


def sample_ids(
    events: DataFrame,
    window: DateRange,
    draw: Draw = DEFAULT_DRAW,
    src: str | None = None,
    id_col: str = DEFAULT_ID_COL,
) -> DataFrame:
    """Sample a cohort from the IDs seen in ``window``, for ``src`` or, if None, for each source.

    Returns the ID column, ``src`` and ``dt``, the window's last day.
    """
    return sample_population(
        select_candidates(events, window, src, id_col), draw, id_col
    )


def sample_weekly(
    events: DataFrame, draw: Draw = DEFAULT_DRAW, id_col: str = DEFAULT_ID_COL
) -> DataFrame:
    """Sample cohorts for every source and Sunday-to-Saturday week in one pass."""
    return sample_population(select_weekly_candidates(events, id_col), draw, id_col)


def sample_records(
    events: DataFrame,
    id_window: DateRange,
    record_window: DateRange,
    draw: Draw = DEFAULT_DRAW,
    id_col: str = DEFAULT_ID_COL,
) -> DataFrame:
    """Sample IDs from ``id_window`` and return all their records in ``record_window``.

    Sources are pooled, so each ID is considered once no matter how many sources it appears in.
    """
    ids = sample_ids(events.withColumn("src", lit("")), id_window, draw, id_col=id_col)
    members = materialize(ids.select(id_col), "drawn-ids")
    return keep_members(select_events(events, record_window), members, id_col)


def sample_population(
    population: DataFrame, draw: Draw, id_col: str = DEFAULT_ID_COL
) -> DataFrame:
    """Sample distinct rows of ID, ``src`` and cohort date ``dt`` as configured by ``draw``.

    The hash-based methods are plain filters on those columns, which Spark pushes down to the scan.
    """
    if draw.method == "bernoulli":
        # Sort first: the sampler depends on row order, which is nondeterministic after a shuffle.
        sorted_population = population.sortWithinPartitions(id_col, "src", "dt")
        return sorted_population.sample(fraction=float(draw.fraction), seed=draw.seed)
    salt_cols = (col("src"), col("dt")) if draw.method == "rotating" else ()
    return population.filter(is_sampled(id_col, draw.fraction, draw.seed, *salt_cols))


def exclude_ids(
    cohorts: DataFrame, excluded: DataFrame | None, id_col: str = DEFAULT_ID_COL
) -> DataFrame:
    """Remove the IDs in ``excluded`` from sampled cohorts. Other IDs are unaffected."""
    if excluded is None:
        return cohorts
    return skew_safe_join(
        cohorts, excluded.select(id_col).distinct(), [id_col], "left_anti"
    )
