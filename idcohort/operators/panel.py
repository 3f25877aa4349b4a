"""A weekly panel that retains active members and replaces those who churn."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    isnotnull,
    row_number,
    when,
)
from pyspark.sql.types import DateType, IntegerType

from idcohort.functions.counting import floor_div
from idcohort.functions.draw import sampling_key
from idcohort.operators.joins import skew_safe_join
from idcohort.operators.running_totals import running_totals
from idcohort.operators.selection import select_weekly_candidates
from idcohort.params import DEFAULT_ID_COL, DEFAULT_SEED, check_positive
from idcohort.sources.events import key_schema
from idcohort.sources.scratch import materialize, create_scratch_folder
from idcohort.sources.store import Store

_WEEK_KEYS = ["src", "dt"]


def maintain_panel(
    events: DataFrame,
    one_in: int,
    seed: int = DEFAULT_SEED,
    id_col: str = DEFAULT_ID_COL,
) -> DataFrame:
    """Return each source's weekly panel members: ``src``, ``dt``, the ID and ``joined_dt``.

    A week's target size is ``1 / one_in`` of its IDs, rounded up. Members active that week are
    retained, even above the target. Other IDs fill any open slots in a new random order each week.

    Each week depends on the previous one, so there is one iteration per week, covering all
    sources. The events are read once. Iterations process only IDs that rank in the top ``target``
    of at least one week. No other ID can be selected: however many of those top IDs are retained
    members, the rest are enough to reach the target.
    """
    check_positive("one_in", one_in)
    spark = events.sparkSession
    sort_key = sampling_key(id_col, seed, col("dt"))
    population = materialize(select_weekly_candidates(events, id_col), "weekly-ids")
    target_size = floor_div(col("total") + (one_in - 1), one_in)
    top_ids = running_totals(
        population, _WEEK_KEYS, sort_key, up_to=target_size, id_col=id_col
    )
    top_ids = materialize(top_ids, "shortlists")

    candidates = _get_candidate_weeks(population, top_ids, id_col)
    candidate_store = Store(
        spark, create_scratch_folder(spark, "panel-contenders"), ("step",)
    )
    candidate_store.write(candidates)
    weekly_counts = (
        candidate_store.read(candidates.schema).groupBy("src", "step").count()
    )
    num_steps, max_week_size = weekly_counts.agg(F.max("step"), F.max("count")).first()

    schema = key_schema(id_col, events.schema[id_col].dataType)
    schema = schema.add("joined_dt", DateType()).add("step", IntegerType())
    panel_store = Store(spark, create_scratch_folder(spark, "panels"), ("step",))
    for step in range(1, (num_steps or 0) + 1):
        members = panel_store.read(schema, [(step - 1,)]).select(
            "src", id_col, "joined_dt"
        )
        week_df = candidate_store.read(candidates.schema, [(step,)]).join(
            members, [id_col, "src"], "left"
        )
        panel_store.write(
            _replenish_panel(week_df, sort_key, max_week_size, id_col).to(schema)
        )
    return panel_store.read(schema).select(*_WEEK_KEYS, id_col, "joined_dt")


def _get_candidate_weeks(
    population: DataFrame, top_ids: DataFrame, id_col: str
) -> DataFrame:
    """Return all active weeks of the IDs in ``top_ids``, with each week's ``target`` and ``step``."""
    weeks = (
        top_ids.groupBy(_WEEK_KEYS)
        .agg(count("*").alias("target"))
        .withColumn("step", row_number().over(Window.partitionBy("src").orderBy("dt")))
    )
    return skew_safe_join(
        population.join(top_ids, [id_col, "src"], "left_semi"), weeks, _WEEK_KEYS
    )


def _replenish_panel(
    week_df: DataFrame, sort_key: Column, max_week_size: int, id_col: str
) -> DataFrame:
    """Retain existing members (non-null ``joined_dt``) and add new IDs up to the week's target."""
    is_retained = isnotnull("joined_dt")
    members_first = concat(when(is_retained, "0").otherwise("1"), sort_key)
    return (
        running_totals(
            week_df,
            _WEEK_KEYS,
            members_first,
            largest_group=max_week_size,
            id_col=id_col,
        )
        .filter(is_retained | (col("running") <= col("target")))
        .withColumn("joined_dt", coalesce("joined_dt", "dt"))
    )
