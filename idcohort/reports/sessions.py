"""Session reports. Sampling by ID preserves sessions, whereas sampling by row does not."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    floor,
    hour,
    lit,
    make_dt_interval,
    minute,
)

from idcohort.operators.per_id import apply_per_id
from idcohort.operators.roster import IdLookup
from idcohort.params import check_positive


def member_sessions(
    events: DataFrame, cohorts: DataFrame, gap_minutes: int = 30
) -> DataFrame:
    """Sessionize the events of every ID ever sampled, splitting at gaps over ``gap_minutes``.

    Events less than one gap apart always share a session, so they are pre-aggregated into time
    buckets of that length and only the buckets are sorted per ID. This limits skew: even a
    placeholder ID with billions of events has at most one row per bucket and source.
    """
    check_positive("gap_minutes", gap_minutes)
    lookup = IdLookup(cohorts)
    candidate_events = lookup.screen(
        events.select("did", "src", "ts").dropna(subset="ts")
    )
    return apply_per_id(
        candidate_events, lambda df: lookup.confirm(_sessionize(df, gap_minutes))
    )


def _sessionize(events: DataFrame, gap_minutes: int) -> DataFrame:
    time_bucket = floor((hour("ts") * 60 + minute("ts")) / gap_minutes).alias("slot")
    buckets = events.groupBy(
        "did", "src", col("ts").cast("date").alias("day"), time_bucket
    ).agg(
        F.min("ts").alias("start"),
        F.max("ts").alias("end"),
        count("*").alias("records"),
    )
    id_window = Window.partitionBy("did").orderBy("start")
    last_activity = F.max("end").over(
        id_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = col("start") > last_activity + make_dt_interval(
        mins=lit(gap_minutes)
    )
    return (
        buckets.withColumn("after_pause", is_new_session)
        .withColumn("session", count_if("after_pause").over(id_window))
        .groupBy("did", "session")
        .agg(
            F.min("start").alias("start_ts"),
            F.max("end").alias("end_ts"),
            F.sum("records").alias("records"),
            count_distinct("src").alias("sources"),
        )
        .drop("session")
    )
