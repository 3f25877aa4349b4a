"""Reports on cohort member activity after sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    datediff,
    desc,
    explode,
    isnotnull,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from idcohort.functions.counting import bitset_agg
from idcohort.operators.cohorts import (
    COHORT_KEYS,
    FOLLOWING_WEEK_OFFSETS,
    MEMBER_KEYS,
    join_cohort_dates,
    explode_cohort_days,
    count_cohort_members,
    build_member_roster,
    members,
)
from idcohort.operators.joins import skew_safe_join
from idcohort.operators.roster import IdLookup
from idcohort.params import check_positive
from idcohort.sources.scratch import materialize


def retention(events: DataFrame, cohorts: DataFrame, days: int = 28) -> DataFrame:
    """Return daily active members, records and retention for ``days`` after each cohort date."""
    check_positive("days", days)
    follow_up_events = join_cohort_dates(events, cohorts, range(1, days + 1))
    daily_activity = (
        _count_records_per_member(follow_up_events, cohorts, "dt")
        .groupBy(*COHORT_KEYS, datediff("dt", "cohort_dt").alias("day_offset"))
        .agg(count("*").alias("active_members"), F.sum("records").alias("records"))
    )
    return (
        count_cohort_members(cohorts)
        .withColumn("day_offset", explode(sequence(lit(1), lit(days))))
        .join(daily_activity, [*COHORT_KEYS, "day_offset"], "left")
        .fillna(0, ["active_members", "records"])
        .withColumn("retention", col("active_members") / col("members"))
        .withColumnRenamed("cohort_dt", "dt")
    )


def cross_source_reach(events: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Count each cohort's members that appear in each source during the following week."""
    days = (
        explode_cohort_days(cohorts, FOLLOWING_WEEK_OFFSETS)
        .select("cohort_dt", "dt")
        .distinct()
    )
    follow_up_events = skew_safe_join(
        events.withColumnRenamed("src", "event_src"), days, ["dt"]
    )
    return (
        IdLookup(cohorts)
        .summarize(
            follow_up_events, count("*").alias("records"), by=["cohort_dt", "event_src"]
        )
        .join(members(cohorts), ["did", "cohort_dt"])
        .groupBy(*COHORT_KEYS, "event_src")
        .agg(count("*").alias("reached"), F.sum("records").alias("records"))
        .join(count_cohort_members(cohorts), COHORT_KEYS)
        .select(
            col("src").alias("cohort_src"),
            "cohort_dt",
            "event_src",
            "members",
            "reached",
            "records",
            (col("reached") / col("members")).alias("reach"),
        )
    )


def member_activity(events: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Summarize every member's same-source activity in the following week, even if it has none."""
    per_app = build_member_roster(cohorts).summarize(
        join_cohort_dates(events, cohorts, FOLLOWING_WEEK_OFFSETS),
        count("*").alias("records"),
        bitset_agg(datediff("dt", "cohort_dt")).alias("day_bits"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.sum("price").alias("price_sum"),
        by=["app_id"],
    )
    app_sort_key = when(isnotnull("app_id"), struct(-col("records"), "app_id"))
    per_member = per_app.groupBy(MEMBER_KEYS).agg(
        F.sum("records").alias("records"),
        bit_count(bit_or("day_bits")).cast("bigint").alias("active_days"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("price_sum")
        .cast(per_app.schema["price_sum"].dataType)
        .alias("price_sum"),
        F.min(app_sort_key)["app_id"].alias("top_app_id"),
    )
    return (
        members(cohorts)
        .join(per_member, MEMBER_KEYS, "left")
        .fillna(0, ["records", "active_days"])
        .select(
            "src", col("cohort_dt").alias("dt"), *per_member.drop(*COHORT_KEYS).columns
        )
    )


def heavy_members(events: DataFrame, cohorts: DataFrame, top: int = 10) -> DataFrame:
    """Return each cohort's ``top`` members by record count in the following week.

    Each row includes the member's share of the cohort's records. Spark applies the top-N limit
    within each task before the ranking shuffle.
    """
    check_positive("top", top)
    counts = _count_records_per_member(
        join_cohort_dates(events, cohorts, FOLLOWING_WEEK_OFFSETS), cohorts
    )
    counts = materialize(counts, "member-records")
    totals = counts.groupBy(COHORT_KEYS).agg(F.sum("records").alias("total"))
    rank = row_number().over(
        Window.partitionBy(COHORT_KEYS).orderBy(desc("records"), "did")
    )
    share = (col("records") / col("total")).alias("share")
    return (
        counts.withColumn("place", rank)
        .filter(col("place") <= top)
        .join(totals, COHORT_KEYS)
        .select("src", col("cohort_dt").alias("dt"), "place", "did", "records", share)
    )


def _count_records_per_member(
    events: DataFrame, cohorts: DataFrame, *by: str
) -> DataFrame:
    return build_member_roster(cohorts).summarize(
        events, count("*").alias("records"), by=by
    )
