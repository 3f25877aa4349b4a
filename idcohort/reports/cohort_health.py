"""Data quality reports for stored cohorts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    row_number,
    struct,
    try_divide,
    unix_date,
    when,
)

from idcohort.operators.cohorts import (
    COHORT_KEYS,
    SAMPLING_WEEK_OFFSETS,
    FOLLOWING_WEEK_OFFSETS,
    MEMBER_KEYS,
    join_cohort_dates,
    explode_cohort_days,
    select_cohort_rows,
    build_member_roster,
)
from idcohort.operators.joins import skew_safe_join
from idcohort.sources.scratch import materialize


def sampling_rates(events: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Compute each cohort's actual sampling rate over the IDs seen in the seven days up to its date.

    ``strays`` counts members with no events in that window.
    """
    event_ids = join_cohort_dates(
        events.dropna(subset="did"), cohorts, SAMPLING_WEEK_OFFSETS
    ).select(MEMBER_KEYS)
    tagged_ids = event_ids.withColumn("listing", lit(False)).unionByName(
        select_cohort_rows(cohorts).withColumn("listing", lit(True))
    )
    id_flags = tagged_ids.groupBy(MEMBER_KEYS).agg(
        (bool_or("listing") & isnotnull("did")).alias("member"),
        bool_or(~col("listing")).alias("seen"),
    )
    is_member = col("member")
    was_seen = col("seen")
    return (
        id_flags.groupBy("src", col("cohort_dt").alias("dt"))
        .agg(
            count_if(is_member).alias("members"),
            count_if(was_seen).alias("population"),
            count_if(is_member & was_seen).alias("members_seen"),
            count_if(is_member & ~was_seen).alias("strays"),
        )
        .withColumn("rate", try_divide("members_seen", "population"))
    )


def coverage_gaps(events: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Find date ranges where a source has events but no non-empty cohort from the preceding week."""
    daily_counts = (
        events.dropna(subset="dt").groupBy("src", "dt").agg(count("*").alias("records"))
    )
    covered_days = explode_cohort_days(
        cohorts.dropna(subset="did"), FOLLOWING_WEEK_OFFSETS
    )
    # Gaps and islands: date minus row number is constant across consecutive days.
    island_id = unix_date("dt") - row_number().over(
        Window.partitionBy("src").orderBy("dt")
    )
    return (
        daily_counts.join(covered_days, ["src", "dt"], "left_anti")
        .withColumn("stretch", island_id)
        .groupBy("src", "stretch")
        .agg(
            F.min("dt").alias("first_dt"),
            F.max("dt").alias("last_dt"),
            count("*").alias("n_days"),
            F.sum("records").alias("records"),
        )
        .drop("stretch")
    )


def turnover(cohorts: DataFrame) -> DataFrame:
    """Count the IDs retained, added and dropped in each cohort since its source's previous one."""
    previous_membership_dt = F.lag("dt").over(
        Window.partitionBy("did", "src").orderBy("dt")
    )
    membership_counts = (
        cohorts.select("src", "dt", "did")
        .distinct()
        .withColumn("listed_before", previous_membership_dt)
        .groupBy("src", "dt", "listed_before")
        .agg(count("did").alias("ids"))
    )
    cohort_stats = membership_counts.groupBy("src", "dt").agg(
        F.sum("ids").alias("size"),
        F.max(struct("listed_before", "ids")).alias("latest"),
    )
    source_window = Window.partitionBy("src").orderBy("dt")
    lag_cols = {"previous_dt": F.lag("dt"), "previous_size": F.lag("size")}
    overlaps_previous = col("latest.listed_before") == col("previous_dt")
    retained_count = when(overlaps_previous, col("latest.ids")).otherwise(0)
    size = col("size")
    previous_size = col("previous_size")
    return (
        cohort_stats.withColumns(
            {name: lag.over(source_window) for name, lag in lag_cols.items()}
        )
        .dropna(subset="previous_dt")
        .select(
            "src",
            "dt",
            "previous_dt",
            retained_count.alias("stayed"),
            (size - retained_count).alias("entered"),
            (previous_size - retained_count).alias("departed"),
            try_divide(retained_count, size + previous_size - retained_count).alias(
                "similarity"
            ),
        )
    )


def representativeness(
    events: DataFrame, cohorts: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Compare cohort members' records with all of the source's records over the following week.

    For each cohort and attribute, ``distance`` is the total variation distance between the two
    value distributions, from 0 (identical) to 1 (disjoint). Null counts as a distinct value.
    """
    week_events = join_cohort_dates(
        events.dropna(subset="did"), cohorts, FOLLOWING_WEEK_OFFSETS
    )
    sampled_events = (
        build_member_roster(cohorts).keep(week_events).withColumn("sampled", lit(True))
    )
    tagged_events = week_events.withColumn("sampled", lit(False)).unionByName(
        sampled_events
    )
    value_counts = (
        tagged_events.select(
            *COHORT_KEYS, "sampled", *[col(name).cast("string") for name in attributes]
        )
        .unpivot([*COHORT_KEYS, "sampled"], list(attributes), "attribute", "value")
        .groupBy(*COHORT_KEYS, "attribute", "value")
        .agg(
            count_if(~col("sampled")).alias("full"), count_if("sampled").alias("sample")
        )
    )
    value_counts = materialize(value_counts.drop("value"), "value-counts")

    group_keys = [*COHORT_KEYS, "attribute"]
    totals = (
        value_counts.groupBy(group_keys)
        .agg(F.sum("full").alias("full_total"), F.sum("sample").alias("sample_total"))
        .filter(col("sample_total") > 0)
    )
    proportion_diff = col("sample") / col("sample_total") - col("full") / col(
        "full_total"
    )
    return (
        skew_safe_join(value_counts, totals, group_keys)
        .groupBy("src", col("cohort_dt").alias("dt"), "attribute")
        .agg(
            count("*").alias("full_values"),
            count_if(col("sample") > 0).alias("sample_values"),
            (F.sum(F.abs(proportion_diff)) / 2).alias("distance"),
        )
    )
