"""Change the fraction of a stored sample incrementally, without resampling or re-extracting it.

With hash-based sampling, a smaller fraction selects a subset of a larger one's IDs. Lowering the
fraction therefore only removes rows, and raising it only adds the IDs between the two thresholds.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, date_sub, greatest, lit, when

from idcohort.functions.dates import week_ending
from idcohort.functions.draw import is_sampled
from idcohort.operators.cohorts import build_member_roster
from idcohort.operators.copies import find_missing_copies
from idcohort.operators.joins import choose_join_strategy, skew_safe_join
from idcohort.operators.selection import filter_valid_sources, select_weekly_candidates
from idcohort.params import (
    DEFAULT_FRACTION,
    DEFAULT_ID_COL,
    DEFAULT_MAX_FILES,
    DEFAULT_SEED,
    check_fraction,
    check_positive,
)
from idcohort.plans.removal import REMOVED_ID_COL, remove_rows
from idcohort.sources.events import read_events
from idcohort.sources.files import check_paths_disjoint
from idcohort.sources.rewrite import recover_rewrites
from idcohort.sources.scratch import materialize, staged
from idcohort.sources.store import Store

log = logging.getLogger(__name__)

_COUNT_COLUMNS = ("ids_before", "ids_after", "records_before", "records_after")


def change_fractions(
    spark: SparkSession,
    event_path: str,
    settings: DataFrame,
    cohort_path: str,
    record_path: str,
    stored_fraction: float,
    *,
    seed: int = DEFAULT_SEED,
    id_col: str = DEFAULT_ID_COL,
    max_files: int = DEFAULT_MAX_FILES,
) -> DataFrame:
    """Update weekly cohorts and their following week's records to each source's new fraction.

    ``settings`` has one row per ``src`` with its new ``frac``, where null means the default.
    Sources with no row or an invalid fraction stay at ``stored_fraction`` and are not rewritten.
    Both stores end up matching a full recompute. Events are read only for sources whose fraction
    increases. The job is idempotent and safe to rerun after an interruption. Cohorts that were not
    sampled with this ``seed`` and fraction are rejected.

    Returns each cohort's ``ids_before``, ``ids_after``, ``records_before`` and ``records_after``.
    """
    check_paths_disjoint(spark, event_path, cohort_path, record_path)
    check_fraction(stored_fraction)
    check_positive("max_files", max_files)
    cohorts = Store(spark, cohort_path)
    records = Store(spark, record_path)
    recover_rewrites(cohorts, max_files)
    recover_rewrites(records)
    counts_before = materialize(
        _count_cohort_rows(cohorts, records, "before", id_col), "sizes"
    )

    fraction = col("_fraction")
    target_fractions = settings.select(
        "src", coalesce("frac", lit(DEFAULT_FRACTION)).alias("_fraction")
    )
    valid_fractions = filter_valid_sources(target_fractions).filter(
        fraction.between(0, 1)
    )
    _require_matching_draw(cohorts, valid_fractions, stored_fraction, seed, id_col)
    lowered_fractions = valid_fractions.filter(fraction < stored_fraction)
    raised_fractions = valid_fractions.filter(fraction > stored_fraction)
    if not lowered_fractions.isEmpty():
        _lower_fraction(cohorts, lowered_fractions, seed, id_col, max_files)
        _lower_fraction(records, lowered_fractions, seed, id_col, None)
    if sources := [row.src for row in raised_fractions.collect()]:
        events = read_events(spark, event_path, id_col=id_col).filter(
            col("src").isin(sources)
        )
        unsampled = events.filter(~is_sampled(id_col, stored_fraction, seed))
        newly_sampled = skew_safe_join(unsampled, raised_fractions, ["src"]).filter(
            is_sampled(id_col, fraction, seed)
        )
        _append_new_members(
            cohorts, records, newly_sampled.drop("_fraction"), id_col, max_files
        )

    counts_after = _count_cohort_rows(cohorts, records, "after", id_col)
    counts = counts_before.unionByName(counts_after, allowMissingColumns=True).fillna(0)
    report = counts.groupBy("src", "dt").agg(
        *[F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    )
    return materialize(
        report.filter(col("ids_before") + col("ids_after") > 0), "change-report"
    )


def select_following_week_records(
    events: DataFrame, cohorts: DataFrame, id_col: str = DEFAULT_ID_COL
) -> DataFrame:
    """Return the events whose ID is in their source's cohort for the previous week's Saturday."""
    events_with_cohort_dt = events.withColumn("cohort_dt", date_sub(week_ending(), 7))
    return (
        build_member_roster(cohorts, id_col)
        .keep(events_with_cohort_dt)
        .drop("cohort_dt")
    )


def _require_matching_draw(
    cohorts: Store, fractions: DataFrame, stored_fraction: float, seed: int, id_col: str
) -> None:
    """Raise if the stored cohorts do not match a hash sample with this seed and fraction.

    With a different seed or method, lowering the fraction would remove nearly all of the sample.
    """
    affected_members = skew_safe_join(cohorts.read_all(id_col), fractions, ["src"])
    max_fraction = greatest("_fraction", lit(stored_fraction))
    if not affected_members.filter(~is_sampled(id_col, max_fraction, seed)).isEmpty():
        raise ValueError(
            f"{cohorts.path} is not a hash draw of {stored_fraction} with seed {seed}"
        )


def _lower_fraction(
    store: Store, fractions: DataFrame, seed: int, id_col: str, max_files: int | None
) -> None:
    join = choose_join_strategy(fractions)

    def mark_for_removal(df: DataFrame) -> DataFrame:
        unsampled_id = when(~is_sampled(id_col, col("_fraction"), seed), col(id_col))
        joined = join(df, fractions, ["src"], "left")
        return joined.withColumn(REMOVED_ID_COL, unsampled_id).drop("_fraction")

    remove_rows(store, mark_for_removal, id_col, max_files)


def _append_new_members(
    cohorts: Store, records: Store, events: DataFrame, id_col: str, max_files: int
) -> None:
    """Append the missing cohort members and records from the newly sampled IDs' ``events``."""
    with staged(events, "added-events") as new_events:
        members = materialize(
            select_weekly_candidates(new_events, id_col), "added-members"
        )
        existing_members = cohorts.read(members.schema, cohorts.partitions_of(members))
        members_written = cohorts.write(
            members.join(existing_members, members.columns, "left_anti"),
            max_files=max_files,
        )

        expected_records = select_following_week_records(new_events, members, id_col)
        partition_records = records.read(
            new_events.schema, records.partitions_of(expected_records)
        )
        existing_records = select_following_week_records(
            partition_records, members, id_col
        )
        records_written = records.write(
            find_missing_copies(expected_records, existing_records)
        )
    log.info("added %d members and %d records", members_written, records_written)


def _count_cohort_rows(
    cohorts: Store, records: Store, suffix: str, id_col: str
) -> DataFrame:
    """Return each cohort's stored member count and record count as separate rows."""
    grouped_members = cohorts.read_all(id_col).groupBy("src", "dt")
    grouped_records = records.read_all(id_col).groupBy(
        "src", date_sub(week_ending(), 7).alias("dt")
    )
    return grouped_members.agg(count("*").alias(f"ids_{suffix}")).unionByName(
        grouped_records.agg(count("*").alias(f"records_{suffix}")),
        allowMissingColumns=True,
    )
