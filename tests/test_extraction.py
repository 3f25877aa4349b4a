"""Tests for joining events to cohorts, whether or not the cohort fits in memory."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import col, count, explode, floor, lit, when

from idcohort import extract_history, keep_members
from idcohort.operators.bloom import BloomFilter
from idcohort.operators.cohorts import (
    CohortCalendar,
    find_days_without_cohort,
    with_cohort_in_force,
)
from idcohort.operators.copies import find_missing_copies
from idcohort.operators.extraction import keep_members_in_any_spelling, join_cohort_rows
from idcohort.operators.joins import (
    BROADCAST_BYTES_CONF,
    fits_broadcast,
    skew_safe_join,
)
from idcohort.operators.roster import IdLookup
from tests.helpers import (
    largest_task_share,
    explain_plan,
    row_counts,
    sept,
    distinct_values,
)


@pytest.fixture(scope="module")
def skewed(spark):
    """Return 30,000 rows in eight partitions. Half have ID 0, and some have a null ID."""
    row_id = col("id")
    did = when(row_id % 2 == 0, 0).when(row_id % 101 != 0, row_id % 5000)
    return spark.range(30_000, numPartitions=8).select(did.alias("did"))


@pytest.mark.usefixtures("either_join")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_safe_join_matches_plain_join(frame, skewed, how):
    lookup = frame(
        [(0, "a"), (0, "b"), (7, "c"), (None, "d"), (-1, "e")], "did int, tag string"
    )
    expected = row_counts(skewed.join(lookup, "did", how))
    assert row_counts(skew_safe_join(skewed, lookup, ["did"], how)) == expected


@pytest.mark.usefixtures("no_broadcast")
def test_hot_key_is_distributed_across_tasks(spark, configure, skewed):
    configure({"spark.sql.adaptive.enabled": False})
    all_ids = spark.range(5000).toDF("did")
    assert largest_task_share(skewed.join(all_ids, "did", "left_semi")) > 0.5
    assert largest_task_share(keep_members(skewed, all_ids)) < 0.3


def test_broadcast_limit_applies_to_in_memory_size(frame, configure):
    configure({BROADCAST_BYTES_CONF: 10_240})
    assert fits_broadcast(frame([("x",)] * 100, "did string"))
    assert not fits_broadcast(frame([("x" * 100,)] * 100, "did string"))
    assert not fits_broadcast(frame([("x",)] * 1000, "did string"))


def test_cohort_calendar_size_matches_broadcast_estimate(frame, configure):
    members = [
        ("x", "a", sept(8)),
        ("x", "a", sept(8)),
        ("", "", sept(8)),
        ("é", "b", sept(1)),
    ]
    size = CohortCalendar(frame([*members, (None, "a", sept(15))]), "did").size
    assert size.rows == len(members)
    for limit in (size.bytes - 1, size.bytes):
        configure({BROADCAST_BYTES_CONF: limit})
        assert fits_broadcast(frame(members)) == (limit == size.bytes)
    assert CohortCalendar(frame([]), "did").size == (0, 0)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = spark.range(4000).select(col("id").cast("int"))
    candidates = distinct_values(
        BloomFilter(keys, words=1000).screen(spark.range(104_000)), "id"
    )
    assert set(range(4000)) < candidates and len(candidates) < 4000 + 0.025 * 100_000


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("sources", [1, 40])
def test_large_cohort_join_is_exact_regardless_of_bloom_filter_saturation(
    spark, skewed, sources
):
    row_id = col("id")
    keys = [row_id % 500 * 9, floor(row_id / 500)]
    cohorts = spark.range(500 * sources).select(keys).toDF("did", "src")
    events = skewed.withColumn("src", explode(lit([0, 39, 40])))
    records = keep_members(events, cohorts, also_by=["src"])
    assert "bloom-filter" in explain_plan(records)
    assert row_counts(records) == row_counts(
        events.join(cohorts, ["did", "src"], "left_semi")
    )


@pytest.mark.usefixtures("either_join")
def test_summarize_aggregates_only_lookup_ids(frame, skewed):
    lookup = IdLookup(frame([(0,), (0,), (7,), (None,), (-1,)], "did long"))
    assert row_counts(lookup.summarize(skewed, count("*"))) == {
        (0, 15_000): 1,
        (7, 6): 1,
    }


@pytest.mark.usefixtures("either_join")
def test_duplicate_members_fan_out_only_in_join_cohort_rows(frame):
    events = frame([("a",), ("a",), ("A",), ("",), (None,)], "did string")
    cohort = frame([("a",), ("a",), ("a",), ("",), (None,)], "did string")
    assert row_counts(keep_members(events, cohort)) == {("a",): 2, ("",): 1}
    assert row_counts(join_cohort_rows(events, cohort)) == {("a",): 6, ("",): 1}


def test_find_missing_copies_is_exact_and_distributed_under_skew(spark, configure):
    configure({"spark.sql.adaptive.enabled": False})
    expected = spark.range(100_002).select(lit("x").alias("did"))
    missing = find_missing_copies(expected, expected.limit(1))
    assert row_counts(missing.groupBy("did").count()) == {("x", 100_001): 1}
    assert largest_task_share(missing) < 0.5


def test_normalized_id_match_preserves_raw_ids(frame):
    events = frame([("ab",), ("AB",), ("ab ",), ("a b",), (None,)], "did string")
    records = keep_members_in_any_spelling(
        events, frame([("Ab",), ("ab",)], "did string")
    )
    assert row_counts(records) == Counter([("ab",), ("AB",), ("ab ",)])


@pytest.mark.usefixtures("either_join")
def test_active_cohort_is_latest_before_event_date(frame):
    calendars = {
        "a": [date(1970, 1, 3), sept(8), sept(9), sept(20)],
        "b": [sept(15)],
        "c": [],
    }
    days = [date(1969, 1, 1), *map(sept, range(1, 31)), date(2100, 1, 1)]
    events = frame([("x", src, day) for src in calendars for day in [*days, None]])
    cohorts = frame(
        [(None, src, day) for src, dates in calendars.items() for day in dates * 2]
    )
    prior_dates = {
        (s, d): [c for c in calendars[s] if c < d] for s in calendars for d in days
    }

    covered = {
        ("x", *key, max(dates)): 1 for key, dates in prior_dates.items() if dates
    }
    assert row_counts(with_cohort_in_force(events, cohorts)) == covered
    uncovered = {(*key, 1): 1 for key, dates in prior_dates.items() if not dates}
    assert row_counts(find_days_without_cohort(events, cohorts)) == uncovered


def test_empty_cohort_supersedes_previous_cohort(frame):
    events = frame([("x", "a", sept(day)) for day in (8, 9, 15, 16)])
    cohorts = frame([("x", "a", sept(8)), (None, "a", sept(15))])
    assert distinct_values(extract_history(events, cohorts), "dt") == {
        sept(9),
        sept(15),
    }
