"""Test the physical plan properties that determine how sampling and extraction scale."""

import re
from datetime import date
from itertools import combinations

import pytest
from pyspark.sql.functions import col

from idcohort import Store, extract_records, read_events, sample_ids
from idcohort.dataset import WEEK
from idcohort.estimates.sketches import estimate_source_overlap
from idcohort.operators.cohorts import (
    FOLLOWING_WEEK_OFFSETS,
    join_cohort_dates,
    with_cohort_in_force,
)
from idcohort.operators.joins import BROADCAST_BYTES_CONF
from idcohort.reports.follow_up import heavy_members
from tests.helpers import explain_plan, sept, distinct_values


@pytest.fixture(scope="module")
def store(spark, frame, tmp_path_factory):
    rows = [("x", src, sept(day), "payload") for src in "ab" for day in (1, 10, 18)]
    store = Store(spark, str(tmp_path_factory.mktemp("events")))
    store.write(frame(rows, "did string, src string, dt date, ext string"))
    return store


@pytest.fixture(scope="module")
def events(spark, store):
    return read_events(spark, store.path)


@pytest.fixture(scope="module")
def cohort(frame):
    return frame([("x", "a", sept(15))])


def plan_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def partition_filters(plan: str) -> str:
    return re.search(r"PartitionFilters: .*", plan).group()


def test_weekly_sampling_prunes_columns_and_partitions_and_filters_before_shuffle(
    events,
):
    plan = explain_plan(sample_ids(events, WEEK, src="a"))
    assert all(
        bound in partition_filters(plan)
        for bound in ("= a", "2018-09-09", "2018-09-15")
    )
    assert "ReadSchema: struct<did:string>" in plan
    assert plan_operators(plan).count("Exchange") == 1
    assert plan.index("md5") < plan.index(") Exchange")


def test_daily_extraction_reads_one_partition_without_shuffle(events, cohort):
    plan = explain_plan(extract_records(events, cohort, sept(18), "a"))
    assert all(value in partition_filters(plan) for value in ("= a", "= 2018-09-18"))
    assert "BroadcastHashJoin" in plan_operators(
        plan
    ) and "Exchange" not in plan_operators(plan)


def test_single_source_read_does_not_list_other_sources(spark, store):
    files = read_events(spark, store.path, "a").inputFiles()
    assert files and all("/src=a/" in file for file in files)


@pytest.mark.usefixtures("either_join")
def test_reports_prune_partitions_to_cohort_window(events, cohort):
    filters = partition_filters(
        explain_plan(join_cohort_dates(events, cohort, FOLLOWING_WEEK_OFFSETS))
    )
    assert ">= 2018-09-16" in filters and "<= 2018-09-22" in filters


def test_top_members_use_partial_window_group_limit(events, cohort):
    assert re.search(
        r"row_number\(\), 10, Partial", explain_plan(heavy_members(events, cohort))
    )


def test_far_future_cohort_keeps_calendar_broadcastable(frame, configure, events):
    configure({BROADCAST_BYTES_CONF: 1000, "spark.sql.autoBroadcastJoinThreshold": -1})
    result = with_cohort_in_force(
        events, frame([("x", "a", sept(8)), ("x", "a", date.max)])
    )
    assert "Exchange" not in plan_operators(explain_plan(result))
    assert distinct_values(result, "cohort_dt") == {sept(8)}


def test_source_overlap_avoids_single_partition_and_cross_join(spark):
    columns = [(col("id") % cardinality).cast("string") for cardinality in (7, 100)]
    pairs = estimate_source_overlap(spark.range(700).select(columns).toDF("did", "src"))
    assert not re.search("SinglePartition|Cartesian|NestedLoop", explain_plan(pairs))
    expected = combinations(sorted(map(str, range(100))), 2)
    assert sorted(pairs.collect()) == [(a, b, 7, 7) for a, b in expected]
