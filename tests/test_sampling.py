"""Test the guarantees of each sampling method."""

import math
import random
from collections import defaultdict
from itertools import accumulate

import pytest
from pyspark.sql.functions import col

from idcohort import DateRange, Draw, sample_ids, sample_records, sample_weekly
from idcohort.dataset import NEXT_WEEK, SOURCE, WEEK, Dataset
from idcohort.functions.draw import sampling_key
from idcohort.operators import queries
from idcohort.operators.components import connected_components
from idcohort.operators.running_totals import running_totals
from tests.comparison import assert_matches_sql, sql_file, sql_rows
from tests.helpers import md5_key, row_counts, sept, distinct_values


@pytest.fixture(scope="module")
def two_weeks(frame):
    """Return events for the same 2,000 IDs across two sources and two weeks."""
    return frame(
        [
            (str(n), src, sept(day))
            for n in range(2000)
            for src in "ab"
            for day in (9, 16)
        ]
    )


def test_window_is_inclusive_and_cohort_uses_end_date(frame):
    rows = [(f"day {day}", "a", sept(day)) for day in (8, 9, 9, 12, 13)]
    rows += [
        (None, "a", sept(9)),
        ("undated", "a", None),
        ("other source", "A", sept(9)),
    ]
    cohort = sample_ids(frame(rows), DateRange(sept(9), sept(12)), Draw(1), src="a")
    assert row_counts(cohort) == {
        ("day 9", "a", sept(12)): 1,
        ("day 12", "a", sept(12)): 1,
    }


def test_smaller_fractions_give_subsets(two_weeks):
    empty, small, large, full = (
        distinct_values(sample_ids(two_weeks, WEEK, Draw(fraction)))
        for fraction in (0, 0.05, 0.2, 1)
    )
    assert set() == empty < small < large < full == distinct_values(two_weeks)


def test_different_seeds_give_independent_samples(two_weeks):
    first, second = (
        distinct_values(sample_ids(two_weeks, WEEK, Draw(0.5, seed))) for seed in (1, 2)
    )
    assert 400 < len(first & second) < 600


@pytest.mark.parametrize("method, different_cohorts", [("hash", 1), ("rotating", 4)])
def test_only_rotating_cohorts_differ_by_source_and_week(
    two_weeks, method, different_cohorts
):
    cohorts = defaultdict(set)
    for did, src, day in sample_weekly(two_weeks, Draw(method=method)).collect():
        cohorts[src, day].add(did)
    assert len(cohorts) == 4
    assert len(set(map(frozenset, cohorts.values()))) == different_cohorts


def test_hash_sampling_ignores_duplicates_partitioning_and_spark_conf(
    spark, configure, tables
):
    events = Dataset(spark, tables).events
    expected = row_counts(sample_ids(events, WEEK))
    configure({"spark.sql.shuffle.partitions": 3, "spark.sql.adaptive.enabled": False})
    assert row_counts(sample_ids(events.union(events).repartition(5), WEEK)) == expected


def test_bernoulli_sampling_is_reproducible_and_unbiased_by_activity(
    spark, large_tables
):
    counts_sql = f"""SELECT did, count(*) FROM device_events WHERE did IS NOT NULL
        AND src = '{SOURCE}' AND dt BETWEEN '{WEEK.start}' AND '{WEEK.end}' GROUP BY did"""
    record_counts = dict(sql_rows(counts_sql, large_tables))
    cohort = row_counts(queries.bernoulli_cohort(spark, large_tables))
    assert cohort == row_counts(queries.bernoulli_cohort(spark, large_tables))
    assert set(cohort.values()) == {1}
    assert set(cohort) <= {(did, SOURCE, WEEK.end) for did in record_counts}
    for min_count, max_count in [(1, math.inf), (1, 1), (5, math.inf)]:
        stratum = [
            did
            for did, count in record_counts.items()
            if min_count <= count <= max_count
        ]
        num_sampled = sum((did, SOURCE, WEEK.end) in cohort for did in stratum)
        assert abs(num_sampled - 0.05 * len(stratum)) <= 5 * math.sqrt(
            0.0475 * len(stratum)
        )


@pytest.mark.parametrize("method", ["hash", "rotating", "bernoulli"])
def test_two_window_sampling_decides_once_per_id_and_keeps_all_its_records(
    two_weeks, method
):
    records = sample_records(two_weeks, WEEK, NEXT_WEEK, Draw(0.5, method=method))
    ids = distinct_values(records)
    assert 880 < len(ids) < 1120
    assert row_counts(records) == {
        (did, src, sept(16)): 1 for did in ids for src in "ab"
    }


@pytest.mark.parametrize("largest_group", [None, 6000])
def test_running_totals_match_in_memory_cumulative_sum(frame, largest_group):
    weights = {str(n): n % 7 + 1 for n in range(6000)}
    rows = [(did, src, weight) for did, weight in weights.items() for src in "ab"]
    result = running_totals(
        frame(rows, "did string, src string, records long"),
        ["src"],
        sampling_key("did", 1),
        weight=col("records"),
        up_to=9000,
        largest_group=largest_group,
    )
    sorted_ids = sorted(weights, key=lambda did: md5_key(1, did))
    cumulative_sums = dict(zip(sorted_ids, accumulate(map(weights.get, sorted_ids))))
    total = sum(weights.values())
    expected_rows = [row for row in rows if cumulative_sums[row[0]] <= 9000]
    assert row_counts(result) == {
        (*row, cumulative_sums[row[0]], total): 1 for row in expected_rows
    }


def test_panel_matches_sql_with_bucketed_sort(spark, monkeypatch, odd_tables):
    monkeypatch.setattr("idcohort.operators.running_totals._ROWS_SORTED_WHOLE", 0)
    query = queries.topped_up_panels
    assert_matches_sql(
        query(spark, odd_tables), sql_file(query).read_text(), odd_tables
    )


def test_connected_components_of_long_chain_star_and_cycle(frame):
    chain = random.Random(0).sample(range(1000), 1000)
    edges = list(zip(chain, chain[1:]))
    edges += [(1000, leaf) for leaf in range(1001, 1500)] * 2
    edges += [(2000, 2001), (2001, 2002), (2002, 2000), (3000, 3000), (3001, None)]
    components = defaultdict(set)
    for node, component in connected_components(
        frame(edges, "a long, b long")
    ).collect():
        components[component].add(node)
    expected = [set(range(1000)), set(range(1000, 1500)), {2000, 2001, 2002}]
    assert sorted(components.values(), key=min) == expected
