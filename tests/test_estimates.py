"""Tests comparing approximate and iterative estimates with exact or brute-force results."""

from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from idcohort.dataset import Dataset
from idcohort.estimates import queries
from idcohort.estimates.bootstrap import bootstrap_median_price_ci
from idcohort.estimates.raking import compute_raking_weights
from idcohort.estimates.sketches import find_heavy_hitters
from tests.comparison import assert_same_rows, sql_rows
from tests.helpers import drawn


@pytest.fixture(scope="module", params=["large_tables", "odd_tables"])
def folder(request):
    """Return the path to edge-case tables or tables large enough to make sketches approximate."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def sightings(folder):
    query = "SELECT src, dt, did, count(*) FROM device_events WHERE did NOTNULL GROUP BY ALL"
    return sql_rows(query, folder)


def test_population_sizes_are_within_five_percent(spark, folder, sightings):
    ids = defaultdict(set)
    for src, day, did, _ in sightings:
        if day:
            ids[src, day].add(did)
    estimates = queries.population_sizes(spark, folder).collect()
    assert sorted((row.src, row.dt) for row in estimates) == sorted(ids)
    for src, day, day_count, week_count in estimates:
        week_ids = set().union(*(ids[src, day - timedelta(n)] for n in range(7)))
        assert (day_count, week_count) == pytest.approx(
            (len(ids[src, day]), len(week_ids)), 0.05, 3
        )


def test_source_overlap_is_within_five_percent_of_the_union(spark, folder, sightings):
    ids = defaultdict(set)
    for src, _, did, _ in sightings:
        ids[src].add(did)
    estimates = sorted(queries.source_overlap(spark, folder).collect())
    assert [row[:2] for row in estimates] == list(combinations(sorted(ids), 2))
    for a, b, union_size, intersection_size in estimates:
        exact = (len(ids[a] | ids[b]), len(ids[a] & ids[b]))
        assert (union_size, intersection_size) == pytest.approx(
            exact, abs=max(3, 0.05 * exact[0])
        )
        assert 0 <= intersection_size <= union_size


def test_quantiles_are_within_rank_error_tolerance(spark, folder, sightings):
    weekly_counts = defaultdict(Counter)
    for src, day, did, count in sightings:
        if day:
            weekly_counts[src, day + timedelta((5 - day.weekday()) % 7)][did] += count
    estimates = queries.records_per_id_quantiles(spark, folder).collect()
    assert sorted((row.src, row.dt) for row in estimates) == sorted(weekly_counts)
    for row in estimates:
        counts = np.sort(list(weekly_counts[row.src, row.dt].values()))
        assert (row.ids, row.max_records) == (len(counts), counts[-1])
        for quantile, value in {0.5: row.p50, 0.9: row.p90, 0.99: row.p99}.items():
            rank_error = abs(np.arange(1, row.ids + 1) - quantile * row.ids)
            assert value in counts[rank_error <= 1 + 0.002 * row.ids]


def test_finds_all_heavy_hitters_with_bounded_overcount(spark, folder, sightings):
    id_counts, source_counts = Counter(), Counter()
    for src, _, did, count in sightings:
        id_counts[src, did] += count
        source_counts[src] += count
    actual = queries.heavy_ids(spark, folder).collect()
    expected = {
        key for key, count in id_counts.items() if 100 * count >= source_counts[key[0]]
    }
    assert expected <= {row[:2] for row in actual}
    for src, did, estimate, total in actual:
        assert total == source_counts[src] <= 100 * estimate
        assert 0 <= estimate - id_counts[src, did] <= 0.001 * total


def test_finds_heavy_hitter_at_threshold_in_high_cardinality_data(spark):
    did = when(col("id") % 100 == 0, "").otherwise(col("id").cast("string"))
    events = spark.range(400_000, numPartitions=8).select(
        did.alias("did"), lit("a").alias("src")
    )
    assert [row.did for row in find_heavy_hitters(events).collect()] == [""]


def bootstrap_medians(sales: list[tuple], num_resamples: int) -> np.ndarray:
    """Bootstrap (ID, price) rows, clustered by ID, and return each resample's lower median."""
    sales = sorted(sales, key=lambda sale: sale[1])
    ids, id_indices = np.unique([repr(did) for did, _ in sales], return_inverse=True)
    rng, medians = np.random.default_rng(1), []
    for _ in range(num_resamples):
        sample_counts = np.bincount(rng.choice(len(ids), len(ids)), minlength=len(ids))
        resample = np.repeat(np.arange(len(sales)), sample_counts[id_indices])
        medians.append(float(sales[resample[(len(resample) - 1) // 2]][1]))
    return np.array(medians)


def assert_interval_matches_bootstrap(row, sales: list[tuple]) -> None:
    prices = sorted(price for _, price in sales)
    assert row.ids == len({did for did, _ in sales})
    assert row.median_price == prices[(len(prices) - 1) // 2]
    if row.ids < 30:
        assert row.ci_low is None and row.ci_high is None
    else:
        medians = bootstrap_medians(sales, 4000)
        bounds = np.percentile(medians, [0.5, 6, 94, 99.5], method="inverted_cdf")
        assert bounds[0] <= float(row.ci_low) <= bounds[1]
        assert bounds[2] <= float(row.ci_high) <= bounds[3]


def test_median_intervals_match_reference_bootstrap(spark, folder):
    sales = defaultdict(list)
    query = (
        "SELECT src, did, price FROM device_events WHERE did NOTNULL AND price NOTNULL"
    )
    for src, did, price in sql_rows(query, folder):
        if drawn(0.05, 42, did):
            sales[src].append((did, price))
    intervals = queries.median_price_intervals(spark, folder).collect()
    assert sorted(row.src for row in intervals) == sorted(sales)
    for row in intervals:
        assert_interval_matches_bootstrap(row, sales[row.src])


def test_bootstrap_clusters_by_id_across_sample_sizes(frame):
    rng, sales = np.random.default_rng(0), {}
    for src, num_ids, hot_key_rows in [
        ("a", 30, 2),
        ("b", 800, 2),
        ("c", 12_000, 2),
        ("d", 12_000, 12_000),
    ]:
        id_indices = np.repeat(
            np.arange(num_ids), [hot_key_rows, *rng.integers(1, 4, num_ids - 1)]
        )
        base_prices = np.append(0, rng.integers(10**7, size=num_ids - 1))
        prices = base_prices[id_indices] + rng.integers(10**4, size=len(id_indices))
        sales[src] = [
            (str(did), Decimal(int(p)) / 10**4) for did, p in zip(id_indices, prices)
        ]
    rows = [(src, *sale) for src in sales for sale in sales[src]]
    events = frame(rows, "src string, did string, price decimal(10,4)")
    intervals = bootstrap_median_price_ci(events, fraction=1).collect()
    assert len(intervals) == len(sales)
    for row in intervals:
        assert_interval_matches_bootstrap(row, sales[row.src])


def reference_raking_weights(folder: str, sweeps: int) -> list[tuple]:
    population_query = """
        SELECT c.src, c.dt, e.did, min(device_type), min(market)
        FROM (SELECT DISTINCT src, dt FROM id_cohorts) c
        JOIN device_events e ON e.src = c.src AND e.dt BETWEEN c.dt - 6 AND c.dt
        WHERE e.did NOTNULL GROUP BY ALL"""
    population = sql_rows(population_query, folder)
    member_keys = set(sql_rows("SELECT src, dt, did FROM id_cohorts", folder))
    weights = {row: 1.0 for row in population if row[:3] in member_keys}
    for margin in [3, 4] * sweeps:
        targets = Counter((*row[:2], row[margin]) for row in population)
        totals = Counter()
        for row, weight in weights.items():
            totals[(*row[:2], row[margin])] += weight
        for row in weights:
            weights[row] *= (
                targets[(*row[:2], row[margin])] / totals[(*row[:2], row[margin])]
            )
    return [(*row, weight) for row, weight in weights.items()]


def test_raking_matches_per_member_reference(spark, any_tables):
    weights = queries.raking_weights(spark, any_tables).collect()
    assert_same_rows(weights, reference_raking_weights(any_tables, sweeps=20))


def test_raking_matches_reference_when_cells_exceed_task_limit(spark, odd_tables):
    dataset = Dataset(spark, odd_tables)
    margins = ("device_type", "market")
    weights = compute_raking_weights(
        dataset.events, dataset.cohorts, margins, cells_per_task=1
    )
    assert_same_rows(weights.collect(), reference_raking_weights(odd_tables, sweeps=20))
