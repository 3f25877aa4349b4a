"""Test device erasure and sampling fraction changes on stored data. All IDs are synthetic."""

from collections import Counter
from functools import partial
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from idcohort import Store
from idcohort.dataset import COHORT_SCHEMA
from idcohort.functions.device_ids import PLACEHOLDER_ID
from idcohort.plans.compaction import compact_cohorts
from idcohort.plans.erasure import erase_ids
from idcohort.plans.fraction_change import change_fractions
from tests.helpers import SimulatedCrash, list_data_files, drawn, row_counts, sept

ERASED_ID = "0a1b2c3d-0000-4000-8000-00000000abcd"
RETAINED_ROWS = [
    ("other", "a", sept(1)),
    (PLACEHOLDER_ID, "a", sept(2)),
    *[(None, "b", None)] * 2,
]
ERASED_ROWS = [
    (ERASED_ID, "a", sept(1)),
    (f"{ERASED_ID.upper()} ", "b", None),
    (ERASED_ID, "0417", sept(3)),
]
IDS = [str(number) for number in range(40)]


@pytest.fixture
def stores(spark, tmp_path):
    return [Store(spark, str(tmp_path / name)) for name in ("cohorts", "records")]


@pytest.fixture
def erase(spark, frame, stores):
    for store in stores:
        store.write(frame(RETAINED_ROWS + ERASED_ROWS))
    requested_ids = frame(
        [(f" {ERASED_ID.upper()}",), (PLACEHOLDER_ID,), ("other",), (None,)],
        "did string",
    )
    return partial(erase_ids, spark, requested_ids, *[store.path for store in stores])


def assert_erased(stores: list[Store], root_dir) -> None:
    assert all(
        row_counts(store.read(COHORT_SCHEMA)) == Counter(RETAINED_ROWS)
        for store in stores
    )
    for file in root_dir.rglob("*.parquet"):
        assert (
            ERASED_ID not in str(pq.ParquetFile(file).read()["did"].to_pylist()).lower()
        )


def test_erasure_rewrites_only_partitions_containing_device(stores, erase, tmp_path):
    untouched = list_data_files(stores[1].folder(("a", sept(2))))
    counts = [("a", sept(1), 2, 1, 1), ("a", sept(2), 1, 1, 0), ("b", None, 3, 2, 1)]
    counts.append(("0417", sept(3), 1, 0, 1))
    assert set(row_counts(erase())) == {
        (s, *row) for s in ("cohorts", "records") for row in counts
    }
    assert_erased(stores, tmp_path)
    files = list_data_files(tmp_path)
    erase()
    assert untouched < files == list_data_files(tmp_path)


def test_erasure_scans_unaffected_partition_once(frame, stores, erase, rows_read):
    stores[1].write(frame([("other", "a", sept(2))] * 1000))
    assert 1000 <= rows_read(erase) < 1200


def test_erasure_counts_rows_for_edge_case_partition_values(
    spark, frame, stores, either_join
):
    retained = {
        ("0417", None): 2,
        ("a=b/2 %", sept(1)): 3,
        (None, sept(1)): 1,
        (None, None): 0,
    }
    for (src, day), count in retained.items():
        stores[1].write(frame([(ERASED_ID, src, day)] * 2 + [(None, src, day)] * count))
        stores[1].write(frame([("", "untouched", sept(1))]))
    original_conf = spark.conf.getAll
    report = erase_ids(
        spark, frame([(ERASED_ID,)] * 2, "did string"), *[s.path for s in stores]
    )
    counts = [
        ("records", *partition, count + 2, count, 1)
        for partition, count in retained.items()
    ]
    assert row_counts(report) == Counter(
        [*counts, ("records", "untouched", sept(1), 4, 4, 0)]
    )
    assert spark.conf.getAll == original_conf


def test_erasure_reports_actual_stored_row_counts(erase):
    with patch("idcohort.plans.removal.rewrite"):
        assert {row.rows_before - row.rows_after for row in erase().collect()} == {0}


def test_file_with_multiple_splits_is_counted_once(spark, configure, stores):
    configure({"parquet.block.size": 4096, "spark.sql.files.maxPartitionBytes": "8k"})
    ids = spark.range(20_000, numPartitions=1).toDF("did")
    stores[0].write(ids.withColumns({"src": lit("a"), "dt": lit(sept(1))}))
    assert row_counts(stores[0].count_rows(COHORT_SCHEMA)) == {
        ("a", sept(1), 20_000): 1
    }


def test_rerun_completes_interrupted_erasure(stores, erase, stop_during_swap, tmp_path):
    with stop_during_swap(), pytest.raises(SimulatedCrash):
        erase()
    erase()
    assert_erased(stores, tmp_path)


def test_error_lists_orphaned_data_containing_device(
    spark, frame, stores, erase, stop_during_swap
):
    stores[0].write(frame(ERASED_ROWS))
    with stop_during_swap(), pytest.raises(SimulatedCrash):
        compact_cohorts(spark, stores[0].path)
    frame(ERASED_ROWS).write.partitionBy("src").parquet(
        f"{stores[1].path}/_temporary/7/task_1"
    )
    with pytest.raises(
        RuntimeError, match="delete .*/_rewrites/copy-.*records/_temporary"
    ):
        erase()


def sample(fractions: dict[str, float], *days: int) -> list[tuple]:
    sampled = [
        (did, src) for src in fractions for did in IDS if drawn(fractions[src], 42, did)
    ]
    return [(did, src, sept(day)) for did, src in sampled for day in days]


@pytest.fixture
def change(spark, frame, stores, tmp_path):
    initial_fractions = dict.fromkeys("abc", 0.5)
    stores[0].write(frame(sample(initial_fractions, 15, 22)))
    stores[1].write(frame(sample(initial_fractions, 17, 17)))

    def run(fractions: dict[str, float]):
        settings = frame(list(fractions.items()), "src string, frac double")
        paths = [store.path for store in stores]
        return change_fractions(spark, f"{tmp_path}/events", settings, *paths, 0.5)

    return run


def assert_matches_fresh_sample(
    stores: list[Store], fractions: dict[str, float]
) -> None:
    assert row_counts(stores[0].read(COHORT_SCHEMA)) == Counter(
        sample(fractions, 15, 22)
    )
    assert row_counts(stores[1].read(COHORT_SCHEMA)) == Counter(
        sample(fractions, 17, 17)
    )


def test_fraction_change_is_idempotent_and_matches_fresh_run(
    frame, stores, change, tmp_path
):
    frame(sample(dict.fromkeys("abc", 1), 10, 17, 17)).write.parquet(
        f"{tmp_path}/events"
    )
    untouched = set().union(
        *(list_data_files(store.folder(("c",))) for store in stores)
    )
    # Simulate an interrupted run by adding only some of the new members and records first.
    change({"a": 0.7})
    for _ in range(2):
        change({"a": 0.9, "b": 0.2, "c": 7.0})
        assert_matches_fresh_sample(stores, {"a": 0.9, "b": 0.2, "c": 0.5})
    assert untouched < list_data_files(tmp_path)


def test_lowering_fraction_needs_no_events_and_is_crash_safe(
    stores, change, stop_during_swap
):
    with stop_during_swap(), pytest.raises(SimulatedCrash):
        change({"a": 0.0, "b": 0.2})
    change({"a": 0.0, "b": 0.2})
    assert_matches_fresh_sample(stores, {"b": 0.2, "c": 0.5})


def test_fraction_change_rejects_sample_with_different_seed(
    frame, stores, change, tmp_path
):
    stores[0].write(frame([(did, "b", sept(8)) for did in IDS if drawn(0.5, 7, did)]))
    files = list_data_files(tmp_path)
    with pytest.raises(ValueError, match="not a hash draw"):
        change({"b": 0.2})
    assert list_data_files(tmp_path) == files
