"""Tests for job recovery, idempotent reruns, late-arriving data, and store compaction and auditing."""

from collections import Counter
from functools import partial
from unittest.mock import patch

import pytest

from idcohort import DateRange, Store
from idcohort.dataset import COHORT_SCHEMA, NEXT_WEEK
from idcohort.plans.compaction import compact_cohorts
from idcohort.plans.daily import run_daily
from idcohort.plans.late_merge import run_late_merge
from idcohort.plans.registry import MemberRegistry
from idcohort.plans.resume import run_daily_resumable
from idcohort.reports.audit import audit_records
from idcohort.sources.ledger import DayLedger
from idcohort.sources.saved_copies import IncompleteRewriteError
from tests.helpers import SimulatedCrash, list_data_files, row_counts, sept

DELIVERY_SCHEMA = "did string, src string, dt date, dt_log date, note string"


@pytest.fixture
def events(spark, tmp_path):
    return Store(spark, str(tmp_path / "events"))


@pytest.fixture
def records(spark, tmp_path):
    return Store(spark, str(tmp_path / "records"))


@pytest.fixture
def cohorts(spark, frame, tmp_path):
    store = Store(spark, str(tmp_path / "cohorts"))
    store.write(frame([("member", "a", sept(15))]))
    return store


def test_restart_keeps_finished_days_and_overwrites_unfinished(
    spark, frame, events, cohorts, records
):
    expected_rows = [("member", "a", sept(day)) for day in (16, 16, 18, 19)]
    events.write(frame([*expected_rows, ("other", "a", sept(17))]))
    job_args = (spark, events.path, "a", cohorts.path, records.path, sept(15))
    ledger = DayLedger(spark, records.path, "a", sept(15))
    date_range = DateRange(sept(16), sept(19))

    def crash_mid_run(day) -> None:
        if day == sept(18):
            raise SimulatedCrash

    with pytest.raises(SimulatedCrash):
        run_daily_resumable(*job_args, date_range, on_stored=crash_mid_run)
    assert [ledger.is_finished(day) for day in date_range.days()] == [
        True,
        True,
        False,
        False,
    ]
    finished_files, unfinished_files = (
        list_data_files(records.folder(("a", sept(day)))) for day in (16, 18)
    )

    assert run_daily_resumable(*job_args, date_range) == 2
    files = list_data_files(records.path)
    assert finished_files <= files and unfinished_files and not unfinished_files & files
    assert row_counts(records.read(COHORT_SCHEMA)) == Counter(expected_rows)
    assert run_daily_resumable(*job_args, date_range) == 0
    assert list_data_files(records.path) == files


def test_days_are_backfilled_once_cohort_exists(
    spark, frame, events, records, tmp_path
):
    events.write(frame([("member", "a", sept(16))]))
    cohorts = Store(spark, str(tmp_path / "cohorts"))
    date_range = DateRange(sept(16), sept(17))
    processed_days = []
    job_args = (
        spark,
        events.path,
        "a",
        cohorts.path,
        records.path,
        sept(15),
        date_range,
    )
    run = partial(
        run_daily_resumable, *job_args, days_per_step=2, on_stored=processed_days.append
    )
    assert (run(), run()) == (0, 0) and processed_days == date_range.days()
    cohorts.write(frame([("member", "a", sept(15))]))
    assert (run(), run()) == (1, 0) and processed_days == date_range.days() * 2


def test_resume_skips_only_days_finished_with_same_cohort(spark, records):
    DayLedger(spark, records.path, "a", sept(15)).mark_finished(sept(17))
    DayLedger(spark, records.path, "a", sept(8)).mark_finished(sept(19))
    job_args = (spark, "events", "a", "cohorts", records.path, sept(15))
    with patch("idcohort.plans.resume.run_daily", return_value=0) as mock_run_daily:
        run_daily_resumable(*job_args, NEXT_WEEK, days_per_step=3)
    steps = [call.args[-1] for call in mock_run_daily.call_args_list]
    assert [(step.start.day, step.end.day) for step in steps] == [
        (16, 16),
        (18, 20),
        (21, 22),
    ]


def test_late_merge_appends_only_missing_rows(spark, frame, events, cohorts, records):
    on_time_rows = [("member", "a", sept(day), sept(day), "x") for day in (16, 17)]
    duplicate_row = ("member", "a", sept(16), sept(18), None)
    latest_row = ("member", "a", sept(19), sept(30), "x")
    delivered_df = frame(
        [*on_time_rows, *[duplicate_row] * 3, latest_row], DELIVERY_SCHEMA
    )
    events.write(delivered_df)
    records.write(frame([*on_time_rows, duplicate_row], DELIVERY_SCHEMA))
    initial_files = list_data_files(records.path)
    merge = partial(
        run_late_merge, spark, events.path, cohorts.path, records.path, sept(15)
    )

    assert merge(NEXT_WEEK, deliveries=sept(18)) == 2
    assert merge(NEXT_WEEK) == 1
    merged_files = list_data_files(records.path)
    assert merge(NEXT_WEEK) == 0
    assert initial_files < merged_files == list_data_files(records.path)
    assert list_data_files(records.folder(("a", sept(17)))) <= initial_files
    assert row_counts(records.read(delivered_df.schema)) == row_counts(delivered_df)


def test_compaction_skips_clean_partitions(spark, frame, cohorts):
    clean_files = list_data_files(cohorts.path)
    for did in "xyz":
        cohorts.write(
            frame([(did, "0417", sept(1)), ("", "b", sept(8)), (None, "c", sept(8))])
        )
    assert set(row_counts(compact_cohorts(spark, cohorts.path, max_files=2))) == {
        ("a", sept(15), 1, 0, 0, 1),
        ("0417", sept(1), 3, 0, 0, 3),
        ("b", sept(8), 3, 0, 2, 1),
        ("c", sept(8), 3, 3, 0, 0),
    }
    compacted_files = list_data_files(cohorts.path)
    assert clean_files <= compacted_files
    assert max(Counter(file.parent for file in compacted_files).values()) <= 2
    compact_cohorts(spark, cohorts.path, max_files=2)
    assert list_data_files(cohorts.path) == compacted_files


def test_compaction_preserves_column_present_in_only_some_partitions(
    spark, frame, cohorts
):
    counts_df = frame(
        [("x", "b", sept(8), 3)] * 2, "did string, src string, dt date, records long"
    )
    cohorts.write(counts_df)
    compact_cohorts(spark, cohorts.path)
    assert row_counts(cohorts.read(counts_df.schema, [("b",)])) == {
        ("x", "b", sept(8), 3): 1
    }


def test_interrupted_compaction_recovers_without_data_loss(
    spark, frame, cohorts, stop_during_swap
):
    member_rows = [
        ("member", "a", sept(15)),
        ("x", "0417", sept(8)),
        ("y", "0417", sept(8)),
    ]
    cohorts.write(frame(member_rows * 2))
    with stop_during_swap(), pytest.raises(SimulatedCrash):
        compact_cohorts(spark, cohorts.path)
    compact_cohorts(spark, cohorts.path)
    assert row_counts(cohorts.read(COHORT_SCHEMA)) == Counter(member_rows)


def test_jobs_reject_store_with_incomplete_compaction(
    spark, frame, events, cohorts, records, stop_during_swap
):
    events.write(frame([("member", "a", sept(16))]))
    job_args = (spark, events.path, "a", cohorts.path, records.path, sept(15), sept(16))
    run_daily(*job_args)
    cohorts.write(frame([("member", "a", sept(15))]))
    with stop_during_swap(), pytest.raises(SimulatedCrash):
        compact_cohorts(spark, cohorts.path)

    with pytest.raises(IncompleteRewriteError):
        run_daily(*job_args, mode="replace")
    with pytest.raises(IncompleteRewriteError):
        cohorts.write(frame([("late", "a", sept(15))]))
    assert records.read(COHORT_SCHEMA).count() == 1
    compact_cohorts(spark, cohorts.path)
    assert run_daily(*job_args, mode="replace") == 1


def test_replayed_registry_load_leaves_files_unchanged(spark, frame, tmp_path):
    registry = MemberRegistry(spark, str(tmp_path))
    older_cohort_df = frame(
        [("x", "a", sept(8)), ("x", "a", sept(8)), (None, "a", sept(8))]
    )
    registry.load(frame([("x", "a", sept(22))]))
    registry.load(older_cohort_df)
    files_before_replay = list_data_files(tmp_path)
    registry.load(older_cohort_df)
    assert list_data_files(tmp_path) == files_before_replay
    assert row_counts(registry.read()) == {("a", "x", sept(8), sept(22), 2): 1}


def test_audit_detects_missing_and_duplicate_rows_when_counts_match(frame):
    missing_row, duplicate_row = (
        ("member", "a", sept(16), sept(16), note) for note in ("x", None)
    )
    non_member_row = ("other", "a", sept(17), sept(17), None)
    report_df = audit_records(
        frame([duplicate_row, duplicate_row, non_member_row], DELIVERY_SCHEMA),
        frame([missing_row, duplicate_row, non_member_row], DELIVERY_SCHEMA),
        frame([("member", "a", sept(15))]),
        sept(15),
        NEXT_WEEK,
    )
    assert set(row_counts(report_df)) == {
        ("a", sept(16), 2, 2, 1, 1),
        ("a", sept(17), 0, 1, 0, 1),
    }
