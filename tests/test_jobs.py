"""Filesystem integration tests for the weekly and daily jobs. All IDs are synthetic."""

import logging
import os
from collections import Counter
from dataclasses import replace
from itertools import combinations
from pathlib import Path

import pytest

from idcohort import CohortJob, DateRange, Draw, Store, run_two_window
from idcohort.dataset import COHORT_SCHEMA, NEXT_WEEK, WEEK
from idcohort.functions.device_ids import PLACEHOLDER_ID
from idcohort.plans.daily import run_daily_backfill
from idcohort.plans.requests import run_daily_requests, run_weekly_requests
from idcohort.plans.weekly import (
    run_weekly,
    run_weekly_all_sources,
    run_weekly_backfill,
    run_weekly_checked,
)
from tests.helpers import list_data_files, drawn, row_counts, sept, distinct_values

IDS = [str(n) for n in range(40)]
SAMPLED_IDS = [did for did in IDS if drawn(0.5, 42, did)]
WEEKLY_REQUEST_SCHEMA = (
    "request_id long, src string, id_from string, id_to string, frac double, salt int"
)


@pytest.fixture(scope="module")
def event_path(spark, frame, tmp_path_factory):
    """Write one event per ID, source and day, plus one ID absent from the sampling week."""
    event_rows = [
        (did, src, sept(day))
        for did in [*IDS, None]
        for src in "ab"
        for day in (10, 17, 18)
    ]
    store = Store(spark, str(tmp_path_factory.mktemp("events")))
    store.write(frame([*event_rows, ("newcomer", "a", sept(18))]))
    return store.path


@pytest.fixture
def job(spark, event_path, tmp_path):
    return CohortJob(
        spark, event_path, "a", str(tmp_path / "cohorts"), str(tmp_path / "records")
    )


@pytest.fixture
def stored(spark):
    return lambda path: row_counts(Store(spark, path).read(COHORT_SCHEMA))


def rows(ids, sources, *days):
    return Counter(
        (did, src, sept(day)) for did in ids for src in sources for day in days
    )


def test_daily_stage_uses_stored_cohort_and_both_stages_log_counts(job, stored, caplog):
    caplog.set_level(logging.INFO, "idcohort")
    assert job.run_weekly("2018-09-09", "2018-09-15", fraction=1) == 40
    assert job.run_daily("2018-09-15", "2018-09-18") == 40
    assert stored(job.cohort_path) == rows(IDS, "a", 15)
    assert stored(job.record_path) == rows(IDS, "a", 18)
    assert "stored 40 IDs" in caplog.text and "stored 40 records" in caplog.text


@pytest.mark.parametrize("mode, copies", [("append", 2), ("replace", 1)])
def test_rerunning_both_stages_respects_write_mode(job, stored, mode, copies):
    job = replace(job, mode=mode)
    for _ in range(2):
        job.run_weekly(sept(9), sept(15), 0.5)
        assert job.run_daily(sept(15), sept(18), all_sources=True) == 2 * len(
            SAMPLED_IDS
        )
    assert stored(job.cohort_path) == rows(SAMPLED_IDS * copies, "a", 15)
    assert stored(job.record_path) == rows(SAMPLED_IDS * copies, "ab", 18)


def test_replace_with_empty_result_clears_only_target_partition(job, stored):
    job = replace(job, mode="replace")
    job.run_weekly(sept(9), sept(15), 0.5)
    job.run_daily(sept(15), DateRange(sept(17), sept(18)))
    assert job.run_weekly(sept(9), sept(15), 0) == 0
    assert job.run_daily(sept(15), sept(18)) == 0
    assert stored(job.record_path) == rows(SAMPLED_IDS, "a", 17)


def test_missing_cohort_warns_and_writes_no_records(job, caplog):
    assert job.run_daily(sept(15), sept(18)) == 0
    assert "holds no cohort" in caplog.text


@pytest.mark.parametrize(
    "call",
    [
        lambda job: job.run_weekly("2018-9-9", "2018-09-15"),
        lambda job: job.run_weekly(sept(15), sept(9)),
        lambda job: job.run_weekly(sept(9), sept(15), 1.5),
        lambda job: job.run_daily(sept(15), "2018-09-31"),
        lambda job: job.run_daily("last week", sept(18)),
        lambda job: replace(job, src="").run_weekly(sept(9), sept(15)),
        lambda job: replace(job, id_col="user").run_daily(sept(15), sept(18)),
        lambda job: replace(job, cohort_path=job.event_path).run_weekly(
            sept(9), sept(15)
        ),
        lambda job: replace(job, record_path=job.cohort_path).run_daily(
            sept(15), sept(18)
        ),
        lambda job: replace(job, mode="merge").run_weekly(sept(9), sept(15)),
        lambda job: replace(job, max_files=0).run_weekly(sept(9), sept(15)),
    ],
)
def test_invalid_arguments_raise_before_writing(job, tmp_path, call):
    with pytest.raises(ValueError):
        call(job)
    assert not list(tmp_path.iterdir())


def test_rejects_event_path_aliases_as_output(job, tmp_path):
    event_dir = Path(job.event_path)
    (tmp_path / "link").symlink_to(event_dir)
    original_files = list_data_files(event_dir)
    aliases = [
        event_dir.as_uri(),
        os.path.relpath(event_dir),
        f"{event_dir}-other/../{event_dir.name}",
    ]
    for alias in [*aliases, f"{tmp_path}/link"]:
        with pytest.raises(ValueError, match="folder of its own"):
            replace(job, record_path=alias, mode="replace").run_daily(
                sept(15), sept(18)
            )
    assert list_data_files(event_dir) == original_files


def test_cohort_with_different_id_column_raises(spark, frame, job):
    accounts = frame([(1, "a", sept(15))], "account_id long, src string, dt date")
    Store(spark, job.cohort_path).write(accounts)
    with pytest.raises(ValueError, match="lacks the column"):
        job.run_daily(sept(15), sept(18))
    with pytest.raises(ValueError, match="lacks the column"):
        run_daily_backfill(spark, job.event_path, job.cohort_path, job.record_path)


def test_excluded_ids_are_not_sampled(spark, frame, job, stored):
    excluded = frame([(SAMPLED_IDS[0],), (SAMPLED_IDS[0],), (None,)], "did string")
    run_weekly(
        spark, job.event_path, "a", job.cohort_path, WEEK, Draw(0.5), excluded=excluded
    )
    assert stored(job.cohort_path) == rows(SAMPLED_IDS[1:], "a", 15)


def test_prunes_unrequested_delivery_partitions(spark, frame, job, stored, tmp_path):
    event_rows = [("x", "a", sept(day), sept(day + 1)) for day in (10, 18)]
    event_store = Store(spark, str(tmp_path / "events"), ("src", "dt_log"))
    event_store.write(frame(event_rows, "did string, src string, dt date, dt_log date"))
    # Add a later delivery partition with a deliberately corrupt file, so reading it would fail.
    corrupt_partition = Path(event_store.folder(("a", sept(30))))
    corrupt_partition.mkdir()
    (corrupt_partition / "part.parquet").write_text("not Parquet")

    job = replace(job, event_path=event_store.path)
    job.run_weekly(sept(9), sept(15), 1, deliveries=DateRange(sept(9), sept(16)))
    job.run_daily(sept(15), sept(18), deliveries=sept(19))
    assert stored(job.record_path) == rows("x", "a", 18)


@pytest.mark.parametrize("root", ["", "/year=2018"])
def test_both_stages_read_from_delivery_store_root(
    spark, frame, job, stored, tmp_path, root
):
    days = [(10, 9), (18, 18), (18, 30)]
    event_rows = [
        ("x", src, sept(day), sept(log_day), 2018)
        for src in "ab"
        for day, log_day in days
    ]
    event_store = Store(spark, str(tmp_path / "events"), ("year", "src", "dt_log"))
    event_store.write(
        frame(event_rows, "did string, src string, dt date, dt_log date, year int")
    )
    # Deliberately corrupt the other source's files, so reading them would fail.
    for file in list_data_files(event_store.folder((2018, "b"))):
        file.write_text("not Parquet")

    job = replace(job, event_path=event_store.path + root)
    job.run_weekly(sept(9), sept(15), 1)
    job.run_daily(sept(15), sept(18))
    assert stored(job.record_path) == rows("xx", "a", 18)


def test_two_window_job_returns_written_row_count(spark, job, stored):
    source_path = str(Path(job.event_path, "src=b"))
    count = run_two_window(
        spark, source_path, job.record_path, WEEK, NEXT_WEEK, Draw(0.5)
    )
    assert stored(job.record_path) == rows(SAMPLED_IDS, "b", 17, 18)
    assert count == 2 * len(SAMPLED_IDS)


def test_checked_run_counts_every_row_as_usable_or_quarantined(
    spark, frame, job, tmp_path
):
    device_id = "0a1b2c3d-0000-4000-8000-00000000abcd"
    reasons = {
        None: "null_id",
        f" {PLACEHOLDER_ID}": "placeholder_id",
        "Unknown ": "malformed_id",
    }
    input_path = str(tmp_path / "events")
    quarantine_path = str(tmp_path / "quarantine")
    event_rows = rows(
        [device_id, device_id.upper(), f"{device_id} ", *reasons], "a", 10
    )
    frame(list(event_rows)).write.parquet(input_path)

    run = run_weekly_checked(
        spark, input_path, "a", job.cohort_path, quarantine_path, WEEK, Draw(1)
    )
    assert (run.usable_rows, run.quarantined_rows, run.ids_stored) == (3, 3, 1)
    assert (
        dict(spark.read.parquet(quarantine_path).select("did", "reason").collect())
        == reasons
    )
    assert row_counts(spark.read.parquet(job.cohort_path).select("did", "records")) == {
        (device_id, 3): 1
    }


def test_skips_and_reports_only_sources_with_invalid_or_missing_settings(
    spark, frame, job, stored
):
    settings = frame(
        [
            ("a", 0.5, None, 1),
            ("c", float("nan"), 1, 1),
            ("d", None, None, 0),
            ("", 1.0, 1, 1),
        ],
        "src string, frac double, salt int, num_files int",
    )
    run = run_weekly_all_sources(spark, job.event_path, settings, job.cohort_path, WEEK)
    reasons = {
        "b": "no_settings",
        "c": "bad_fraction",
        "d": "bad_num_files",
        "": "bad_source",
    }
    assert dict(run.skipped.collect()) == reasons
    assert stored(job.cohort_path) == rows(SAMPLED_IDS, "a", 15)
    assert len(list_data_files(job.cohort_path)) == 1


def test_backfills_replace_earlier_runs_and_report_days_without_a_cohort(
    spark, job, stored
):
    job.run_weekly(sept(9), sept(15), 1)
    job.run_daily(sept(15), sept(18))
    paths = (job.event_path, job.cohort_path)
    run_weekly_backfill(spark, *paths, Draw(0.5), mode="replace")
    run = run_daily_backfill(spark, *paths, job.record_path, mode="replace")
    assert stored(job.record_path) == rows(SAMPLED_IDS, "ab", 17, 18)
    assert set(row_counts(run.skipped)) == {("a", sept(10), 41), ("b", sept(10), 41)}


def test_skip_reports_are_written_without_truncation(
    spark, frame, job, tmp_path, caplog
):
    input_path = str(tmp_path / "events")
    sources = [f"source {n}" for n in range(120)]
    frame(list(rows("x", sources, 10))).write.parquet(input_path)
    settings = frame([], "src string, frac double, salt int, num_files int")
    for run in (
        run_weekly_all_sources(spark, input_path, settings, job.cohort_path, WEEK),
        run_daily_backfill(spark, input_path, job.cohort_path, job.record_path),
    ):
        assert distinct_values(spark.read.parquet(run.report_path), "src") == set(
            sources
        )
        assert any(
            "skipped 120" in line and run.report_path in line
            for line in caplog.messages
        )


def test_last_valid_weekly_request_for_a_cohort_is_stored(spark, frame, job, stored):
    cases = [(1, 1.0), (2, 0.5), (3, 7.0)]
    requests = frame(
        [
            (request_id, "a", "2018-09-09", "2018-09-15", frac, None)
            for request_id, frac in cases
        ],
        WEEKLY_REQUEST_SCHEMA,
    )
    outcomes = run_weekly_requests(spark, job.event_path, requests, job.cohort_path)
    expected = [
        (1, "ok", 40, 40),
        (2, "ok", 40, len(SAMPLED_IDS)),
        (3, "bad_fraction", None, None),
    ]
    assert row_counts(outcomes) == Counter(expected)
    assert stored(job.cohort_path) == rows(SAMPLED_IDS, "a", 15)


def test_many_date_ranges_for_one_source_are_counted_independently(spark, frame, job):
    ranges = list(combinations(range(1, 21), 2))
    request_rows = [
        (n, "a", str(sept(a)), str(sept(b)), 0.0, 1) for n, (a, b) in enumerate(ranges)
    ]
    requests = frame(request_rows, WEEKLY_REQUEST_SCHEMA)
    outcomes = run_weekly_requests(spark, job.event_path, requests, job.cohort_path)
    daily_id_counts = {10: 40, 17: 40, 18: 41}
    expected = [
        max(daily_id_counts.get(day, 0) for day in range(a, b + 1)) for a, b in ranges
    ]
    assert [row.ids_in for row in sorted(outcomes.collect())] == expected


def test_last_valid_daily_request_for_a_day_is_stored(spark, frame, job, stored):
    Store(spark, job.cohort_path).write(
        frame(list(rows(IDS, "a", 8) + rows(SAMPLED_IDS, "a", 15)))
    )
    cases = [(1, 15), (2, 8), (3, 15), (4, 1)]
    requests = frame(
        [(request_id, "a", str(sept(day)), "2018-09-18") for request_id, day in cases],
        "request_id long, src string, id_date string, record_day string",
    )
    outcomes = run_daily_requests(
        spark, job.event_path, requests, job.cohort_path, job.record_path
    )
    expected_counts = {1: len(SAMPLED_IDS), 2: 40, 3: len(SAMPLED_IDS), 4: None}
    assert dict(outcomes.select("request_id", "records").collect()) == expected_counts
    assert stored(job.record_path) == rows(SAMPLED_IDS, "a", 18)
    assert not any(job.event_path in file for file in outcomes.inputFiles())
