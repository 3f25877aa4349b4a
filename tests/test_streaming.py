"""Streaming job tests, including batch replay after a crash between the write and the commit."""

from collections import Counter
from datetime import datetime
from decimal import Decimal
from functools import partial
from itertools import product
from unittest.mock import patch

import pytest
from pyspark.sql.functions import lit

from idcohort import Draw, Store
from idcohort.dataset import COHORT_SCHEMA, NEXT_WEEK, WEEK
from idcohort.operators.cohorts import CohortHistory
from idcohort.operators.joins import BROADCAST_BYTES_CONF
from idcohort.streaming.monitoring import DailyCounts, LastSeen
from idcohort.streaming.runner import read_file_stream
from idcohort.streaming.sampling import start_daily_records, start_weekly_ids
from idcohort.streaming.two_window import TwoWindowStream
from tests.helpers import (
    list_data_files,
    capture_stdout,
    row_counts,
    sept,
    distinct_values,
)

PRICED_EVENT_SCHEMA = "did string, src string, dt date, price decimal(10,4)"
EDGE_CASE_COHORTS = [
    *[("x", src, sept(8)) for src in ("a", "a", "", None)],
    *[(did, "a", sept(8)) for did in ("", None)],
    (None, "a", sept(15)),
]


@pytest.fixture
def run_each_batch_twice(spark, tmp_path):
    input_path = str(tmp_path / "inbox")
    checkpoint_dir = tmp_path / "progress"

    def run(job, *batches):
        for batch_id, batch_df in enumerate(batches):
            batch_df.write.mode("append").parquet(input_path)
            job(
                read_file_stream(spark, input_path, batch_df.schema),
                str(checkpoint_dir),
            ).awaitTermination()
            for commit_file in (checkpoint_dir / "commits").glob(f"*{batch_id}*"):
                commit_file.unlink()
        job(
            read_file_stream(spark, input_path, batch_df.schema), str(checkpoint_dir)
        ).awaitTermination()

    return run


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def cohorts(frame):
    return frame([("x", "a", sept(8)), ("x", "a", sept(8)), ("y", "a", sept(8))])


@pytest.fixture
def thousand_ids(spark, frame, tmp_path):
    """Return a factory that writes the same 1,000 IDs to Parquet for a given day and reads them back."""

    def write_and_read(day):
        path = str(tmp_path / f"ids-{day}")
        frame(
            [(str(n), "a", day, None) for n in range(1000)], PRICED_EVENT_SCHEMA
        ).write.parquet(path)
        return spark.read.parquet(path)

    return write_and_read


def test_weekly_ids_are_deduplicated(spark, frame, run_each_batch_twice, output):
    run_each_batch_twice(
        partial(start_weekly_ids, cohort_path=output, draw=Draw(1)),
        frame([("x", "a", sept(16)), ("x", "a", sept(17)), (None, "a", sept(17))]),
        frame([("x", "a", sept(22)), ("x", "a", sept(2)), ("y", "", sept(2))]),
    )
    cohorts_df = Store(spark, output).read(COHORT_SCHEMA)
    assert row_counts(cohorts_df) == {("x", "a", sept(22)): 1, ("x", "a", sept(8)): 1}


def test_weekly_ids_reject_bernoulli_sampling(frame, output):
    with pytest.raises(ValueError, match="Bernoulli"):
        start_weekly_ids(frame([]), output, output, Draw(method="bernoulli"))


def test_daily_records_preserve_input_duplicates(
    spark, frame, run_each_batch_twice, cohorts, output
):
    record = ("x", "a", sept(9))
    run_each_batch_twice(
        partial(start_daily_records, cohorts=cohorts, record_path=output),
        frame([record, record, ("z", "a", sept(9))]),
        frame([record, ("x", "a", sept(8))]),
    )
    assert row_counts(Store(spark, output).read(COHORT_SCHEMA)) == {record: 3}


@pytest.mark.parametrize(("limit", "passes"), [(1 << 20, 3), (1000, 5)])
def test_daily_records_scan_count(
    spark, configure, thousand_ids, rows_read, output, tmp_path, limit, passes
):
    """The batch is scanned once; the cohort twice if small enough to broadcast, otherwise four times."""
    configure({BROADCAST_BYTES_CONF: limit})
    cohorts_df = thousand_ids(sept(8))
    events_df = thousand_ids(sept(9))
    events_df.write.parquet(f"{tmp_path}/inbox")
    stream_df = read_file_stream(spark, f"{tmp_path}/inbox", events_df.schema)
    job = partial(
        start_daily_records, stream_df, f"{tmp_path}/progress", cohorts_df, output
    )
    assert rows_read(lambda: job().awaitTermination()) // 1000 == passes
    assert spark.read.parquet(output).count() == 1000


def test_restart_reuses_cohort_history(
    spark, thousand_ids, rows_read, output, tmp_path
):
    history = CohortHistory(thousand_ids(sept(8)))
    (tmp_path / "inbox").mkdir()
    stream_df = read_file_stream(spark, f"{tmp_path}/inbox", COHORT_SCHEMA)
    job = partial(
        start_daily_records, stream_df, f"{tmp_path}/progress", history, output
    )
    assert rows_read(lambda: job().awaitTermination()) == 0


@pytest.mark.usefixtures("either_join")
def test_daily_records_handle_edge_case_join_keys(
    spark, frame, run_each_batch_twice, output
):
    make_accounts_df = partial(frame, columns="account string, src string, dt date")
    keys = product(
        ("x", "X", "", None), ("a", "b", "", None), (sept(8), sept(9), sept(16), None)
    )
    cohorts_df = make_accounts_df(EDGE_CASE_COHORTS)
    events_df = make_accounts_df(list(keys) * 2)
    job = partial(
        start_daily_records, cohorts=cohorts_df, record_path=output, id_col="account"
    )
    run_each_batch_twice(job, make_accounts_df([]), events_df)
    records_df = Store(spark, output).read(events_df.schema)
    assert row_counts(records_df) == {("x", "a", sept(9)): 2, ("", "a", sept(9)): 2}


@pytest.mark.usefixtures("no_broadcast")
def test_daily_records_split_skewed_join_partition(
    spark, configure, cohorts, output, tmp_path
):
    size_settings = (
        "advisoryPartitionSizeInBytes",
        "skewJoin.skewedPartitionThresholdInBytes",
    )
    configure({f"spark.sql.adaptive.{setting}": "10k" for setting in size_settings})
    keys = {"did": lit("x"), "src": lit("a"), "dt": lit(sept(9))}
    events_df = spark.range(40_000, numPartitions=8).withColumns(keys)
    events_df.write.parquet(f"{tmp_path}/inbox")
    stream_df = read_file_stream(spark, f"{tmp_path}/inbox", events_df.schema)
    query = start_daily_records(stream_df, f"{tmp_path}/progress", cohorts, output)
    query.awaitTermination()
    assert "skew=true" in capture_stdout(query.explain)
    assert len(list_data_files(output)) > 1
    assert spark.read.parquet(output).count() == 40_000


def test_records_are_buffered_until_id_qualifies(
    spark, frame, run_each_batch_twice, output
):
    early_records = [("x", "a", sept(16))] * 2
    later_record = ("x", "", sept(22))
    job = TwoWindowStream(output, WEEK, NEXT_WEEK, fraction=1)
    run_each_batch_twice(
        job.start,
        frame([*early_records, ("never qualifies", "a", sept(16))]),
        frame([("x", "a", sept(9)), ("x", "b", sept(10))]),
        frame([("x", "a", sept(15)), later_record]),
    )
    assert row_counts(job.read(spark, COHORT_SCHEMA)) == Counter(
        [*early_records, later_record]
    )
    assert list_data_files(Store(spark, output).folder(("a", sept(16))))


def test_emitted_records_are_not_reread_from_buffer(spark, frame, output):
    job = TwoWindowStream(output, WEEK, NEXT_WEEK, fraction=1, buckets=4)
    records = [(str(n), "a", sept(16)) for n in range(1, 21)]
    original_read = Store.read
    scanned_ids = []

    def spy_read(store, schema, partitions=None):
        df = original_read(store, schema, partitions)
        if store.path.endswith("_waiting"):
            scanned_ids.extend(map(int, distinct_values(df)))
        return df

    job.process(frame(records), 0)
    for batch_id in range(1, 21):
        scanned_ids.clear()
        with patch.object(Store, "read", spy_read):
            job.process(frame([(str(batch_id), "a", sept(9))]), batch_id)
        assert min(scanned_ids) == batch_id and len(set(scanned_ids)) < 10
    assert row_counts(job.read(spark, COHORT_SCHEMA)) == Counter(records)


def test_daily_counts_read_only_active_cohort_partitions(
    spark, frame, output, tmp_path
):
    store = Store(spark, str(tmp_path / "cohorts"))
    store.write(frame([("x", src, sept(day)) for src in "ab" for day in (1, 8, 15)]))
    table = DailyCounts(store.read(COHORT_SCHEMA), output)
    active_files = list_data_files(store.folder(("a", sept(8)))) | list_data_files(
        store.folder(("b", sept(15)))
    )
    # Test-only setup: corrupt all other cohorts once the calendar is built, so reading them would fail.
    for file in list_data_files(store.path) - active_files:
        file.write_text("not Parquet")
    events = [("x", "a", sept(9), None), ("x", "b", sept(16), None)]
    table.process(
        frame(events, "did string, src string, dt date, price decimal(10,4)"), 0
    )
    assert row_counts(table.read()) == {
        ("a", sept(9), 1, 1, None): 1,
        ("b", sept(16), 1, 1, None): 1,
    }


@pytest.mark.parametrize(("limit", "passes"), [(1 << 20, 4), (1000, 6)])
def test_daily_counts_scan_count(
    configure, thousand_ids, rows_read, output, limit, passes
):
    """Expect two scans of the batch, one of its aggregates, and one of a broadcast cohort (else three)."""
    configure({BROADCAST_BYTES_CONF: limit})
    table = DailyCounts(thousand_ids(sept(8)), output)
    batch_df = thousand_ids(sept(9))
    assert rows_read(partial(table.process, batch_df, 0)) // 1000 == passes
    assert row_counts(table.read()) == {("a", sept(9), 1000, 1000, None): 1}


@pytest.mark.usefixtures("either_join")
def test_daily_counts_handle_edge_case_join_keys(frame, output):
    table = DailyCounts(frame(EDGE_CASE_COHORTS), output)
    table.process(frame([], PRICED_EVENT_SCHEMA), 0)
    keys = product(
        ("x", "X", "", None), ("a", "b", "", None), (sept(8), sept(9), sept(16), None)
    )
    table.process(
        frame([(*key, Decimal(1)) for key in keys] * 2, PRICED_EVENT_SCHEMA), 1
    )
    expected_rows = [
        ("a", sept(9), 4, 2, 4),
        ("", sept(9), 2, 1, 2),
        ("", sept(16), 2, 1, 2),
    ]
    assert row_counts(table.read()) == Counter(expected_rows)


def test_non_member_events_do_not_rewrite_daily_partition(frame, cohorts, output):
    table = DailyCounts(cohorts, output)
    table.process(frame([("x", "a", sept(9), None)], PRICED_EVENT_SCHEMA), 0)
    initial_files = list_data_files(output)
    table.process(frame([("z", "a", sept(9), None)], PRICED_EVENT_SCHEMA), 1)
    table.process(
        frame(
            [("z", "a", sept(9), None), ("x", "a", sept(10), None)], PRICED_EVENT_SCHEMA
        ),
        2,
    )
    assert initial_files < list_data_files(output)


def test_daily_counts_include_late_events(frame, run_each_batch_twice, cohorts, output):
    make_events_df = partial(
        frame, columns="did string, src string, dt date, price decimal(10,4)"
    )
    table = DailyCounts(cohorts, output)
    run_each_batch_twice(
        table.start,
        make_events_df([("x", "a", sept(9), Decimal(1)), ("x", "a", sept(30), None)]),
        make_events_df([("x", "a", sept(9), Decimal(2)), ("y", "a", sept(9), None)]),
    )
    assert row_counts(table.read()) == {
        ("a", sept(9), 3, 2, 3): 1,
        ("a", sept(30), 1, 1, None): 1,
    }


def test_last_seen_is_not_overwritten_by_older_event(
    frame, run_each_batch_twice, cohorts, output
):
    make_events_df = partial(frame, columns="did string, src string, ts timestamp_ntz")
    old_ts = datetime(1969, 12, 31)
    new_ts = datetime(2018, 9, 20)
    table = LastSeen(cohorts, output)
    run_each_batch_twice(
        table.start,
        make_events_df([("x", "c", new_ts), ("y", "c", new_ts), ("z", "c", new_ts)]),
        make_events_df([("x", "a", old_ts), ("x", "a", None), ("y", "b", new_ts)]),
    )
    assert row_counts(table.read()) == {
        ("x", 2, old_ts, new_ts, "c"): 1,
        ("y", 2, new_ts, new_ts, "b"): 1,
    }
