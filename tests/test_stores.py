"""Test reading, writing and rewriting partitioned stores."""

from collections import Counter
from pathlib import Path
from unittest.mock import Mock, patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, md5, when

from idcohort import Store, read_events, read_source_folder
from idcohort.dataset import COHORT_SCHEMA, WEEK
from idcohort.plans.relayout import run_relayout
from idcohort.plans.weekly import run_weekly
from idcohort.sources.files import check_paths_disjoint, write_text
from idcohort.sources.merging_table import MergeOnReadTable
from idcohort.sources.queries import days_after_relayout
from idcohort.sources.scratch import materialize, create_scratch_folder, staged
from tests.comparison import assert_matches_sql
from tests.helpers import (
    SimulatedCrash,
    list_data_files,
    explain_plan,
    row_counts,
    sept,
    distinct_values,
)

TOTALS_SCHEMA = "key long, total long"
STRING_DATE_SCHEMA = "did string, src string, dt string"
EDGE_CASE_SOURCES = [
    "0417",
    "1e3",
    "2018-09-15",
    "o'feed",
    "trial a=b/2",
    "50%2F*",
    "Main",
    "main",
]


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


def test_source_names_round_trip_as_partition_values(spark, frame, store):
    rows = [("x", src, sept(1)) for src in EDGE_CASE_SOURCES]
    store.write(frame(rows))
    assert sorted(store.sources()) == sorted(EDGE_CASE_SOURCES)
    assert row_counts(read_events(spark, store.path)) == Counter(rows)
    for row in rows:
        assert row_counts(read_events(spark, store.path, row[1])) == {row: 1}
        assert row_counts(read_source_folder(spark, store.folder(row[1:2]) + "/")) == {
            row: 1
        }


def test_store_accepts_uri_path(spark, frame, tmp_path):
    Store(spark, tmp_path.as_uri()).write(frame([("x", "7", sept(1))]))
    assert row_counts(read_events(spark, tmp_path.as_uri(), "7")) == {
        ("x", "7", sept(1)): 1
    }


def test_store_paths_may_be_siblings_but_must_not_overlap(spark):
    check_paths_disjoint(spark, "/data/events", "/data/events_sample")
    for overlapping in ("/data/events/", "/data/events/src=a", "/data"):
        with pytest.raises(ValueError, match="folder of its own"):
            check_paths_disjoint(spark, "/data/events", overlapping)


def test_string_dates_are_parsed_and_support_predicate_pushdown(spark, frame, store):
    rows = [("x", "a", day) for day in ("2018-09-01", "2018-09-10", None)]
    frame(rows, STRING_DATE_SCHEMA).write.parquet(store.path)
    assert distinct_values(read_events(spark, store.path), "dt") == {
        sept(1),
        sept(10),
        None,
    }
    week_events = read_events(spark, store.path, "a", days=WEEK)
    assert distinct_values(week_events, "dt") == {sept(10)}
    bounds = "GreaterThanOrEqual(dt,2018-09-09)", "LessThanOrEqual(dt,2018-09-15)"
    assert all(bound in explain_plan(week_events) for bound in bounds)


@pytest.mark.parametrize(
    "days",
    [["20180910"], ["10/09/2018"], ["2018-09-10", "2018/09/11"], ["2018-09-10 08:00"]],
)
def test_invalid_date_format_fails_job_before_write(
    spark, frame, store, tmp_path, days
):
    frame([("x", "a", day) for day in days], STRING_DATE_SCHEMA).write.parquet(
        store.path
    )
    with pytest.raises(ValueError, match=f"yyyy-MM-dd.*{days[-1]}"):
        run_weekly(spark, store.path, "a", f"{tmp_path}/cohorts", WEEK, mode="replace")
    assert not (tmp_path / "cohorts").exists()


def test_numeric_date_partitions_are_rejected(spark, frame, store):
    store.write(frame([("x", "a", "20180910")], STRING_DATE_SCHEMA))
    with pytest.raises(ValueError, match="yyyy-MM-dd"):
        read_events(spark, store.path)


def test_error_lists_missing_key_columns(spark, frame, store):
    frame([("x", "a")], "did string, src string").write.parquet(store.path)
    with pytest.raises(ValueError, match=r"lacks the column\(s\) \['user', 'dt'\]"):
        read_events(spark, store.path, id_col="user")


def test_read_source_folder_requires_src_partition_path(spark, store):
    with pytest.raises(ValueError, match="src=<source>"):
        read_source_folder(spark, store.path)


def test_append_preserves_existing_files(frame, store):
    rows = [("x", "a", sept(1)), ("y", "a", None)]
    assert store.write(frame(rows)) == 2
    initial_files = list_data_files(store.path)
    store.write(frame(rows))
    assert initial_files < list_data_files(store.path)
    assert row_counts(store.read(COHORT_SCHEMA)) == Counter(rows * 2)


def test_append_does_not_publish_uncommitted_output_of_killed_run(frame, store):
    task_output_dir = f"{store.path}/_temporary/0/task_1_0000_m_000000"
    frame([("left over", "a", sept(1))]).write.partitionBy("src", "dt").parquet(
        task_output_dir
    )
    store.write(frame([("new", "a", sept(1))]))
    assert distinct_values(store.read(COHORT_SCHEMA)) == {"new"}


def test_replace_overwrites_only_written_or_covered_partitions(frame, store):
    store.write(frame([("old", "a", sept(day)) for day in (1, 2, 3)]))
    untouched = list_data_files(store.folder(("a", sept(3))))
    store.write(
        frame([("new", "a", sept(1))]),
        "replace",
        covers=[("a", sept(2)), ("b", sept(2))],
    )
    assert set(row_counts(store.read(COHORT_SCHEMA))) == {
        ("new", "a", sept(1)),
        ("old", "a", sept(3)),
    }
    assert untouched <= list_data_files(store.path)


def test_large_partition_is_written_in_parallel_within_file_limit(spark, store):
    columns = [md5(col("id").cast("string")), lit("a"), lit(sept(1))]
    df = spark.range(20_000, numPartitions=16).select(columns).toDF("did", "src", "dt")
    assert store.write(df, max_files=4) == 20_000
    assert 1 < len(list_data_files(store.path)) <= 4


@pytest.mark.parametrize("advisory_size", ["100k", "64m"])
def test_uncapped_file_count_scales_with_partition_size(
    spark, configure, store, advisory_size
):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": advisory_size})
    for src, num_rows in {"quiet": 16, "busy": 20_000}.items():
        columns = [md5(col("id").cast("string")), lit(src), lit(sept(1))]
        df = (
            spark.range(num_rows, numPartitions=16)
            .select(columns)
            .toDF("did", "src", "dt")
        )
        store.write(df)
    assert len(list_data_files(store.folder(("quiet",)))) == 1
    assert len(list_data_files(store.folder(("busy",)))) > 3


def test_many_identical_rows_are_written_in_parallel(spark, store):
    columns = [lit("x"), lit("a"), lit(sept(1))]
    store.write(
        spark.range(400_000, numPartitions=16).select(columns).toDF("did", "src", "dt")
    )
    file_row_counts = [
        pq.read_metadata(file).num_rows for file in list_data_files(store.path)
    ]
    assert sum(file_row_counts) == 400_000 and max(file_row_counts) <= 200_000


def test_relayout_writes_more_files_for_larger_partitions(spark, store, tmp_path):
    day = when(col("id") % 100 == 0, lit(sept(1)))
    columns = [md5(col("id").cast("string")), lit("a"), day]
    events = (
        spark.range(20_000, numPartitions=8).select(columns).toDF("did", "src", "dt")
    )
    events.write.parquet(str(tmp_path / "events"))
    run_relayout(
        spark, str(tmp_path / "events"), store.path, max_files=4, rows_per_file=1000
    )
    assert row_counts(store.read(COHORT_SCHEMA)) == row_counts(events)
    assert len(list_data_files(store.folder(("a", sept(1))))) == 1
    assert 1 < len(list_data_files(store.folder(("a", None)))) <= 4


def test_relayout_preserves_daily_totals(spark, odd_tables):
    daily_stats = days_after_relayout(spark, odd_tables)
    totals_sql = """SELECT src, dt, count(*) AS records, sum(price)::DECIMAL(20, 4) AS price_sum
        FROM device_events WHERE src <> '' GROUP BY src, dt"""
    assert_matches_sql(daily_stats.drop("files"), totals_sql, odd_tables)
    assert all(1 <= row.files <= min(50, row.records) for row in daily_stats.collect())


@pytest.fixture
def table(spark, frame, store):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("total").alias("total"))

    initial_df = frame([(n, 1) for n in range(100)], TOTALS_SCHEMA)
    table = MergeOnReadTable(spark, store.path, initial_df.schema, sum_by_key, fan_in=3)
    table.upsert(initial_df, batch_id=0)
    return table


def test_upsert_writes_only_batch_keys_and_replay_is_noop(frame, table):
    existing = list_data_files(table.path)
    batch = frame([(n, 1) for n in range(60)], TOTALS_SCHEMA)
    table.upsert(batch, batch_id=1)
    files = list_data_files(table.path)
    assert (
        existing < files
        and sum(pq.read_metadata(f).num_rows for f in files - existing) == 60
    )
    table.upsert(batch, batch_id=1)
    assert list_data_files(table.path) == files
    assert row_counts(table.read()) == {(n, 1 + (n < 60)): 1 for n in range(100)}


def test_repeated_upserts_are_compacted(frame, table):
    for _ in range(18):
        table.upsert(frame([(0, 1)], TOTALS_SCHEMA))
    assert row_counts(table.read()) == {(n, 1 if n else 19): 1 for n in range(100)}
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 3
    assert len(table.obsolete_folders()) == 16


def test_upsert_retried_after_commit_crash_applies_exactly_once(frame, table):
    def crash_mid_write(spark, path: str, text: str) -> None:
        write_text(spark, path, text[:5])
        raise SimulatedCrash

    with patch(
        "idcohort.sources.merging_table.write_text", crash_mid_write
    ), pytest.raises(SimulatedCrash):
        table.upsert(frame([(7, 1)], TOTALS_SCHEMA), batch_id=1)
    assert row_counts(table.read()) == {(n, 1): 1 for n in range(100)}
    table.upsert(frame([(7, 1)], TOTALS_SCHEMA), batch_id=1)
    assert row_counts(table.read()) == {(n, 1 + (n == 7)): 1 for n in range(100)}


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    session = Mock(**{"conf.get.return_value": None, "sparkContext.master": "yarn"})
    session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(session, "numbers")


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)


def test_staged_table_is_cleaned_up_on_error(spark):
    with pytest.raises(SimulatedCrash), staged(spark.range(3), "numbers") as staged_df:
        staging_dir = Path(staged_df.inputFiles()[0].removeprefix("file://")).parent
        assert staging_dir.exists()
        raise SimulatedCrash
    assert not staging_dir.exists()
