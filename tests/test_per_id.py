"""Test that per-ID parallelism scales with row count regardless of spark.sql.shuffle.partitions."""

from collections import Counter
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, when

from idcohort.models import abnormal
from idcohort.models import queries as models
from idcohort.operators.per_id import ROWS_PER_TASK_CONF, apply_per_id
from idcohort.reports.queries import member_sessions
from tests.comparison import assert_matches_sql, sql_file, sql_rows
from tests.helpers import largest_task_share, explain_plan, row_counts


@pytest.fixture
def small_tasks(configure) -> None:
    configure({"spark.sql.shuffle.partitions": 1, ROWS_PER_TASK_CONF: 2000})


@pytest.mark.usefixtures("small_tasks")
def test_skewed_ids_are_aggregated_before_shuffle_without_losing_rows(spark):
    did = when(col("id") < 40_000, col("id") % 1000).when(col("id") < 70_000, -1)
    skewed_df = spark.range(90_000).select(did.alias("did"))
    counts = apply_per_id(skewed_df, lambda df: df.groupBy("did").count())
    expected = [*((n, 40) for n in range(1000)), (-1, 30_000), (None, 20_000)]
    assert explain_plan(counts).count("ENSURE_REQUIREMENTS") == 1
    assert row_counts(counts) == Counter(expected)
    assert largest_task_share(counts) < 0.1


@pytest.mark.usefixtures("small_tasks", "either_join")
def test_sessionization_runs_in_small_tasks(spark, tables):
    sessions = member_sessions(spark, tables)
    assert largest_task_share(sessions) < 0.2
    assert_matches_sql(sessions, sql_file(member_sessions).read_text(), tables)


@pytest.mark.usefixtures("small_tasks")
def test_abnormal_signals_are_aggregated_in_small_tasks(spark, tables):
    counts_sql = """
        SELECT did, count(*), count(DISTINCT app_id), count(DISTINCT account_id)
        FROM (FROM device_events UNION ALL BY NAME FROM location_pings)
        WHERE did NOTNULL GROUP BY did"""
    with patch.object(
        abnormal, "materialize", wraps=abnormal.materialize
    ) as materialize_spy:
        scores = models.abnormal_id_scores(spark, tables)
    assert largest_task_share(materialize_spy.call_args.args[0]) < 0.2
    signals = scores.select("did", "records", "apps", "accounts")
    assert row_counts(signals) == Counter(sql_rows(counts_sql, tables))


def test_screened_cohorts_are_independent_of_task_size(spark, tables, request):
    expected = row_counts(models.screened_cohorts(spark, tables))
    request.getfixturevalue("small_tasks")
    with patch.object(
        abnormal, "materialize", wraps=abnormal.materialize
    ) as materialize_spy:
        assert row_counts(models.screened_cohorts(spark, tables)) == expected
    assert largest_task_share(materialize_spy.call_args.args[0]) < 0.2
