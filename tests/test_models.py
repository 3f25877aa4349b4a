"""Test models against reference fits, held-out labels and synthetic cases."""

from collections import Counter, defaultdict
from datetime import date, datetime
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql.functions import col, concat, lit, substr, when

from idcohort.dataset import Dataset
from idcohort.functions.device_ids import PLACEHOLDER_ID, normalize_id
from idcohort.models import queries, resets
from idcohort.models.abnormal import score_abnormal_ids
from idcohort.models.device_profiles import build_device_profiles
from idcohort.models.dropout import predict_dropout
from idcohort.models.habits import cluster_by_time_of_day
from idcohort.models.logistic import fit_logistic
from idcohort.models.resets import match_resets
from idcohort.operators.queries import rotating_cohorts
from idcohort.operators.roster import IdLookup
from tests.comparison import sql_file, sql_rows
from tests.helpers import explain_plan, row_counts, sept, distinct_values


def test_propensities_match_newtons_method(spark, any_tables):
    features_sql = """
        SELECT did, did IN (SELECT did FROM id_cohorts WHERE src = 'bid_main'
                            AND dt = '2018-09-15' AND did NOTNULL),
               1, ln(count(*)), count(DISTINCT dt),
               count(*) FILTER (device_type = 'tablet') / count(*),
               count(*) FILTER (device_type = 'tv') / count(*)
        FROM device_events
        WHERE src = 'bid_main' AND dt BETWEEN '2018-09-09' AND '2018-09-15' AND did NOTNULL
        GROUP BY did"""
    rows = sorted(sql_rows(features_sql, any_tables))
    labels = np.array([row[1] for row in rows])
    features = np.array([row[2:] for row in rows])
    weights = np.zeros(5)
    penalty = np.diag([0, 1, 1, 1, 1])
    for _ in range(25):
        probs = 1 / (1 + np.exp(-features @ weights))
        hessian = features.T * probs * (1 - probs) @ features + penalty
        weights -= np.linalg.solve(
            hessian, features.T @ (probs - labels) + penalty @ weights
        )

    scores = sorted(queries.cohort_propensities(spark, any_tables).collect())
    assert [row[:2] for row in scores] == [row[:2] for row in rows]
    assert [row.propensity for row in scores] == pytest.approx(probs, abs=1e-6)


@pytest.mark.parametrize("label", [True, False])
def test_single_class_model_predicts_that_class(frame, label):
    examples = frame([(1.0, label), (2.0, label)], "x double, y boolean")
    model = fit_logistic(examples, ["x"], "y", tolerance=1e-6)
    assert row_counts(examples.select(model.probability())) == {(float(label),): 2}


INACTIVITY_SQL = """
    SELECT DISTINCT src, dt, did, NOT EXISTS (
        SELECT 1 FROM device_events e
        WHERE e.did = c.did AND e.src = c.src AND e.dt BETWEEN c.dt + 1 AND c.dt + 7)
    FROM id_cohorts c WHERE did NOTNULL"""


def test_dropout_scores_every_member_of_held_out_cohorts(spark, odd_tables):
    scores = queries.dropout_scores(spark, odd_tables).collect()
    expected = [
        row for row in sql_rows(INACTIVITY_SQL, odd_tables) if row[1] >= sept(29)
    ]
    assert sorted(row[:4] for row in scores) == sorted(expected)
    assert all(0 <= row.p_silent <= 1 for row in scores)


def test_dropout_beats_base_rate_without_data_leakage(spark, tables):
    data = Dataset(spark, tables)
    scores = sorted(queries.dropout_scores(spark, tables).collect())
    base_rate = np.mean(
        [row[3] for row in sql_rows(INACTIVITY_SQL, tables) if row[1] <= sept(22)]
    )
    brier_score = np.mean([(row.p_silent - row.silent) ** 2 for row in scores])
    assert brier_score <= 0.95 * np.mean(
        [(base_rate - row.silent) ** 2 for row in scores]
    )

    history = data.events.filter(col("dt") <= lit(sept(29)))
    as_of_scores = sorted(
        predict_dropout(history, data.cohorts, train_until=sept(22))[0].collect()
    )
    expected = pytest.approx(
        [row.p_silent for row in scores if row.dt == sept(29)], abs=1e-3
    )
    assert [row.p_silent for row in as_of_scores if row.dt == sept(29)] == expected


def test_habit_segments_assign_ids_to_nearest_centroid(spark, any_tables):
    counts_sql = """SELECT did, hour(ts) // 4, count(*) FROM device_events
        WHERE ts NOTNULL AND did IN (SELECT did FROM id_cohorts) GROUP BY ALL"""
    counts = defaultdict(lambda: np.zeros(6))
    for did, daypart, record_count in sql_rows(counts_sql, any_tables):
        counts[did][daypart] = record_count
    rows = queries.habit_segments(spark, any_tables).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (did, n.sum()) for did, n in counts.items()
    )

    profiles = np.array([counts[row.did] / row.records for row in rows])
    segments = np.array([row.segment for row in rows])
    assert set(segments) == {0, 1, 2, 3}
    assert len(set(zip(map(tuple, profiles), segments))) == len(
        set(map(tuple, profiles))
    )
    centroids = np.array(
        [profiles[segments == segment].mean(axis=0) for segment in range(4)]
    )
    nearest = np.linalg.norm(profiles[:, None] - centroids, axis=2).argmin(axis=1)
    assert np.mean(nearest == segments) >= 0.98


@pytest.mark.parametrize("different", [1, 3, 4])
def test_rare_profiles_get_own_segments_despite_dominant_profile(frame, different):
    hours = [0] * 500 + [4 * daypart for daypart in range(different)]
    rows = [(str(n), datetime(2018, 9, 9, hour)) for n, hour in enumerate(hours)]
    events = frame(rows, "did string, ts timestamp_ntz")
    assignments, centroids = cluster_by_time_of_day(events, cohorts=events)
    assert distinct_values(assignments, "segment") == set(range(different))
    assert sorted(centroids, reverse=True) == [
        tuple(row) for row in np.eye(6)[:different]
    ]


def test_flags_placeholder_and_test_devices_with_few_false_positives(
    spark, large_tables
):
    top_ids_sql = """SELECT did FROM device_events WHERE length(did) = 36
        GROUP BY did ORDER BY count(*) DESC LIMIT 4"""
    known_abnormal = {did for did, in sql_rows(top_ids_sql, large_tables)}
    scores = queries.abnormal_id_scores(spark, large_tables)
    flagged = distinct_values(scores.filter("abnormal"))
    assert PLACEHOLDER_ID in known_abnormal and known_abnormal <= flagged
    assert len(flagged) < 0.002 * scores.count()


def test_low_volume_id_shared_by_many_accounts_is_abnormal(spark, tables):
    data = Dataset(spark, tables)
    # Synthetic data: twenty accounts with one event each, all sharing one device ID.
    shared = (
        data.events.dropDuplicates(["account_id"])
        .limit(20)
        .withColumn("did", lit("kiosk"))
    )
    scores = score_abnormal_ids(data.events.unionByName(shared), data.pings)
    kiosk = scores.filter(col("did") == "kiosk").first()
    assert (kiosk.abnormal, kiosk.reason) == (True, "accounts")


def test_abnormal_signals_include_events_and_pings(spark, odd_tables):
    counts_sql = """
        SELECT did, count(*), count(DISTINCT app_id), count(DISTINCT account_id)
        FROM (FROM device_events UNION ALL BY NAME FROM location_pings)
        WHERE did NOTNULL GROUP BY did"""
    scores = queries.abnormal_id_scores(spark, odd_tables).filter(col("score") >= 0)
    signals = scores.select("did", "records", "apps", "accounts")
    assert row_counts(signals) == Counter(sql_rows(counts_sql, odd_tables))


def test_screening_removes_only_abnormal_ids(spark, any_tables):
    flagged = distinct_values(
        queries.abnormal_id_scores(spark, any_tables).filter("abnormal")
    )
    unscreened = sql_rows(sql_file(rotating_cohorts).read_text(), any_tables)
    assert flagged & {did for did, _, _ in unscreened}
    expected = Counter(row for row in unscreened if row[1] and row[0] not in flagged)
    assert row_counts(queries.screened_cohorts(spark, any_tables)) == expected


def test_synthetic_resets_are_matched(spark, large_tables):
    members_sql = """
        SELECT did FROM device_events
        WHERE did IN (SELECT did FROM id_cohorts) AND did SIMILAR TO '[0-9a-f-]{36}'
        GROUP BY did
        HAVING count(*) < 500 AND bool_or(dt = '2018-09-19') AND bool_or(dt = '2018-09-20')"""
    # Simulate resets by changing these members' ID prefix from September 20 onward.
    successors = {
        did: "abcdef01" + did[8:] for did, in sql_rows(members_sql, large_tables)
    }
    is_reset = normalize_id("did").isin(list(successors)) & (col("dt") >= lit(sept(20)))
    new_did = concat(lit("abcdef01"), substr(normalize_id("did"), lit(9)))
    did = when(is_reset, new_did).otherwise(col("did"))
    data = Dataset(spark, large_tables)
    events, pings = (
        table.withColumn("did", did) for table in (data.events, data.pings)
    )

    matches = match_resets(events, pings, data.cohorts).collect()
    predictions = [row for row in matches if row.old_did in successors]
    num_correct = sum(successors[row.old_did] == row.new_did for row in predictions)
    assert len(successors) > 200
    assert num_correct >= 0.97 * len(predictions) and num_correct >= 0.7 * len(
        successors
    )


def test_churned_members_are_rarely_matched(spark, large_tables):
    members_sql = """
        SELECT did FROM device_events
        WHERE did IN (SELECT did FROM id_cohorts) AND did SIMILAR TO '[0-9a-f-]{36}'
        GROUP BY did
        HAVING count(*) < 500 AND bool_or(dt = '2018-09-19') AND bool_or(dt = '2018-09-27')"""
    # Simulate churn: these members have no activity after September 19 and no successor ID.
    churned_ids = {did for did, in sql_rows(members_sql, large_tables)}
    churned = normalize_id("did").isin(churned_ids) & (col("dt") > lit(sept(19)))
    data = Dataset(spark, large_tables)
    events, pings = (
        table.filter(~churned.eqNullSafe(True)) for table in (data.events, data.pings)
    )
    matched_ids = distinct_values(match_resets(events, pings, data.cohorts), "old_did")
    assert len(churned_ids) > 200 and len(matched_ids & churned_ids) < 0.02 * len(
        churned_ids
    )


def test_unrelated_past_or_future_rows_do_not_affect_matches(spark, tables):
    data = Dataset(spark, tables)

    def get_matched_pairs(events) -> set:
        return {
            row[:2] for row in match_resets(events, data.pings, data.cohorts).collect()
        }

    # Synthetic data: two devices with one event each, dated a year earlier and a year later.
    events = data.events
    for year in (2017, 2019):
        day = lit(date(year, 9, 1))
        did = lit(f"{year}{PLACEHOLDER_ID[4:]}")
        outlier = data.events.limit(1).withColumns(
            {"did": did, "dt": day, "dt_log": day}
        )
        events = events.union(outlier)
    assert get_matched_pairs(events) == get_matched_pairs(data.events) != set()


def test_resets_are_matched_despite_null_market_and_date(spark, frame, tables):
    # Synthetic data: three ID pairs, each with its own account and app.
    markets = ["x", None, None, "x", "x", "y"]
    ids = [f"{n + 1}{PLACEHOLDER_ID[1:]}" for n in range(6)]
    rows = []
    for n, (did, market) in enumerate(zip(ids, markets)):
        day, pair_id = sept(10 + n % 2), -1 - n // 2
        rows.append((did, day, day, "phone", market, None, pair_id))
        rows.append((did, None, day, None, None, pair_id, pair_id))
    columns = "did string, dt date, dt_log date, device_type string, market string"
    synthetic_events = frame(rows, f"{columns}, account_id long, app_id long")
    data = Dataset(spark, tables)
    events = data.events.unionByName(synthetic_events, allowMissingColumns=True)
    matches = match_resets(events, data.pings, synthetic_events).collect()
    assert {row[:2] for row in matches} == {(ids[0], ids[1]), (ids[2], ids[3])}


@pytest.mark.usefixtures("either_join")
def test_prefilter_prunes_most_signatures_without_losing_matches(spark, tables):
    def run_matching() -> tuple[dict, int]:
        with patch.object(resets, "_signatures", wraps=resets._signatures) as spy:
            matches = queries.reset_matches(spark, tables).collect()
        signature_count = sum(
            resets._signatures(*call.args).count() for call in spy.call_args_list
        )
        return {row[:-1]: row.probability for row in matches}, signature_count

    matches, signature_count = run_matching()
    with patch.object(IdLookup, "screen", lambda _, ids: ids):
        unfiltered_matches, unfiltered_signature_count = run_matching()
    assert matches and matches == pytest.approx(unfiltered_matches)
    assert signature_count < unfiltered_signature_count / 5


def test_profiles_shuffle_events_once(spark, tables):
    data = Dataset(spark, tables)
    assert (
        explain_plan(build_device_profiles(data.events, data.pings)).count(") Exchange")
        == 1
    )


def test_habit_segments_raise_on_non_convergence(spark, tables, monkeypatch):
    monkeypatch.setattr("idcohort.models.habits._SETTLED_SHARE", 2)
    monkeypatch.setattr("idcohort.models.habits._MAX_ITERATIONS", 2)
    with pytest.raises(RuntimeError, match="did not settle"):
        queries.habit_segments(spark, tables)


def test_reset_matches_are_one_to_one_and_chronological(spark, any_tables):
    members_sql = "SELECT lower(trim(did, ' ')) FROM id_cohorts"
    matches = queries.reset_matches(spark, any_tables).collect()
    old_ids, new_ids = (
        {row[column] for row in matches} for column in ("old_did", "new_did")
    )
    assert len(old_ids) == len(new_ids) == len(matches)
    assert old_ids <= {did for did, in sql_rows(members_sql, any_tables)}
    for row in matches:
        assert row.old_did != row.new_did and 0.5 <= row.probability <= 1
        assert 0 <= (row.first_dt - row.last_dt).days <= 3
