"""Predefined model queries on the standard tables. Fitted coefficients and centroids are logged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from idcohort.dataset import COHORT_SCHEMA, NEXT_WEEK, SOURCE, WEEK, Dataset
from idcohort.models import abnormal, dropout, habits, propensity, resets
from idcohort.operators.selection import select_events
from idcohort.params import Draw
from idcohort.plans.weekly import run_weekly_backfill


def cohort_propensities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each candidate's probability of being in the main source's stored cohort."""
    data = Dataset(spark, sf_dir)
    scores, _ = propensity.fit_cohort_propensity(
        select_events(data.events, WEEK, SOURCE), data.cohort
    )
    return scores


def dropout_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict dropout probabilities for the latest cohorts with a model trained on earlier ones."""
    data = Dataset(spark, sf_dir)
    scores, _ = dropout.predict_dropout(
        data.events, data.cohorts, train_until=NEXT_WEEK.end
    )
    return scores


def habit_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster the sampled devices into four segments by time-of-day activity."""
    data = Dataset(spark, sf_dir)
    segments, _ = habits.cluster_by_time_of_day(data.events, data.cohorts)
    return segments


def abnormal_id_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute an anomaly score per ID so that test handsets and placeholder IDs can be excluded."""
    data = Dataset(spark, sf_dir)
    return abnormal.score_abnormal_ids(data.events, data.pings)


def screened_cohorts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill rotating weekly cohorts, excluding abnormal IDs that would eventually be sampled."""
    data = Dataset(spark, sf_dir)
    abnormal_ids = abnormal.score_abnormal_ids(data.events, data.pings).filter(
        "abnormal"
    )
    cohort_store = data.new_store("cohorts")
    sampling_config = Draw(method="rotating")
    run_weekly_backfill(
        spark,
        data.event_path,
        cohort_store.path,
        sampling_config,
        excluded=abnormal_ids,
    )
    return cohort_store.read(COHORT_SCHEMA)


def reset_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Match inactive members to their most likely new IDs after a device ID reset."""
    data = Dataset(spark, sf_dir)
    return resets.match_resets(data.events, data.pings, data.cohorts)
