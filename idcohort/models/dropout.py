"""Predict which cohort members will have no events in the week after they are sampled."""

from __future__ import annotations

import logging
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bool_and,
    coalesce,
    col,
    count,
    datediff,
    least,
    lit,
    log1p,
    when,
)

from idcohort.functions.counting import bitset_agg
from idcohort.models.logistic import LogisticModel, fit_logistic
from idcohort.operators.cohorts import (
    COHORT_KEYS,
    SAMPLING_WEEK_OFFSETS,
    FOLLOWING_WEEK_OFFSETS,
    MEMBER_KEYS,
    join_cohort_dates,
    build_member_roster,
    members,
)
from idcohort.operators.joins import skew_safe_join
from idcohort.params import Day, parse_day
from idcohort.sources.scratch import materialize

log = logging.getLogger(__name__)

_HISTORY_DAYS = 28
_TOLERANCE = 1e-6


def predict_dropout(
    events: DataFrame, cohorts: DataFrame, train_until: Day
) -> tuple[DataFrame, LogisticModel]:
    """Train on cohorts dated up to ``train_until`` and score those dated at least a week later.

    The gap prevents label leakage, because the last training labels take a week to observe.
    Returns the scored members, with the label ``silent`` and the predicted probability
    ``p_silent``, and the fitted model.
    """
    train_until = parse_day(train_until)
    histories = materialize(
        _build_member_histories(events, cohorts), "member-histories"
    )
    features = _build_features()
    examples = skew_safe_join(
        histories, _compute_history_lengths(histories), COHORT_KEYS
    ).withColumns(features)

    train_df = examples.filter(col("cohort_dt") <= lit(train_until))
    model = fit_logistic(train_df, list(features), "silent", _TOLERANCE)
    log.info(
        "dropout intercept %s, coefficients %s", model.intercept, model.coefficients
    )

    p_silent = model.probability().alias("p_silent")
    score_from = train_until + timedelta(len(FOLLOWING_WEEK_OFFSETS))
    scored_df = examples.filter(col("cohort_dt") >= lit(score_from))
    scored_df = scored_df.select(
        "src", col("cohort_dt").alias("dt"), "did", "silent", p_silent
    )
    return scored_df, model


def _build_member_histories(events: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Aggregate each member's activity up to the cohort date. Only ``silent`` uses later events."""
    window_events = join_cohort_dates(
        events, cohorts, range(1 - _HISTORY_DAYS, FOLLOWING_WEEK_OFFSETS.stop)
    )
    age_days = datediff("cohort_dt", "dt")
    lookback_days = when(age_days >= 0, age_days)
    activity = build_member_roster(cohorts).summarize(
        window_events,
        bool_and(age_days >= 0).alias("silent"),
        count(lookback_days).alias("records"),
        bit_count(bitset_agg(lookback_days)).alias("days"),
        bit_count(
            bitset_agg(when(age_days < len(SAMPLING_WEEK_OFFSETS), lookback_days))
        ).alias("days_last_week"),
        F.min(lookback_days).alias("newest"),
        F.max(lookback_days).alias("oldest"),
    )
    inactive_defaults = {"silent": True, "records": 0, "days": 0, "days_last_week": 0}
    return (
        members(cohorts).join(activity, MEMBER_KEYS, "left").fillna(inactive_defaults)
    )


def _compute_history_lengths(histories: DataFrame) -> DataFrame:
    """Compute each cohort's history length in days. Early cohorts have shorter histories."""
    observed_days = coalesce(F.max("oldest") + 1, lit(0))
    return histories.groupBy(COHORT_KEYS).agg(observed_days.alias("observed_days"))


def _build_features() -> dict[str, Column]:
    """Build features from rates rather than totals, so they are comparable across history lengths."""
    days = col("days")
    return {
        "log_daily_rate": F.log((days + 0.5) / (col("observed_days") + 2)),
        "daily_rate": (days + 0.5) / (col("observed_days") + 2),
        "log_days_last_week": log1p("days_last_week"),
        "log_records_per_day": F.log((col("records") + 1) / (days + 1)),
        "days_since_seen": least("newest", lit(len(SAMPLING_WEEK_OFFSETS))),
        "never_seen": ((days == 0) & (col("observed_days") > 0)).cast("int"),
        "no_history": (col("observed_days") == 0).cast("int"),
    }
