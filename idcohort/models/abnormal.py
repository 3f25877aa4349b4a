"""Anomaly scoring for IDs whose behaviour is implausible for a single user's device.

Test handsets run thousands of apps at all hours and report locations worldwide. Placeholder IDs
are shared by many devices, so they span many accounts and locations. Scoring ignores the format of
an ID, so an abnormal ID is detected even if it is a well-formed UUID.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    lit,
    log1p,
    percentile_approx,
    struct,
    when,
)

from idcohort.functions.counting import bitset_agg
from idcohort.functions.dates import DAY_PARTS, day_part
from idcohort.functions.places import grid_cell
from idcohort.operators.per_id import apply_per_id
from idcohort.sources.scratch import materialize

SIGNALS = ("records", "apps", "accounts", "regions", "restless_days")

_REGION_DEGREES = 5

# Floor the scale so that a 3x increase scores at most one unit, even for near-constant signals.
_MIN_SCALE_UNIT = math.log(3)


def score_abnormal_ids(
    events: DataFrame, pings: DataFrame, threshold: float = 2.0
) -> DataFrame:
    """Compute each ID's signals, ``score``, ``reason`` and ``abnormal`` flag from events and pings.

    Each signal is log-scaled so that the median maps to 0 and the 99th percentile to at most 1,
    which makes the scale self-calibrating and robust to outliers. ``score`` is the ID's highest
    scaled value, ``reason`` names that signal, and ``abnormal`` is true if the score is at least
    ``threshold``. ``restless_days`` counts days with activity in every four-hour bucket.
    """
    signals = materialize(
        apply_per_id(_combine_observations(events, pings), _compute_signals),
        "id-signals",
    )
    quantiles = signals.agg(
        *[percentile_approx(name, [0.5, 0.99]) for name in SIGNALS]
    ).first()
    scaled_signals = [
        struct(
            _scale_signal(name, *(signal_quantiles or (0, 0))).alias("score"),
            lit(name).alias("reason"),
        )
        for name, signal_quantiles in zip(SIGNALS, quantiles)
    ]
    top_signal = greatest(*scaled_signals)
    score = greatest(top_signal["score"], lit(0.0))
    reason = when(score > 0, top_signal["reason"])
    return signals.withColumns(
        {"score": score, "reason": reason, "abnormal": score >= threshold}
    )


def _combine_observations(events: DataFrame, pings: DataFrame) -> DataFrame:
    common_cols = ["did", "ts", "app_id"]
    ping_regions = pings.select(
        *common_cols, grid_cell(_REGION_DEGREES).alias("region")
    )
    observations = events.select(*common_cols, "account_id").unionByName(
        ping_regions, allowMissingColumns=True
    )
    return observations.dropna(subset="did")


def _compute_signals(rows: DataFrame) -> DataFrame:
    # Group to one row per ID and distinct value of each kind to get all counts in a single scan.
    # Accounts and regions can share a grouping because no row has both.
    by_day, by_app, by_account_or_region = (col("kind") == kind for kind in range(3))
    grouped = rows.withColumn("kind", explode(lit([0, 1, 2]))).groupBy(
        "did",
        by_day.alias("by_day"),
        when(by_day, col("ts").cast("date")).alias("day"),
        when(by_app, col("app_id")).alias("app_id"),
        when(by_account_or_region, col("account_id")).alias("account_id"),
        when(by_account_or_region, col("region")).alias("region"),
    )
    grouped = grouped.agg(
        count("*").alias("records"),
        bit_count(bitset_agg(day_part())).alias("parts"),
    )
    return grouped.groupBy("did").agg(
        F.sum(when(col("by_day"), col("records"))).alias("records"),
        count("app_id").alias("apps"),
        count("account_id").alias("accounts"),
        count("region").alias("regions"),
        count_if(isnotnull("day") & (col("parts") == DAY_PARTS)).alias("restless_days"),
    )


def _scale_signal(name: str, median: int, p99: int) -> Column:
    scale = max(math.log1p(p99) - math.log1p(median), _MIN_SCALE_UNIT)
    return (log1p(name) - math.log1p(median)) / scale
