"""Device profiles built from traits that persist across ID resets: hardware, location and usage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    datediff,
    isnotnull,
    lit,
    lower,
    nullif,
    posexplode,
    struct,
    when,
)

from idcohort.functions.dates import day_part
from idcohort.functions.device_ids import pack_id, rejection_reason, unpack_id
from idcohort.functions.places import grid_cell
from idcohort.operators.per_id import apply_per_id

TRAITS = ("device_type", "market", "account", "home", "app", "source", "day_part")

_GUEST_ACCOUNT = 0
_HOME_DEGREES = 0.005

# Days from event date to delivery date. A delay outside this range indicates clock skew.
_VALID_DELAY_RANGE = (-1, 90)


def build_device_profiles(events: DataFrame, pings: DataFrame) -> DataFrame:
    """Return each device's ``first_dt``, ``last_dt`` and the mode of each trait in ``TRAITS``.

    IDs are normalised first so that a formatting variant is not mistaken for a new device. Invalid
    IDs are dropped. A trait is null if it was never observed for the device.

    All rows contribute to the traits. Rows with a missing or implausible event date are excluded
    from the date range; a device that has only such rows falls back to its delivery dates.
    """
    profiles = apply_per_id(_combine_observations(events, pings), _aggregate_profiles)
    return profiles.withColumn("did", unpack_id("did"))


def _aggregate_profiles(observed: DataFrame) -> DataFrame:
    traits = posexplode(array([col(name).cast("string") for name in TRAITS]))
    trait_values = observed.select(
        "did", "dt", "dt_log", traits.alias("trait", "value")
    )
    # Keep the first trait even when it is null, so that every row contributes to the date range.
    trait_values = trait_values.filter(isnotnull("value") | (col("trait") == 0))
    value_counts = trait_values.groupBy("did", "trait", "value").agg(
        count("*").alias("times"),
        F.min("dt").alias("first_dt"),
        F.max("dt").alias("last_dt"),
        F.min("dt_log").alias("first_delivery"),
        F.max("dt_log").alias("last_delivery"),
    )
    sort_key = when(isnotnull("value"), struct("times", "value"))
    trait_modes = [
        F.max(when(col("trait") == index, sort_key))["value"].alias(name)
        for index, name in enumerate(TRAITS)
    ]
    return value_counts.groupBy("did").agg(
        coalesce(F.min("first_dt"), F.min("first_delivery")).alias("first_dt"),
        coalesce(F.max("last_dt"), F.max("last_delivery")).alias("last_dt"),
        *trait_modes,
    )


def _combine_observations(events: DataFrame, pings: DataFrame) -> DataFrame:
    common_cols = [
        "did",
        "dt",
        "dt_log",
        col("app_id").alias("app"),
        day_part().alias("day_part"),
    ]
    event_traits = events.select(
        *common_cols,
        nullif(lower("device_type"), lit("")).alias("device_type"),
        "market",
        nullif("account_id", lit(_GUEST_ACCOUNT)).alias("account"),
        col("src").alias("source"),
    )
    ping_traits = pings.select(*common_cols, grid_cell(_HOME_DEGREES).alias("home"))
    has_valid_delay = datediff("dt_log", "dt").between(*_VALID_DELAY_RANGE)
    return (
        event_traits.unionByName(ping_traits, allowMissingColumns=True)
        .filter(rejection_reason("did").isNull())
        .withColumns({"did": pack_id("did"), "dt": when(has_valid_delay, col("dt"))})
    )
