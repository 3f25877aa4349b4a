"""Estimates of totals and means from a hash-based sample, with standard errors.

Records are cluster-sampled by ID, so variances are summed over IDs rather than records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    rint,
    sqrt,
    struct,
    when,
)

from idcohort.functions.counting import sum_if
from idcohort.functions.draw import is_sampled
from idcohort.operators.joins import skew_safe_join
from idcohort.operators.selection import select_ids_by_week, count_records_per_id
from idcohort.params import DEFAULT_FRACTION, DEFAULT_SEED, check_fraction
from idcohort.sources.scratch import materialize


def estimate_daily_totals(
    events: DataFrame, fraction: float = DEFAULT_FRACTION, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return Horvitz-Thompson estimates and actual counts of IDs and records per source and day."""
    check_fraction(fraction)
    if fraction == 0:
        raise ValueError("nothing can be estimated from a fraction of 0")
    in_sample = col("drawn")
    return (
        count_records_per_id(events.dropna(subset="dt"), "src", "dt")
        .withColumns(
            {"drawn": is_sampled("did", fraction, seed), "squared": F.pow("records", 2)}
        )
        .groupBy("src", "dt")
        .agg(
            count("*").alias("true_ids"),
            F.sum("records").alias("true_records"),
            rint(count_if(in_sample) / fraction).cast("bigint").alias("est_ids"),
            rint(sum_if(in_sample, "records") / fraction)
            .cast("bigint")
            .alias("est_records"),
            (sqrt((1 - fraction) * sum_if(in_sample, "squared")) / fraction).alias(
                "se_records"
            ),
        )
    )


def compute_required_fractions(events: DataFrame, relative_error: float) -> DataFrame:
    """Compute the minimum sampling fractions per source and week for a target precision.

    ``for_ids`` and ``for_records`` keep the relative standard errors of the ID and record totals
    within ``relative_error``. At fraction f, a total's variance is (1 - f) / f times the sum of
    squared per-ID contributions. ``design_effect`` is the factor by which skew in records per ID
    inflates the variance of the record total.
    """
    if not 0 < relative_error < 1:
        raise ValueError(
            f"relative_error must lie between 0 and 1, got {relative_error!r}"
        )
    num_ids = count("*")
    design_effect = num_ids * F.sum(F.pow("records", 2)) / F.pow(F.sum("records"), 2)
    return (
        count_records_per_id(select_ids_by_week(events), "src", "dt")
        .groupBy("src", "dt")
        .agg(
            num_ids.alias("ids"),
            F.sum("records").alias("records"),
            design_effect.alias("design_effect"),
            (1 / (1 + relative_error**2 * num_ids)).alias("for_ids"),
            (1 / (1 + relative_error**2 * num_ids / design_effect)).alias(
                "for_records"
            ),
        )
    )


def mean_price(
    events: DataFrame,
    by: Sequence[str],
    fraction: float = DEFAULT_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Estimate the mean price per group from the records of sampled IDs.

    ``se`` is the ratio estimator's standard error and is null for groups with a single ID.
    Null grouping values form a separate group.
    """
    check_fraction(fraction)
    id_totals = (
        events.filter(isnotnull("price") & is_sampled("did", fraction, seed))
        .groupBy(struct(*by).alias("group"), "did")
        .agg(count("*").alias("id_records"), F.sum("price").alias("id_spend"))
    )
    id_totals = materialize(id_totals, "id-spend")
    group_totals = id_totals.groupBy("group").agg(
        F.sum("id_records").alias("records"), F.sum("id_spend").alias("spend")
    )
    # Cross-multiply to stay in decimal arithmetic, so equal means give a residual of exactly zero.
    scaled_residual = col("id_spend") * col("records") - col("spend") * col(
        "id_records"
    )
    residual = scaled_residual.cast("double") / col("records")
    std_error = sqrt((1 - fraction) * F.sum(residual * residual)) / col("records")
    return (
        skew_safe_join(id_totals, group_totals, ["group"])
        .groupBy("group", "records", "spend")
        .agg(count("*").alias("ids"), when(count("*") > 1, std_error).alias("se"))
        .withColumn("mean_price", col("spend").cast("double") / col("records"))
        .select("group.*", "ids", "records", "mean_price", "se")
    )
