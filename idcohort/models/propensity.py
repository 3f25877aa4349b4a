"""Propensity scores for membership in a stored cohort. Unbiased sampling gives equal scores."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from idcohort.models.logistic import LogisticModel, fit_logistic
from idcohort.sources.scratch import materialize

log = logging.getLogger(__name__)

# The scores are used for inverse propensity weighting, so run the fit to full convergence.
_TOLERANCE = 1e-15


def fit_cohort_propensity(
    events: DataFrame, cohort: DataFrame
) -> tuple[DataFrame, LogisticModel]:
    """Regress membership on activity and device type, using the events the cohort was sampled from.

    Returns each ID with ``in_cohort`` and its fitted ``propensity``, and the model. A coefficient
    far from zero indicates sampling bias, which weighting by ``1 / propensity`` corrects.
    """
    features = {
        "log_records": F.log(count("*")),
        "active_days": count_distinct("dt"),
        "tablet_share": count_if(col("device_type") == "tablet") / count("*"),
        "tv_share": count_if(col("device_type") == "tv") / count("*"),
    }
    member_ids = cohort.select("did", lit(True).alias("in_cohort")).distinct()
    examples = (
        events.dropna(subset="did")
        .groupBy("did")
        .agg(*[feature.alias(name) for name, feature in features.items()])
        .join(member_ids, "did", "left")
        .fillna(False, "in_cohort")
    )
    examples = materialize(examples, "propensity-features")
    model = fit_logistic(examples, list(features), "in_cohort", _TOLERANCE)
    log.info(
        "propensity intercept %s, coefficients %s", model.intercept, model.coefficients
    )
    return (
        examples.select("did", "in_cohort", model.probability().alias("propensity")),
        model,
    )
