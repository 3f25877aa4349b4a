"""Calibrate cohort weights to the population by raking (iterative proportional fitting).

Members in the same categories always get the same weight, so fitting runs on a contingency table
with one cell per combination of categories rather than on individual members.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, lit, struct, try_divide

from idcohort.operators.cohorts import (
    COHORT_KEYS,
    SAMPLING_WEEK_OFFSETS,
    MEMBER_KEYS,
    join_cohort_dates,
    members,
)
from idcohort.operators.joins import skew_safe_join
from idcohort.params import check_positive
from idcohort.sources.scratch import materialize

_CELL_KEYS = [*COHORT_KEYS, "classes"]


def compute_raking_weights(
    events: DataFrame,
    cohorts: DataFrame,
    margins: Sequence[str],
    *,
    sweeps: int = 20,
    cells_per_task: int = 1_000_000,
) -> DataFrame:
    """Weight each cohort's members so that their marginal totals match the population's.

    The population is the source's IDs in the seven days ending on the cohort date. An ID's category
    for a margin is its minimum value in that column, with null as a separate category. Each sweep
    rescales the weights once per margin, in order. Members outside the population are excluded.

    If no cohort has more than ``cells_per_task`` cells, each cohort is fitted in a single task.
    Otherwise the same sweeps run as distributed joins.
    """
    check_positive("sweeps", sweeps)
    ids = (
        join_cohort_dates(events.dropna(subset="did"), cohorts, SAMPLING_WEEK_OFFSETS)
        .groupBy(MEMBER_KEYS)
        .agg(*[F.min(name).alias(name) for name in margins])
        .join(members(cohorts).withColumn("member", lit(True)), MEMBER_KEYS, "left")
    )
    categories = array([col(name).cast("string") for name in margins])
    ids = materialize(ids, "classified-ids").withColumn("classes", categories)
    cells = ids.groupBy(_CELL_KEYS).agg(
        count("*").alias("population"), count("member").alias("members")
    )
    cells = materialize(cells.withColumn("weight", lit(1.0)), "cells")

    fits_in_task = (
        cells.groupBy(COHORT_KEYS)
        .count()
        .where(col("count") > cells_per_task)
        .isEmpty()
    )
    fitted = (_rake_with_pandas if fits_in_task else _rake_with_joins)(
        cells, len(margins), sweeps
    )
    weighted = skew_safe_join(
        ids.where("member"), fitted.select(*_CELL_KEYS, "weight"), _CELL_KEYS
    )
    return weighted.select(
        "src", col("cohort_dt").alias("dt"), "did", *margins, "weight"
    )


def _rake_with_pandas(cells: DataFrame, margins: int, sweeps: int) -> DataFrame:
    def fit_weights(pdf: pd.DataFrame) -> pd.DataFrame:
        categories = np.stack(pdf["classes"])
        codes = [
            pd.factorize(categories[:, m], use_na_sentinel=False)[0]
            for m in range(margins)
        ]
        weight = np.ones(len(pdf))
        for code in codes * sweeps:
            target = np.bincount(code, pdf["population"])
            current = np.bincount(code, pdf["members"] * weight)
            weight *= np.divide(
                target, current, out=np.ones_like(target), where=current > 0
            )[code]
        return pdf.assign(weight=weight)

    return materialize(
        cells.groupBy(COHORT_KEYS).applyInPandas(fit_weights, cells.schema), "cells"
    )


def _rake_with_joins(cells: DataFrame, margins: int, sweeps: int) -> DataFrame:
    factor = try_divide(F.sum("population"), F.sum(col("members") * col("weight")))
    for margin in [*range(margins)] * sweeps:
        # Wrap the category in a struct to make the join null-safe.
        keyed_cells = cells.withColumn("class", struct(col("classes")[margin]))
        factors = keyed_cells.groupBy(*COHORT_KEYS, "class").agg(factor.alias("factor"))
        rescaled = skew_safe_join(
            keyed_cells, factors, [*COHORT_KEYS, "class"]
        ).withColumn("weight", col("weight") * coalesce("factor", lit(1.0)))
        cells = materialize(rescaled.select(cells.columns), "cells")
    return cells
