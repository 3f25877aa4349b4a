"""Fixed-size, stratified and budget-constrained sampling designs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, when

from idcohort.functions.counting import floor_div
from idcohort.functions.draw import sampling_key, is_sampled
from idcohort.operators.joins import skew_safe_join
from idcohort.operators.running_totals import running_totals
from idcohort.operators.selection import (
    count_records_per_id,
    select_events,
    with_cohort_date,
)
from idcohort.params import (
    DEFAULT_ID_COL,
    DEFAULT_SEED,
    DateRange,
    check_fraction,
    check_positive,
)
from idcohort.sources.scratch import materialize


def sample_fixed_size(
    population: DataFrame,
    size: int,
    seed: int = DEFAULT_SEED,
    id_col: str = DEFAULT_ID_COL,
) -> DataFrame:
    """Sample ``size`` IDs, or all if fewer, per ``src`` and ``dt`` from deduplicated candidates.

    Adds the cohort's ``population`` size and the sampling ``weight`` that scales members up to it.
    """
    check_positive("size", size)
    sort_key = sampling_key(id_col, seed)
    sampled = running_totals(
        population, ["src", "dt"], sort_key, up_to=size, id_col=id_col
    )
    total = col("total")
    weight = total / least(total, lit(size))
    return sampled.select(
        id_col, "src", "dt", total.alias("population"), weight.alias("weight")
    )


def sample_by_activity(
    events: DataFrame,
    window: DateRange,
    fractions: Mapping[int, float],
    seed: int = DEFAULT_SEED,
    id_col: str = DEFAULT_ID_COL,
) -> DataFrame:
    """Sample each source's IDs, stratified by their number of ``records``.

    A few high-activity IDs cause most of the variance of totals, so oversampling them reduces it.
    ``fractions`` maps each stratum's minimum record count, starting at 1, to its sampling rate.
    ``weight`` is the inverse of the rate.
    """
    if min(fractions, default=0) != 1:
        raise ValueError("the lowest stratum must start at 1 record")
    rate = lit(None)
    for min_records, fraction in sorted(fractions.items()):
        check_fraction(fraction)
        rate = when(col("records") >= min_records, float(fraction)).otherwise(rate)
    counts = count_records_per_id(select_events(events, window), "src", id_col=id_col)
    sampled = with_cohort_date(
        counts.filter(is_sampled(id_col, rate, seed)), window.end
    )
    return sampled.select(id_col, "src", "dt", "records", (1 / rate).alias("weight"))


def sample_within_budget(
    events: DataFrame,
    window: DateRange,
    one_in: int,
    seed: int = DEFAULT_SEED,
    id_col: str = DEFAULT_ID_COL,
) -> DataFrame:
    """Sample IDs in random order until the next ID's records would exceed the source's budget.

    The ``budget`` is ``1 / one_in`` of the source's rows with a non-null ID. An ID that exceeds it
    on its own is skipped, since it would end the sampling at any position in the order.
    """
    check_positive("one_in", one_in)
    counts = count_records_per_id(select_events(events, window), "src", id_col=id_col)
    counts = materialize(counts, "id-records")
    budgets = counts.groupBy("src").agg(
        floor_div(F.sum("records"), one_in).alias("budget")
    )
    eligible = skew_safe_join(counts, budgets, ["src"]).filter(
        col("records") <= col("budget")
    )
    sampled = running_totals(
        eligible,
        ["src", "budget"],
        sampling_key(id_col, seed),
        weight=col("records"),
        up_to=col("budget"),
        id_col=id_col,
    )
    running_records = col("running").alias("running_records")
    return with_cohort_date(sampled, window.end).select(
        id_col, "src", "dt", "records", running_records, "budget"
    )
