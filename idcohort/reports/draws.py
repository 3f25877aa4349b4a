"""Reports on sampling inputs and outputs, computed without persisting the sample.

Each report scans the events once and shuffles one row per source and ID.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
)

from idcohort.functions.counting import sum_if
from idcohort.functions.dates import in_date_range
from idcohort.functions.draw import sampling_key, sampling_threshold, is_sampled
from idcohort.operators.selection import count_records_per_id
from idcohort.params import (
    DEFAULT_FRACTION,
    DEFAULT_SEED,
    DateRange,
    Day,
    check_fraction,
)


def run_metrics(
    events: DataFrame,
    window: DateRange,
    day: Day,
    fraction: float = DEFAULT_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Count input and output rows and IDs per source for weekly sampling and daily extraction."""
    check_fraction(fraction)
    is_candidate = isnotnull("did") & (col("draw_rows") > 0)
    return (
        _count_rows_per_id(events, window, day)
        .withColumn("kept", is_candidate & is_sampled("did", fraction, seed))
        .groupBy("src")
        .agg(
            F.sum("draw_rows").alias("week_rows"),
            sum_if(isnull("did"), "draw_rows").alias("null_id_rows"),
            count_if(is_candidate).alias("ids_in"),
            count_if("kept").alias("ids_kept"),
            F.sum("extract_rows").alias("day_rows"),
            sum_if(col("kept"), "extract_rows").alias("records_out"),
        )
    )


def fraction_ladder(
    events: DataFrame,
    window: DateRange,
    record_window: DateRange,
    percents: Iterable[int],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the cohort size and extracted record count per source and sampling percentage."""
    percents = sorted(set(percents))
    for percent in percents:
        check_fraction(percent / 100)
    thresholds = [
        struct(lit(p).alias("pct"), sampling_threshold(p / 100).alias("limit"))
        for p in percents
    ]
    in_sample = col("key") < col("limit")
    return (
        _count_rows_per_id(events.dropna(subset="did"), window, record_window)
        .filter(col("draw_rows") > 0)
        .withColumn("key", sampling_key("did", seed))
        .select("*", inline(array(thresholds)))
        .groupBy("src", "pct")
        .agg(
            count_if(in_sample).alias("ids_kept"),
            sum_if(in_sample, "extract_rows").alias("records"),
        )
    )


def seed_sensitivity(
    events: DataFrame, seeds: Iterable[int], fraction: float = DEFAULT_FRACTION
) -> DataFrame:
    """Return the share of each source's IDs and records that each seed would sample.

    The ID share is stable across seeds. The record share spikes when a high-volume ID is sampled.
    """
    check_fraction(fraction)
    ids_kept = count_if("kept")
    records_kept = sum_if(col("kept"), "records")
    return (
        count_records_per_id(events, "src")
        .withColumn("seed", explode(lit(sorted(set(seeds)))))
        .withColumn("kept", is_sampled("did", fraction, col("seed")))
        .groupBy("src", "seed")
        .agg(
            ids_kept.alias("ids_kept"),
            records_kept.alias("records_kept"),
            (ids_kept / count("*")).alias("id_share"),
            (records_kept / F.sum("records")).alias("record_share"),
        )
    )


def _count_rows_per_id(
    events: DataFrame, draw: DateRange, extract_window: Day | DateRange
) -> DataFrame:
    """Count rows per source and ID in the sampling window (``draw``) and the extraction window."""
    return (
        events.filter(in_date_range(draw) | in_date_range(extract_window))
        .groupBy("src", "did")
        .agg(
            count_if(in_date_range(draw)).alias("draw_rows"),
            count_if(in_date_range(extract_window)).alias("extract_rows"),
        )
    )
