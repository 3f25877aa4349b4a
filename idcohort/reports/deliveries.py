"""Data quality and timeliness reports for delivered events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    explode,
    isnull,
    lit,
    sequence,
)

from idcohort.functions.counting import sum_if
from idcohort.functions.device_ids import ID_QUALITIES, classify_id_quality
from idcohort.operators.extraction import extract_history


def id_quality_by_delivery(events: DataFrame) -> DataFrame:
    """Count each delivery's total rows, rows per ID quality and rows with a null date."""
    classified_events = events.withColumn("quality", classify_id_quality("did"))
    return classified_events.groupBy("src", "dt_log").agg(
        count("*").alias("records"),
        *[
            count_if(col("quality") == quality).alias(f"{quality}_ids")
            for quality in ID_QUALITIES
        ],
        count_if(isnull("dt")).alias("undated"),
    )


def late_arrivals(
    events: DataFrame, cohorts: DataFrame, max_wait_days: int = 7
) -> DataFrame:
    """Count each source's sampled rows available to a daily run after 0 to ``max_wait_days`` days."""
    has_arrived = col("delay") <= col("wait_days")
    arrived_count = sum_if(has_arrived, "records")
    missed_count = sum_if(~has_arrived, "records")
    return (
        extract_history(events, cohorts)
        .groupBy("src", datediff("dt_log", "dt").alias("delay"))
        .agg(count("*").alias("records"))
        .withColumn("wait_days", explode(sequence(lit(0), lit(max_wait_days))))
        .groupBy("src", "wait_days")
        .agg(arrived_count.alias("arrived"), missed_count.alias("missed"))
        .withColumn("completeness", col("arrived") / (col("arrived") + col("missed")))
    )
