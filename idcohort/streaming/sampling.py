"""Streaming versions of the weekly and daily stages. See ``runner.start`` for ``interval``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from idcohort.operators.cohorts import CohortHistory
from idcohort.operators.extraction import extract_history
from idcohort.operators.sampling import sample_weekly
from idcohort.operators.selection import filter_valid_sources
from idcohort.params import DEFAULT_DRAW, DEFAULT_ID_COL, Draw
from idcohort.sources.scratch import staged
from idcohort.sources.store import Store, repartition_by_size
from idcohort.streaming.runner import start


def start_weekly_ids(
    events: DataFrame,
    progress_path: str,
    cohort_path: str,
    draw: Draw = DEFAULT_DRAW,
    *,
    id_col: str = DEFAULT_ID_COL,
    interval: str | None = None,
) -> StreamingQuery:
    """Add each sampled ID to the cohort for its source and week when it first appears there.

    The cohort store is the job's only state, so it can be pre-populated by batch runs.
    """
    if draw.method == "bernoulli":
        raise ValueError(
            "a Bernoulli draw would give an ID a new chance in every batch"
        )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        add_new_members(batch_df, cohort_path, draw, id_col)

    return start(
        events.writeStream.foreachBatch(process_batch), progress_path, interval
    )


def add_new_members(
    batch_df: DataFrame, cohort_path: str, draw: Draw, id_col: str
) -> None:
    """Append the batch's sampled IDs that are not yet in their cohorts. This is idempotent."""
    store = Store(batch_df.sparkSession, cohort_path)
    with staged(
        sample_weekly(filter_valid_sources(batch_df), draw, id_col), "drawn-ids"
    ) as sampled_df:
        existing_df = store.read(sampled_df.schema, store.partitions_of(sampled_df))
        store.write(sampled_df.join(existing_df, sampled_df.columns, "left_anti"))


def start_daily_records(
    events: DataFrame,
    progress_path: str,
    cohorts: DataFrame | CohortHistory,
    record_path: str,
    *,
    id_col: str = DEFAULT_ID_COL,
    interval: str | None = None,
) -> StreamingQuery:
    """Write each incoming event whose ID belongs to the cohort in effect on the event date.

    ``cohorts`` is fixed for the lifetime of the query: restart it to pick up new cohorts. Spark's
    file sink records each committed batch's files in a metadata log, and Spark readers see only
    those files. The record store should therefore not be shared with batch runs.

    To start the job repeatedly with the same cohorts, pass their ``CohortHistory``.
    """
    records_df = extract_history(filter_valid_sources(events), cohorts, id_col).drop(
        "cohort_dt"
    )
    writer = (
        repartition_by_size(records_df, ["src", "dt"])
        .writeStream.format("parquet")
        .partitionBy("src", "dt")
        .option("path", record_path)
    )
    return start(writer, progress_path, interval)
