"""Validate and run any number of job requests as a single batch.

An invalid request gets an error status, writes nothing and does not block the others. If several
requests target the same partition, all get counts, but only the highest ``request_id`` is written.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    dense_rank,
    getbit,
    isnotnull,
    lit,
    when,
)

from idcohort.functions.counting import BITSET_WIDTH, bitset_agg, floor_div
from idcohort.functions.dates import day_span, in_span
from idcohort.functions.draw import is_sampled
from idcohort.operators.cohorts import (
    COHORT_KEYS,
    count_cohort_members,
    select_cohort_rows,
)
from idcohort.operators.extraction import keep_members
from idcohort.operators.joins import choose_join_strategy
from idcohort.params import DEFAULT_ID_COL, DEFAULT_MAX_FILES, WriteMode
from idcohort.plans.validation import check_daily_requests, check_weekly_requests, is_ok
from idcohort.sources.cohorts import read_cohorts
from idcohort.sources.events import read_events
from idcohort.sources.files import check_paths_disjoint
from idcohort.sources.scratch import materialize, staged
from idcohort.sources.store import Store

log = logging.getLogger(__name__)

_WEEKLY_REQUEST_COLUMNS = ["src", "id_from", "id_to", "frac", "salt"]
_DAILY_REQUEST_COLUMNS = [*COHORT_KEYS, "dt"]


def run_weekly_requests(
    spark: SparkSession,
    event_path: str,
    requests: DataFrame,
    cohort_path: str,
    *,
    id_col: str = DEFAULT_ID_COL,
    mode: WriteMode = "append",
    max_files: int = DEFAULT_MAX_FILES,
) -> DataFrame:
    """Run weekly requests (``request_id``, ``src``, ``id_from``, ``id_to``, ``frac``, ``salt``).

    Returns each request's ``status``, candidate count ``ids_in`` and sampled count ``ids_kept``.
    """
    check_paths_disjoint(spark, event_path, cohort_path)
    validated = check_weekly_requests(requests)
    unique_requests = _deduplicate_requests(
        validated, _WEEKLY_REQUEST_COLUMNS, target=["src", "id_to"]
    )
    candidates = _select_candidates_per_request(
        read_events(spark, event_path, id_col=id_col), unique_requests, id_col
    )

    # Keep one row per sampled ID. Aggregate each request's unsampled IDs into one row with a null ID.
    sampled_id = when(is_sampled(id_col, col("frac"), col("salt")), col(id_col)).alias(
        id_col
    )
    samples = candidates.groupBy(*_WEEKLY_REQUEST_COLUMNS, "_stored", sampled_id).agg(
        count("*").alias("ids")
    )
    samples = materialize(samples, "requested-draws")

    cohorts = (
        samples.filter("_stored")
        .select(id_col, "src", col("id_to").alias("dt"))
        .dropna()
    )
    partitions = unique_requests.withColumnRenamed("id_to", "dt")
    rows_written = Store(spark, cohort_path).write(
        cohorts, mode, max_files=max_files, covers=partitions
    )
    log.info("stored %d IDs of the requested cohorts in %s", rows_written, cohort_path)

    counts = samples.groupBy(_WEEKLY_REQUEST_COLUMNS).agg(
        F.sum("ids").alias("ids_in"), count(id_col).alias("ids_kept")
    )
    outcomes = validated.join(counts, _WEEKLY_REQUEST_COLUMNS, "left")
    return outcomes.select(
        "request_id", "status", _coalesce_count("ids_in"), _coalesce_count("ids_kept")
    )


def run_daily_requests(
    spark: SparkSession,
    event_path: str,
    requests: DataFrame,
    cohort_path: str,
    record_path: str,
    *,
    id_col: str = DEFAULT_ID_COL,
    mode: WriteMode = "append",
) -> DataFrame:
    """Run daily requests (``request_id``, ``src``, ``id_date``, ``record_day``).

    Returns each request's ``status``, cohort size ``members`` and number of matching ``records``.
    """
    check_paths_disjoint(spark, event_path, cohort_path, record_path)
    events = read_events(spark, event_path, id_col=id_col)
    cohorts = read_cohorts(spark, cohort_path, events.schema[id_col])
    validated = materialize(
        check_daily_requests(requests, count_cohort_members(cohorts, id_col)),
        "requests",
    )
    unique_requests = _deduplicate_requests(
        validated, _DAILY_REQUEST_COLUMNS, target=["src", "dt"]
    )
    join = choose_join_strategy(unique_requests)

    candidates = join(
        events.filter(_build_request_filter(unique_requests, "dt", "dt")),
        unique_requests,
        ["src", "dt"],
        "inner",
    )
    members = join(
        select_cohort_rows(cohorts, id_col),
        unique_requests.select(COHORT_KEYS),
        COHORT_KEYS,
        "left_semi",
    )
    with staged(
        keep_members(candidates, members, id_col, also_by=COHORT_KEYS), "found"
    ) as matched_records:
        output_records = matched_records.filter("_stored").drop("_stored", "cohort_dt")
        rows_written = Store(spark, record_path).write(
            output_records, mode, covers=unique_requests
        )
        counts = matched_records.groupBy(_DAILY_REQUEST_COLUMNS).agg(
            count("*").alias("records")
        )
        counts = materialize(counts, "record-counts")
    log.info("stored %d records of the requested days in %s", rows_written, record_path)

    outcomes = validated.join(counts, _DAILY_REQUEST_COLUMNS, "left")
    return outcomes.select(
        "request_id", "status", _coalesce_count("members"), _coalesce_count("records")
    )


def _deduplicate_requests(
    validated: DataFrame, request_cols: list[str], target: list[str]
) -> DataFrame:
    """Deduplicate valid requests and flag the latest one per target partition as ``_stored``."""
    unique_requests = (
        validated.filter(is_ok())
        .groupBy(request_cols)
        .agg(F.max("request_id").alias("request_id"))
    )
    latest_id = F.max("request_id").over(Window.partitionBy(target))
    return unique_requests.select(
        *request_cols, (col("request_id") == latest_id).alias("_stored")
    )


def _build_request_filter(requests: DataFrame, start_col: str, end_col: str) -> Column:
    """Build a predicate that prunes the scan to the requested sources and overall date range."""
    sources, span = requests.agg(
        collect_set("src"), day_span(start_col, end_col)
    ).first()
    return col("src").isin(sources) & in_span(span)


def _select_candidates_per_request(
    events: DataFrame, requests: DataFrame, id_col: str
) -> DataFrame:
    """Join each request to the distinct IDs in its source and date range.

    Each ID is shuffled with a bitset of the ranges it appears in, so overlapping requests do not
    multiply the shuffle size.
    """
    join = choose_join_strategy(requests)
    requested_events = events.filter(
        _build_request_filter(requests, "id_from", "id_to") & isnotnull(id_col)
    )
    range_index = dense_rank().over(
        Window.partitionBy("src").orderBy("id_from", "id_to")
    )
    requests = requests.withColumns(
        {
            "_word": floor_div(range_index, BITSET_WIDTH),
            "_bit": range_index % BITSET_WIDTH,
        }
    )
    ranges = requests.select("src", "id_from", "id_to", "_word", "_bit").distinct()
    id_bitsets = (
        join(requested_events.select(id_col, "src", "dt"), ranges, ["src"], "inner")
        .filter(col("dt").between(col("id_from"), col("id_to")))
        .groupBy("src", "_word", id_col)
        .agg(bitset_agg(col("_bit")).alias("_seen_in"))
    )
    return join(id_bitsets, requests, ["src", "_word"], "inner").filter(
        getbit("_seen_in", "_bit") == 1
    )


def _coalesce_count(count_col: str) -> Column:
    """Default a missing count to 0 for valid requests, and return null for invalid ones."""
    return when(is_ok(), coalesce(count_col, lit(0))).alias(count_col)
