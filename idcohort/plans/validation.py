"""Validation of settings and job request tables. Invalid rows get a status instead of raising."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnan, isnull, lit, when

from idcohort.functions.dates import parse_date_strict
from idcohort.operators.cohorts import COHORT_KEYS
from idcohort.params import DEFAULT_FRACTION, DEFAULT_MAX_FILES, DEFAULT_SEED

STATUS_OK = "ok"


def check_settings(settings: DataFrame) -> DataFrame:
    """Apply defaults to settings (``src``, ``frac``, ``salt``, ``num_files``) and add ``status``."""
    num_files = coalesce("num_files", lit(DEFAULT_MAX_FILES)).alias("num_files")
    status = (
        when(_is_invalid_source(), "bad_source")
        .when(_is_invalid_fraction(), "bad_fraction")
        .when(col("num_files") < 1, "bad_num_files")
        .otherwise(STATUS_OK)
    )
    return settings.select(
        "src", *_draw_settings_with_defaults(), num_files
    ).withColumn("status", status)


def check_weekly_requests(requests: DataFrame) -> DataFrame:
    """Parse ``id_from`` and ``id_to`` in weekly requests, apply defaults and add ``status``."""
    date_cols = [parse_date_strict(name).alias(name) for name in ("id_from", "id_to")]
    status = (
        when(_is_invalid_source(), "bad_source")
        .when(isnull("id_from") | isnull("id_to"), "bad_date")
        .when(col("id_from") > col("id_to"), "bad_range")
        .when(_is_invalid_fraction(), "bad_fraction")
        .otherwise(STATUS_OK)
    )
    parsed = requests.select(
        "request_id", "src", *date_cols, *_draw_settings_with_defaults()
    )
    return parsed.withColumn("status", status)


def check_daily_requests(requests: DataFrame, cohort_sizes: DataFrame) -> DataFrame:
    """Parse daily request dates into ``cohort_dt`` and ``dt``, and add ``members`` and ``status``."""
    date_cols = [
        parse_date_strict("id_date").alias("cohort_dt"),
        parse_date_strict("record_day").alias("dt"),
    ]
    status = (
        when(_is_invalid_source(), "bad_source")
        .when(isnull("cohort_dt") | isnull("dt"), "bad_date")
        .when(isnull("members"), "no_cohort")
        .otherwise(STATUS_OK)
    )
    parsed = requests.select("request_id", "src", *date_cols)
    return parsed.join(cohort_sizes, COHORT_KEYS, "left").withColumn("status", status)


def is_ok() -> Column:
    """Return a predicate that matches rows that passed validation."""
    return col("status") == STATUS_OK


def _draw_settings_with_defaults() -> list[Column]:
    # Use coalesce because fillna would also replace NaN with the default.
    return [
        coalesce("frac", lit(DEFAULT_FRACTION)).alias("frac"),
        coalesce("salt", lit(DEFAULT_SEED)).alias("salt"),
    ]


def _is_invalid_source() -> Column:
    return isnull("src") | (col("src") == "")


def _is_invalid_fraction() -> Column:
    return isnan("frac") | ~col("frac").between(0, 1)
