"""Readers for the cohort store, which the weekly job writes and the daily job reads."""

from __future__ import annotations

from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructField, StructType

from idcohort.functions.dates import in_date_range
from idcohort.sources.events import key_schema, require_columns
from idcohort.sources.files import exists, list_names
from idcohort.sources.store import Store


def read_cohorts(spark: SparkSession, path: str, id_field: StructField) -> DataFrame:
    """Read all stored cohorts. ``id_field`` gives the name and type of the ID column."""
    _require_id_column(spark, path, id_field.name)
    return Store(spark, path).read(key_schema(id_field.name, id_field.dataType))


def read_cohort(
    spark: SparkSession, path: str, src: str, cohort_date: date, id_field: StructField
) -> DataFrame:
    """Read one cohort, directly from its partition if it has one. Return no rows if missing."""
    store = Store(spark, path)
    folder = store.folder((src, cohort_date))
    if not exists(spark, folder):
        cohorts = read_cohorts(spark, path, id_field)
        return cohorts.filter((col("src") == src) & in_date_range(cohort_date))
    _require_id_column(spark, folder, id_field.name)
    return store.read(
        key_schema(id_field.name, id_field.dataType), [(src, cohort_date)]
    )


def cohort_exists(spark: SparkSession, path: str, src: str, cohort_date: date) -> bool:
    """Return whether the store contains any rows for the cohort."""
    store = Store(spark, path)
    partitions = [(src, cohort_date)] if store.sources() else None
    cohort_keys = store.read(StructType.fromDDL("src string, dt date"), partitions)
    return not cohort_keys.filter(
        (col("src") == src) & in_date_range(cohort_date)
    ).isEmpty()


def _require_id_column(spark: SparkSession, folder: str, id_col: str) -> None:
    """Fail if the stored cohorts lack ``id_col``; an explicit schema would read it as all nulls."""
    if not list_names(spark, folder):
        return
    try:
        require_columns(
            spark.read.parquet(folder), [id_col], f"the cohort folder {folder}"
        )
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
