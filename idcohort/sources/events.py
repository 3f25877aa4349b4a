"""Readers for event stores.

An event table has an ID column, a source ``src`` and a date ``dt``. The last two may be data
columns or partition columns, and ``dt`` may be a date or a yyyy-MM-dd string. All other
columns are payload and pass through unchanged.
"""

from __future__ import annotations

import logging
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import (
    DataType,
    DateType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from idcohort.functions.dates import parse_date_strict
from idcohort.operators.selection import select_deliveries, select_events
from idcohort.params import DEFAULT_ID_COL, DateRange, Day
from idcohort.sources.files import exists, join_path, partition_name
from idcohort.sources.saved_copies import require_no_pending_rewrites

log = logging.getLogger(__name__)


def read_events(
    spark: SparkSession,
    path: str,
    src: str | None = None,
    id_col: str = DEFAULT_ID_COL,
    *,
    days: Day | DateRange | None = None,
    deliveries: Day | DateRange | None = None,
    **options: str,
) -> DataFrame:
    """Read events for all sources or only ``src``, passing ``options`` to the Parquet reader.

    If the source has a partition directly under ``path``, the rest of the store is not listed.
    ``days`` and ``deliveries`` filter on ``dt`` and ``dt_log``. Filter dates here rather than
    downstream, so that the scan is pruned even when ``dt`` is stored as a string.
    """
    folder = join_path(path, partition_name("src", src))
    if src is not None and exists(spark, folder):
        events = _load_events(spark, folder, id_col, basePath=path, **options)
    else:
        events = select_events(_load_events(spark, path, id_col, **options), src=src)
    return _filter_and_cast_dates(select_deliveries(events, deliveries), days, path)


def read_source_folder(
    spark: SparkSession,
    folder: str,
    id_col: str = DEFAULT_ID_COL,
    *,
    days: Day | DateRange | None = None,
) -> DataFrame:
    """Read ``.../src=<source>`` or a folder below it, taking ``src`` from the path.

    A source that has delivered nothing has no folder, so it reads as no rows. A store that does
    not exist is an error. ``days`` is as in ``read_events``.
    """
    base_path, _ = split_source_folder(folder)
    if not exists(spark, folder) and exists(spark, base_path):
        log.warning("%s does not exist; reading it as a source without events", folder)
        return empty_dataframe(spark, key_schema(id_col, StringType()))
    return _filter_and_cast_dates(
        _load_events(spark, folder, id_col, basePath=base_path), days, folder
    )


def split_source_folder(folder: str) -> tuple[str, str]:
    """The path above a ``src=<source>`` folder, and the source."""
    base_path, separator, rest = folder.rpartition("/src=")
    if not separator:
        raise ValueError(f"expected a path with a src=<source> folder, got {folder!r}")
    return base_path, unquote(rest.partition("/")[0])


def key_schema(id_col: str, id_type: DataType) -> StructType:
    """Return the key schema shared by all event tables, which is also the stored cohort schema."""
    return (
        StructType().add(id_col, id_type).add("src", StringType()).add("dt", DateType())
    )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimiser knows is empty, so joins with it are eliminated."""
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(columns).filter(lit(False))


def require_columns(df: DataFrame, columns: list[str], label: str) -> None:
    """Raise ``ValueError`` listing any missing columns, identifying the table by ``label``."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ValueError(f"{label} lacks the column(s) {missing}; it has {df.columns}")


def _load_events(
    spark: SparkSession, path: str, id_col: str, **options: str
) -> DataFrame:
    require_no_pending_rewrites(spark, options.get("basePath", path))
    events = spark.read.options(**options).parquet(path)
    require_columns(events, [id_col, "src", "dt"], f"the event store {path}")
    if not isinstance(events.schema["src"].dataType, StringType):
        # Without an explicit schema, partition type inference reads src=0417 as the integer 417.
        schema = StructType(
            [
                StructField("src", StringType()) if f.name == "src" else f
                for f in events.schema
            ]
        )
        events = spark.read.options(**options).schema(schema).parquet(path)
    return events


def _filter_and_cast_dates(
    events: DataFrame, days: Day | DateRange | None, path: str
) -> DataFrame:
    """Filter events to ``days`` and cast ``dt`` to a date."""
    dt_type = events.schema["dt"].dataType
    if isinstance(dt_type, NumericType):
        raise ValueError(
            f"dt must be a date or yyyy-MM-dd text, but {path} holds numbers"
        )
    if isinstance(dt_type, StringType):
        events = _filter_string_dates(events, days, path)
        days = None
    return select_events(events.withColumn("dt", col("dt").try_cast("date")), days)


def _filter_string_dates(
    events: DataFrame, days: Day | DateRange | None, path: str
) -> DataFrame:
    """Filter on the raw ``dt`` string, and fail fast on dates not formatted as yyyy-MM-dd.

    Validation covers the selected rows and values that start with a requested year but sort outside
    that year's dates, such as 20180915. Other rows are skipped using file statistics. If the filter
    matches nothing, all rows are validated.
    """
    dt_col = col("dt")
    selected = events
    to_validate = events
    if days is not None:
        date_range = DateRange.of(days)
        predicate = dt_col.between(
            date_range.start.isoformat(), date_range.end.isoformat()
        )
        selected = events.filter(predicate)
        for year in {f"{date_range.start.year:04}", f"{date_range.end.year:04}"}:
            predicate |= dt_col.startswith(year) & ~dt_col.between(
                f"{year}-01-01", f"{year}-12-31"
            )
        to_validate = events if selected.isEmpty() else events.filter(predicate)
    malformed = (
        to_validate.filter(dt_col.isNotNull() & parse_date_strict("dt").isNull())
        .select("dt")
        .first()
    )
    if malformed:
        raise ValueError(
            f"dt must be a date or yyyy-MM-dd text, but {path} holds {malformed.dt!r}"
        )
    return selected
