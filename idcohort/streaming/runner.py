"""Helpers for reading file streams and starting streaming queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType


def read_file_stream(
    spark: SparkSession,
    input_path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files arriving in ``input_path`` as a stream with an explicit schema."""
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_path)


def start(
    writer: DataStreamWriter, progress_path: str, interval: str | None
) -> StreamingQuery:
    """Start a query that checkpoints to ``progress_path`` and resumes from it on restart.

    With a trigger ``interval`` such as ``"5 minutes"``, the query keeps running. With None, it
    processes the available data and stops, which suits scheduled runs.
    """
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    return writer.option("checkpointLocation", progress_path).trigger(**trigger).start()
