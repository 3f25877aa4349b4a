"""Backfill a streaming job by replaying a stored table."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from idcohort.sources.files import join_path, list_names
from idcohort.streaming.runner import read_file_stream

StreamJob = Callable[[DataFrame, str], StreamingQuery]
"""A callable that starts a query from an event stream and a checkpoint path."""


def replay(job: StreamJob, batches: Iterable[DataFrame], work_path: str) -> None:
    """Write ``batches`` to an input directory and run ``job`` until it has processed them.

    The job runs roughly one micro-batch per DataFrame. A later call with the same ``work_path``
    resumes from this call's checkpoint.
    """
    batches = list(batches)
    spark = batches[0].sparkSession
    schema = batches[0].schema
    input_path = join_path(work_path, "inbox")
    num_existing_files = len(list_names(spark, input_path))
    reduce(DataFrame.unionByName, batches).write.mode("append").parquet(input_path)
    num_new_files = len(list_names(spark, input_path)) - num_existing_files
    events = read_file_stream(
        spark, input_path, schema, math.ceil(num_new_files / len(batches))
    )
    job(events, join_path(work_path, "progress")).awaitTermination()
