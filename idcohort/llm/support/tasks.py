"""Helpers for running NumPy code on Arrow batches in Spark tasks, in chunks of bounded size."""

from __future__ import annotations

import io
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from uuid import uuid4
from weakref import WeakSet
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

import idcohort
from idcohort.sources.files import join_path, qualify_path, write_bytes
from idcohort.sources.scratch import create_scratch_folder

CHUNK_BYTES = 1 << 20

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 3 << 20

_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to the executors and limit the Arrow batch size for Python tasks.

    Spark's default 64 MB batches stay allocated in the JVM and in every Python worker, outside the
    executor's configured heap. A limit already set on the session is not overridden.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, _ARROW_BATCH_BYTES)
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Ship this library once per application so executors can import it without installing it."""
    if spark.sparkContext in _contexts_with_library:
        return
    package_dir = Path(idcohort.__file__).parent
    zip_buffer = io.BytesIO()
    # A library loaded from an archive was submitted with --py-files, so executors already have it.
    if package_dir.is_dir():
        with ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
            for module in package_dir.rglob("*.py"):
                archive.write(module, module.relative_to(package_dir.parent))
        path = join_path(
            create_scratch_folder(spark, "library"),
            f"{package_dir.name}-{uuid4().hex}.zip",
        )
        write_bytes(spark, path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(qualify_path(spark, path))
    _contexts_with_library.add(spark.sparkContext)


def encode_utf8(text: Column | str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    value = col(text) if isinstance(text, str) else text
    return coalesce(value.cast("binary"), lit(b""))


def map_texts(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    text: Column,
    return_type: str,
) -> Column:
    """Apply ``func`` to a non-null text column in chunks of about 1 MB."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in iter_text_chunks(texts)]
        )

    prepare_workers(spark)
    # Mark the UDF nondeterministic so the optimiser does not rerun it for a filter on its result.
    return arrow_udf(apply, return_type).asNondeterministic()(text)


def to_text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated text bytes and their n + 1 boundary offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a buffer and offsets; the inverse of ``to_text_buffer``."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def iter_text_chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield row slices totalling at most ``max_bytes``. An oversized text gets its own slice."""
    return iter_chunks(to_text_buffer(texts)[1], max_bytes)


def iter_chunks(bounds: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of the items delimited by ``bounds``, each totalling at most ``max_size``.

    An oversized item gets its own slice.
    """
    start = 0
    while start < len(bounds) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(bounds, bounds[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def find_run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the end of the last run."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1], [True]]))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, target_rows: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` to about ``target_rows`` rows without splitting a group."""
    pending_group = None
    for batch in filter(len, batches):
        if pending_group is not None:
            batch = pa.concat_batches([pending_group, batch])
        starts = find_run_bounds(batch[key].to_numpy())[:-1]
        for group_slice in iter_chunks(starts, target_rows):
            yield batch[starts[group_slice.start] : starts[group_slice.stop]]
        pending_group = batch[starts[-1] :]
    if pending_group is not None:
        yield pending_group
