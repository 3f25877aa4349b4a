"""Exact substring deduplication using a suffix sort with hash-based comparisons.

Sorting all suffixes would shuffle many times the corpus size. Instead:

1. A single scan selects anchors such that equal windows have equal anchors (see ``anchors``).
2. Only the text around duplicate anchors is shuffled, into one bucket per anchor.
3. Each bucket sorts the suffixes at its anchors and the reversed prefixes before them (see
   ``suffix_sort``). The longest common prefixes (LCP) in both directions identify exactly which
   windows are duplicates.
4. Buckets too large for one task are deduplicated, then searched again with longer anchors to
   split them further. The longest anchor is the window itself.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    length,
    lit,
    sha2,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from idcohort.llm.anchors import find_anchored_segments
from idcohort.llm.suffix_sort import Suffixes
from idcohort.llm.support.frames import checkpoint, digest, with_outputs, join_results
from idcohort.llm.support.tasks import (
    prepare_workers,
    find_run_bounds,
    to_text_buffer,
    iter_text_chunks,
    encode_utf8,
    rebatch_by_key,
)
from idcohort.operators.joins import salted_join

_ORIGIN_FIELDS = {"key": pa.binary(), "start": pa.int32()}
_ANCHOR_FIELDS = {"lead": pa.int32(), "fingerprint": pa.int64()}
_SEGMENT_SCHEMA = pa.schema(
    {**_ORIGIN_FIELDS, "size": pa.int32(), **_ANCHOR_FIELDS, "periodic": pa.bool_()}
)
_EXCERPT_SCHEMA = pa.schema(
    {**_ORIGIN_FIELDS, **_ANCHOR_FIELDS, "crowded": pa.bool_(), "bytes": pa.binary()}
)
_SPAN_SCHEMA = pa.schema({**_ORIGIN_FIELDS, "stop": pa.int32()})
_REMOVAL_TYPE = pa.struct(
    {
        "spans": pa.list_(pa.struct({"start": pa.int32(), "stop": pa.int32()})),
        "kept": pa.binary(),
    }
)

_SUFFIXES_PER_SORT = 2048


def remove_repeated_spans(
    docs: DataFrame,
    *,
    min_bytes: int = 400,
    bucket_rows: int = 4096,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` UTF-8 bytes that occurs more than once.

    All occurrences are removed, including the first. They may overlap or be in the same document,
    but never cross document boundaries. ``bucket_rows`` limits the number of suffixes per sorted
    bucket; the result is exact regardless of its value.

    Adds or replaces ``removed_spans`` (merged spans as ``start`` and ``stop`` byte offsets) and
    ``kept_bytes`` (binary, because a span boundary can fall inside a character). Other columns
    pass through unchanged.

    Null text is treated as empty, and text shorter than ``min_bytes`` is unchanged. Long texts are
    searched in full. IDs may be null or duplicated, and a duplicate row counts as another
    occurrence of its text. Empty input produces empty output.
    """
    if min_bytes < 1 or bucket_rows < 1:
        raise ValueError("min_bytes and bucket_rows must be positive")
    prepare_workers(docs.sparkSession)
    key = digest(id_col, text_col)
    text = encode_utf8(text_col)
    anchor_sizes = sorted(
        {max(1, min_bytes // 4), max(1, min_bytes * 7 // 8), min_bytes}
    )
    spans = _DuplicateSpanSearch(min_bytes, anchor_sizes, bucket_rows).repeated_spans(
        docs.select(key.alias("key"), text.alias("bytes"))
    )
    spans_by_doc = spans.groupBy("key").agg(
        sort_array(collect_set(struct("start", "stop"))).alias("spans")
    )
    docs_with_spans = join_results(
        docs,
        key,
        checkpoint(spans_by_doc, "spans"),
        lambda result: {"removed_spans": result["spans"]},
    )

    def build_outputs(removal: Column) -> dict[str, Column]:
        return {
            "removed_spans": coalesce(removal["spans"], array()),
            "kept_bytes": coalesce(removal["kept"], text),
        }

    remove_spans_udf = arrow_udf(
        _remove_spans, from_arrow_type(_REMOVAL_TYPE)
    ).asNondeterministic()
    affected_text = when(col("removed_spans").isNotNull(), text)
    return with_outputs(
        docs_with_spans,
        remove_spans_udf(affected_text, col("removed_spans")),
        build_outputs,
    )


@dataclass(frozen=True)
class _DuplicateSpanSearch:
    """Finds duplicate windows using the first anchor size; later sizes split oversized buckets."""

    window: int
    anchor_sizes: Sequence[int]
    bucket_rows: int

    def repeated_spans(self, texts: DataFrame) -> DataFrame:
        """Return possibly overlapping spans covering duplicate windows in ``(key, bytes)`` rows."""
        segments = texts.mapInArrow(self._stretches, from_arrow_schema(_SEGMENT_SCHEMA))
        segments = checkpoint(segments, "stretches")
        stop = (col("start") + col("size")).alias("stop")
        spans = segments.where("periodic").select("key", "start", stop)

        excerpts = checkpoint(self._shared_excerpts(texts, segments), "excerpts")
        buckets = excerpts.where(~col("crowded")).repartition("fingerprint")
        buckets = buckets.sortWithinPartitions("fingerprint")
        spans = spans.union(
            buckets.mapInArrow(self._sort_buckets, from_arrow_schema(_SPAN_SCHEMA))
        )
        oversized_buckets = excerpts.where("crowded")
        return (
            spans
            if oversized_buckets.isEmpty()
            else spans.union(self._crowded_spans(oversized_buckets))
        )

    def _shared_excerpts(self, texts: DataFrame, segments: DataFrame) -> DataFrame:
        """Extract the ``bytes`` of segments whose anchor occurs more than once."""
        anchored = segments.where(~col("periodic"))
        shared_anchors = anchored.groupBy("fingerprint").count().where(col("count") > 1)
        shared_anchors = shared_anchors.select(
            "fingerprint", (col("count") > self.bucket_rows).alias("crowded")
        )
        segment = struct("start", "size", "lead", "fingerprint", "crowded")
        segments_by_key = (
            salted_join(
                anchored,
                checkpoint(shared_anchors, "shared-anchors"),
                ["fingerprint"],
                "inner",
            )
            .groupBy("key")
            .agg(collect_set(segment).alias("wanted"))
        )
        return texts.join(segments_by_key, "key").mapInArrow(
            _extract_excerpts, from_arrow_schema(_EXCERPT_SCHEMA)
        )

    def _crowded_spans(self, excerpts: DataFrame) -> DataFrame:
        """Search each distinct excerpt once and map its spans back to the source texts."""
        hashed = excerpts.withColumn("content", digest(sha2("bytes", 256)))
        distinct = hashed.groupBy(col("content").alias("key"), "bytes").count()
        distinct = checkpoint(distinct, "distinct-excerpts")
        relative_spans = distinct.where(col("count") > 1).select(
            "key", lit(0), length("bytes")
        )
        if len(self.anchor_sizes) > 1:
            next_search = _DuplicateSpanSearch(
                self.window, self.anchor_sizes[1:], self.bucket_rows
            )
            relative_spans = relative_spans.union(
                next_search.repeated_spans(distinct.drop("count"))
            )
        origins = hashed.select("key", "start", "content")
        joined = salted_join(
            origins,
            relative_spans.toDF("content", "first", "stop"),
            ["content"],
            "inner",
        )
        start = col("start")
        return joined.select("key", start + col("first"), start + col("stop"))

    def _stretches(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = to_text_buffer(batch["bytes"])
            for segments in find_anchored_segments(
                data, bounds, self.window, self.anchor_sizes[0]
            ):
                keys = batch["key"].take(segments.pop("row"))
                yield pa.record_batch({"key": keys, **segments}, _SEGMENT_SCHEMA)

    def _sort_buckets(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "fingerprint", _SUFFIXES_PER_SORT):
            data, bounds = to_text_buffer(batch["bytes"])
            prefix_lengths = batch["lead"].to_numpy().astype(np.int64)
            anchors = bounds[:-1] + prefix_lengths
            bucket_bounds = find_run_bounds(batch["fingerprint"].to_numpy())
            suffix_sort = Suffixes(data, anchors, bounds[1:] - anchors).sort(
                bucket_bounds
            )
            prefix_sort = Suffixes(
                data[::-1].copy(), len(data) - anchors, prefix_lengths
            ).sort(bucket_bounds)
            min_offsets, max_offsets = self._repeated_offsets(prefix_sort, suffix_sort)
            source_positions = batch["start"].to_numpy() + prefix_lengths
            spans = [
                batch["key"],
                source_positions - max_offsets,
                source_positions - min_offsets + self.window,
            ]
            yield pa.record_batch(spans, schema=_SPAN_SCHEMA).filter(max_offsets >= 0)

    def _repeated_offsets(
        self,
        prefix_sort: tuple[np.ndarray, np.ndarray],
        suffix_sort: tuple[np.ndarray, np.ndarray],
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each anchor's min and max offset from a duplicate window's start, or -1 if none.

        Two windows starting ``offset`` bytes before their anchors are equal if they share an LCP
        interval in both sorts: at depth ``offset`` for the reversed prefixes and at depth
        ``window - offset`` for the suffixes.
        """
        (prefix_order, prefix_lcp), (suffix_order, suffix_lcp) = (
            prefix_sort,
            suffix_sort,
        )
        prefix_ranks = np.argsort(prefix_order)[suffix_order]
        min_offsets, max_offsets = np.full((2, len(suffix_order)), -1)
        for offset in range(prefix_lcp.max() + 1):
            intervals = np.cumsum(suffix_lcp < self.window - offset) << 32
            intervals |= np.cumsum(prefix_lcp < offset)[prefix_ranks]
            interval_order = np.argsort(intervals, kind="stable")
            match_indices = np.flatnonzero(np.diff(intervals[interval_order]) == 0)
            duplicate_rows = suffix_order[
                interval_order[np.concatenate([match_indices, match_indices + 1])]
            ]
            min_offsets[duplicate_rows[max_offsets[duplicate_rows] < 0]] = offset
            max_offsets[duplicate_rows] = offset
        return min_offsets, max_offsets


def _extract_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_chunks(batch["bytes"])
    ):
        data, bounds = to_text_buffer(chunk["bytes"])
        row_indices = np.repeat(np.arange(len(chunk)), chunk["wanted"].value_lengths())
        segments = pa.RecordBatch.from_struct_array(chunk["wanted"].flatten())
        byte_ranges = zip(
            bounds[row_indices] + segments["start"].to_numpy(),
            segments["size"].to_numpy(),
        )
        columns = {name: segments[name] for name in segments.column_names}
        columns["bytes"] = [
            data[start : start + size].tobytes() for start, size in byte_ranges
        ]
        yield pa.record_batch(
            {"key": chunk["key"].take(row_indices), **columns}, _EXCERPT_SCHEMA
        )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    removals = (
        (
            _merge_and_remove_spans(text.as_py(), text_spans.values)
            if text_spans.is_valid
            else None
        )
        for text, text_spans in zip(texts, spans)
    )
    return pa.array(removals, _REMOVAL_TYPE)


def _merge_and_remove_spans(
    text: bytes, spans: pa.StructArray
) -> tuple[list[tuple[int, int]], bytes]:
    """Merge overlapping or adjacent sorted spans and return them with the remaining bytes."""
    starts = spans.field("start").to_numpy()
    running_max_stop = np.maximum.accumulate(spans.field("stop").to_numpy())
    has_gap = starts[1:] > running_max_stop[:-1]
    starts = starts[np.r_[True, has_gap]].tolist()
    stops = running_max_stop[np.r_[has_gap, True]].tolist()
    gaps = zip([0, *stops], [*starts, len(text)])
    return list(zip(starts, stops)), b"".join(text[start:stop] for start, stop in gaps)
