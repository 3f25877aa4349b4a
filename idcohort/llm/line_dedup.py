"""Deduplicate repeated runs of lines using a suffix array over line IDs.

A unique line cannot be part of a repeated run, so documents are split into segments of repeated
lines. The suffix array is built over the distinct segments. Each LCP interval groups the
occurrences of one run; the earliest is kept and the rest are removed. Overlapping runs merge into
maximal runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    get,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from idcohort.llm.suffix_array import compute_lcp_intervals, suffix_array
from idcohort.llm.support.frames import checkpoint, digest, precedence_key, join_results
from idcohort.operators.joins import salted_join, skew_safe_join

_WHITESPACE_CHARS = " \t\r\f\v"


def remove_repeated_lines(
    docs: DataFrame,
    *,
    min_lines: int = 2,
    long_line: int | None = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove lines and runs of lines that also occur earlier in the corpus.

    A run has at least ``min_lines`` lines. A duplicate line outside such a run is removed if it has
    at least ``long_line`` characters. By default every line qualifies, since boilerplate is often
    one short line between unique ones; pass a larger threshold to keep shorter lines, or None to
    remove only runs.

    Lines are split on line feeds and compared after trimming whitespace. Blank lines neither count
    toward nor interrupt a run, and are removed with any run that contains them. Runs never span
    documents, but may repeat within one. The first occurrence of every line is always kept.

    Occurrences are ordered by ID (nulls last), then by position. Ties on ID are broken by a hash of
    the text. Rows with the same ID and text are treated as one document and get the same result.

    Replaces the text column and adds or replaces ``removed_lines``, the zero-based numbers of the
    removed lines. Other columns pass through. Every row is kept, even if all its lines are removed.
    Null and empty texts are unchanged, long texts are not truncated, and empty input produces
    empty output.
    """
    if min_lines < 1:
        raise ValueError("a run needs at least one line")

    def build_output_columns(result: Column) -> dict[str, Column]:
        removed, text = result["removed"], col(text_col)
        return {
            text_col: when(removed.isNull(), text).otherwise(
                _remove_lines(text, removed)
            ),
            "removed_lines": coalesce(removed, array()),
        }

    doc_key = digest(id_col, text_col)
    lines = _explode_lines(
        docs.select(doc_key, id_col, text_col).toDF("key", "id", "text"), long_line
    )
    segments = checkpoint(
        _find_repeated_segments(checkpoint(lines, "lines"), min_lines), "segments"
    )
    removed_lines = (
        _find_duplicate_runs(segments, min_lines)
        .select("key", explode(sequence("first_line", "last_line")).alias("number"))
        .groupBy("key")
        .agg(sort_array(collect_set("number")).alias("removed"))
    )
    return join_results(
        docs,
        doc_key,
        checkpoint(removed_lines, "removed-lines"),
        build_output_columns,
        skew_safe_join,
    )


def _explode_lines(docs: DataFrame, long_line: int | None) -> DataFrame:
    """Return each non-blank line's ``number``, ``ordinal`` among non-blank lines, and hash."""

    def to_line_struct(line: Column, line_number: Column) -> Column:
        return struct(
            line_number.alias("number"),
            btrim(line, lit(_WHITESPACE_CHARS)).alias("content"),
        )

    non_blank_lines = F.filter(
        transform(split("text", "\n"), to_line_struct),
        lambda line: line["content"] != "",
    )
    is_long = lit(False) if long_line is None else length("at.content") >= long_line
    return (
        docs.select("key", "id", posexplode(non_blank_lines).alias("ordinal", "at"))
        .select(
            "*", "at.number", is_long.alias("long"), digest("at.content").alias("line")
        )
        .drop("at")
    )


def _find_repeated_segments(lines: DataFrame, min_lines: int) -> DataFrame:
    """Find contiguous repeated lines that can contain a run. Identical segments share a ``seq``."""
    repeated_lines = (
        lines.groupBy("line").count().filter(col("count") > 1).drop("count")
    )
    line_ids = checkpoint(
        repeated_lines.withColumn("symbol", monotonically_increasing_id()), "line-ids"
    )
    encoded_lines = (
        salted_join(lines, line_ids, ["line"], "inner").drop("line").distinct()
    )
    segment_id = col("ordinal") - row_number().over(
        Window.partitionBy("key").orderBy("ordinal")
    )
    return (
        encoded_lines.withColumn("gaps", segment_id)
        .groupBy("key", "id", "gaps")
        .agg(
            sort_array(collect_list(struct("number", "symbol", "long"))).alias("lines")
        )
        .filter((size("lines") >= min_lines) | array_contains("lines.long", True))
        .select(precedence_key("id", "key", "gaps").alias("place"), "lines")
        .withColumn("seq", digest("lines.symbol"))
    )


def _find_duplicate_runs(segments: DataFrame, min_lines: int) -> DataFrame:
    """Return the ``first_line`` and ``last_line`` of each minimal run that also occurs earlier."""
    distinct_segments = segments.groupBy(
        "seq", col("lines.symbol").alias("symbols")
    ).agg(F.min("place").alias("place"))
    intervals = compute_lcp_intervals(
        suffix_array(distinct_segments.drop("place")), depths=(1, min_lines)
    )
    first_occurrences = (
        intervals.join(distinct_segments.drop("symbols"), "seq")
        .groupBy("depth", "interval")
        .agg(F.min(struct("place", "pos")).alias("earliest"))
        .select("earliest.*", "depth")
    )
    last_line = get("lines", col("pos") + col("depth") - 1)
    runs = (
        segments.select("place", "lines", posexplode("lines").alias("pos", "first"))
        .withColumn("depth", explode(lit(sorted({1, min_lines}))))
        .filter(
            last_line.isNotNull() & ((col("depth") == min_lines) | col("first.long"))
        )
        .withColumns(
            {"first_line": col("first.number"), "last_line": last_line["number"]}
        )
        .drop("lines", "first")
    )
    duplicate_runs = runs.join(
        first_occurrences, ["place", "pos", "depth"], "left_anti"
    )
    return duplicate_runs.select("place.key", "first_line", "last_line")


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return array_join(transform(remaining_indices, lambda i: lines[i]), "\n")

    # Passing the lines as an argument splits the text once, instead of once per line.
    return transform(array(split(text, "\n")), join_remaining_lines)[0]
