"""Detect benchmark items in a corpus, verbatim or with substituted numbers, names and units.

Texts are canonicalised into templates: "Mia runs 12 km" becomes "<name> runs <number> <unit>".
Template windows are hashed and joined to the benchmark windows. A match counts only if its slot
substitutions are consistent. All logic uses DataFrame expressions; no Python runs on executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_repeat,
    bool_and,
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    exists,
    explode,
    flatten,
    get,
    greatest,
    inline_outer,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from idcohort.llm.support.frames import (
    checkpoint,
    complex_literal,
    digest,
    join_results,
)
from idcohort.operators.bloom import WORD_BYTES, BloomFilter
from idcohort.operators.joins import (
    get_broadcast_limit,
    fits_broadcast,
    salted_join,
    skew_safe_join,
)

# A token is a word, a number, or a percent, degree or currency sign. Punctuation is skipped.
_TOKEN_PATTERN = r"[\p{L}\p{M}]++|[0-9]++(?:[.,][0-9]++){0,6}|[%°\p{Sc}]"

# English number words, and units of length, mass, volume, time and money.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion
""".split()
UNITS = """
    mm cm m km meter meters metre metres kilometer kilometers kilometre kilometres
    inch inches ft foot feet yard yards mile miles mph
    mg g kg gram grams kilogram kilograms oz ounce ounces lb lbs pound pounds ton tons
    ml l liter liters litre litres cup cups gallon gallons
    second seconds minute minutes hour hours day days week weeks month months year years
    cent cents dollar dollars euro euros $ € £ ¥ percent % degree degrees °
""".split()

# Tokens are compared by 64-bit hash; these sentinel values represent the placeholders.
_NUMBER, _NAME, _UNIT = 1, 2, 3

_MIN_ITEM_TOKENS = 5
_MIN_BLOOM_FILTER_SIZE = 1024


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 8,
    min_tokens: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Flag documents that contain all or part of a benchmark item (``item_id``, ``text``).

    A document contains an item if its matching windows cover at least ``min_tokens`` of the item's
    tokens, or all tokens of a shorter item. A window matches in one of two ways:

    - Verbatim, ignoring case, whitespace and punctuation.
    - By template. Any capitalised word is treated as a name. Across the matched passage, each value
      in the item must always map to the same replacement, and distinct names must remain
      distinct.

    Placeholders alone would match any table or title, so a template window that is mostly
    placeholders is widened until it contains half a window of literal tokens. An item with fewer
    literals is matched as a whole and needs one unchanged name or unit per missing literal.

    Adds or replaces ``contaminated``, ``item_ids`` (sorted, nulls excluded), ``matched_tokens``
    (the maximum over all items) and ``reparameterised`` (a matched slot has a different value).
    Other columns pass through.

    Null and empty texts are never flagged, and an empty benchmark flags nothing. Items that are
    null or shorter than five tokens never match. Long texts are not truncated. Duplicate rows get
    the same result, and empty input returns an empty DataFrame.
    """

    def build_outputs(result: Column) -> dict[str, Column]:
        return {
            "contaminated": result["matched_tokens"].isNotNull(),
            "item_ids": coalesce(result["item_ids"], array()),
            "matched_tokens": coalesce(result["matched_tokens"], lit(0)),
            "reparameterised": coalesce(result["reparameterised"], lit(False)),
        }

    join_key = digest(id_col, text_col)
    contaminated = _find_contamination(
        docs.select(join_key, text_col).toDF("key", "text"),
        benchmark,
        window,
        min_tokens,
    )
    return join_results(docs, join_key, contaminated, build_outputs, skew_safe_join)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 8,
    min_tokens: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows that ``flag_contamination`` would flag and return the rest unchanged."""
    join_key = digest(id_col, text_col)
    contaminated = _find_contamination(
        docs.select(join_key, text_col).toDF("key", "text"),
        benchmark,
        window,
        min_tokens,
    )
    keyed_docs = docs.select(join_key.alias("key"), struct("*").alias("row"))
    return skew_safe_join(
        keyed_docs, contaminated.select("key"), ["key"], "left_anti"
    ).select("row.*")


def _find_contamination(
    texts: DataFrame, benchmark: DataFrame, window: int, min_tokens: int
) -> DataFrame:
    """Return one row per contaminated ``key``."""
    if not _MIN_ITEM_TOKENS <= window <= min_tokens:
        raise ValueError(
            f"the window must hold between {_MIN_ITEM_TOKENS} and min_tokens tokens"
        )
    index = checkpoint(_build_benchmark_windows(benchmark, window), "benchmark-windows")
    windows = _build_text_windows(texts, index, window)
    window_tokens = F.slice("words", "start", "width").alias("seen")
    matches = _join_matching_windows(
        windows.select("key", "start", "hash", window_tokens), index
    )

    covered_positions = array_distinct(flatten(collect_set("covered")))
    matched_items = (
        _find_consistent_passages(matches)
        .groupBy("key", "item", "item_id", "item_tokens")
        .agg(
            size(covered_positions).alias("matched"),
            bool_or("refilled").alias("refilled"),
        )
        .filter(col("matched") >= least("item_tokens", lit(min_tokens)))
    )
    contaminated = matched_items.groupBy("key").agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        F.max("matched").alias("matched_tokens"),
        bool_or("refilled").alias("reparameterised"),
    )
    return checkpoint(contaminated, "leaks")


def _join_matching_windows(text_windows: DataFrame, index: DataFrame) -> DataFrame:
    """Join windows on ``hash``, shuffling only those that may match a benchmark window."""
    if fits_broadcast(index):
        return text_windows.join(broadcast(index), "hash")
    max_bloom_words = max(
        get_broadcast_limit(index.sparkSession) // WORD_BYTES, _MIN_BLOOM_FILTER_SIZE
    )
    bloom = BloomFilter(
        index.select("hash"), words=min(index.count() + 1, max_bloom_words)
    )
    return salted_join(
        checkpoint(bloom.screen(text_windows), "windows"), index, ["hash"], "inner"
    )


def _canonicalize_texts(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with ``words`` (token hashes) and ``template`` (hashes and placeholders)."""

    def hash_token(token: Column) -> Column:
        return xxhash64(upper(token))

    def to_template_token(token: Column, token_hash: Column) -> Column:
        def is_one_of(terms: list[str]) -> Column:
            return token_hash.isin([hash_token(lit(term)) for term in terms])

        return (
            when(
                F.ascii(token).between(ord("0"), ord("9")) | is_one_of(NUMBER_WORDS),
                _NUMBER,
            )
            .when(is_one_of(UNITS), _UNIT)
            .when(lower(token) != token, _NAME)
            .otherwise(token_hash)
        )

    return (
        texts.withColumn("tokens", regexp_extract_all("text", lit(_TOKEN_PATTERN), 0))
        .withColumn("words", transform("tokens", hash_token))
        .withColumn("template", zip_with("tokens", "words", to_template_token))
        .drop("text", "tokens")
    )


def _build_window_range(
    verbatim: bool, width: Column, first: Column, last: Column
) -> Column:
    """Build a range of windows of one kind and width, with 1-based starts ``first`` to ``last``."""
    fields = {"verbatim": lit(verbatim), "width": width, "first": first, "last": last}
    return struct(*[value.alias(name) for name, value in fields.items()])


def _add_window_ranges(canonical_texts: DataFrame, widths: list[Column]) -> DataFrame:
    """Add a ``sweeps`` column of ranges over all verbatim and template windows of ``widths``."""
    window_ranges = [
        _build_window_range(verbatim, width, lit(1), size("words") - width + 1)
        for width in widths
        for verbatim in (True, False)
    ]
    return canonical_texts.withColumn("sweeps", array(*window_ranges))


def _add_wide_window_ranges(
    texts_with_ranges: DataFrame, window: int, widths: Column, item_lengths: Column
) -> DataFrame:
    """Add window ranges for spans that are mostly placeholders; ordinary prose gets none.

    Windows of ``widths`` contain exactly half a window of literal tokens and start or end with one.
    Windows of ``item_lengths``, which span entire items, contain fewer.
    """
    min_literals = (window + 1) // 2
    end = size("template") + 1

    def get_literal_position(token: Column, offset: Column) -> Column:
        return when(~token.isin(_NUMBER, _NAME, _UNIT), offset + 1)

    def build_span_ranges(prev_position: Column, literal_index: Column) -> Column:
        first, last, next_position = (
            get("fixed", literal_index + step)
            for step in (1, min_literals, min_literals + 1)
        )

        def build_widened_ranges(width: Column) -> Column:
            def build_range_at(start: Column) -> Column:
                in_bounds = (start > prev_position) & (start + width <= next_position)
                is_valid = in_bounds & (last < end) & (width > last - first)
                return when(is_valid, _build_window_range(False, width, start, start))

            return array_distinct(
                array(build_range_at(first), build_range_at(last - width + 1))
            )

        def build_item_range(width: Column) -> Column:
            return _build_window_range(
                False, width, prev_position + 1, least(first, last - width)
            )

        window_ranges = concat(
            flatten(transform(widths, build_widened_ranges)),
            transform(item_lengths, build_item_range),
        )
        non_empty_ranges = F.filter(window_ranges, lambda r: r["first"] <= r["last"])
        return when(next_position - prev_position - 1 > window, non_empty_ranges)

    literal_positions = array_compact(transform("template", get_literal_position))
    wide_ranges = flatten(array_compact(transform("fixed", build_span_ranges)))
    return (
        texts_with_ranges.withColumn(
            "fixed",
            concat(lit([0]), literal_positions, array_repeat(end, min_literals + 1)),
        )
        .withColumn("sweeps", concat("sweeps", wide_ranges))
        .drop("fixed")
    )


def _windows(texts_with_ranges: DataFrame) -> DataFrame:
    """Explode to one row per window, with the ``hash`` of its words (``verbatim``) or template."""
    starts = when(col("first") <= col("last"), sequence("first", "last"))
    tokens = when(col("verbatim"), col("words")).otherwise(col("template"))
    # With a plain inline, the optimiser would infer a filter that tokenises each text again.
    return (
        texts_with_ranges.select("*", inline_outer("sweeps"))
        .withColumn("start", explode(starts))
        .withColumn("hash", xxhash64("verbatim", F.slice(tokens, "start", "width")))
        .drop("sweeps", "first", "last")
    )


def _build_text_windows(texts: DataFrame, index: DataFrame, window: int) -> DataFrame:
    """Build text windows for every window shape present in the benchmark index."""
    shapes = sorted(index.select("width", col("lacking") > 0).distinct().collect())
    narrow_widths = sorted({width for width, _ in shapes if width <= window}) or [
        window
    ]
    extended_widths = [
        width for width, is_whole_item in shapes if width > window and not is_whole_item
    ]
    item_lengths = [
        width for width, is_whole_item in shapes if width > window and is_whole_item
    ]
    texts_with_ranges = _add_window_ranges(
        _canonicalize_texts(texts), [lit(width) for width in narrow_widths]
    )
    if extended_widths or item_lengths:
        width_arrays = (
            complex_literal(values, "array<int>")
            for values in (extended_widths, item_lengths)
        )
        texts_with_ranges = _add_wide_window_ranges(
            texts_with_ranges, window, *width_arrays
        )
    return _windows(texts_with_ranges)


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Build item windows with placeholder ``slots`` and a missing-literal count (``lacking``)."""

    def build_slot(offset: Column) -> Column:
        position = col("start") + offset - 1
        kind = get("template", position)
        value = get("words", position)
        return struct(offset.alias("offset"), kind.alias("kind"), value.alias("value"))

    def is_placeholder(slot: Column) -> Column:
        return ~col("verbatim") & slot["kind"].isin(_NUMBER, _NAME, _UNIT)

    items = benchmark.select(
        digest("item_id", "text").alias("item"), "item_id", "text"
    ).distinct()
    width = greatest(least(size("words"), lit(window)), lit(_MIN_ITEM_TOKENS))
    slots = F.filter(
        transform(sequence(lit(0), col("width") - 1), build_slot), is_placeholder
    )
    num_tokens = size("words")
    min_literals = ceil(least("width", lit(window)) / 2)
    extended_widths = sequence(lit(window + 1), greatest(num_tokens, lit(window + 1)))
    item_lengths = F.filter(array(num_tokens), lambda length: length > window)
    is_eligible = (col("lacking") <= 0) | (col("width") == num_tokens)
    return (
        _windows(
            _add_wide_window_ranges(
                _add_window_ranges(_canonicalize_texts(items), [width]),
                window,
                extended_widths,
                item_lengths,
            )
        )
        .withColumns(
            {"slots": slots, "item_tokens": num_tokens, "item_start": col("start")}
        )
        .withColumn("lacking", min_literals - (col("width") - size("slots")))
        .filter(col("verbatim") | ((size("slots") > 0) & is_eligible))
        .drop("words", "template", "start")
    )


def _find_consistent_passages(matches: DataFrame) -> DataFrame:
    """Group matches into passages by alignment and keep those with consistent slot substitutions.

    Each item window counts at most once per passage, even if the input has duplicate rows.
    """

    def build_substitution(slot: Column) -> Column:
        new_value = get("seen", slot["offset"])
        return struct(
            slot["kind"].alias("kind"),
            slot["value"].alias("old"),
            new_value.alias("new"),
        )

    def collect_distinct(values: Column) -> Column:
        return sort_array(array_distinct(flatten(collect_set(values))))

    def all_distinct(values: Column) -> Column:
        return size(array_distinct(values)) == size(values)

    def is_unchanged_word(slot: Column) -> Column:
        return (slot["kind"] != _NUMBER) & (
            slot["value"] == get("seen", slot["offset"])
        )

    has_enough_exact_words = size(F.filter("slots", is_unchanged_word)) >= col(
        "lacking"
    )
    shift = (col("start") - col("item_start")).alias("shift")
    item_positions = sequence("item_start", col("item_start") + col("width") - 1)
    passages = matches.groupBy(
        "key", "item", "item_id", "item_tokens", "verbatim", shift
    ).agg(
        collect_distinct(item_positions).alias("covered"),
        collect_distinct(transform("slots", build_substitution)).alias("fillings"),
        bool_and(has_enough_exact_words).alias("telling"),
    )
    name_substitutions = F.filter("fillings", lambda sub: sub["kind"] == _NAME)
    consistent_passages = passages.filter(
        all_distinct(col("fillings.old")) & all_distinct(name_substitutions["new"])
    )
    has_changed_value = exists("fillings", lambda sub: sub["old"] != sub["new"])
    return consistent_passages.filter("telling").withColumn(
        "refilled", has_changed_value
    )
