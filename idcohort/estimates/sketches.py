"""Population estimates from mergeable, bounded-size sketches."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    pmod,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    when,
    xxhash64,
)

from idcohort.operators.selection import select_ids_by_week, count_records_per_id
from idcohort.params import check_positive
from idcohort.sources.scratch import materialize

# 2**14 entries give distinct counts a relative standard error of about 0.8%.
_LG_NOMINAL_ENTRIES = 14

_SOURCES_PER_BLOCK = 32

# A frequent-items sketch with k counters overcounts by at most 3.5/k of the total row count.
_COUNTERS_PER_SHARE = 35


def build_daily_id_sketches(events: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` (at most 16 kB) of the IDs for each source and day."""
    grouped = events.dropna(subset=["did", "dt"]).groupBy("src", "dt")
    return grouped.agg(hll_sketch_agg(_hash_id(), _LG_NOMINAL_ENTRIES).alias("sketch"))


def estimate_population_sizes(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct IDs per source for each day and its trailing window of ``days`` days.

    Merging daily sketches is idempotent, so sketches from late-arriving data or reruns can
    safely be appended to the stored ones.
    """
    check_positive("days", days)
    same_day_sketch = when(col("age") == 0, col("sketch"))
    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(days - 1))))
        .groupBy("src", date_add("dt", "age").alias("dt"))
        .agg(
            hll_sketch_estimate(hll_union_agg(same_day_sketch)).alias("day_ids"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("week_ids"),
        )
        .filter(col("day_ids") > 0)
    )


def estimate_source_overlap(events: DataFrame) -> DataFrame:
    """Estimate ID union and intersection sizes for each pair of sources using theta sketches.

    Only the per-source sketches are joined and shuffled, never individual IDs. Sources are hashed
    into blocks, and each pair of blocks is a join key.
    """
    sketches = (
        events.dropna(subset="did")
        .groupBy("src")
        .agg(theta_sketch_agg(_hash_id(), _LG_NOMINAL_ENTRIES).alias("sketch"))
    )
    sketches = materialize(sketches, "source-sketches")
    num_blocks = sketches.count() // _SOURCES_PER_BLOCK + 1
    source_block = pmod(xxhash64("src"), lit(num_blocks)).cast("int")
    paired_block = explode(sequence(lit(0), lit(num_blocks - 1)))
    replicated = sketches.select("src", "sketch", source_block, paired_block)
    left = replicated.toDF("src_a", "a", "block_a", "block_b")
    right = replicated.toDF("src_b", "b", "block_b", "block_a")
    union_size = theta_sketch_estimate(theta_union("a", "b", _LG_NOMINAL_ENTRIES))
    overlap_size = least(
        theta_sketch_estimate(theta_intersection("a", "b")), union_size
    )
    return (
        left.join(right.hint("shuffle_hash"), ["block_a", "block_b"])
        .filter(col("src_a") < col("src_b"))
        .select(
            "src_a",
            "src_b",
            union_size.alias("union_ids"),
            overlap_size.alias("shared_ids"),
        )
    )


def estimate_records_per_id_quantiles(events: DataFrame) -> DataFrame:
    """Estimate quantiles of records per ID for each source and week, with 0.01% rank error."""
    percentiles = (50, 90, 99)
    quantiles = percentile_approx(
        "records", [p / 100 for p in percentiles], accuracy=10_000
    )
    return (
        count_records_per_id(select_ids_by_week(events), "src", "dt")
        .groupBy("src", "dt")
        .agg(
            count("*").alias("ids"),
            F.max("records").alias("max_records"),
            *[
                quantiles[i].alias(f"p{percentile}")
                for i, percentile in enumerate(percentiles)
            ],
        )
    )


def find_heavy_hitters(events: DataFrame, share: float = 0.01) -> DataFrame:
    """Find IDs with at least ``share`` of their source's rows in one pass, ignoring null IDs.

    ``est_records`` never underestimates, so there are no false negatives. It overestimates by at
    most ``share / 10`` of the rows, so IDs just below the threshold may also be returned.
    """
    if not 0.0001 <= share <= 1:
        raise ValueError(f"share must be from 0.0001 to 1, got {share!r}")
    k = math.ceil(2 / share)
    num_counters = math.ceil(_COUNTERS_PER_SHARE / share)
    top_ids = call_function("approx_top_k", col("did"), lit(k), lit(num_counters))
    return (
        events.dropna(subset="did")
        .groupBy("src")
        .agg(top_ids.alias("busiest"), count("*").alias("source_records"))
        .select("src", inline("busiest").alias("did", "est_records"), "source_records")
        .filter(col("est_records") / col("source_records") >= share)
    )


def _hash_id() -> Column:
    # Sketches ignore empty strings, so hash first to count them like any other ID.
    return xxhash64("did")
