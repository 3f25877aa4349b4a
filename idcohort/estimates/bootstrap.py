"""Confidence intervals for the median price, using a cluster bootstrap over IDs.

Resampled records are never materialized as rows. The median and both interval bounds are each
found by iteratively narrowing a price bracket: a 256-bin histogram of the bracket is built for
every resample to locate the bin containing its median. This converges to an exact price in a few
passes.

Each source's IDs are hashed into blocks. A seeded multinomial allocates each resample's draws
across the blocks, and each block samples its allocation from its own IDs. This gives an exact
bootstrap at any scale, and no task holds more than one block in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    element_at,
    explode,
    floor,
    greatest,
    isnotnull,
    lit,
    pmod,
    posexplode,
    sort_array,
    when,
    xxhash64,
)

from idcohort.functions.draw import is_sampled
from idcohort.operators.joins import skew_safe_join
from idcohort.params import (
    DEFAULT_FRACTION,
    DEFAULT_SEED,
    check_fraction,
    check_positive,
)
from idcohort.sources.scratch import materialize

_MIN_IDS = 30
_IDS_PER_BLOCK = 2048
_NUM_BINS = 256
_TARGET_STATS = ("median_price", "ci_low", "ci_high")
_BRACKET_KEYS = ["src", "target"]


def bootstrap_median_price_ci(
    events: DataFrame,
    fraction: float = DEFAULT_FRACTION,
    seed: int = DEFAULT_SEED,
    *,
    confidence: float = 0.95,
    resamples: int = 2000,
) -> DataFrame:
    """Compute the exact lower median price of sampled IDs per source, with a percentile interval.

    Each resample draws as many IDs as the source's sample has, with replacement, and includes all
    of their records. Sources with fewer than 30 sampled IDs get null interval bounds.
    """
    check_fraction(fraction)
    check_fraction(confidence)
    check_positive("resamples", resamples)
    prices = (
        events.filter(isnotnull("price") & is_sampled("did", fraction, seed))
        .groupBy("src", "did", "price")
        .agg(count("*").alias("records"))
    )
    prices = materialize(prices, "sampled-prices")
    source_stats = prices.groupBy("src").agg(
        count_distinct("did").alias("ids"),
        F.min("price").alias("low"),
        F.max("price").alias("high"),
    )
    targets = when(col("ids") >= _MIN_IDS, lit(list(_TARGET_STATS))).otherwise(
        lit([_TARGET_STATS[0]])
    )
    brackets = materialize(
        source_stats.withColumn("target", explode(targets)), "brackets"
    )
    block_draws = materialize(
        _allocate_block_draws(prices, source_stats, resamples, seed), "picks"
    )

    is_active = col("low") < col("high")
    while not brackets.filter(is_active).isEmpty():
        binned = _assign_bins(prices, brackets.filter(is_active))
        active_draws = block_draws.join(brackets.filter(is_active), "src", "left_semi")
        target_bins = _select_target_bins(
            _compute_resample_counts(binned, active_draws, seed), confidence
        )
        bin_bounds = binned.groupBy(*_BRACKET_KEYS, "step", "ids").agg(
            F.min("price").alias("low"), F.max("price").alias("high")
        )
        narrowed = bin_bounds.join(target_bins, [*_BRACKET_KEYS, "step"]).drop("step")
        brackets = materialize(
            narrowed.unionByName(brackets.filter(~is_active)), "brackets"
        )

    stat_cols = [
        F.max(when(col("target") == name, col("low"))).alias(name)
        for name in _TARGET_STATS
    ]
    return brackets.groupBy("src", "ids").agg(*stat_cols)


def _assign_blocks(prices: DataFrame, source_stats: DataFrame) -> DataFrame:
    num_blocks = ceil(col("ids") / _IDS_PER_BLOCK)
    joined = skew_safe_join(prices, source_stats, ["src"])
    return joined.withColumn("block", pmod(xxhash64("did"), num_blocks))


def _assign_bins(prices: DataFrame, brackets: DataFrame) -> DataFrame:
    """Assign each price a bin (``step``) per bracket, including underflow and overflow bins."""
    price = col("price")
    low = col("low")
    high = col("high")
    in_range_bin = floor(
        (price - low).cast("double") / (high - low).cast("double") * (_NUM_BINS - 1)
    )
    bin_id = when(price < low, -1).when(price > high, _NUM_BINS).otherwise(in_range_bin)
    return _assign_blocks(prices, brackets).withColumn("step", bin_id)


def _allocate_block_draws(
    prices: DataFrame, source_stats: DataFrame, resamples: int, seed: int
) -> DataFrame:
    """Allocate each resample's draws (``picks``) across blocks by sequential binomial sampling."""

    def allocate_draws(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        remaining_ids = 0
        for block in (row for batch in batches for row in batch.to_pylist()):
            if not remaining_ids:
                remaining_ids = block["ids"]
                remaining_draws = np.full(resamples, block["ids"])
                rng = np.random.default_rng(abs(seed))
            draws = rng.binomial(remaining_draws, block["size"] / remaining_ids)
            remaining_ids = remaining_ids - block["size"]
            remaining_draws = remaining_draws - draws
            allocation = {"src": block["src"], "block": block["block"], "picks": draws}
            yield pa.RecordBatch.from_pylist([allocation])

    blocks = _assign_blocks(prices, source_stats).groupBy("src", "ids", "block")
    block_sizes = blocks.agg(count_distinct("did").alias("size"))
    sorted_blocks = block_sizes.repartition("src").sortWithinPartitions("src", "block")
    return sorted_blocks.mapInArrow(
        allocate_draws, "src string, block long, picks array<long>"
    )


def _compute_resample_counts(
    binned: DataFrame, block_draws: DataFrame, seed: int
) -> DataFrame:
    """Count records per bracket, resample and bin. The median uses only the original sample."""

    def build_histograms(
        key: tuple, block: pa.Table, allocations: pa.Table
    ) -> pa.Table:
        # A fixed seed and sorted IDs reproduce the same resamples in every pass.
        unique_ids, id_indices = np.unique(block["did"], return_inverse=True)
        rng = np.random.default_rng([abs(seed), 1 + key[1].as_py()])
        num_ids = len(unique_ids)
        samples = (
            rng.integers(num_ids, size=n) for n in allocations["picks"][0].as_py()
        )
        weights = np.array(
            [np.bincount(sample, minlength=num_ids) for sample in samples], float
        )
        rows, targets = [], block["target"].to_numpy()
        for target in set(targets):
            mask = targets == target
            bins, bin_indices = np.unique(
                block["step"].filter(mask), return_inverse=True
            )
            counts = np.zeros((num_ids, len(bins)))
            counts[id_indices[mask], bin_indices] = block["records"].filter(mask)
            totals = (
                np.ones((1, num_ids)) if target == _TARGET_STATS[0] else weights
            ) @ counts
            for bin_id, bin_totals in zip(bins, totals.T.astype(np.int64)):
                rows.append(
                    {
                        "src": key[0],
                        "target": target,
                        "step": bin_id,
                        "records": bin_totals,
                    }
                )
        return pa.Table.from_pylist(rows)

    return (
        binned.groupBy(*_BRACKET_KEYS, "block", "did", "step")
        .agg(F.sum("records").alias("records"))
        .groupBy("src", "block")
        .cogroup(block_draws.groupBy("src", "block"))
        .applyInArrow(
            build_histograms,
            "src string, target string, step long, records array<long>",
        )
        .select(
            *_BRACKET_KEYS, "step", posexplode("records").alias("resample", "records")
        )
        .groupBy(*_BRACKET_KEYS, "resample", "step")
        .agg(F.sum("records").alias("records"))
    )


def _select_target_bins(counts: DataFrame, confidence: float) -> DataFrame:
    """Select each bracket's target bin as a percentile of the resamples' median bins."""
    window = Window.partitionBy(*_BRACKET_KEYS, "resample")
    record_sum = F.sum("records")
    reaches_median = 2 * record_sum.over(window.orderBy("step")) >= record_sum.over(
        window
    )
    median_bins = (
        counts.withColumn("reached", reaches_median)
        .filter("reached")
        .groupBy(*_BRACKET_KEYS, "resample")
        .agg(F.min("step").alias("step"))
    )
    quantile = (
        1 + when(col("target") == "ci_low", -confidence).otherwise(confidence)
    ) / 2
    rank = greatest(ceil(quantile * count("*")), lit(1)).cast("int")
    target_bin = element_at(sort_array(collect_list("step")), rank)
    return median_bins.groupBy(_BRACKET_KEYS).agg(target_bin.alias("step"))
