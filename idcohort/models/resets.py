"""Match inactive cohort members to the new IDs their devices use after an ID reset.

A successor is first seen within days of the member's last event, and has the same device type and
market wherever both are known. Each additional matching trait is weighted as in Fellegi-Sunter
record linkage (1969): the rarer the value, the stronger the evidence.

Comparing every inactive member with every new ID would be quadratic. However, a pair's score
depends only on which traits match, so it can be computed for every combination from the member
alone. New IDs are therefore grouped by each combination of their traits (a signature), and each
member looks up the signatures that meet the score threshold. This finds the exact best successor
with a fixed number of rows per ID, however many IDs have the same traits.

Nearly all of those rows would have no match, so both sides are first prefiltered on a short hash of
their most distinctive traits (``clue``). Only combinations whose hash is on both sides are expanded.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    concat_ws,
    count,
    date_add,
    date_from_unix_date,
    date_sub,
    datediff,
    exp,
    explode,
    floor,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    log,
    percentile,
    sequence,
    struct,
    unix_date,
    when,
    xxhash64,
)

from idcohort.functions.dates import date_literal
from idcohort.functions.device_ids import normalize_id
from idcohort.models.device_profiles import build_device_profiles
from idcohort.operators.joins import skew_safe_join
from idcohort.operators.roster import IdLookup
from idcohort.params import Day, check_positive, parse_day
from idcohort.sources.scratch import materialize

_BLOCKING_KEYS = ["device_type", "market"]

# Assumed probability that a trait's usual value is unchanged after a reset.
_TRAIT_RETENTION_PROBS = {
    "account": 0.9,
    "home": 0.65,
    "app": 0.65,
    "source": 0.7,
    "day_part": 0.55,
}

# These traits are null for many devices. Unlike a mismatch, a null is not evidence against a match.
_SPARSE_TRAITS = ("account", "home")

# Traits included in the prefilter hash. The choice affects only shuffle volume.
_DISTINCTIVE_TRAITS = ("account", "home", "app")

_END_DATE_QUANTILE = 0.95


def match_resets(
    events: DataFrame,
    pings: DataFrame,
    cohorts: DataFrame,
    *,
    as_of: Day | None = None,
    max_gap_days: int = 3,
    reset_share: float = 0.1,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return one-to-one matches of ``old_did`` to ``new_did``, with both IDs normalized.

    Also returns the old ID's ``last_dt``, the new ID's ``first_dt``, the ``shared`` traits and
    the match ``probability``.

    Args:
        as_of: Date through which the events are complete. Defaults to the 95th percentile of the
            devices' last event dates, which is robust to a few incorrect clocks.
        max_gap_days: Maximum gap between the two IDs. A member is inactive if ``as_of`` is more
            than this many days after its last event.
        reset_share: Assumed fraction of inactive members that continue under a new ID.
        min_probability: Minimum probability for a match to be returned.
    """
    check_positive("max_gap_days", max_gap_days)
    if not (0 < reset_share < 1 and 0 < min_probability < 1):
        raise ValueError(
            "reset_share and min_probability must lie strictly between 0 and 1"
        )
    profiles = materialize(build_device_profiles(events, pings), "profiles")
    end_date = (
        _estimate_end_date(profiles)
        if as_of is None
        else date_literal(parse_day(as_of))
    )
    weighted = _add_priors(
        _add_trait_weights(profiles), profiles, max_gap_days, reset_share
    )

    min_log_odds = _log_odds(min_probability)
    weights = [
        greatest(f"{trait}_weight", lit(0.0)) for trait in _TRAIT_RETENTION_PROBS
    ]
    max_log_odds = sum(weights, greatest("prior_as_old", "prior_as_new"))
    candidates = materialize(weighted.filter(max_log_odds >= min_log_odds), "weighed")
    member_ids = cohorts.select(normalize_id("did").alias("did"))
    inactive = candidates.filter(datediff(end_date, "last_dt") > max_gap_days).join(
        member_ids, "did", "semi"
    )
    inactive_by_date = _explode_successor_dates(
        materialize(inactive, "silent"), max_gap_days
    )

    old_ids = _explode_signatures(
        inactive_by_date.withColumnRenamed("prior_as_old", "prior"), min_log_odds
    )
    new_ids = _explode_signatures(
        candidates.withColumnRenamed("prior_as_new", "prior"), min_log_odds
    )
    common_hashes = old_ids.select("clue").join(new_ids.hint("merge"), "clue", "semi")
    prefilter = IdLookup(materialize(common_hashes.distinct(), "clues"), "clue")
    search_keys = _build_search_keys(prefilter.screen(old_ids), min_log_odds)
    successors = _aggregate_successors(prefilter.screen(new_ids), min_log_odds)
    # Only rare signatures meet the threshold, so this join has no skewed keys.
    matches = search_keys.join(successors.hint("merge"), ["signature", "first_dt"])
    return _select_best_matches(matches).filter(col("probability") >= min_probability)


def _estimate_end_date(profiles: DataFrame) -> Column:
    epoch_day = floor(percentile(unix_date("last_dt"), _END_DATE_QUANTILE))
    return date_from_unix_date(lit(profiles.agg(epoch_day).first()[0]))


def _explode_blocks(profiles: DataFrame) -> DataFrame:
    """Return one row per device and ``block``: its device type and market, each optionally null.

    Two devices are compared in the block defined by the keys that are non-null for both.
    """
    for name in _BLOCKING_KEYS:
        choices = array_distinct(array(name, lit(None)))
        profiles = profiles.withColumn(f"block_{name}", explode(choices))
    block = struct(*[col(f"block_{name}").alias(name) for name in _BLOCKING_KEYS])
    return profiles.withColumn("block", block).drop(
        *[f"block_{name}" for name in _BLOCKING_KEYS]
    )


def _add_priors(
    devices: DataFrame, profiles: DataFrame, max_gap_days: int, reset_share: float
) -> DataFrame:
    """Add the prior log-odds of a match, before any trait is compared.

    ``prior_as_old`` treats every ID first seen in an inactive device's block within the allowed
    gap as an equally likely successor. A new ID competes with at least the IDs first seen on the
    same day, so ``prior_as_new`` is an upper bound on any member's prior for it.
    """

    def prior_log_odds(candidate_count: Column) -> Column:
        return _log_odds(reset_share) - log(greatest(candidate_count, lit(1)))

    new_id_counts = (
        _explode_blocks(profiles)
        .groupBy("block", "first_dt")
        .agg(count("*").alias("same_day"))
    )
    gap_days = explode(sequence(lit(0), lit(max_gap_days)))
    successor_counts = (
        new_id_counts.withColumn("pause", gap_days)
        .groupBy("block", date_sub("first_dt", "pause").alias("last_dt"))
        .agg(F.sum("same_day").alias("following"))
    )
    with_counts = skew_safe_join(devices, new_id_counts, ["block", "first_dt"], "left")
    with_counts = skew_safe_join(
        with_counts, successor_counts, ["block", "last_dt"], "left"
    )
    priors = {
        "prior_as_old": prior_log_odds(col("following")),
        "prior_as_new": prior_log_odds(col("same_day")),
    }
    return with_counts.withColumns(priors)


def _add_trait_weights(profiles: DataFrame) -> DataFrame:
    """Return one row per device and block, with each trait's agreement weight in ``<trait>_weight``.

    Counts are joined before devices are exploded by block, as those joins may need a shuffle.
    """
    counts = materialize(_count_trait_values(profiles), "trait-counts")
    devices = profiles.withColumn("own_block", struct(*_BLOCKING_KEYS))
    for trait in _TRAIT_RETENTION_PROBS:
        value_counts = counts.filter(col("trait") == trait).select(
            col("value").alias(trait),
            "own_block",
            col("holders").alias(f"{trait}_holders"),
        )
        devices = skew_safe_join(devices, value_counts, [trait, "own_block"], "left")
    block_sizes = (
        _explode_blocks(profiles).groupBy("block").agg(count("*").alias("devices"))
    )
    devices = skew_safe_join(_explode_blocks(devices), block_sizes, ["block"])
    any_type, any_market = (
        isnull(f"block.{name}").cast("int") for name in _BLOCKING_KEYS
    )
    weights = []
    for trait, retention_prob in _TRAIT_RETENTION_PROBS.items():
        random_match_prob = get(f"{trait}_holders", 2 * any_type + any_market) / col(
            "devices"
        )
        weights.append(log(retention_prob / random_match_prob).alias(f"{trait}_weight"))
    return devices.select(*profiles.columns, "block", *weights)


def _count_trait_values(profiles: DataFrame) -> DataFrame:
    """Count the devices with each trait value, per device type and market.

    ``holders`` is an array of four counts: same type and market, same type, same market, overall.
    """
    values = profiles.unpivot(
        _BLOCKING_KEYS, list(_TRAIT_RETENTION_PROBS), "trait", "value"
    ).dropna(subset="value")
    counts = (
        values.groupBy("trait", "value", *_BLOCKING_KEYS)
        .count()
        .repartition("trait", "value")
    )
    block_counts = [
        F.sum("count").over(Window.partitionBy("trait", "value", *keys))
        for keys in (_BLOCKING_KEYS, _BLOCKING_KEYS[:1], _BLOCKING_KEYS[1:], [])
    ]
    own_block = struct(*_BLOCKING_KEYS).alias("own_block")
    return counts.select(
        "trait", "value", own_block, array(block_counts).alias("holders")
    )


def _explode_successor_dates(silent: DataFrame, max_gap_days: int) -> DataFrame:
    """Return one row per inactive member and possible ``first_dt`` of its successor."""
    # A successor must be first seen later than the member, which prevents self-matches and cycles.
    earliest = greatest("last_dt", date_add("first_dt", 1))
    successor_dates = explode(sequence(earliest, date_add("last_dt", max_gap_days)))
    return silent.withColumn("first_dt", successor_dates)


def _explode_signatures(ids: DataFrame, needed: float) -> DataFrame:
    """Return one row per ID and subset of distinctive traits whose log-odds can reach ``needed``.

    The other traits are assumed to score their maximum. ``<trait>_chosen`` flags the subset.
    IDs with the same signature and date have the same prefilter hash, ``clue``.
    """
    max_log_odds, hash_inputs = col("prior"), []
    for trait in _TRAIT_RETENTION_PROBS:
        weight = col(f"{trait}_weight")
        is_chosen = col(f"{trait}_chosen")
        if trait in _DISTINCTIVE_TRAITS:
            choices = when(isnull(trait), lit([False])).otherwise(lit([False, True]))
            ids = ids.withColumn(f"{trait}_chosen", explode(choices))
            max_log_odds += when(is_chosen, weight).otherwise(0.0)
            hash_inputs += [is_chosen, when(is_chosen, col(trait))]
        else:
            max_log_odds += greatest(weight, lit(0.0))
    prefilter_hash = xxhash64("block", "first_dt", *hash_inputs)
    return ids.filter(max_log_odds >= needed).withColumn("clue", prefilter_hash)


def _aggregate_successors(new_ids: DataFrame, needed: float) -> DataFrame:
    """Return the number of new IDs and one representative ID per signature and ``first_dt``.

    The weights are upper bounds, so only signatures that no member can look up are pruned.
    """
    terms = {
        trait: [
            _term(_exact_match_key(trait), col(f"{trait}_weight")),
            _term("unknown", when(isnull(trait), 0.0)),
            _term("any", lit(0.0)),
        ]
        for trait in _TRAIT_RETENTION_PROBS
    }
    for name in _BLOCKING_KEYS:
        terms[name] = [
            _term("unknown", when(isnull(name), 0.0)),
            _term("any", lit(0.0)),
        ]
    groups = _signatures(new_ids, terms, needed).groupBy("signature", "first_dt")
    return groups.agg(count("*").alias("ties"), F.min("did").alias("new_did"))


def _build_search_keys(silent: DataFrame, needed: float) -> DataFrame:
    """Return each signature and ``first_dt`` that would qualify an inactive member's successor."""
    terms = {}
    for trait, retention_prob in _TRAIT_RETENTION_PROBS.items():
        mismatch_weight = when(isnull(trait), 0.0).otherwise(
            math.log(1 - retention_prob)
        )
        terms[trait] = [
            _term(_exact_match_key(trait), col(f"{trait}_weight")),
            _term("any", mismatch_weight),
        ]
        if trait in _SPARSE_TRAITS:
            terms[trait].append(_term("unknown", when(isnotnull(trait), 0.0)))
    for name in _BLOCKING_KEYS:
        # If the block ignores a key that the member has, only successors with a null key qualify.
        is_ignored = isnotnull(name) & isnull(f"block.{name}")
        terms[name] = [_term(when(is_ignored, "unknown").otherwise("any"), lit(0.0))]
    return _signatures(silent, terms, needed)


def _signatures(
    ids: DataFrame, terms: dict[str, list[Column]], needed: float
) -> DataFrame:
    """Build a signature for each combination of one term per trait.

    Keeps only combinations that are consistent with ``clue`` and whose log-odds reach ``needed``.
    """
    for trait, choices in terms.items():
        ids = ids.withColumn(f"{trait}_term", explode(array(choices)))
        ids = ids.filter(isnotnull(f"{trait}_term.weight"))
        if trait in _DISTINCTIVE_TRAITS:
            ids = ids.filter(
                col(f"{trait}_term.text").startswith("=") == col(f"{trait}_chosen")
            )
    match_keys = {trait: col(f"{trait}_term.text") for trait in terms}
    shared_traits = [
        when(key.startswith("="), trait) for trait, key in match_keys.items()
    ]
    log_odds = sum((col(f"{trait}_term.weight") for trait in terms), col("prior"))
    return ids.filter(log_odds >= needed).select(
        "did",
        "first_dt",
        "last_dt",
        xxhash64("block", *match_keys.values()).alias("signature"),
        exp(log_odds).alias("odds"),
        concat_ws(",", *shared_traits).alias("shared"),
    )


def _select_best_matches(matches: DataFrame) -> DataFrame:
    """Select each member's best successor, then keep the highest-scoring member per successor.

    Tied new IDs and members competing for the same successor both lower the match probability.
    """
    best_per_member = (
        matches.groupBy(col("did").alias("old_did"), "last_dt")
        .agg(
            F.max(struct("odds", "ties", "new_did", "first_dt", "shared")).alias("best")
        )
        .select("old_did", "last_dt", "best.*")
    )
    total_odds = 1 + col("claimed_odds") + (col("best.ties") - 1) * col("best.odds")
    return (
        best_per_member.groupBy("new_did", "first_dt")
        .agg(
            F.max(struct("odds", "ties", "old_did", "last_dt", "shared")).alias("best"),
            F.sum("odds").alias("claimed_odds"),
        )
        .withColumn("probability", col("best.odds") / total_odds)
        .select(
            "best.old_did",
            "new_did",
            "best.last_dt",
            "first_dt",
            "best.shared",
            "probability",
        )
    )


def _term(match_key: Column | str, weight: Column) -> Column:
    """Build a comparison term for a trait. A null weight means it does not apply to this ID."""
    return struct(lit(match_key).alias("text"), weight.alias("weight"))


def _exact_match_key(trait: str) -> Column:
    return concat(lit("="), trait)


def _log_odds(probability: float) -> float:
    return math.log(probability / (1 - probability))
