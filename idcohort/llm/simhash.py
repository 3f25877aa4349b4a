"""Detect near-duplicate texts using SimHash and meet-in-the-middle ball hashing.

Two fingerprints are within Hamming distance r if and only if their Hamming balls of half that
radius intersect. Each distinct fingerprint therefore emits the variants in its ball, the variants
are shuffled, and fingerprints that share a variant are verified and connected by an edge.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    lower,
    lpad,
    pmod,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from idcohort.functions.spread import get_shuffle_partitions
from idcohort.llm.support.frames import (
    checkpoint,
    complex_literal,
    digest,
    precedence_key,
    union_all,
    join_results,
)
from idcohort.llm.support.tasks import CHUNK_BYTES, map_texts, encode_utf8
from idcohort.operators.components import connected_components
from idcohort.operators.joins import salted_join

_FINGERPRINT_BITS = 64
_HASH_SEED = 42
_WHITESPACE_PATTERN = re.compile(rb"\s|\Z")

# Above this distance, a Hamming ball contains over 40,000 variants.
_MAX_HAMMING_DISTANCE = 4
_HUBS_PER_TASK = 1_000_000

# For large inputs, shuffle the variants in multiple passes to reduce peak disk usage.
_FINGERPRINTS_PER_PASS = 2_000_000
_MAX_PASSES = 16


def simhash_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Transitively group documents whose fingerprints differ in at most ``max_distance`` bits.

    Words are split on ASCII whitespace, with A-Z lowercased. A fingerprint bit is set if it is set
    in the XXH64 hashes of more than half of a text's shingles, so a tie gives 0. A text with too
    few words forms a single shingle. A null, empty or blank text has fingerprint 0 and is matched
    like any other. Long texts are not truncated.

    Adds or replaces ``fingerprint`` (16 hex digits) and ``component_id``, the smallest ID in the
    group (null if all IDs are null). Other columns pass through, duplicate rows are preserved, and
    empty input produces empty output.
    """

    def build_output_columns(member: Column) -> dict[str, Column]:
        fingerprint_hex = lpad(
            lower(F.hex(member["fingerprint"])), _FINGERPRINT_BITS // 4, "0"
        )
        return {"fingerprint": fingerprint_hex, "component_id": member["leader"]["id"]}

    members = _members(docs, shingle_words, id_col, text_col)
    representatives = _find_representatives(members, max_distance)
    grouped = (
        salted_join(members, representatives, ["fingerprint"], "inner")
        .drop("id")
        .distinct()
    )
    return join_results(docs, digest(id_col, text_col), grouped, build_output_columns)


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one unmodified row from each group found by ``simhash_groups``.

    The row with the smallest ID is kept (nulls last), with ties broken by a hash of the text.
    Among rows with the same ID and text, an arbitrary one is kept.
    """
    members = _members(docs, shingle_words, id_col, text_col)
    representative_keys = (
        _find_representatives(members, max_distance).select("leader.key").distinct()
    )
    packed = docs.select(
        digest(id_col, text_col).alias("key"), struct("*").alias("row")
    )
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    deduplicated = packed.withColumn("copy", row_number).filter(col("copy") == 1)
    return deduplicated.join(representative_keys, "key", "left_semi").select("row.*")


def simhash(spark: SparkSession, text: Column | str, shingle_words: int = 3) -> Column:
    """Return a text's SimHash fingerprint as a signed 64-bit integer."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(t, shingle_words) for t in texts.to_pylist()],
            pa.int64(),
        )

    return map_texts(spark, fingerprint_batch, encode_utf8(text), "long")


def build_fingerprint_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Build edges (``a``, ``b``) connecting distinct ``fingerprint`` values within the distance.

    Fingerprints that share a variant are not compared pairwise. Each is connected to one hub, a
    fingerprint within ``max_distance // 2`` bits of the variant. These are valid edges and yield
    the same connected components. No variant becomes a hot key, since only fingerprints within its
    own Hamming ball can emit it.

    An odd distance 2m + 1 requires one side to flip m + 1 bits. One of the two fingerprints has at
    least that many of the differing bits set, so the outermost variants only need to clear bits.
    """
    if not 0 <= max_distance <= _MAX_HAMMING_DISTANCE:
        raise ValueError(
            f"the distance must be between 0 and {_MAX_HAMMING_DISTANCE} bits"
        )
    num_fingerprints = fingerprints.count()
    num_passes = min(num_fingerprints // _FINGERPRINTS_PER_PASS + 1, _MAX_PASSES)
    num_hub_tasks = (
        num_fingerprints
        * len(_generate_flip_masks(max_distance // 2))
        // (num_passes * _HUBS_PER_TASK)
    )
    num_partitions = max(
        get_shuffle_partitions(fingerprints.sparkSession), num_hub_tasks
    )
    repartitioned = fingerprints.select("fingerprint").repartition(
        num_partitions, "fingerprint"
    )
    pass_edges = (
        _build_edges_for_pass(
            repartitioned, max_distance, num_partitions, i, num_passes
        )
        for i in range(num_passes)
    )
    return union_all(checkpoint(edges, "links") for edges in pass_edges)


def _build_edges_for_pass(
    fingerprints: DataFrame,
    max_distance: int,
    num_partitions: int,
    pass_idx: int,
    num_passes: int,
) -> DataFrame:
    """Build the edges for the variants assigned to one pass."""
    inner_radius = max_distance // 2
    fingerprint = col("fingerprint")
    flip_mask = col("flip")
    variant = fingerprint.bitwiseXOR(flip_mask)
    is_inner = bit_count(flip_mask) <= inner_radius

    def explode_variants(radius: int) -> DataFrame:
        ball = fingerprints.withColumn(
            "flip",
            explode(complex_literal(_generate_flip_masks(radius), "array<long>")),
        )
        pruned = ball.filter(
            is_inner | (fingerprint.bitwiseAND(flip_mask) == flip_mask)
        )
        return pruned.filter(pmod(xxhash64(variant), lit(num_passes)) == pass_idx)

    hubs = (
        explode_variants(inner_radius)
        .repartition(num_partitions, variant)
        .groupBy(variant.alias("variant"))
        .agg(F.min(fingerprint).alias("hub"))
    )
    probes = explode_variants(max_distance - inner_radius).repartition(
        num_partitions, variant
    )
    distance = bit_count(fingerprint.bitwiseXOR(col("hub")))
    # Closer pairs already match on inner variants, so skip them for the outermost variants.
    is_match = distance.between(when(is_inner, 1).otherwise(max_distance), max_distance)
    matches = probes.join(
        hubs.hint("shuffle_hash"), (variant == col("variant")) & is_match
    )
    return matches.select(
        least(fingerprint, "hub").alias("a"), greatest(fingerprint, "hub").alias("b")
    ).distinct()


def _members(
    docs: DataFrame, shingle_words: int, id_col: str, text_col: str
) -> DataFrame:
    members = docs.select(
        digest(id_col, text_col).alias("key"),
        col(id_col).alias("id"),
        simhash(docs.sparkSession, text_col, shingle_words).alias("fingerprint"),
    )
    return checkpoint(members, "fingerprints")


def _find_representatives(members: DataFrame, max_distance: int) -> DataFrame:
    """Map each ``fingerprint`` to the ID and key of its group's first document (``leader``)."""
    first_docs = members.groupBy("fingerprint").agg(
        F.min(precedence_key("id", "key")).alias("first")
    )
    first_docs = checkpoint(first_docs, "distinct-fingerprints")
    edges = build_fingerprint_edges(first_docs, max_distance)
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    connected = checkpoint(
        first_docs.join(components, "fingerprint"), "linked-fingerprints"
    )
    representatives = connected.groupBy("component").agg(F.min("first").alias("leader"))
    assignments = salted_join(
        connected, representatives, ["component"], "inner"
    ).select("fingerprint", "leader")
    joined = first_docs.join(assignments, "fingerprint", "left")
    return joined.select("fingerprint", coalesce("leader", "first").alias("leader"))


def _generate_flip_masks(radius: int) -> list[int]:
    """Return all signed 64-bit integers with at most ``radius`` bits set."""
    bit_combinations = (
        bits
        for n in range(radius + 1)
        for bits in combinations(range(_FINGERPRINT_BITS), n)
    )
    masks = [sum(1 << bit for bit in bits) for bits in bit_combinations]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    num_shingles = 0
    for shingles in _iter_shingle_batches(text.lower(), shingle_words):
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8")
        bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, _FINGERPRINT_BITS)
        bit_counts += bits.sum(axis=0, dtype=np.uint32)
        num_shingles += len(hashes)
    return int(np.packbits(2 * bit_counts > num_shingles).view("<i8")[0])


def _iter_shingle_batches(text: bytes, shingle_words: int) -> Iterator[Iterator[bytes]]:
    """Yield a text's shingles in batches to avoid materializing every word of a long text."""
    first_words = text.split(None, shingle_words)[:shingle_words]
    if 0 < len(first_words) < shingle_words:
        yield iter([b" ".join(first_words)])
    words, start = [], 0
    while start < len(text):
        stop = _WHITESPACE_PATTERN.search(text, start + CHUNK_BYTES).end()
        words += text[start:stop].split()
        yield map(b" ".join, zip(*(words[shift:] for shift in range(shingle_words))))
        words, start = words[max(len(words) - shingle_words + 1, 0) :], stop
