"""Embedding deduplication using p-stable LSH (Datar et al., SoCG 2004) and exact cosine checks.

For unit vectors, high cosine similarity means small Euclidean distance. Each hash table projects
the vectors onto a few Gaussian directions and quantises the results into cells; vectors that match
in every cell share a bucket. Tasks verify each bucket's candidates by matrix multiplication and
return link counts and a spanning forest, never the pairs themselves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    signum,
    size,
    xxhash64,
)
from pyspark.sql.types import FloatType

from idcohort.llm.support.frames import checkpoint, digest, union_all, join_results
from idcohort.llm.support.tasks import (
    iter_chunks,
    prepare_workers,
    find_run_bounds,
    rebatch_by_key,
)
from idcohort.operators.components import connected_components
from idcohort.operators.joins import salted_join, skew_safe_join

# Cell width as a multiple of the maximum distance between linked vectors.
_CELL_WIDTH_RATIO = 4.0
_MIN_PROJECTIONS = 6

# Verifying a bucket of this size by matrix multiplication costs little more than shuffling it.
_UNRELATED_PER_BUCKET = 32

_ROWS_PER_PRODUCT = 128
_ROWS_PER_STEP = 4096


@dataclass(frozen=True)
class PStableLsh:
    """LSH with ``tables`` hash tables of ``projections`` projections each and cell ``width``."""

    tables: int
    projections: int
    width: float
    seed: int

    @classmethod
    def tuned(
        cls, min_cosine: float, recall: float, num_rows: int, seed: int
    ) -> PStableLsh:
        """Choose enough projections to separate ``num_rows`` vectors, and tables for ``recall``."""
        width = _CELL_WIDTH_RATIO * math.sqrt(max(2 - 2 * min_cosine, 1e-6))
        unrelated_collision_prob = _collision_probability(width / math.sqrt(2))
        required_projections = math.log(
            _UNRELATED_PER_BUCKET / max(num_rows, 1)
        ) / math.log(min(unrelated_collision_prob, 0.5))
        projections = max(_MIN_PROJECTIONS, math.ceil(required_projections))
        miss_prob = 1 - _collision_probability(_CELL_WIDTH_RATIO) ** projections
        return cls(
            math.ceil(math.log(1 - recall) / math.log(miss_prob)),
            projections,
            width,
            seed,
        )

    def codes(self, unit_vectors: np.ndarray, tables: range) -> np.ndarray:
        """Return the hash code of each unit vector in each of ``tables``."""
        params = _generate_projections(
            self.seed, unit_vectors.shape[1], self.tables * self.projections
        )
        table_slice = slice(
            tables.start * self.projections, tables.stop * self.projections
        )
        directions, offsets, multipliers = (
            values[..., table_slice] for values in params
        )
        cells = np.floor(
            _quantize(unit_vectors) @ directions / self.width + offsets
        ).astype(np.int64)
        return (
            (cells * multipliers)
            .reshape(len(unit_vectors), len(tables), self.projections)
            .sum(axis=2)
        )


def embedding_groups(
    embeddings: DataFrame,
    *,
    min_cosine: float = 0.93,
    recall: float = 0.999,
    block_rows: int = 256,
    shuffle_bytes: int = 1 << 30,
    seed: int = 0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = "label",
) -> DataFrame:
    """Link same-label vectors whose double-precision cosine similarity is at least ``min_cosine``.

    Pairs below the threshold are never linked. A pair at the threshold is found with probability
    ``recall`` at any input size, and closer pairs with higher probability. Identical vectors are
    deduplicated first. Buckets larger than ``block_rows`` are split into blocks, and block pairs
    are compared in separate tasks; no bucket is truncated. Hash tables are processed in passes of
    about ``shuffle_bytes``, with at least two tables per pass.

    Adds or replaces ``n_links`` (number of other rows linked directly), ``component_id`` (smallest
    ID in the connected component) and ``kept`` (the row has that ID). Other columns pass through.

    Vectors that are null, empty or zero, contain a null or non-finite element, or have a null label
    are never linked; pass ``label_col=None`` to compare all rows. Vectors of different dimensions
    are never linked. Duplicate rows link to each other. A row with a null ID is linked normally but
    never kept. Empty input returns an empty DataFrame.
    """
    if not (0 < min_cosine <= 1 and 0 < recall < 1):
        raise ValueError("min_cosine must lie in (0, 1] and recall in (0, 1)")

    def build_outputs(result: Column) -> dict[str, Column]:
        component_id = coalesce(result["leader"], col(id_col))
        return {
            "n_links": coalesce(result["links"], lit(0)),
            "component_id": component_id,
            "kept": coalesce(component_id == col(id_col), lit(False)),
        }

    prepare_workers(embeddings.sparkSession)
    vector = col(vector_col)
    label = lit(0) if label_col is None else col(label_col)
    is_float32 = isinstance(
        embeddings.select(vector).schema[0].dataType.elementType, FloatType
    )
    vector = vector if is_float32 else vector.cast("array<double>")
    join_key = digest(label, vector)
    valid_embeddings = embeddings.filter(label.isNotNull() & _is_finite_nonzero(vector))
    distinct_vectors = (
        valid_embeddings.groupBy(
            join_key.alias("key"), label.alias("label"), vector.alias("vector")
        )
        .agg(F.count("*").alias("copies"), F.min(id_col).alias("first"))
        .withColumn("node", monotonically_increasing_id())
    )
    nodes = checkpoint(distinct_vectors, "vectors")
    label_stats = nodes.groupBy("label").agg(
        F.count("*").alias("n"), F.sum(size("vector")).alias("d")
    )
    max_label_rows, total_elements = label_stats.agg(F.max("n"), F.sum("d")).first()
    lsh = PStableLsh.tuned(min_cosine, recall, max_label_rows or 0, seed)
    tables_per_pass = max(
        2, shuffle_bytes // ((total_elements or 1) * (4 if is_float32 else 8))
    )
    search = _NearDuplicateSearch(lsh, min_cosine, block_rows)
    matches = search.findings(nodes, tables_per_pass)
    return join_results(
        embeddings,
        join_key,
        _build_duplicate_groups(nodes, matches),
        build_outputs,
        salted_join,
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    return is_finite & exists(vector, lambda x: x != 0)


def _build_duplicate_groups(nodes: DataFrame, matches: DataFrame) -> DataFrame:
    """Return each distinct vector's ``links`` count and its component's minimum ID (``leader``)."""
    degrees = matches.groupBy("node").agg(F.sum("links").alias("others"))
    components = connected_components(matches.select("node", "root").toDF("a", "b"))
    linked_nodes = (
        nodes.select("node", "first").join(degrees, "node").join(components, "node")
    )
    linked_nodes = checkpoint(linked_nodes, "linked-vectors")
    canonical_ids = linked_nodes.groupBy("component").agg(
        F.min("first").alias("leader")
    )
    assignments = salted_join(
        linked_nodes.drop("first"), canonical_ids, ["component"], "inner"
    )
    return nodes.join(assignments, "node", "left").select(
        "key",
        (col("copies") - 1 + coalesce("others", lit(0))).alias("links"),
        coalesce("leader", "first").alias("leader"),
    )


@dataclass(frozen=True)
class _NearDuplicateSearch:
    hashing: PStableLsh
    min_cosine: float
    block_rows: int

    def findings(self, nodes: DataFrame, tables_per_pass: int) -> DataFrame:
        """Return rows with a ``node``, a connected ``root`` and a partial ``links`` count."""
        tables = range(self.hashing.tables)
        passes = (
            tables[start : start + tables_per_pass]
            for start in tables[::tables_per_pass]
        )
        return union_all(self._one_pass(nodes, pass_tables) for pass_tables in passes)

    def _one_pass(self, nodes: DataFrame, tables: range) -> DataFrame:
        def hash_vectors(vectors: pa.Array) -> pa.Array:
            codes = np.zeros((len(vectors), len(tables)), np.int64)
            for rows, unit_vectors in _normalize_vectors(vectors):
                for start in range(0, len(rows), _ROWS_PER_STEP):
                    chunk = slice(start, start + _ROWS_PER_STEP)
                    codes[rows[chunk]] = self.hashing.codes(unit_vectors[chunk], tables)
            return pa.ListArray.from_arrays(
                np.arange(len(codes) + 1) * len(tables), codes.ravel()
            )

        table = col("pos") + tables.start
        hash_codes = arrow_udf(hash_vectors, "array<long>")("vector")
        entries = nodes.select("*", posexplode(hash_codes)).select(
            "node",
            "copies",
            "vector",
            table.alias("table"),
            xxhash64("label", size("vector"), table, "col").alias("bucket"),
        )
        oversized_buckets = (
            entries.groupBy("bucket").count().filter(col("count") > self.block_rows)
        )
        entries_with_counts = skew_safe_join(
            entries,
            checkpoint(oversized_buckets, "crowded-buckets"),
            ["bucket"],
            "left",
        )

        # A tile contains either a single block (side 0) or a pair of blocks (sides -1 and 1).
        num_blocks = coalesce(ceil(col("count") / self.block_rows), lit(1))
        block = pmod(xxhash64("node"), num_blocks)
        other_block = col("other")
        tile = xxhash64(
            "bucket", least(block, other_block), greatest(block, other_block)
        ).alias("tile")
        side = signum(block - other_block).cast("byte").alias("side")
        tiles = (
            entries_with_counts.withColumn(
                "other", explode(sequence(lit(0), num_blocks - 1))
            )
            .select(tile, side, "node", "copies", "vector", "table")
            .repartition("tile")
            .sortWithinPartitions("tile")
        )
        matches = tiles.mapInArrow(self._check, "node long, root long, links long")
        return checkpoint(matches, "links")

    def _check(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile", _ROWS_PER_STEP):
            for rows, unit_vectors in _normalize_vectors(batch["vector"]):
                tiles, sides, nodes, copies, tables = (
                    batch[name].to_numpy()[rows]
                    for name in ("tile", "side", "node", "copies", "table")
                )
                a, b = self._first_meetings(
                    self._similar(unit_vectors, tiles, sides), unit_vectors, tables
                )
                link_counts = np.bincount(
                    np.r_[a, b], copies[np.r_[b, a]], len(rows)
                ).astype(np.int64)
                columns = {
                    "node": nodes,
                    "root": nodes[_find_component_roots(a, b, len(rows))],
                    "links": link_counts,
                }
                yield pa.record_batch(columns).filter(link_counts > 0)

    def _similar(
        self, unit_vectors: np.ndarray, tiles: np.ndarray, sides: np.ndarray
    ) -> np.ndarray:
        """Return the candidate row pairs in each tile that meet the similarity threshold."""
        bounds, pairs = find_run_bounds(tiles), []
        for chunk in iter_chunks(bounds, _ROWS_PER_PRODUCT):
            start = bounds[chunk.start]
            stop = bounds[chunk.stop]
            similarities = unit_vectors[start:stop] @ unit_vectors[start:stop].T
            a, b = np.argwhere(similarities >= self.min_cosine).T + start
            is_candidate = (a < b) & (tiles[a] == tiles[b]) & (sides[a] == -sides[b])
            pairs.append(np.stack([a[is_candidate], b[is_candidate]]))
        return np.concatenate(pairs, axis=1)

    def _first_meetings(
        self, pairs: np.ndarray, unit_vectors: np.ndarray, tables: np.ndarray
    ) -> np.ndarray:
        """Drop pairs that collide in an earlier hash table, so each link is counted once."""
        is_paired = np.bincount(pairs.ravel(), minlength=len(unit_vectors)) > 0
        earlier_tables = range(tables[is_paired].max(initial=0))
        codes = np.zeros((len(earlier_tables), len(unit_vectors)), np.int64)
        codes[:, is_paired] = self.hashing.codes(
            unit_vectors[is_paired], earlier_tables
        ).T
        for table, code in enumerate(codes):
            pairs = pairs[
                :, (tables[pairs[0]] <= table) | (code[pairs[0]] != code[pairs[1]])
            ]
        return pairs


def _find_component_roots(a: np.ndarray, b: np.ndarray, count: int) -> np.ndarray:
    """Return the smallest connected row index for each of ``count`` rows, given edges (a, b)."""
    roots = np.arange(count)
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _normalize_vectors(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and L2-normalised vectors for each distinct vector length."""
    lengths = vectors.value_lengths().to_numpy()
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        values = (
            vectors.take(rows)
            .flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(-1, length)
        )
        values /= np.abs(values).max(axis=1, keepdims=True)
        yield rows, values / np.linalg.norm(values, axis=1, keepdims=True)


def _collision_probability(ratio: float) -> float:
    """Return the probability that two points share a cell; ``ratio`` is cell width / distance."""
    boundary_term = (1 - math.exp(-(ratio**2) / 2)) * math.sqrt(2 / math.pi) / ratio
    return math.erf(ratio / math.sqrt(2)) - boundary_term


@lru_cache(maxsize=8)
def _generate_projections(
    seed: int, length: int, count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Generate Gaussian directions, cell offsets and odd multipliers for hashing cell indices."""
    rng = np.random.default_rng([seed, length])
    directions = _quantize(rng.standard_normal((length, count)))
    return directions, rng.random(count), rng.integers(1 << 62, size=count) * 2 + 1


def _quantize(values: np.ndarray) -> np.ndarray:
    """Round to 20 fractional bits so products are exact and all machines compute the same cells."""
    return np.round(values * (1 << 20)) / (1 << 20)
