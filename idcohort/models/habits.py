"""K-means segmentation of sampled devices by time-of-day activity."""

from __future__ import annotations

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    lit,
    transform,
    zip_with,
)

from idcohort.functions.dates import DAY_PARTS, day_part
from idcohort.operators.roster import IdLookup
from idcohort.params import DEFAULT_SEED
from idcohort.sources.scratch import materialize

log = logging.getLogger(__name__)

Centroid = tuple[float, ...]

_MAX_ITERATIONS = 100
_SETTLED_SHARE = 0.995


def cluster_by_time_of_day(
    events: DataFrame,
    cohorts: DataFrame,
    num_segments: int = 4,
    seed: int = DEFAULT_SEED,
) -> tuple[DataFrame, list[Centroid]]:
    """Cluster all sampled IDs by their share of events in each of a day's six four-hour buckets.

    Returns each ID with its ``records`` and ``segment``, and the centroids. Identical profiles get
    the same segment, and no segment is empty given at least ``num_segments`` distinct profiles.
    """
    if num_segments < 2:
        raise ValueError(f"there must be at least 2 segments, got {num_segments!r}")
    shares = [count_if(day_part() == part) / count("*") for part in range(DAY_PARTS)]
    profiles = IdLookup(cohorts).summarize(
        events.dropna(subset="ts"),
        count("*").alias("records"),
        array(shares).alias("profile"),
    )
    profiles = materialize(profiles.sortWithinPartitions("did"), "day-profiles")
    if profiles.isEmpty():
        return profiles.select("did", "records", lit(0).alias("segment")), []

    vectors = profiles.select(array_to_vector(col("profile")).alias("features"))
    model = KMeans(k=num_segments, seed=seed, tol=1e-3).fit(vectors)
    centroids = sorted(tuple(centroid.tolist()) for centroid in model.clusterCenters())
    segment, means = _refine_centroids(profiles, centroids, num_segments)
    log.info("segment centres, as shares of the day's parts: %s", means)
    return profiles.select("did", "records", segment.alias("segment")), means


def _refine_centroids(
    profiles: DataFrame, centroids: list[Centroid], num_segments: int
) -> tuple[Column, list[Centroid]]:
    """Iterate k-means until assignments converge, splitting segments to fill any empty ones.

    MLlib guarantees neither convergence nor non-empty clusters, though the first iteration usually
    confirms its result. Returns the segment assignment column and the segment means.
    """
    for _ in range(_MAX_ITERATIONS):
        segment = _nearest_centroid(centroids)
        segment_stats = (
            profiles.groupBy(segment.alias("segment"))
            .agg(
                array([avg(col("profile")[part]) for part in range(DAY_PARTS)]).alias(
                    "mean"
                ),
                F.min("profile").alias("lowest"),
                F.max("profile").alias("highest"),
            )
            .collect()
        )
        means = [tuple(row.mean) for row in sorted(segment_stats)]
        splittable = [row for row in sorted(segment_stats) if row.lowest != row.highest]
        if len(means) < num_segments and splittable:
            other_means = [mean for mean in means if mean != tuple(splittable[0].mean)]
            centroids = [
                *other_means,
                tuple(splittable[0].lowest),
                tuple(splittable[0].highest),
            ]
            continue
        unchanged_share = profiles.agg(
            avg((_nearest_centroid(means) == segment).cast("int"))
        ).first()[0]
        if len(means) == len(centroids) and unchanged_share >= _SETTLED_SHARE:
            return segment, means
        centroids = means
    raise RuntimeError(
        f"the segments did not settle in {_MAX_ITERATIONS} passes; try another seed"
    )


def _nearest_centroid(centroids: list[Centroid]) -> Column:
    def squared_distance(centroid: Column) -> Column:
        squared_diffs = zip_with(
            "profile", centroid, lambda share, mean: (share - mean) ** 2
        )
        return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)

    distances = transform(
        lit([list(centroid) for centroid in centroids]), squared_distance
    )
    return (array_position(distances, array_min(distances)) - 1).cast("int")
