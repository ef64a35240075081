"""Lloyd's k-means from an initial cluster assignment, with one small aggregation per iteration.

MLlib's DataFrame k-means can't be initialised from an existing assignment. Doing so makes the
result deterministic and guarantees a within-cluster variance no worse than the initial one.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    expr,
    lit,
    stddev_pop,
    struct,
    when,
)

Point = tuple[float, ...]

# Stop iterating once at most this fraction of the points would be reassigned.
CONVERGENCE_THRESHOLD = 0.005

# Squared-distance tolerance for floating-point error in the mean of identical points.
EPSILON = 1e-18


class Cluster(NamedTuple):
    """A cluster's `centre` and the `mean` of the points nearest to it."""

    centre: Point
    mean: Point


def standardise_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Scale features to mean 0 and standard deviation 1. Constant features become 0."""
    stats = df.agg(
        *(
            struct(avg(name), when(F.min(name) < F.max(name), stddev_pop(name)))
            for name in features
        )
    ).first()
    return df.withColumns(
        {
            name: (col(name) - mean) / stddev if stddev else lit(0.0)
            for name, (mean, stddev) in zip(features, stats)
        }
    )


def nearest_centroid(features: Sequence[str], centroids: Sequence[Point]) -> Column:
    """Return the index of the nearest centroid, breaking ties by lowest index."""
    distances = _squared_distances(features, centroids)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def fit_kmeans(
    df: DataFrame, features: Sequence[str], initial_cluster: Column, k: int
) -> list[Cluster]:
    """Fit `k` clusters, starting from an `initial_cluster` assignment of at most `k` groups.

    Returns fewer than `k` clusters only if there are fewer than `k` distinct points.
    """
    centroids = list(
        _compute_centroids(
            _aggregate_assignments(df, features, initial_cluster, initial_cluster)
        ).values()
    )
    prev_centroids = None
    while centroids:
        new_cluster = nearest_centroid(features, centroids)
        stats = _aggregate_assignments(
            df,
            features,
            (
                nearest_centroid(features, prev_centroids)
                if prev_centroids
                else new_cluster
            ),
            new_cluster,
        )
        num_reassigned = sum(row.points for row in stats if row.old != row.new)
        if prev_centroids and num_reassigned <= CONVERGENCE_THRESHOLD * sum(
            row.points for row in stats
        ):
            return [
                Cluster(centroid, mean)
                for centroid, mean in zip(prev_centroids, centroids)
            ]

        means = _compute_centroids(stats)
        prev_centroids, centroids = [centroids[index] for index in means], list(
            means.values()
        )
        if len(centroids) < k and (
            farthest_point := _find_farthest_point(df, features, centroids)
        ):
            prev_centroids, centroids = None, [*centroids, farthest_point]
    return []


def _aggregate_assignments(
    df: DataFrame, features: Sequence[str], old_cluster: Column, new_cluster: Column
) -> list[Row]:
    """Collect the point count and feature sums per (old, new) cluster pair: at most k * k rows."""
    sums = array(*(F.sum(name) for name in features))
    grouped = df.groupBy(old_cluster.alias("old"), new_cluster.alias("new"))
    return sorted(grouped.agg(count("*").alias("points"), sums.alias("sums")).collect())


def _compute_centroids(stats: Iterable[Row]) -> dict[object, Point]:
    """Return the mean of each non-empty cluster under the new assignment."""
    rows_by_cluster = defaultdict(list)
    for row in stats:
        rows_by_cluster[row.new].append(row)
    return {
        cluster_id: tuple(
            sum(feature_sums) / sum(row.points for row in rows)
            for feature_sums in zip(*(row.sums for row in rows))
        )
        for cluster_id, rows in sorted(rows_by_cluster.items())
    }


def _find_farthest_point(
    df: DataFrame, features: Sequence[str], centroids: Sequence[Point]
) -> Point | None:
    """Return the point farthest from its nearest centroid, or None if all lie on centroids."""
    distance = array_min(_squared_distances(features, centroids))
    max_distance, *point = df.agg(F.max(struct(distance, *features))).first()[0]
    return tuple(point) if max_distance > EPSILON else None


def _squared_distances(features: Sequence[str], centroids: Sequence[Point]) -> Column:
    distances = (
        " + ".join(
            f"pow({name} - ({value!r}D), 2)" for name, value in zip(features, centroid)
        )
        for centroid in centroids
    )
    return expr(f"CAST(array({', '.join(distances)}) AS ARRAY<DOUBLE>)")
