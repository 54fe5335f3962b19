"""Deterministic k-means that is independent of input partitioning.

Spark ML samples its initial centroids per partition, so its clusters change with the partitioning of the
input. This implementation samples by hashing row ids and sums in fixed point. Every iteration is an
aggregation over all rows, and only the centroids are collected to the driver.
"""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    coalesce,
    col,
    count,
    from_json,
    lit,
    log,
    min_by,
    posexplode,
    rint,
    shiftrightunsigned,
    struct,
    transform,
    try_divide,
    xxhash64,
    zip_with,
)

# One list of centroids per independent initialisation.
CentroidSets = list[list[list[float]]]

_NUM_INITS = 6
_FIXED_POINT_SCALE = 2**30


def _nearest_centroid(point: Column, centroids: Column) -> Column:
    """Return a struct of the squared `distance` to the nearest centroid and its index, `cluster_no`."""

    def compute_distance(centroid: Column, cluster_no: Column) -> Column:
        squared_diffs = zip_with(point, centroid, lambda a, b: (a - b) * (a - b))
        distance = aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)
        return struct(distance.alias("distance"), cluster_no.alias("cluster_no"))

    return array_min(transform(centroids, compute_distance))


def _centroids_literal(centroid_sets: CentroidSets) -> Column:
    return from_json(lit(json.dumps(centroid_sets)), "array<array<array<double>>>")


def _assign_clusters(points: DataFrame, centroid_sets: CentroidSets) -> DataFrame:
    """Return one row per point and initialisation (`start`), with the nearest centroid's `distance` and `cluster_no`."""
    exploded = points.select(
        "*", posexplode(_centroids_literal(centroid_sets)).alias("start", "centres")
    )
    return exploded.withColumn(
        "nearest", _nearest_centroid(col("point"), col("centres"))
    ).select("*", "nearest.*")


def _exact_sum(value: Column) -> Column:
    return F.sum(rint(value * _FIXED_POINT_SCALE).cast("bigint")) / _FIXED_POINT_SCALE


def _init_centroids(points: DataFrame, num_clusters: int) -> CentroidSets:
    """Initialise centroids with k-means++, weighting each point by its squared distance to the nearest chosen centroid."""
    centroid_sets: CentroidSets = [[] for _ in range(_NUM_INITS)]
    for cluster_no in range(num_clusters):
        uniform = (
            shiftrightunsigned(xxhash64("id", "start", lit(cluster_no)), 11) + 1
        ) / 2**53
        sampling_key = try_divide(-log(uniform), coalesce("distance", lit(1.0)))
        for init_no, point in (
            _assign_clusters(points, centroid_sets)
            .groupBy("start")
            .agg(min_by("point", sampling_key))
            .collect()
        ):
            centroid_sets[init_no] += [point] if point else []
    return centroid_sets


def k_means(
    df: DataFrame,
    id_column: str,
    point_column: str,
    num_clusters: int,
    max_iter: int = 300,
) -> Column:
    """Fit up to `num_clusters` clusters and return each row's cluster index from the lowest-inertia initialisation."""
    points = df.select(col(id_column).alias("id"), col(point_column).alias("point"))
    centroid_sets = _init_centroids(points, num_clusters)
    if not centroid_sets[0]:
        return lit(0)
    mean = array(
        *(
            _exact_sum(col("point")[axis]) / count("*")
            for axis in range(len(centroid_sets[0][0]))
        )
    )
    for _ in range(max_iter):
        updated_sets = [list(centroids) for centroids in centroid_sets]
        inertias = [0.0] * _NUM_INITS
        cluster_stats = (
            _assign_clusters(points, centroid_sets)
            .groupBy("start", "cluster_no")
            .agg(mean, _exact_sum(col("distance")))
        )
        for init_no, cluster_no, centroid, inertia in cluster_stats.collect():
            updated_sets[init_no][cluster_no] = centroid
            inertias[init_no] += inertia
        if updated_sets == centroid_sets:
            break
        centroid_sets = updated_sets
    return _nearest_centroid(
        col(point_column),
        _centroids_literal(centroid_sets)[inertias.index(min(inertias))],
    )["cluster_no"]
