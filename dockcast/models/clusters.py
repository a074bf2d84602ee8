"""K-means clustering of warehouses by delivery-speed mix.

Clusters are initialized from equal-size quantile bins of one group's share rather than at random. The
result is therefore never worse than those bins and does not depend on how the input is partitioned.
A randomly initialized library k-means guarantees neither.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    count,
    expr,
    get,
    inline,
    sqrt,
    struct,
    transform,
)

from dockcast.functions import vectors
from dockcast.functions.columns import array_literal
from dockcast.functions.quantities import deterministic_sum
from dockcast.operators.mix import build_mix_vectors
from dockcast.operators.numbering import with_row_index
from dockcast.settings import Groups

Centroids = dict[int, list[float]]


class Clustering(NamedTuple):
    """Cluster assignments and distances (``warehouses``), and centroid shares per cluster and group (``means``)."""

    warehouses: DataFrame
    means: DataFrame


def _nearest_centroid(centroids: Centroids) -> Column:
    """Return the id of the centroid nearest to the row's ``profile``, breaking ties by lowest id."""

    def distance_and_id(centroid: Column) -> Column:
        return struct(
            vectors.squared_distance("profile", centroid["mean"]),
            centroid["id"].alias("id"),
        )

    centroid_structs = [
        {"id": cluster_id, "mean": centroid}
        for cluster_id, centroid in centroids.items()
    ]
    return array_min(
        transform(
            array_literal(centroid_structs, "struct<id:int,mean:array<double>>"),
            distance_and_id,
        )
    )["id"]


def _centroids_to_df(
    spark: SparkSession, centroids: Centroids, groups: Groups
) -> DataFrame:
    rows = [
        {"cluster_id": cluster_id, "option_group": group, "share": share}
        for cluster_id, centroid in centroids.items()
        for group, share in zip(groups, centroid)
    ]
    row_type = "struct<cluster_id:int,option_group:string,share:double>"
    return spark.range(1, numPartitions=1).select(inline(array_literal(rows, row_type)))


def cluster_warehouses(
    history: DataFrame,
    groups: Groups,
    *,
    clusters: int = 4,
    band_by: str | None = "STANDARD",
    tolerance: float = 0.002,
    max_passes: int = 200,
) -> Clustering:
    """Group the warehouses that have packages into at most ``clusters`` clusters.

    Iteration stops when no centroid moves by more than ``tolerance``. Each warehouse's distance to its
    assigned centroid then exceeds its distance to the nearest one by at most twice ``tolerance``.
    """
    profiles = build_mix_vectors(history, ["warehouse"], groups).select(
        "warehouse",
        col("total").alias("packages"),
        vectors.divided("counts", col("total")).alias("profile"),
    )
    band_group_index = groups.index(band_by) if band_by in groups else 0
    ranked = with_row_index(
        profiles.orderBy(col("profile")[band_group_index], "warehouse")
    )
    mean_profile = array(
        *(
            deterministic_sum(col("profile")[i], 24) / count("*")
            for i in range(len(groups))
        )
    )

    def compute_centroids(assignment: Column) -> Centroids:
        return dict(
            sorted(ranked.groupBy(assignment.cast("int")).agg(mean_profile).collect())
        )

    centroids = compute_centroids(
        expr(f"row_index * {clusters} div {max(ranked.count(), 1)}")
    )
    for _ in range(max_passes):
        assignment, previous_centroids = _nearest_centroid(centroids), centroids
        centroids = compute_centroids(assignment)
        if all(
            math.dist(previous_centroids[cluster_id], centroids[cluster_id])
            <= tolerance
            for cluster_id in centroids
        ):
            break
    else:
        raise RuntimeError(f"the clusters still move after {max_passes} passes")

    assigned_centroid = get(
        array_literal(
            [centroids.get(cluster_id) for cluster_id in range(clusters)],
            "array<double>",
        ),
        "cluster_id",
    )
    warehouses = ranked.withColumn("cluster_id", assignment).select(
        "warehouse",
        "packages",
        "cluster_id",
        sqrt(vectors.squared_distance("profile", assigned_centroid)).alias("distance"),
    )
    return Clustering(
        warehouses, _centroids_to_df(history.sparkSession, centroids, groups)
    )
