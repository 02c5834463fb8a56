"""K-means clustering of users by engagement, as an alternative to fixed tertiles."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    greatest,
    lit,
    stddev_pop,
    struct,
)

from footfall.models.learning import damped
from footfall.reports.engagement import MEASURES
from footfall.sources.scratch import Scratch

NUM_CLUSTERS = 3
# K-means has converged once at most this fraction of users would change cluster.
CONVERGENCE_THRESHOLD = 0.002

Centroid = list[float]


def _standardise_features(users: DataFrame) -> Column:
    """Build a feature vector of log-transformed measures, scaled to mean 0 and variance 1."""
    log_measures = [damped(name) for name in MEASURES]
    stats = users.agg(
        *(struct(avg(x), stddev_pop(x), F.min(x) < F.max(x)) for x in log_measures)
    ).first()
    scaled_features = [
        (x - mean) / stddev if has_variance else lit(0.0)
        for x, (mean, stddev, has_variance) in zip(log_measures, stats)
    ]
    return array(*scaled_features)


def _squared_distances(centroids: list[Centroid]) -> Column:
    """Return the squared Euclidean distance from ``point`` to each centroid."""

    def squared_distance_sql(centroid: Centroid) -> str:
        diffs = (f"(point[{dim}] - {value!r}D)" for dim, value in enumerate(centroid))
        return " + ".join(f"{diff} * {diff}" for diff in diffs)

    return F.expr(f"array({', '.join(map(squared_distance_sql, centroids))})")


def _with_nearest_centroid(
    points: DataFrame, output_col: str, centroids: list[Centroid]
) -> DataFrame:
    """Add the 1-based index of the centroid nearest to ``point`` as ``output_col``."""
    distances = points.withColumn(output_col, _squared_distances(centroids))
    return distances.withColumn(
        output_col,
        F.expr(f"int(array_position({output_col}, array_min({output_col})))"),
    )


def _summarise_clusters(points: DataFrame) -> list[Row]:
    """Collect each cluster's user count, centroid, mean pageviews and reassigned user count."""

    def weighted_mean_sql(expr: str) -> str:
        return f"sum(users * {expr}) / sum(users)"

    centroid_sql = ", ".join(
        weighted_mean_sql(f"point[{dim}]") for dim in range(len(MEASURES))
    )
    summary = points.groupBy("cluster").agg(
        F.expr("sum(users) AS users"),
        F.expr(f"array({centroid_sql}) AS centre"),
        F.expr(f"{weighted_mean_sql('total_pageviews')} AS pageviews"),
        F.expr("sum(if(cluster = before, 0, users)) AS moved"),
    )
    return sorted(summary.collect())


def _fill_missing_centroids(
    points: DataFrame, centroids: list[Centroid]
) -> list[Centroid]:
    """Reseed missing centroids by farthest-point selection, while distinct points remain."""
    while len(centroids) < NUM_CLUSTERS:
        distance_and_point = struct(array_min(_squared_distances(centroids)), "point")
        distance, point = points.agg(F.max(distance_and_point)).first()[0]
        if distance == 0:
            break
        centroids = [*centroids, point]
    return centroids


def _fit_kmeans(points: DataFrame) -> tuple[list[Centroid], list[Row]]:
    """Run Lloyd's algorithm and return the centroids and summaries of the resulting clusters."""
    assigned = points.withColumn("before", lit(None))
    clusters = _summarise_clusters(
        assigned.withColumnRenamed("engagement_segment", "cluster")
    )
    centroids = []
    while True:
        next_centroids = _fill_missing_centroids(
            points, [cluster.centre for cluster in clusters]
        )
        next_clusters = _summarise_clusters(
            _with_nearest_centroid(assigned, "cluster", next_centroids)
        )
        reassigned_fraction = sum(row.moved for row in next_clusters) / sum(
            row.users for row in next_clusters
        )
        if reassigned_fraction <= CONVERGENCE_THRESHOLD and len(next_clusters) <= len(
            clusters
        ):
            return centroids, clusters
        centroids, clusters = next_centroids, next_clusters
        assigned = _with_nearest_centroid(points, "before", centroids)


def cluster_by_engagement(segmented_users: DataFrame) -> DataFrame:
    """Group ``user_segments`` rows into three clusters, numbered by ascending mean pageviews.

    K-means is initialised with the centroids of the fixed segments. No iteration can worsen the
    fit, so the clusters are at least as compact as the segments. The result is deterministic.
    """
    users = segmented_users.withColumns(
        {name: greatest(name, lit(0)) for name in MEASURES}
    )
    if users.isEmpty():
        return users.select("user_id", *MEASURES, lit(1).alias("cluster_id"))

    users = users.withColumn("point", _standardise_features(users))
    grouped_points = users.groupBy("point", "total_pageviews", "engagement_segment")
    with Scratch(users.sparkSession) as scratch:
        centroids, clusters = _fit_kmeans(
            scratch.keep(grouped_points.agg(count("*").alias("users")))
        )

    by_pageviews = [
        row.cluster for row in sorted(clusters, key=lambda row: row.pageviews)
    ]
    cluster_id = array_position(lit(by_pageviews), col("cluster")).cast("int")
    clustered = _with_nearest_centroid(users, "cluster", centroids)
    return clustered.select("user_id", *MEASURES, cluster_id.alias("cluster_id"))
