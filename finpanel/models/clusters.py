"""Cluster companies by financial profile into peer groups that don't depend on sector labels."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    expr,
    struct,
    try_element_at,
)

from finpanel.models.features import (
    PROFILE_KPIS,
    build_company_profiles,
    fit_scaling,
    standardize,
)
from finpanel.operators.reshape import create_literal_df
from finpanel.session import map_concurrently, materialize_with_aggregate
from finpanel.sources.releases import Release, publish

MEMBERS = "members"

Centroids = list[tuple[float, ...]]

_CONVERGENCE_TOLERANCE = 0.005


def cluster_companies(
    history: DataFrame, location: str, n_clusters: int = 5, n_restarts: int = 6
) -> Release:
    """Publish k-means ``members``, plus the ``scaling`` and ``centres`` to assign new companies.

    Each restart is fitted on all distinct profiles, weighted by company count. The lowest-cost
    model is refined until assignments converge and no cluster is empty.
    """
    spark = history.sparkSession
    profiles = build_company_profiles(history)
    scaling = fit_scaling(profiles)
    points = standardize(profiles, scaling)
    members, centroids = _refine_centroids(
        points, _init_centroids(points, n_clusters, n_restarts)
    )
    kpi_schema = ", ".join(f"{kpi} double" for kpi in PROFILE_KPIS)
    datasets = {
        MEMBERS: members,
        "scaling": create_literal_df(
            spark,
            [(kpi, *moments) for kpi, moments in scaling.items()],
            "kpi string, mean double, spread double",
        ),
        "centres": create_literal_df(
            spark,
            [
                (cluster_id, *centroid)
                for cluster_id, centroid in enumerate(centroids, 1)
            ],
            f"cluster int, {kpi_schema}",
        ),
    }
    with publish(spark, location) as release:
        release.write_all(datasets)
    return release


def assign_clusters(history: DataFrame, release: Release) -> DataFrame:
    """Assign companies to the nearest cluster from a previous ``cluster_companies`` run."""
    scaling = {
        kpi: (mean, stddev) for kpi, mean, stddev in release.read("scaling").collect()
    }
    centroids = [
        tuple(centroid) for _, *centroid in sorted(release.read("centres").collect())
    ]
    return _assign_members(
        standardize(build_company_profiles(history), scaling), centroids, centroids
    )


def _init_centroids(points: DataFrame, k: int, n_restarts: int) -> Centroids:
    distinct_points, n_distinct = materialize_with_aggregate(
        points.groupBy(array(*PROFILE_KPIS).alias("features")).count()
    )
    if n_distinct <= k:
        return sorted(tuple(point.features) for point in distinct_points.collect())
    weighted_points = distinct_points.withColumn(
        "features", array_to_vector("features")
    )

    def fit(seed: int) -> KMeansModel:
        return KMeans(k=k, seed=seed, initSteps=k, weightCol="count").fit(
            weighted_points
        )

    models = map_concurrently(points.sparkSession, fit, range(n_restarts))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(tuple(centroid.tolist()) for centroid in best_model.clusterCenters())


def _refine_centroids(
    points: DataFrame, centroids: Centroids
) -> tuple[DataFrame, Centroids]:
    """Run Lloyd iterations; return the cluster members and their exact means as centroids.

    An empty cluster is reseeded at the point farthest from its nearest centroid. Every iteration
    lowers the sum of squared distances, so the loop terminates.
    """
    n_clusters, prev_centroids = len(centroids), None
    while True:
        means, moved_fraction = _run_lloyd_step(
            points, centroids, prev_centroids or centroids
        )
        if len(means) < n_clusters:
            prev_centroids = None
            centroids = [*means, _find_farthest_point(points, means)]
        elif prev_centroids is not None and moved_fraction <= _CONVERGENCE_TOLERANCE:
            return _assign_members(points, prev_centroids, centroids), centroids
        else:
            prev_centroids, centroids = centroids, means


def _find_farthest_point(points: DataFrame, centroids: Centroids) -> tuple[float, ...]:
    min_distance = array_min(_centroid_distances(centroids))
    return tuple(points.agg(F.max(struct(min_distance, *PROFILE_KPIS))).first()[0][1:])


def _run_lloyd_step(
    points: DataFrame, centroids: Centroids, prev_centroids: Centroids
) -> tuple[Centroids, float]:
    """Return the means of the non-empty clusters and the fraction of points reassigned."""
    cluster_stats = (
        points.withColumns(
            {
                "cluster": _nearest_cluster(centroids),
                "earlier": _nearest_cluster(prev_centroids),
            }
        )
        .groupBy("cluster")
        .agg(
            struct(*map(avg, PROFILE_KPIS)).alias("mean"),
            expr("count(*) AS size"),
            expr("count_if(cluster != earlier) AS moved"),
        )
        .collect()
    )
    moved = sum(row.moved for row in cluster_stats)
    total = sum(row.size for row in cluster_stats)
    return [tuple(row.mean) for row in sorted(cluster_stats)], moved / max(total, 1)


def _assign_members(
    points: DataFrame, assignment_centroids: Centroids, distance_centroids: Centroids
) -> DataFrame:
    assigned = points.withColumn("cluster", _nearest_cluster(assignment_centroids))
    distance = try_element_at(_centroid_distances(distance_centroids), "cluster")
    return assigned.select("symbol", "cluster", distance.alias("distance"))


def _centroid_distances(centroids: Centroids) -> Column:
    def distance_sql(centroid: tuple[float, ...]) -> str:
        pairs = zip(PROFILE_KPIS, centroid, strict=True)
        return f"sqrt({' + '.join(f'power({kpi} - {coord!r}D, 2)' for kpi, coord in pairs)})"

    return expr(
        f"CAST(array({', '.join(map(distance_sql, centroids))}) AS ARRAY<DOUBLE>)"
    )


def _nearest_cluster(centroids: Centroids) -> Column:
    distances = _centroid_distances(centroids)
    return array_position(distances, array_min(distances)).cast("int")
