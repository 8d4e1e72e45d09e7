"""K-means customer segmentation, used to cross-check the rule-based segments in ``tillwise.operators.rfm``."""

from __future__ import annotations

import math
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    count,
    floor,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
    when,
)

from tillwise.functions.draws import DEFAULT_SEED
from tillwise.session import run_concurrently
from tillwise.sources.scratch import materialize

_CELLS_PER_STDDEV = 20
_TOLERANCE = 0.01
_MAX_ITERATIONS = 100

Point = list[float]


def assign_rfm_clusters(
    rfm_df: DataFrame, k: int = 5, restarts: int = 3, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a ``cluster_id`` in ``[0, k)`` to the output of ``compute_rfm_metrics``.

    Frequency and monetary value are heavy-tailed, so they are log-transformed before all three features are
    standardised. K-means can converge to a poor local optimum, so the lowest-cost model of ``restarts`` runs is used.

    Training takes around a hundred iterations, so it runs on pre-aggregated data: customers are binned into a fine
    grid, and each cell is represented by its mean, weighted by customer count. The number of cells barely grows with
    the number of customers. The centroids are then refined on the full data until they converge.
    """
    features = _standardised_features(rfm_df)
    if not features:
        return rfm_df.withColumn("cluster_id", lit(0))
    points_df = rfm_df.withColumn("_point", array(*features))
    cells = rfm_df.groupBy(
        *(floor(feature * _CELLS_PER_STDDEV) for feature in features)
    )
    cells = cells.agg(
        array(*map(avg, features)).alias("mean"), count("*").alias("buyers")
    )
    cells = materialize(cells.select("mean", "buyers")).withColumn(
        "features", array_to_vector(F.col("mean"))
    )
    make_kmeans = partial(
        KMeans,
        k=k,
        initSteps=3,
        maxIter=_MAX_ITERATIONS,
        tol=_TOLERANCE,
        weightCol="buyers",
    )
    fit_tasks = [
        partial(make_kmeans(seed=seed + restart).fit, cells)
        for restart in range(restarts)
    ]
    best_model = min(
        run_concurrently(rfm_df.sparkSession, fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )
    centroids = _refine_centroids(
        points_df, [centroid.tolist() for centroid in best_model.clusterCenters()], k
    )
    return points_df.withColumn(
        "cluster_id", _nearest_centroid(centroids)["cluster_id"]
    ).drop("_point")


def _nearest_centroid(centroids: list[Point]) -> Column:
    """Return a struct with the squared ``distance`` to the nearest centroid and that centroid's ``cluster_id``."""

    def build_candidate(cluster_id: int, centroid: Point) -> Column:
        distance = sum(
            F.pow(F.col("_point")[dim] - value, 2) for dim, value in enumerate(centroid)
        )
        return struct(distance.alias("distance"), lit(cluster_id).alias("cluster_id"))

    return array_min(
        array(
            *(
                build_candidate(*indexed_centroid)
                for indexed_centroid in enumerate(centroids)
            )
        )
    )


def _refine_centroids(
    points_df: DataFrame, centroids: list[Point], k: int
) -> list[Point]:
    """Run Lloyd's algorithm. With fewer than ``k`` clusters, the point farthest from its centroid seeds a new one."""
    mean = array(*(avg(F.col("_point")[dim]) for dim in range(len(centroids[0]))))
    farthest = when(
        F.min("_point") < F.max("_point"), F.max(struct("distance", "_point"))
    )
    for _ in range(_MAX_ITERATIONS + k):
        assigned = points_df.select(
            "_point", _nearest_centroid(centroids).alias("nearest")
        ).select("_point", "nearest.*")
        clusters = sorted(assigned.groupBy("cluster_id").agg(mean, farthest).collect())
        outliers = (
            sorted(outlier for _, _, outlier in clusters if outlier)
            if len(clusters) < k
            else []
        )
        updated = [centroid for _, centroid, _ in clusters] + [
            point for _, point in outliers[-1:]
        ]
        if (
            not outliers
            and len(updated) == len(centroids)
            and max(map(math.dist, updated, centroids)) <= _TOLERANCE
        ):
            break
        centroids = updated
    return centroids


def _standardised_features(rfm_df: DataFrame) -> list[Column]:
    """Return a z-score expression for each RFM feature, skipping constant features."""
    features = [
        F.col("recency").cast("double"),
        log1p("frequency"),
        log1p(greatest(F.col("monetary").cast("double"), lit(0.0))),
    ]
    stats = rfm_df.agg(
        *(
            struct(avg(col), stddev_pop(col), F.max(col) > F.min(col))
            for col in features
        )
    )
    return [
        (col - mean) / stddev
        for col, (mean, stddev, has_variance) in zip(features, stats.first())
        if has_variance
    ]
