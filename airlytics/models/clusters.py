"""Cluster cities by seasonal AQI profile, independent of their overall AQI level."""

from __future__ import annotations

import warnings

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    avg,
    col,
    collect_list,
    count,
    lit,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    var_pop,
    zip_with,
)

from airlytics.operators.rollups import reading_month
from airlytics.storage.scratch import materialize_and_measure

MONTHS = 12
_UNLIMITED_ITERATIONS = 2**31 - 1


class ClusterQualityError(UserWarning):
    """Warning issued when the best fit has empty clusters or explains too little variance."""


def season_profiles(daily_df: DataFrame) -> DataFrame:
    """Return ``level`` and monthly means divided by it, for cities with data in all 12 months."""
    monthly_df = daily_df.groupBy("city", reading_month()).agg(avg("aqi").alias("aqi"))
    means_by_month = sort_array(collect_list(struct("month", "aqi")))["aqi"]
    profile = transform("means", lambda mean: mean / col("level"))
    return (
        monthly_df.groupBy("city")
        .agg(avg("aqi").alias("level"), means_by_month.alias("means"))
        .filter((size("means") == MONTHS) & (col("level") > 0))
        .select("city", "level", profile.alias("profile"))
    )


def season_profile_clusters(
    daily_df: DataFrame,
    num_clusters: int = 4,
    seed: int = 42,
    min_explained: float = 0.5,
    patience: int = 5,
) -> DataFrame:
    """Return each city's k-means ``cluster`` by seasonal profile and ``distance`` to its center.

    Clusters are numbered from 0 in order of peak month. K-means runs until assignments converge,
    and restarts until no cluster is empty and the explained variance ratio is at least
    ``min_explained``. Some datasets have no such clustering: after ``patience`` consecutive
    restarts without improvement, the best fit is returned with a ``ClusterQualityError`` warning.
    """
    variance = sum(var_pop(col("profile")[month]) for month in range(MONTHS))
    profiles_df, metrics = materialize_and_measure(
        season_profiles(daily_df), spread=variance * count("*")
    )
    # KMeans fails with fewer distinct profiles than clusters, so use those profiles as the centers.
    distinct_profiles = profiles_df.select("profile").distinct().take(num_clusters + 1)
    if len(distinct_profiles) > num_clusters:
        centers = _fit_centers(
            profiles_df, metrics["spread"], num_clusters, seed, min_explained, patience
        )
    else:
        centers = [np.array(row.profile) for row in distinct_profiles] or [
            np.ones(MONTHS)
        ]
    centers.sort(key=lambda center: (center.argmax(), center.max()))
    candidates = [
        struct(_distance(center).alias("distance"), lit(cluster_id).alias("cluster"))
        for cluster_id, center in enumerate(centers)
    ]
    assigned_df = profiles_df.withColumn("nearest", array_min(array(*candidates)))
    return assigned_df.select("city", "level", "nearest.cluster", "nearest.distance")


def _fit_centers(
    profiles_df: DataFrame,
    total_sum_squares: float,
    num_clusters: int,
    seed: int,
    min_explained: float,
    patience: int,
) -> list[np.ndarray]:
    features_df = profiles_df.select(array_to_vector("profile").alias("features"))
    kmeans = KMeans(
        k=num_clusters, initSteps=num_clusters, maxIter=_UNLIMITED_ITERATIONS, tol=1e-9
    )
    fits = []
    while True:
        model = kmeans.setSeed(seed + len(fits)).fit(features_df)
        num_empty = num_clusters - np.count_nonzero(model.summary.clusterSizes)
        unexplained = round(model.summary.trainingCost / (total_sum_squares or 1), 9)
        fits.append((num_empty, unexplained, len(fits), model.clusterCenters()))
        num_empty, unexplained, best_index, centers = min(fits)
        if not num_empty and unexplained <= 1 - min_explained:
            return centers
        if len(fits) > best_index + patience:
            summary = f"{num_clusters - num_empty} clusters explain {1 - unexplained:.0%} of the variance"
            warnings.warn(ClusterQualityError(f"At best, {summary}."), stacklevel=3)
            return centers


def _distance(center: np.ndarray) -> Column:
    squared_diffs = zip_with("profile", lit(center.tolist()), lambda a, b: (a - b) ** 2)
    return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
