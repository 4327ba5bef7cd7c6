"""Clustering of cities by their normalised weekday NO2 profile."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calima.functions.columns import row_count
from calima.functions.decimals import exact
from calima.functions.times import HOURS_PER_DAY, is_weekend
from calima.operators.histograms import percentile, with_cumulative_weights
from calima.runtime import checkpoint, concurrently


def weekday_profiles(hourly: DataFrame) -> DataFrame:
    """Build each city's ``profile``: its 24 hourly weekday NO2 medians divided by their mean, ``no2_level``."""
    keys = ["city", "hour"]
    weekdays = hourly.filter(~is_weekend("day")).select(
        "city", F.hour("ts").alias("hour"), F.col("no2").alias("value")
    )
    histograms = with_cumulative_weights(
        weekdays.dropna().groupBy(*keys, "value").agg(row_count().alias("weight")), keys
    )
    curves = (
        histograms.groupBy(*keys)
        .agg(percentile(50).alias("median"))
        .groupBy("city")
        .agg(
            exact("mean", "median").alias("no2_level"),
            F.sort_array(F.collect_list(F.struct("hour", "median")))["median"].alias(
                "curve"
            ),
        )
    )
    valid_curves = curves.filter(
        (F.size("curve") == HOURS_PER_DAY) & (F.col("no2_level") > 0)
    )
    profile = F.transform("curve", lambda median: median / F.col("no2_level"))
    return valid_curves.select("city", "no2_level", profile.alias("profile"))


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 4, num_inits: int = 3
) -> DataFrame:
    """Assign each profile a k-means ``cluster`` and compute its ``distance`` from the centroid.

    K-means can converge to a poor local optimum, so several initialisations run concurrently and the best is kept.
    """
    points = checkpoint(profiles).withColumn(
        "features", array_to_vector(F.col("profile"))
    )
    k = points.select("profile").distinct().limit(num_clusters).count()
    if k < 2:
        return points.select(
            "city", "no2_level", F.lit(0).alias("cluster"), F.lit(0.0).alias("distance")
        )
    params = {
        "k": k,
        "initSteps": k,
        "maxIter": 500,
        "tol": 1e-6,
        "predictionCol": "cluster",
    }
    fit_tasks = [
        partial(KMeans(seed=seed, **params).fit, points) for seed in range(num_inits)
    ]
    models = concurrently(points.sparkSession, fit_tasks)
    best_model = min(
        models,
        key=lambda model: (
            -sum(map(bool, model.summary.clusterSizes)),
            model.summary.trainingCost,
        ),
    )
    assigned = best_model.transform(points)
    hours = range(HOURS_PER_DAY)
    centroids = assigned.groupBy("cluster").agg(
        F.array(*[F.avg(F.col("profile")[hour]) for hour in hours]).alias("mean")
    )
    squared_diffs = F.zip_with(
        "profile", "mean", lambda value, mean: (value - mean) ** 2
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    # There is one centroid per cluster, so the broadcast has at most ``num_clusters`` rows.
    with_centroid = assigned.join(F.broadcast(centroids), "cluster")
    return with_centroid.select(
        "city", "no2_level", "cluster", distance.alias("distance")
    )
