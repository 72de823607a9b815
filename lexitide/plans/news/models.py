"""Forecasting and clustering models trained on event counts."""

from datetime import date

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitide.functions.dates import DAYS_PER_WEEK, week_start
from lexitide.functions.events import EVENT_CLASSES, VIOLENT_CLASSES, in_classes
from lexitide.operators.events import get_located_events
from lexitide.operators.joins import Lookup
from lexitide.plans.news.inputs import read_events
from lexitide.sources.scratch import checkpoint, output_folder

_STANDARD_DEVIATIONS = 3
_MAX_CLUSTERING_ATTEMPTS = 10


def violence_forecast(
    spark: SparkSession,
    source: str,
    first_week: str = "2024-03-07",
    n_weeks: int = 4,
    history_weeks: int = 8,
) -> DataFrame:
    """Forecast each country's violent events one week ahead, for ``n_weeks`` weeks from ``first_week``.

    Uses a mean-reversion model: the previous week's count is adjusted towards the country's mean over
    ``history_weeks`` weeks. The gap is clipped to the expected noise range, because a larger one signals
    the start or end of a crisis and tends to persist. The reversion rate is fitted by least squares on
    weeks before ``first_week`` only. Returns ``(country, week_start, actual, previous, forecast)`` for
    countries with a violent event before ``first_week``.
    """
    cutoff = week_start(F.lit(date.fromisoformat(first_week)))
    counts = checkpoint(
        read_events(spark, source)
        .filter(in_classes(VIOLENT_CLASSES) & (F.col("location_country") != ""))
        .groupBy(F.col("location_country").alias("country"), "week_start")
        .count()
    )
    is_training_week = F.col("week_start") < cutoff
    forecast_week = F.explode(
        F.array(*(F.date_add(cutoff, week * DAYS_PER_WEEK) for week in range(n_weeks)))
    )
    forecast_keys = (
        counts.filter(is_training_week)
        .select("country")
        .distinct()
        .withColumn("week_start", forecast_week)
    )

    # Explode each count to the weeks whose lookback window includes it, so empty weeks need no gap filling.
    lag_features = (
        counts.withColumn("lag", F.explode(F.sequence(F.lit(0), F.lit(history_weeks))))
        .groupBy(
            "country",
            F.date_add("week_start", F.col("lag") * DAYS_PER_WEEK).alias("week_start"),
        )
        .agg(
            F.expr("sum(if(lag = 0, count, 0)) AS actual"),
            F.expr("sum(if(lag = 1, count, 0)) AS previous"),
            (F.expr("sum(if(lag > 0, count, 0))") / history_weeks).alias("level"),
        )
    )
    noise_bound = _STANDARD_DEVIATIONS * F.sqrt(F.col("previous") + 1)
    gap, change = (
        F.greatest(F.least(F.col(name) - F.col("previous"), noise_bound), -noise_bound)
        for name in ("level", "actual")
    )
    slope = (
        lag_features.filter(is_training_week)
        .agg(F.try_divide(F.sum(gap * change), F.sum(gap * gap)))
        .first()[0]
    )
    reversion_rate = float(np.clip(slope or 0, 0, 1))
    return (
        forecast_keys.join(lag_features, ["country", "week_start"], "left")
        .fillna(0)
        .select(
            "country",
            "week_start",
            "actual",
            "previous",
            (F.col("previous") + reversion_rate * gap).alias("forecast"),
        )
    )


def place_profile_clusters(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    n_clusters: int = 5,
    min_events: int = 10,
) -> DataFrame:
    """Cluster places with k-means by event profile, such as mostly diplomacy, unrest or armed conflict.

    A profile is a place's event distribution over the twenty classes. Writes the cluster centroids
    to the new folder ``<output>/mean_profiles`` and returns ``(place, n_events, cluster, distance)``,
    where ``distance`` is the Euclidean distance to the centroid.
    """
    profiles = checkpoint(
        get_located_events(read_events(spark, source), EVENT_CLASSES)
        .groupBy("place")
        .agg(
            F.count("*").alias("n_events"),
            F.array(
                *(
                    F.expr(f"count_if(root_code = '{code}') / count(*)")
                    for code in EVENT_CLASSES
                )
            ).alias("profile"),
        )
        .filter(F.col("n_events") >= min_events)
    )
    clustered = _assign_clusters(profiles, n_clusters)
    centroid = F.array(
        *(F.expr(f"avg(profile[{index}])") for index in range(len(EVENT_CLASSES)))
    )
    centroids = Lookup.of(
        clustered.groupBy("cluster").agg(
            F.count("*").alias("n_places"), centroid.alias("mean_profile")
        )
    )
    centroids.table.write.parquet(output_folder(spark, output).path("mean_profiles"))
    squared_diffs = F.zip_with(
        "profile", "mean_profile", lambda share, mean_share: (share - mean_share) ** 2
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return centroids.join_to(clustered, ["cluster"]).select(
        "place", "n_events", "cluster", distance.alias("distance")
    )


def _assign_clusters(profiles: DataFrame, n_clusters: int) -> DataFrame:
    """Assign k-means clusters, retrying with a new seed in the rare case that a cluster is empty."""
    k = profiles.select("profile").distinct().limit(n_clusters).count()
    if k < 2:
        return profiles.withColumn("cluster", F.lit(0))
    features = profiles.withColumn("features", array_to_vector(F.col("profile")))
    for seed in range(_MAX_CLUSTERING_ATTEMPTS):
        model = KMeans(
            k=k, seed=seed, initSteps=k, maxIter=100, predictionCol="cluster"
        ).fit(features)
        if all(model.summary.clusterSizes):
            return model.transform(features).drop("features")
    raise RuntimeError(
        f"k-means left a cluster empty in {_MAX_CLUSTERING_ATTEMPTS} attempts"
    )
