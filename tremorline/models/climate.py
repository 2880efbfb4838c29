"""Weather models for the producing regions: clustering and mean temperature imputation."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, lit, stddev_pop, struct

from tremorline.concurrency import map_concurrently
from tremorline.operators.regression import fit_ridge, predict
from tremorline.plans.staging import stage_weather
from tremorline.reports import facts
from tremorline.storage.workspace import materialize

# Maps each feature of a region's profile to the staged column it averages.
PROFILE_FEATURES = {
    "avg_temp": "temp_mean_c",
    "avg_range": "temp_range_c",
    "avg_rain": "precipitation_mm",
    "avg_wind": "wind_max_kmh",
}

# K-means can converge to a poor local optimum, so fit with several seeds and keep the best model.
KMEANS_SEEDS = (1, 2, 3)

IMPUTATION_PENALTY = 1.0


def cluster_regions(raw: DataFrame, k: int = 6) -> DataFrame:
    """Run k-means on standardized weather profiles and return each region's profile and ``cluster_id``."""
    means = [avg(column).alias(name) for name, column in PROFILE_FEATURES.items()]
    profiles = materialize(stage_weather(raw).groupBy("region_id").agg(*means).dropna())
    scaled = _standardize(profiles)
    # MLlib fails if it samples fewer than k distinct initial centroids. Cap k at the number of distinct profiles,
    # and run enough initialization steps to find them even if each step yields just one outlier.
    k = len(profiles.select(scaled).distinct().take(k))
    if k < 2:
        return profiles.withColumn("cluster_id", lit(0))
    points = profiles.withColumn("features", array_to_vector(scaled))
    estimators = [
        KMeans(k=k, initSteps=k - 1, seed=seed, predictionCol="cluster_id")
        for seed in KMEANS_SEEDS
    ]
    models = map_concurrently(
        raw.sparkSession, lambda estimator: estimator.fit(points), estimators
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(points)
        .drop("features")
    )


def _standardize(profiles: DataFrame) -> Column:
    """Return the profile as z-scores. Features that vary only by floating-point error are treated as constant."""
    moments = profiles.agg(
        *(struct(avg(name), stddev_pop(name)) for name in PROFILE_FEATURES)
    ).first()
    return array(
        *(
            (
                (col(name) - mean) / stddev
                if stddev and stddev > 1e-12 * abs(mean)
                else lit(0.0)
            )
            for name, (mean, stddev) in zip(PROFILE_FEATURES, moments)
        )
    )


def impute_mean_temperature(raw: DataFrame, cutoff: date) -> DataFrame:
    """Estimate the mean temperature where it is missing, and for all readings from ``cutoff`` on as a holdout set.

    The daily mean is offset from the min/max midpoint by an amount that grows with the temperature range. The offset
    is fitted on valid readings before ``cutoff``. If there are none, the estimate falls back to the midpoint.
    """
    high = col("temp_max_c")
    low = col("temp_min_c")
    mean = col("temp_mean_c")
    midpoint = (high + low) / 2
    features = {"constant": lit(1.0), "spread": F.abs(high - low)}
    readings = facts.get_daily_readings(
        raw, ["temp_max_c", "temp_min_c"], optional=["temp_mean_c"]
    )
    features_df = readings.withColumns({**features, "offset": mean - midpoint})
    is_training = (col("observation_date") < cutoff) & mean.isNotNull()
    training_df = features_df.filter(is_training & mean.between(low, high))
    weights = fit_ridge(training_df, [], list(features), "offset", IMPUTATION_PENALTY)
    return (
        features_df.filter(~is_training)
        .withColumn("weights", weights.select("weights").scalar())
        .select(
            *readings.columns,
            (midpoint + predict("weights", list(features))).alias("estimated_mean_c"),
        )
    )
