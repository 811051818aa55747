"""Cluster devices by climate, so that each can be compared with its peers."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.functions.numbers import EPSILON, to_hundredths
from gustline.workspace import materialize

TRAITS = ["mean_temp", "mean_humidity", "mean_wind", "wet_share"]
MAX_ITERATIONS = 500
MAX_RESTARTS = 10


def build_climate_profiles(hours: DataFrame, min_hours: int = 48) -> DataFrame:
    """Compute the four climate features for each device with at least `min_hours` complete hourly records."""
    complete_hours = hours.dropna(
        subset=["temp_max", "humidity_min", "wind_avg", "rainfall_hour"]
    )
    profiles = complete_hours.groupBy("device_id").agg(
        (F.avg(to_hundredths("temp_max")) / 100).alias("mean_temp"),
        F.avg("humidity_min").alias("mean_humidity"),
        (F.avg(to_hundredths("wind_avg")) / 100).alias("mean_wind"),
        F.avg((F.col("rainfall_hour") > 0).cast("int")).alias("wet_share"),
        F.count("*").alias("hours"),
    )
    return profiles.filter(F.col("hours") >= min_hours).drop("hours")


def cluster_climates(
    profiles: DataFrame, num_clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Add `cluster_no` by running k-means on the standardised features until cluster assignments stop changing."""
    profiles = materialize(profiles)
    num_distinct, means, stddevs = profiles.agg(
        F.count_distinct(*TRAITS),
        F.array(*map(F.avg, TRAITS)),
        F.array(*map(F.stddev_pop, TRAITS)),
    ).first()
    k = min(num_clusters, num_distinct)
    if k < 2:
        return profiles.withColumn("cluster_no", F.lit(0))
    points = profiles.withColumn(
        "features", array_to_vector(F.array(*map(_standardise, TRAITS, means, stddevs)))
    )
    # In rare cases an initialisation leaves a cluster empty, so retry with a different seed.
    for attempt in range(MAX_RESTARTS):
        k_means = KMeans(
            k=k,
            seed=seed + attempt,
            tol=0.0,
            maxIter=MAX_ITERATIONS,
            predictionCol="cluster_no",
        )
        model = k_means.fit(points)
        if model.summary.numIter >= MAX_ITERATIONS:
            raise ArithmeticError(
                f"k-means did not settle within {MAX_ITERATIONS} iterations"
            )
        if len(model.clusterCenters()) == k and all(model.summary.clusterSizes):
            return model.transform(points).drop("features")
    raise ArithmeticError(f"{MAX_RESTARTS} starts of k-means all left a cluster empty")


def _standardise(trait: str, mean: float, spread: float) -> Column:
    return (F.col(trait) - mean) / spread if spread > EPSILON else F.lit(0.0)
