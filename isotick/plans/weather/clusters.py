"""Climate types: stations grouped by the shape and level of their year."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotick.functions.sphere import vector_length
from isotick.plans.weather.series import station_days
from isotick.sources.archive import Archive
from isotick.sources.workspace import materialize

MONTHS = range(12)


def build_yearly_profiles(days: DataFrame) -> DataFrame:
    """The twelve monthly means, over all years, of each station that has seen every month."""
    month = F.month("obs_date") - 1
    means = [F.avg(F.when(month == number, F.col("temperature"))) for number in MONTHS]
    profiles = days.groupBy("station_name").agg(F.array(*means).alias("profile"))
    return profiles.filter(F.forall("profile", F.isnotnull))


def cluster_profiles(
    profiles: DataFrame, clusters: int = 6, attempts: int = 3
) -> DataFrame:
    """Each station's ``cluster_no`` by k-means, and its ``distance`` to the cluster's mean profile.

    K-means can settle in a poor optimum, so the best of several ``attempts`` is kept.
    """
    profiles = materialize(profiles, "profiles")
    profile = F.col("profile")
    assigned = materialize(
        _assign_clusters(profiles, clusters, attempts), "clustered-profiles"
    )
    centre = F.array(*(F.avg(profile[number]) for number in MONTHS)).alias("centre")
    centres = assigned.groupBy("cluster_no").agg(centre)
    offsets = [profile[number] - F.col("centre")[number] for number in MONTHS]
    return assigned.join(F.broadcast(centres), "cluster_no").select(
        "station_name",
        (sum(profile[number] for number in MONTHS) / len(MONTHS)).alias("annual_mean"),
        "cluster_no",
        vector_length(offsets).alias("distance"),
    )


def _assign_clusters(profiles: DataFrame, clusters: int, attempts: int) -> DataFrame:
    if profiles.isEmpty():
        return profiles.withColumn("cluster_no", F.lit(0))
    vectors = profiles.withColumn("features", array_to_vector(F.col("profile")))
    k_means = KMeans(k=clusters, initSteps=4, maxIter=100, predictionCol="cluster_no")
    models = [k_means.setSeed(seed).fit(vectors) for seed in range(attempts)]
    best = min(models, key=lambda model: model.summary.trainingCost)
    return best.transform(vectors).drop("features")


def station_climate_clusters(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Each station with one of six climate types, and how typical of it the station is."""
    days = station_days(Archive(spark, archive_dir)["observations"])
    return cluster_profiles(build_yearly_profiles(days))
