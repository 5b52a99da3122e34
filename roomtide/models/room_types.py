"""Cluster daily CO2 profiles to distinguish room types such as offices, bedrooms and corridors."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtide.functions.shapes import build_struct
from roomtide.models.profiles import daily_profiles
from roomtide.workspace import materialize

SLOTS_PER_DAY = 8
SEED = 1
SENSORS_PER_TASK = 50_000

Centroids = Sequence[Sequence[float]]


def cluster_co2_profiles(readings: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Run k-means on the sensors that have CO2 data for every time slot of the day.

    Clusters are numbered by ascending mean CO2. ``distance`` is measured to the cluster mean.
    """
    profiles = materialize(daily_profiles(readings, {"co2": 1.0}, SLOTS_PER_DAY))
    centres, means = _fill_empty_clusters(
        profiles, _fit_kmeans(profiles, num_clusters), num_clusters
    )
    sorted_clusters = sorted(
        means, key=lambda cluster: (sum(means[cluster]), means[cluster])
    )
    cluster_id = (
        F.array_position(
            F.lit(sorted_clusters or [0]), _nearest_centre(centres)["cluster"]
        )
        - 1
    )
    cluster_mean = _centres_literal(
        [means[cluster] for cluster in sorted_clusters] or centres
    )[F.col("cluster_id")]
    return profiles.withColumn("cluster_id", cluster_id.cast("int")).select(
        F.col("id").alias("sensor_id"),
        (_array_sum(F.col("vector")) / SLOTS_PER_DAY).alias("mean_co2"),
        "cluster_id",
        _euclidean_distance(cluster_mean).alias("distance"),
    )


def _fit_kmeans(profiles: DataFrame, num_clusters: int) -> Centroids:
    count = profiles.count()
    if not count:
        return [[0.0] * SLOTS_PER_DAY]
    # Seeded initialization is only reproducible with deterministic partitioning and row order.
    partitioned_df = profiles.repartition(
        2 + count // SENSORS_PER_TASK, "id"
    ).sortWithinPartitions("id")
    features_df = partitioned_df.select(array_to_vector("vector").alias("features"))
    # The default solver fails when there are fewer distinct profiles than clusters.
    model = KMeans(k=num_clusters, seed=SEED, maxIter=100, solver="row").fit(
        features_df
    )
    return [centre.tolist() for centre in model.clusterCenters()]


def _fill_empty_clusters(
    profiles: DataFrame, centres: Centroids, num_clusters: int
) -> tuple[Centroids, dict[int, list[float]]]:
    """Reseed empty clusters where possible and return the centres and per-cluster means.

    K-means can leave a cluster empty. It is reseeded with the profile farthest from its centre.
    """
    vector = F.col("vector")
    while True:
        cluster_stats = (
            profiles.select(vector, _nearest_centre(centres).alias("nearest"))
            .groupBy("nearest.cluster")
            .agg(
                # Round to nine decimals because summation order varies between runs.
                F.array(
                    *(F.round(F.avg(vector[slot]), 9) for slot in range(SLOTS_PER_DAY))
                ).alias("mean"),
                F.max(F.struct("nearest.distance", vector)).alias("farthest"),
                (F.min(vector) != F.max(vector)).alias("mixed"),
            )
            .collect()
        )
        means = {row.cluster: row.mean for row in sorted(cluster_stats)}
        seed_candidates = [row.farthest for row in cluster_stats if row.mixed]
        if len(means) == num_clusters or not seed_candidates:
            return centres, means
        centres = [*means.values(), max(seed_candidates).vector]


def _nearest_centre(centres: Centroids) -> Column:
    return F.array_min(
        F.transform(
            _centres_literal(centres),
            lambda centre, i: build_struct(
                distance=_euclidean_distance(centre), cluster=i
            ),
        )
    )


def _centres_literal(centres: Centroids) -> Column:
    return F.array(*(F.lit(list(centre)) for centre in centres))


def _euclidean_distance(centre: Column) -> Column:
    return F.sqrt(
        _array_sum(F.zip_with("vector", centre, lambda x, y: F.pow(x - y, 2)))
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
