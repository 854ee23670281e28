"""Grouped k-means variants: standardized, annual and daily profiles, and bisecting k-means."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    forall,
    get,
    lit,
    size,
    transform,
    when,
)

from diurnal.functions.exact import float_to_units, floor_div, to_units
from diurnal.functions.vectors import from_vector
from diurnal.lookup import Lookup
from diurnal.operators.kmeans import (
    DEFAULT_OPTIONS,
    KMeansOptions,
    fit_grouped_kmeans,
    update_centroids,
)
from diurnal.operators.moments import collect_by_feature, compute_feature_moments
from diurnal.operators.points import Points
from diurnal.operators.profiles import (
    build_annual_profiles,
    build_profiles,
    resolve_incomplete,
)
from diurnal.weather import MONTH_KEY, PROFILE_KEY, PROFILE_WIDTH

# Values of this magnitude or more are treated as invalid: a 32-bit float has no fractional precision at that size.
MAX_FLOAT_FEATURE = 1e7


def cluster_zero_filled(
    profiles: DataFrame, options: KMeansOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Cluster all profiles, filling missing sections with 0.

    Returns one row per non-empty cluster: `n_stations`, how many are incomplete (`n_incomplete`), and `centroid`.
    """
    clustering = fit_grouped_kmeans(
        resolve_incomplete(profiles, "zero"), options, keep=["is_complete"]
    )
    by_cluster = clustering.assignments.groupBy("month", "cluster_id")
    counts = by_cluster.agg(
        count("*").alias("n_stations"),
        count_if(~col("is_complete")).alias("n_incomplete"),
    )
    return clustering.centroids.with_centroid(counts)


def standardize(points: DataFrame, group_cols: Sequence[str] = MONTH_KEY) -> DataFrame:
    """Scale each feature of `vector` to zero mean and unit variance within its group, keeping the input as `original`.

    The mean, standard deviation and result are floored to four decimal places. Constant features become 0.
    """
    feature_stats = (
        compute_feature_moments(points, group_cols)
        .groupBy(*group_cols)
        .agg(
            collect_by_feature("floored_mean").alias("_means"),
            collect_by_feature("floored_deviation").alias("_deviations"),
        )
    )

    def to_z_score(value: Column, index: Column) -> Column:
        stddev = get("_deviations", index)
        centered = to_units(value - get("_means", index))
        return when(stddev > 0, floor_div(centered, stddev)).otherwise(0)

    points_with_stats = Lookup.of(feature_stats, group_cols).attach(
        points.withColumnRenamed("vector", "original")
    )
    return points_with_stats.withColumn(
        "vector", transform("original", to_z_score)
    ).drop("_means", "_deviations")


def cluster_standardized(
    profiles: DataFrame, options: KMeansOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Cluster complete profiles on standardized features, so that wind and temperature have equal weight.

    Returns one row per non-empty cluster: `n_stations`, `scaled_centroid`, and the unscaled mean as `centroid`.
    """
    points = Points.of_profiles(profiles).frame
    clustering = fit_grouped_kmeans(standardize(points), options, keep=["original"])
    unscaled_centroids = update_centroids(
        clustering.assignments.withColumn("vector", col("original"))
    )
    return clustering.centroids.with_centroid(unscaled_centroids).select(
        "month",
        "cluster_id",
        col("n_members").alias("n_stations"),
        col("centroid").alias("scaled_centroid"),
        from_vector("vector").alias("centroid"),
    )


def cluster_annual_profiles(
    profiles: DataFrame, options: KMeansOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Fit one model to the stations with a complete profile for every month. Returns `station_id, cluster_id, distance`."""
    annual_profiles = build_annual_profiles(profiles).withColumn("network", lit(0))
    clustering = fit_grouped_kmeans(
        annual_profiles, options, groups=["network"], identity=["station_id"]
    )
    return clustering.assignments.select("station_id", "cluster_id", "distance")


def cluster_days(
    observations: DataFrame, options: KMeansOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Cluster the station-days that have all twelve means to find each month's typical daily patterns.

    Returns one row per non-empty cluster: `n_days`, the distinct station count `n_stations`, and `centroid`.
    """
    daily_profiles = build_profiles(
        observations.where("obs_date IS NOT NULL"),
        ("month", "obs_date", "station_id"),
        "null",
    )
    complete_days = daily_profiles.where(
        size(array_compact("features")) == PROFILE_WIDTH
    )
    clustering = fit_grouped_kmeans(
        complete_days, options, identity=["obs_date", "station_id"]
    )
    by_cluster = clustering.assignments.groupBy("month", "cluster_id")
    counts = by_cluster.agg(
        count("*").alias("n_days"), count_distinct("station_id").alias("n_stations")
    )
    return clustering.centroids.with_centroid(counts)


def with_float_vector(df: DataFrame, column: str, width: int) -> DataFrame:
    """Add a float array as a fixed-point `vector`, dropping rows without exactly `width` finite, in-range values."""
    is_valid = (size(column) == width) & forall(
        column, lambda value: F.abs(value) < MAX_FLOAT_FEATURE
    )
    return df.where(is_valid).withColumn("vector", transform(column, float_to_units))


def build_bisecting_tree(
    profiles: DataFrame, levels: int, options: KMeansOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Bisect each month's complete profiles to a depth of `levels`, splitting all nodes of a level in one run.

    Returns one row per profile: its `tree_path` (one digit per level) and the `leaf_size` of that path in its month.
    """
    group_cols = ("month", "tree_path")
    assignments = profiles.withColumn("tree_path", lit(""))
    for _ in range(levels):
        bisection = fit_grouped_kmeans(assignments, replace(options, k=2), group_cols)
        assignments = bisection.centroids.with_cluster(bisection.assignments).select(
            *PROFILE_KEY,
            "vector",
            concat("tree_path", col("cluster_id").cast("string")).alias("tree_path"),
            col("cluster.n_members").alias("leaf_size"),
        )
    return assignments.select(*PROFILE_KEY, "tree_path", "leaf_size")
