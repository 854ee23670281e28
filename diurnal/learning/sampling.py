"""Fit k-means on a small weighted sample of each month, then assign all of the month's profiles.

A uniform sample would miss the few outliers that can account for most of the cost. The sampling distribution is
therefore half uniform and half proportional to squared distance from the monthly mean (Bachem, Lucic and Krause,
"Scalable k-Means Clustering via Lightweight Coresets", 2018). The full table is scanned three times and never
shuffled, regardless of the number of iterations and restarts on the sample.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, floor, greatest, lit, pmod, xxhash64

from diurnal.functions.vectors import (
    approx_mean_vector,
    to_unscaled_cost,
    squared_distance,
)
from diurnal.lookup import Lookup
from diurnal.operators.assignment import Centroids, assign_nearest
from diurnal.operators.kmeans import DEFAULT_OPTIONS, KMeansOptions
from diurnal.operators.points import Points
from diurnal.operators.tuning import select_lowest_cost_run
from diurnal.weather import MONTH_KEY, PROFILE_KEY, PROFILE_WIDTH


def weighted_sample(points: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample about `size` points per month. Each point's `weight` is the inverse of its sampling probability."""
    variance = " + ".join(f"var_pop(vector[{i}])" for i in range(PROFILE_WIDTH))
    monthly_stats_df = points.groupBy("month").agg(
        count("*").alias("_n"),
        approx_mean_vector("vector", PROFILE_WIDTH).alias("_mean"),
        # Cast to single precision to drop the trailing digits, which depend on row order.
        expr(f"float({variance}) AS _variance"),
    )
    normalized_distance = squared_distance("vector", "_mean", PROFILE_WIDTH) / greatest(
        "_variance", lit(1)
    )
    weight = greatest(floor(2 * col("_n") / (1 + normalized_distance) / size), lit(1))
    weighted_df = (
        Lookup.of(monthly_stats_df, MONTH_KEY, demand="_n")
        .attach(points)
        .withColumn("weight", weight)
    )
    is_sampled = pmod(xxhash64(lit(seed), *PROFILE_KEY), "weight") == 0
    return weighted_df.where(is_sampled).select(*points.columns, "weight")


def cluster_on_sample(
    profiles: DataFrame,
    options: KMeansOptions = DEFAULT_OPTIONS,
    sample_size: int = 1000,
    restarts: int = 4,
) -> DataFrame:
    """Return one row per `centroid`, with the `n_stations` and `cost` of all complete profiles assigned to it.

    Each month gets `options.k` centroids, or one per distinct profile if it has fewer than that.
    """
    points = Points.of_profiles(profiles).frame
    sample = _deduplicate_points(weighted_sample(points, sample_size, options.seed))
    # A sample with too few distinct profiles may have missed a rare one, so use all rows for those months.
    undersampled_months = Lookup.of(
        sample.frame.groupBy("month").count().where(col("count") < options.k), MONTH_KEY
    )
    if not undersampled_months.is_empty:
        full_months_df = undersampled_months.attach(points, "left_semi").withColumn(
            "weight", lit(1)
        )
        sample = _deduplicate_points(
            undersampled_months.attach(sample.frame, "left_anti").unionByName(
                full_months_df
            )
        )

    best_run_df = select_lowest_cost_run(
        sample, range(options.seed, options.seed + restarts), options
    )
    centroids = Centroids.from_packed(
        best_run_df.select("month", "clusters"), MONTH_KEY
    )
    by_cluster = assign_nearest(points, centroids).groupBy("month", "cluster_id")
    stats_df = by_cluster.agg(
        count("*").alias("n_stations"),
        to_unscaled_cost(F.sum("squared_distance")).alias("cost"),
    )
    clusters_df = centroids.table().select("month", "cluster_id", "centroid")
    return clusters_df.join(stats_df, ["month", "cluster_id"], "left").fillna(
        0, ["n_stations", "cost"]
    )


def _deduplicate_points(weighted_df: DataFrame) -> Points:
    """Deduplicate profiles and sum their weights, so that no two clusters share an initial centroid."""
    deduplicated_df = weighted_df.groupBy("month", "vector").agg(
        F.min("station_id").alias("station_id"), F.sum("weight").alias("weight")
    )
    return Points.of(deduplicated_df, weight="weight")
