"""K-means queries for hyperparameter tuning and for clustering other feature vectors."""

from pyspark.sql import DataFrame, SparkSession

from diurnal.operators import tuning, variants
from diurnal.operators.kmeans import DEFAULT_OPTIONS, KMeansOptions, fit_grouped_kmeans
from diurnal.operators.profiles import build_profiles
from diurnal.queries.tables import Tables
from diurnal.scratch import materialize, new_scratch_path
from diurnal.sources.centroids import save_centroids
from diurnal.sources.feed import extract_feed_observations


def cluster_feed_zero_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the feed's stations per month, filling missing sections with 0."""
    return variants.cluster_zero_filled(
        build_profiles(
            extract_feed_observations(Tables(spark, data_dir).read("obs_feed"))
        )
    )


def kmeans_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means for each month until it converges, for at most 25 steps."""
    return tuning.cluster_until_converged(
        Tables(spark, data_dir).complete_profiles(), KMeansOptions(passes=26)
    )


def kmeans_pass_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cost and convergence metrics for each of the nine steps of a ten-pass run."""
    return tuning.compute_pass_history(
        Tables(spark, data_dir).complete_profiles(), KMeansOptions(passes=10)
    )


def kmeans_choose_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each month's cost and cluster size balance for k from 2 to 8."""
    return tuning.compare_cluster_counts(
        Tables(spark, data_dir).complete_profiles(), counts=range(2, 9)
    )


def kmeans_best_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's lowest-cost clustering out of five restarts, and save its centroids to a store."""
    best_clusters_df = materialize(
        tuning.select_best_restart(
            Tables(spark, data_dir).complete_profiles(), seeds=range(42, 47)
        )
    )
    save_centroids(
        best_clusters_df, new_scratch_path(spark, "centroids"), DEFAULT_OPTIONS.passes
    )
    return best_clusters_df


def kmeans_start_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise adjusted Rand index between each month's clusterings from three random seeds."""
    return tuning.compute_seed_agreement(
        Tables(spark, data_dir).complete_profiles(), seeds=(42, 43, 44)
    )


def kmeans_standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each month's profiles on standardized features."""
    return variants.cluster_standardized(Tables(spark, data_dir).complete_profiles())


def annual_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations into climate types by their annual profiles."""
    return variants.cluster_annual_profiles(Tables(spark, data_dir).complete_profiles())


def day_type_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each month's daily profiles into three day types."""
    return variants.cluster_days(Tables(spark, data_dir).observations())


def grouped_kmeans_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means on 64-dimensional embeddings, fitting one model per label."""
    labelled_df = Tables(spark, data_dir).read("embeddings").where("label IS NOT NULL")
    vectors_df = variants.with_float_vector(labelled_df, "embedding", width=64)
    clustering = fit_grouped_kmeans(
        vectors_df, groups=["label"], identity=["label", "vec_id"]
    )
    return clustering.assignments.select("vec_id", "label", "cluster_id", "distance")


def divisive_cluster_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each profile's path in its month's three-level bisecting k-means tree."""
    return variants.build_bisecting_tree(
        Tables(spark, data_dir).complete_profiles(), levels=3
    )
