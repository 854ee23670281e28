"""Queries that score station profiles against the stored centroids without fitting a model."""

from pyspark.sql import DataFrame, SparkSession

from diurnal.operators import cluster_analysis
from diurnal.operators.assignment import assign_nearest, rank_candidate_centroids
from diurnal.operators.observations import filter_valid_dates
from diurnal.operators.profiles import build_profiles, resolve_incomplete
from diurnal.queries.tables import Tables
from diurnal.weather import MEASURES, PROFILE_KEY


def centroid_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance from each profile to every centroid for its month."""
    tables = Tables(spark, data_dir)
    candidates = rank_candidate_centroids(tables.complete_profiles(), tables.model())
    return candidates.select(*PROFILE_KEY, "cluster_id", "distance", "distance_rank")


def year_round_companions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of stations that share a cluster in every month."""
    return cluster_analysis.find_year_round_groups(
        Tables(spark, data_dir).assignments()
    )


def cluster_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count station transitions between clusters in consecutive months."""
    return cluster_analysis.compute_monthly_transitions(
        Tables(spark, data_dir).assignments()
    )


def cluster_feature_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, max, mean and standard deviation of each feature per cluster."""
    return cluster_analysis.compute_feature_stats(Tables(spark, data_dir).assignments())


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean silhouette score of each cluster within its month."""
    return cluster_analysis.compute_silhouette_scores(
        Tables(spark, data_dir).assignments()
    )


def cluster_extreme_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's five nearest and five farthest stations by distance to the centroid."""
    return cluster_analysis.find_extreme_members(
        Tables(spark, data_dir).assignments(), n=5
    )


def assign_incomplete_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each incomplete profile to its nearest centroid using only the available sections."""
    tables = Tables(spark, data_dir)
    assignments = assign_nearest(
        tables.profiles().where("NOT is_complete"), tables.model()
    )
    n_sections_expr = (
        f"int(size(array_compact(features)) / {len(MEASURES)}) AS n_sections"
    )
    return assignments.selectExpr(
        *PROFILE_KEY, n_sections_expr, "cluster_id", "distance"
    )


def cluster_changes_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find station-months whose cluster assignment changed since the previous available year."""
    tables = Tables(spark, data_dir)
    yearly_profiles = resolve_incomplete(
        build_profiles(
            filter_valid_dates(tables.observations()), (*PROFILE_KEY, "year")
        )
    )
    return cluster_analysis.find_yearly_cluster_changes(
        assign_nearest(yearly_profiles, tables.model())
    )
