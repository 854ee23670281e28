"""Reports that list each cluster with its size, centroid and member stations.

Each cluster is one row, so its members are collected in a single task. Spark limits a row to 2 GB, or about a hundred
million short ids. For larger clusters, use the assignments, which have one row per station.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import any_value, collect_list, count, sort_array

from diurnal.operators.kmeans import ClusteringResult
from diurnal.weather import MONTH_KEY


def compute_cluster_sizes(
    assignments: DataFrame, group_cols: Sequence[str] = MONTH_KEY
) -> DataFrame:
    """Return `n_stations` for each non-empty cluster."""
    return assignments.groupBy(*group_cols, "cluster_id").agg(
        count("*").alias("n_stations")
    )


def collect_cluster_members(
    assignments: DataFrame, group_cols: Sequence[str] = MONTH_KEY
) -> DataFrame:
    """Collect the `stations` of each non-empty cluster, sorted by code point."""
    return assignments.groupBy(*group_cols, "cluster_id").agg(
        _collect_sorted_stations()
    )


def build_cluster_report(clustering: ClusteringResult) -> DataFrame:
    """Return `n_stations`, `centroid` and `stations` for each non-empty cluster, sorted by group and cluster id.

    The narrow member rows are range-partitioned together with the centroids before aggregation, so each station list
    is built once and never shuffled.
    """
    cluster_key = (*clustering.centroids.groups, "cluster_id")
    members = clustering.assignments.select(*cluster_key, "station_id")
    combined = members.unionByName(
        clustering.centroids.occupied(), allowMissingColumns=True
    )
    cluster_aggs = (
        any_value(name, True).alias(name) for name in ("n_stations", "centroid")
    )
    return (
        combined.repartitionByRange(*cluster_key)
        .groupBy(*cluster_key)
        .agg(*cluster_aggs, _collect_sorted_stations())
        .sortWithinPartitions(*cluster_key)
    )


def _collect_sorted_stations() -> Column:
    return sort_array(collect_list("station_id")).alias("stations")
