"""Similarity search queries for stations with similar daily patterns."""

from pyspark.sql import DataFrame, SparkSession

from diurnal.neighbours.density import density_groups
from diurnal.neighbours.search import (
    APPROXIMATE_PROBE,
    find_close_pairs,
    find_nearest_neighbours,
)
from diurnal.queries.tables import Tables


def nearest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each station-month by profile distance."""
    return find_nearest_neighbours(Tables(spark, data_dir).complete_profiles(), k=5)


def approx_nearest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours of each station-month, using a narrower search with high recall."""
    return find_nearest_neighbours(
        Tables(spark, data_dir).complete_profiles(), k=5, probe=APPROXIMATE_PROBE
    )


def close_station_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find station pairs whose profiles are within a distance of 2 in at least one month."""
    return find_close_pairs(Tables(spark, data_dir).complete_profiles(), radius=2)


def density_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each month's stations with DBSCAN. A core point has at least three neighbours within a radius of 3."""
    return density_groups(
        Tables(spark, data_dir).complete_profiles(), radius=3, min_neighbours=3
    )
