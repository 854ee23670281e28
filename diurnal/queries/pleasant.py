"""Queries that find the stations and months with pleasant weather."""

from pyspark.sql import DataFrame, SparkSession

from diurnal.operators import pleasant
from diurnal.operators.climate import compute_monthly_climate
from diurnal.queries.tables import FIRST_YEAR, MILD_CRITERIA, Tables
from diurnal.weather import MEAN_NAMES, PROFILE_KEY


def pleasant_by_criteria(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station-months that match each user's comfort criteria."""
    tables = Tables(spark, data_dir)
    matches_df = pleasant.match_criteria(
        compute_monthly_climate(tables.period()), tables.read("comfort_criteria")
    )
    return matches_df.select("criteria_id", *PROFILE_KEY, "criteria_name", *MEAN_NAMES)


def pleasant_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the years of the five-year period in which each station-month met `MILD_CRITERIA`."""
    return pleasant.pleasant_years(
        Tables(spark, data_dir).observations(), MILD_CRITERIA, FIRST_YEAR
    )


def pleasant_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's runs of consecutive months that meet `MILD_CRITERIA`."""
    return pleasant.find_seasons(
        pleasant.filter_pleasant_stations(
            compute_monthly_climate(Tables(spark, data_dir).period()), MILD_CRITERIA
        )
    )


def pleasant_sliding_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the station-months that meet `MILD_CRITERIA` in each five-year sliding window, flagging new matches."""
    return pleasant.find_pleasant_by_sliding_period(
        Tables(spark, data_dir).observations(), MILD_CRITERIA
    )


def top_pleasant_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten stations per month by the share of individual readings that meet `MILD_CRITERIA`."""
    return pleasant.rank_by_pleasant_share(
        Tables(spark, data_dir).period(), MILD_CRITERIA, n=10
    )


def cluster_pleasant_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of stations in each stored cluster that meet `MILD_CRITERIA`."""
    tables = Tables(spark, data_dir)
    return pleasant.compute_pleasant_share_by_cluster(
        tables.period(), MILD_CRITERIA, tables.model()
    )


def pleasant_clusters_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the stations that meet `MILD_CRITERIA`, separately for each of the period's 60 months."""
    observations_df = Tables(spark, data_dir).observations()
    return pleasant.cluster_pleasant_stations(
        observations_df, MILD_CRITERIA, FIRST_YEAR, by_year=True
    ).centroids.occupied()
