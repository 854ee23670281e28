"""The search for pleasant stations over five years, from raw lines to stored results."""

from pyspark.sql import SparkSession

from diurnal.operators.climate import compute_monthly_climate
from diurnal.operators.kmeans import DEFAULT_OPTIONS, KMeansOptions
from diurnal.operators.observations import select_period
from diurnal.operators.pleasant import (
    Comfort,
    cluster_pleasant_stations,
    filter_pleasant_stations,
)
from diurnal.plans.stages import get_centroids_path, write_clusters
from diurnal.sources.centroids import save_centroids
from diurnal.sources.lines import parse_valid_observations, scan_lines
from diurnal.weather import PROFILE_KEY


def run_pleasant_stations(
    spark: SparkSession,
    lines_path: str,
    table_path: str,
    first_year: int,
    criteria: Comfort,
) -> None:
    """Overwrite a Parquet table with the pleasant station-months and their counts and means."""
    observations = select_period(
        parse_valid_observations(scan_lines(spark, lines_path)), first_year
    )
    filter_pleasant_stations(
        compute_monthly_climate(observations, PROFILE_KEY), criteria
    ).write.mode("overwrite").parquet(table_path)


def run_pleasant_clusters(
    spark: SparkSession,
    lines_path: str,
    output_prefix: str,
    first_year: int,
    criteria: Comfort,
    options: KMeansOptions = DEFAULT_OPTIONS,
) -> str:
    """Cluster the pleasant stations and replace the outputs of stage 3 under a prefix. Returns the report's path.

    The report is Parquet, so that stations of any id can take part.
    """
    clustering = cluster_pleasant_stations(
        parse_valid_observations(scan_lines(spark, lines_path)),
        criteria,
        first_year,
        options,
    )
    report_path = write_clusters(clustering, output_prefix, "parquet")
    save_centroids(
        clustering.centroids.table(), get_centroids_path(output_prefix), options.passes
    )
    return report_path
