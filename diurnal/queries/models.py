"""Machine learning queries. Results are evaluated by goodness of fit, so they have no SQL reference queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import md5

from diurnal.learning.dew_point import estimate_dew_points
from diurnal.learning.mixture import fit_mixtures
from diurnal.learning.projection import principal_components
from diurnal.learning.rules import learn_rules
from diurnal.learning.sampling import cluster_on_sample
from diurnal.learning.sections import impute_missing_sections, estimate_sections
from diurnal.operators.kmeans import KMeansOptions, fit_grouped_kmeans
from diurnal.queries.tables import Tables
from diurnal.scratch import new_scratch_path, spill
from diurnal.weather import PROFILE_KEY


def sampled_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit monthly centroids on a sample, then compute cluster sizes and costs over all profiles."""
    return cluster_on_sample(
        Tables(spark, data_dir).complete_profiles(), KMeansOptions(passes=6)
    )


def mixture_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a three-component mixture per month and write each profile's membership probabilities to a table."""
    mixture_fit = fit_mixtures(Tables(spark, data_dir).complete_profiles())
    mixture_fit.memberships.write.parquet(new_scratch_path(spark, "memberships"))
    return mixture_fit.components


def profile_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top three principal components and write the projected profiles to a table."""
    projection = principal_components(Tables(spark, data_dir).complete_profiles())
    projection.coordinates.write.parquet(new_scratch_path(spark, "coordinates"))
    return projection.directions


def learn_cluster_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn up to eight threshold rules per month that explain the stored clusters."""
    return learn_rules(Tables(spark, data_dir).assignments())


def learn_dew_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict dew points for lines where the value is missing, and for all lines from 2020 onward as a test set."""
    observations_df = spill(
        Tables(spark, data_dir).observations().drop("source_file", "hour", "wind_speed")
    )
    predictions_df = estimate_dew_points(observations_df, test_from_year=2020)
    return predictions_df.select(
        "line_id", "station_id", "dew_point", "predicted_dew_point"
    )


def learn_absent_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict sections for profiles missing exactly one, and for a held-out 25% of stations as a test set."""
    return estimate_sections(
        Tables(spark, data_dir).profiles(), held_out=md5("station_id") < "4"
    )


def cluster_completed_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute profiles that are missing one section, cluster them with the complete ones, and return assignments."""
    clustering = fit_grouped_kmeans(
        impute_missing_sections(Tables(spark, data_dir).profiles()),
        keep=["is_estimated"],
    )
    return clustering.assignments.select(
        *PROFILE_KEY, "is_estimated", "cluster_id", "distance"
    )
