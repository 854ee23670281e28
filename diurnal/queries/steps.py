"""Standalone queries for each pipeline step, for inspecting intermediate results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from diurnal.functions import exact, vectors
from diurnal.operators import (
    assignment,
    climate,
    kmeans,
    observations,
    pleasant,
    profiles,
    report,
    totals,
)
from diurnal.operators.points import Points, with_vector
from diurnal.queries.tables import FIRST_YEAR, MILD_CRITERIA, Tables
from diurnal.scratch import new_scratch_path
from diurnal.sources import centroids, lines, stage_tables
from diurnal.sources.records import decode_section_means, filter_encodable_stations
from diurnal.sources.stage_tables import PROFILES, SECTION_MEANS
from diurnal.weather import MEASURE_NAMES, MEASURES, PROFILE_KEY, PROFILE_WIDTH

CENTROID_COLUMNS = ("month", "cluster_id", "centroid")


def scan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw archive lines from text files."""
    return lines.scan_lines(spark, Tables(spark, data_dir).export_lines()).select(
        "raw_line"
    )


def parse_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line into fields, with a reject reason for malformed lines."""
    return lines.parse_observations(Tables(spark, data_dir).read("obs_lines")).select(
        "line_id", *lines.PARSED_COLUMNS
    )


def drop_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed fields of valid lines, leaving missing-value sentinels in place."""
    return lines.drop_malformed(parse_observations(spark, data_dir))


def mask_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the measures of valid lines, replacing missing-value sentinels with null."""
    return observations.mask_missing(drop_malformed(spark, data_dir)).select(
        "line_id", *MEASURE_NAMES
    )


def with_day_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the day section of each valid line from its hour."""
    return observations.with_day_section(
        drop_malformed(spark, data_dir).select("line_id", "hour")
    )


def with_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the calendar month of each feed message from its observation time."""
    timestamps = (
        Tables(spark, data_dir).read("obs_feed").select("message_id", "observed_at")
    )
    return observations.with_month(timestamps, "observed_at")


def select_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter observations to the five-year period."""
    return Tables(spark, data_dir).period().drop("source_file")


def section_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sums and counts per station, month and section."""
    return profiles.compute_section_totals(Tables(spark, data_dir).observations())


def floored_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the all-time sum, count and floored mean of each measure per station."""
    station_totals = totals.compute_measure_totals(
        Tables(spark, data_dir).observations(), ["station_id"]
    )
    return station_totals.withColumns(
        {m.mean: exact.floored_mean(col(m.total), col(m.count)) for m in MEASURES}
    )


def section_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute means per station, month and section."""
    return profiles.compute_section_means(Tables(spark, data_dir).observations())


def monthly_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the valid section records into monthly profiles."""
    decoded = decode_section_means(Tables(spark, data_dir).records("section_records"))
    return profiles.build_monthly_profiles(
        stage_tables.select_valid_rows(decoded, SECTION_MEANS)
    )


def read_stage_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the section records from a directory of text files."""
    records_dir = Tables(spark, data_dir).export_records("section_records")
    return stage_tables.read_stage_table(spark, records_dir, SECTION_MEANS).drop("line")


def write_stage_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archive's profiles to a text stage table and read back the raw records."""
    profiles_df = profiles.build_monthly_profiles(
        filter_encodable_stations(section_means(spark, data_dir))
    )
    return stage_tables.scan_records(
        spark,
        stage_tables.write_stage_table(
            profiles_df, new_scratch_path(spark, "run"), PROFILES
        ),
    )


def save_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the initial centroids to a centroid store and read them back."""
    store_path = new_scratch_path(spark, "centroids")
    centroids.save_centroids(seed_centroids(spark, data_dir), store_path)
    return centroids.load_centroids(spark, store_path)


def load_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the initial centroids to one text file each, import them into a store and load the result."""
    text_dir = new_scratch_path(spark, "centroid-files")
    store_path = new_scratch_path(spark, "centroids")
    centroids.write_centroid_folder(seed_centroids(spark, data_dir), text_dir)
    centroids.save_centroids(
        centroids.decode_valid_centroids(
            centroids.scan_centroid_folder(spark, text_dir)
        ),
        store_path,
    )
    return centroids.load_centroids(spark, store_path)


def random_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each profile to a random bucket."""
    options = kmeans.DEFAULT_OPTIONS
    bucketed = kmeans.assign_random_buckets(
        Tables(spark, data_dir).complete_profiles(), options.k, options.seed
    )
    return bucketed.select(*PROFILE_KEY, "cluster_id")


def seed_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the station profiles used as each month's initial centroids."""
    initial_centroids = kmeans.select_initial_centroids(
        Tables(spark, data_dir).complete_profiles()
    )
    return initial_centroids.withColumnRenamed("features", "centroid").select(
        *CENTROID_COLUMNS, "station_id"
    )


def candidate_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each profile's candidate stored centroids by distance."""
    tables = Tables(spark, data_dir)
    candidates = assignment.rank_candidate_centroids(
        tables.complete_profiles(), tables.model()
    )
    return candidates.select(*PROFILE_KEY, "cluster_id", "distance_rank")


def euclidean_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Euclidean distance from each profile to the same station's profile for the previous available month."""
    points = with_vector(Tables(spark, data_dir).complete_profiles())
    lagged = points.withColumn(
        "earlier", expr("lag(vector) OVER (PARTITION BY station_id ORDER BY month)")
    )
    distance = vectors.euclidean_distance("vector", "earlier", PROFILE_WIDTH)
    return lagged.where("earlier IS NOT NULL").select(
        *PROFILE_KEY, distance.alias("distance")
    )


def assign_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each profile to its nearest stored centroid."""
    return (
        Tables(spark, data_dir)
        .assignments()
        .select(*PROFILE_KEY, "cluster_id", "distance")
    )


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the profiles assigned to each stored centroid."""
    return report.compute_cluster_sizes(Tables(spark, data_dir).assignments())


def cluster_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stations assigned to each stored centroid."""
    return report.collect_cluster_members(Tables(spark, data_dir).assignments())


def update_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each stored centroid as the mean of its members, omitting empty clusters."""
    updated_centroids = kmeans.update_centroids(Tables(spark, data_dir).assignments())
    return updated_centroids.withColumn(
        "centroid", vectors.from_vector("vector")
    ).select(*CENTROID_COLUMNS)


def carry_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored centroids after one update, leaving those of empty clusters unchanged."""
    tables = Tables(spark, data_dir)
    model = tables.model()
    updated_centroids = kmeans.update_centroids(
        assignment.assign_nearest(tables.complete_profiles(), model)
    )
    return (
        kmeans.merge_centroids(model, updated_centroids)
        .table()
        .select(*CENTROID_COLUMNS)
    )


def kmeans_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one k-means step from the default initialization and return the clusters with their centroid shifts."""
    points = Points.of_profiles(Tables(spark, data_dir).complete_profiles())
    return kmeans.run_kmeans_step(
        points, kmeans.start(points).centroids
    ).centroids.table()


def grouped_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each profile's cluster assignment after the default five k-means passes."""
    clustering = kmeans.fit_grouped_kmeans(Tables(spark, data_dir).complete_profiles())
    return clustering.assignments.select(*PROFILE_KEY, "cluster_id", "distance")


def cluster_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each cluster's size, centroid and members after one k-means step from the stored centroids."""
    tables = Tables(spark, data_dir)
    return report.build_cluster_report(
        kmeans.run_kmeans_step(
            Points.of_profiles(tables.complete_profiles()), tables.model()
        )
    )


def station_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline without intermediate stage files, so stations with unencodable IDs are included."""
    complete_profiles = profiles.resolve_incomplete(
        profiles.build_profiles(Tables(spark, data_dir).observations())
    )
    return report.build_cluster_report(kmeans.fit_grouped_kmeans(complete_profiles))


def pleasant_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station-months whose five-year means meet the mild weather criteria."""
    return pleasant.filter_pleasant_stations(
        climate.compute_monthly_climate(Tables(spark, data_dir).period(), PROFILE_KEY),
        MILD_CRITERIA,
    )


def pleasant_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each month's stations that meet the mild weather criteria, without writing any output."""
    return report.build_cluster_report(
        pleasant.cluster_pleasant_stations(
            Tables(spark, data_dir).observations(), MILD_CRITERIA, FIRST_YEAR
        )
    )
