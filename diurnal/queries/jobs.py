"""Queries that run the batch jobs end to end and read back their output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set

from diurnal.functions.times import year_month
from diurnal.operators.climate import compute_yearly_summaries
from diurnal.operators.kmeans import KMeansOptions
from diurnal.operators.profiles import compute_section_totals
from diurnal.operators.totals import compute_measure_totals
from diurnal.plans import imports, pleasant, stages
from diurnal.plans.maintained import (
    Assignments,
    HourlyReadings,
    PeriodObservations,
    SectionTotals,
)
from diurnal.queries.tables import FIRST_YEAR, MILD_CRITERIA, Tables
from diurnal.scratch import materialize_with_metrics, new_scratch_path
from diurnal.sources.centroids import save_centroids
from diurnal.sources.feed import extract_feed_observations
from diurnal.sources.stage_tables import (
    CLUSTERS,
    PROFILES,
    SECTION_MEANS,
    read_stage_table,
)
from diurnal.streaming.replay import split_by_arrival
from diurnal.weather import SECTION_KEY

# The archive runs through 2020. From this timestamp on, the feed is the only source of readings.
FEED_CUTOVER_TIMESTAMP = "TIMESTAMP_NTZ '2021-01-01 00:00:00'"


def station_clusters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all three stages on raw lines to group each month's stations into three clusters by daily pattern."""
    report_path = stages.run_station_clusters(
        spark, Tables(spark, data_dir).export_lines(), new_scratch_path(spark, "run")
    )
    return read_stage_table(spark, report_path, CLUSTERS).drop("line")


def section_means_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stage 1 on the archive and return the section means with their serialized lines."""
    means_path = stages.run_section_means(
        spark, Tables(spark, data_dir).export_lines(), new_scratch_path(spark, "run")
    )
    return read_stage_table(spark, means_path, SECTION_MEANS).withColumnRenamed(
        "line", "stage_line"
    )


def monthly_profiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stage 2 on the section records and return the profiles with their serialized lines."""
    means_path = Tables(spark, data_dir).export_records("section_records")
    profiles_path = stages.run_monthly_profiles(
        spark, means_path, new_scratch_path(spark, "run")
    )
    return read_stage_table(spark, profiles_path, PROFILES).withColumnRenamed(
        "line", "stage_line"
    )


def cluster_profiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stage 3 on the profile records and return the clusters with their report lines."""
    profiles_path = Tables(spark, data_dir).export_records("profile_records")
    report_path = stages.run_clustering(
        spark, profiles_path, new_scratch_path(spark, "run")
    )
    return (
        read_stage_table(spark, report_path, CLUSTERS)
        .drop("stations")
        .withColumnRenamed("line", "report_line")
    )


def seeding_pass_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a single pass with bucket initialization and return each bucket's size and seed profile."""
    profiles_path = Tables(spark, data_dir).export_records("profile_records")
    return stages.run_seeding_pass(
        spark,
        profiles_path,
        new_scratch_path(spark, "run"),
        KMeansOptions(passes=1, init="bucket"),
    )


def clustering_pass_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one pass starting from the centroid files and return the updated store with each centroid's shift."""
    tables = Tables(spark, data_dir)
    prefix = new_scratch_path(spark, "run")
    save_centroids(tables.centroids(), stages.get_centroids_path(prefix))
    return stages.run_clustering_pass(
        spark, tables.export_records("profile_records"), prefix
    )


def resume_clustering_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume a ten-pass run from the centroid files after pass 4, interrupt it once, and return final assignments."""
    tables = Tables(spark, data_dir)
    prefix = new_scratch_path(spark, "run")
    save_centroids(
        tables.centroids(), stages.get_centroids_path(prefix), finished_pass=4
    )
    profiles_path = tables.export_records("profile_records")
    stages.resume_clustering(spark, profiles_path, prefix, passes=10, stop_after=7)
    stages.resume_clustering(spark, profiles_path, prefix, passes=10)
    return spark.read.parquet(stages.get_assignments_path(prefix))


def pleasant_stations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station-months whose five-year means meet `MILD_CRITERIA`."""
    table_path = new_scratch_path(spark, "pleasant")
    pleasant.run_pleasant_stations(
        spark,
        Tables(spark, data_dir).export_lines(),
        table_path,
        FIRST_YEAR,
        MILD_CRITERIA,
    )
    return spark.read.parquet(table_path)


def pleasant_clusters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the stations that meet `MILD_CRITERIA` in each month."""
    lines_path = Tables(spark, data_dir).export_lines()
    report_path = pleasant.run_pleasant_clusters(
        spark, lines_path, new_scratch_path(spark, "run"), FIRST_YEAR, MILD_CRITERIA
    )
    return read_stage_table(spark, report_path, CLUSTERS, "parquet")


def ingest_observations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the archive into a typed table, quarantining invalid lines."""
    lines_path = Tables(spark, data_dir).export_lines()
    output_dir = new_scratch_path(spark, "ingest")
    imports.ingest_observations(
        spark, lines_path, f"{output_dir}/table", f"{output_dir}/quarantine"
    )
    return imports.read_observations(spark, f"{output_dir}/table")


def import_profile_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the profile records into a typed table and return each record's import status."""
    records_path = Tables(spark, data_dir).export_records("profile_records")
    output_dir = new_scratch_path(spark, "import")
    status_df = imports.import_profiles(
        spark, records_path, f"{output_dir}/table", f"{output_dir}/quarantine"
    )
    return status_df.withColumnRenamed("key", "profile_key")


def import_centroid_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the centroid files into a store and return each file's import status, including missing files."""
    return imports.import_centroids(
        Tables(spark, data_dir).read("centroid_files"),
        new_scratch_path(spark, "centroids"),
    )


def assign_archive_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest and second-nearest stored centroid for each station-month in the archive."""
    tables = Tables(spark, data_dir)
    assignments = Assignments(
        spark, new_scratch_path(spark, "assignments"), tables.model()
    )
    assignments.load(compute_section_totals(tables.observations()))
    return assignments.table.read().drop("old_cluster_id")


def merge_section_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge the feed into the archive's section totals, one batch per arrival month."""
    tables = Tables(spark, data_dir)
    totals = SectionTotals(spark, new_scratch_path(spark, "totals"))
    totals.load(tables.observations())
    readings_df = _read_feed_after_cutover(tables).withColumn(
        "arrival", year_month(col("received_at"))
    )
    batch_totals_df, metrics = materialize_with_metrics(
        compute_measure_totals(readings_df, ("arrival", *SECTION_KEY)),
        arrivals=collect_set("arrival"),
    )
    for arrival_month in sorted(metrics["arrivals"]):
        totals.add(
            f"feed-{arrival_month}",
            batch_totals_df.where(col("arrival") == arrival_month),
        )
    return totals.table.read()


def upsert_hourly_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archive, upsert the feed in batches, and return the latest reading for each station and hour."""
    tables = Tables(spark, data_dir)
    readings = HourlyReadings(spark, new_scratch_path(spark, "hourly"))
    readings.load(tables.observations())
    for batch_df in split_by_arrival(tables.read("obs_feed"), n_deliveries=3):
        readings.upsert(batch_df)
    return readings.table.read().drop("received_at")


def roll_period_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll a five-year table forward by one year and return its yearly summaries."""
    observations_df = Tables(spark, data_dir).observations()
    period = PeriodObservations(spark, new_scratch_path(spark, "period"))
    period.move_to(FIRST_YEAR, observations_df)
    period.move_to(FIRST_YEAR + 1, observations_df)
    return compute_yearly_summaries(period.table.read())


def refresh_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh assignments to the stored clusters with the feed's readings and report which station-months moved."""
    tables = Tables(spark, data_dir)
    output_dir = new_scratch_path(spark, "refresh")
    totals = SectionTotals(spark, f"{output_dir}/totals")
    assignments = Assignments(spark, f"{output_dir}/assignments", tables.model())
    totals.load(tables.observations())
    assignments.load(totals.table.read())
    return assignments.refresh(totals, "feed", _read_feed_after_cutover(tables))


def _read_feed_after_cutover(tables: Tables) -> DataFrame:
    return extract_feed_observations(
        tables.read("obs_feed").where(f"observed_at >= {FEED_CUTOVER_TIMESTAMP}")
    )
