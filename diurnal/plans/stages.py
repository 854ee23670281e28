"""Three-stage clustering pipeline, run end to end or one stage at a time. All outputs share a path prefix.

    PREFIX_Stage1            mean temperature, dew point and wind speed per station, month and section
    PREFIX_Stage2            one profile per month and station
    PREFIX_Stage3            clusters from the last pass, with size, centroid and members
    PREFIX_StageN_SetAside   input records quarantined by stage 2 or 3
    PREFIX_Centroids         latest centroid for each month and cluster
    PREFIX_Assignments       each profile's cluster and distance in the last pass, as Parquet

Each run overwrites the outputs of the previous run.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from diurnal.operators.assignment import Centroids
from diurnal.operators.kmeans import (
    DEFAULT_OPTIONS,
    ClusteringResult,
    KMeansOptions,
    run_kmeans_step,
    iter_kmeans_steps,
    refine_clustering,
    select_initial_centroids,
    start,
    initialize_clustering,
)
from diurnal.operators.points import Points
from diurnal.operators.profiles import build_monthly_profiles, compute_section_means
from diurnal.operators.report import build_cluster_report
from diurnal.scratch import cached, materialize
from diurnal.sources.centroids import (
    PASS_METADATA_KEY,
    get_centroid_store,
    get_last_finished_pass,
    load_centroids,
    save_centroids,
)
from diurnal.sources.lines import parse_valid_observations, scan_lines
from diurnal.sources.records import filter_encodable_stations
from diurnal.sources.stage_tables import (
    CLUSTERS,
    PROFILES,
    SECTION_MEANS,
    FileFormat,
    Stage,
    scan_records,
    write_stage_table,
)
from diurnal.weather import PROFILE_KEY

# Centroids are checkpointed at the start of a run and then at this interval, so an interrupted run can resume.
SAVE_INTERVAL_PASSES = 5


class StageFailed(RuntimeError):
    """Raised when a pipeline stage fails. Downstream stages are not run."""

    def __init__(self, stage: Stage, cause: Exception) -> None:
        super().__init__(f"stage {stage.number} ({stage.title}) failed: {cause}")
        self.stage = stage


def get_centroids_path(prefix: str) -> str:
    """Return the path of the centroid store for an output prefix."""
    return f"{prefix}_Centroids"


def get_assignments_path(prefix: str) -> str:
    """Return the path where stage 3 writes `month, station_id, cluster_id, distance` as Parquet."""
    return f"{prefix}_Assignments"


def run_station_clusters(
    spark: SparkSession,
    lines_path: str,
    prefix: str,
    options: KMeansOptions = DEFAULT_OPTIONS,
) -> str:
    """Run all three stages on raw lines to cluster stations by daily pattern, and return the report path."""
    with _wrap_stage_errors(SECTION_MEANS):
        means_path = run_section_means(spark, lines_path, prefix)
    with _wrap_stage_errors(PROFILES):
        profiles_path = run_monthly_profiles(spark, means_path, prefix)
    with _wrap_stage_errors(CLUSTERS):
        return run_clustering(spark, profiles_path, prefix, options)


def run_section_means(spark: SparkSession, lines_path: str, prefix: str) -> str:
    """Run stage 1, dropping invalid lines and stations whose ID cannot be encoded in the text format."""
    means_df = compute_section_means(
        parse_valid_observations(scan_lines(spark, lines_path))
    )
    return write_stage_table(filter_encodable_stations(means_df), prefix, SECTION_MEANS)


def run_monthly_profiles(spark: SparkSession, means_path: str, prefix: str) -> str:
    """Run stage 2 on a directory of section means in text format."""
    with _read_with_quarantine(
        spark, means_path, SECTION_MEANS, "ok", PROFILES.folder(prefix)
    ) as means_df:
        return write_stage_table(build_monthly_profiles(means_df), prefix, PROFILES)


def run_clustering(
    spark: SparkSession,
    profiles_path: str,
    prefix: str,
    options: KMeansOptions = DEFAULT_OPTIONS,
) -> str:
    """Run stage 3 on a directory of profiles in text format. Incomplete profiles are quarantined."""
    points = load_points(spark, profiles_path, prefix)
    clustering = start(points, options)
    for finished_pass in range(1, options.passes, SAVE_INTERVAL_PASSES):
        save_centroids(
            clustering.centroids.table(), get_centroids_path(prefix), finished_pass
        )
        clustering = refine_clustering(
            points,
            clustering,
            min(SAVE_INTERVAL_PASSES, options.passes - finished_pass),
        )
    return _publish(clustering, prefix, options.passes)


def run_seeding_pass(
    spark: SparkSession,
    profiles_path: str,
    prefix: str,
    options: KMeansOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Initialize stage 3 only: save the seeds as centroids, report each as a singleton cluster, and return them."""
    points = load_points(spark, profiles_path, prefix)
    seeds_df = materialize(select_initial_centroids(points.frame, options))
    clustering = initialize_clustering(seeds_df, points.groups)
    _publish(clustering, prefix, finished_pass=1)
    return clustering.centroids.with_centroid(seeds_df).drop("draw", "vector")


def run_clustering_pass(
    spark: SparkSession, profiles_path: str, prefix: str
) -> DataFrame:
    """Run one more pass of stage 3, starting from the stored centroids.

    Returns the updated centroid store, with each cluster's `n_stations` and the distance its centroid moved as
    `shift`. The store is updated last and atomically, so a failed pass leaves it unchanged.
    """
    centroids_path = get_centroids_path(prefix)
    centroids = Centroids.from_table(load_centroids(spark, centroids_path))
    clustering = run_kmeans_step(load_points(spark, profiles_path, prefix), centroids)
    write_clusters(clustering, prefix)

    store = get_centroid_store(spark, centroids_path)
    key_cols = ["month", "cluster_id"]
    store.upsert(
        clustering.centroids.occupied(),
        key_cols,
        {PASS_METADATA_KEY: get_last_finished_pass(spark, centroids_path) + 1},
    )
    stats_df = (
        clustering.centroids.table()
        .drop("centroid")
        .withColumnRenamed("n_members", "n_stations")
    )
    return (
        store.read()
        .join(stats_df, key_cols)
        .select(*key_cols, "n_stations", "centroid", "shift")
    )


def resume_clustering(
    spark: SparkSession,
    profiles_path: str,
    prefix: str,
    passes: int,
    stop_after: int | None = None,
) -> bool:
    """Resume a run of `passes` total passes from its stored centroids, checkpointing them after every pass.

    The final pass writes the report and assignments before it is marked as finished, so the job can safely be killed
    and restarted at any point. `stop_after` stops it early after that pass. Returns whether the run is complete.
    """
    centroids_path = get_centroids_path(prefix)
    finished_pass = get_last_finished_pass(spark, centroids_path)
    n_steps = (
        passes if stop_after is None else min(passes, stop_after)
    ) - finished_pass
    if n_steps <= 0:
        return finished_pass >= passes

    points = load_points(spark, profiles_path, prefix)
    centroids = Centroids.from_table(load_centroids(spark, centroids_path))
    for pass_number, clustering in enumerate(
        iter_kmeans_steps(points, centroids, n_steps), start=finished_pass + 1
    ):
        if pass_number == passes:
            write_clusters(clustering, prefix)
        save_centroids(clustering.centroids.table(), centroids_path, pass_number)
    return finished_pass + n_steps == passes


def load_points(spark: SparkSession, profiles_path: str, prefix: str) -> Points:
    """Load the complete profiles from a directory of text files, parsing them once for reuse across passes."""
    with _read_with_quarantine(
        spark, profiles_path, PROFILES, "complete", CLUSTERS.folder(prefix)
    ) as profiles_df:
        return Points.of_profiles(profiles_df)


def write_clusters(
    clustering: ClusteringResult, prefix: str, file_format: FileFormat = "text"
) -> str:
    """Overwrite the assignments under `prefix`, then the report built from them, and return the report path."""
    assignments_df = clustering.assignments.select(
        *PROFILE_KEY, "cluster_id", "distance"
    )
    path = get_assignments_path(prefix)
    assignments_df.write.mode("overwrite").parquet(path)
    stored_df = assignments_df.sparkSession.read.schema(assignments_df.schema).parquet(
        path
    )
    return write_stage_table(
        build_cluster_report(replace(clustering, assignments=stored_df)),
        prefix,
        CLUSTERS,
        file_format,
    )


def _publish(clustering: ClusteringResult, prefix: str, finished_pass: int) -> str:
    report_path = write_clusters(clustering, prefix)
    save_centroids(
        clustering.centroids.table(), get_centroids_path(prefix), finished_pass
    )
    return report_path


@contextmanager
def _read_with_quarantine(
    spark: SparkSession,
    path: str,
    input_stage: Stage,
    valid_status: str,
    output_path: str,
) -> Iterator[DataFrame]:
    """Yield the records with `valid_status`. Quarantine the rest next to `output_path`, with their status and text."""
    is_valid = col("status") == valid_status
    decoded_df = input_stage.decode(scan_records(spark, path)).withColumn(
        "text", when(~is_valid, col("text"))
    )
    with cached(decoded_df):
        decoded_df.where(~is_valid).select("key", "text", "status").write.mode(
            "overwrite"
        ).parquet(f"{output_path}_SetAside")
        yield decoded_df.where(is_valid)


@contextmanager
def _wrap_stage_errors(stage: Stage) -> Iterator[None]:
    try:
        yield
    except Exception as error:
        raise StageFailed(stage, error) from error
