"""Replay the stored tables through the streaming jobs in micro-batches, restarting the job before each batch."""

from pyspark.sql import DataFrame, SparkSession

from diurnal.operators.climate import build_baseline_lookup
from diurnal.queries.tables import MILD_CRITERIA, Tables
from diurnal.scratch import new_scratch_path
from diurnal.streaming.alerts import DepartureAlerts
from diurnal.streaming.centroids import OnlineCentroids
from diurnal.streaming.daily import DailySummaries
from diurnal.streaming.ingest import LineIngest
from diurnal.streaming.job import StreamJob
from diurnal.streaming.pleasant import LivePleasantStations, PleasantSpells
from diurnal.streaming.replay import replay, split_by_arrival, split_by_range
from diurnal.streaming.running import (
    LatestConditions,
    LiveAssignments,
    LiveSectionMeans,
)

N_MICRO_BATCHES = 3


def stream_ingest_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the archive, returning each line as an observation or a quarantined row with its reject reason."""
    job = LineIngest(spark, new_scratch_path(spark, "stream"))
    micro_batches = split_by_range(
        Tables(spark, data_dir).read("obs_lines"), "line_id", N_MICRO_BATCHES
    )
    replay(job, micro_batches, new_scratch_path(spark, "inbox"))
    return job.result()


def stream_section_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the section means after processing the entire feed."""
    return _run_feed_job(
        LiveSectionMeans(spark, new_scratch_path(spark, "stream")), data_dir
    )


def stream_daily_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one final summary per station and day, excluding messages that arrived more than 48 hours late."""
    job = DailySummaries(spark, new_scratch_path(spark, "stream"))
    _run_feed_job(job, data_dir)
    job.close()
    return job.result()


def stream_cluster_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station-month's nearest stored centroid after processing the entire feed."""
    model = Tables(spark, data_dir).model()
    return _run_feed_job(
        LiveAssignments(spark, new_scratch_path(spark, "stream"), model), data_dir
    )


def stream_pleasant_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station-months that meet the mild weather criteria after all corrections are applied."""
    return _run_feed_job(
        LivePleasantStations(spark, new_scratch_path(spark, "stream"), MILD_CRITERIA),
        data_dir,
    )


def stream_latest_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's latest complete reading and whether it meets the mild weather criteria."""
    return _run_feed_job(
        LatestConditions(spark, new_scratch_path(spark, "stream"), MILD_CRITERIA),
        data_dir,
    )


def stream_pleasant_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each station's readings that meet the mild weather criteria."""
    return _run_feed_job(
        PleasantSpells(spark, new_scratch_path(spark, "stream"), MILD_CRITERIA),
        data_dir,
    )


def stream_departure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages whose temperature is over 20 degrees from the archive mean for that station, month and section."""
    baseline = build_baseline_lookup(Tables(spark, data_dir).observations())
    return _run_feed_job(
        DepartureAlerts(spark, new_scratch_path(spark, "stream"), baseline), data_dir
    )


def stream_online_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored centroids after applying online updates from the feed."""
    centroids = Tables(spark, data_dir).centroids()
    return _run_feed_job(
        OnlineCentroids(spark, new_scratch_path(spark, "stream"), centroids), data_dir
    )


def _run_feed_job(job: StreamJob, data_dir: str) -> DataFrame:
    feed = Tables(job.spark, data_dir).read("obs_feed")
    replay(
        job,
        split_by_arrival(feed, N_MICRO_BATCHES),
        new_scratch_path(job.spark, "inbox"),
    )
    return job.result()
