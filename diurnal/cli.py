"""Run a job from the command line: `python -m diurnal JOB ...`. `--help` lists the jobs and their arguments."""

import inspect
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from diurnal.operators.assignment import Centroids
from diurnal.operators.climate import build_baseline_lookup
from diurnal.operators.kmeans import DEFAULT_OPTIONS, KMeansOptions
from diurnal.operators.pleasant import Comfort
from diurnal.plans import imports, pleasant, reports, stages
from diurnal.queries import clustering, models, neighbours, readings, stored_model
from diurnal.queries import pleasant as pleasant_queries
from diurnal.queries import reports as report_queries
from diurnal.session import get_spark
from diurnal.sources.centroids import (
    load_centroids,
    scan_centroid_folder,
    write_centroid_folder,
)
from diurnal.sources.lines import parse_valid_observations, scan_lines
from diurnal.sources.reports import scan_report
from diurnal.streaming.alerts import DepartureAlerts
from diurnal.streaming.centroids import OnlineCentroids
from diurnal.streaming.daily import DailySummaries
from diurnal.streaming.ingest import LineIngest
from diurnal.streaming.job import StreamJob
from diurnal.streaming.pleasant import LivePleasantStations, PleasantSpells
from diurnal.streaming.running import (
    LatestConditions,
    LiveAssignments,
    LiveSectionMeans,
)

Job = Callable[[SparkSession, Namespace], object]
Settings = TypeVar("Settings", KMeansOptions, Comfort)


def positive(text: str) -> int:
    if int(text) < 1:
        raise ValueError(text)
    return int(text)


POSITIONALS = {
    "lines": (str, "text file or folder of hourly observations"),
    "means": (str, "text folder of section means, as stage 1 writes it"),
    "profiles": (str, "text folder of profiles, as stage 2 writes it"),
    "report": (str, "text folder of clusters, as stage 3 writes it"),
    "report_id": (int, "number under which the report is filed"),
    "tables": (str, "folder for the job's tables"),
    "prefix": (str, "start of the names of the output folders"),
    "table": (str, "Parquet folder to replace"),
    "quarantine": (str, "Parquet folder to replace with the unreadable input"),
    "folder": (str, "folder with one text file per centroid"),
    "first_year": (int, "first of the five years"),
    "passes": (positive, "number of clustering passes, the start included"),
    "inbox": (str, "folder in which the files arrive"),
    "path": (str, "folder for the stream's checkpoint and tables"),
    "data_dir": (
        str,
        "folder of Parquet tables, named and typed as in diurnal.queries.tables",
    ),
}

ANALYSES = {
    name: function
    for topic in (
        readings,
        pleasant_queries,
        stored_model,
        clustering,
        neighbours,
        models,
        report_queries,
    )
    for name, function in inspect.getmembers(topic, inspect.isfunction)
    if function.__module__ == topic.__name__
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one job and print its outcome. Returns the exit status, which is 1 if a stage failed."""
    args = build_parser().parse_args(argv)
    try:
        print(args.job(spark or get_spark(f"diurnal {args.name}"), args))
    except stages.StageFailed as failure:
        print(failure, file=sys.stderr)
        return 1
    return 0


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="diurnal", description="Profile and cluster weather stations on Spark."
    )
    jobs = parser.add_subparsers(dest="name", required=True, metavar="JOB")

    def add(
        job: Job, positionals: str, *option_sets: Callable[[ArgumentParser], None]
    ) -> None:
        command = jobs.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        command.set_defaults(job=job)
        for name in positionals.split():
            command.add_argument(
                name, type=POSITIONALS[name][0], help=POSITIONALS[name][1]
            )
        for add_options in option_sets:
            add_options(command)

    add(station_clusters, "lines prefix passes", _start_options)
    add(section_means, "lines prefix")
    add(monthly_profiles, "means prefix")
    add(cluster_profiles, "profiles prefix passes", _start_options)
    add(clustering_pass, "profiles prefix")
    add(resume_clustering, "profiles prefix passes")
    add(pleasant_stations, "lines table first_year", _comfort_options)
    add(
        pleasant_clusters,
        "lines prefix first_year passes",
        _start_options,
        _comfort_options,
    )
    add(ingest, "lines table quarantine")
    add(import_profiles, "profiles table quarantine")
    add(import_report, "report report_id tables")
    add(import_centroids, "folder prefix")
    add(export_centroids, "prefix folder")
    add(analyse, "data_dir table", _analysis_choice)
    add(stream_lines, "inbox path", _stream_options)
    add(stream_means, "inbox path", _stream_options)
    add(stream_days, "inbox path", _stream_options)
    add(stream_assignments, "inbox path prefix", _stream_options)
    add(stream_centroids, "inbox path prefix", _stream_options)
    add(stream_alerts, "inbox path lines", _stream_options)
    add(stream_pleasant, "inbox path", _stream_options, _comfort_options)
    add(stream_spells, "inbox path", _stream_options, _comfort_options)
    add(stream_conditions, "inbox path", _stream_options, _comfort_options)
    return parser


def station_clusters(spark: SparkSession, args: Namespace) -> str:
    """All three stages, from raw lines to each month's clusters."""
    return stages.run_station_clusters(
        spark, args.lines, args.prefix, _settings_from_args(KMeansOptions, args)
    )


def section_means(spark: SparkSession, args: Namespace) -> str:
    """Stage 1: means per station, month and section of the day."""
    return stages.run_section_means(spark, args.lines, args.prefix)


def monthly_profiles(spark: SparkSession, args: Namespace) -> str:
    """Stage 2: one profile per month and station."""
    return stages.run_monthly_profiles(spark, args.means, args.prefix)


def cluster_profiles(spark: SparkSession, args: Namespace) -> str:
    """Stage 3: cluster the profiles month by month."""
    return stages.run_clustering(
        spark, args.profiles, args.prefix, _settings_from_args(KMeansOptions, args)
    )


def clustering_pass(spark: SparkSession, args: Namespace) -> str:
    """One more pass from the stored centroids."""
    moved = stages.run_clustering_pass(spark, args.profiles, args.prefix).where(
        "shift > 0"
    )
    return f"{moved.count()} centroids moved"


def resume_clustering(spark: SparkSession, args: Namespace) -> str:
    """Finish a stopped run from its stored centroids."""
    stages.resume_clustering(spark, args.profiles, args.prefix, args.passes)
    return f"{args.passes} passes are finished"


def pleasant_stations(spark: SparkSession, args: Namespace) -> str:
    """Find each month's stations whose five-year means lie within the bounds."""
    pleasant.run_pleasant_stations(
        spark,
        args.lines,
        args.table,
        args.first_year,
        _settings_from_args(Comfort, args),
    )
    return args.table


def pleasant_clusters(spark: SparkSession, args: Namespace) -> str:
    """Cluster each month's pleasant stations."""
    comfort = _settings_from_args(Comfort, args)
    options = _settings_from_args(KMeansOptions, args)
    return pleasant.run_pleasant_clusters(
        spark, args.lines, args.prefix, args.first_year, comfort, options
    )


def ingest(spark: SparkSession, args: Namespace) -> imports.IngestCounts:
    """Load raw lines into a typed table."""
    return imports.ingest_observations(spark, args.lines, args.table, args.quarantine)


def import_profiles(spark: SparkSession, args: Namespace) -> dict[str, int]:
    """Load profile text into a typed table."""
    return _count_by_status(
        imports.import_profiles(spark, args.profiles, args.table, args.quarantine)
    )


def import_report(spark: SparkSession, args: Namespace) -> dict[str, int]:
    """Load a stage 3 report into typed tables of assignments and centroids."""
    return _count_by_status(
        reports.ReportImport(spark, args.tables).run(
            scan_report(spark, args.report, args.report_id)
        )
    )


def import_centroids(spark: SparkSession, args: Namespace) -> dict[str, int]:
    """Make a folder of centroid files the stored centroids of a prefix."""
    files = scan_centroid_folder(spark, args.folder)
    return _count_by_status(
        imports.import_centroids(files, stages.get_centroids_path(args.prefix))
    )


def export_centroids(spark: SparkSession, args: Namespace) -> str:
    """Write the stored centroids of a prefix as one text file each."""
    write_centroid_folder(
        load_centroids(spark, stages.get_centroids_path(args.prefix)), args.folder
    )
    return args.folder


def analyse(spark: SparkSession, args: Namespace) -> str:
    """Run one of the ready-made analyses and store its result."""
    ANALYSES[args.analysis](spark, args.data_dir).write.mode("overwrite").parquet(
        args.table
    )
    return args.table


def stream_lines(spark: SparkSession, args: Namespace) -> str:
    """Parse arriving text files into observations and a quarantine."""
    return _await_stream(LineIngest(spark, args.path, plain_text=True), args)


def stream_means(spark: SparkSession, args: Namespace) -> str:
    """Keep the section means of a feed current."""
    return _await_stream(LiveSectionMeans(spark, args.path), args)


def stream_days(spark: SparkSession, args: Namespace) -> str:
    """Publish a summary of each station's day once it is final."""
    return _await_stream(DailySummaries(spark, args.path), args)


def stream_assignments(spark: SparkSession, args: Namespace) -> str:
    """Keep each station's cluster current, under the stored centroids of a prefix."""
    model = Centroids.from_table(
        load_centroids(spark, stages.get_centroids_path(args.prefix))
    )
    return _await_stream(LiveAssignments(spark, args.path, model), args)


def stream_centroids(spark: SparkSession, args: Namespace) -> str:
    """Let a copy of the stored centroids of a prefix follow a feed."""
    return _await_stream(
        OnlineCentroids(
            spark,
            args.path,
            load_centroids(spark, stages.get_centroids_path(args.prefix)),
        ),
        args,
    )


def stream_alerts(spark: SparkSession, args: Namespace) -> str:
    """Record the temperatures of a feed that are far from the means of an archive."""
    usual = build_baseline_lookup(
        parse_valid_observations(scan_lines(spark, args.lines))
    )
    return _await_stream(DepartureAlerts(spark, args.path, usual), args)


def stream_pleasant(spark: SparkSession, args: Namespace) -> str:
    """Keep a list of the station-months of a feed whose means lie within the bounds."""
    return _await_stream(
        LivePleasantStations(spark, args.path, _settings_from_args(Comfort, args)), args
    )


def stream_spells(spark: SparkSession, args: Namespace) -> str:
    """Keep each station's spells of readings that lie within the bounds."""
    return _await_stream(
        PleasantSpells(spark, args.path, _settings_from_args(Comfort, args)), args
    )


def stream_conditions(spark: SparkSession, args: Namespace) -> str:
    """Keep each station's latest full reading, and whether it lies within the bounds."""
    return _await_stream(
        LatestConditions(spark, args.path, _settings_from_args(Comfort, args)), args
    )


def _await_stream(job: StreamJob, args: Namespace) -> str:
    job.start(args.inbox, args.every, args.files_per_batch).awaitTermination()
    return job.path


def _stream_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--every", help='keep running and look for files this often, such as "1 minute"'
    )
    command.add_argument(
        "--files-per-batch", type=positive, help="most files to take in one batch"
    )


def _start_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--k", type=positive, default=DEFAULT_OPTIONS.k, help="clusters per month"
    )
    command.add_argument(
        "--seed",
        type=int,
        default=DEFAULT_OPTIONS.seed,
        help="seed of the random start",
    )
    command.add_argument(
        "--init",
        choices=("sample", "bucket"),
        default=DEFAULT_OPTIONS.init,
        help="kind of start",
    )


def _comfort_options(command: ArgumentParser) -> None:
    for bound in fields(Comfort):
        command.add_argument(
            f"--{bound.name.replace('_', '-')}", type=float, help="inclusive bound"
        )


def _analysis_choice(command: ArgumentParser) -> None:
    command.add_argument(
        "analysis",
        choices=ANALYSES,
        metavar="analysis",
        help=f"one of: {', '.join(ANALYSES)}",
    )


def _settings_from_args(settings: type[Settings], args: Namespace) -> Settings:
    """A dataclass filled from the arguments that have the names of its fields."""
    return settings(
        **{field.name: getattr(args, field.name) for field in fields(settings)}
    )


def _count_by_status(outcomes: DataFrame) -> dict[str, int]:
    return dict(sorted(outcomes.groupBy("status").count().collect()))
