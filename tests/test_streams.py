"""Tests for streaming output between micro-batches and for handling of crashes, duplicates and out-of-order data."""

import re
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from diurnal.cli import main
from diurnal.operators.climate import build_baseline_lookup
from diurnal.plans.stages import get_centroids_path
from diurnal.queries import streams_sql
from diurnal.queries.tables import MILD_CRITERIA, Tables
from diurnal.sources.centroids import load_centroids, save_centroids
from diurnal.sources.feed import FEED_SCHEMA
from diurnal.sources.files import HadoopFolder
from diurnal.sources.versioned import VersionedTable
from diurnal.streaming.alerts import DepartureAlerts
from diurnal.streaming.centroids import INITIAL_WEIGHT, OnlineCentroids
from diurnal.streaming.daily import TEMPORARY_DIR, DailySummaries
from diurnal.streaming.ingest import LineIngest
from diurnal.streaming.pleasant import LivePleasantStations, PleasantSpells
from diurnal.streaming.replay import replay, split_by_arrival, split_by_range
from diurnal.streaming.running import (
    LatestConditions,
    LiveAssignments,
    LiveSectionMeans,
)
from tests import rows
from tests.comparison import assert_same_table, run_sql
from tests.odd_tables import make_line

START = datetime(2021, 3, 12)


@pytest.fixture(autouse=True)
def few_state_partitions(configure):
    configure("spark.sql.shuffle.partitions", 2)


@pytest.fixture
def path(tmp_path):
    return f"{tmp_path}/job"


@pytest.fixture
def inbox(tmp_path):
    return f"{tmp_path}/inbox"


def make_message(message_id, observed, received=None, values=(70, 50, 5), station="a"):
    """Build a feed row. `observed` and `received` are offsets in hours from `START`."""
    timestamps = (
        START + timedelta(hours=hours)
        for hours in (observed, observed if received is None else received)
    )
    return (message_id, station, *timestamps, *rows.to_decimals(*values))


def deliver_messages(job, inbox, *messages):
    replay(job, [rows.table(job.spark, messages, FEED_SCHEMA)], inbox)


def crash_after_every_commit(monkeypatch):
    """Fail the stream once per table, after the table commits a batch but before Spark checkpoints it as complete."""
    original_publish = HadoopFolder.publish
    crashed_paths = set()

    def publish_and_crash(folder, draft, name):
        original_publish(folder, draft, name)
        if folder.path not in crashed_paths:
            crashed_paths.add(folder.path)
            raise OSError("power cut")

    monkeypatch.setattr(HadoopFolder, "publish", publish_and_crash)


def restart_until_done(make_job, inbox) -> int:
    for n_crashes in range(5):
        try:
            make_job().catch_up(inbox)
            return n_crashes
        except StreamingQueryException as error:
            assert "power cut" in str(error)
    raise AssertionError("the job keeps failing")


JOB_CASES = {
    "means": (
        lambda tables, path: LiveSectionMeans(tables.spark, path),
        streams_sql.FEED_SECTION_MEANS,
    ),
    "assignments": (
        lambda tables, path: LiveAssignments(tables.spark, path, tables.model()),
        streams_sql.FEED_ASSIGNMENTS,
    ),
    "pleasant stations": (
        lambda tables, path: LivePleasantStations(tables.spark, path, MILD_CRITERIA),
        streams_sql.CORRECTED_PLEASANT_MONTHS,
    ),
    "spells": (
        lambda tables, path: PleasantSpells(tables.spark, path, MILD_CRITERIA),
        streams_sql.PLEASANT_SPELLS,
    ),
    "conditions": (
        lambda tables, path: LatestConditions(tables.spark, path, MILD_CRITERIA),
        streams_sql.LATEST_CONDITIONS,
    ),
    "alerts": (
        lambda tables, path: DepartureAlerts(
            tables.spark, path, build_baseline_lookup(tables.observations())
        ),
        streams_sql.DEPARTURE_ALERTS,
    ),
}


@pytest.mark.parametrize("name", JOB_CASES)
def test_result_is_unaffected_by_out_of_order_messages_duplicates_and_crashes(
    spark, odd_dir, path, inbox, monkeypatch, name
):
    tables, (make_job, reference_sql) = Tables(spark, odd_dir), JOB_CASES[name]
    feed_df = tables.read("obs_feed")
    replay(make_job(tables, path), [feed_df.where("message_id % 3 != 0")], inbox)
    feed_df.where("message_id % 3 != 1").write.mode("append").parquet(inbox)
    crash_after_every_commit(monkeypatch)
    assert restart_until_done(lambda: make_job(tables, path), inbox) > 0
    job = make_job(tables, path)
    deliver_messages(job, inbox, *feed_df.take(200))
    assert_same_table(job.result(), run_sql(odd_dir, reference_sql))


def test_lines_are_ingested_exactly_once_despite_crashes(
    spark, odd_dir, path, inbox, monkeypatch
):
    first_batch, second_batch = split_by_range(
        Tables(spark, odd_dir).read("obs_lines"), "line_id", 2
    )
    replay(LineIngest(spark, path), [first_batch], inbox)
    second_batch.write.mode("append").parquet(inbox)
    crash_after_every_commit(monkeypatch)
    assert restart_until_done(lambda: LineIngest(spark, path), inbox) == 2
    assert_same_table(
        LineIngest(spark, path).result(), run_sql(odd_dir, streams_sql.INGESTED_LINES)
    )


def test_messages_are_deduplicated_before_shuffle_without_python_udfs(
    spark, path, inbox, capsys
):
    rows.table(
        spark, [make_message(1, 0)] * 5000 + [make_message(2, 0)], FEED_SCHEMA
    ).write.parquet(inbox)
    job = LiveSectionMeans(spark, path)
    query = job.start(inbox)
    query.awaitTermination()
    query.explain()
    plan = capsys.readouterr().out
    assert "partial_min" in plan.rpartition("Exchange")[2] and not re.search(
        "Arrow|Python|Pandas", plan
    )
    assert rows.collect_tuples(job.result(), "n_observations") == [(2,)]


def test_state_partition_count_is_independent_of_core_count(
    spark, path, inbox, monkeypatch
):
    spark.conf.unset("spark.sql.shuffle.partitions")
    monkeypatch.setattr(
        DataStreamWriter,
        "start",
        lambda _: spark.conf.get("spark.sql.shuffle.partitions"),
    )
    Path(inbox).mkdir()
    assert LiveSectionMeans(spark, path).start(inbox) == "200"


def test_daily_summaries_and_late_messages_are_written_exactly_once_despite_crashes(
    spark, odd_dir, path, inbox, monkeypatch
):
    feed_df = Tables(spark, odd_dir).read("obs_feed")
    first_batch, second_batch = split_by_arrival(feed_df, 2)
    job = DailySummaries(spark, path)
    replay(job, [first_batch], inbox)
    second_batch.write.mode("append").parquet(inbox)
    crash_after_every_commit(monkeypatch)
    assert restart_until_done(lambda: DailySummaries(spark, path), inbox) == 4
    job.close()
    job.close()
    assert_same_table(job.result(), run_sql(odd_dir, streams_sql.DAILY_SUMMARIES))
    late_df = feed_df.where(
        "station_id IS NOT NULL AND received_at - observed_at > INTERVAL 2 DAYS"
    ).distinct()
    assert rows.collect_tuples(
        job.set_aside.read(), "message_id", "reason"
    ) == rows.collect_tuples(late_df, "message_id", "'late'")


def test_daily_summary_is_published_as_soon_as_day_is_final(spark, path, inbox):
    job = DailySummaries(spark, path)
    deliver_messages(
        job,
        inbox,
        make_message(1, 5),
        make_message(2, 5000, received=6),
        make_message(3, 71),
    )
    assert job.result().isEmpty()
    deliver_messages(
        job,
        inbox,
        make_message(1, 5),
        make_message(4, 23, received=71),
        make_message(5, 23, received=72),
    )
    assert rows.collect_tuples(job.result(), "obs_date", "n_observations") == [
        (date(2021, 3, 12), 2)
    ]
    deliver_messages(job, inbox, make_message(1, 5), make_message(6, 5))
    job.close()
    assert [
        n for _, n in rows.collect_tuples(job.result(), "obs_date", "n_observations")
    ] == [2, 1, 1]
    assert rows.collect_tuples(job.set_aside.read(), "message_id", "reason") == [
        (5, "late"),
        (6, "day_closed"),
    ]


def test_overlapping_files_in_separate_batches_do_not_close_days_early(
    spark, path, inbox
):
    for first_hour in (0, 1):
        messages = [make_message(hour, hour) for hour in range(first_hour, 120, 2)]
        rows.table(spark, messages, FEED_SCHEMA).coalesce(1).write.mode(
            "append"
        ).parquet(inbox)
    job = DailySummaries(spark, path)
    job.catch_up(inbox, files_per_batch=1)
    assert job.waiting.marks["batch"] == 1 and job.set_aside.read().isEmpty()
    assert rows.collect_tuples(job.result(), "day(obs_date)", "n_observations") == [
        (12, 24),
        (13, 24),
    ]


def test_days_stay_open_while_input_write_is_in_progress(spark, path, inbox):
    rows.table(
        spark, [make_message(1, 0), make_message(2, 100)], FEED_SCHEMA
    ).write.parquet(inbox)
    Path(inbox, TEMPORARY_DIR).mkdir()
    job = DailySummaries(spark, path)
    job.catch_up(inbox)
    assert job.result().isEmpty()
    deliver_messages(job, inbox, make_message(3, 1))
    assert rows.collect_tuples(job.result(), "n_observations") == [(2,)]


def test_late_message_is_quarantined_once_and_unmodified(spark, path, inbox):
    job = DailySummaries(spark, path)
    late_message = make_message(1, 0, received=49, values=(9999.9, None, 999.9))
    deliver_messages(job, inbox, late_message, late_message)
    deliver_messages(job, inbox, late_message)
    assert rows.collect_tuples(job.set_aside.read()) == [(*late_message, "late")]


def test_corrections_add_and_remove_pleasant_stations(spark, path, inbox):
    job = LivePleasantStations(spark, path, MILD_CRITERIA)
    hot_values = (99, 50, 5)
    deliver_messages(
        job,
        inbox,
        make_message(1, 0, station="a"),
        make_message(2, 0, values=hot_values, station="b"),
        make_message(3, 0, station="c"),
    )
    assert rows.collect_tuples(job.result(), "station_id") == [("a",), ("c",)]
    deliver_messages(
        job,
        inbox,
        make_message(4, 0, 1, hot_values, "a"),
        make_message(5, 0, 1, station="b"),
        make_message(6, 0, 1, (61, 50, 5), "c"),
    )
    assert rows.collect_tuples(
        job.result(), "station_id", "n_observations", "avg_temp"
    ) == [("b", 1, 70), ("c", 1, 61)]


def test_batch_reads_only_affected_day_partitions(spark, path, inbox, monkeypatch):
    job = LivePleasantStations(spark, path, MILD_CRITERIA)
    message_ids_read = []
    deliver_messages(job, inbox, *(make_message(hour, hour) for hour in (1, 26, 51)))
    original_read = job.readings.read

    def spy_read(days):
        message_ids_read.extend(rows.collect_tuples(original_read(days), "message_id"))
        return original_read(days)

    monkeypatch.setattr(job.readings, "read", spy_read)
    deliver_messages(job, inbox, make_message(27, 27))
    assert message_ids_read == [(26,)] and rows.collect_tuples(
        job.result(), "n_observations"
    ) == [(4,)]


def test_late_message_merges_spells_across_month_boundary(spark, path, inbox):
    job = PleasantSpells(spark, path, MILD_CRITERIA)
    month_boundary_hour = 20 * 24
    deliver_messages(
        job,
        inbox,
        make_message(1, month_boundary_hour - 2),
        make_message(2, month_boundary_hour + 4),
    )
    assert job.result().count() == 2
    deliver_messages(
        job, inbox, make_message(3, month_boundary_hour + 1, received=9000)
    )
    assert rows.collect_tuples(job.result()) == [
        ("a", datetime(2021, 3, 31, 22), datetime(2021, 4, 1, 4), 3)
    ]
    assert "RocksDB" in Path(path, "checkpoint/offsets/0").read_text()


def test_online_centroids_update_from_new_profiles_with_weight_decay(
    spark, path, inbox
):
    for station, value in (("a", 6), ("b", 13)):
        job = OnlineCentroids(
            spark,
            path,
            rows.make_constant_centroids(spark, {3: [0, 100], 4: [0]}),
            decay=0.5,
        )
        messages = [
            make_message(100 * value + hour, hour, values=[value] * 3, station=station)
            for hour in (0, 6, 12, 18)
        ]
        deliver_messages(job, inbox, *messages)
    # The first profile moves the centroid to 1 (decayed prior weight 5). The second moves it to 4 (decayed prior weight 3).
    expected = [
        (3, 1, 4, 4, 2),
        (3, 2, 100, INITIAL_WEIGHT / 4, 0),
        (4, 1, 0, INITIAL_WEIGHT, 0),
    ]
    assert (
        rows.collect_tuples(
            job.result(),
            "month",
            "cluster_id",
            "centroid[0]",
            "weights[0]",
            "n_profiles",
        )
        == expected
    )
    assert load_centroids(spark, f"{path}/centroids").count() == 3


@pytest.mark.parametrize(("decay", "older", "newer"), [(0.5, 12.5, 25), (0, 0, 100)])
def test_older_station_readings_decay_and_crash_recovery_is_idempotent(
    spark, path, inbox, monkeypatch, decay, older, newer
):
    # Temperature is non-zero only in the first batch, and dew point only in the second. Wind speed is always null.
    job = OnlineCentroids(
        spark, path, rows.make_constant_centroids(spark, {3: [0]}), decay
    )
    deliver_messages(job, inbox, make_message(1, 6, values=(100, 0, None)))
    rows.table(
        spark, [make_message(2, 30, values=(0, 100, None))], FEED_SCHEMA
    ).write.mode("append").parquet(inbox)
    crash_after_every_commit(monkeypatch)
    assert restart_until_done(lambda: job, inbox) == 2
    assert rows.collect_tuples(job.result(), "centroid", "n_profiles") == [
        ([older, newer, *[0] * 10], 2)
    ]


@pytest.mark.parametrize(
    ("ids", "expected"),
    [([], []), ([7, 7], [[7, 7]]), ([-4, -1, 0, 5], [[-4], [-1, 0], [5]])],
)
def test_split_by_range_returns_each_row_once_in_order(spark, ids, expected):
    batches = split_by_range(
        rows.table(spark, [(i,) for i in ids], "id bigint"), "id", 3
    )
    assert [[i for (i,) in rows.collect_tuples(batch)] for batch in batches] == expected


def test_plain_text_files_are_ingested_as_they_arrive(spark, path, inbox):
    job = LineIngest(spark, path, plain_text=True)
    rows.write_text(Path(inbox), [make_line(), "a line damaged for this test"])
    query = job.start(inbox, every="100 milliseconds", files_per_batch=1)
    try:
        query.processAllAvailable()
        spark.sql(f"SELECT '{make_line()}'").write.mode("append").text(inbox)
        query.processAllAvailable()
    finally:
        query.stop()
    assert job.observations.read().count() == 2
    assert rows.collect_tuples(job.quarantine.read()) == [
        (None, "input.txt", "a line damaged for this test", "too_few_fields")
    ]


@pytest.mark.parametrize(
    ("command", "table"),
    [
        ("stream-means", "means"),
        ("stream-days", "days"),
        ("stream-assignments {prefix}", "assignments"),
        ("stream-centroids {prefix}", "centroids"),
        ("stream-alerts {lines}", "alerts"),
        ("stream-pleasant --min-temperature 60", "listed"),
        ("stream-spells --min-temperature 60", "spells"),
        ("stream-conditions", "conditions"),
    ],
)
def test_each_feed_job_runs_from_cli(spark, tmp_path, path, inbox, command, table):
    messages = [make_message(hour, hour) for hour in (0, 6, 12, 18, 100)]
    rows.table(spark, messages, FEED_SCHEMA).write.parquet(inbox)
    save_centroids(
        rows.make_constant_centroids(spark, {3: [0]}),
        get_centroids_path(f"{tmp_path}/run"),
    )
    lines_path = rows.write_text(
        tmp_path / "lines", [make_line("a", "20150312_6", temp=0)]
    )
    subcommand, *extra_args = command.format(
        prefix=f"{tmp_path}/run", lines=lines_path
    ).split()

    assert main([subcommand, inbox, path, *extra_args], spark) == 0
    output_table = VersionedTable(spark, f"{path}/{table}", "month int")
    assert output_table.marks == {"batch": 0} and output_table.read().count() > 0
