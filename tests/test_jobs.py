"""Tests for batch job outputs and for job behaviour on reruns, interruptions and failures.

The malformed lines and records are synthetic test data.
"""

import gzip
from datetime import datetime
from pathlib import Path

import pytest

from diurnal.cli import main
from diurnal.operators.assignment import Centroids
from diurnal.operators.kmeans import KMeansOptions
from diurnal.operators.profiles import compute_section_totals
from diurnal.plans import imports, stages
from diurnal.plans.maintained import (
    Assignments,
    HourlyReadings,
    PeriodObservations,
    SectionTotals,
)
from diurnal.queries.readings import rejected_lines
from diurnal.sources.centroids import (
    get_last_finished_pass,
    load_centroids,
    save_centroids,
)
from diurnal.sources.feed import FEED_SCHEMA
from diurnal.sources.files import HadoopFolder
from tests import rows
from tests.odd_tables import make_line, make_profile_text


def make_full_day_lines(station, value, day="20160315"):
    return [
        make_line(station, f"{day}_{hour}", value, value, value)
        for hour in (0, 6, 12, 18)
    ]


@pytest.fixture
def prefix(tmp_path):
    return f"{tmp_path}/out"


@pytest.fixture
def profiles_path(tmp_path):
    lines = [
        f"3_{station}\t{make_profile_text(value)}"
        for station, value in zip("ABCDE", (0, 2, 3, 10, 100), strict=True)
    ]
    return rows.write_text(
        tmp_path / "profiles",
        [*lines, "3_F\tnull|null|null|1|2|3", "3_G\t1\t2", "no tab"],
    )


@pytest.fixture
def stored_start(spark, prefix):
    save_centroids(
        rows.make_constant_centroids(spark, {3: [0, 2, 100]}),
        stages.get_centroids_path(prefix),
    )
    return stages.get_centroids_path(prefix)


def fail_to_publish(*_):
    raise OSError("storage is gone")


def test_pipeline_writes_all_stages_and_rerun_overwrites_them(spark, tmp_path, prefix):
    for lines in (
        make_full_day_lines("old", 1),
        [
            "junk",
            *make_full_day_lines("A", 7),
            *make_full_day_lines("B", 7),
            *make_full_day_lines("C,1", 7),
        ],
    ):
        lines_path = rows.write_text(tmp_path / "lines", lines)
        assert (
            main(["station-clusters", lines_path, prefix, "2", "--k", "1"], spark) == 0
        )
    assert rows.read_text(f"{prefix}_Stage1") == [
        f"{s}_3_S{n}\t7.0|7.0|7.0" for s in "AB" for n in "1234"
    ]
    assert rows.read_text(f"{prefix}_Stage2") == [
        f"3_{s}\t{make_profile_text(7.0)}" for s in "AB"
    ]
    assert rows.read_text(f"{prefix}_Stage3") == [
        f"3_1_2\t{make_profile_text(7.0)}_A,B"
    ]
    assert rows.collect_tuples(
        load_centroids(spark, stages.get_centroids_path(prefix))
    ) == [(3, 1, rows.constant_profile(7))]
    assert rows.collect_tuples(
        spark.read.parquet(stages.get_assignments_path(prefix))
    ) == [(3, "A", 1, 0), (3, "B", 1, 0)]


def test_pipeline_stops_at_first_failed_stage(spark, tmp_path, prefix, capsys):
    assert main(["station-clusters", f"{tmp_path}/missing", prefix, "5"], spark) == 1
    assert "stage 1 (section means) failed" in capsys.readouterr().err
    assert list(tmp_path.iterdir()) == []


def test_seeding_pass_reports_singleton_clusters_and_quarantines_invalid_records(
    spark, profiles_path, prefix
):
    seeds = stages.run_seeding_pass(
        spark, profiles_path, prefix, KMeansOptions(init="bucket")
    )
    seed_rows = rows.collect_tuples(
        seeds, "cluster_id", "double(centroid[0])", "station_id"
    )
    assert rows.collect_tuples(seeds, "sum(bucket_size)") == [(5,)]
    assert rows.read_text(f"{prefix}_Stage3") == [
        f"3_{i}_1\t{make_profile_text(x)}_{station}" for i, x, station in seed_rows
    ]
    assert load_centroids(spark, stages.get_centroids_path(prefix)).count() == len(
        seed_rows
    )
    assert rows.collect_tuples(spark.read.parquet(f"{prefix}_Stage3_SetAside")) == [
        ("3_F", "null|null|null|1|2|3", "incomplete"),
        ("3_G", "1\t2", "bad_value"),
        ("no tab", None, "bad_key"),
    ]


def test_failed_pass_leaves_stored_centroids_unchanged(
    spark, profiles_path, prefix, stored_start, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="storage is gone"
    ):
        patch.setattr(HadoopFolder, "publish", fail_to_publish)
        stages.run_clustering_pass(spark, profiles_path, prefix)
    assert rows.collect_tuples(load_centroids(spark, stored_start), "centroid[0]") == [
        (0,),
        (2,),
        (100,),
    ]
    stages.run_clustering_pass(spark, profiles_path, prefix)
    assert rows.collect_tuples(load_centroids(spark, stored_start), "centroid[0]") == [
        (0,),
        (5,),
        (100,),
    ]
    assert get_last_finished_pass(spark, stored_start) == 2


def test_interruptions_between_and_within_passes_do_not_change_result(
    spark, profiles_path, prefix, stored_start, monkeypatch
):
    assert not stages.resume_clustering(
        spark, profiles_path, prefix, passes=3, stop_after=2
    )
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="storage is gone"
    ):
        patch.setattr(HadoopFolder, "publish", fail_to_publish)
        stages.resume_clustering(spark, profiles_path, prefix, passes=3)
    assert get_last_finished_pass(spark, stored_start) == 2
    for _ in range(2):
        assert stages.resume_clustering(spark, profiles_path, prefix, passes=3)
        assignments = spark.read.parquet(stages.get_assignments_path(prefix))
        assert rows.collect_tuples(assignments, "station_id", "cluster_id") == list(
            zip("ABCDE", (1, 1, 2, 2, 3), strict=True)
        )
    assert (
        rows.read_text(f"{prefix}_Stage3")[1] == f"3_2_2\t{make_profile_text(6.5)}_C,D"
    )


def test_ingest_counts_every_line_and_rerun_overwrites_both_outputs(spark, tmp_path):
    lines_path = rows.write_text(tmp_path / "lines", [make_line(), make_line(), ""])
    Path(lines_path, "packed.txt.gz").write_bytes(
        gzip.compress(f"{make_line()}\r\n{make_line(temp='NaN')}".encode())
    )
    for _ in range(2):
        counts = imports.ingest_observations(
            spark, lines_path, f"{tmp_path}/table", f"{tmp_path}/bad"
        )
        assert counts == (5, 3, 2)
    assert rows.collect_tuples(spark.read.parquet(f"{tmp_path}/bad")) == [
        ("input.txt", "", "too_few_fields"),
        ("packed.txt.gz", make_line(temp="NaN"), "bad_measure"),
    ]


def test_import_profiles_prints_status_counts_and_keeps_raw_text_of_rejects(
    spark, tmp_path, profiles_path, capsys
):
    assert (
        main(
            ["import-profiles", profiles_path, f"{tmp_path}/table", f"{tmp_path}/bad"],
            spark,
        )
        == 0
    )
    assert capsys.readouterr().out.strip() == str(
        {"bad_key": 1, "bad_value": 1, "complete": 5, "incomplete": 1}
    )
    assert rows.collect_tuples(
        spark.read.parquet(f"{tmp_path}/bad"), "key", "text"
    ) == [("3_G", "1\t2"), ("no tab", None)]


def test_centroids_round_trip_through_export_and_import(
    spark, tmp_path, prefix, stored_start
):
    assert main(["export-centroids", prefix, f"{tmp_path}/files"], spark) == 0
    assert (
        main(["import-centroids", f"{tmp_path}/files", f"{tmp_path}/other"], spark) == 0
    )
    imported_df = load_centroids(spark, stages.get_centroids_path(f"{tmp_path}/other"))
    assert rows.collect_tuples(imported_df) == rows.collect_tuples(
        load_centroids(spark, stored_start)
    )


def test_pleasant_stations_command_applies_year_range_and_inclusive_bounds(
    spark, tmp_path
):
    lines = (
        make_full_day_lines("on-the-bound", 10.1)
        + make_full_day_lines("above", 10.1001)
        + make_full_day_lines("too-early", 5, "20150315")
    )
    lines_path = rows.write_text(
        tmp_path / "lines", [*lines, make_line("no-wind", "20160315_1", 5, 5, 999.9)]
    )
    assert (
        main(
            [
                "pleasant-stations",
                lines_path,
                f"{tmp_path}/table",
                "2016",
                "--max-temperature",
                "10.1",
            ],
            spark,
        )
        == 0
    )
    assert rows.collect_tuples(
        spark.read.parquet(f"{tmp_path}/table"), "station_id", "n_observations"
    ) == [("on-the-bound", 4)]


def test_analyse_command_writes_named_query_result(spark, odd_dir, tmp_path):
    assert main(["analyse", odd_dir, f"{tmp_path}/table", "rejected_lines"], spark) == 0
    assert rows.collect_tuples(
        spark.read.parquet(f"{tmp_path}/table")
    ) == rows.collect_tuples(rejected_lines(spark, odd_dir))


def test_zero_passes_is_a_usage_error(prefix):
    with pytest.raises(SystemExit, match="2"):
        main(["station-clusters", "lines", prefix, "0"])


def test_adding_totals_batch_is_idempotent(spark, tmp_path):
    SectionTotals(spark, str(tmp_path)).load(
        rows.observations(spark, [make_line("a", temp=1)])
    )
    batch = compute_section_totals(
        rows.observations(spark, [make_line("a", temp=2), make_line("b", temp=9999.9)])
    )
    assert [
        SectionTotals(spark, str(tmp_path)).add("first", batch) for _ in range(2)
    ] == [True, False]
    stored = SectionTotals(spark, str(tmp_path)).table.read()
    assert rows.collect_tuples(
        stored, "station_id", "n_observations", "sum_temp", "n_temp"
    ) == [("a", 2, 3, 2), ("b", 1, 0, 0)]


def test_replaying_an_old_batch_does_not_undo_a_correction(spark, tmp_path):
    def make_batch(message_id, day_received, temp):
        timestamps = (datetime(2020, 7, 1, 7, 30), datetime(2020, 7, day_received))
        return rows.table(
            spark,
            [(message_id, "a", *timestamps, *rows.to_decimals(temp, None, 1))],
            FEED_SCHEMA,
        )

    readings = HourlyReadings(spark, str(tmp_path))
    readings.load(
        rows.observations(
            spark, [make_line("a", "20200701_7", 1), make_line("a", "20190101_7", 1)]
        )
    )
    unaffected_files = readings.table.read([201901]).inputFiles()
    for batch in (
        make_batch(9, 2, temp=2),
        make_batch(8, 3, temp=3),
        make_batch(9, 2, temp=2),
    ):
        readings.upsert(batch)
    assert rows.collect_tuples(
        readings.table.read([202007]), "origin_id", "temperature", "dew_point"
    ) == [(8, 3, None)]
    assert readings.table.read([201901]).inputFiles() == unaffected_files


def test_moving_period_changes_only_first_and_last_year_partitions(spark, tmp_path):
    archive = rows.observations(
        spark, [make_line(time=f"{year}0115_7") for year in range(2014, 2022)]
    )
    period = PeriodObservations(spark, str(tmp_path))
    period.move_to(2015, archive)
    retained_files = set(period.table.read(range(2016, 2020)).inputFiles())
    period.move_to(2016, archive)
    files_after_move = set(period.table.read().inputFiles())
    period.move_to(2016, archive)
    assert retained_files < files_after_move == set(period.table.read().inputFiles())
    assert rows.collect_tuples(period.table.read(), "year(obs_date)") == [
        (year,) for year in range(2016, 2021)
    ]


def test_refresh_updates_only_affected_assignments_and_is_idempotent(spark, tmp_path):
    model = Centroids.from_table(rows.make_constant_centroids(spark, {3: [0, 10]}))
    totals = SectionTotals(spark, f"{tmp_path}/totals")
    assignments = Assignments(spark, f"{tmp_path}/assigned", model)
    totals.load(
        rows.observations(
            spark,
            make_full_day_lines("idle", 0)
            + make_full_day_lines("moved", 0)
            + make_full_day_lines("same", 0),
        )
    )
    assignments.load(totals.table.read())
    new_lines = (
        make_full_day_lines("moved", 20)
        + make_full_day_lines("same", 9)
        + make_full_day_lines("new", 9)
        + make_full_day_lines("incomplete", 9)[:3]
    )
    for _ in range(2):
        report = assignments.refresh(
            totals, "batch", rows.observations(spark, new_lines)
        )
        assert rows.collect_tuples(report, "station_id", "outcome") == [
            ("moved", "moved"),
            ("new", "new"),
            ("same", "same"),
        ]
        stored = rows.collect_tuples(
            assignments.table.read(), "station_id", "cluster_id"
        )
        assert stored == [("idle", 1), ("moved", 2), ("new", 2), ("same", 1)]
