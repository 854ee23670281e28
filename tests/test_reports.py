"""Tests for importing, auditing and rerunning reports from earlier runs. Malformed records are synthetic."""

import math

import pytest

from diurnal.cli import main
from diurnal.operators.assignment import Centroids
from diurnal.operators.kmeans import ClusteringResult
from diurnal.operators.revision import audit_reports, compare_runs
from diurnal.plans.reports import ReportImport, ReportRerun
from diurnal.sources.reports import StoredReports
from tests import rows
from tests.odd_tables import make_profile_text

RECORD_SCHEMA = "record_id bigint, report_id bigint, key string, text string"


def records(spark, *entries):
    """Build a DataFrame of records for report 7 from `(key, centroid value, members)` tuples."""
    record_rows = (
        (i, 7, key, f"{make_profile_text(value)}_{members}")
        for i, (key, value, members) in enumerate(entries, start=1)
    )
    return rows.table(spark, record_rows, RECORD_SCHEMA)


def test_import_reports_first_error_and_quarantines_conflicting_stations(
    spark, tmp_path
):
    report_df = records(
        spark,
        ("1_1_3", 0, "A,B"),
        ("1_1_4", 0, "A,B,A,"),
        ("1_1_1", 0, "Z"),
        ("1_9_2", 5, "a,B"),
        ("1_2147483648_1", "NaN", "A"),
        ("2_1_1", "NaN", "x_y"),
        ("2_1_2", 0, "x_y"),
    )
    job = ReportImport(spark, str(tmp_path))
    job.centroids.overwrite(
        rows.make_constant_centroids(spark, {2: [0]}).selectExpr("*", "6 AS report_id")
    )
    result_df = job.run(report_df)
    assert rows.collect_tuples(
        result_df, "record_id", "member_position", "status", "cluster_id", "station_id"
    ) == [
        (1, 0, "bad_size", None, None),
        (2, 1, "ok", 1, "A"),
        (2, 2, "conflict", 1, "B"),
        (2, 4, "ok", 1, ""),
        (3, 0, "repeated_cluster", None, None),
        (4, 1, "ok", 9, "a"),
        (4, 2, "conflict", 9, "B"),
        (5, 0, "bad_key", None, None),
        (6, 0, "bad_centroid", None, None),
        (7, 0, "bad_members", None, None),
    ]
    assert rows.collect_tuples(job.centroids.read()) == [
        (7, 1, 1, rows.constant_profile(0)),
        (7, 1, 9, rows.constant_profile(5)),
    ]
    assert rows.collect_tuples(job.quarantine.read(), "count(text)", "count(*)") == [
        (5, 7)
    ]


def test_text_folder_is_imported_as_one_report_in_line_order(spark, tmp_path):
    folder = tmp_path / "run_Stage3"
    folder.mkdir()
    (folder / "part-0").write_text(f"1_1_1\t{make_profile_text(0)}_A\nno tab\n")
    (folder / "part-1").write_text(
        f"1_1_1\t{make_profile_text(0)}_left-over\n1_2_2\t{make_profile_text(9)}_B,C\n"
    )
    assert main(["import-report", str(folder), "3", f"{tmp_path}/tables"], spark) == 0
    assignments_df = ReportImport(spark, f"{tmp_path}/tables").assignments.read()
    assert rows.collect_tuples(
        assignments_df, "report_id", "record_id", "station_id"
    ) == [(3, 1, "A"), (3, 4, "B"), (3, 4, "C")]


def test_audit_counts_only_strictly_nearer_centroids_without_reassigning(spark):
    reports = StoredReports.of(
        records(spark, ("1_1_5", 0, "A,B,C,closed,D"), ("1_2_1", 10, "D"))
    )
    audit_df = audit_reports(
        reports, rows.make_constant_profiles(spark, {1: [1, 5, 6, 10]})
    )
    assert rows.collect_tuples(audit_df) == [
        (7, 1, 1, 4, 3, 1, rows.constant_profile(4), pytest.approx(4 * math.sqrt(12))),
        (7, 1, 2, 0, 0, 0, None, None),
    ]


def test_compare_runs_matches_clusters_greedily_one_to_one(spark):
    overlap_counts = {(1, 8): 3, (2, 8): 3, (2, 5): 1, (2, 6): 1, (3, 8): 2}
    members = [
        (7, 1, f"{new_id}{old_id}{i}", old_id, new_id)
        for (new_id, old_id), n in overlap_counts.items()
        for i in range(n)
    ]
    schema = "report_id bigint, month int, station_id string, old_cluster_id int, cluster_id int"
    model = Centroids.from_table(rows.make_constant_centroids(spark, {1: [0, 1, 2]}))
    comparison_df = compare_runs(
        ClusteringResult(rows.table(spark, members, schema), model, model)
    )
    assert set(
        rows.collect_tuples(
            comparison_df,
            "new_cluster_id",
            "old_cluster_id",
            "matched_cluster_id",
            "moved",
        )
    ) == {
        (1, 8, 8, False),
        (2, 5, 5, False),
        (2, 6, 5, True),
        (2, 8, 5, True),
        (3, 8, None, True),
    }


def test_rerun_overwrites_centroids_and_report_lines(spark, tmp_path):
    job = ReportRerun(spark, str(tmp_path))
    report_df = records(spark, ("1_4_2", 0, "B,A"))
    for value, passes in ((1, 1), (2, 2)):
        result_df = job.run(
            report_df, rows.make_constant_profiles(spark, {1: [value] * 3}), passes
        )
    [(report_id, line)] = rows.collect_tuples(job.lines.read())
    assert report_id == 7 and line.endswith(f"_2\t{make_profile_text(2.0)}_A,B")
    assert set(
        rows.collect_tuples(job.centroids.read(), "report_id", "centroid[0]")
    ) == {(7, 2)}
    assert rows.collect_tuples(
        result_df, "station_id", "matched_cluster_id", "moved"
    ) == [("A", 4, False), ("B", 4, False)]
