"""Tests for stage files, centroid stores and versioned tables."""

from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr

from diurnal.sources import centroids, versioned
from diurnal.sources.files import HadoopFolder
from diurnal.sources.stage_tables import (
    CLUSTERS,
    PROFILES,
    SECTION_MEANS,
    read_stage_table,
    write_stage_table,
)
from diurnal.sources.versioned import VersionedTable
from tests import rows
from tests.odd_tables import make_profile_text

WRITE_ERRORS = (PySparkException, Py4JJavaError)

STORAGE_CASES = [
    (
        SECTION_MEANS,
        ("007001", 1, "S1", *rows.to_decimals(41.5, 50, 0.0005)),
        "007001_1_S1\t41.5|50.0|5.0E-4",
    ),
    (
        PROFILES,
        (
            12,
            "007001",
            rows.to_decimals(1, 2, 3, None, None, None, 7, 8, 9, 10, 11, 12),
            False,
        ),
        "12_007001\t1.0|2.0|3.0|null|7.0|8.0|9.0|10.0|11.0|12.0",
    ),
    (
        CLUSTERS,
        (1, 2, 2, rows.constant_profile(9.5), ["D", "E"]),
        f"1_2_2\t{make_profile_text(9.5)}_D,E",
    ),
]


@pytest.mark.parametrize(
    ("stage", "row", "text"),
    STORAGE_CASES,
    ids=[stage.title for stage, *_ in STORAGE_CASES],
)
def test_stage_table_round_trips_in_expected_format_and_overwrites_existing_output(
    spark, tmp_path, stage, row, text
):
    for file_format in ("parquet", "text"):
        path = write_stage_table(
            rows.table(spark, [row], stage.schema),
            f"{tmp_path}/out",
            stage,
            file_format,
        )
        assert rows.collect_tuples(
            read_stage_table(spark, path, stage, file_format), *stage.columns
        ) == [row]
    assert path == f"{tmp_path}/out_Stage{stage.number}"
    assert rows.read_text(path) == [text]


@pytest.mark.parametrize(
    ("station", "mean", "complaint"),
    [("a_b", 1, "station id"), ("a", None, "missing value")],
)
def test_text_format_rejects_rows_that_cannot_round_trip(
    spark, tmp_path, station, mean, complaint
):
    means_df = rows.table(
        spark, [(station, 1, "S1", *rows.to_decimals(mean, 2, 3))], SECTION_MEANS.schema
    )
    with pytest.raises(WRITE_ERRORS, match=complaint):
        write_stage_table(means_df, f"{tmp_path}/out", SECTION_MEANS)


def test_centroids_round_trip_through_store_and_folder(spark, tmp_path):
    centroids_df = rows.make_constant_centroids(
        spark, {1: ["-99999999.9999", 0.0001], 12: [50]}
    )
    store_path = str(tmp_path / "store")
    folder = tmp_path / "files"
    centroids.save_centroids(centroids_df, store_path, finished_pass=7)
    centroids.write_centroid_folder(
        centroids.load_centroids(spark, store_path), str(folder)
    )
    (folder / "2_1").write_text("")
    (folder / "1_1.bak").write_text(make_profile_text(1))

    files_df = centroids.scan_centroid_folder(spark, str(folder))
    assert centroids.get_last_finished_pass(spark, store_path) == 7
    assert (folder / "12_1").read_text() == make_profile_text(50.0)
    assert rows.collect_tuples(
        centroids.decode_valid_centroids(files_df)
    ) == rows.collect_tuples(centroids_df)
    statuses = dict(
        rows.collect_tuples(
            centroids.audit_centroid_files(files_df, k=2), "file_name", "status"
        )
    )
    assert [statuses[name] for name in ("1_2", "1_1.bak", "2_1", "2_2")] == [
        "ok",
        "bad_name",
        "bad_value",
        "absent",
    ]


def test_write_centroid_folder_handles_large_models(spark, tmp_path, monkeypatch):
    written_files = set()
    monkeypatch.setattr(
        HadoopFolder, "write_text", lambda folder, name, text: written_files.add(name)
    )
    centroids_df = spark.range(12_000).selectExpr(
        "id % 12 + 1 AS month", "id + 1 AS cluster_id", "array(0.5) AS centroid"
    )
    centroids.write_centroid_folder(centroids_df, str(tmp_path))
    assert len(written_files) == 12_000


def test_load_centroids_raises_for_missing_store(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        centroids.load_centroids(spark, str(tmp_path / "nothing"))


@pytest.fixture
def table(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), "month int, key string, n bigint", col("month")
    )
    table.overwrite(
        rows.table(spark, [(1, "a", 1), (1, "b", 1), (2, "a", 1)], table.schema),
        {"batch": 0},
    )
    return table


def test_upsert_rewrites_only_affected_partitions_and_preserves_earlier_snapshot(
    spark, table
):
    snapshot_df = table.read()
    table.upsert(
        rows.table(spark, [(1, "a", 5), (3, "c", 5)], table.schema),
        ["month", "key"],
        {"batch": 1},
    )
    assert rows.collect_tuples(table.read()) == [
        (1, "a", 5),
        (1, "b", 1),
        (2, "a", 1),
        (3, "c", 5),
    ]
    assert rows.collect_tuples(snapshot_df) == [(1, "a", 1), (1, "b", 1), (2, "a", 1)]
    assert set(snapshot_df.inputFiles()) & set(table.read().inputFiles()) == set(
        table.read([2]).inputFiles()
    )
    assert [Path(folder).name for folder in table.unused_folders()] == ["part=1"]


def test_failed_write_leaves_rows_and_commit_metadata_unchanged(spark, tmp_path, table):
    rows_before = rows.collect_tuples(table.read())
    failing_df = table.read().withColumn(
        "key", expr("if(key = 'b', raise_error('lost'), key)")
    )
    with pytest.raises(WRITE_ERRORS, match="lost"):
        table.replace([1], failing_df, {"batch": 1})
    reopened = VersionedTable(spark, str(tmp_path), table.schema)
    assert (rows.collect_tuples(reopened.read()), reopened.marks) == (
        rows_before,
        {"batch": 0},
    )


def test_append_compacts_folders_by_generation(spark, table, monkeypatch):
    monkeypatch.setattr(versioned, "FOLDERS_PER_MERGE", 2)
    initial_files = set(table.read().inputFiles())
    folder_counts = []
    for batch_id in range(1, 6):
        table.append(
            rows.table(spark, [(3, "c", batch_id)], table.schema), {"batch": batch_id}
        )
        folder_counts.append(
            len({Path(file).parent for file in table.read([3]).inputFiles()})
        )
    assert folder_counts == [1, 1, 2, 1, 2]
    assert (rows.collect_tuples(table.read([3]), "n"), table.marks) == (
        [(n,) for n in range(1, 6)],
        {"batch": 5},
    )
    assert initial_files < set(table.read().inputFiles())


def test_compaction_merges_appended_folders_and_is_visible_to_other_readers(
    spark, tmp_path, table
):
    reader = VersionedTable(spark, str(tmp_path), table.schema)
    table.append(reader.read([1]))
    rows_after_append = rows.collect_tuples(reader.read())
    assert len(reader.read([1]).inputFiles()) == 2
    table.compact()
    assert len(reader.read([1]).inputFiles()) == 1
    assert (rows.collect_tuples(reader.read()), reader.marks) == (
        rows_after_append,
        {"batch": 0},
    )
