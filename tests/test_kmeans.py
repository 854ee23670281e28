"""Tests for grouped k-means on hand-computed cases. Each scalar represents a constant 12-dimensional profile."""

from dataclasses import replace
from decimal import Decimal
from hashlib import md5

import pytest

from diurnal.operators.assignment import Centroids, assign_nearest
from diurnal.operators.kmeans import (
    KMeansOptions,
    fit_grouped_kmeans,
    run_kmeans_step,
    iter_kmeans_steps,
    assign_random_buckets,
)
from diurnal.operators.points import Points
from diurnal.operators.report import collect_cluster_members, build_cluster_report
from diurnal.operators.tuning import adjusted_rand, cluster_until_converged
from diurnal.queries.tables import Tables
from diurnal.sources.centroids import CENTROID_SCHEMA
from tests import rows
from tests.odd_tables import ASTRAL_ID, HIGH_ID

PROFILES = {1: [0, 2, 5, 9, 10], 2: [-1, -1, -2, 10, 21], 3: [0, 2, 3, 10, 100]}
CENTROIDS = {1: [0, 10, 100], 2: [-1, 10, 21], 3: [0, 2, 100], 4: [7]}


@pytest.fixture(scope="module")
def points(spark):
    return Points.of(rows.make_constant_profiles(spark, PROFILES))


@pytest.fixture(scope="module")
def three_steps(spark, points):
    return list(
        iter_kmeans_steps(
            points,
            Centroids.from_table(rows.make_constant_centroids(spark, CENTROIDS)),
            3,
        )
    )


def collect_cluster_report(clustering, month):
    report = build_cluster_report(clustering).where(f"month = {month}")
    return rows.collect_tuples(
        report, "cluster_id", "array_join(stations, '')", "double(centroid[11])"
    )


def test_ties_break_to_lowest_cluster_id_and_empty_clusters_are_not_reported(
    three_steps,
):
    assert collect_cluster_report(three_steps[0], month=1) == [
        (1, "ABC", 2.3333),
        (2, "DE", 9.5),
    ]


def test_empty_clusters_keep_their_centroids(three_steps):
    empty_clusters = three_steps[-1].centroids.table().where("n_members = 0")
    assert rows.collect_tuples(
        empty_clusters, "month", "cluster_id", "centroid[0]", "shift"
    ) == [(1, 3, 100, 0), (4, 1, 7, 0)]


def test_centroids_round_toward_negative_infinity(three_steps):
    assert collect_cluster_report(three_steps[0], month=2) == [
        (1, "ABC", -1.3334),
        (2, "D", 10),
        (3, "E", 21),
    ]


def test_report_pairs_last_assignment_with_updated_centroids(three_steps):
    assert [
        collect_cluster_report(clustering, month=3) for clustering in three_steps
    ] == [
        [(1, "A", 0), (2, "BCD", 5), (3, "E", 100)],
        [(1, "AB", 1), (2, "CD", 6.5), (3, "E", 100)],
        [(1, "ABC", 1.6666), (2, "D", 10), (3, "E", 100)],
    ]


def test_decimal_fallback_avoids_sum_overflow_and_gives_same_result(
    spark, points, three_steps
):
    weighted_df = rows.make_constant_profiles(
        spark, {1: [99_999_999, 99_999_998]}
    ).selectExpr("*", "10000000000 AS weight")
    updated_centroids = run_kmeans_step(
        Points.of(weighted_df, weight="weight"), three_steps[0].previous
    ).centroids.occupied()
    assert rows.collect_tuples(updated_centroids, "centroid") == [
        (rows.constant_profile("99999998.5"),)
    ]
    decimal_step = run_kmeans_step(
        replace(points, total_size=1e30), three_steps[0].previous
    )
    assert rows.collect_tuples(decimal_step.centroids.table()) == rows.collect_tuples(
        three_steps[0].centroids.table()
    )


def test_nearest_centroid_is_exact_beyond_double_precision(spark):
    large_values = [Decimal(90_000_000)] * 11
    centroids = [
        (1, 1, [*large_values, Decimal("0.0002")]),
        (1, 2, [*large_values, Decimal("0.0001")]),
    ]
    model = Centroids.from_table(rows.table(spark, centroids, CENTROID_SCHEMA))
    assigned = assign_nearest(
        rows.make_constant_profiles(spark, {1: [0], 2: [0]}), model
    )
    assert rows.collect_tuples(assigned, "month", "cluster_id") == [(1, 2)]


def test_random_bucket_assignment_is_deterministic(spark):
    bucketed_df = assign_random_buckets(
        rows.profiles(spark, {(1, "100000"): rows.constant_profile(0)}), k=3, seed=42
    )
    assert rows.collect_tuples(bucketed_df, "draw", "cluster_id") == [
        ("84e85691eb983c10e4431d0cc91354e2", 2)
    ]


def test_single_pass_reports_each_seed_as_singleton_cluster(spark):
    clustering = fit_grouped_kmeans(
        rows.make_constant_profiles(spark, {1: [1, 2], 2: [1, 2, 3, 4, 5]}),
        KMeansOptions(passes=1),
    )
    sizes = rows.collect_tuples(
        build_cluster_report(clustering), "month", "n_stations", "size(stations)"
    )
    assert sizes == [(1, 1, 1)] * 2 + [(2, 1, 1)] * 3


@pytest.mark.parametrize("options", [{"passes": 0}, {"k": 0}, {"init": "random"}])
def test_invalid_options_are_rejected(options):
    with pytest.raises(ValueError):
        KMeansOptions(**options)


def test_monthly_clustering_is_independent_of_row_order_and_other_months(
    spark, odd_dir
):
    profiles = Tables(spark, odd_dir).complete_profiles()
    options = KMeansOptions(passes=3)
    full_report = build_cluster_report(fit_grouped_kmeans(profiles, options))
    month_report = build_cluster_report(
        fit_grouped_kmeans(profiles.where("month = 3").repartition(7), options)
    )
    assert rows.collect_tuples(month_report) == rows.collect_tuples(
        full_report.where("month = 3")
    )
    assert rows.collect_tuples(full_report, "sum(n_stations)") == [(profiles.count(),)]


def test_large_cluster_is_reported_as_one_row_with_all_members_sorted(spark):
    n_stations = 2_100_000
    members = spark.range(n_stations).selectExpr(
        "1 AS month", "string(id) AS station_id", "array(0L) AS vector"
    )
    clustering = fit_grouped_kmeans(members, KMeansOptions(passes=2))
    is_sorted_expr = "stations = sort_array(stations)"
    report = rows.collect_tuples(
        build_cluster_report(clustering),
        "cluster_id",
        "n_stations",
        "size(stations)",
        is_sorted_expr,
    )
    assert report == [(1, n_stations, n_stations, True)]
    assert rows.collect_tuples(
        collect_cluster_members(clustering.assignments), "size(stations)"
    ) == [(n_stations,)]


def test_report_sorts_rows_by_key_and_members_by_code_point(spark):
    stations = ["A", "a", "é", HIGH_ID, ASTRAL_ID]
    features = {
        (month, station): rows.constant_profile(0)
        for month in (10, 2, 1)
        for station in reversed(stations)
    }
    report = build_cluster_report(
        fit_grouped_kmeans(rows.profiles(spark, features), KMeansOptions(passes=2))
    ).collect()
    assert [(row.month, row.stations) for row in report] == [
        (1, stations),
        (2, stations),
        (10, stations),
    ]


def test_empty_bucket_does_not_create_cluster(spark):
    def get_bucket(station):
        return int(hash_station(station)[:8], 16) % 3 + 1

    def hash_station(station):
        return md5(f"42:1:{station}".encode()).hexdigest()

    stations_by_hash = sorted(map(str, range(40)), key=hash_station)
    (a, b, *_), (c, d, e, *_) = (
        [station for station in stations_by_hash if get_bucket(station) == i]
        for i in (1, 3)
    )
    values = {a: 0, c: 2, d: 3, b: 10, e: 11}
    profiles = rows.profiles(
        spark,
        {
            (1, station): rows.constant_profile(value)
            for station, value in values.items()
        },
    )
    # The centroids start at 0 and 2 and move to 0 and 6.5. The final cluster boundary falls between 3 and 10.
    report = build_cluster_report(
        fit_grouped_kmeans(profiles, KMeansOptions(passes=4, init="bucket"))
    )
    actual = rows.collect_tuples(
        report, "cluster_id", "double(centroid[0])", "stations"
    )
    assert actual == [(1, 1.6666, sorted([a, c, d])), (3, 10.5, sorted([b, e]))]


def test_month_that_exhausts_pass_limit_is_not_converged(spark):
    profiles = rows.make_constant_profiles(
        spark, {1: [1, 2, 3], 2: [2**i for i in range(10)]}
    )
    actual = cluster_until_converged(profiles, KMeansOptions(passes=2))
    assert set(rows.collect_tuples(actual, "month", "n_steps", "converged")) == {
        (1, 1, True),
        (2, 1, False),
    }


def test_adjusted_rand_index(spark):
    labellings = {
        "alike": ("1122", "2211"),
        "crossed": ("1122", "1212"),
        "finer": ("1122", "1123"),
        "lone": ("1", "1"),
    }
    counts = [
        (name, a, b, 1)
        for name, pair in labellings.items()
        for a, b in zip(*pair, strict=True)
    ]
    counts_df = rows.table(
        spark, counts, "name string, label_a string, label_b string, count bigint"
    )
    actual = adjusted_rand(counts_df, ["name"])
    assert [
        index for _, index in rows.collect_tuples(actual, "name", "adjusted_rand")
    ] == pytest.approx([1, -0.5, 4 / 7, 1])
