"""Validate sketches and fitted models against exact brute-force baselines, since they have no fixed expected output."""

import hashlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from diurnal.learning.dew_point import estimate_dew_points
from diurnal.learning.mixture import fit_mixtures
from diurnal.learning.projection import principal_components
from diurnal.learning.sampling import cluster_on_sample
from diurnal.learning.sections import impute_missing_sections, estimate_sections
from diurnal.operators.climate import estimate_coverage
from diurnal.operators.kmeans import KMeansOptions, fit_grouped_kmeans
from diurnal.queries import models, neighbours, neighbours_sql, readings
from diurnal.queries import tables_sql as sql
from diurnal.queries.tables import Tables
from tests import rows
from tests.comparison import assert_same_table, run_sql
from tests.odd_tables import make_line

UNITS_TO_VALUES_SQL = "[x / 10000 FOR x IN {}]"


@pytest.fixture(params=["plain", "odd"])
def data_dir(request, data_root, odd_dir):
    return odd_dir if request.param == "odd" else str(data_root / "sf0.01")


def query_to_pandas(data_dir: str, *ctes: str, select: str) -> pd.DataFrame:
    return run_sql(data_dir, sql.build_query(*ctes, select=select)).to_pandas()


def result(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def matrix(column: pd.Series) -> np.ndarray:
    return np.array(column.tolist(), dtype=float)


def fetch_kmeans_members(data_dir: str) -> pd.DataFrame:
    """Return each complete profile (`x`) with its cluster's final centroid (`centre`) from the default k-means run."""
    columns = f"month, cluster_id, {UNITS_TO_VALUES_SQL.format('v')} AS x, {UNITS_TO_VALUES_SQL.format('c')} AS centre"
    return query_to_pandas(
        data_dir,
        sql.PROFILE_RECORDS,
        sql.kmeans_ctes(),
        select=f"SELECT {columns} FROM a4 NATURAL JOIN c4",
    )


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def mean_log_density(points, weights, means, variances) -> float:
    log_densities = [
        np.log(weight)
        - ((points - mean) ** 2 / variance + np.log(2 * np.pi * variance)).sum(axis=1)
        / 2
        for weight, mean, variance in zip(weights, means, variances, strict=True)
    ]
    return np.logaddexp.reduce(log_densities).mean()


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    readings_by_group = query_to_pandas(
        data_dir, sql.OBSERVATIONS, select="FROM observations"
    ).groupby(["month", "section"])
    actual = result(readings.approx_measure_quantiles(spark, data_dir))
    assert len(actual) == 3 * len(readings_by_group)
    for row in actual.itertuples():
        values = readings_by_group.get_group((row.month, row.section))[
            row.measure
        ].dropna()
        assert row.n_values == len(values)
        for quantile, estimate in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            assert (values == estimate).any()
            assert (values < estimate).sum() <= (quantile + 0.005) * len(values) + 1
            assert (values <= estimate).sum() >= (quantile - 0.005) * len(values) - 1


def test_coverage_is_within_five_percent(spark, data_dir):
    counts_sql = """SELECT year, month, count(*) AS n, count(DISTINCT station_id) AS stations,
                       count(DISTINCT (station_id, obs_date)) AS station_days
                FROM dated GROUP BY ROLLUP (year, month)"""
    exact = query_to_pandas(data_dir, sql.OBSERVATIONS, select=counts_sql).fillna(0)
    joined = exact.merge(
        result(readings.approx_network_coverage(spark, data_dir)), how="outer"
    )
    assert (joined.n == joined.n_observations).all()
    for name in ("stations", "station_days"):
        assert (
            (joined[name] - joined[f"approx_{name}"]).abs()
            <= np.maximum(0.05 * joined[name], 2)
        ).all()


def test_coverage_ignores_duplicates_and_row_order(spark):
    days_df = spark.range(200_000, numPartitions=1).selectExpr(
        "string(id % 9973) AS station_id",
        "date_add('2019-01-01', int(sqrt(id) / 14)) AS obs_date",
        "month(obs_date) AS month",
    )
    columns = ("year", "month", "approx_stations", "approx_station_days")
    duplicated_df = days_df.union(days_df).repartition(7)
    assert rows.collect_tuples(
        estimate_coverage(duplicated_df), *columns
    ) == rows.collect_tuples(estimate_coverage(days_df), *columns)


def test_approximate_neighbours_have_high_recall(spark, data_dir):
    exact = run_sql(data_dir, neighbours_sql.NEAREST_STATIONS).to_pandas()
    actual = result(neighbours.approx_nearest_stations(spark, data_dir))
    max_distances = exact.groupby(["month", "station_id"], as_index=False).agg(
        limit=("distance", "max")
    )
    scored = actual.merge(max_distances).eval("hit = distance <= limit")
    assert len(actual) == len(exact)
    assert scored.groupby("month").hit.mean().min() >= 0.9


def test_sampled_kmeans_cost_is_close_to_full_kmeans_cost(spark, data_dir):
    actual = result(models.sampled_kmeans(spark, data_dir)).sort_values("cluster_id")
    full_cost = 0
    for month, members in fetch_kmeans_members(data_dir).groupby("month"):
        points = matrix(members.x)
        clusters = actual[actual.month == month]
        full_cost += (
            squared_distances(points, np.unique(matrix(members.centre), axis=0))
            .min(axis=1)
            .sum()
        )
        distances = squared_distances(points, matrix(clusters.centroid))
        assert list(clusters.cluster_id) == [1, 2, 3][: len(np.unique(points, axis=0))]
        assert list(clusters.n_stations) == list(
            np.bincount(distances.argmin(axis=1), minlength=len(clusters))
        )
        assert clusters.cost.sum() == pytest.approx(distances.min(axis=1).sum())
    assert actual.cost.sum() <= 1.1 * full_cost


def test_small_sample_keeps_outliers_and_rare_profiles_and_is_deterministic(spark):
    with_outlier = {
        (1, f"s{i}"): rows.constant_profile(i % 2 * 10 + i / 1000) for i in range(1000)
    } | {(1, "far"): rows.constant_profile(9000)}
    with_duplicates = {
        (2, f"s{i}"): rows.constant_profile(i % 2 * 10) for i in range(1000)
    } | {(2, "rare"): rows.constant_profile(5)}
    profiles = rows.profiles(spark, with_outlier | with_duplicates)
    columns = ("month", "n_stations", "centroid")
    actual = rows.collect_tuples(cluster_on_sample(profiles, sample_size=20), *columns)
    assert [row[:2] for row in actual] == [
        (month, size) for month in (1, 2) for size in (1, 500, 500)
    ]
    assert (
        rows.collect_tuples(
            cluster_on_sample(profiles.repartition(5), sample_size=20), *columns
        )
        == actual
    )


def test_mixture_log_likelihood_is_at_least_kmeans_baseline(spark, data_dir):
    actual = result(models.mixture_clusters(spark, data_dir)).sort_values(
        "component_id"
    )
    for month, members in fetch_kmeans_members(data_dir).groupby("month"):
        points = matrix(members.x)
        mixture = actual[actual.month == month]
        if len(np.unique(points, axis=0)) < 3:
            assert mixture.empty
            continue
        assert list(mixture.component_id) == [1, 2, 3] and set(mixture.n_stations) == {
            len(points)
        }
        assert (
            mixture.weight.is_monotonic_decreasing
            and mixture.weight.sum() == pytest.approx(1)
        )
        assert matrix(mixture.variances).min() >= 0.01
        log_likelihood = mean_log_density(
            points, mixture.weight, matrix(mixture.means), matrix(mixture.variances)
        )
        assert list(mixture.log_likelihood) == pytest.approx([log_likelihood] * 3)
        centroids, sizes = np.unique(matrix(members.centre), axis=0, return_counts=True)
        variance = max(((points - matrix(members.centre)) ** 2).mean(), 0.01)
        assert log_likelihood >= mean_log_density(
            points, sizes / len(points), centroids, np.full(centroids.shape, variance)
        )


def test_membership_probabilities_identify_each_profiles_component(spark):
    model = fit_mixtures(rows.make_constant_profiles(spark, {1: [0, 50, 100]}))
    means = {row.component_id: row.means[0] for row in model.components.collect()}
    memberships = rows.collect_tuples(model.memberships, "station_id", "probabilities")
    assert [
        means[np.argmax(probabilities) + 1] for _, probabilities in memberships
    ] == [0, 50, 100]
    assert [sum(probabilities) for _, probabilities in memberships] == pytest.approx(
        [1, 1, 1]
    )


def test_principal_components_are_the_leading_eigenvectors(spark, data_dir):
    actual = result(models.profile_principal_components(spark, data_dir)).sort_values(
        "component"
    )
    for month, members in fetch_kmeans_members(data_dir).groupby("month"):
        points = matrix(members.x)
        components = actual[actual.month == month]
        if len(np.unique(points, axis=0)) < 4:
            assert components.empty
            continue
        covariance = np.cov(points.T)
        loadings = matrix(components.loadings)
        tolerance = 1e-12 * covariance.trace()
        np.testing.assert_allclose(
            components.variance, np.linalg.eigvalsh(covariance)[:-4:-1], atol=tolerance
        )
        np.testing.assert_allclose(
            components.variance_share, components.variance / covariance.trace()
        )
        np.testing.assert_allclose(loadings @ loadings.T, np.eye(3), atol=1e-12)
        np.testing.assert_allclose(
            covariance @ loadings.T,
            loadings.T * components.variance.to_numpy(),
            atol=tolerance,
        )


def test_pca_coordinate_variances_match_eigenvalues_despite_large_offset(spark):
    values = np.random.default_rng(1).integers(0, 50, (40, 12))
    projection = principal_components(
        rows.profiles(
            spark, {(1, str(i)): x + 90_000_000 for i, x in enumerate(values)}
        )
    )
    coordinates = matrix(result(projection.coordinates).coordinates)
    np.testing.assert_allclose(coordinates.mean(axis=0), 0, atol=1e-6)
    np.testing.assert_allclose(
        coordinates.var(axis=0, ddof=1), np.linalg.eigvalsh(np.cov(values.T))[:-4:-1]
    )


def test_rules_partition_profiles_and_mostly_match_cluster_labels(spark, data_dir):
    assigned = query_to_pandas(
        data_dir,
        sql.ASSIGNED,
        select=f"SELECT *, {UNITS_TO_VALUES_SQL.format('v')} AS x FROM assigned",
    )
    actual = result(models.learn_cluster_rules(spark, data_dir))
    for month, members in assigned.groupby("month"):
        points = matrix(members.x)
        rules = actual[actual.month == month]
        assert (
            sorted(rules.rule_id) == list(range(1, len(rules) + 1)) and len(rules) <= 8
        )
        match_counts = np.zeros(len(points))
        for rule in rules.itertuples():
            lower, upper = np.array([rule.lower_bounds, rule.upper_bounds], dtype=float)
            assert np.isfinite([lower, upper]).sum() <= 3
            matches_rule = ~((points <= lower) | (points > upper)).any(axis=1)
            label_counts = members.cluster_id[matches_rule].value_counts().sort_index()
            assert (rule.n_stations, rule.cluster_id, rule.n_agree) == (
                label_counts.sum(),
                label_counts.idxmax(),
                label_counts.max(),
            )
            match_counts += matches_rule
        assert (match_counts == 1).all()
        assert rules.n_agree.sum() >= 0.85 * len(points)


def test_dew_point_estimates_beat_constant_offset_baseline(spark, data_dir):
    columns = "line_id, temperature::DOUBLE AS t, dew_point::DOUBLE AS d, year < 2020 AND d IS NOT NULL AS trains"
    observations = query_to_pandas(
        data_dir,
        sql.OBSERVATIONS,
        select=f"SELECT {columns} FROM dated WHERE temperature IS NOT NULL",
    )
    predictions = result(models.learn_dew_point(spark, data_dir))
    assert sorted(predictions.line_id) == sorted(
        observations.line_id[~observations.trains]
    )
    assert np.isfinite(predictions.predicted_dew_point).all()
    test_set = predictions.merge(observations)
    mean_offset = (observations.t - observations.d)[observations.trains].mean()
    assert (test_set.predicted_dew_point - test_set.d).abs().mean() <= 0.9 * (
        test_set.t - mean_offset - test_set.d
    ).abs().mean()


def test_dew_point_estimates_do_not_leak_test_labels(spark):
    train_lines = [
        make_line("known", f"201906{day}_12", day + 50, day + 30)
        for day in range(10, 30)
    ]

    def predict(test_dew_point):
        test_lines = [
            make_line(station, "20200615_12", 70, test_dew_point)
            for station in ("known", "unknown")
        ]
        predictions = estimate_dew_points(
            rows.observations(spark, train_lines + test_lines), test_from_year=2020
        )
        return rows.collect_tuples(predictions, "station_id", "predicted_dew_point")

    assert predict(10) == predict(9999.9) == [("known", 50), ("unknown", 50)]


def test_section_estimates_halve_mean_baseline_error(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    profiles = result(Tables(spark, data_dir).profiles())
    held_out = profiles.station_id.map(
        lambda station: hashlib.md5(station.encode()).hexdigest()[0] in "0123"
    )
    n_missing = np.isnan(matrix(profiles.features)).sum(axis=1)
    predictions = result(models.learn_absent_sections(spark, data_dir))
    test_set = predictions.dropna(subset="actual")
    assert (len(test_set), len(predictions) - len(test_set)) == (
        4 * (held_out & (n_missing == 0)).sum(),
        (n_missing == 3).sum(),
    )
    assert np.isfinite(matrix(predictions.predicted)).all()
    means = (
        matrix(profiles.features[~held_out & (n_missing == 0)])
        .mean(axis=0)
        .reshape(4, 3)
    )
    baseline = means[test_set.section.str[1].astype(int) - 1]
    actual = matrix(test_set.actual)
    assert (
        np.abs(matrix(test_set.predicted) - actual).mean()
        <= np.abs(baseline - actual).mean() / 2
    )


def test_section_estimate_ignores_target_section_and_training_outliers(spark):
    def make_profile(level):
        return [level + 10 * section for section in range(4) for _ in range(3)]

    train_profiles = {
        (1, f"train{level}"): make_profile(level) for level in range(200)
    } | {(1, "train wild"): [9e7] + [0] * 11}
    test_profiles = {
        (1, "test a"): make_profile(20),
        (1, "test b"): [99] * 3 + make_profile(20)[3:],
        (2, "gap"): [None] * 3 + make_profile(20)[3:],
    }
    predictions = estimate_sections(
        rows.profiles(spark, train_profiles | test_profiles),
        col("station_id").startswith("test"),
    )
    imputed, first, second = (
        row[1]
        for row in rows.collect_tuples(
            predictions.where("section = 'S1'"), "station_id", "predicted"
        )
    )
    assert first == second
    assert first == pytest.approx([20] * 3, abs=0.1) and imputed == pytest.approx(
        [20] * 3, abs=0.1
    )


def test_imputed_profile_is_assigned_to_same_cluster_as_original(spark, data_root):
    complete_df = Tables(spark, str(data_root / "sf0.001")).complete_profiles()
    masked_df = complete_df.selectExpr(
        "month",
        "station_id || '?'",
        "transform(features, (x, i) -> if(i div 3 = month % 4, NULL, x))",
        "false",
    )
    clustering = fit_grouped_kmeans(
        impute_missing_sections(complete_df.union(masked_df)), KMeansOptions(passes=3)
    )
    assignments = result(clustering.assignments)
    pairs = assignments.groupby(
        [assignments.month, assignments.station_id.str.rstrip("?")]
    ).cluster_id
    assert (pairs.size() == 2).all()
    assert (pairs.nunique() == 1).mean() >= 0.95


def test_clustering_with_imputation_includes_all_profiles_with_at_least_three_sections(
    spark, odd_dir
):
    expected_sql = "SELECT month, station_id, list_count(v) = 9 AS is_estimated FROM stored_profiles WHERE list_count(v) >= 9"
    actual = models.cluster_completed_profiles(spark, odd_dir).select(
        "month", "station_id", "is_estimated"
    )
    assert_same_table(
        actual,
        run_sql(odd_dir, sql.build_query(sql.PROFILE_RECORDS, select=expected_sql)),
    )
