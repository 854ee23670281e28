"""Test clustering tuning, variants and analyses against hand-computed results.

Each scalar represents a constant 12-feature profile, so a difference of 1 gives a squared distance of 12.
"""

import math
from hashlib import md5

import pytest

from diurnal.operators import cluster_analysis, tuning, variants
from diurnal.operators.assignment import Centroids, assign_nearest
from diurnal.operators.kmeans import KMeansOptions
from tests import rows
from tests.odd_tables import make_line

SQRT_12 = math.sqrt(12)


def sort_by_sampling_order(names, prefix="42:1"):
    """Sort names by the seeded hash used to sample initial centroids."""
    return sorted(names, key=lambda name: md5(f"{prefix}:{name}".encode()).hexdigest())


def make_january_profiles(spark, *values):
    """Return January profiles and their station IDs, with the sampling order matching `values`."""
    stations = sort_by_sampling_order("ABCDEFGH"[: len(values)])
    features = (
        value if isinstance(value, list) else rows.constant_profile(value)
        for value in values
    )
    return (
        rows.profiles(
            spark,
            {(1, station): x for station, x in zip(stations, features, strict=True)},
        ),
        stations,
    )


def assign_to_fixed_centroids(spark, values):
    """Assign constant profiles, given as `{(month, station): value}`, to centroids fixed at 0 and 100."""
    model = Centroids.from_table(
        rows.make_constant_centroids(spark, dict.fromkeys(range(1, 13), (0, 100)))
    )
    return assign_nearest(
        rows.profiles(
            spark, {key: rows.constant_profile(x) for key, x in values.items()}
        ),
        model,
    )


def test_pass_history_computes_cost_before_centroid_update(spark):
    # The centroids move from (0, 2, 2) to (0, 5, 2), then converge at (0, 13, 2.3333).
    profiles, _ = make_january_profiles(spark, 0, 2, 2, 3, 13)
    actual = rows.collect_tuples(
        tuning.compute_pass_history(profiles, KMeansOptions(passes=4))
    )
    assert actual == [
        (1, 1, 12 * (1 + 121), None, 1, pytest.approx(3 * SQRT_12)),
        (1, 2, 12 * (1 + 64), 3, 0, pytest.approx(8 * SQRT_12)),
        (1, 3, pytest.approx(12 * (2 * 0.3333**2 + 0.6667**2)), 0, 0, 0),
    ]


def test_cluster_count_comparison_computes_cost_from_final_centroids(spark):
    profiles, _ = make_january_profiles(spark, 0, 10, 14, 2)
    actual = tuning.compare_cluster_counts(profiles, counts=(2, 3, 5))
    assert rows.collect_tuples(actual) == [
        (1, 2, 2, 2, 12 * (2 + 8)),
        (1, 3, 3, 1, 12 * 2),
        (1, 5, 4, 1, 0),
    ]


def test_best_restart_minimizes_cost_and_breaks_ties_by_lowest_seed(spark):
    # If 0 or 2 is not sampled as an initial centroid, the two share a cluster and the cost is 24. Otherwise it is 600.
    unsampled_by_seed = {
        seed: sort_by_sampling_order("ABCD", f"{seed}:1")[-1] for seed in range(42, 47)
    }
    stations = sorted(
        "ABCD",
        key=lambda station: (
            station == unsampled_by_seed[42],
            station not in unsampled_by_seed.values(),
        ),
    )
    profiles = rows.profiles(
        spark,
        {
            (1, s): rows.constant_profile(x)
            for s, x in zip(stations, (0, 2, 50, 60), strict=True)
        },
    )
    best_seeds = [
        seed for seed, station in unsampled_by_seed.items() if station in stations[:2]
    ]
    assert len(best_seeds) > 1 and 42 not in best_seeds
    actual = rows.collect_tuples(
        tuning.select_best_restart(profiles, range(42, 47)),
        "centroid[0]",
        "n_stations",
        "seed",
        "cost",
    )
    assert actual == [(x, n, best_seeds[0], 24) for x, n in ((1, 2), (50, 1), (60, 1))]


def test_standardization_prevents_large_scale_feature_from_dominating(spark):
    # Unscaled, the first feature would dominate. Standardized, all three have unit variance,
    # so the two correlated features determine the clusters.
    points = [[0, 0, 0], [100, 2, 2], [100, 0, 0], [0, 2, 2]]
    profiles, _ = make_january_profiles(
        spark, *([*point, *[7] * 9] for point in points)
    )
    assert rows.collect_tuples(
        variants.cluster_standardized(profiles, KMeansOptions(k=2))
    ) == [
        (1, 1, 2, [0, -1, -1, *[0] * 9], [50, 0, 0, *[7] * 9]),
        (1, 2, 2, [0, 1, 1, *[0] * 9], [50, 2, 2, *[7] * 9]),
    ]


def test_bisecting_tree_splits_clusters_and_assigns_singleton_or_identical_profiles_to_first_child(
    spark,
):
    profiles, stations = make_january_profiles(spark, 0, 100, 10, 11, 100)
    actual = {
        station: rest
        for _, station, *rest in rows.collect_tuples(
            variants.build_bisecting_tree(profiles, levels=3)
        )
    }
    assert [actual[station] for station in stations] == [
        ["111", 1],
        ["211", 2],
        ["121", 1],
        ["122", 1],
        ["211", 2],
    ]


def test_day_clustering_combines_years_and_skips_incomplete_days(spark):
    days = sort_by_sampling_order(
        ["2015-03-01:a", "2016-03-01:a", "2016-03-02:a", "2016-03-03:a"], "42"
    )
    lines = [
        make_line("a", f"{day[:10].replace('-', '')}_{hour}", x, x, x)
        for day, x in zip(days, (0, 10, 20, 3), strict=True)
        for hour in (0, 6, 12, 18)
    ]
    lines += [
        make_line("no-wind", f"20160301_{hour}", 0, 0, 999.9) for hour in (0, 6, 12, 18)
    ]
    lines += [
        make_line("no-night", f"20160301_{hour}", 0, 0, 0) for hour in (6, 12, 18)
    ]
    actual = rows.collect_tuples(variants.cluster_days(rows.observations(spark, lines)))
    assert actual == [
        (3, 1, 2, 1, rows.constant_profile(1.5)),
        (3, 2, 1, 1, rows.constant_profile(10)),
        (3, 3, 1, 1, rows.constant_profile(20)),
    ]


def test_monthly_transitions_wrap_to_january_and_require_consecutive_months(spark):
    values = {(12, station): 0 for station in "abcd"} | {
        (1, "a"): 0,
        (1, "b"): 100,
        (1, "c"): 100,
        (2, "d"): 0,
    }
    actual = cluster_analysis.compute_monthly_transitions(
        assign_to_fixed_centroids(spark, values)
    )
    assert rows.collect_tuples(actual) == [
        (12, 1, 1, 1, pytest.approx(1 / 3)),
        (12, 1, 2, 2, pytest.approx(2 / 3)),
    ]


def test_year_round_groups_require_matching_clusters_in_all_twelve_months(spark):
    values_by_station = {
        "b": [0] * 12,
        "B": [1] * 12,
        "summer": [0] * 6 + [100] + [0] * 5,
        "short": [0] * 11,
    }
    values = {
        (month, station): x
        for station, series in values_by_station.items()
        for month, x in enumerate(series, start=1)
    }
    assert rows.collect_tuples(
        cluster_analysis.find_year_round_groups(
            assign_to_fixed_centroids(spark, values)
        )
    ) == [
        ("B", [1] * 12, "B", 2),
        ("b", [1] * 12, "B", 2),
        ("summer", [1] * 6 + [2] + [1] * 5, "summer", 1),
    ]


def test_typical_and_unusual_member_rankings_break_ties_by_lowest_station_id(spark):
    values = {(1, "a"): 3, (1, "b"): -3, (1, "c"): 1, (1, "d"): 98}
    actual = cluster_analysis.find_extreme_members(
        assign_to_fixed_centroids(spark, values), n=2
    )
    assert rows.collect_tuples(
        actual,
        "cluster_id",
        "kind",
        "member_rank",
        "station_id",
        "round(distance / sqrt(12), 6)",
    ) == [
        (1, "typical", 1, "c", 1),
        (1, "typical", 2, "a", 3),
        (1, "unusual", 1, "a", 3),
        (1, "unusual", 2, "b", 3),
        (2, "typical", 1, "d", 2),
        (2, "unusual", 1, "d", 2),
    ]
