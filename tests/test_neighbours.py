"""Tests for neighbour searches. Small cell capacities make small tables span multiple levels, blocks and tiles."""

import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from diurnal.neighbours.cells import CELL_CAPACITY, Cells
from diurnal.neighbours.components import connected_components
from diurnal.neighbours.density import density_groups
from diurnal.neighbours.search import (
    APPROXIMATE_PROBE,
    find_close_pairs,
    find_nearest_neighbours,
    with_radius,
)
from diurnal.neighbours.tiles import (
    CANDIDATE_BATCH_SIZE,
    QUERY_BATCH_SIZE,
    label_connected_components,
    find_pairs_within_radius,
)
from diurnal.operators.points import with_vector
from diurnal.queries import neighbours_sql
from diurnal.queries.tables import Tables
from tests import rows
from tests.comparison import assert_same_table, run_sql

SEARCH_CASES = {
    "nearest": (
        lambda profiles: find_nearest_neighbours(profiles, 5, capacity=12),
        neighbours_sql.NEAREST_STATIONS,
    ),
    "close": (
        lambda profiles: find_close_pairs(profiles, 2, capacity=4),
        neighbours_sql.CLOSE_PAIRS,
    ),
    "dense": (
        lambda profiles: density_groups(profiles, 3, 3, capacity=4),
        neighbours_sql.DENSITY_GROUPS,
    ),
}


def generate_uniform_profiles(count: int) -> np.ndarray:
    """Generate profiles uniformly distributed over all 12 dimensions, the worst case for pruning."""
    return np.random.default_rng(7).integers(0, 100, (count, 12))


@pytest.mark.parametrize("name", SEARCH_CASES)
def test_search_with_small_cells_matches_reference_sql(spark, odd_dir, name):
    search, reference_sql = SEARCH_CASES[name]
    assert_same_table(
        search(Tables(spark, odd_dir).complete_profiles()),
        run_sql(odd_dir, reference_sql),
    )


def test_approximate_probe_has_high_recall(spark):
    values = generate_uniform_profiles(2000)
    distances = np.sqrt(((values[:, None] - values) ** 2).sum(axis=2))
    kth_distance = np.sort(distances)[:, 5]
    profiles = rows.profiles(spark, {(1, str(i)): x for i, x in enumerate(values)})
    actual = (
        find_nearest_neighbours(profiles, 5, APPROXIMATE_PROBE, capacity=100)
        .toArrow()
        .to_pandas()
    )
    station = actual.station_id.astype(int)
    neighbour = actual.neighbour_id.astype(int)
    assert (actual.groupby("station_id").neighbour_id.nunique() == 5).all() and len(
        actual
    ) == 5 * len(values)
    np.testing.assert_allclose(actual.distance, distances[station, neighbour])
    assert 0.95 <= (distances[station, neighbour] <= kth_distance[station]).mean() < 1


def test_tile_sizes_and_comparisons_stay_bounded_with_many_duplicate_profiles(spark):
    values = [*generate_uniform_profiles(2000), *[[50] * 12] * 1000]
    points = with_vector(
        rows.profiles(spark, {(1, str(i)): x for i, x in enumerate(values)})
    ).drop("features")
    cells = Cells.of(points, capacity=20)
    tiles = cells.meet(
        with_radius(cells.residents, 2),
        lambda queries, candidates: {
            "visitors": [queries.num_rows],
            "residents": [candidates.num_rows],
        },
        "visitors bigint, residents bigint",
    )
    sizes = tiles.toArrow().to_pandas()
    assert len(cells.levels) > 1
    assert sizes.visitors.max() < 150 and sizes.residents.max() < 50
    assert (sizes.visitors * sizes.residents).sum() < 1.2 * 1000**2


@pytest.mark.parametrize("finishing_edges", [10_000, 150])
def test_chains_and_stars_form_one_component_each(spark, finishing_edges):
    order = random.Random(3).sample(range(300), 300)
    edges = [(1, f"chain{a}", f"chain{b}") for a, b in pairwise(order)]
    edges += [(1, "star", f"star{i}") for i in range(100)] + [(2, "chain0", "star")]
    graph = rows.table(spark, edges, "month int, station_id string, other_id string")
    labels = connected_components(graph, finishing_edges)
    component_by_node = {
        (month, station): component
        for month, station, component in rows.collect_tuples(labels)
    }
    components = {}
    for month, *stations in edges:
        for station in stations:
            components.setdefault(
                (month, component_by_node.get((month, station), station)), set()
            ).add(station)
    assert sorted(map(len, components.values())) == [2, 101, 300]


def test_density_groups_are_preserved_by_edge_contraction(spark):
    positions = (
        {f"a{i:02d}": 2 * i for i in range(20)}
        | {f"b{i}": 100 + 2 * i for i in range(6)}
        | {"lone": 70}
    )
    profiles = rows.profiles(
        spark, {(1, station): [x, *[0] * 11] for station, x in positions.items()}
    )
    actual = (
        density_groups(profiles, radius=2, min_neighbours=2, finishing_edges=5)
        .groupBy("group_id", "role")
        .count()
    )
    expected_groups = [
        ("a01", "border", 2),
        ("a01", "core", 18),
        ("b1", "border", 2),
        ("b1", "core", 4),
    ]
    assert rows.collect_tuples(actual) == [(None, "noise", 1), *expected_groups]


def test_rows_are_not_replicated_when_month_fits_in_one_task(spark):
    feature_exprs = ", ".join(f"pmod(xxhash64(id, {i}), 100000)" for i in range(12))
    cells = Cells.of(
        spark.range(20_000).selectExpr(
            "1 AS month", "string(id) station_id", f"array({feature_exprs}) vector"
        )
    )
    tile_sizes = cells.meet(
        with_radius(cells.residents, 3),
        lambda queries, candidates: {
            "visitors": [queries.num_rows],
            "residents": [candidates.num_rows],
        },
        "visitors bigint, residents bigint",
    )
    assert rows.collect_tuples(tile_sizes, "sum(visitors)", "sum(residents)") == [
        (20_000, 20_000)
    ]


def test_dense_tile_yields_pairs_in_bounded_batches():
    tile = pa.table(
        {"vector": generate_uniform_profiles(3000).tolist(), "reach": [1000] * 3000}
    )
    sizes = [len(pairs.visitor) for pairs in find_pairs_within_radius(tile, tile)]
    assert (
        sum(sizes) == 3000**2 and max(sizes) <= CANDIDATE_BATCH_SIZE * QUERY_BATCH_SIZE
    )


@pytest.mark.parametrize("capacity", [1500, CELL_CAPACITY])
def test_batched_searches_match_brute_force(spark, capacity):
    # A coarse grid produces duplicates, tied distances and pairs exactly at the radius; the last rows are outliers.
    values = np.pad(
        np.random.default_rng(5).integers(0, 40, (2500, 3)), ((0, 0), (0, 9))
    )
    values[-8:, 5] = 99_999_999
    ids = [f"{i:04d}" for i in range(len(values))]
    profiles = rows.profiles(
        spark, {(1, station): x for station, x in zip(ids, values, strict=True)}
    )
    squared_distances = sum((column[:, None] - column) ** 2 for column in values.T)
    np.fill_diagonal(squared_distances, squared_distances.max() + 1)
    is_near = squared_distances <= 9

    close_pairs = rows.collect_tuples(
        find_close_pairs(profiles, 3, capacity), "int(station_a)", "int(station_b)"
    )
    assert close_pairs == list(zip(*np.nonzero(np.triu(is_near)), strict=True))

    nearest = find_nearest_neighbours(profiles, 5, capacity=capacity)
    ranked_ids = [
        neighbour_id
        for *_, neighbour_id in rows.collect_tuples(
            nearest, "station_id", "neighbour_rank", "int(neighbour_id)"
        )
    ]
    assert (
        ranked_ids
        == np.argsort(squared_distances, kind="stable")[:, :5].ravel().tolist()
    )

    neighbour_counts = is_near.sum(axis=1)
    is_core = neighbour_counts >= 3
    groups = label_connected_components(
        *np.nonzero(is_near & is_core & is_core[:, None]), len(ids)
    )
    expected = []
    for i, nearest_core in enumerate(
        np.where(is_core, squared_distances, squared_distances.max()).argmin(axis=1)
    ):
        non_core_label = (
            ("border", ids[groups[nearest_core]])
            if is_near[i, nearest_core]
            else ("noise", None)
        )
        expected.append(
            (
                1,
                ids[i],
                neighbour_counts[i],
                *(("core", ids[groups[i]]) if is_core[i] else non_core_label),
            )
        )
    assert rows.collect_tuples(density_groups(profiles, 3, 3, capacity)) == expected


def test_negative_radius_is_rejected(spark):
    with pytest.raises(ValueError, match="radius"):
        with_radius(spark.range(1), -1)
