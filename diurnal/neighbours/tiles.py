"""NumPy routines for a single tile: a bounded number of a cell's candidate points and queries.

These functions run on the executors. Each tile is processed in batches of spatially close rows.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Relative error tolerance of the floating-point filter; the error of a 14-term dot product is below 5e-15.
ROUNDING_MARGIN = 2e-14
# Within this many units of a tile's centre, twice the margin on two squared norms stays below one.
MAX_FLOAT_SAFE_SPREAD = 3_000_000
EXACT_TYPE = pa.decimal128(38, 0)
CANDIDATE_BATCH_SIZE = 512
QUERY_BATCH_SIZE = 2048
# A point's initial search radius is computed from up to this many nearby points.
INITIAL_SEARCH_SIZE = 2048


class Pairs(NamedTuple):
    """Row indices of queries (`visitor`) and candidates (`resident`), with their exact squared distances."""

    visitor: np.ndarray
    resident: np.ndarray
    squared: np.ndarray

    @classmethod
    def joined(cls, batches: Iterable["Pairs"]) -> "Pairs":
        empty_arrays = [np.empty(0, np.int64)] * len(cls._fields)
        return cls(*map(np.concatenate, zip(empty_arrays, *batches, strict=True)))

    def take(self, selection: np.ndarray) -> "Pairs":
        return Pairs(*(values[selection] for values in self))

    def squared_array(self) -> pa.Array:
        if self.squared.dtype == object:
            return pa.array(self.squared, EXACT_TYPE)
        return pa.array(self.squared).cast(EXACT_TYPE)


def to_vector_matrix(table: pa.Table) -> np.ndarray:
    """Convert the `vector` column of a non-empty table to an integer matrix."""
    return (
        table["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(table.num_rows, -1)
    )


def find_pairs_within_radius(
    queries: pa.Table, candidates: pa.Table
) -> Iterator[Pairs]:
    """Yield batches of pairs whose distance is at most the query's radius (`reach`), each pair exactly once.

    One matrix product gives a lower bound on every squared distance. For typical profiles the bound is less than one
    unit too low, so rounding up is exact. Pairs with extreme values are recomputed with arbitrary-precision integers.
    """
    return _iter_pair_batches(
        to_vector_matrix(queries),
        to_vector_matrix(candidates),
        queries["reach"].to_numpy(),
    )


def find_local_neighbours(points: np.ndarray, k: int) -> tuple[Pairs, np.ndarray]:
    """Return up to `k` nearest-neighbour pairs per point, and for each point an integer radius that covers them."""
    radii = np.zeros(len(points), np.int64)
    for _, region in _split_into_regions(
        points, points, np.zeros(len(points)), max(INITIAL_SEARCH_SIZE, 2 * k + 2)
    ):
        radii[region] = _compute_knn_radius(points[region], k)
    non_self_pairs = (
        pairs.take(pairs.visitor != pairs.resident)
        for pairs in _iter_pair_batches(points, points, radii)
    )
    nearest = merge_nearest_pairs(non_self_pairs, k)
    max_squared = np.zeros(len(points))
    np.maximum.at(max_squared, nearest.visitor, nearest.squared.astype(float))
    return nearest, np.minimum(
        radii, np.ceil(np.sqrt(max_squared)).astype(np.int64) + 1
    )


def merge_nearest_pairs(batches: Iterable[Pairs], k: int) -> Pairs:
    """Merge batches into each query's `k` nearest pairs, sorted by query. Ties go to the lowest candidate index."""
    top_k = Pairs.joined([])
    buffer = []
    n_buffered = 0
    for pairs in batches:
        buffer.append(_take_top_k_by_distance(pairs, k))
        n_buffered += len(buffer[-1].visitor)
        if n_buffered > max(
            len(top_k.visitor), CANDIDATE_BATCH_SIZE * QUERY_BATCH_SIZE
        ):
            top_k = _take_top_k_by_distance(Pairs.joined([top_k, *buffer]), k)
            buffer = []
            n_buffered = 0
    return _take_top_k_by_distance(Pairs.joined([top_k, *buffer]), k)


def build_hyperplane_tree(sample: np.ndarray, depth: int) -> np.ndarray:
    """Build a hyperplane tree that bisects a sample `depth` times, splitting each node on its principal axis.

    Row `n - 1` holds the unit normal and offset of node `n`, whose children are `2n` and `2n + 1`.
    """
    planes = np.zeros((2**depth - 1, sample.shape[1] + 1))
    planes[:, -1] = np.inf
    points_by_node = {1: sample.astype(float)}
    for node in range(1, 2**depth):
        points = points_by_node.pop(node)
        if len(points) > 1:
            normal = _compute_principal_axis(points)
            projections = np.unique(points @ normal)
            mid = len(projections) // 2
            planes[node - 1] = [*normal, (projections[mid - 1] + projections[mid]) / 2]
        is_above = points @ planes[node - 1, :-1] > planes[node - 1, -1]
        points_by_node[2 * node], points_by_node[2 * node + 1] = (
            points[~is_above],
            points[is_above],
        )
    return planes


def label_connected_components(
    src: np.ndarray, dst: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Label nodes 0 to `n_nodes - 1` with the lowest node in their component, given edges `src[i], dst[i]`."""
    labels = np.arange(n_nodes)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(labels, labels[labels]):
            labels = labels[labels]
        needs_merge = labels[src] != labels[dst]
        src = labels[src[needs_merge]]
        dst = labels[dst[needs_merge]]
    return labels


def build_spanning_forest(
    left_ids: pa.ChunkedArray,
    right_ids: pa.ChunkedArray,
    left: np.ndarray,
    right: np.ndarray,
) -> tuple[pa.Array, pa.Array]:
    """Return non-root stations and their roots for the graph with edges `left_ids[left[i]], right_ids[right[i]]`."""
    encoded = pa.concat_arrays(
        [*left_ids.chunks, *right_ids.chunks]
    ).dictionary_encode()
    nodes = encoded.indices.to_numpy().astype(np.int64)
    labels = label_connected_components(
        nodes[left], nodes[len(left_ids) + right], len(encoded.dictionary)
    )
    non_roots = np.flatnonzero(labels != np.arange(len(labels)))
    return encoded.dictionary.take(non_roots), encoded.dictionary.take(
        labels[non_roots]
    )


def _iter_pair_batches(
    queries: np.ndarray, candidates: np.ndarray, radii: np.ndarray
) -> Iterator[Pairs]:
    for query_indices, candidate_indices in _split_into_regions(
        queries, candidates, radii, CANDIDATE_BATCH_SIZE
    ):
        for start in range(0, len(query_indices), QUERY_BATCH_SIZE):
            batch_indices = query_indices[start : start + QUERY_BATCH_SIZE]
            a, b = _centre_matrices(
                queries[batch_indices], candidates[candidate_indices]
            )
            pairs = _compute_exact_pairs(
                a, b, _compute_distance_lower_bounds(a, b), radii[batch_indices]
            )
            yield Pairs(
                batch_indices[pairs.visitor],
                candidate_indices[pairs.resident],
                pairs.squared,
            )


def _split_into_regions(
    queries: np.ndarray, candidates: np.ndarray, radii: np.ndarray, max_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bisect candidates into regions of at most `max_size`, yielding each region's query and candidate indices."""
    stack = [(np.arange(len(queries)), np.arange(len(candidates)))]
    while stack:
        query_indices, candidate_indices = stack.pop()
        if len(candidate_indices) <= max_size:
            yield query_indices, candidate_indices
            continue
        region_points = candidates[candidate_indices].astype(float)
        normal = _compute_principal_axis(region_points)
        projections = region_points @ normal
        query_projections = queries[query_indices] @ normal
        # One extra unit is enough to cover rounding error in a projection.
        margin = radii[query_indices] + 1
        for half in np.array_split(np.argsort(projections), 2):
            overlaps = (query_projections + margin >= projections[half[0]]) & (
                query_projections - margin <= projections[half[-1]]
            )
            if overlaps.any():
                stack.append((query_indices[overlaps], candidate_indices[half]))


def _compute_principal_axis(points: np.ndarray) -> np.ndarray:
    centred = points - points.mean(axis=0)
    return np.linalg.eigh(centred.T @ centred)[1][:, -1]


def _compute_knn_radius(points: np.ndarray, k: int) -> np.ndarray:
    centred, _ = _centre_matrices(points, points)
    lower_bounds = _compute_distance_lower_bounds(centred, centred)
    kth_index = min(k, len(centred) - 1)
    # A bound is too low by at most twice the margin on both squared norms, and nearby points have similar norms.
    kth_squared = np.partition(lower_bounds, kth_index, axis=1)[
        :, kth_index
    ] + 6 * ROUNDING_MARGIN * (centred * centred).sum(axis=1)
    return np.ceil(
        np.sqrt(np.maximum(kth_squared, 0)) * (1 + 4 * ROUNDING_MARGIN)
    ).astype(np.int64)


def _take_top_k_by_distance(pairs: Pairs, k: int) -> Pairs:
    order = np.argsort(pairs.resident, kind="stable")
    for key in (pairs.squared, pairs.visitor):
        order = order[np.argsort(key[order], kind="stable")]
    query_indices = pairs.visitor[order]
    return pairs.take(
        order[np.arange(len(order)) - np.searchsorted(query_indices, query_indices) < k]
    )


def _compute_exact_pairs(
    a: np.ndarray, b: np.ndarray, lower_bounds: np.ndarray, radii: np.ndarray
) -> Pairs:
    rows, columns = np.nonzero(lower_bounds <= (radii.astype(float) ** 2)[:, None])
    needs_exact = (np.linalg.norm(a, axis=1) > MAX_FLOAT_SAFE_SPREAD)[rows] | (
        np.linalg.norm(b, axis=1) > MAX_FLOAT_SAFE_SPREAD
    )[columns]
    squared = np.ceil(np.where(needs_exact, 0, lower_bounds[rows, columns])).astype(
        np.int64
    )
    if not needs_exact.any():
        return Pairs(rows, columns, squared)
    squared = squared.astype(object)
    diffs = (
        a[rows[needs_exact], i] - b[columns[needs_exact], i] for i in range(a.shape[1])
    )
    squared[needs_exact] = sum(
        diff.astype(np.int64).astype(object) ** 2 for diff in diffs
    )
    return Pairs(rows, columns, squared).take(
        squared <= radii.astype(object)[rows] ** 2
    )


def _centre_matrices(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Centre both matrices on the rounded median of `b`, as integer-valued floats, to keep their products small."""
    origin = np.median(b, axis=0).round()
    return a - origin, b - origin


def _compute_distance_lower_bounds(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return lower bounds on all pairwise squared distances, allowing for floating-point rounding error."""
    left = np.column_stack(
        [a, (a * a).sum(axis=1) * (1 - ROUNDING_MARGIN), np.ones(len(a))]
    )
    right = np.column_stack(
        [-2 * b, np.ones(len(b)), (b * b).sum(axis=1) * (1 - ROUNDING_MARGIN)]
    )
    return left @ right.T
