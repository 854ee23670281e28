"""Density-based clustering of similar stations (DBSCAN; Ester, Kriegel, Sander and Xu, 1996).

Neighbour pairs stay within their tile and are never shuffled. The first pass counts neighbours, and the second
labels the connected core points of each tile with a local *root*. Only roots that share a core point then need
to be merged across tiles.
"""

from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, count, expr, struct

from diurnal.lookup import Lookup
from diurnal.neighbours import tiles
from diurnal.neighbours.cells import CELL_CAPACITY, Cells
from diurnal.neighbours.components import LOCAL_EDGE_THRESHOLD, connected_components
from diurnal.neighbours.search import SITE_KEY, deduplicate_points, with_radius
from diurnal.operators.points import Points
from diurnal.scratch import materialize
from diurnal.weather import PROFILE_KEY

_KEY = list(PROFILE_KEY)
_LINK_SCHEMA = "month int, station_id string, root_id string, core_id string, squared_distance decimal(38,0)"


def density_groups(
    profiles: DataFrame,
    radius: Decimal | int,
    min_neighbours: int,
    capacity: int = CELL_CAPACITY,
    finishing_edges: int = LOCAL_EDGE_THRESHOLD,
) -> DataFrame:
    """Run DBSCAN per month, returning each complete profile's `n_neighbours` within `radius`, `role` and `group_id`.

    A `core` point has at least `min_neighbours` neighbours. Connected core points form a group, identified by its
    lowest core station id. A `border` point joins the group of its nearest core neighbour; the rest are `noise`.
    """
    points = Points.of_profiles(profiles).frame
    # Identical profiles get the same result, so deduplicate them and keep the lowest station id as representative.
    cells = Cells.of(deduplicate_points(points), capacity)

    tile_counts = cells.meet(
        with_radius(cells.residents, radius),
        _count_neighbours_in_tile,
        "month int, station_id string, n bigint",
    )
    counts = tile_counts.groupBy(*PROFILE_KEY).agg(
        (F.sum("n") - 1).alias("n_neighbours")
    )
    flagged_points = cells.residents.join(counts, _KEY).withColumn(
        "is_core", col("n_neighbours") >= min_neighbours
    )
    cells = cells.with_residents(flagged_points)

    links = cells.meet(
        with_radius(cells.residents.where("is_core"), radius),
        _link_core_points_in_tile,
        _LINK_SCHEMA,
    )
    # Only duplicated profiles still need their vector, as the join key back to their other stations.
    sites = cells.residents.withColumn("vector", expr("if(copies > 1, vector, NULL)"))
    labelled_sites = sites.join(
        _assign_group_ids(links, finishing_edges), _KEY, "left"
    ).selectExpr(
        *SITE_KEY,
        "station_id",
        "copies",
        "n_neighbours",
        "group_id",
        "CASE WHEN is_core THEN 'core' WHEN group_id IS NULL THEN 'noise' ELSE 'border' END AS role",
    )
    return _expand_sites_to_stations(materialize(labelled_sites), points).select(
        *PROFILE_KEY, "n_neighbours", "role", "group_id"
    )


def _expand_sites_to_stations(sites: DataFrame, points: DataFrame) -> DataFrame:
    """Expand each site (a distinct profile within a month) to one row per station."""
    duplicated_sites = Lookup.of(
        sites.where("copies > 1").drop("station_id"), SITE_KEY, demand="copies"
    )
    return sites.where("copies = 1").unionByName(duplicated_sites.attach(points))


def _assign_group_ids(links: DataFrame, finishing_edges: int) -> DataFrame:
    """Return the `group_id` of every core and border site."""
    # A core site takes its lowest root, and a border site takes the root of its nearest core.
    site_roots = materialize(
        links.groupBy(*PROFILE_KEY).agg(
            F.min(struct("squared_distance", "core_id", "root_id"))["root_id"].alias(
                "root_id"
            ),
            collect_set(expr("if(core_id IS NULL, root_id, NULL)")).alias("roots"),
        )
    )
    edges = site_roots.selectExpr(
        "month", "root_id AS station_id", "explode(roots) AS other_id"
    )
    components = connected_components(
        edges.where("station_id != other_id").distinct(), finishing_edges
    )

    roots = site_roots.groupBy("month", "root_id").agg(count("*").alias("n_sites"))
    roots = roots.join(
        components.withColumnRenamed("station_id", "root_id"),
        ["month", "root_id"],
        "left",
    )
    roots = materialize(roots.withColumn("component", coalesce("component", "root_id")))
    # A group's lowest core id is a root in every tile that contains it, so the lowest root is the group id.
    group_ids = roots.groupBy("month", "component").agg(
        F.min("root_id").alias("group_id"), count("*").alias("size")
    )
    relabelled_roots = (
        Lookup.of(group_ids, ("month", "component"), demand="size")
        .attach(roots)
        .where("root_id != group_id")
    )
    root_to_group = Lookup.of(
        relabelled_roots.drop("component", "size"),
        ("month", "root_id"),
        demand="n_sites",
    )
    return root_to_group.attach(site_roots.drop("roots"), "left").selectExpr(
        *_KEY, "coalesce(group_id, root_id) AS group_id"
    )


def _count_neighbours_in_tile(visitors: pa.Table, residents: pa.Table) -> dict:
    """Count the query stations (`visitors`) in range of each candidate (`residents`), including duplicates."""
    copies = visitors["copies"].to_numpy()
    counts = np.zeros(residents.num_rows, np.int64)
    for pairs in tiles.find_pairs_within_radius(visitors, residents):
        np.add.at(counts, pairs.resident, copies[pairs.visitor])
    return {
        "month": residents["month"],
        "station_id": residents["station_id"],
        "n": counts,
    }


def _link_core_points_in_tile(cores: pa.Table, residents: pa.Table) -> dict:
    """Label each core point that has a neighbour in this tile with the lowest locally connected core id (`root_id`).

    Non-core candidates that have a core neighbour are returned with the nearest such core and its root.
    """
    station_ids = (
        pa.chunked_array([*cores["station_id"].chunks, *residents["station_id"].chunks])
        .unique()
        .sort()
    )
    core_nodes, candidate_nodes = (
        pc.index_in(table["station_id"], station_ids).to_numpy()
        for table in (cores, residents)
    )
    is_core = residents["is_core"].to_numpy()
    roots = np.arange(len(station_ids))
    is_linked = np.zeros(len(station_ids), bool)
    border_batches = []
    for pairs in tiles.find_pairs_within_radius(cores, residents):
        src = core_nodes[pairs.visitor]
        dst = candidate_nodes[pairs.resident]
        is_core_pair = is_core[pairs.resident]
        is_linked[src] = True
        needs_merge = is_core_pair & (roots[src] != roots[dst])
        roots = tiles.label_connected_components(
            roots[src[needs_merge]], roots[dst[needs_merge]], len(station_ids)
        )[roots]
        border_batches.append(
            tiles.merge_nearest_pairs(
                [tiles.Pairs(dst, src, pairs.squared).take(~is_core_pair)], 1
            )
        )
    linked_cores = np.flatnonzero(is_linked)
    border_pairs = tiles.merge_nearest_pairs(border_batches, 1)
    border_nodes, nearest_cores, _ = border_pairs
    return {
        "month": pa.repeat(
            residents["month"][0], len(linked_cores) + len(border_nodes)
        ),
        "station_id": station_ids.take(np.concatenate([linked_cores, border_nodes])),
        "root_id": station_ids.take(
            roots[np.concatenate([linked_cores, nearest_cores])]
        ),
        "core_id": pa.concat_arrays(
            [
                pa.nulls(len(linked_cores), station_ids.type),
                station_ids.take(nearest_cores),
            ]
        ),
        "squared_distance": pa.concat_arrays(
            [
                pa.nulls(len(linked_cores), tiles.EXACT_TYPE),
                border_pairs.squared_array(),
            ]
        ),
    }
