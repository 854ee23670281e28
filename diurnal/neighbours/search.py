"""K-nearest-neighbour and radius searches over the complete profiles of each month."""

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    sort_array,
    sqrt,
)

from diurnal.frames import top_n_per_group
from diurnal.functions.exact import FIXED_POINT_SCALE
from diurnal.functions.vectors import to_unscaled_distance
from diurnal.lookup import Lookup
from diurnal.neighbours import tiles
from diurnal.neighbours.cells import CELL_CAPACITY, Cells
from diurnal.operators.points import Points
from diurnal.scratch import materialize
from diurnal.weather import PROFILE_KEY

# Exceeds the maximum possible distance between two profiles.
UNBOUNDED_RADIUS = 10**14
# In twelve dimensions any one direction accounts for little of a distance, so few neighbours lie more than this
# fraction of the radius beyond a hyperplane.
APPROXIMATE_PROBE = 0.5
# Probing prunes only whole cells, so approximate search uses small ones.
APPROXIMATE_CAPACITY = 2048
# A profile is an outlier if its search radius exceeds this multiple of its block's median radius.
OUTLIER_FACTOR = 8

PAIR_SCHEMA = (
    "month int, station_id string, neighbour_id string, squared_distance decimal(38,0)"
)
SITE_KEY = ("month", "vector")


def find_nearest_neighbours(
    profiles: DataFrame, k: int, probe: float = 1.0, capacity: int | None = None
) -> DataFrame:
    """Return the `k` nearest other stations for each profile, as `neighbour_rank, neighbour_id, distance`.

    Searching a profile's own block gives an upper bound on the distance to its `k`-th neighbour; other blocks are
    then searched within that radius. Results are exact, with ties broken by lowest id. A `probe` below 1, such as
    `APPROXIMATE_PROBE`, searches fewer cells. It still returns `k` stations with exact distances, but a few may
    not be among the true nearest neighbours.
    """
    points = Points.of_profiles(profiles).frame
    # Only the first k + 1 duplicates of a profile can be returned as neighbours, and the rest need no search.
    capped_points = materialize(
        top_n_per_group(points, SITE_KEY, ["station_id"], k + 1, "copy")
    )
    cells = Cells.of(
        capped_points.drop("copy"),
        capacity or (APPROXIMATE_CAPACITY if probe < 1 else CELL_CAPACITY),
    )
    queries = _tighten_outlier_radii(cells, _search_local_block(cells, k), k)
    neighbours = _search_top_k(cells, queries, k, probe).select(
        *PROFILE_KEY,
        "neighbour_rank",
        "neighbour_id",
        to_unscaled_distance("squared_distance").alias("distance"),
    )
    return neighbours.unionByName(
        _get_excess_duplicate_neighbours(points, capped_points, k)
    )


def find_close_pairs(
    profiles: DataFrame, radius: Decimal | int, capacity: int = CELL_CAPACITY
) -> DataFrame:
    """Return all station pairs at most `radius` apart in any month, with their `close_months` and `min_distance`.

    The search runs on deduplicated profiles. Each pair of cells is compared in one direction only, from the lower
    cell id to the higher.
    """

    def find_pairs_in_tile(queries: pa.Table, candidates: pa.Table) -> Iterator[dict]:
        is_cross_cell = pc.not_equal(queries["home"], queries["cell"])
        for pairs in tiles.find_pairs_within_radius(queries, candidates):
            is_ordered = pc.less(
                queries["station_id"].take(pairs.visitor),
                candidates["station_id"].take(pairs.resident),
            )
            keep_mask = np.asarray(
                pc.or_(is_cross_cell.take(pairs.visitor), is_ordered), dtype=bool
            )
            yield _build_pair_columns(pairs.take(keep_mask), queries, candidates)

    points = Points.of_profiles(profiles).frame
    sites = deduplicate_points(points)
    cells = Cells.of(sites, capacity)
    queries = with_radius(cells.residents, radius).withColumn("home", col("cell"))
    site_pairs = cells.meet(
        queries, find_pairs_in_tile, PAIR_SCHEMA, only="cell >= home"
    )
    id_columns = "station_id", "neighbour_id"
    pairs = _expand_to_station_pairs(site_pairs, sites, points)
    return pairs.groupBy(
        least(*id_columns).alias("station_a"), greatest(*id_columns).alias("station_b")
    ).agg(
        sort_array(collect_list("month")).alias("close_months"),
        to_unscaled_distance(F.min("squared_distance")).alias("min_distance"),
    )


def deduplicate_points(points: DataFrame) -> DataFrame:
    """Return one row per site (distinct month and vector), with its lowest `station_id` and row count (`copies`)."""
    sites = points.groupBy(*SITE_KEY).agg(
        F.min("station_id").alias("station_id"), count("*").alias("copies")
    )
    return materialize(sites)


def with_radius(points: DataFrame, radius: Decimal | int) -> DataFrame:
    """Add a constant search radius, in fixed-point units, as the `reach` column."""
    scaled_radius = Decimal(str(radius)) * FIXED_POINT_SCALE
    if scaled_radius < 0 or scaled_radius != int(scaled_radius):
        raise ValueError(
            f"a radius is a distance of at most four decimals, not {radius}"
        )
    return points.withColumn("reach", lit(int(scaled_radius)).cast("bigint"))


def _expand_to_station_pairs(
    site_pairs: DataFrame, sites: DataFrame, points: DataFrame
) -> DataFrame:
    """Expand site pairs to station pairs (`PAIR_SCHEMA`), including pairs of stations that share a site."""
    duplicated_sites = Lookup.of(
        sites.where("copies > 1").withColumnRenamed("station_id", "site"),
        SITE_KEY,
        demand="copies",
    )
    if duplicated_sites.is_empty:
        return site_pairs
    members = Lookup.of(
        duplicated_sites.attach(points).selectExpr(
            "month", "site", "station_id AS member"
        ),
        ("month", "site"),
    )

    def expand_endpoint(pairs: DataFrame, id_column: str) -> DataFrame:
        joined = members.attach(pairs.withColumnRenamed(id_column, "site"), "left")
        return joined.withColumn(id_column, coalesce("member", "site")).drop(
            "member", "site"
        )

    self_pairs = duplicated_sites.frame.selectExpr(
        "month", "site AS station_id", "site AS neighbour_id", "0 AS squared_distance"
    )
    pairs = site_pairs.unionByName(self_pairs).withColumn(
        "is_within", expr("station_id = neighbour_id")
    )
    # Expanding the second endpoint fans out duplicated sites again, so repartition first to avoid skew.
    n_partitions = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left_expanded = expand_endpoint(pairs, "station_id").repartition(
        n_partitions, "station_id"
    )
    return (
        expand_endpoint(left_expanded, "neighbour_id")
        .where("NOT is_within OR station_id < neighbour_id")
        .drop("is_within")
    )


def _search_local_block(cells: Cells, k: int) -> DataFrame:
    """Return each point with its `k` `nearest` in its own block, their bounding radius (`reach`) and `is_outlier`."""

    def search_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("station_id")
        pairs, radii = tiles.find_local_neighbours(tiles.to_vector_matrix(block), k)
        if block.num_rows <= k:
            radii[:] = UNBOUNDED_RADIUS
        neighbours = (
            pa.table(_build_pair_columns(pairs, block, block))
            .drop_columns(list(PROFILE_KEY))
            .to_struct_array()
        )
        offsets = np.searchsorted(pairs.visitor, np.arange(block.num_rows + 1))
        return pa.table(
            {
                **{name: block[name] for name in (*PROFILE_KEY, "vector")},
                "home": block["cell"],
                "home_block": block["block"],
                "nearest": pa.ListArray.from_arrays(
                    offsets, neighbours.combine_chunks()
                ),
                "reach": radii,
                "is_outlier": radii > OUTLIER_FACTOR * np.median(radii),
            }
        )

    schema = """month int, station_id string, vector array<bigint>, home string, home_block bigint,
        nearest array<struct<neighbour_id string, squared_distance decimal(38,0)>>, reach bigint, is_outlier boolean"""
    return materialize(
        cells.blocks().groupBy("cell", "block").applyInArrow(search_block, schema)
    )


def _tighten_outlier_radii(cells: Cells, queries: DataFrame, k: int) -> DataFrame:
    """Shrink outliers' search radii by running approximate searches with increasing probe fractions.

    The radius from an outlier's own block covers most of its month's data, although similar outliers are usually
    only a few cells away. The more cells there are, the more these extra passes save.
    """
    if len(cells.levels) < 2:
        return queries
    outliers = queries.where("is_outlier")
    for exponent in range(len(cells.levels) - 1, 0, -1):
        neighbours = _search_top_k(cells, outliers, k, probe=OUTLIER_FACTOR**-exponent)
        radii = neighbours.groupBy(*PROFILE_KEY).agg(
            (ceil(sqrt(F.max("squared_distance"))) + 1).alias("reach")
        )
        outliers = materialize(outliers.drop("reach").join(radii, list(PROFILE_KEY)))
    return queries.where("NOT is_outlier").unionByName(outliers)


def _search_top_k(cells: Cells, queries: DataFrame, k: int, probe: float) -> DataFrame:
    """Return each query's `k` nearest across its own and the probed blocks, as `PAIR_SCHEMA` plus `neighbour_rank`."""

    def find_nearest_in_tile(query_group: pa.Table, block: pa.Table) -> dict:
        block = block.sort_by("station_id")
        return _build_pair_columns(
            tiles.merge_nearest_pairs(
                tiles.find_pairs_within_radius(query_group, block), k
            ),
            query_group,
            block,
        )

    other_block_filter = "cell != home OR block != home_block"
    cross_block_pairs = cells.meet(
        queries.drop("nearest"),
        find_nearest_in_tile,
        PAIR_SCHEMA,
        probe,
        only=other_block_filter,
    )
    candidates = cross_block_pairs.unionByName(
        queries.select(*PROFILE_KEY, inline("nearest"))
    )
    return top_n_per_group(
        candidates,
        PROFILE_KEY,
        ["squared_distance", "neighbour_id"],
        k,
        "neighbour_rank",
    )


def _build_pair_columns(
    pairs: tiles.Pairs, queries: pa.Table, candidates: pa.Table
) -> dict:
    return {
        "month": queries["month"].take(pairs.visitor),
        "station_id": queries["station_id"].take(pairs.visitor),
        "neighbour_id": candidates["station_id"].take(pairs.resident),
        "squared_distance": pairs.squared_array(),
    }


def _get_excess_duplicate_neighbours(
    points: DataFrame, capped_points: DataFrame, k: int
) -> DataFrame:
    """For duplicates of a profile beyond the first `k + 1`, return the first `k` as neighbours at distance 0."""
    sites_at_cap = capped_points.where(col("copy") == k + 1).select(*SITE_KEY)
    grouped_by_site = capped_points.join(
        sites_at_cap, list(SITE_KEY), "left_semi"
    ).groupBy(*SITE_KEY)
    lowest_ids = Lookup.of(
        grouped_by_site.agg(sort_array(collect_list("station_id")).alias("firsts")),
        SITE_KEY,
    )
    excess_duplicates = lowest_ids.attach(points).where(
        col("station_id") > get("firsts", k)
    )
    neighbours = excess_duplicates.select(
        *PROFILE_KEY, posexplode(F.slice("firsts", 1, k)).alias("place", "neighbour_id")
    )
    return neighbours.selectExpr(
        *PROFILE_KEY, "place + 1 AS neighbour_rank", "neighbour_id", "0D AS distance"
    )
