"""Spatial partitioning of each month's profiles into cells, so that neighbour searches stay local.

A cell with too many distinct profiles is split recursively by hyperplanes fitted to a sample, until every cell is
within capacity. Cells therefore adapt to the data's density, and the number of levels grows logarithmically with
its size. The hyperplanes affect only performance: a query is replicated to every cell that may contain a point
within its search radius, so results do not depend on where the splits fall.

Each replica is a shuffled row, and smaller cells mean more replicas per query. Cells are therefore as large as a
task can comfortably hold, and `tiles` does the finer partitioning in memory.

Duplicate profiles cannot be separated by a hyperplane, and queries may be skewed towards one cell. Both sides are
therefore salted: a cell's points (`residents`) into blocks (`block`) and its queries into query groups (`party`).
Each *tile*, one block paired with one query group, is an independent unit of work.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    explode_outer,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from diurnal.lookup import Lookup
from diurnal.neighbours.tiles import build_hyperplane_tree, to_vector_matrix
from diurnal.scratch import materialize
from diurnal.weather import PROFILE_WIDTH

# The vectors of a full block and a full query group take 38 MB.
CELL_CAPACITY = 2**17
# Splits target a size below capacity, so that sampling noise rarely forces another level.
TARGET_FILL = 0.7
SAMPLE_SIZE = 4096
SPLITS_PER_LEVEL = 6
# Eight levels allow 2^48 cells per month. A cell that is still oversized is searched block by block.
MAX_LEVELS = 8
# Size of a query group as a multiple of the block size.
QUERY_GROUP_FACTOR = 2
# Queries per cell are estimated from a sample; the estimate only sets the number of query groups.
PROBE_SAMPLE_FRACTION = 0.05

TILE_KEY = ("cell", "block", "party")
TileFunction = Callable[[pa.Table, pa.Table], dict | Iterator[dict]]


@dataclass(frozen=True)
class Cells:
    """A spatial index that assigns each point (`month, station_id, vector` and any other columns) to one `cell`.

    `residents` holds the indexed points, `levels` the hyperplanes of each level keyed by the cell they split, and
    `sizes` the point count (`n_residents`) of each leaf cell.
    """

    residents: DataFrame
    levels: tuple[Lookup, ...]
    sizes: Lookup
    capacity: int

    @classmethod
    def of(cls, points: DataFrame, capacity: int = CELL_CAPACITY) -> "Cells":
        """Partition points into cells of at most about `capacity` distinct vectors. Materialize `points` first."""
        indexed_points = _assign_root_cells(points)
        levels: list[Lookup] = []
        while True:
            counts = indexed_points.groupBy("cell").agg(
                count("*").alias("n_residents"),
                approx_count_distinct(xxhash64("vector")).alias("n_different"),
            )
            sizes = Lookup.of(
                counts, ["cell"], demand="n_residents", fullest=F.max("n_different")
            )
            if (
                sizes.is_empty
                or sizes.stats["fullest"] <= capacity
                or len(levels) == MAX_LEVELS
            ):
                return cls(indexed_points, tuple(levels), sizes, capacity)
            points_to_split = sizes.attach(indexed_points).where(
                col("n_different") > capacity
            )
            levels.append(_fit_split_trees(points_to_split, capacity, seed=len(levels)))
            indexed_points = materialize(
                _assign_child_cells(indexed_points, levels[-1], margin=lit(0))
            )

    def with_residents(self, indexed_points: DataFrame) -> "Cells":
        """Return a copy of the index that holds `indexed_points`: the same points with additional columns."""
        return replace(self, residents=materialize(indexed_points))

    def blocks(self) -> DataFrame:
        """Return the indexed points with their `block` number."""
        return self.sizes.attach(self.residents).select(
            *self.residents.columns, _assign_salt(self._n_blocks(), "block")
        )

    def meet(
        self,
        queries: DataFrame,
        tile_func: TileFunction,
        schema: str,
        probe: float = 1.0,
        only: str = "true",
    ) -> DataFrame:
        """Compare each query once with every indexed point that may lie within its `reach` (a fixed-point radius).

        `tile_func(queries, candidates)` is called on each tile and returns the columns of `schema`, or yields them in
        batches. A `probe` below 1 searches only the cells within that fraction of the radius, and may miss points.
        `only` is a SQL predicate on a query's columns and its target `cell` and `block`.
        """
        layout = self._layout(queries, probe)
        n_blocks = col("n_blocks")
        n_query_groups = col("n_parties")
        routed = self._visits(queries, probe)
        salted_queries = layout.attach(routed).select(
            *routed.columns,
            _explode_salts(n_blocks, "block"),
            _assign_salt(n_query_groups, "party"),
        )
        salted_candidates = layout.attach(self.residents).select(
            *self.residents.columns,
            _assign_salt(n_blocks, "block"),
            _explode_salts(n_query_groups, "party"),
        )
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        query_columns = salted_queries.columns
        candidate_columns = salted_candidates.columns

        def process_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tile = pa.Table.from_batches(batches)
            query_group = tile.select(query_columns).filter(pc.invert(tile["is_host"]))
            block = tile.select(candidate_columns).filter(tile["is_host"])
            if query_group.num_rows and block.num_rows:
                result = tile_func(query_group.combine_chunks(), block.combine_chunks())
                for columns in [result] if isinstance(result, dict) else result:
                    yield from pa.table(columns, schema=arrow_schema).to_batches()

        # Unlike a cogroup, grouping the union of both sides allows results to be streamed in batches.
        combined = salted_candidates.withColumn("is_host", lit(True)).unionByName(
            salted_queries.where(only).withColumn("is_host", lit(False)),
            allowMissingColumns=True,
        )
        return combined.groupBy(*TILE_KEY).applyInArrow(process_tile, schema)

    def _layout(self, queries: DataFrame, probe: float) -> Lookup:
        """Compute the number of blocks (`n_blocks`) and query groups (`n_parties`) for each cell."""
        sample_counts = (
            self._visits(queries.sample(PROBE_SAMPLE_FRACTION, seed=0), probe)
            .groupBy("cell")
            .count()
        )
        n_queries = coalesce(col("count") / PROBE_SAMPLE_FRACTION, lit(1))
        layout = self.sizes.frame.join(sample_counts, "cell", "left").select(
            "cell",
            self._n_blocks().alias("n_blocks"),
            ceil(n_queries / (self.capacity * QUERY_GROUP_FACTOR)).alias("n_parties"),
            greatest(n_queries, "n_residents").alias("n_rows"),
        )
        return Lookup.of(layout, ["cell"], demand="n_rows")

    def _visits(self, queries: DataFrame, probe: float) -> DataFrame:
        routed = _assign_root_cells(queries)
        for level in self.levels:
            # One extra unit is enough to cover rounding error in the signed distance to a hyperplane.
            routed = _assign_child_cells(routed, level, margin=col("reach") * probe + 1)
        return routed

    def _n_blocks(self) -> Column:
        return ceil(col("n_residents") / self.capacity)


def _assign_root_cells(df: DataFrame) -> DataFrame:
    return df.withColumn("cell", col("month").cast("string"))


def _fit_split_trees(points_to_split: DataFrame, capacity: int, seed: int) -> Lookup:
    """Fit a hyperplane tree (`planes`) to about `SAMPLE_SIZE` distinct profiles of each oversized cell."""
    is_sampled = pmod(xxhash64(lit(seed), "vector"), "n_different") < SAMPLE_SIZE
    sample = (
        points_to_split.where(is_sampled)
        .select("cell", "n_residents", "n_different", "vector")
        .distinct()
    )

    def fit_tree(cell_sample: pa.Table) -> pa.Table:
        n_leaves = cell_sample["n_different"][0].as_py() / (capacity * TARGET_FILL)
        depth = min(math.ceil(math.log2(n_leaves)), SPLITS_PER_LEVEL)
        tree = {
            "depth": [depth],
            "planes": [
                build_hyperplane_tree(to_vector_matrix(cell_sample), depth).tolist()
            ],
        }
        return pa.table(
            {
                "cell": cell_sample["cell"][:1],
                "n_rows": cell_sample["n_residents"][:1],
                **tree,
            }
        )

    schema = "cell string, n_rows bigint, depth bigint, planes array<array<double>>"
    return Lookup.of(
        sample.groupBy("cell").applyInArrow(fit_tree, schema), ["cell"], demand="n_rows"
    )


def _assign_child_cells(df: DataFrame, level: Lookup, margin: Column) -> DataFrame:
    """Assign rows of split cells to child cells. Rows within `margin` of a hyperplane are replicated to both sides."""
    signed_distance = (
        " + ".join(f"vector[{i}] * plane[{i}]" for i in range(PROFILE_WIDTH))
        + f" - plane[{PROFILE_WIDTH}]"
    )
    signed_distances = f"transform(transform(nodes, node -> planes[node - 1]), plane -> {signed_distance})"
    children = (
        "sequence(2 * node + int(height > margin), 2 * node + int(height > -margin))"
    )
    next_nodes = (
        f"flatten(zip_with(nodes, {signed_distances}, (node, height) -> {children}))"
    )
    leaves = expr(
        f"aggregate(sequence(1, depth), array(1), (nodes, cut) -> {next_nodes})"
    )
    assigned = level.attach(df.withColumn("margin", margin), "left").withColumn(
        "piece", explode_outer(leaves)
    )
    return assigned.withColumn("cell", concat_ws("/", "cell", "piece")).select(
        *df.columns
    )


def _assign_salt(n_buckets: Column, name: str) -> Column:
    return pmod(xxhash64("station_id"), n_buckets).alias(name)


def _explode_salts(n_buckets: Column, name: str) -> Column:
    return explode(sequence(lit(0), n_buckets - 1)).alias(name)
