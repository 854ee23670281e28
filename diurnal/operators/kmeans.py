"""Lloyd's k-means, fitted for many groups at once in exact arithmetic.

MLlib fits one model per call, does not accept initial centroids and cannot floor them between steps. Here
each step updates all groups: every task assigns its rows to centroids and shuffles only per-cluster partial
sums. The rows themselves are not shuffled, so skew across groups does not matter.
"""

from collections.abc import Iterator, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct, transform

from diurnal.frames import top_n_per_group
from diurnal.functions.draws import hash_bucket, seeded_hash
from diurnal.functions.exact import WIDE_INTEGER, floor_div
from diurnal.functions.vectors import vector_sum
from diurnal.operators.assignment import Centroids, assign_nearest
from diurnal.operators.points import Points, with_vector
from diurnal.scratch import cached
from diurnal.weather import MONTH_KEY, PROFILE_KEY, PROFILE_WIDTH

InitMethod = Literal["sample", "bucket"]


@dataclass(frozen=True)
class KMeansOptions:
    """K-means hyperparameters.

    `passes` includes initialization, so 5 passes are initialization plus four steps. With `init="sample"` the
    initial centroids are the `k` rows with the lowest seeded hashes. With `init="bucket"` rows are hashed into
    `k` buckets and one row is taken from each non-empty bucket, which can yield fewer than `k` clusters.
    """

    passes: int = 5
    k: int = 3
    seed: int = 42
    init: InitMethod = "sample"

    def __post_init__(self) -> None:
        if self.passes < 1 or self.k < 1:
            raise ValueError(
                f"passes and k must be at least 1, not {self.passes} and {self.k}"
            )
        if self.init not in ("sample", "bucket"):
            raise ValueError(f"init must be 'sample' or 'bucket', not {self.init!r}")

    @property
    def steps(self) -> int:
        return self.passes - 1


DEFAULT_OPTIONS = KMeansOptions()


@dataclass(frozen=True)
class ClusteringResult:
    """Result of one pass: the `assignments` to the `previous` centroids, and the updated `centroids`.

    Points are not reassigned after the final update. `assignments` is lazy and costs a scan only if used.
    """

    assignments: DataFrame
    previous: Centroids
    centroids: Centroids


def assign_random_buckets(
    df: DataFrame, k: int, seed: int, identity: Sequence[str] = PROFILE_KEY
) -> DataFrame:
    """Add each row's seeded hash as `draw` and its uniform hash bucket, from 1 to `k`, as `cluster_id`."""
    return df.withColumn("draw", seeded_hash(seed, *identity)).withColumn(
        "cluster_id", hash_bucket(col("draw"), k)
    )


def select_lowest_draws(
    df: DataFrame, groups: Sequence[str], draw: Column, k: int
) -> DataFrame:
    """Select up to `k` rows per group with the lowest `draw`, using their rank as `cluster_id`."""
    return top_n_per_group(
        df.withColumn("draw", draw), groups, ["draw"], k, "cluster_id"
    )


def select_initial_centroids(
    df: DataFrame,
    options: KMeansOptions = DEFAULT_OPTIONS,
    groups: Sequence[str] = MONTH_KEY,
    identity: Sequence[str] = PROFILE_KEY,
) -> DataFrame:
    """Select the initial centroid rows and their `cluster_id`. Bucket initialization also adds `bucket_size`."""
    if options.init == "sample":
        return select_lowest_draws(
            df, groups, seeded_hash(options.seed, *identity), options.k
        )
    value_columns = [name for name in df.columns if name not in groups]
    buckets = assign_random_buckets(df, options.k, options.seed, identity).groupBy(
        *groups, "cluster_id"
    )
    seeds = buckets.agg(
        count("*").alias("bucket_size"),
        F.min(struct("draw", *value_columns)).alias("chosen"),
    )
    return seeds.select(*groups, "cluster_id", "bucket_size", "chosen.*")


def initialize_clustering(seeds: DataFrame, groups: Sequence[str]) -> ClusteringResult:
    """Build the initial result, in which each seed row is the centroid and only member of its cluster."""
    seeds = with_vector(seeds)
    centroids = Centroids.from_vectors(seeds, groups, n_members=1)
    zero_distances = {
        "squared_distance": lit(0).cast(WIDE_INTEGER),
        "distance": lit(0.0),
    }
    return ClusteringResult(seeds.withColumns(zero_distances), centroids, centroids)


def start(
    points: Points,
    options: KMeansOptions = DEFAULT_OPTIONS,
    identity: Sequence[str] = PROFILE_KEY,
) -> ClusteringResult:
    """Initialize a run with random centroids, sampled by hashing the seed and the `identity` columns."""
    return initialize_clustering(
        select_initial_centroids(points.frame, options, points.groups, identity),
        points.groups,
    )


def update_centroids(
    assignments: DataFrame,
    groups: Sequence[str] = MONTH_KEY,
    width: int = PROFILE_WIDTH,
    sum_type: str = WIDE_INTEGER,
    weight: str | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Compute `n_members`, the floored mean `vector` and any extra `aggregates` for each non-empty cluster."""
    sums = assignments.groupBy(*groups, "cluster_id").agg(
        (F.sum(weight) if weight else count("*")).alias("n_members"),
        vector_sum("vector", width, sum_type, weight).alias("sums"),
        *(column.alias(name) for name, column in aggregates.items()),
    )
    mean = transform("sums", lambda total: floor_div(total, col("n_members")))
    return sums.select(
        *groups, "cluster_id", "n_members", mean.alias("vector"), *aggregates
    )


def merge_centroids(previous: Centroids, updates: DataFrame) -> Centroids:
    """Merge the output of `update_centroids` into the model. Empty clusters keep their previous centroid."""
    # A union costs one small shuffle where an outer join would cost two.
    combined = previous.packed.unionByName(updates, allowMissingColumns=True)
    grouped = combined.groupBy(*previous.groups).agg(
        expr("any_value(clusters, true) AS clusters"),
        expr("""map_from_entries(
                   collect_list(struct(cluster_id, struct(vector, n_members))) FILTER (WHERE cluster_id IS NOT NULL)
               ) AS moved"""),
    )
    merge_sql = """transform(clusters, old -> named_struct(
                     'cluster_id', old.cluster_id,
                     'vector', coalesce(moved[old.cluster_id].vector, old.vector),
                     'previous', old.vector,
                     'n_members', coalesce(moved[old.cluster_id].n_members, 0L))) AS clusters"""
    return Centroids.from_packed(
        grouped.select(*previous.groups, expr(merge_sql)), previous.groups
    )


def run_kmeans_step(points: Points, centroids: Centroids) -> ClusteringResult:
    """Assign every point to its nearest centroid, then update each centroid to the floored mean of its members."""
    assignments = assign_nearest(points.frame, centroids)
    updates = update_centroids(
        assignments, points.groups, centroids.width, points.sum_type, points.weight
    )
    return ClusteringResult(assignments, centroids, merge_centroids(centroids, updates))


def iter_kmeans_steps(
    points: Points, centroids: Centroids, steps: int
) -> Iterator[ClusteringResult]:
    """Run `steps` k-means steps, yielding each result as it completes.

    Points are cached on the executors between steps. Their checkpoint is reread only to recover lost blocks.
    """
    with cached(points.frame) if steps > 1 else nullcontext():
        for _ in range(steps):
            clustering = run_kmeans_step(points, centroids)
            centroids = clustering.centroids
            yield clustering


def refine_clustering(
    points: Points, initial: ClusteringResult, steps: int
) -> ClusteringResult:
    """Run up to `steps` more steps. Stop early on convergence, since further steps would give the same result."""
    clustering = initial
    for clustering in iter_kmeans_steps(points, initial.centroids, steps):
        if not clustering.centroids.is_moving:
            break
    return clustering


def fit_grouped_kmeans(
    profiles: DataFrame,
    options: KMeansOptions = DEFAULT_OPTIONS,
    groups: Sequence[str] = MONTH_KEY,
    identity: Sequence[str] = PROFILE_KEY,
    keep: Sequence[str] = (),
) -> ClusteringResult:
    """Fit k-means independently per group. `features` may have any width but no nulls (see `resolve_incomplete`).

    The assignments retain the columns listed in `groups`, `identity` and `keep`.
    """
    columns = dict.fromkeys((*groups, *identity, *keep, "vector"))
    points = Points.of(with_vector(profiles).select(*columns), groups)
    return refine_clustering(points, start(points, options, identity), options.steps)
