"""Hyperparameter tuning for monthly clustering: number of passes, number of clusters and initialization seed.

Runs under comparison are fitted together as extra groups, so they share each pass over the profiles.
They are initialized from the lowest random draws, regardless of `options.init`. Profiles must be complete.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_remove,
    col,
    explode,
    expr,
    inline,
    lit,
    size,
    struct,
)

from diurnal.functions.draws import seeded_hash
from diurnal.functions.exact import WIDE_INTEGER
from diurnal.functions.vectors import to_unscaled_cost, squared_distance
from diurnal.operators.assignment import (
    unpack_clusters,
    assign_nearest,
    has_moved,
    unpack_non_empty_clusters,
)
from diurnal.operators.kmeans import (
    DEFAULT_OPTIONS,
    ClusteringResult,
    KMeansOptions,
    run_kmeans_step,
    iter_kmeans_steps,
    select_lowest_draws,
    refine_clustering,
    start,
    initialize_clustering,
)
from diurnal.operators.points import Points
from diurnal.weather import PROFILE_KEY


def cluster_until_converged(profiles: DataFrame, options: KMeansOptions) -> DataFrame:
    """Run k-means on each month until its centroids stop moving or the pass limit in `options` is reached.

    Returns one row per non-empty cluster: `n_stations`, `centroid`, the month's `n_steps`, and whether it
    `converged`. Converged months are dropped from the model, so their profiles need no further computation.
    """
    _require_steps(options)
    points = Points.of_profiles(profiles)
    active = start(points, options).centroids
    results = []
    for step in range(1, options.steps + 1):
        updated = run_kmeans_step(points, active).centroids
        finished = updated if step == options.steps else updated.where(~has_moved())
        results.append(
            finished.packed.select(
                "*", lit(step).alias("n_steps"), (~has_moved()).alias("converged")
            )
        )
        if not updated.is_moving:
            break
        active = updated.where(has_moved())
    clusters = unpack_non_empty_clusters(reduce(DataFrame.union, results))
    return clusters.select(
        "month", "cluster_id", "n_stations", "centroid", "n_steps", "converged"
    )


def compute_pass_history(profiles: DataFrame, options: KMeansOptions) -> DataFrame:
    """Return the assignment `cost`, `n_moved` profiles, `n_empty` clusters and `max_shift` per month and `step`.

    One extra pass labels each profile for every step, with one label column per step. This is cheaper than
    materializing each step's assignments and joining consecutive steps.
    """
    _require_steps(options)
    points = Points.of_profiles(profiles)
    steps = range(1, options.steps + 1)
    initial_model = start(points, options).centroids
    models = [
        initial_model,
        *(
            result.centroids
            for result in iter_kmeans_steps(points, initial_model, options.steps)
        ),
    ]

    labelled = points.frame.select("month", "vector")
    for step in steps:
        step_exprs = (
            f"cluster_id AS label_{step}",
            f"squared_distance AS squared_{step}",
        )
        labelled = assign_nearest(labelled, models[step - 1]).selectExpr(
            *labelled.columns, *step_exprs
        )

    def summarize_step(step: int) -> Column:
        n_moved = (
            f"count_if(label_{step} != label_{step - 1})"
            if step > 1
            else "bigint(NULL)"
        )
        cost = to_unscaled_cost(F.sum(f"squared_{step}"))
        return struct(
            lit(step).alias("step"), cost.alias("cost"), expr(n_moved).alias("n_moved")
        )

    assignment_stats = labelled.groupBy("month").agg(
        inline(array(*map(summarize_step, steps)))
    )
    centroid_stats = (
        unpack_clusters(
            reduce(
                DataFrame.union,
                (models[step].packed.withColumn("step", lit(step)) for step in steps),
            )
        )
        .groupBy("month", "step")
        .agg(
            expr("cast(count_if(n_members = 0) AS int) AS n_empty"),
            F.max("shift").alias("max_shift"),
        )
    )
    return assignment_stats.join(centroid_stats, ["month", "step"])


def compute_run_costs(
    clustering: ClusteringResult, weight_col: str | None = None
) -> DataFrame:
    """Compute each group's `exact_cost`: the sum of squared distances to the final centroids, in fixed-point units."""
    centroids = clustering.centroids
    members = centroids.with_cluster(clustering.assignments)
    squared_error = squared_distance("vector", "cluster.vector", centroids.width)
    point_costs = members.select(
        *centroids.groups,
        (squared_error * col(weight_col) if weight_col else squared_error).alias("gap"),
    )
    return point_costs.groupBy(*centroids.groups).agg(F.sum("gap").alias("exact_cost"))


def select_lowest_cost_run(
    points: Points, seeds: Sequence[int], options: KMeansOptions
) -> DataFrame:
    """Run k-means once per seed and keep each group's lowest-cost run, breaking ties by lowest seed.

    Returns one packed model row per group, with the run's `seed` and `cost`.
    """
    clustering = _run_restarts(points, seeds, options)
    grouped_costs = compute_run_costs(clustering, points.weight).groupBy(*points.groups)
    min_costs = grouped_costs.agg(F.min(struct("exact_cost", "seed")).alias("best"))
    best_runs = min_costs.select(
        *points.groups,
        "best.seed",
        to_unscaled_cost(col("best.exact_cost")).alias("cost"),
    )
    return clustering.centroids.lookup.attach(best_runs)


def compare_cluster_counts(
    profiles: DataFrame, counts: Sequence[int], options: KMeansOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Return the non-empty cluster count (`n_clusters`), `smallest_cluster` size and `cost` per month and `k` in `counts`."""
    points = Points.of_profiles(profiles)
    runs = points.repeated("k", counts)
    # The initial centroids for a smaller k are a prefix of those for the largest k.
    sampled = select_lowest_draws(
        points.frame,
        points.groups,
        seeded_hash(options.seed, *PROFILE_KEY),
        max(counts),
    )
    initial_centroids = sampled.withColumn("k", explode(lit(list(counts)))).where(
        "cluster_id <= k"
    )
    clustering = refine_clustering(
        runs, initialize_clustering(initial_centroids, runs.groups), options.steps
    )
    sizes = array_remove("clusters.n_members", 0)
    return clustering.centroids.lookup.attach(compute_run_costs(clustering)).select(
        *runs.groups,
        size(sizes).alias("n_clusters"),
        array_min(sizes).alias("smallest_cluster"),
        to_unscaled_cost(col("exact_cost")).alias("cost"),
    )


def select_best_restart(
    profiles: DataFrame, seeds: Sequence[int], options: KMeansOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Return the non-empty clusters of each month's lowest-cost run: `seed`, the run's `cost`, `n_stations`, `centroid`."""
    clusters = unpack_non_empty_clusters(
        select_lowest_cost_run(Points.of_profiles(profiles), seeds, options)
    )
    return clusters.select(
        "month", "cluster_id", "seed", "cost", "n_stations", "centroid"
    )


def compute_seed_agreement(
    profiles: DataFrame, seeds: Sequence[int], options: KMeansOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Return `n_stations` and the `adjusted_rand` index of the final assignments for each month and pair of seeds."""
    seeds = sorted(set(seeds))
    if len(seeds) < 2:
        raise ValueError("agreement needs at least two different seeds")
    points = Points.of_profiles(profiles)
    assignment_centroids = _run_restarts(points, seeds, options).previous
    labelled = points.frame.select("month", "vector")
    for seed in seeds:
        assigned = assign_nearest(
            labelled.withColumn("seed", lit(seed)), assignment_centroids
        )
        labelled = assigned.select(
            *labelled.columns, col("cluster_id").alias(f"by_{seed}")
        )
    label_counts = labelled.groupBy("month", *(f"by_{seed}" for seed in seeds)).count()
    seed_pairs = [
        expr(
            f"struct({a:d} AS seed_a, {b:d} AS seed_b, `by_{a}` AS label_a, `by_{b}` AS label_b)"
        )
        for a, b in combinations(seeds, 2)
    ]
    return adjusted_rand(
        label_counts.select("month", "count", inline(array(*seed_pairs))),
        ("month", "seed_a", "seed_b"),
    )


def adjusted_rand(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the adjusted Rand index (Hubert and Arabie, 1985) per key from rows of `label_a, label_b, count`.

    Pair counts are derived from the contingency table, so station pairs are never materialized.
    """
    contingency_table = counts.groupBy(*keys, "label_a", "label_b").agg(
        F.sum("count").alias("n")
    )

    def count_pairs_within(*label_cols: str) -> Column:
        n_other_members = F.sum("n").over(Window.partitionBy(*keys, *label_cols)) - 1
        return col("n").cast(WIDE_INTEGER) * n_other_members

    pair_counts = contingency_table.withColumns(
        {
            "in_both": count_pairs_within("label_a", "label_b"),
            "in_a": count_pairs_within("label_a"),
            "in_b": count_pairs_within("label_b"),
            "in_all": count_pairs_within(),
        }
    )
    pair_confusion = pair_counts.groupBy(*keys).agg(
        F.sum("n").alias("n_stations"),
        expr("double(sum(in_both)) AS shared"),
        expr("double(sum(in_a - in_both)) AS only_a"),
        expr("double(sum(in_b - in_both)) AS only_b"),
        expr("double(sum(in_all - in_a - in_b + in_both)) AS apart"),
    )
    ari_expr = """if(only_a + only_b = 0, 1D,
                  2 * (shared * apart - only_a * only_b)
                  / ((shared + only_a) * (only_a + apart) + (shared + only_b) * (only_b + apart)))"""
    return pair_confusion.select(
        *keys, "n_stations", expr(ari_expr).alias("adjusted_rand")
    )


def _run_restarts(
    points: Points, seeds: Sequence[int], options: KMeansOptions
) -> ClusteringResult:
    runs = points.repeated("seed", seeds)
    initial_centroids = select_lowest_draws(
        runs.frame, runs.groups, seeded_hash(col("seed"), *PROFILE_KEY), options.k
    )
    return refine_clustering(
        runs, initialize_clustering(initial_centroids, runs.groups), options.steps
    )


def _require_steps(options: KMeansOptions) -> None:
    if options.steps < 1:
        raise ValueError("this needs at least two passes: the start and one step")
