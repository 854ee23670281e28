"""Explain each month's clusters with threshold rules taken from the leaves of a shallow decision tree.

The trees for all months are trained together, one level per pass. Each pass only aggregates cluster counts by node,
feature and candidate threshold. Thresholds are round numbers, which keeps the rules readable and bounds the size of
the aggregation.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    col,
    collect_set,
    count_if,
    expr,
    lit,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
)

from diurnal.functions.vectors import from_vector
from diurnal.lookup import Lookup
from diurnal.scratch import materialize_with_metrics
from diurnal.weather import PROFILE_WIDTH

NODE_KEY = ("month", "node")
# Gains below this threshold are floating-point noise.
MIN_GAIN = 1e-6


def learn_rules(assignments: DataFrame, depth: int = 3) -> DataFrame:
    """Learn up to `2 ** depth` rules per month, each with up to `depth` bounds. Every profile matches exactly one.

    A profile matches a rule if each feature is greater than its `lower_bounds` entry and at most its
    `upper_bounds` entry, where null means unbounded. `cluster_id` is the majority cluster among the rule's
    `n_stations` profiles, and `n_agree` is the number of those profiles in that cluster.
    """
    labelled_df, metrics = materialize_with_metrics(
        assignments.select("month", "cluster_id", "vector"),
        cluster_ids=sort_array(collect_set("cluster_id")),
    )
    empty_tests = array().cast(
        "array<struct<feature: int, threshold: bigint, is_above: boolean>>"
    )
    routed_df = labelled_df.withColumns({"node": lit(1), "tests": empty_tests})
    for level in range(1, depth + 1):
        # Early levels use Gini purity, which sets up better later splits. The last level maximizes agreement directly.
        criterion = _majority_count if level == depth else _purity
        routed_df = _apply_splits(
            routed_df,
            Lookup.of(
                _find_best_splits(routed_df, metrics["cluster_ids"] or [1], criterion),
                NODE_KEY,
            ),
        )

    cluster_counts_df = routed_df.groupBy(*NODE_KEY, "tests", "cluster_id").count()
    leaves_df = cluster_counts_df.groupBy(*NODE_KEY, "tests").agg(
        expr("max_by(cluster_id, struct(count, -cluster_id)) AS cluster_id"),
        F.sum("count").alias("n_stations"),
        F.max("count").alias("n_agree"),
    )
    return leaves_df.select(
        "month",
        row_number().over(Window.partitionBy("month").orderBy("node")).alias("rule_id"),
        _leaf_bounds(is_above=True).alias("lower_bounds"),
        _leaf_bounds(is_above=False).alias("upper_bounds"),
        "cluster_id",
        "n_stations",
        "n_agree",
    )


def _find_best_splits(
    routed_df: DataFrame,
    cluster_ids: Sequence[int],
    criterion: Callable[[list[Column]], Column],
) -> DataFrame:
    """Return the `feature` and `threshold` with the highest gain per node, omitting nodes that no split improves."""
    values_df = routed_df.select(
        *NODE_KEY, "cluster_id", posexplode("vector").alias("feature", "value")
    )
    count_exprs = {
        f"n_{cluster_id}": count_if(col("cluster_id") == cluster_id)
        for cluster_id in cluster_ids
    }
    counts_df = values_df.groupBy(
        *NODE_KEY, "feature", _next_threshold().alias("threshold")
    ).agg(*(count.alias(name) for name, count in count_exprs.items()))
    feature_window = Window.partitionBy(*NODE_KEY, "feature")
    totals = [F.sum(name).over(feature_window) for name in count_exprs]
    below = [
        F.sum(name).over(feature_window.orderBy("threshold")) for name in count_exprs
    ]
    above = [total - n_below for total, n_below in zip(totals, below, strict=True)]
    gains_df = counts_df.withColumn(
        "gain", criterion(below) + criterion(above) - criterion(totals)
    ).where(col("gain") > MIN_GAIN)
    best_df = gains_df.groupBy(*NODE_KEY).agg(
        F.max(struct("gain", "feature", "threshold")).alias("best")
    )
    return best_df.select(*NODE_KEY, "best.feature", "best.threshold")


def _purity(sizes: list[Column]) -> Column:
    return try_divide(sum(size**2 for size in sizes), sum(sizes))


def _majority_count(sizes: list[Column]) -> Column:
    return array_max(array(*sizes))


def _apply_splits(routed_df: DataFrame, splits: Lookup) -> DataFrame:
    """Route each profile to a child node and record the split test. A node without a split has only a left child."""
    tested_df = splits.attach(routed_df, "left").withColumn(
        "is_above", expr("vector[feature] > threshold")
    )
    child_columns = {
        "node": expr("2 * node + if(is_above, 1, 0)"),
        "tests": expr("array_append(tests, struct(feature, threshold, is_above))"),
    }
    return tested_df.withColumns(child_columns).select(*routed_df.columns)


def _next_threshold() -> Column:
    """Round `value` up to a threshold: in steps of 0.5 between 10 and 100, 0.05 between 1 and 10, and so on."""
    step = "bigint(5 * pow(10, greatest(floor(log10(abs(value))) - 2, 0)))"
    return expr(f"value + pmod(-value, {step})")


def _leaf_bounds(is_above: bool) -> Column:
    """Return each feature's tightest bound in a leaf's `tests`: the lower bound if `is_above`, else the upper."""

    def tightest_bound(feature: Column) -> Column:
        matching_tests = F.filter(
            "tests",
            lambda test: (test["feature"] == feature) & (test["is_above"] == is_above),
        )
        return (array_max if is_above else array_min)(matching_tests["threshold"])

    return from_vector(
        transform(sequence(lit(0), lit(PROFILE_WIDTH - 1)), tightest_bound)
    )
