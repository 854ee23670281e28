"""Per-feature range, mean and variance of a vector column, computed from exact sums."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    posexplode,
    sort_array,
    struct,
)

from diurnal.functions.exact import WIDE_INTEGER, floor_div


def compute_feature_moments(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute summary statistics per key and `feature` (the zero-based vector index), in fixed-point units.

    `n`, `lowest`, `highest`, `floored_mean` and `floored_deviation` are exact. `mean` and the population
    `variance` are doubles derived from exact sums, so a constant feature has a variance of exactly 0 and
    results are independent of row order.
    """
    exploded = points.select(*keys, posexplode("vector").alias("feature", "value"))
    decimal_value = col("value").cast("decimal(13,0)")
    sums = exploded.groupBy(*keys, "feature").agg(
        count("*").alias("n"),
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
        F.sum(decimal_value.cast("decimal(18,0)")).alias("total"),
        F.sum(decimal_value * decimal_value).alias("squares"),
    )
    # With total = n * floored_mean + rest, `scatter` is the sum of squared deviations from the floored mean,
    # and n * variance = scatter - rest^2 / n.
    return (
        sums.withColumn("floored_mean", floor_div(col("total"), col("n")))
        .withColumn("rest", expr("cast(pmod(total, n) AS decimal(18,0))"))
        .withColumn("scatter", expr("squares - floored_mean * (total + rest)"))
        .withColumn("variance", expr("(double(scatter) - double(rest * rest) / n) / n"))
        .select(
            *keys,
            "feature",
            "n",
            "lowest",
            "highest",
            "floored_mean",
            "variance",
            expr("floored_mean + double(rest) / n AS mean"),
            _floored_stddev().alias("floored_deviation"),
        )
    )


def collect_by_feature(column_name: str) -> Column:
    """Aggregate a column of `compute_feature_moments` into an array ordered by feature index."""
    return sort_array(collect_list(struct("feature", column_name)))[column_name]


def _floored_stddev() -> Column:
    """Compute the exact floored standard deviation, correcting the float root's off-by-one error with integer math."""
    estimate = "cast(sqrt(variance) AS bigint)"
    scaled_variance = "scatter - (rest * rest + n - 1) div n"
    return expr(
        f"""array_max(filter(sequence(greatest({estimate} - 1, 0), {estimate} + 1),
                             root -> cast(root AS {WIDE_INTEGER}) * root * n <= {scaled_variance}))"""
    )
