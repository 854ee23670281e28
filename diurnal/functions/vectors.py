"""Exact Euclidean geometry on fixed-point vectors (see `diurnal.functions.exact`).

Sums over dimensions are unrolled, because Spark generates code for plain arithmetic but interprets
lambdas, which is about four times slower. They are built as SQL strings from column names, since creating
hundreds of terms through the Column API takes longer than scanning a small table.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, sqrt, transform

from diurnal.functions.exact import (
    FIXED_POINT_SCALE,
    WIDE_INTEGER,
    from_units,
    to_units,
)

# Beyond this many terms, planning and compiling the unrolled expression costs more than it saves.
MAX_UNROLLED_TERMS = 128


def to_vector(values: Column | str) -> Column:
    """Convert an array of decimal values to a fixed-point vector."""
    return transform(values, to_units)


def from_vector(vector: Column | str) -> Column:
    """Convert a fixed-point vector to an array of decimal values."""
    return transform(vector, from_units)


def squared_distance(a: str, b: str, width: int | None = None) -> Column:
    """Return the exact squared distance between two vector columns, over the dimensions present in both.

    Pass the vector `width` to use the unrolled expression, which is faster on large tables.
    """
    return expr(
        _squared_distance_sql(
            a, b, width if width and width <= MAX_UNROLLED_TERMS else None
        )
    )


def to_unscaled_distance(squared_dist: Column | str) -> Column:
    """Convert a fixed-point squared distance to a distance on the original measurement scale."""
    return sqrt(squared_dist) / FIXED_POINT_SCALE


def to_unscaled_cost(cost: Column) -> Column:
    """Convert a fixed-point sum of squared distances to the original measurement scale."""
    return cost.cast("double") / FIXED_POINT_SCALE**2


def euclidean_distance(a: str, b: str, width: int | None = None) -> Column:
    """Return the Euclidean distance between two vector columns, without feature scaling or weights."""
    return to_unscaled_distance(squared_distance(a, b, width))


def distances_to_clusters(
    vector_col: str, clusters_col: str, k: int, width: int
) -> Column:
    """Return a `(squared_distance, cluster_id)` struct for each element of an array of up to `k` clusters.

    The structs sort by distance, with ties broken by lowest cluster id.
    """
    should_unroll = k * width <= MAX_UNROLLED_TERMS

    def build_struct_sql(cluster: str) -> str:
        distance_sql = _squared_distance_sql(
            vector_col, f"{cluster}.vector", width if should_unroll else None
        )
        return f"named_struct('squared_distance', {distance_sql}, 'cluster_id', {cluster}.cluster_id)"

    if not should_unroll:
        return expr(f"transform({clusters_col}, one -> {build_struct_sql('one')})")
    structs_sql = ", ".join(
        build_struct_sql(f"get({clusters_col}, {i})") for i in range(k)
    )
    return expr(f"slice(array({structs_sql}), 1, size({clusters_col}))")


def vector_sum(
    vector_col: str, width: int, sum_type: str, weight: str | None = None
) -> Column:
    """Aggregate function: return the element-wise sum of a vector column, accumulated as `sum_type`."""
    weight_sql = f" * {weight}" if weight else ""
    sums_sql = ", ".join(
        f"sum(cast({vector_col}[{i}] AS {sum_type}){weight_sql})" for i in range(width)
    )
    return expr(f"array({sums_sql})")


def approx_mean_vector(vector_col: str, width: int) -> Column:
    """Aggregate function: return the element-wise mean floored to whole units, for use as a centring origin."""
    return expr(
        "array({})".format(
            ", ".join(f"floor(avg({vector_col}[{i}]))" for i in range(width))
        )
    )


def _squared_distance_sql(a: str, b: str, width: int | None) -> str:
    """Build SQL that sums in doubles (exact up to 15 digits), falling back to decimals for larger sums or nulls."""
    if width:
        double_sql = " + ".join(f"pow({a}[{i}] - {b}[{i}], 2D)" for i in range(width))
    else:
        double_sql = f"aggregate(zip_with({a}, {b}, (x, y) -> x - y), 0D, (total, gap) -> total + pow(gap, 2D))"
    decimal_sql = (
        f"aggregate(zip_with({a}, {b}, (x, y) -> cast(coalesce(x - y, 0L) AS decimal(18,0))),"
        f" cast(0 AS {WIDE_INTEGER}), (total, gap) -> total + gap * gap)"
    )
    return f"coalesce(try_cast(try_cast({double_sql} AS bigint) AS decimal(15,0)), {decimal_sql})"
