"""Generic DataFrame transformations. The grouping helpers are robust to key skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, struct
from pyspark.sql.types import StructType


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select, reorder and cast columns to match a DDL schema. Raises if a column is missing."""
    target_schema = StructType.fromDDL(schema)
    return df.selectExpr(*target_schema.names).to(target_schema)


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that they are evaluated only once per row.

    Catalyst pushes a filter below a projection by inlining the projected expression into every predicate
    that uses it, which would reparse a line for each predicate. A generator blocks that pushdown.
    """
    struct_col = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(array(struct_col)))


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `order_by` values for each key, using map-side partial aggregation."""
    value_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    latest_df = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *value_cols)).alias("winner")
    )
    return latest_df.select(*keys, "winner.*").select(*df.columns)


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows of each group, with a 1-based row number in `rank_col`.

    For `n` up to `spark.sql.optimizer.windowGroupLimitThreshold` (1000), Spark applies the limit inside
    each map task, so at most `n` rows per group and task are shuffled regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= n)
