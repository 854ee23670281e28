"""Replay stored rows as a series of deliveries to backfill a streaming job or an incremental table."""

from collections.abc import Iterable
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from diurnal.streaming.job import StreamJob


def split_by_range(df: DataFrame, column: str, n_deliveries: int) -> list[DataFrame]:
    """Split rows into successive deliveries by equal-width ranges of a non-null integer, date or timestamp column.

    The filters are simple range predicates, so a table sorted by that column is read only once across all deliveries.
    """
    min_value, max_value = df.agg(F.min(column), F.max(column)).first()
    if min_value is None:
        return []
    lower_bounds = sorted(
        {
            min_value + (max_value - min_value) * i // n_deliveries
            for i in range(n_deliveries)
        }
    )
    bound_filters = [
        col(column) >= lit(str(bound)).cast(df.schema[column].dataType)
        for bound in lower_bounds
    ]
    return [
        df.where(current_filter & ~next_filter)
        for current_filter, next_filter in pairwise([*bound_filters, lit(False)])
    ]


def split_by_arrival(feed_df: DataFrame, n_deliveries: int) -> list[DataFrame]:
    """Split a stored feed into successive deliveries in `received_at` order."""
    return split_by_range(feed_df, "received_at", n_deliveries)


def replay(job: StreamJob, deliveries: Iterable[DataFrame], input_dir: str) -> None:
    """Append each delivery to `input_dir`, then restart the job from its checkpoint to process it."""
    for delivery_df in deliveries:
        delivery_df.write.mode("append").parquet(input_dir)
        job.catch_up(input_dir)
