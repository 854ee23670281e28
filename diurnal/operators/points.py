"""Materialized profile vectors for operators that scan their input repeatedly."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    count,
    explode,
    expr,
    lit,
    spark_partition_id,
)

from diurnal.functions.exact import WIDE_INTEGER
from diurnal.functions.vectors import to_vector
from diurnal.scratch import materialize, materialize_with_metrics
from diurnal.weather import MONTH_KEY, PROFILE_KEY

# Below this row count, task startup overhead exceeds the processing time.
MIN_ROWS_PER_TASK = 5000


def with_vector(profiles: DataFrame) -> DataFrame:
    """Add a fixed-point `vector` column derived from `features`, unless it already exists."""
    return (
        profiles
        if "vector" in profiles.columns
        else profiles.withColumn("vector", to_vector("features"))
    )


@dataclass(frozen=True)
class Points:
    """A materialized DataFrame with a fixed-point `vector`, split into independent groups by the `groups` columns.

    `weight` names an optional integer column holding the number of rows each point represents.
    `total_size` is an upper bound on the magnitude of any coordinate sum.
    """

    frame: DataFrame
    groups: tuple[str, ...]
    total_size: float
    weight: str | None = None

    @classmethod
    def of(
        cls, df: DataFrame, groups: Sequence[str] = MONTH_KEY, weight: str | None = None
    ) -> "Points":
        """Materialize a DataFrame that has `features` or a `vector`, keeping all its other columns.

        Input with far fewer partitions than cores is repartitioned once, which speeds up every later pass.
        """
        frame, stats = materialize_with_metrics(
            with_vector(df).drop("features").withColumn("_task", spark_partition_id()),
            total_size=expr(
                f"sum(greatest(array_max(vector), -array_min(vector)) * double({weight or 1}))"
            ),
            n_rows=count("*"),
            n_tasks=approx_count_distinct("_task"),
        )
        target_partitions = min(
            frame.sparkSession.sparkContext.defaultParallelism,
            stats["n_rows"] // MIN_ROWS_PER_TASK,
        )
        if target_partitions > 2 * stats["n_tasks"]:
            frame = materialize(frame.repartition(target_partitions))
        return cls(
            frame.drop("_task"), tuple(groups), stats["total_size"] or 0.0, weight
        )

    @classmethod
    def of_profiles(cls, profiles: DataFrame) -> "Points":
        """Build `month, station_id, vector` points from complete profiles, grouped by month."""
        return cls.of(profiles.select(*PROFILE_KEY, "features"))

    @property
    def sum_type(self) -> str:
        """The SQL type for sums: BIGINT, which is three times as fast as decimal, unless it could overflow."""
        return "bigint" if self.total_size < 2**62 else WIDE_INTEGER

    def repeated(self, column_name: str, values: Iterable[int]) -> "Points":
        """Replicate the points for each value of a new group column, to fit several runs in the same passes."""
        replicated = self.frame.withColumn(column_name, explode(lit(list(values))))
        return replace(self, frame=replicated, groups=(*self.groups, column_name))
