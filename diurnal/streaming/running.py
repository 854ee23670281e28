"""Incrementally maintained running aggregates. Each batch rewrites only the affected partitions.

These jobs use no watermark: aggregates span days and years, so groups are never finalized and late data is accepted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from diurnal.frames import latest_per_key
from diurnal.operators.assignment import Centroids, assign_nearest
from diurnal.operators.pleasant import Comfort
from diurnal.operators.profiles import (
    build_profiles_from_totals,
    resolve_incomplete,
    compute_section_totals,
)
from diurnal.operators.totals import TOTALS_SCHEMA, merge_totals, with_means
from diurnal.sources.feed import (
    VERSION_ORDER,
    extract_feed_observations,
    label_messages,
)
from diurnal.sources.versioned import VersionedTable
from diurnal.streaming.job import (
    StreamJob,
    is_batch_pending,
    batch_markers,
    upsert_idempotent,
)
from diurnal.weather import (
    MEAN_NAMES,
    MEANS_SCHEMA,
    MEASURE_NAMES,
    MEASURES_SCHEMA,
    PROFILE_KEY,
    SECTION_KEY,
)

SECTION_TOTALS_SCHEMA = (
    f"station_id string, month int, section string, {TOTALS_SCHEMA}, {MEANS_SCHEMA}"
)


def accumulate_totals_idempotent(
    table: VersionedTable, totals_df: DataFrame, keys: Sequence[str], batch_id: int
) -> tuple[DataFrame, DataFrame]:
    """Merge a batch's totals into a table of totals and means, unless the batch has already been committed.

    Returns the materialized batch totals and the current rows of the affected partitions.
    """
    batch_totals_df, partitions = table.stage(totals_df)
    if is_batch_pending(table, batch_id):
        combined_df = (
            table.read(partitions).drop(*MEAN_NAMES).unionByName(batch_totals_df)
        )
        table.replace(
            partitions,
            with_means(merge_totals(combined_df, keys), "zero"),
            batch_markers(batch_id),
        )
    return batch_totals_df, table.read(partitions)


class LiveSectionMeans(StreamJob):
    """Maintains running totals and means of the three measures per station, month and section."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self.means = self._table("means", SECTION_TOTALS_SCHEMA, col("month"))

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return extract_feed_observations(stream_df)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        accumulate_totals_idempotent(
            self.means, compute_section_totals(batch_df), SECTION_KEY, batch_id
        )

    def result(self) -> DataFrame:
        return self.means.read().select(*SECTION_KEY, "n_observations", *MEAN_NAMES)


class LiveAssignments(LiveSectionMeans):
    """Maintains the cluster assignment of each station-month with a complete profile, using fixed centroids."""

    def __init__(self, spark: SparkSession, path: str, centroids: Centroids) -> None:
        super().__init__(spark, path)
        schema = "month int, station_id string, n_observations bigint, cluster_id int, distance double"
        self.assignments = self._table("assignments", schema, col("month"))
        self.centroids = centroids

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_totals_df, running_totals_df = accumulate_totals_idempotent(
            self.means, compute_section_totals(batch_df), SECTION_KEY, batch_id
        )
        profiles_df = resolve_incomplete(
            build_profiles_from_totals(
                running_totals_df.join(batch_totals_df, list(PROFILE_KEY), "left_semi")
            )
        )
        upsert_idempotent(
            self.assignments,
            assign_nearest(profiles_df, self.centroids),
            PROFILE_KEY,
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.assignments.read()


class LatestConditions(StreamJob):
    """Maintains each station's latest reading with all three measures present, along with an `is_pleasant` flag."""

    def __init__(self, spark: SparkSession, path: str, comfort: Comfort) -> None:
        super().__init__(spark, path)
        reading_schema = (
            f"message_id bigint, observed_at timestamp_ntz, {MEASURES_SCHEMA}"
        )
        self.conditions = self._table(
            "conditions", f"station_id string, {reading_schema}, is_pleasant boolean"
        )
        self.comfort = comfort

    def transform(self, stream_df: DataFrame) -> DataFrame:
        # Duplicates cannot change a maximum, so no deduplication is needed and the state is just one row per station.
        complete_df = (
            label_messages(stream_df)
            .dropna(subset=list(MEASURE_NAMES))
            .select(*stream_df.columns)
        )
        latest_df = latest_per_key(
            complete_df, ["station_id"], ("observed_at", *VERSION_ORDER)
        )
        return latest_df.withColumn("is_pleasant", self.comfort.holds(MEASURE_NAMES))

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        upsert_idempotent(self.conditions, batch_df, ("station_id",), batch_id)

    def result(self) -> DataFrame:
        return self.conditions.read()
