"""Incrementally maintained tables, whose update cost scales with the size of the change rather than the archive.

Every update is idempotent, so it is safe to retry after a failure.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, year

from diurnal.functions.times import year_month
from diurnal.lookup import Lookup
from diurnal.operators.assignment import Centroids, assign_with_runner_up
from diurnal.operators.hourly import (
    HOUR_KEY,
    HOURLY_SCHEMA,
    deduplicate_archive_hours,
    get_latest_hourly_readings,
    deduplicate_feed_hours,
)
from diurnal.operators.observations import PERIOD_YEARS, select_period
from diurnal.operators.profiles import (
    build_profiles_from_totals,
    resolve_incomplete,
    compute_section_totals,
)
from diurnal.operators.totals import TOTALS_SCHEMA, merge_totals
from diurnal.sources.feed import label_messages
from diurnal.sources.lines import OBSERVATION_SCHEMA
from diurnal.sources.versioned import VersionedTable
from diurnal.weather import PROFILE_KEY, SECTION_KEY


class SectionTotals:
    """Sums and counts per station, month and section, used to derive current means and profiles."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = f"station_id string, month int, section string, {TOTALS_SCHEMA}"
        self.table = VersionedTable(spark, path, schema, col("month"))

    def load(self, observations: DataFrame) -> None:
        """Overwrite the table with totals computed from archive observations."""
        self.table.overwrite(compute_section_totals(observations))

    def add(self, batch_name: str, totals: DataFrame) -> bool:
        """Merge a batch's `compute_section_totals` output unless `batch_name` was already applied. Returns whether it was new."""
        if batch_name in self.table.marks:
            return False
        self.table.merge(
            totals,
            lambda stored, incoming: merge_totals(stored.union(incoming), SECTION_KEY),
            {batch_name: 1},
        )
        return True


class HourlyReadings:
    """The latest reading per station and hour. An update rewrites only the affected monthly partitions."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = VersionedTable(
            spark, path, HOURLY_SCHEMA, year_month(col("obs_date")), gather=False
        )

    def load(self, observations: DataFrame) -> None:
        """Overwrite the table with deduplicated archive observations. The input must have a `line_id` column."""
        self.table.overwrite(
            self.table.gathered(deduplicate_archive_hours(observations))
        )

    def upsert(self, feed: DataFrame) -> None:
        """Upsert feed rows. Stored readings keep their version, so a stale batch never overwrites a newer one."""
        self.table.merge(deduplicate_feed_hours(label_messages(feed)), self.combine)

    def combine(self, stored: DataFrame, incoming: DataFrame) -> DataFrame:
        """Keep the latest reading for each incoming key. All other stored rows are copied straight to the new files."""
        incoming_keys = Lookup.of(incoming.select(*HOUR_KEY), HOUR_KEY)
        latest = get_latest_hourly_readings(
            incoming_keys.attach(stored, "left_semi").unionByName(incoming)
        )
        return incoming_keys.attach(stored, "left_anti").unionByName(
            self.table.gathered(latest)
        )


class PeriodObservations:
    """Observations for a period of whole years, partitioned by year."""

    def __init__(
        self, spark: SparkSession, path: str, years: int = PERIOD_YEARS
    ) -> None:
        self.table = VersionedTable(
            spark, path, OBSERVATION_SCHEMA, year("obs_date"), gather=False
        )
        self.years = years

    def move_to(self, first_year: int, observations: DataFrame) -> None:
        """Add the period's missing year partitions and drop those outside it. Other partitions are not rewritten."""
        period = {"first_year": first_year, "years": self.years}
        if self.table.marks == period:
            return
        target_years = set(range(first_year, first_year + self.years))
        stored_years = self.table.partitions
        is_missing_year = year("obs_date").isin(sorted(target_years - stored_years))
        self.table.replace(
            stored_years - target_years,
            select_period(observations, first_year, self.years).where(is_missing_year),
            period,
        )


class Assignments:
    """Each station-month's cluster under a fixed model, along with its cluster before its last refresh."""

    def __init__(self, spark: SparkSession, path: str, centroids: Centroids) -> None:
        schema = "month int, station_id string, cluster_id int, distance double, runner_up_id int, old_cluster_id int"
        self.table = VersionedTable(spark, path, schema, col("month"))
        self.centroids = centroids

    def load(self, totals: DataFrame) -> None:
        """Overwrite the table with assignments for every complete profile built from `compute_section_totals` output."""
        self.table.overwrite(
            self._assign(totals).withColumn("old_cluster_id", lit(None))
        )

    def refresh(
        self, totals: SectionTotals, batch_name: str, observations: DataFrame
    ) -> DataFrame:
        """Add a batch to the totals and reassign the affected station-months.

        Returns one row per affected station-month that has an assignment: its `n_new` observations, `old_cluster_id`,
        `new_cluster_id`, and the `outcome`, which is `new`, `moved` or `same`.
        """
        join_keys = list(PROFILE_KEY)
        batch_totals, months = totals.table.stage(compute_section_totals(observations))
        affected = batch_totals.groupBy(*join_keys).agg(
            F.sum("n_observations").alias("n_new")
        )
        totals.add(batch_name, batch_totals)
        if batch_name not in self.table.marks:
            current = self._assign(
                totals.table.read(months).join(affected, join_keys, "left_semi")
            )
            previous = self.table.read(months).selectExpr(
                *join_keys, "cluster_id AS old_cluster_id"
            )
            self.table.upsert(
                current.join(previous, join_keys, "left"), join_keys, {batch_name: 1}
            )
        return affected.join(self.table.read(months), join_keys).selectExpr(
            *join_keys,
            "n_new",
            "old_cluster_id",
            "cluster_id AS new_cluster_id",
            "if(old_cluster_id IS NULL, 'new', if(old_cluster_id = cluster_id, 'same', 'moved')) AS outcome",
        )

    def _assign(self, totals: DataFrame) -> DataFrame:
        return assign_with_runner_up(
            resolve_incomplete(build_profiles_from_totals(totals)), self.centroids
        )
