"""Streaming jobs that track pleasant station-months and spells of pleasant readings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    lit,
    make_date,
    struct,
    timestamp_add,
)

from diurnal.frames import conform_to_schema, latest_per_key
from diurnal.functions.times import to_epoch_hour, year_month, year_month_day
from diurnal.operators.pleasant import Comfort, filter_pleasant_stations
from diurnal.operators.totals import (
    TOTAL_COLUMNS,
    TOTALS_SCHEMA,
    merge_totals,
    compute_measure_totals,
    with_means,
)
from diurnal.scratch import materialize, materialize_with_metrics
from diurnal.sources.feed import (
    FEED_SCHEMA,
    VERSION_ORDER,
    deduplicate_messages,
    label_messages,
)
from diurnal.streaming.job import StreamJob, write_noop, is_batch_pending, batch_markers
from diurnal.weather import MEANS_SCHEMA, MEASURE_NAMES

READING_KEY = ["station_id", "observed_at"]
MONTH_KEY = ("station_id", "year", "month")


class LivePleasantStations(StreamJob):
    """Maintains each station's pleasant months per year in `listed`, with corrections superseding earlier readings.

    Each batch looks up the superseded versions in `readings`, retracts them from `totals` and adds the new versions.
    `readings` is append-only and partitioned by day, so a batch reads only the affected days and writes only its own
    rows and the station totals for the affected months.
    """

    def __init__(self, spark: SparkSession, path: str, comfort: Comfort) -> None:
        super().__init__(spark, path)
        key_schema = "station_id string, year int, month int"
        partition_expr = year_month(make_date("year", "month", lit(1)))
        self.readings = self._table(
            "readings", FEED_SCHEMA, year_month_day(col("observed_at"))
        )
        self.totals = self._table(
            "totals", f"{key_schema}, {TOTALS_SCHEMA}", partition_expr
        )
        self.listed = self._table(
            "listed",
            f"{key_schema}, n_observations bigint, {MEANS_SCHEMA}",
            partition_expr,
        )
        self.comfort = comfort

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return conform_to_schema(label_messages(stream_df), FEED_SCHEMA)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # `readings` is committed last, so a retried batch finds the same versions to supersede.
        if not is_batch_pending(self.readings, batch_id):
            return
        incoming_df, affected_days = self.readings.stage(
            latest_per_key(batch_df, READING_KEY, VERSION_ORDER)
        )
        changes_df = materialize(
            _find_reading_changes(incoming_df, self.readings.read(affected_days))
        )
        affected_months = {day // 100 for day in affected_days}
        if is_batch_pending(self.totals, batch_id):
            totals_df = merge_totals(
                self.totals.read(affected_months).unionByName(
                    _compute_total_deltas(changes_df)
                ),
                MONTH_KEY,
            )
            self.totals.replace(affected_months, totals_df, batch_markers(batch_id))
        self.listed.replace(
            affected_months,
            filter_pleasant_stations(
                with_means(self.totals.read(affected_months)), self.comfort
            ),
            batch_markers(batch_id),
        )
        self.readings.append(
            changes_df.select(*READING_KEY, "new.*"), batch_markers(batch_id)
        )

    def result(self) -> DataFrame:
        return self.listed.read()


class PleasantSpells(StreamJob):
    """Sessionizes each station's pleasant readings into `spells`, with at most `max_gap_hours` between readings.

    A session window would evict a spell once the watermark passes it, but an arbitrarily late message must still be
    able to merge two spells. Spells are therefore partitioned by end month, and each batch merges its readings with
    the spells that end late enough to fall within the gap of one of them.
    """

    def __init__(
        self, spark: SparkSession, path: str, comfort: Comfort, max_gap_hours: int = 3
    ) -> None:
        super().__init__(spark, path)
        schema = "station_id string, first_at timestamp_ntz, last_at timestamp_ntz, n_observations bigint"
        self.spells = self._table("spells", schema, year_month(col("last_at")))
        self.comfort = comfort
        self.max_gap_hours = max_gap_hours

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_messages(
            label_messages(stream_df).where(self.comfort.holds(MEASURE_NAMES))
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if not is_batch_pending(self.spells, batch_id):
            write_noop(batch_df)
            return
        # Readings in the same `max_gap_hours` time bucket always belong to the same spell. Pre-aggregating them
        # leaves only a few rows per station and day to sort, regardless of message volume.
        time_bucket = floor(
            to_epoch_hour(col("obs_date"), col("hour")) / self.max_gap_hours
        ).alias("slot")
        bucketed_df = batch_df.groupBy("station_id", time_bucket).agg(
            F.min("observed_at").alias("first_at"),
            F.max("observed_at").alias("last_at"),
            count("*").alias("n_observations"),
        )
        earliest_month = year_month(
            timestamp_add("HOUR", lit(-self.max_gap_hours), F.min("first_at"))
        )
        intervals_df, metrics = materialize_with_metrics(
            bucketed_df.drop("slot"), earliest=earliest_month
        )
        affected_months = [
            month
            for month in self.spells.partitions
            if metrics["earliest"] and month >= metrics["earliest"]
        ]
        merged_df = merge_spells(
            self.spells.read(affected_months).unionByName(intervals_df),
            self.max_gap_hours,
        )
        self.spells.replace(affected_months, merged_df, batch_markers(batch_id))

    def result(self) -> DataFrame:
        return self.spells.read()


def merge_spells(intervals_df: DataFrame, max_gap_hours: int) -> DataFrame:
    """Merge each station's `first_at, last_at, n_observations` intervals that overlap or are within `max_gap_hours`."""
    station_window = Window.partitionBy("station_id").orderBy("first_at", "last_at")
    max_previous_end = F.max("last_at").over(
        station_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    exceeds_gap = col("first_at") > timestamp_add(
        "HOUR", lit(max_gap_hours), max_previous_end
    )
    sessionized_df = intervals_df.withColumn("is_apart", exceeds_gap).withColumn(
        "spell", count_if("is_apart").over(station_window)
    )
    spells_df = sessionized_df.groupBy("station_id", "spell").agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("n_observations").alias("n_observations"),
    )
    return spells_df.drop("spell")


def _find_reading_changes(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return inserted and updated readings as `new`, with the superseded version (null for inserts) as `old`."""

    def pack_version(readings_df: DataFrame, alias: str) -> DataFrame:
        return readings_df.select(
            *READING_KEY, struct(*VERSION_ORDER, *MEASURE_NAMES).alias(alias)
        )

    # Semi-join to the batch's keys first so that Spark can filter existing rows without a shuffle for small batches.
    current_df = latest_per_key(
        existing_df.join(incoming_df, READING_KEY, "left_semi"),
        READING_KEY,
        VERSION_ORDER,
    )
    return (
        pack_version(incoming_df, "new")
        .join(pack_version(current_df, "old"), READING_KEY, "left")
        .where("old IS NULL OR new > old")
    )


def _compute_total_deltas(changes_df: DataFrame) -> DataFrame:
    """Return totals for the new readings and negated totals for the readings they supersede."""
    signed_df = changes_df.selectExpr(
        "station_id",
        "year(observed_at) AS year",
        "month(observed_at) AS month",
        "stack(2, 1, new, -1, old) AS (sign, reading)",
    )
    readings_df = signed_df.where("reading IS NOT NULL").select(
        *MONTH_KEY, "sign", "reading.*"
    )
    totals_df = compute_measure_totals(readings_df, (*MONTH_KEY, "sign"))
    return totals_df.selectExpr(
        *MONTH_KEY, *(f"sign * {name} AS {name}" for name in TOTAL_COLUMNS)
    )
