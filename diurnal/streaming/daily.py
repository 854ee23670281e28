"""Finalized daily summaries, one per station and day.

A message is late if the delay between its observation and receipt exceeds the allowed lateness. A day is therefore
final once the feed clock passes the end of the day plus that allowance. The feed clock is the latest `received_at` up
to which all messages have been read.

A Spark watermark is unsuitable here: it tracks `observed_at`, so a single message from a station with clock skew can
advance it; lateness would depend on micro-batch boundaries; and it drops late rows silently.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when
from pyspark.sql.streaming import DataStreamReader

from diurnal.frames import conform_to_schema
from diurnal.functions.times import to_epoch_hour, to_epoch_second
from diurnal.operators.totals import build_total_aggregates, with_means
from diurnal.scratch import materialize, materialize_with_metrics
from diurnal.sources.feed import (
    FEED_SCHEMA,
    VALID_MESSAGE_FILTER,
    deduplicate_messages,
    label_messages,
)
from diurnal.sources.files import HadoopFolder
from diurnal.streaming.job import (
    StreamJob,
    append_idempotent,
    is_batch_pending,
    batch_markers,
)
from diurnal.weather import MEANS_SCHEMA

CLOCK_MARKER = "clock"
BEFORE_ALL_TIME, AFTER_ALL_TIME = -(2**62), 2**62

# Spark and Hadoop keep this directory in the output path until all files of a write are committed.
TEMPORARY_DIR = "_temporary"

SUMMARY_SCHEMA = f"""station_id string, obs_date date, n_observations bigint,
    min_temp decimal(12,4), max_temp decimal(12,4), {MEANS_SCHEMA}"""


class DailySummaries(StreamJob):
    """Appends each station-day summary to `days` exactly once, when it is final.

    Deliveries must arrive in `received_at` order. Files within a delivery may overlap in time and be split across any
    micro-batches: `files` tracks the earliest `received_at` of each unread file, and the clock cannot advance past it.

    Messages for the few open days are buffered in `waiting`. Rejected messages are written once, unchanged, to
    `set_aside` with a `reason`: `late`, or `day_closed` if they arrived out of order after their day was finalized.
    """

    def __init__(
        self, spark: SparkSession, path: str, late_after_hours: int = 48
    ) -> None:
        super().__init__(spark, path)
        self.days = self._table("days", SUMMARY_SCHEMA)
        self.waiting = self._table("waiting", FEED_SCHEMA)
        self.set_aside = self._table("set_aside", f"{FEED_SCHEMA}, reason string")
        self.files = self._table("files", "file_name string, unread_from bigint")
        self.late_after_hours = late_after_hours
        self._inbox: str | None = None

    def read(self, reader: DataStreamReader, input_dir: str) -> DataFrame:
        self._inbox = input_dir
        return super().read(reader, input_dir)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Return deduplicated valid messages, plus one row per source file containing only its name."""
        file_names_df = stream_df.select("_metadata.file_name")
        return deduplicate_messages(
            stream_df.where(VALID_MESSAGE_FILTER).unionByName(
                file_names_df, allowMissingColumns=True
            )
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df, metrics = materialize_with_metrics(
            batch_df.unionByName(self.waiting.read(), allowMissingColumns=True),
            latest=to_epoch_second(F.max("received_at")),
        )
        # `waiting` is committed last, so a retried batch starts from the same messages and clock.
        if not is_batch_pending(self.waiting, batch_id):
            return
        if is_batch_pending(self.files, batch_id):
            self._advance_clock(
                batch_df.select("file_name").dropna(), metrics["latest"], batch_id
            )
        previous_clock = self.waiting.marks.get(CLOCK_MARKER, BEFORE_ALL_TIME)
        clock = self.files.marks[CLOCK_MARKER]

        is_late = expr(
            f"received_at > observed_at + INTERVAL {self.late_after_hours:d} HOURS"
        )
        reject_reason = when(is_late, "late").when(
            self._is_final(previous_clock), "day_closed"
        )
        messages_df = batch_df.where("file_name IS NULL").withColumn(
            "reason", reject_reason
        )
        accepted_df = messages_df.where("reason IS NULL")
        append_idempotent(
            self.set_aside, messages_df.where("reason IS NOT NULL"), batch_id
        )
        append_idempotent(
            self.days,
            summarize_days(label_messages(accepted_df.where(self._is_final(clock)))),
            batch_id,
        )
        self.waiting.overwrite(
            accepted_df.where(~self._is_final(clock)),
            {**batch_markers(batch_id), CLOCK_MARKER: clock},
        )

    def close(self) -> None:
        """Mark the feed as ended and finalize all open days. Call only while the stream is stopped."""
        end_markers = {CLOCK_MARKER: AFTER_ALL_TIME}
        if self.days.marks.get(CLOCK_MARKER) != AFTER_ALL_TIME:
            self.days.append(
                summarize_days(label_messages(self.waiting.read())), end_markers
            )
        self.waiting.replace(
            self.waiting.partitions, self.waiting.read(partitions=()), end_markers
        )

    def result(self) -> DataFrame:
        return self.days.read()

    def _advance_clock(
        self, batch_files_df: DataFrame, max_received_at: int | None, batch_id: int
    ) -> None:
        """Commit the unread file backlog atomically with the resulting clock, so that a retry sees the same clock."""
        is_write_in_progress = HadoopFolder(self.spark, self._inbox).exists(
            TEMPORARY_DIR
        )
        listing_df = (
            self.spark.read.format("binaryFile")
            .load(self._inbox)
            .select("_metadata.file_name", "path")
        )
        tracked_df = self.files.read().join(batch_files_df, "file_name", "left_anti")
        tracked_df = materialize(
            tracked_df.unionByName(batch_files_df, allowMissingColumns=True)
        )
        untracked_paths = [
            file.path
            for file in listing_df.join(
                tracked_df, "file_name", "left_anti"
            ).toLocalIterator()
        ]
        unread_df = (
            self.spark.read.schema(FEED_SCHEMA)
            .parquet(*untracked_paths)
            .select("_metadata.file_name", "received_at")
        )
        backlog_df = unread_df.groupBy("file_name").agg(
            to_epoch_second(F.min("received_at")).alias("unread_from")
        )
        files_df, backlog_metrics = materialize_with_metrics(
            tracked_df.join(listing_df, "file_name", "left_semi").unionByName(
                backlog_df
            ),
            start=F.min("unread_from"),
        )

        clock = self.waiting.marks.get(CLOCK_MARKER, BEFORE_ALL_TIME)
        if max_received_at is not None and not is_write_in_progress:
            clock = max(
                clock,
                (
                    max_received_at
                    if backlog_metrics["start"] is None
                    else min(max_received_at, backlog_metrics["start"])
                ),
            )
        self.files.overwrite(files_df, {**batch_markers(batch_id), CLOCK_MARKER: clock})

    def _is_final(self, clock: int) -> Column:
        return (
            to_epoch_hour(
                col("observed_at").cast("date"), lit(24 + self.late_after_hours)
            )
            * 3600
            <= clock
        )


def summarize_days(observations_df: DataFrame) -> DataFrame:
    """Aggregate observations into one `SUMMARY_SCHEMA` row per station and date."""
    by_station_day = observations_df.groupBy("station_id", "obs_date")
    totals_df = by_station_day.agg(
        *build_total_aggregates(),
        F.min("temperature").alias("min_temp"),
        F.max("temperature").alias("max_temp"),
    )
    return conform_to_schema(with_means(totals_df), SUMMARY_SCHEMA)
