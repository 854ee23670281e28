"""Deduplication of archive lines, feed messages and corrections to the latest reading per station and hour."""

from pyspark.sql import DataFrame

from diurnal.frames import latest_per_key
from diurnal.operators.observations import filter_valid_date_hours
from diurnal.weather import MEASURE_NAMES, MEASURES_SCHEMA

HOUR_KEY = ("station_id", "obs_date", "hour")
HOURLY_SCHEMA = f"""station_id string, obs_date date, hour int, {MEASURES_SCHEMA},
    origin string, origin_id bigint, received_at timestamp_ntz"""


def get_latest_hourly_readings(readings: DataFrame) -> DataFrame:
    """Return the latest `HOURLY_SCHEMA` row per station and hour, by `received_at` and then highest `origin_id`.

    Archive lines have a null `received_at`, so feed messages always take precedence. The ordering is total,
    so the result is independent of input order, batching and duplicates.
    """
    return latest_per_key(readings, HOUR_KEY, ("received_at", "origin_id"))


def deduplicate_archive_hours(observations: DataFrame) -> DataFrame:
    """Keep the observation with the highest `line_id` per station and hour, dropping invalid dates and hours."""
    origin_columns = (
        "'archive' AS origin",
        "line_id AS origin_id",
        "cast(NULL AS timestamp_ntz) AS received_at",
    )
    return get_latest_hourly_readings(
        filter_valid_date_hours(observations).selectExpr(
            *HOUR_KEY, *MEASURE_NAMES, *origin_columns
        )
    )


def deduplicate_feed_hours(messages: DataFrame) -> DataFrame:
    """Keep the latest labelled message per station and hour. The input may contain redelivered duplicates."""
    origin_columns = ("'feed' AS origin", "message_id AS origin_id", "received_at")
    return get_latest_hourly_readings(
        messages.selectExpr(*HOUR_KEY, *MEASURE_NAMES, *origin_columns)
    )
