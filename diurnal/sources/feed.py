"""The live feed: typed messages that may be duplicated, arrive late, or correct earlier messages.

These functions accept both batch and streaming DataFrames.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, hour

from diurnal.operators.observations import mask_missing, with_day_section, with_month
from diurnal.weather import MEASURES_SCHEMA

FEED_SCHEMA = f"""message_id bigint, station_id string, observed_at timestamp_ntz, received_at timestamp_ntz,
    {MEASURES_SCHEMA}"""

# Among messages for the same observation, the one that sorts last by these columns is the current version.
VERSION_ORDER = ("received_at", "message_id")
VALID_MESSAGE_FILTER = "station_id IS NOT NULL AND observed_at IS NOT NULL"


def label_messages(feed: DataFrame) -> DataFrame:
    """Convert messages that have a station id and an observation time to observations, without deduplicating."""
    valid_df = feed.where(VALID_MESSAGE_FILTER)
    with_time_df = valid_df.withColumns(
        {"obs_date": col("observed_at").cast("date"), "hour": hour("observed_at")}
    )
    return with_day_section(with_month(mask_missing(with_time_df)))


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Keep one row per message. Corrections have their own ids and are retained. Streams must use update mode.

    Duplicates are identical in every column, so partial aggregation removes them before the shuffle and a heavily
    redelivered message causes no skew. Streaming `dropDuplicates` has no partial aggregation, so streams use `groupBy`
    instead: the state holds each message's first and last batch timestamp, and a message is new while they are equal.
    """
    if not messages.isStreaming:
        return messages.distinct()
    timestamped_df = messages.withColumn("_batch_time", current_timestamp())
    flagged_df = timestamped_df.groupBy(*messages.columns).agg(
        (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
    )
    return flagged_df.where("_is_new").drop("_is_new")


def extract_feed_observations(feed: DataFrame) -> DataFrame:
    """Deduplicate the feed and return one observation per valid message."""
    return label_messages(deduplicate_messages(feed))
