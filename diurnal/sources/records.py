"""Encoders and decoders for the text records passed between stages, stored as a tab-separated `key` and `text`.

    section means   station_month_section   temperature|dew point|wind
    profiles        month_station           four |-delimited sections, each three numbers or the literal null
    cluster report  month_cluster_size      twelve |-delimited numbers, then _, then comma-separated station ids

Decoders keep every record and add a `status` column so that jobs can quarantine malformed records.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    get,
    lit,
    raise_error,
    regexp_count,
    replace,
    split,
    transform,
    when,
)

from diurnal.frames import with_columns_evaluated_once
from diurnal.functions.numbers import (
    NUMBER_PATTERN,
    joined,
    matches_fully,
    parse_numbers,
    format_decimals,
    split_numbers,
    null_if_excess_nulls,
)
from diurnal.weather import MEAN_NAMES, MEASURES, PROFILE_WIDTH, SECTIONS

MONTH_PATTERN = "(?:[1-9]|1[0-2])"
POSITIVE_PATTERN = r"[1-9]\d*+"
# Tab, comma and underscore are delimiters in the record formats, so a stored station id cannot contain them.
STATION_PATTERN = r"[^\t,_]*+"
MISSING_SECTION = "null"

BAD_STATUSES = ("bad_key", "bad_value")


def is_bad_record() -> Column:
    """Return a predicate that is true for records that failed to decode."""
    return col("status").isin(*BAD_STATUSES)


def filter_encodable_stations(df: DataFrame) -> DataFrame:
    """Keep the rows whose `station_id` can be encoded in a text record."""
    return df.where(matches_fully(col("station_id"), STATION_PATTERN))


def decode_section_means(records: DataFrame) -> DataFrame:
    """Add `station_id, month, section`, the three means, and `status`: `ok`, `bad_key` or `bad_value`."""
    key_parts = _split_key(STATION_PATTERN, MONTH_PATTERN, "|".join(SECTIONS))
    decoded_df = with_columns_evaluated_once(
        records, _key=key_parts, _values=parse_numbers(col("text"), len(MEASURES))
    )
    return decoded_df.select(
        *records.columns,
        _status_column(lit("ok")),
        get("_key", 0).alias("station_id"),
        get("_key", 1).cast("int").alias("month"),
        get("_key", 2).alias("section"),
        *(get("_values", i).alias(name) for i, name in enumerate(MEAN_NAMES)),
    )


def encode_section_means(means: DataFrame) -> DataFrame:
    """Encode section means as text records. The format cannot represent a missing mean, so a null is an error."""
    text = format_decimals(array(*MEAN_NAMES))
    return _build_records(
        means, (_validate_station_id(col("station_id")), "month", "section"), text
    )


def decode_profiles(records: DataFrame) -> DataFrame:
    """Add `month, station_id, features, is_complete`, and `status`.

    The status is `complete`, `incomplete`, `bad_key` or `bad_value`. A missing section becomes three null
    features; a record with every section missing is a `bad_value`. Malformed records have null `features`.
    """
    text = col("text")
    section_pattern = f"{joined(NUMBER_PATTERN, len(MEASURES))}|{MISSING_SECTION}"
    padded_text = replace(text, lit(MISSING_SECTION), lit("|" * (len(MEASURES) - 1)))
    split_df = records.withColumn(
        "_split",
        when(
            matches_fully(text, joined(section_pattern, len(SECTIONS))),
            split_numbers(padded_text),
        ),
    )
    has_missing_section = text.contains(MISSING_SECTION)
    n_missing_sections = when(
        has_missing_section, regexp_count(text, lit(MISSING_SECTION))
    ).otherwise(0)
    decoded_df = with_columns_evaluated_once(
        split_df,
        _key=_split_key(MONTH_PATTERN, STATION_PATTERN),
        _values=null_if_excess_nulls(col("_split"), n_missing_sections * len(MEASURES)),
        is_complete=~has_missing_section,
    )
    return decoded_df.select(
        *records.columns,
        _status_column(when(col("is_complete"), "complete").otherwise("incomplete")),
        get("_key", 0).cast("int").alias("month"),
        get("_key", 1).alias("station_id"),
        when(col("_key").isNotNull(), col("_values")).alias("features"),
        "is_complete",
    )


def encode_profiles(profiles: DataFrame) -> DataFrame:
    """Encode profiles as text records. Each section must have all three values or none."""

    def format_section(start: Column) -> Column:
        values = F.slice("features", start, len(MEASURES))
        return when(array_max(values).isNull(), MISSING_SECTION).otherwise(
            format_decimals(values)
        )

    section_starts = lit(list(range(1, PROFILE_WIDTH, len(MEASURES))))
    text = array_join(transform(section_starts, format_section), "|")
    return _build_records(
        profiles, ("month", _validate_station_id(col("station_id"))), text
    )


def decode_clusters(records: DataFrame) -> DataFrame:
    """Add `month, cluster_id, n_stations, centroid, stations`, and `status`: `ok`, `bad_key` or `bad_value`."""
    split_df = records.withColumn("_halves", split("text", "_", 2))
    decoded_df = with_columns_evaluated_once(
        split_df,
        _key=parse_cluster_key(),
        _values=when(
            array_size("_halves") == 2, parse_numbers(get("_halves", 0), PROFILE_WIDTH)
        ),
    )
    return decoded_df.select(
        *records.columns,
        _status_column(lit("ok")),
        get("_key", 0).cast("int").alias("month"),
        get("_key", 1).try_cast("int").alias("cluster_id"),
        get("_key", 2).try_cast("bigint").alias("n_stations"),
        col("_values").alias("centroid"),
        split(get("_halves", 1), ",").alias("stations"),
    )


def encode_clusters(report: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Encode a cluster report as text records, passing through the columns listed in `keep`."""
    members = array_join(transform("stations", _validate_station_id), ",")
    text = concat_ws("_", format_decimals(col("centroid")), members)
    return _build_records(report, ("month", "cluster_id", "n_stations"), text, keep)


def parse_cluster_key() -> Column:
    """Split a report's `key` into month, cluster id and size strings, or return null if it is malformed."""
    return _split_key(MONTH_PATTERN, POSITIVE_PATTERN, POSITIVE_PATTERN)


def _split_key(*patterns: str) -> Column:
    key = col("key")
    return when(
        matches_fully(key, "_".join(f"(?:{pattern})" for pattern in patterns)),
        split(key, "_"),
    )


def _status_column(valid_status: Column) -> Column:
    error_status = expr(
        "CASE WHEN _key IS NULL THEN 'bad_key' WHEN _values IS NULL THEN 'bad_value' END"
    )
    return coalesce(error_status, valid_status).alias("status")


def _validate_station_id(station_id: Column) -> Column:
    error_message = concat(
        lit("a stored station id cannot hold a tab, comma or underscore: "), station_id
    )
    return when(matches_fully(station_id, STATION_PATTERN), station_id).otherwise(
        raise_error(error_message)
    )


def _build_records(
    df: DataFrame,
    key_columns: tuple[Column | str, ...],
    text: Column,
    keep: Sequence[str] = (),
) -> DataFrame:
    return df.select(
        *keep, concat_ws("_", *key_columns).alias("key"), text.alias("text")
    )
