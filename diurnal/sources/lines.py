"""Parsing of the archive, which stores hourly observations as lines of space-separated tokens.

    007001 0 20060115_7 41.5 30.2 0 0 0 0 0 0 0 6.1

Token 0 is the station id, token 2 is `yyyyMMdd_hour`, and tokens 3, 4 and 12 are the measures.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, get, split, struct, when

from diurnal.frames import with_columns_evaluated_once
from diurnal.functions.numbers import parse_integer, parse_number
from diurnal.functions.times import parse_date, parse_month
from diurnal.operators.observations import mask_missing, with_day_section
from diurnal.weather import MEASURE_NAMES, MEASURES, MEASURES_SCHEMA

STATION_TOKEN_INDEX = 0
TIME_TOKEN_INDEX = 2
MIN_TOKENS = 13

PARSED_COLUMNS = (
    "reject_reason",
    "station_id",
    "obs_date",
    "month",
    "hour",
    *MEASURE_NAMES,
)

OBSERVATION_SCHEMA = f"station_id string, obs_date date, month int, hour int, section string, {MEASURES_SCHEMA}"
NUMBERED_LINE_SCHEMA = "line_id bigint, source_file string, raw_line string"


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file or directory, plain or compressed, as `source_file, raw_line`."""
    return to_raw_lines(spark.read.text(path))


def to_raw_lines(text_df: DataFrame) -> DataFrame:
    """Project the output of Spark's batch or streaming text source to `source_file, raw_line`."""
    return text_df.selectExpr("_metadata.file_name AS source_file", "value AS raw_line")


def parse_observations(lines: DataFrame) -> DataFrame:
    """Parse `raw_line` and add `PARSED_COLUMNS`, without dropping rows or masking missing-value sentinels.

    `reject_reason` is null for a valid line. Otherwise it names the first failed check, in the order
    `too_few_fields`, `bad_measure`, `bad_hour`, `bad_month`, and the other parsed columns are null.
    Any integer is accepted as an hour, and an invalid day only sets `obs_date` to null. Lines are not
    trimmed: a leading space produces an empty first token and shifts the others.
    """
    # Splitting on a single space avoids a regex and is a third faster than splitting on runs of spaces.
    split_df = lines.withColumn(
        "_words", expr("array_remove(split(raw_line, ' '), '')")
    )
    tokenized_df = split_df.withColumn(
        "_tokens",
        expr("if(startswith(raw_line, ' '), array_prepend(_words, ''), _words)"),
    )
    tokenized_df = tokenized_df.withColumn(
        "_time", split(get("_tokens", TIME_TOKEN_INDEX), "_")
    )
    extracted_df = tokenized_df.withColumns(
        {
            "station_id": get("_tokens", STATION_TOKEN_INDEX),
            "_date": get("_time", 0),
            "month": parse_month(get("_time", 0)),
            "hour": parse_integer(get("_time", 1)),
            **{
                measure.name: parse_number(get("_tokens", measure.token))
                for measure in MEASURES
            },
        }
    )
    reason = expr(
        f"""CASE WHEN get(_tokens, {MIN_TOKENS - 1}) IS NULL THEN 'too_few_fields'
                 WHEN temperature IS NULL OR dew_point IS NULL OR wind_speed IS NULL THEN 'bad_measure'
                 WHEN hour IS NULL THEN 'bad_hour'
                 WHEN month IS NULL THEN 'bad_month' END"""
    )
    fields = struct("station_id", "_date", "month", "hour", *MEASURE_NAMES)
    validated_df = with_columns_evaluated_once(
        extracted_df, reject_reason=reason, _fields=when(reason.isNull(), fields)
    )
    parsed_df = validated_df.select(*lines.columns, "reject_reason", "_fields.*")
    return parsed_df.withColumn("obs_date", parse_date(col("_date"))).select(
        *lines.columns, *PARSED_COLUMNS
    )


def parse_for_quarantine(lines: DataFrame) -> DataFrame:
    """Run `parse_observations`, keeping `raw_line` only for malformed lines so the result is small enough to cache."""
    return parse_observations(lines).withColumn(
        "raw_line", expr("if(reject_reason IS NULL, NULL, raw_line)")
    )


def drop_malformed(parsed_df: DataFrame) -> DataFrame:
    """Return the valid rows of `parse_observations`, without `raw_line`. Any failed check drops the whole row."""
    return parsed_df.where("reject_reason IS NULL").drop("reject_reason", "raw_line")


def select_malformed(parsed_df: DataFrame) -> DataFrame:
    """Return the rows that `drop_malformed` rejects, with their `raw_line` and `reject_reason`."""
    return parsed_df.where("reject_reason IS NOT NULL").drop(*PARSED_COLUMNS[1:])


def to_valid_observations(parsed_df: DataFrame) -> DataFrame:
    """Return the valid rows of `parse_observations` with missing-value sentinels masked and the day section added."""
    return with_day_section(mask_missing(drop_malformed(parsed_df)))


def parse_valid_observations(lines: DataFrame) -> DataFrame:
    """Return one observation per valid line, preserving duplicates and extra columns such as `line_id`."""
    return to_valid_observations(parse_observations(lines))
