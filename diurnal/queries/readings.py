"""Data quality checks and climate aggregations over the weather observations."""

from pyspark.sql import DataFrame, SparkSession

from diurnal.frames import conform_to_schema
from diurnal.operators import climate, quality
from diurnal.operators.hourly import deduplicate_archive_hours, deduplicate_feed_hours
from diurnal.operators.profiles import build_profiles
from diurnal.queries.tables import Tables
from diurnal.scratch import spill
from diurnal.sources.feed import extract_feed_observations, label_messages
from diurnal.sources.lines import (
    OBSERVATION_SCHEMA,
    parse_valid_observations,
    select_malformed,
    parse_observations,
)
from diurnal.sources.stage_tables import PROFILES
from diurnal.weather import MEASURE_NAMES, SECTION_KEY

ARCHIVE_FEED_OVERLAP_FILTER = "obs_date BETWEEN DATE '2020-07-01' AND DATE '2020-12-31'"


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the malformed lines that the jobs drop, with their reject reasons."""
    return select_malformed(
        parse_observations(Tables(spark, data_dir).read("obs_lines"))
    )


def file_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize data quality metrics for each input file."""
    return quality.summarize_file_quality(
        parse_observations(Tables(spark, data_dir).read("obs_lines"))
    )


def label_feed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert feed messages to the observation schema."""
    messages = extract_feed_observations(Tables(spark, data_dir).read("obs_feed"))
    return conform_to_schema(messages, f"message_id bigint, {OBSERVATION_SCHEMA}")


def reconcile_feed_with_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the feed with the archive per station over their six-month overlap."""
    tables = Tables(spark, data_dir)
    # Dates are always preceded by a space, so a substring filter avoids parsing lines from other years.
    lines = tables.read("obs_lines").where("contains(raw_line, ' 2020')")
    archive = deduplicate_archive_hours(
        parse_valid_observations(lines).where(ARCHIVE_FEED_OVERLAP_FILTER)
    )
    return quality.reconcile(
        archive,
        deduplicate_feed_hours(
            label_messages(tables.read("obs_feed")).where(ARCHIVE_FEED_OVERLAP_FILTER)
        ),
    )


def repeated_station_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find station-hours with duplicate observations."""
    return quality.find_duplicate_hours(Tables(spark, data_dir).observations())


def station_month_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's data coverage for all twelve calendar months."""
    return quality.compute_month_coverage(Tables(spark, data_dir).observations())


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's reporting gaps longer than six hours."""
    return quality.find_reporting_gaps(Tables(spark, data_dir).observations())


def implausible_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid lines that fail a plausibility check, with one row per line and issue."""
    return quality.find_implausible_readings(
        Tables(spark, data_dir).observations()
    ).select("line_id", "issue", "station_id")


def monthly_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean temperature, dew point and wind speed per station and calendar month."""
    return climate.compute_monthly_climate(Tables(spark, data_dir).observations())


def station_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build profiles from the archive, using null instead of 0 for measures with no readings."""
    return build_profiles(Tables(spark, data_dir).observations(), empty="null").select(
        *PROFILES.columns
    )


def fill_missing_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing measures in valid lines with the station's mean for that month and section."""
    observations = spill(
        Tables(spark, data_dir)
        .observations()
        .select("line_id", *SECTION_KEY, *MEASURE_NAMES)
    )
    return climate.fill_missing(
        observations, climate.build_baseline_lookup(observations)
    )


def climate_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate across stations by year, month and section, including all subtotals."""
    return climate.compute_network_rollup(Tables(spark, data_dir).observations())


def section_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute medians per station, month and section as a summary that is robust to outliers."""
    return climate.compute_section_medians(Tables(spark, data_dir).observations())


def yearly_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how each year's monthly means deviate from the station's baseline for that month."""
    return climate.compute_yearly_departures(Tables(spark, data_dir).observations())


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate lower, median and upper quantiles of each measure by month and section."""
    return climate.estimate_quantiles(Tables(spark, data_dir).observations())


def approx_network_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of stations and station-days per month, per year and overall."""
    return climate.estimate_coverage(Tables(spark, data_dir).observations())
