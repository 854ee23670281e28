"""Row-level cleaning, enrichment and filtering of readings.

An *observation* has `station_id, obs_date, month, hour, section` and the three measures, null where missing.
"""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, month, nullif
from pyspark.sql.types import StringType

from diurnal.functions.times import day_section, parse_month
from diurnal.weather import MEASURES

PERIOD_YEARS = 5


def mask_missing(
    readings: DataFrame, sentinels: Mapping[str, Decimal] | None = None
) -> DataFrame:
    """Replace each measure's missing-value sentinel with null, comparing numerically. No rows are dropped.

    `sentinels` maps column names to sentinel values, for networks that do not use the defaults.
    """
    if sentinels is None:
        sentinels = {measure.name: measure.marker for measure in MEASURES}
    return readings.withColumns(
        {name: nullif(col(name), lit(sentinel)) for name, sentinel in sentinels.items()}
    )


def with_day_section(readings: DataFrame) -> DataFrame:
    """Add the day `section` derived from `hour`. Night hours keep their original calendar date."""
    return readings.withColumn("section", day_section(col("hour")))


def with_month(readings: DataFrame, date_column: str = "obs_date") -> DataFrame:
    """Add the calendar `month` of a date, timestamp or `yyyyMMdd` string. Grouping by it aggregates across years."""
    is_string = isinstance(readings.schema[date_column].dataType, StringType)
    return readings.withColumn(
        "month", parse_month(col(date_column)) if is_string else month(date_column)
    )


def filter_valid_dates(observations: DataFrame) -> DataFrame:
    """Keep observations with a non-null date and add a `year` column."""
    return observations.where("obs_date IS NOT NULL").withColumn(
        "year", F.year("obs_date")
    )


def filter_valid_date_hours(observations: DataFrame) -> DataFrame:
    """Keep observations with a non-null date and an hour from 0 to 23."""
    return observations.where("hour BETWEEN 0 AND 23 AND obs_date IS NOT NULL")


def select_period(
    observations: DataFrame, first_year: int, n_years: int = PERIOD_YEARS
) -> DataFrame:
    """Filter to `n_years` calendar years from `first_year`. A plain date range allows Parquet predicate pushdown."""
    if n_years < 1:
        raise ValueError(f"a period needs at least one year, not {n_years}")
    start, end = (
        expr(f"make_date({year:d}, 1, 1)")
        for year in (first_year, first_year + n_years)
    )
    return observations.where((col("obs_date") >= start) & (col("obs_date") < end))
