"""Date, hour and day-section expressions. Timestamps are timezone-naive, so the session time zone has no effect."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    expr,
    lit,
    minute,
    pmod,
    second,
    substring,
    timestamp_add,
    unix_date,
    when,
    year,
)

from diurnal.functions.numbers import matches_fully
from diurnal.weather import MONTHS, NIGHT_SECTION, SECTION_HOURS


def day_section(hour: Column) -> Column:
    """Map an hour to its section of the day. Hours outside 0-23 count as night."""
    daytime_cases = (
        when(hour.between(first, last), section)
        for section, (first, last) in SECTION_HOURS.items()
    )
    return coalesce(*daytime_cases, lit(NIGHT_SECTION))


def parse_month(date_text: Column) -> Column:
    """Extract the month from a `yyyyMM...` string, returning null unless characters 5-6 are 01 to 12."""
    month_text = substring(date_text, 5, 2)
    return when(
        month_text.isin([f"{month:02d}" for month in MONTHS]),
        month_text.try_cast("int"),
    )


def parse_date(date_text: Column) -> Column:
    """Parse a `yyyyMMdd` string, returning null unless it is a valid date in year 1 or later."""
    iso_date = concat_ws(
        "-",
        *(
            substring(date_text, start, size)
            for start, size in ((1, 4), (5, 2), (7, 2))
        ),
    )
    return when(matches_fully(date_text, r"(?!0000)\d{8}"), iso_date.try_cast("date"))


def shift_month(month: Column, offset: Column | int) -> Column:
    """Shift a calendar month by `offset` months, wrapping from December to January."""
    return pmod(month + offset - 1, len(MONTHS)) + 1


def year_month(timestamp: Column) -> Column:
    """Encode the year and month as a sortable integer, such as 202007."""
    return year(timestamp) * 100 + F.month(timestamp)


def year_month_day(timestamp: Column) -> Column:
    """Encode the date as a sortable integer, such as 20200731."""
    return year_month(timestamp) * 100 + F.day(timestamp)


def to_epoch_hour(day: Column, hour: Column) -> Column:
    """Convert a date and hour to hours since the Unix epoch."""
    return unix_date(day).cast("bigint") * 24 + hour


def from_epoch_hour(epoch_hour: Column) -> Column:
    """Convert an epoch hour (see `to_epoch_hour`) to the timestamp at the start of that hour."""
    return timestamp_add(
        "HOUR", epoch_hour, expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )


def to_epoch_second(timestamp: Column) -> Column:
    """Convert a timestamp to whole seconds since the Unix epoch."""
    return (
        to_epoch_hour(timestamp.cast("date"), F.hour(timestamp)) * 3600
        + minute(timestamp) * 60
        + second(timestamp)
    )
