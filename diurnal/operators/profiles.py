"""Aggregation of observations into daily profiles.

A *profile* has `features`, the three means for each of the four sections, and `is_complete`, which is true
when every section has an observation. A missing section produces three nulls.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    assert_true,
    collect_list,
    expr,
    flatten,
    format_string,
    size,
    sort_array,
    struct,
    transform,
)

from diurnal.functions.exact import or_zero
from diurnal.operators.totals import (
    EmptyMeanPolicy,
    build_merge_aggregates,
    compute_measure_totals,
    with_means,
)
from diurnal.weather import MEAN_NAMES, MONTHS, PROFILE_KEY, SECTION_KEY, SECTIONS

IncompletePolicy = Literal["drop", "zero", "error"]


def compute_section_totals(observations: DataFrame) -> DataFrame:
    """Compute totals per station, month and section, across all days and years."""
    return compute_measure_totals(observations, SECTION_KEY)


def compute_section_means(
    observations: DataFrame, empty: EmptyMeanPolicy = "zero"
) -> DataFrame:
    """Compute the floored mean of each measure per station, month and section."""
    return with_means(compute_section_totals(observations), empty).select(
        *SECTION_KEY, *MEAN_NAMES
    )


def build_monthly_profiles(means: DataFrame) -> DataFrame:
    """Pivot section means into one profile per month and station. Values are copied, not averaged again."""
    return means.groupBy(*PROFILE_KEY).agg(*_profile_aggregates())


def build_profiles_from_totals(
    totals: DataFrame,
    keys: Sequence[str] = PROFILE_KEY,
    empty: EmptyMeanPolicy = "zero",
) -> DataFrame:
    """Build one profile per key from totals grouped by key and section.

    Each row also includes the key's totals across all sections, so overall means do not require a second scan.
    """
    return (
        with_means(totals, empty)
        .groupBy(*keys)
        .agg(*_profile_aggregates(), *build_merge_aggregates())
    )


def build_profiles(
    observations: DataFrame,
    keys: Sequence[str] = PROFILE_KEY,
    empty: EmptyMeanPolicy = "zero",
) -> DataFrame:
    """Apply `build_profiles_from_totals` to observation totals. Add `year` or `obs_date` to `keys` for a finer grain."""
    return build_profiles_from_totals(
        compute_measure_totals(observations, (*keys, "section")), keys, empty
    )


def resolve_incomplete(
    profiles: DataFrame, policy: IncompletePolicy = "drop"
) -> DataFrame:
    """Handle incomplete profiles before clustering: `drop` them, fill nulls with `zero`, or raise an `error`."""
    if policy == "drop":
        return profiles.where("is_complete")
    if policy == "zero":
        return profiles.withColumn("features", transform("features", or_zero))
    if policy == "error":
        error_message = format_string(
            "station %s lacks a section in month %d", "station_id", "month"
        )
        return profiles.where(assert_true("is_complete", error_message).isNull())
    raise ValueError(f"incomplete must be 'drop', 'zero' or 'error', not {policy!r}")


def collect_complete_years(df: DataFrame, value_column: str, alias: str) -> DataFrame:
    """Collect `value_column` into a month-ordered array for each station with one row in each of the twelve months."""
    by_month = sort_array(collect_list(struct("month", value_column)))
    stations = df.groupBy("station_id").agg(by_month[value_column].alias(alias))
    return stations.where(size(alias) == len(MONTHS))


def build_annual_profiles(profiles: DataFrame) -> DataFrame:
    """Build one row of 144 `features` for each station that has a complete profile in every month."""
    complete_years = collect_complete_years(
        profiles.where("is_complete"), "features", "by_month"
    )
    return complete_years.select("station_id", flatten("by_month").alias("features"))


def _profile_aggregates() -> list[Column]:
    features_sql = ", ".join(
        f"max({expression})" for expression in _build_section_pivot_sql(MEAN_NAMES)
    )
    return [expr(f"array({features_sql}) AS features"), _is_complete()]


def _build_section_pivot_sql(columns: Sequence[str]) -> list[str]:
    """Build one SQL expression per section and column, in feature order. Each is null for rows of other sections."""
    return [
        f"if(section = '{section}', {name}, NULL)"
        for section in SECTIONS
        for name in columns
    ]


def _is_complete() -> Column:
    return expr(
        " AND ".join(f"bool_or(section = '{section}')" for section in SECTIONS)
    ).alias("is_complete")
