"""Tests for parsing raw lines and building profiles, with hand-computed expected values. Malformed lines are synthetic."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from diurnal.operators.observations import mask_missing, select_period, with_month
from diurnal.operators.profiles import (
    build_profiles,
    build_monthly_profiles,
    resolve_incomplete,
    compute_section_means,
)
from diurnal.sources.lines import parse_observations
from tests import rows
from tests.odd_tables import make_line


def collect_column(df, column):
    return [value for _, value in rows.collect_tuples(df, "line_id", column)]


def test_parsing_ignores_extra_spaces_and_trailing_tokens(spark):
    lines = [
        make_line(),
        make_line(),
        make_line().replace(" ", "   "),
        make_line() + "  ",
        make_line() + " RMK " + "x " * 20_000,
    ]
    observations_df = rows.observations(spark, lines).drop("line_id", "source_file")
    assert (
        rows.collect_tuples(observations_df)
        == [
            (
                "007001",
                date(2006, 1, 15),
                1,
                7,
                *rows.to_decimals(41.5, 30.2, 6.1),
                "S1",
            )
        ]
        * 5
    )


def test_invalid_line_has_first_reject_reason_and_null_fields(spark):
    lines_by_reason = {
        "too_few_fields": [
            "",
            "  ",
            make_line()[:-3],
            make_line().replace(" ", "\t"),
            make_line().replace(" ", "\xa0"),
        ],
        "bad_measure": [
            "word " * 13,
            " " + make_line(),
            make_line(temp="NaN"),
            make_line(dew="41.5F"),
            make_line(time="x", wind="CALM"),
        ],
        "bad_hour": [
            make_line(time=time)
            for time in (
                "20060115",
                "20060115_",
                "20060115_7.0",
                "x_2147483648",
                "x_+-1",
            )
        ],
        "bad_month": [
            make_line(time=f"{day}_7")
            for day in ("20061", "20061315", "20060015", "2006-01-15", "")
        ],
    }
    parsed_df = parse_observations(
        rows.lines(
            spark, [line for lines in lines_by_reason.values() for line in lines]
        )
    )
    assert collect_column(parsed_df, "reject_reason") == [
        reason for reason, lines in lines_by_reason.items() for _ in lines
    ]
    assert set(
        rows.collect_tuples(
            parsed_df, "station_id", "obs_date", "month", "hour", "temperature"
        )
    ) == {(None,) * 5}


def test_hours_map_to_day_sections(spark):
    section_by_hour = {
        3: "S4",
        4: "S1",
        9: "S1",
        10: "S2",
        15: "S2",
        16: "S3",
        21: "S3",
        22: "S4",
        24: "S4",
        -1: "S4",
    }
    observations_df = rows.observations(
        spark, [make_line(time=f"20060115_{hour}") for hour in section_by_hour]
    )
    assert collect_column(observations_df, "section") == list(section_by_hour.values())


def test_invalid_date_is_null_but_month_is_parsed(spark):
    observations_df = rows.observations(
        spark,
        [
            make_line(time=f"{day}_7")
            for day in ("20060230", "00000201", "year02", "20040229")
        ],
    )
    assert collect_column(observations_df, "month") == [2] * 4
    assert collect_column(observations_df, "obs_date") == [
        None,
        None,
        None,
        date(2004, 2, 29),
    ]


def test_each_measure_is_masked_only_by_its_own_sentinel(spark):
    observations_df = rows.observations(
        spark,
        [
            make_line(temp="9999.90", dew=9999.9, wind="9.999e2"),
            make_line(temp=999.9, wind=9999.9),
        ],
    )
    measures = collect_column(
        observations_df, "array(temperature, dew_point, wind_speed)"
    )
    assert measures == [[None] * 3, rows.to_decimals(999.9, 30.2, 9999.9)]


def test_supports_custom_sentinels_and_date_types(spark):
    readings_df = spark.sql(
        "SELECT -99.0 AS rain, '20060315' AS text, TIMESTAMP_NTZ '2006-04-30 23:59:59' AS time"
    )
    assert mask_missing(readings_df, {"rain": Decimal(-99)}).first().rain is None
    assert [
        with_month(readings_df, column).first().month for column in ("text", "time")
    ] == [3, 4]


def test_select_period_keeps_full_calendar_years(spark):
    timestamps = [
        "20141231_23",
        "20150101_0",
        "20191231_24",
        "20200101_0",
        "20170230_0",
    ]
    period_df = select_period(
        rows.observations(spark, [make_line(time=time) for time in timestamps]), 2015
    )
    assert collect_column(period_df, "obs_date") == [
        date(2015, 1, 1),
        date(2019, 12, 31),
    ]


@pytest.mark.parametrize(("empty", "without_values"), [("zero", 0), ("null", None)])
def test_section_means_are_floored_and_aggregated_across_years(
    spark, empty, without_values
):
    cases = [
        ([1, 2, 2], 1.6666),
        ([-1, -1, -2], -1.3334),
        ([10, 9999.9, 20], 15),
        ([0.1, 0.7], 0.4),
    ]
    cases.append(([9999.9, 9999.9], without_values))
    lines = [
        make_line(i, f"200{year}0115_7", x)
        for i, (values, _) in enumerate(cases)
        for year, x in enumerate(values)
    ]
    actual = rows.collect_tuples(
        compute_section_means(rows.observations(spark, lines), empty),
        "station_id",
        "avg_temp",
    )
    assert [mean for _, mean in actual] == rows.to_decimals(
        *(mean for _, mean in cases)
    )


def test_profiles_are_ordered_by_section_with_nulls_for_missing_sections(spark):
    readings_by_hour = {23: (10, 11, 12), 5: (1, 2, 3), 17: (7, 8, 9), 11: (4, 5, 6)}
    lines = [
        make_line(station, f"20060115_{hour}", *values)
        for station in "ab"
        for hour, values in readings_by_hour.items()
    ]
    observations_df = rows.observations(spark, lines[:-1])
    expected = [
        ("a", list(range(1, 13)), True),
        ("b", [1, 2, 3, None, None, None, *range(7, 13)], False),
    ]
    for profiles_df in (
        build_monthly_profiles(compute_section_means(observations_df)),
        build_profiles(observations_df),
    ):
        assert (
            rows.collect_tuples(profiles_df, "station_id", "features", "is_complete")
            == expected
        )


def test_resolve_incomplete_drops_zero_fills_or_raises(spark):
    profiles_df = rows.profiles(
        spark, {(1, "whole"): [1] * 12, (1, "gap"): [None] * 3 + [2] * 9}
    )
    assert rows.collect_tuples(
        resolve_incomplete(profiles_df, "drop"), "station_id"
    ) == [("whole",)]
    assert rows.collect_tuples(resolve_incomplete(profiles_df, "zero"), "features") == [
        ([0] * 3 + [2] * 9,),
        ([1] * 12,),
    ]
    with pytest.raises(
        PySparkException, match="station gap lacks a section in month 1"
    ):
        resolve_incomplete(profiles_df, "error").collect()
