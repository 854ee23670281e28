"""Tests for climate summaries, data quality checks and pleasant-weather queries, with hand-computed expected values."""

import statistics
from datetime import date, datetime

import pytest

from diurnal.operators import climate, pleasant, quality
from diurnal.operators.assignment import Centroids, assign_nearest
from diurnal.operators.cluster_analysis import compute_silhouette_scores
from diurnal.queries.readings import reconcile_feed_with_archive
from diurnal.queries.tables import MILD_CRITERIA
from diurnal.sources.feed import FEED_SCHEMA
from diurnal.sources.lines import parse_observations
from tests import rows
from tests.odd_tables import MAX_VALUE_TEXT, make_line


def test_median_is_robust_to_outliers_and_floors_midpoint(spark):
    series = {
        "even": [-0.0002, -0.0001],
        "none": [9999.9],
        "repeats": [1, 1, 1, 5],
        "spike": [1, 2, 900, 9999.9],
    }
    observations = rows.observations(
        spark,
        [make_line(name, temp=x) for name, values in series.items() for x in values],
    )
    actual = rows.collect_tuples(
        climate.compute_section_medians(observations), "station_id", "median_temp"
    )
    assert [median for _, median in actual] == rows.to_decimals(-0.0002, None, 1, 2)


def test_median_is_exact_for_extreme_values(spark):
    max_value = "99999999.9999"
    near_max = "99999999.9998"
    series = {
        "high": [near_max, max_value],
        "low": [f"-{near_max}", f"-{max_value}"],
        "wide": [f"-{max_value}", near_max],
    }
    observations = rows.observations(
        spark,
        [make_line(name, temp=x) for name, values in series.items() for x in values],
    )
    actual = rows.collect_tuples(
        climate.compute_section_medians(observations), "station_id", "median_temp"
    )
    assert [median for _, median in actual] == rows.to_decimals(
        near_max, f"-{max_value}", -0.0001
    )


def test_median_merges_counts_across_arrow_batches(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    series = {
        "even": [i * i % 97 for i in range(200)],
        "odd": [i * i % 89 - 50 for i in range(201)],
    }
    texts = [
        make_line(name, temp=x)
        for name, values in series.items()
        for x in [*values, *[9999.9] * 90]
    ]
    actual = rows.collect_tuples(
        climate.compute_section_medians(rows.observations(spark, texts)),
        "station_id",
        "median_temp",
    )
    assert actual == [
        (name, statistics.median(values)) for name, values in series.items()
    ]


def test_missing_measure_is_imputed_only_when_station_has_baseline(spark):
    observations = rows.observations(
        spark, [make_line(temp=temp, wind=999.9) for temp in (1, 2, 9999.9)]
    )
    filled_df = climate.fill_missing(
        observations, climate.build_baseline_lookup(observations)
    )
    assert rows.collect_tuples(filled_df, "temperature", "wind_speed", "n_filled") == [
        (1, None, 0),
        (1.5, None, 1),
        (2, None, 0),
    ]


def test_reporting_gaps_exceed_six_hours_and_can_span_years(spark):
    times = [
        "20160313_13",
        "20160313_0",
        "20160313_6",
        "20160313_6",
        "20160313_24",
        "20200313_13",
    ]
    gaps_df = quality.find_reporting_gaps(
        rows.observations(spark, [make_line(time=time) for time in times])
    )
    expected = [
        (datetime(2016, 3, 13, 6), 7),
        (datetime(2016, 3, 13, 13), (4 * 365 + 1) * 24),
    ]
    assert rows.collect_tuples(gaps_df, "gap_start", "gap_hours") == expected


def test_seasons_wrap_around_year_boundary(spark):
    months_by_station = {"always": range(1, 13), "twice": (11, 12, 1, 2, 6)}
    station_months = [
        (station, month)
        for station in months_by_station
        for month in months_by_station[station]
    ]
    seasons_df = pleasant.find_seasons(
        rows.table(spark, station_months, "station_id string, month int")
    )
    assert rows.collect_tuples(seasons_df) == [
        ("always", 1, 12, 12),
        ("twice", 6, 6, 1),
        ("twice", 11, 2, 4),
    ]


def test_station_is_new_only_if_not_pleasant_in_previous_period(spark):
    temps = {2010: 70, 2011: 70, 2012: 70, 2015: 200, 2016: -60}
    texts = [
        make_line("returns", f"{year}0615_12", temp, 50, 5)
        for year, temp in temps.items()
    ]
    observations = rows.observations(
        spark, [*texts, make_line("stays", "20130615_12", 70, 50, 5)]
    )
    actual = rows.collect_tuples(
        pleasant.find_pleasant_by_sliding_period(observations, MILD_CRITERIA),
        "station_id",
        "first_year",
        "is_new",
    )
    assert actual[:2] == [("returns", 2010, None), ("returns", 2012, True)]
    assert actual[2:] == [
        ("stays", 2010, None),
        ("stays", 2011, False),
        ("stays", 2012, False),
    ]
    assert pleasant.find_pleasant_by_sliding_period(
        observations, MILD_CRITERIA, years=8
    ).isEmpty()


def test_silhouette_scores_for_singleton_clusters_and_single_cluster_months(spark):
    model = Centroids.from_table(
        rows.make_constant_centroids(spark, {1: [0, 10], 2: [0, 10]})
    )
    scores_df = compute_silhouette_scores(
        assign_nearest(
            rows.make_constant_profiles(spark, {1: [0, 2, 10], 2: [1, 2]}), model
        )
    )
    scores = [score for *_, score in rows.collect_tuples(scores_df)]
    assert scores == [pytest.approx((1 - 4 / 100 + 1 - 4 / 64) / 2), 0, None]


def test_departure_is_exact_difference_of_floored_means(spark):
    temps = [("a", 2015, 1), ("a", 2016, 0), ("a", 2016, 0), ("none", 2015, 9999.9)]
    temps += [
        ("wild", 2015, MAX_VALUE_TEXT),
        *[("wild", 2016, f"-{MAX_VALUE_TEXT}")] * 2,
    ]
    observations = rows.observations(
        spark, [make_line(station, f"{year}0115_7", x) for station, year, x in temps]
    )
    actual = rows.collect_tuples(
        climate.compute_yearly_departures(observations),
        "station_id",
        "year",
        "temp_departure",
    )
    assert [departure for *_, departure in actual] == rows.to_decimals(
        0.6667, -0.3333, None, "133333333.3332", "-66666666.6666"
    )


def test_rollup_subtotals_average_over_rows_and_count_distinct_stations(spark):
    texts = [
        make_line("a", "20150115_7", 0),
        make_line("b", "20150115_7", 0),
        make_line("a", "20160115_12", 10),
        make_line(time="x"),
    ]
    actual = rows.collect_tuples(
        climate.compute_network_rollup(rows.observations(spark, texts)).drop(
            "avg_dew_point", "avg_wind_speed"
        )
    )
    totals = {tuple(row[:3]): list(row[3:]) for row in actual}
    assert len(totals) == 14
    assert totals[0, 0, "all"] == totals[0, 1, "all"] == rows.to_decimals(3, 2, 3.3333)
    assert totals[2015, 0, "S1"] == [2, 2, 0] and totals[0, 1, "S2"] == [1, 1, 10]


def test_coverage_includes_undated_lines_in_line_count_but_not_day_count(spark):
    texts = [
        make_line(time=time)
        for time in ("20150131_7", "20150131_7", "20160131_8", "20160132_7")
    ]
    coverage_df = quality.compute_month_coverage(
        rows.observations(
            spark, [*texts, make_line(time="20160101_12", dew=9999.9, wind=999.9)]
        )
    )
    january, *other_months = rows.collect_tuples(coverage_df.drop("station_id"))
    assert january == (1, 5, 2, 3, ["S3", "S4"], 2)
    assert other_months == [
        (month, 0, 0, 0, ["S1", "S2", "S3", "S4"], 0) for month in range(2, 13)
    ]


def test_file_quality_statistics_use_only_valid_lines(spark):
    texts = [
        make_line("a", "20150115_7", 9999.9),
        make_line("b", "20170230_7", wind=999.9),
        make_line("c", "20190101_x", 9999.9),
        "",
    ]
    lines = rows.table(
        spark,
        [*(("mixed", x) for x in texts), ("junk", "x")],
        "source_file string, raw_line string",
    )
    assert rows.collect_tuples(
        quality.summarize_file_quality(parse_observations(lines))
    ) == [
        ("junk", 1, 0, 0, 0, 0, 0, 0, None, None),
        ("mixed", 4, 2, 1, 2, 1, 0, 1, date(2015, 1, 15), date(2015, 1, 15)),
    ]


def test_reconciliation_compares_latest_archive_and_feed_records_per_hour(
    spark, tmp_path
):
    archive = [
        ("20200701_1", 9),
        ("20200701_1", 1),
        ("20200701_2", 2),
        ("20200701_3", 3),
        ("20200630_4", 4),
    ]
    lines = rows.lines(
        spark, [make_line("a", time, x, 9999.9, 0) for time, x in archive]
    )
    lines.write.parquet(f"{tmp_path}/obs_lines.parquet")
    feed = [
        (
            message_id,
            "a",
            datetime(2020, 7, 1, hour, 30),
            datetime(2020, 7, day),
            *rows.to_decimals(x, None, 0),
        )
        for message_id, (hour, day, x) in enumerate(
            [(1, 2, 1), (2, 3, 9), (2, 2, 2), (4, 2, 4), (5, 2, 5)]
        )
    ]
    rows.table(spark, feed, FEED_SCHEMA).write.parquet(f"{tmp_path}/obs_feed.parquet")
    assert rows.collect_tuples(reconcile_feed_with_archive(spark, str(tmp_path))) == [
        ("a", 1, 1, 1, 2)
    ]
