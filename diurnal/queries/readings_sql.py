"""DuckDB SQL equivalents of the data quality checks and climate aggregations."""

from diurnal.queries import tables_sql as t


def _render_per_measure(template: str, separator: str = ", ") -> str:
    return separator.join(
        template.format(name=name, short=short_name)
        for name, short_name in t.SHORT_NAMES.items()
    )


def _latest_per_hour_cte(name: str, source: str, order_by: str) -> str:
    return f"""{name} AS (
        SELECT station_id, obs_date, hour, [temperature, dew_point, wind_speed]::VARCHAR AS {name}_values
        FROM {source} WHERE obs_date BETWEEN '2020-07-01' AND '2020-12-31'
        QUALIFY row_number() OVER (PARTITION BY station_id, obs_date, hour ORDER BY {order_by}) = 1)"""


REJECTED_LINES = t.build_query(
    t.OBSERVATIONS,
    select="SELECT line_id, source_file, raw_line, reject_reason FROM judged WHERE reject_reason IS NOT NULL",
)

FILE_QUALITY = t.build_query(
    t.OBSERVATIONS,
    select="""SELECT source_file, count(*) AS n_lines, count(station_id) AS n_valid,
                     count(station_id) - count(obs_date) AS n_undated, count(DISTINCT station_id) AS n_stations,
                     count(station_id) - count(temperature) AS n_missing_temp,
                     count(station_id) - count(dew_point) AS n_missing_dew_point,
                     count(station_id) - count(wind_speed) AS n_missing_wind_speed,
                     min(obs_date) AS first_date, max(obs_date) AS last_date
              FROM obs_lines LEFT JOIN observations USING (line_id, source_file) GROUP BY ALL""",
)

LABELLED_MESSAGES = t.build_query(
    t.MESSAGES,
    select="""SELECT message_id, station_id, obs_date, month, hour, section, temperature, dew_point, wind_speed
              FROM messages""",
)

FEED_AGREEMENT = t.build_query(
    t.OBSERVATIONS,
    t.MESSAGES,
    _latest_per_hour_cte("old", "timed", "line_id DESC"),
    _latest_per_hour_cte("live", "messages", "received_at DESC, message_id DESC"),
    select="""SELECT station_id, count(*) FILTER (old_values = live_values) AS n_same,
                     count(*) FILTER (old_values <> live_values) AS n_different,
                     count(*) FILTER (live_values IS NULL) AS n_archive_only,
                     count(*) FILTER (old_values IS NULL) AS n_feed_only
              FROM old FULL JOIN live USING (station_id, obs_date, hour) GROUP BY station_id""",
)

REPEATED_HOURS = t.build_query(
    t.OBSERVATIONS,
    select="""SELECT station_id, obs_date, hour, count(*) AS n_lines,
                     count(DISTINCT [temperature, dew_point, wind_speed]::VARCHAR) AS n_versions,
                     min(line_id) AS first_line_id, max(line_id) AS last_line_id
              FROM dated GROUP BY ALL HAVING count(*) > 1""",
)

MONTH_COVERAGE = t.build_query(
    t.OBSERVATIONS,
    "calendar AS (SELECT DISTINCT station_id, unnest(range(1, 13))::INT AS month FROM observations)",
    """counted AS (
        SELECT station_id, month, count(line_id) AS n_observations, count(DISTINCT year) AS n_years,
               count(DISTINCT obs_date) AS n_days, list(DISTINCT section) AS present,
               3 * count(DISTINCT section) - count(DISTINCT section) FILTER (temperature IS NOT NULL)
               - count(DISTINCT section) FILTER (dew_point IS NOT NULL)
               - count(DISTINCT section) FILTER (wind_speed IS NOT NULL) AS n_empty
        FROM calendar LEFT JOIN observations USING (station_id, month) GROUP BY ALL)""",
    select="""SELECT station_id, month, n_observations, n_years, n_days,
                     [s FOR s IN ['S1', 'S2', 'S3', 'S4'] IF NOT list_contains(present, s)] AS absent_sections,
                     n_empty::INT AS n_empty_features
              FROM counted""",
)

REPORTING_GAPS = t.build_query(
    t.OBSERVATIONS,
    "times AS (SELECT DISTINCT station_id, obs_date + to_hours(hour) AS gap_end FROM timed)",
    "linked AS (SELECT *, lag(gap_end) OVER (PARTITION BY station_id ORDER BY gap_end) AS gap_start FROM times)",
    select="""SELECT station_id, gap_start, gap_end, date_diff('hour', gap_start, gap_end) AS gap_hours
              FROM linked WHERE gap_hours > 6""",
)

IMPLAUSIBLE_READINGS = t.build_query(
    t.OBSERVATIONS,
    select=" UNION ALL ".join(
        f"SELECT line_id, '{issue}' AS issue, station_id FROM observations WHERE {condition}"
        for issue, condition in (
            ("undated", "obs_date IS NULL"),
            ("hour_out_of_range", "hour < 0 OR hour > 23"),
            (
                "wrong_marker",
                "temperature = 999.9 OR dew_point = 999.9 OR wind_speed = 9999.9",
            ),
            ("dew_above_temperature", "dew_point > temperature"),
            ("negative_wind", "wind_speed < 0"),
        )
    ),
)

MONTHLY_CLIMATE = t.build_query(
    t.OBSERVATIONS,
    select=f"SELECT station_id, month, count(*) AS n_observations, {t.MEANS} FROM observations GROUP BY ALL",
)

PROFILES_WITH_NULLS = t.build_query(
    t.OBSERVATIONS,
    t.profiles_cte("observations", empty="NULL"),
    select="SELECT month, station_id, features, is_complete FROM profiles",
)

FILLED_READINGS = t.build_query(
    t.OBSERVATIONS,
    f"usual AS (SELECT station_id, month, section, {t.MEANS} FROM observations GROUP BY ALL)",
    select=f"""SELECT line_id, station_id, month, section, {_render_per_measure("coalesce(o.{name}, avg_{short}) AS {name}")},
                      {_render_per_measure("(o.{name} IS NULL AND avg_{short} IS NOT NULL)::INT", " + ")} AS n_filled
               FROM observations o NATURAL JOIN usual""",
)

NETWORK_ROLLUP = t.build_query(
    t.OBSERVATIONS,
    f"""subtotals AS (
        SELECT year, month, section, count(*) AS n_observations, count(DISTINCT station_id) AS n_stations, {t.MEANS}
        FROM dated GROUP BY CUBE (year, month, section) HAVING count(*) > 0)""",
    select="""SELECT coalesce(year, 0) AS year, coalesce(month, 0) AS month, coalesce(section, 'all') AS section,
                     * EXCLUDE (year, month, section)
              FROM subtotals""",
)

_FLOORED_MEDIAN = t.from_units(f"floor(median({t.to_units('{name}')}))")

SECTION_MEDIANS = t.build_query(
    t.OBSERVATIONS,
    select=f"""SELECT station_id, month, section, {_render_per_measure(_FLOORED_MEDIAN + " AS median_{short}")}
               FROM observations GROUP BY ALL""",
)

_DEPARTURE = (
    "(yearly.avg_{short} - usual.avg_{short})::DECIMAL(13,4) AS {short}_departure"
)

YEARLY_DEPARTURES = t.build_query(
    t.OBSERVATIONS,
    f"yearly AS (SELECT station_id, year, month, count(*) AS n_observations, {t.MEANS} FROM dated GROUP BY ALL)",
    f"usual AS (SELECT station_id, month, {t.MEANS} FROM dated GROUP BY ALL)",
    select=f"""SELECT station_id, year, month, n_observations, {_render_per_measure(_DEPARTURE)}
               FROM yearly JOIN usual USING (station_id, month)""",
)
