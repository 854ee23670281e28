"""DuckDB reference queries for the pleasant weather searches."""

from diurnal.queries import tables_sql as t

_CLIMATE = (
    f"climate AS (SELECT month, station_id, {t.MEANS} FROM five_years GROUP BY ALL)"
)

CRITERIA_MATCHES = t.build_query(
    t.OBSERVATIONS,
    _CLIMATE,
    select="""SELECT criteria_id, month, station_id, criteria_name, avg_temp, avg_dew_point, avg_wind_speed
              FROM climate JOIN comfort_criteria
                ON avg_temp BETWEEN coalesce(min_temperature, -1e8) AND coalesce(max_temperature, 1e8)
               AND avg_dew_point BETWEEN coalesce(min_dew_point, -1e8) AND coalesce(max_dew_point, 1e8)
               AND avg_wind_speed BETWEEN coalesce(min_wind_speed, -1e8) AND coalesce(max_wind_speed, 1e8)""",
)

PLEASANT_YEARS = t.build_query(
    t.OBSERVATIONS,
    f"yearly AS (SELECT station_id, month, year, {t.MEANS} FROM five_years GROUP BY ALL)",
    select=f"""SELECT station_id, month, count(avg_temp + avg_dew_point + avg_wind_speed)::INT AS n_years_judged,
                      coalesce(list(year ORDER BY year) FILTER ({t.is_pleasant()}), []) AS pleasant_years,
                      count(*) FILTER ({t.is_pleasant()}) = 5 AS every_year
               FROM yearly GROUP BY ALL""",
)

PLEASANT_SEASONS = t.build_query(
    t.OBSERVATIONS,
    _CLIMATE,
    f"""mild AS (
        SELECT station_id, month, list(month) OVER (PARTITION BY station_id) AS months
        FROM climate WHERE {t.is_pleasant()})""",
    """runs AS (
        SELECT station_id, months, month AS first_month, month AS last_month, 1 AS n_months FROM mild
        WHERE if(len(months) = 12, month = 1, NOT list_contains(months, (month + 10) % 12 + 1))
        UNION ALL
        SELECT station_id, months, first_month, last_month % 12 + 1, n_months + 1 FROM runs
        WHERE n_months < 12 AND list_contains(months, last_month % 12 + 1))""",
    select="""SELECT station_id, first_month, arg_max(last_month, n_months) AS last_month, max(n_months) AS n_months
              FROM runs GROUP BY ALL""",
)

SLIDING_PERIODS = t.build_query(
    t.OBSERVATIONS,
    "starts AS (SELECT unnest(range(min(year), max(year) - 3))::INT AS first_year, min(year) AS earliest FROM dated)",
    f"""climate AS (
        SELECT first_year, earliest, month, station_id, {t.MEANS}
        FROM dated JOIN starts ON year BETWEEN first_year AND first_year + 4 GROUP BY ALL)""",
    f"mild AS (FROM climate WHERE {t.is_pleasant()})",
    select="""SELECT * EXCLUDE (earliest),
                     if(first_year = earliest, NULL, NOT EXISTS (
                         FROM mild e
                         WHERE (e.first_year + 1, e.month, e.station_id) = (m.first_year, m.month, m.station_id)
                     )) AS is_new
              FROM mild m""",
)

MOST_OFTEN_PLEASANT = t.build_query(
    t.OBSERVATIONS,
    f"""counts AS (
        SELECT month, station_id, count(*) AS n_judged,
               count(*) FILTER ({t.is_pleasant("temperature", "dew_point", "wind_speed")}) AS n_pleasant
        FROM five_years WHERE temperature + dew_point + wind_speed IS NOT NULL GROUP BY ALL)""",
    select="""SELECT month, (row_number() OVER (
                         PARTITION BY month ORDER BY n_pleasant / n_judged DESC, n_judged DESC, station_id
                     ))::INT AS station_rank,
                     station_id, n_judged, n_pleasant, n_pleasant / n_judged AS pleasant_share
              FROM counts WHERE n_pleasant > 0 QUALIFY station_rank <= 10""",
)

PLEASANT_SHARE_BY_CLUSTER = t.build_query(
    t.OBSERVATIONS,
    t.CENTROID_FILES,
    t.profiles_cte("five_years"),
    t.nearest_centroid_cte("assigned", "(FROM profiles WHERE is_complete)", "c0"),
    select=f"""SELECT month, cluster_id, count(station_id) AS n_stations, count(*) FILTER ({t.is_pleasant()}) AS n_pleasant,
                      n_pleasant / nullif(n_stations, 0) AS pleasant_share
               FROM c0 LEFT JOIN assigned USING (month, cluster_id) GROUP BY month, cluster_id""",
)

YEARLY_PLEASANT_CLUSTERS = t.build_query(
    t.OBSERVATIONS,
    t.profiles_cte("five_years", "year, month, station_id"),
    f"points AS (SELECT year, month, station_id, v FROM profiles WHERE is_complete AND {t.is_pleasant()})",
    t.kmeans_ctes(groups="year, month"),
    select=f"SELECT year, month, cluster_id, n AS n_stations, {t.values('c')} AS centroid FROM c4 WHERE n > 0",
)
