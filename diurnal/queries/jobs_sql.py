"""DuckDB reference queries for the batch jobs."""

from diurnal.queries import tables_sql as t

_SECTION_KEY = "station_id, month, section"
_ARCHIVE_AND_FEED = f"""readings AS (
    SELECT {_SECTION_KEY}, temperature, dew_point, wind_speed, false AS is_new FROM observations
    UNION ALL
    SELECT {_SECTION_KEY}, temperature, dew_point, wind_speed, true FROM messages WHERE year >= 2021)"""

STORED_STATION_CLUSTERS = t.build_query(
    t.OBSERVATIONS,
    t.profiles_cte("observations"),
    f"points AS (SELECT month, station_id, v FROM profiles WHERE is_complete AND {t.STORABLE_ID_FILTER})",
    t.kmeans_ctes(),
    select=t.report(),
)

STORED_SECTION_MEANS = t.build_query(
    t.OBSERVATIONS,
    f"means AS (SELECT {_SECTION_KEY}, {t.MEANS_OR_ZERO} FROM observations WHERE {t.STORABLE_ID_FILTER} GROUP BY ALL)",
    select=f"""SELECT *, concat_ws('_', {_SECTION_KEY}) || chr(9)
                         || {t.format_decimals("[avg_temp, avg_dew_point, avg_wind_speed]")} AS stage_line
               FROM means""",
)

STORED_PROFILES = t.build_query(
    t.SECTION_RECORDS,
    select=f"""SELECT month, station_id, features, is_complete,
                      month || '_' || station_id || chr(9) || {t.PROFILE_TEXT} AS stage_line
               FROM laid_out""",
)

STORED_REPORT = t.build_query(
    t.PROFILE_RECORDS,
    t.kmeans_ctes(),
    select=f"""SELECT month, cluster_id, n_stations, centroid,
                      concat_ws('_', month, cluster_id, n_stations) || chr(9) || {t.format_decimals("centroid")}
                      || '_' || array_to_string(stations, ',') AS report_line
               FROM ({t.report()})""",
)

BUCKET_SEEDS = t.build_query(
    t.PROFILE_RECORDS,
    "drawn AS (SELECT *, md5(concat_ws(':', 42, month, station_id)) AS hash FROM points)",
    select=f"""SELECT month, (('0x' || left(hash, 8))::BIGINT % 3 + 1)::INT AS cluster_id, count(*) AS bucket_size,
                      arg_min(station_id, hash) AS station_id, arg_min({t.values("v")}, hash) AS centroid
               FROM drawn GROUP BY 1, 2""",
)

CENTROIDS_AFTER_PASS = t.build_query(
    t.PROFILE_RECORDS,
    t.CENTROID_FILES,
    t.steps(1),
    select=f"SELECT month, cluster_id, n AS n_stations, {t.values('c')} AS centroid, shift FROM c1",
)

RESUMED_ASSIGNMENTS = t.build_query(
    t.PROFILE_RECORDS,
    t.CENTROID_FILES,
    t.steps(6),
    select="SELECT month, station_id, cluster_id, distance FROM a6",
)

PLEASANT_STATIONS = t.build_query(
    t.OBSERVATIONS,
    f"climate AS (SELECT month, station_id, count(*) AS n_observations, {t.MEANS} FROM five_years GROUP BY ALL)",
    select=f"FROM climate WHERE {t.is_pleasant()}",
)

PLEASANT_CLUSTERS = t.build_query(
    t.OBSERVATIONS,
    t.profiles_cte("five_years"),
    f"points AS (SELECT month, station_id, v FROM profiles WHERE is_complete AND {t.is_pleasant()})",
    t.kmeans_ctes(),
    select=t.report(),
)

INGESTED_OBSERVATIONS = t.build_query(
    t.OBSERVATIONS,
    select="SELECT station_id, obs_date, month, hour, section, temperature, dew_point, wind_speed FROM observations",
)

IMPORTED_PROFILES = t.build_query(
    t.PROFILE_RECORDS,
    select="""SELECT profile_key, status, month, station_id, if(status LIKE 'bad%', NULL, features) AS features
              FROM imported""",
)

IMPORTED_CENTROIDS = t.build_query(
    t.CENTROID_FILES,
    "expected AS (SELECT (i // 3 + 1)::INT AS month, (i % 3 + 1)::INT AS cluster_id FROM range(36) r(i))",
    select="""SELECT file_name, status, month, cluster_id, if(status = 'ok', centroid, NULL) AS centroid FROM files
              UNION ALL
              SELECT month || '_' || cluster_id AS name, 'absent', month, cluster_id, NULL FROM expected
              WHERE name NOT IN (SELECT file_name FROM files)""",
)

ARCHIVE_ASSIGNMENTS = t.build_query(
    t.OBSERVATIONS,
    t.CENTROID_FILES,
    t.profiles_cte("observations"),
    f"pairs AS (SELECT *, {t.squared_distance('v', 'c')} AS d2 FROM profiles JOIN c0 USING (month) WHERE is_complete)",
    select="""SELECT month, station_id, list(cluster_id ORDER BY d2, cluster_id)[1] AS cluster_id,
                     sqrt(min(d2)) / 10000 AS distance, list(cluster_id ORDER BY d2, cluster_id)[2] AS runner_up_id
              FROM pairs GROUP BY month, station_id""",
)

MERGED_TOTALS = t.build_query(
    t.OBSERVATIONS,
    t.MESSAGES,
    _ARCHIVE_AND_FEED,
    select=f"SELECT {_SECTION_KEY}, {t.TOTALS} FROM readings GROUP BY ALL",
)

CURRENT_HOURLY_READINGS = t.build_query(
    t.OBSERVATIONS,
    t.MESSAGES,
    """versions AS (
        SELECT *, 'archive' AS origin, line_id AS origin_id FROM timed
        UNION ALL BY NAME SELECT *, 'feed' AS origin, message_id AS origin_id FROM messages)""",
    select="""SELECT station_id, obs_date, hour, temperature, dew_point, wind_speed, origin, origin_id FROM versions
              QUALIFY row_number() OVER (
                  PARTITION BY station_id, obs_date, hour
                  ORDER BY origin DESC, received_at DESC, origin_id DESC) = 1""",
)

ROLLED_PERIOD_SUMMARIES = t.build_query(
    t.OBSERVATIONS,
    select=f"""SELECT station_id, year, count(*) AS n_observations,
                      min(obs_date) AS first_date, max(obs_date) AS last_date, {t.MEANS}
               FROM dated WHERE year BETWEEN 2016 AND 2020 GROUP BY ALL""",
)

REFRESHED_ASSIGNMENTS = t.build_query(
    t.OBSERVATIONS,
    t.MESSAGES,
    t.CENTROID_FILES,
    _ARCHIVE_AND_FEED,
    t.profiles_cte("observations", name="old_profiles"),
    t.profiles_cte("readings", name="new_profiles"),
    t.nearest_centroid_cte("earlier", "(FROM old_profiles WHERE is_complete)", "c0"),
    t.nearest_centroid_cte("later", "(FROM new_profiles WHERE is_complete)", "c0"),
    "touched AS (SELECT month, station_id, count(*) AS n_new FROM readings WHERE is_new GROUP BY ALL)",
    select="""SELECT month, station_id, n_new, earlier.cluster_id AS old_cluster_id, later.cluster_id AS new_cluster_id,
                     CASE WHEN old_cluster_id IS NULL THEN 'new'
                          WHEN old_cluster_id = new_cluster_id THEN 'same' ELSE 'moved' END AS outcome
              FROM touched JOIN later USING (month, station_id) LEFT JOIN earlier USING (month, station_id)""",
)
