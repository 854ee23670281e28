"""DuckDB SQL equivalents of the stored model queries."""

from diurnal.queries import tables_sql as t

CENTROID_DISTANCES = t.build_query(
    t.PROFILE_RECORDS,
    t.CENTROID_FILES,
    f"pairs AS (SELECT *, {t.squared_distance('v', 'c')} AS d2 FROM points JOIN c0 USING (month))",
    select="""SELECT month, station_id, cluster_id, sqrt(d2) / 10000 AS distance,
                     (row_number() OVER (PARTITION BY month, station_id ORDER BY d2, cluster_id))::INT AS distance_rank
              FROM pairs""",
)

YEAR_ROUND_GROUPS = t.build_query(
    t.ASSIGNED,
    """stations AS (
        SELECT station_id, list(cluster_id ORDER BY month) AS cluster_ids
        FROM assigned GROUP BY ALL HAVING count(*) = 12)""",
    select="""SELECT *, min(station_id) OVER alike AS group_id, count(*) OVER alike AS group_size
              FROM stations WINDOW alike AS (PARTITION BY cluster_ids)""",
)

MONTH_TO_MONTH_FLOWS = t.build_query(
    t.ASSIGNED,
    """flows AS (
        SELECT a.month, a.cluster_id AS from_cluster_id, b.cluster_id AS to_cluster_id, count(*) AS n_stations
        FROM assigned a JOIN assigned b ON a.station_id = b.station_id AND b.month = a.month % 12 + 1 GROUP BY ALL)""",
    select="SELECT *, n_stations / sum(n_stations) OVER (PARTITION BY month, from_cluster_id) AS share FROM flows",
)

FEATURE_SPREAD = t.build_query(
    t.ASSIGNED,
    "features AS (SELECT month, cluster_id, unnest(v)::HUGEINT AS x, generate_subscripts(v, 1) - 1 AS i FROM assigned)",
    select=f"""SELECT month, cluster_id, 'S' || (i // 3 + 1) AS section,
                      ['temperature', 'dew_point', 'wind_speed'][i % 3 + 1] AS measure, count(*) AS n_stations,
                      {t.from_units("min(x)")} AS min_value, {t.from_units("max(x)")} AS max_value,
                      {t.from_units(t.floor_div("sum(x)", "count(*)"))} AS mean_value,
                      sqrt(count(*) * sum(x * x) - sum(x) * sum(x)) / count(*) / 10000 AS std_value
               FROM features GROUP BY month, cluster_id, i""",
)

SILHOUETTES = t.build_query(
    t.ASSIGNED,
    f"""away AS (
        SELECT month, p.station_id, p.cluster_id, q.cluster_id AS other_id,
               avg({t.squared_distance("p.v", "q.v")}) AS mean_d2
        FROM assigned p JOIN assigned q USING (month) WHERE p.station_id <> q.station_id GROUP BY ALL)""",
    """sides AS (
        SELECT month, station_id, min(mean_d2) FILTER (other_id = cluster_id) AS a,
               min(mean_d2) FILTER (other_id <> cluster_id) AS b
        FROM away GROUP BY ALL)""",
    select="""SELECT month, cluster_id, count(*) AS n_stations,
                     avg(CASE WHEN b IS NULL THEN NULL WHEN a IS NULL OR a + b = 0 THEN 0
                              ELSE (b - a) / greatest(a, b) END) AS mean_silhouette
              FROM assigned LEFT JOIN sides USING (month, station_id) GROUP BY ALL""",
)

EXTREME_MEMBERS = t.build_query(
    t.ASSIGNED,
    select=" UNION ALL ".join(
        f"""SELECT month, cluster_id, '{kind}' AS kind, (row_number() OVER listed)::INT AS member_rank,
                   station_id, distance
            FROM assigned WINDOW listed AS (PARTITION BY month, cluster_id ORDER BY {order_by}, station_id)
            QUALIFY member_rank <= 5"""
        for kind, order_by in (("typical", "d2"), ("unusual", "d2 DESC"))
    ),
)

INCOMPLETE_ASSIGNMENTS = t.build_query(
    t.PROFILE_RECORDS,
    t.CENTROID_FILES,
    t.nearest_centroid_cte(
        "assigned", "(FROM stored_profiles WHERE status = 'incomplete')", "c0"
    ),
    select="SELECT month, station_id, (list_count(v) // 3)::INT AS n_sections, cluster_id, distance FROM assigned",
)

YEAR_TO_YEAR_CHANGES = t.build_query(
    t.OBSERVATIONS,
    t.CENTROID_FILES,
    t.profiles_cte("dated", "year, month, station_id"),
    t.nearest_centroid_cte(
        "assigned",
        "(FROM profiles WHERE is_complete)",
        "c0",
        identity="station_id, year",
    ),
    select="""SELECT station_id, month, year, cluster_id,
                     lag(year) OVER history AS previous_year, lag(cluster_id) OVER history AS previous_cluster_id
              FROM assigned WINDOW history AS (PARTITION BY station_id, month ORDER BY year)
              QUALIFY cluster_id <> previous_cluster_id""",
)
