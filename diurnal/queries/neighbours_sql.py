"""DuckDB reference queries for the neighbour searches, using a brute-force self-join within each month."""

from diurnal.queries import tables_sql as t

_PAIRS = f"""pairs AS (
    SELECT month, p.station_id, q.station_id AS neighbour_id, {t.squared_distance("p.v", "q.v")} AS d2
    FROM points p JOIN points q USING (month) WHERE p.station_id <> q.station_id)"""

NEAREST_STATIONS = t.build_query(
    t.PROFILE_RECORDS,
    _PAIRS,
    select="""SELECT month, station_id, (row_number() OVER nearest_first)::INT AS neighbour_rank,
                     neighbour_id, sqrt(d2) / 10000 AS distance
              FROM pairs WINDOW nearest_first AS (PARTITION BY month, station_id ORDER BY d2, neighbour_id)
              QUALIFY neighbour_rank <= 5""",
)

CLOSE_PAIRS = t.build_query(
    t.PROFILE_RECORDS,
    _PAIRS,
    select="""SELECT station_id AS station_a, neighbour_id AS station_b,
                     list(month ORDER BY month) AS close_months, sqrt(min(d2)) / 10000 AS min_distance
              FROM pairs WHERE station_id < neighbour_id AND d2 <= 20000 * 20000 GROUP BY ALL""",
)

DENSITY_GROUPS = t.build_query(
    t.PROFILE_RECORDS,
    _PAIRS,
    "near AS MATERIALIZED (FROM pairs WHERE d2 <= 30000 * 30000)",
    """counted AS (
        SELECT month, station_id, count(neighbour_id) AS n_neighbours
        FROM points LEFT JOIN near USING (month, station_id) GROUP BY ALL)""",
    "cores AS (SELECT month, station_id FROM counted WHERE n_neighbours >= 3)",
    "to_cores AS (SELECT near.* FROM near JOIN cores c ON c.month = near.month AND c.station_id = neighbour_id)",
    """reached AS (
        SELECT month, station_id, station_id AS origin FROM cores
        UNION
        SELECT month, neighbour_id, origin
        FROM reached JOIN to_cores USING (month, station_id) WHERE origin < neighbour_id)""",
    "core_groups AS (SELECT month, station_id, 'core' AS role, min(origin) AS group_id FROM reached GROUP BY ALL)",
    """border_groups AS (
        SELECT n.month, n.station_id, 'border' AS role, first(group_id ORDER BY d2, neighbour_id) AS group_id
        FROM (FROM to_cores ANTI JOIN cores USING (month, station_id)) n
        JOIN core_groups g ON g.month = n.month AND g.station_id = neighbour_id GROUP BY ALL)""",
    select="""SELECT month, station_id, n_neighbours, coalesce(role, 'noise') AS role, group_id
              FROM counted LEFT JOIN (FROM core_groups UNION ALL FROM border_groups) USING (month, station_id)""",
)
