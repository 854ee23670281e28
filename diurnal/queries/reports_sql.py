"""DuckDB SQL equivalents of the stored report queries."""

from diurnal.queries import tables_sql as t

_GROUP_KEY = "report_id, month"

_REPORTS = f"""split AS (
    SELECT *, [try_cast(part AS INT) FOR part IN string_split(report_key, '_')] AS parts,
           {t.parse_numbers("split_part(report_text, '_', 1)")} AS centroid,
           string_split(split_part(report_text, '_', 2), ',') AS listed
    FROM report_records),
checked AS MATERIALIZED (
    SELECT *, parts[1] AS month, parts[2] AS cluster_id,
           CASE WHEN NOT regexp_full_match(report_key, '([1-9]|1[0-2])(_[1-9][0-9]*){{2}}') OR list_count(parts) < 3
                THEN 'bad_key'
                WHEN len(centroid) <> 12 OR list_count(centroid) <> 12 THEN 'bad_centroid'
                WHEN len(string_split(report_text, '_')) <> 2 OR contains(report_text, chr(9)) THEN 'bad_members'
                WHEN len(listed) <> parts[3] THEN 'bad_size' END AS defect
    FROM split),
sound AS MATERIALIZED (
    FROM checked WHERE defect IS NULL QUALIFY record_id = min(record_id) OVER (PARTITION BY {_GROUP_KEY}, cluster_id)),
members AS MATERIALIZED (
    SELECT record_id, min(place)::INT AS member_position, report_id,
           if(count(*) OVER (PARTITION BY {_GROUP_KEY}, station_id) > 1, 'conflict', 'ok') AS status,
           month, cluster_id, station_id
    FROM (SELECT record_id, {_GROUP_KEY}, cluster_id, unnest(listed) AS station_id, generate_subscripts(listed, 1) AS place
          FROM sound)
    GROUP BY record_id, {_GROUP_KEY}, cluster_id, station_id),
stored AS (SELECT {_GROUP_KEY}, cluster_id, station_id FROM members WHERE status = 'ok')"""

IMPORTED_MEMBERS = t.build_query(
    _REPORTS,
    select="""FROM members UNION ALL
              SELECT record_id, 0, report_id, coalesce(defect, 'repeated_cluster'), NULL, NULL, NULL
              FROM checked ANTI JOIN sound USING (record_id)""",
)

AUDITED_CLUSTERS = t.build_query(
    _REPORTS,
    t.PROFILE_RECORDS,
    f"centres AS (SELECT {_GROUP_KEY}, cluster_id, [{t.to_units('x')} FOR x IN centroid] AS c FROM sound)",
    "profiled AS (FROM stored JOIN points USING (month, station_id))",
    f"""misplaced AS (
        SELECT p.report_id, p.month, p.cluster_id, count(DISTINCT station_id) AS n_misplaced
        FROM profiled p JOIN centres own USING ({_GROUP_KEY}, cluster_id) JOIN centres other USING ({_GROUP_KEY})
        WHERE {t.squared_distance("v", "other.c")} < {t.squared_distance("v", "own.c")} GROUP BY ALL)""",
    f"sizes AS (SELECT {_GROUP_KEY}, cluster_id, count(*) AS n_assigned FROM stored GROUP BY ALL)",
    select=f"""SELECT {_GROUP_KEY}, cluster_id, coalesce(n_assigned, 0) AS n_assigned, coalesce(n, 0) AS n_profiled,
                      coalesce(n_misplaced, 0) AS n_misplaced, {t.values("now.c")} AS current_centroid,
                      sqrt({t.squared_distance("centres.c", "now.c")}) / 10000 AS drift
               FROM centres LEFT JOIN sizes USING ({_GROUP_KEY}, cluster_id)
               LEFT JOIN misplaced USING ({_GROUP_KEY}, cluster_id)
               LEFT JOIN {t.mean_vectors_subquery("profiled", _GROUP_KEY)} now USING ({_GROUP_KEY}, cluster_id)""",
)

_PAIRING = """pairs{n} AS (
    FROM left{n} QUALIFY row_number() OVER (PARTITION BY report_id, month ORDER BY shared DESC, new_id, old_id) = 1),
left{next} AS (
    SELECT l.* FROM left{n} l JOIN pairs{n} p USING (report_id, month)
    WHERE l.new_id <> p.new_id AND l.old_id <> p.old_id)"""

MOVES_BETWEEN_RUNS = t.build_query(
    _REPORTS,
    t.PROFILE_RECORDS,
    f"""taken AS MATERIALIZED (
        SELECT {_GROUP_KEY}, station_id, cluster_id AS old_id, v, md5(concat_ws(':', 42, month, station_id)) AS hash
        FROM stored JOIN points USING (month, station_id))""",
    f"""c0 AS (SELECT {_GROUP_KEY}, (('0x' || left(hash, 8))::BIGINT % 3 + 1)::INT AS cluster_id, arg_min(v, hash) AS c
               FROM taken GROUP BY ALL)""",
    t.steps(4, "taken", _GROUP_KEY),
    f"left1 AS (SELECT {_GROUP_KEY}, cluster_id AS new_id, old_id, count(*) AS shared FROM a4 GROUP BY ALL)",
    *(_PAIRING.format(n=n, next=n + 1) for n in (1, 2, 3)),
    f"""pairs AS (SELECT {_GROUP_KEY}, new_id AS cluster_id, old_id AS matched_cluster_id
                  FROM (FROM pairs1 UNION ALL FROM pairs2 UNION ALL FROM pairs3))""",
    select=f"""SELECT {_GROUP_KEY}, station_id, old_id AS old_cluster_id, cluster_id AS new_cluster_id, matched_cluster_id,
                      matched_cluster_id IS DISTINCT FROM old_id AS moved
               FROM a4 LEFT JOIN pairs USING ({_GROUP_KEY}, cluster_id)""",
)
