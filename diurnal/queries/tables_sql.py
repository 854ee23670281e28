"""DuckDB SQL fragments for building reference queries over the tables of a data directory.

The queries implement the definitions directly, using pairwise comparison where needed, and share no code with the
Spark jobs. Vectors `v` and `c` are fixed-point integers scaled by 10,000, and `d2` is their squared distance.
"""

SHORT_NAMES = {
    "temperature": "temp",
    "dew_point": "dew_point",
    "wind_speed": "wind_speed",
}


def build_query(*ctes: str, select: str) -> str:
    return "WITH RECURSIVE " + ",\n".join(ctes) + f"\n{select}"


def number(text: str) -> str:
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_cast({text} AS DECIMAL(12,4)) END"


def parse_numbers(text: str) -> str:
    return f"[{number('piece')} FOR piece IN string_split({text}, '|')]"


def to_units(decimal: str) -> str:
    return f"({decimal}::DECIMAL(24,4) * 10000)::BIGINT"


def from_units(units: str) -> str:
    return f"(({units})::BIGINT * 0.0001)::DECIMAL(12,4)"


def values(vector: str) -> str:
    return f"[{from_units('x')} FOR x IN {vector}]"


def floor_div(dividend: str, divisor: str) -> str:
    return f"(({dividend}) // {divisor} - (({dividend}) % {divisor} < 0)::INT)"


def mean(column: str) -> str:
    return from_units(floor_div(f"sum({to_units(column)})", f"count({column})"))


def squared_distance(a: str, b: str) -> str:
    return f"list_sum([gap * gap FOR gap IN [({a}[i] - {b}[i])::HUGEINT FOR i IN range(1, len({a}) + 1)]])"


def format_decimals(decimals: str) -> str:
    """Build an expression that serializes a list of decimals in the stored text format."""
    digits = f"abs({to_units('y')})::VARCHAR"
    fraction = f"coalesce(nullif(rtrim(substr({digits}, 2), '0'), ''), '0')"
    mantissa = f"if(y < 0, '-', '') || left({digits}, 1) || '.' || {fraction}"
    formatted = f"""CASE WHEN abs(y) >= 10000000 THEN {mantissa} || 'E7'
                   WHEN y <> 0 AND abs(y) < 0.001 THEN {mantissa} || 'E-4'
                   ELSE rtrim(y::VARCHAR, '0') || if(y = floor(y), '0', '') END"""
    return f"array_to_string([{formatted} FOR y IN {decimals}], '|')"


def is_pleasant(
    temperature: str = "avg_temp",
    dew_point: str = "avg_dew_point",
    wind: str = "avg_wind_speed",
) -> str:
    return f"coalesce({temperature} BETWEEN 60 AND 80 AND {dew_point} <= 60 AND {wind} <= 12, false)"


def profiles_cte(
    source: str,
    keys: str = "month, station_id",
    name: str = "profiles",
    empty: str = "0",
) -> str:
    """Build a CTE that aggregates observations by `keys` into `features`, `v` and `is_complete`."""

    def feature_expr(section: str, measure: str) -> str:
        section_mean = mean(f"if(section = '{section}', {measure}, NULL)")
        return f"if(bool_or(section = '{section}'), coalesce({section_mean}, {empty}), NULL)"

    features = ", ".join(
        feature_expr(section, measure)
        for section in ("S1", "S2", "S3", "S4")
        for measure in SHORT_NAMES
    )
    return f"""{name} AS (
        SELECT *, [{to_units("x")} FOR x IN features] AS v
        FROM (SELECT {keys}, [{features}]::DECIMAL(12,4)[] AS features, count(DISTINCT section) = 4 AS is_complete,
                     count(*) AS n_observations, {MEANS}
              FROM {source} GROUP BY {keys}))"""


def nearest_centroid_cte(
    name: str,
    points: str,
    centroids: str,
    groups: str = "month",
    identity: str = "station_id",
) -> str:
    """Build a CTE that adds the `cluster_id`, `d2` and `distance` of each point's nearest centroid."""
    return f"""{name} AS MATERIALIZED (
        SELECT *, sqrt(d2) / 10000 AS distance
        FROM (SELECT p.*, cluster_id, {squared_distance("v", "c")} AS d2
              FROM {points} p JOIN {centroids} USING ({groups}))
        QUALIFY row_number() OVER (PARTITION BY {groups}, {identity} ORDER BY d2, cluster_id) = 1)"""


def mean_vectors_subquery(
    assignments: str, groups: str = "month", vector: str = "v"
) -> str:
    """Build a subquery that computes the size `n` and floored mean vector `c` of each cluster."""
    return f"""(
        SELECT {groups}, cluster_id, max(n) AS n, list(x ORDER BY i) AS c
        FROM (SELECT {groups}, cluster_id, i, count(*) AS n, {floor_div("sum(x)", "count(*)")}::BIGINT AS x
              FROM (SELECT *, unnest({vector}) AS x, generate_subscripts({vector}, 1) AS i FROM {assignments})
              GROUP BY {groups}, cluster_id, i)
        GROUP BY {groups}, cluster_id)"""


def steps(
    n_steps: int,
    points: str = "points",
    groups: str = "month",
    identity: str = "station_id",
    run: str = "",
) -> str:
    """Build the assignment CTEs `a1, a2, ...` and centroid CTEs `c1, c2, ...` of k-means, starting from CTE `c0`."""
    return ",\n".join(
        f"""{nearest_centroid_cte(f"{run}a{step}", points, f"{run}c{step - 1}", groups, identity)},
        {run}c{step} AS MATERIALIZED (
            SELECT {groups}, cluster_id, coalesce(moved.n, 0) AS n, coalesce(moved.c, old.c) AS c,
                   coalesce(sqrt({squared_distance("old.c", "moved.c")}) / 10000, 0) AS shift
            FROM {run}c{step - 1} old
            LEFT JOIN {mean_vectors_subquery(f"{run}a{step}", groups)} moved USING ({groups}, cluster_id))"""
        for step in range(1, n_steps + 1)
    )


def kmeans_ctes(
    n_steps: int = 4,
    points: str = "points",
    groups: str = "month",
    identity: str = "station_id",
    drawn: str = "42, month, station_id",
    k: str = "3",
    run: str = "",
) -> str:
    """Build the CTEs of `steps`, initializing each group's centroids from its `k` points with the lowest hashes."""
    return f"""{run}c0 AS MATERIALIZED (
        SELECT {groups}, v AS c,
               (row_number() OVER (PARTITION BY {groups} ORDER BY md5(concat_ws(':', {drawn}))))::INT AS cluster_id
        FROM {points} QUALIFY cluster_id <= {k}),
        {steps(n_steps, points, groups, identity, run)}"""


def report(step: int = 4) -> str:
    """Build a query for the size, centroid and members of each month's clusters after the given step."""
    return f"""SELECT month, cluster_id, n AS n_stations, {values("c")} AS centroid, stations
        FROM c{step} JOIN (SELECT month, cluster_id, list(station_id ORDER BY station_id) AS stations
                           FROM a{step} GROUP BY ALL) USING (month, cluster_id)"""


MEANS = ", ".join(
    f"{mean(measure)} AS avg_{short_name}"
    for measure, short_name in SHORT_NAMES.items()
)
MEANS_OR_ZERO = ", ".join(
    f"coalesce({mean(measure)}, 0)::DECIMAL(12,4) AS avg_{short_name}"
    for measure, short_name in SHORT_NAMES.items()
)
TOTALS = "count(*) AS n_observations, " + ", ".join(
    f"coalesce(sum({measure}), 0)::DECIMAL(28,4) AS sum_{short_name}, count({measure}) AS n_{short_name}"
    for measure, short_name in SHORT_NAMES.items()
)
MASKED_MEASURE_COLUMNS = """nullif(temperature, 9999.9) AS temperature, nullif(dew_point, 9999.9) AS dew_point,
    nullif(wind_speed, 999.9) AS wind_speed"""
SECTION_COLUMN = """CASE WHEN hour BETWEEN 4 AND 9 THEN 'S1' WHEN hour BETWEEN 10 AND 15 THEN 'S2'
    WHEN hour BETWEEN 16 AND 21 THEN 'S3' ELSE 'S4' END AS section"""
STORABLE_ID_FILTER = r"NOT regexp_matches(station_id, '[\t,_]')"

OBSERVATIONS = f"""fields AS (
    SELECT line_id, source_file, raw_line, len(t) AS n_tokens, t[1] AS station_id,
           CASE WHEN regexp_full_match(day, '[0-9]{{8}}') AND day >= '0001'
                THEN try_strptime(day, '%Y%m%d')::DATE END AS obs_date,
           CASE WHEN regexp_full_match(substr(day, 5, 2), '0[1-9]|1[0-2]') THEN substr(day, 5, 2)::INT END AS month,
           CASE WHEN regexp_full_match(clock, '[+-]?[0-9]+') THEN try_cast(clock AS INT) END AS hour,
           {number("t[4]")} AS temperature, {number("t[5]")} AS dew_point, {number("t[13]")} AS wind_speed
    FROM (SELECT *, string_split(t[3], '_')[1] AS day, string_split(t[3], '_')[2] AS clock
          FROM (SELECT *, regexp_split_to_array(rtrim(raw_line, ' '), ' +') AS t FROM obs_lines))),
judged AS MATERIALIZED (
    SELECT *, CASE WHEN n_tokens < 13 THEN 'too_few_fields'
                   WHEN temperature IS NULL OR dew_point IS NULL OR wind_speed IS NULL THEN 'bad_measure'
                   WHEN hour IS NULL THEN 'bad_hour' WHEN month IS NULL THEN 'bad_month' END AS reject_reason
    FROM fields),
valid AS (FROM judged WHERE reject_reason IS NULL),
observations AS (
    SELECT line_id, source_file, station_id, obs_date, year(obs_date)::INT AS year, month, hour, {SECTION_COLUMN}, {MASKED_MEASURE_COLUMNS}
    FROM valid),
dated AS (FROM observations WHERE obs_date IS NOT NULL),
timed AS (FROM dated WHERE hour BETWEEN 0 AND 23),
five_years AS (FROM dated WHERE year BETWEEN 2015 AND 2019)"""

MESSAGES = f"""messages AS (
    SELECT *, {SECTION_COLUMN}
    FROM (SELECT DISTINCT message_id, station_id, observed_at, received_at, observed_at::DATE AS obs_date,
                 year(observed_at)::INT AS year, month(observed_at)::INT AS month,
                 hour(observed_at)::INT AS hour, {MASKED_MEASURE_COLUMNS}
          FROM obs_feed WHERE station_id IS NOT NULL AND observed_at IS NOT NULL))"""

SECTION_RECORDS = rf"""sections AS (
    SELECT parts[1] AS station_id, try_cast(parts[2] AS INT) AS month, parts[3] AS section, means
    FROM (SELECT string_split(section_key, '_') AS parts, {parse_numbers("section_text")} AS means FROM section_records
          WHERE regexp_full_match(section_key, '[^\t,_]*_([1-9]|1[0-2])_S[1-4]'))
    WHERE len(means) = 3 AND list_count(means) = 3),
laid_out AS (
    SELECT month, station_id, len(names) = 4 AS is_complete,
           flatten([coalesce(found[list_position(names, name)], [NULL, NULL, NULL])
                    FOR name IN ['S1', 'S2', 'S3', 'S4']]) AS features
    FROM (SELECT month, station_id, list(section ORDER BY section) AS names, list(means ORDER BY section) AS found
          FROM sections GROUP BY ALL))"""

PROFILE_TEXT = "concat_ws('|', {})".format(
    ", ".join(
        f"if(features[{i}] IS NULL, 'null', {format_decimals(f'features[{i}:{i + 2}]')})"
        for i in (1, 4, 7, 10)
    )
)

PROFILE_RECORDS = rf"""imported AS MATERIALIZED (
    SELECT profile_key, features,
           if(good_key, try_cast(split_part(profile_key, '_', 1) AS INT), NULL) AS month,
           if(good_key, split_part(profile_key, '_', 2), NULL) AS station_id,
           CASE WHEN NOT good_key THEN 'bad_key'
                WHEN NOT regexp_full_match(profile_text || '|', '(null\||([^|n]+\|){{3}}){{4}}')
                     OR n_absent = 4 OR list_count(features) <> 12 - 3 * n_absent THEN 'bad_value'
                WHEN n_absent > 0 THEN 'incomplete' ELSE 'complete' END AS status
    FROM (SELECT *, regexp_full_match(profile_key, '([1-9]|1[0-2])_[^\t,_]*') AS good_key,
                 {parse_numbers("replace(profile_text, 'null', 'null|null|null')")} AS features,
                 len(regexp_extract_all(profile_text, 'null')) AS n_absent
          FROM profile_records)),
stored_profiles AS (
    SELECT month, station_id, status, [{to_units("x")} FOR x IN features] AS v
    FROM imported WHERE status LIKE '%complete'),
points AS MATERIALIZED (SELECT month, station_id, v FROM stored_profiles WHERE status = 'complete')"""

CENTROID_FILES = f"""files AS (
    SELECT file_name, centroid, cluster_id,
           if(cluster_id IS NULL, NULL, try_cast(split_part(file_name, '_', 1) AS INT)) AS month,
           CASE WHEN cluster_id IS NULL THEN 'bad_name'
                WHEN len(centroid) = 12 AND list_count(centroid) = 12 THEN 'ok' ELSE 'bad_value' END AS status
    FROM (SELECT file_name, {parse_numbers("centroid_text")} AS centroid,
                 CASE WHEN regexp_full_match(file_name, '([1-9]|1[0-2])_[1-9][0-9]*')
                      THEN try_cast(split_part(file_name, '_', 2) AS INT) END AS cluster_id
          FROM centroid_files)),
c0 AS MATERIALIZED (SELECT month, cluster_id, [{to_units("x")} FOR x IN centroid] AS c FROM files WHERE status = 'ok')"""

ASSIGNED = f"{PROFILE_RECORDS},\n{CENTROID_FILES},\n{nearest_centroid_cte('assigned', 'points', 'c0')}"
