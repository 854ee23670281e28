"""DuckDB SQL equivalents of the individual pipeline steps."""

from diurnal.queries import tables_sql as t
from diurnal.queries.stored_model_sql import CENTROID_DISTANCES

_FIELDS = "station_id, obs_date, month, hour, temperature, dew_point, wind_speed"
_DRAW_HASH_CTE = "drawn AS (SELECT *, md5(concat_ws(':', 42, month, station_id)) AS hash FROM points)"
_ONE_STEP = (t.PROFILE_RECORDS, t.CENTROID_FILES, t.steps(1))

RAW_LINES = "SELECT raw_line FROM obs_lines"

PARSED_LINES = t.build_query(
    t.OBSERVATIONS,
    select=f"""SELECT line_id, reasons.reject_reason, {_FIELDS}
               FROM (SELECT line_id, reject_reason FROM judged) reasons LEFT JOIN valid USING (line_id)""",
)

VALID_LINES = t.build_query(
    t.OBSERVATIONS, select=f"SELECT line_id, {_FIELDS} FROM valid"
)

MASKED_MEASURES = t.build_query(
    t.OBSERVATIONS,
    select="SELECT line_id, temperature, dew_point, wind_speed FROM observations",
)

DAY_SECTIONS = t.build_query(
    t.OBSERVATIONS, select="SELECT line_id, hour, section FROM observations"
)

FEED_MONTHS = (
    "SELECT message_id, observed_at, month(observed_at)::INT AS month FROM obs_feed"
)

PERIOD_OBSERVATIONS = t.build_query(
    t.OBSERVATIONS, select=f"SELECT line_id, {_FIELDS}, section FROM five_years"
)

SECTION_TOTALS = t.build_query(
    t.OBSERVATIONS,
    select=f"SELECT station_id, month, section, {t.TOTALS} FROM observations GROUP BY ALL",
)

STATION_MEANS = t.build_query(
    t.OBSERVATIONS,
    select=f"SELECT station_id, {t.TOTALS}, {t.MEANS} FROM observations GROUP BY ALL",
)

SECTION_MEANS = t.build_query(
    t.OBSERVATIONS,
    select=f"SELECT station_id, month, section, {t.MEANS_OR_ZERO} FROM observations GROUP BY ALL",
)

LAID_OUT_PROFILES = t.build_query(
    t.SECTION_RECORDS,
    select="SELECT month, station_id, features, is_complete FROM laid_out",
)

DECODED_SECTION_MEANS = t.build_query(
    t.SECTION_RECORDS,
    select="""SELECT station_id, month, section,
                     means[1] AS avg_temp, means[2] AS avg_dew_point, means[3] AS avg_wind_speed
              FROM sections""",
)

ENCODED_PROFILES = t.build_query(
    t.OBSERVATIONS,
    t.profiles_cte("observations"),
    select=f"SELECT month || '_' || station_id AS key, {t.PROFILE_TEXT} AS text FROM profiles WHERE {t.STORABLE_ID_FILTER}",
)

RANDOM_BUCKETS = t.build_query(
    t.PROFILE_RECORDS,
    _DRAW_HASH_CTE,
    select="SELECT month, station_id, (('0x' || left(hash, 8))::BIGINT % 3 + 1)::INT AS cluster_id FROM drawn",
)

SEEDS = t.build_query(
    t.PROFILE_RECORDS,
    _DRAW_HASH_CTE,
    select=f"""SELECT month, (row_number() OVER (PARTITION BY month ORDER BY hash))::INT AS cluster_id,
                      {t.values("v")} AS centroid, station_id
               FROM drawn QUALIFY cluster_id <= 3""",
)

STARTING_CENTROIDS = f"SELECT month, cluster_id, centroid FROM ({SEEDS})"

RANKED_CANDIDATES = (
    f"SELECT month, station_id, cluster_id, distance_rank FROM ({CENTROID_DISTANCES})"
)

MONTH_TO_MONTH_DISTANCES = t.build_query(
    t.PROFILE_RECORDS,
    "paired AS (SELECT *, lag(v) OVER (PARTITION BY station_id ORDER BY month) AS earlier FROM points)",
    select=f"""SELECT month, station_id, sqrt({t.squared_distance("v", "earlier")}) / 10000 AS distance
               FROM paired WHERE earlier IS NOT NULL""",
)

NEAREST_CENTROIDS = t.build_query(
    t.ASSIGNED, select="SELECT month, station_id, cluster_id, distance FROM assigned"
)

CLUSTER_SIZES = t.build_query(
    t.ASSIGNED,
    select="SELECT month, cluster_id, count(*) AS n_stations FROM assigned GROUP BY ALL",
)

CLUSTER_MEMBERS = t.build_query(
    t.ASSIGNED,
    select="SELECT month, cluster_id, list(station_id ORDER BY station_id) AS stations FROM assigned GROUP BY ALL",
)

MEMBER_MEANS = t.build_query(
    *_ONE_STEP,
    select=f"SELECT month, cluster_id, {t.values('c')} AS centroid FROM c1 WHERE n > 0",
)

CARRIED_CENTROIDS = t.build_query(
    *_ONE_STEP, select=f"SELECT month, cluster_id, {t.values('c')} AS centroid FROM c1"
)

REPORT_AFTER_ONE_STEP = t.build_query(*_ONE_STEP, select=t.report(step=1))

FIRST_STEP = t.build_query(
    t.PROFILE_RECORDS,
    t.kmeans_ctes(1),
    select=f"SELECT month, cluster_id, n AS n_members, {t.values('c')} AS centroid, shift FROM c1",
)

FINAL_ASSIGNMENTS = t.build_query(
    t.PROFILE_RECORDS,
    t.kmeans_ctes(),
    select="SELECT month, station_id, cluster_id, distance FROM a4",
)

STATION_CLUSTERS = t.build_query(
    t.OBSERVATIONS,
    t.profiles_cte("observations"),
    "points AS (SELECT month, station_id, v FROM profiles WHERE is_complete)",
    t.kmeans_ctes(),
    select=t.report(),
)
