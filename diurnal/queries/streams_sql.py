"""DuckDB SQL equivalents of the streaming jobs' final results."""

from diurnal.queries import tables_sql as t

_IS_PLEASANT_READING = t.is_pleasant("temperature", "dew_point", "wind_speed")

INGESTED_LINES = t.build_query(
    t.OBSERVATIONS,
    select="""SELECT line_id, reject_reason, station_id, obs_date, month, hour, temperature, dew_point, wind_speed
              FROM (SELECT line_id, reject_reason FROM judged) LEFT JOIN observations USING (line_id)""",
)

FEED_SECTION_MEANS = t.build_query(
    t.MESSAGES,
    select=f"""SELECT station_id, month, section, count(*) AS n_observations, {t.MEANS_OR_ZERO}
               FROM messages GROUP BY ALL""",
)

DAILY_SUMMARIES = t.build_query(
    t.MESSAGES,
    select=f"""SELECT station_id, obs_date, count(*) AS n_observations,
                      min(temperature) AS min_temp, max(temperature) AS max_temp, {t.MEANS}
               FROM messages WHERE received_at <= observed_at + INTERVAL 48 HOUR GROUP BY ALL""",
)

FEED_ASSIGNMENTS = t.build_query(
    t.MESSAGES,
    t.CENTROID_FILES,
    t.profiles_cte("messages"),
    t.nearest_centroid_cte("assigned", "(FROM profiles WHERE is_complete)", "c0"),
    select="SELECT month, station_id, n_observations, cluster_id, distance FROM assigned",
)

CORRECTED_PLEASANT_MONTHS = t.build_query(
    t.MESSAGES,
    """corrected AS (
        FROM messages
        QUALIFY row_number() OVER (
            PARTITION BY station_id, observed_at ORDER BY received_at DESC, message_id DESC) = 1)""",
    f"climate AS (SELECT station_id, year, month, count(*) AS n_observations, {t.MEANS} FROM corrected GROUP BY ALL)",
    select=f"FROM climate WHERE {t.is_pleasant()}",
)

LATEST_CONDITIONS = t.build_query(
    t.MESSAGES,
    select=f"""SELECT station_id, message_id, observed_at, temperature, dew_point, wind_speed,
                      {_IS_PLEASANT_READING} AS is_pleasant
               FROM messages WHERE temperature + dew_point + wind_speed IS NOT NULL
               QUALIFY row_number() OVER (
                   PARTITION BY station_id ORDER BY observed_at DESC, received_at DESC, message_id DESC) = 1""",
)

PLEASANT_SPELLS = t.build_query(
    t.MESSAGES,
    f"moments AS (SELECT station_id, observed_at, count(*) AS n FROM messages WHERE {_IS_PLEASANT_READING} GROUP BY ALL)",
    """linked AS (
        SELECT *, lag(observed_at) OVER (PARTITION BY station_id ORDER BY observed_at) AS earlier FROM moments)""",
    """numbered AS (
        SELECT *, count(*) FILTER (observed_at > earlier + INTERVAL 3 HOUR)
                  OVER (PARTITION BY station_id ORDER BY observed_at) AS spell
        FROM linked)""",
    select="""SELECT station_id, min(observed_at) AS first_at, max(observed_at) AS last_at,
                     sum(n)::BIGINT AS n_observations
              FROM numbered GROUP BY station_id, spell""",
)

DEPARTURE_ALERTS = t.build_query(
    t.OBSERVATIONS,
    t.MESSAGES,
    f"""usual AS (
        SELECT station_id, month, section, {t.mean('temperature')} AS usual_temp FROM observations GROUP BY ALL)""",
    select="""SELECT message_id, station_id, observed_at, temperature, usual_temp,
                     (temperature - usual_temp)::DECIMAL(13,4) AS departure
              FROM messages JOIN usual USING (station_id, month, section) WHERE abs(temperature - usual_temp) > 20""",
)
