"""DuckDB reference queries for the k-means variants."""

from diurnal.queries import tables_sql as t


def _costs_cte(group_cols: str) -> str:
    return f"""costs AS (
        SELECT {group_cols}, sum({t.squared_distance("v", "c")}) AS exact_cost
        FROM a4 JOIN c4 USING ({group_cols}, cluster_id) GROUP BY ALL)"""


def _union_steps_cte(name: str, prefix: str, n_steps: int) -> str:
    union_sql = " UNION ALL ".join(
        f"SELECT *, {step} AS step FROM {prefix}{step}"
        for step in range(1, n_steps + 1)
    )
    return f"{name} AS ({union_sql})"


def _restarts_cte(last_seed: int) -> str:
    return f"""runs AS (SELECT *, unnest(range(42, {last_seed} + 1))::INT AS seed FROM points),
        {t.kmeans_ctes(points="runs", groups="month, seed", drawn="seed, month, station_id")}"""


ZERO_FILLED_CLUSTERS = t.build_query(
    t.MESSAGES,
    t.profiles_cte("messages"),
    "points AS (SELECT month, station_id, is_complete, [coalesce(x, 0) FOR x IN v] AS v FROM profiles)",
    t.kmeans_ctes(),
    "gaps AS (SELECT month, cluster_id, count(*) FILTER (NOT is_complete) AS n_incomplete FROM a4 GROUP BY ALL)",
    select=f"""SELECT month, cluster_id, n AS n_stations, n_incomplete, {t.values('c')} AS centroid
               FROM c4 NATURAL JOIN gaps""",
)

STABLE_CLUSTERS = t.build_query(
    t.PROFILE_RECORDS,
    t.kmeans_ctes(25),
    _union_steps_cte("trail", "c", 25),
    "moves AS (SELECT month, step, max(shift) = 0 AS converged FROM trail GROUP BY ALL)",
    "ends AS (FROM moves WHERE converged OR step = 25 QUALIFY step = min(step) OVER (PARTITION BY month))",
    select=f"""SELECT month, cluster_id, n AS n_stations, {t.values("c")} AS centroid, step AS n_steps, converged
               FROM trail JOIN ends USING (month, step) WHERE n > 0""",
)

PASS_HISTORY = t.build_query(
    t.PROFILE_RECORDS,
    t.kmeans_ctes(9),
    _union_steps_cte("trail", "c", 9),
    _union_steps_cte("choices", "a", 9),
    """compared AS (
        SELECT *, lag(cluster_id) OVER (PARTITION BY month, station_id ORDER BY step) AS earlier FROM choices)""",
    """traffic AS (
        SELECT month, step, sum(d2) / 1e8 AS cost, sum((cluster_id <> earlier)::INT)::BIGINT AS n_moved
        FROM compared GROUP BY ALL)""",
    """moves AS (
        SELECT month, step, (count(*) FILTER (n = 0))::INT AS n_empty, max(shift) AS max_shift
        FROM trail GROUP BY ALL)""",
    select="FROM traffic JOIN moves USING (month, step)",
)

COST_BY_CLUSTER_COUNT = t.build_query(
    t.PROFILE_RECORDS,
    "runs AS (SELECT *, unnest(range(2, 9))::INT AS k FROM points)",
    t.kmeans_ctes(points="runs", groups="month, k", k="k"),
    _costs_cte("month, k"),
    select="""SELECT month, k, count(*)::INT AS n_clusters, min(n) AS smallest_cluster, min(exact_cost) / 1e8 AS cost
              FROM c4 JOIN costs USING (month, k) WHERE n > 0 GROUP BY ALL""",
)

BEST_RESTART = t.build_query(
    t.PROFILE_RECORDS,
    _restarts_cte(46),
    _costs_cte("month, seed"),
    "winners AS (FROM costs QUALIFY row_number() OVER (PARTITION BY month ORDER BY exact_cost, seed) = 1)",
    select=f"""SELECT month, cluster_id, seed, exact_cost / 1e8 AS cost, n AS n_stations, {t.values("c")} AS centroid
               FROM c4 JOIN winners USING (month, seed) WHERE n > 0""",
)

START_AGREEMENT = t.build_query(
    t.PROFILE_RECORDS,
    _restarts_cte(44),
    """partners AS (
        SELECT month, x.seed AS seed_a, y.seed AS seed_b,
               count(*) OVER (PARTITION BY month, x.seed, y.seed, x.cluster_id, y.cluster_id) - 1 AS in_both,
               count(*) OVER (PARTITION BY month, x.seed, y.seed, x.cluster_id) - 1 AS in_a,
               count(*) OVER (PARTITION BY month, x.seed, y.seed, y.cluster_id) - 1 AS in_b
        FROM a4 x JOIN a4 y USING (month, station_id) WHERE x.seed < y.seed)""",
    """indexes AS (
        SELECT month, seed_a, seed_b, count(*) AS n_stations, sum(in_both) AS found, sum(in_a + in_b) / 2 AS best,
               sum(in_a) * sum(in_b) / nullif(count(*) * (count(*) - 1), 0) AS by_chance
        FROM partners GROUP BY ALL)""",
    select="""SELECT month, seed_a, seed_b, n_stations,
                     if(found = best, 1, (found - by_chance) / (best - by_chance)) AS adjusted_rand
              FROM indexes""",
)

STANDARDIZED_CLUSTERS = t.build_query(
    t.PROFILE_RECORDS,
    "features AS (SELECT month, station_id, unnest(v)::HUGEINT AS x, generate_subscripts(v, 1) AS i FROM points)",
    f"""moments AS (
        SELECT month, i, {t.floor_div("sum(x)", "count(*)")} AS mean,
               (count(*) * sum(x * x) - sum(x) * sum(x)) // (count(*) * count(*)) AS variance
        FROM features GROUP BY ALL)""",
    """scales AS (
        SELECT month, i, mean, root - (root * root > variance)::INT AS deviation
        FROM (SELECT *, round(sqrt(variance))::HUGEINT AS root FROM moments))""",
    f"""scaled AS (
        SELECT month, station_id, list(x ORDER BY i) AS original,
               list(coalesce({t.floor_div("(x - mean) * 10000", "nullif(deviation, 0)")}, 0)::BIGINT ORDER BY i) AS v
        FROM features JOIN scales USING (month, i) GROUP BY ALL)""",
    t.kmeans_ctes(points="scaled"),
    select=f"""SELECT month, cluster_id, c4.n AS n_stations,
                      {t.values("c4.c")} AS scaled_centroid, {t.values("unscaled.c")} AS centroid
               FROM c4 JOIN {t.mean_vectors_subquery("a4", vector="original")} unscaled USING (month, cluster_id)""",
)

WHOLE_YEAR_CLUSTERS = t.build_query(
    t.PROFILE_RECORDS,
    """years AS (
        SELECT 0 AS network, station_id, flatten(list(v ORDER BY month)) AS v
        FROM points GROUP BY station_id HAVING count(*) = 12)""",
    t.kmeans_ctes(points="years", groups="network", drawn="42, station_id"),
    select="SELECT station_id, cluster_id, distance FROM a4",
)

DAY_TYPES = t.build_query(
    t.OBSERVATIONS,
    t.profiles_cte("dated", "month, obs_date, station_id", empty="NULL"),
    "points AS (SELECT month, obs_date, station_id, v FROM profiles WHERE list_count(v) = 12)",
    t.kmeans_ctes(identity="obs_date, station_id", drawn="42, obs_date, station_id"),
    "sources AS (SELECT month, cluster_id, count(DISTINCT station_id) AS n_stations FROM a4 GROUP BY ALL)",
    select=f"""SELECT month, cluster_id, n AS n_days, n_stations, {t.values('c')} AS centroid
               FROM c4 NATURAL JOIN sources""",
)

VECTOR_CLUSTERS = t.build_query(
    """points AS (
        SELECT vec_id, label, [round(x::DOUBLE * 10000)::BIGINT FOR x IN embedding] AS v FROM embeddings
        WHERE label IS NOT NULL AND len(embedding) = 64 AND len([x FOR x IN embedding IF abs(x) < 1e7]) = 64)""",
    t.kmeans_ctes(groups="label", identity="vec_id", drawn="42, label, vec_id"),
    select="SELECT vec_id, label, cluster_id, distance FROM a4",
)

CLUSTER_TREE = t.build_query(
    t.PROFILE_RECORDS,
    "level0 AS (SELECT *, '' AS tree_path FROM points)",
    *(
        f"""{t.kmeans_ctes(points=f"level{level}", groups="month, tree_path", k="2", run=f"split{level}_")},
        level{level + 1} AS (SELECT month, station_id, v, tree_path || cluster_id AS tree_path FROM split{level}_a4)"""
        for level in range(3)
    ),
    select="""SELECT month, station_id, tree_path, count(*) OVER (PARTITION BY month, tree_path) AS leaf_size
              FROM level3""",
)
