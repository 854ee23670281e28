"""Cluster statistics and comparisons, computed from the assignments returned by `assign_nearest`."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    explode,
    expr,
    get,
    lag,
    lit,
    map_from_entries,
    struct,
    try_element_at,
)

from diurnal.frames import top_n_per_group
from diurnal.functions.exact import from_units
from diurnal.functions.times import shift_month
from diurnal.functions.vectors import to_unscaled_distance
from diurnal.lookup import Lookup
from diurnal.operators.moments import collect_by_feature, compute_feature_moments
from diurnal.operators.profiles import collect_complete_years
from diurnal.scratch import materialize
from diurnal.weather import MONTH_KEY, MEASURE_NAMES, SECTIONS

CLUSTER_KEY = ("month", "cluster_id")


def find_year_round_groups(assignments: DataFrame) -> DataFrame:
    """Group the stations that share a cluster in all twelve months.

    Returns one row per station assigned in every month, with `cluster_ids`, `group_id` (the group's lowest
    station ID) and `group_size`. Groups are aggregated and joined back, because a window would sort a large
    group in a single task.
    """
    stations = materialize(
        collect_complete_years(assignments, "cluster_id", "cluster_ids")
    )
    groups = stations.groupBy("cluster_ids").agg(
        F.min("station_id").alias("group_id"), count("*").alias("group_size")
    )
    joined = Lookup.of(groups, ["cluster_ids"], demand="group_size").attach(stations)
    return joined.select("station_id", "cluster_ids", "group_id", "group_size")


def compute_monthly_transitions(assignments: DataFrame) -> DataFrame:
    """Count station transitions between clusters of consecutive months, with their `share` of the source's outflow."""
    cluster_by_month = map_from_entries(collect_list(struct("month", "cluster_id")))
    stations = assignments.groupBy("station_id").agg(cluster_by_month.alias("calendar"))
    station_months = stations.select(
        "calendar", explode("calendar").alias("month", "from_cluster_id")
    )
    transitions = station_months.withColumn(
        "to_cluster_id", try_element_at("calendar", shift_month(col("month"), 1))
    )
    transition_counts = (
        transitions.where("to_cluster_id IS NOT NULL")
        .groupBy("month", "from_cluster_id", "to_cluster_id")
        .agg(count("*").alias("n_stations"))
    )
    source_total = F.sum("n_stations").over(
        Window.partitionBy("month", "from_cluster_id")
    )
    return transition_counts.withColumn("share", col("n_stations") / source_total)


def find_yearly_cluster_changes(assignments: DataFrame) -> DataFrame:
    """Return assignments whose cluster differs from that of the station-month's previous available `year`."""
    history_window = Window.partitionBy("station_id", "month").orderBy("year")
    with_previous = assignments.select(
        "station_id", "month", "year", "cluster_id"
    ).withColumns(
        {
            "previous_year": lag("year").over(history_window),
            "previous_cluster_id": lag("cluster_id").over(history_window),
        }
    )
    return with_previous.where("cluster_id != previous_cluster_id")


def compute_feature_stats(assignments: DataFrame) -> DataFrame:
    """Compute the min, max, mean and standard deviation per cluster, section and measure."""
    feature_sections = [section for section in SECTIONS for _ in MEASURE_NAMES]
    return compute_feature_moments(assignments, CLUSTER_KEY).select(
        *CLUSTER_KEY,
        get(lit(feature_sections), "feature").alias("section"),
        get(lit(list(MEASURE_NAMES)), col("feature") % len(MEASURE_NAMES)).alias(
            "measure"
        ),
        col("n").alias("n_stations"),
        from_units(col("lowest")).alias("min_value"),
        from_units(col("highest")).alias("max_value"),
        from_units(col("floored_mean")).alias("mean_value"),
        to_unscaled_distance("variance").alias("std_value"),
    )


def compute_silhouette_scores(assignments: DataFrame) -> DataFrame:
    """Compute `n_stations` and `mean_silhouette` per cluster, using squared distances.

    The score is null for a month with only one cluster. The mean squared distance from a point to a cluster's
    members equals its squared distance to their mean plus their variance, so two linear passes give the same
    score as a full pairwise comparison.
    """
    members = materialize(assignments.select(*CLUSTER_KEY, "vector"))
    cluster_stats = (
        compute_feature_moments(members, CLUSTER_KEY)
        .groupBy(*CLUSTER_KEY)
        .agg(
            F.max("n").alias("n"),
            collect_by_feature("mean").alias("mean"),
            F.sum("variance").alias("variance"),
        )
        .groupBy("month")
        .agg(
            expr(
                "map_from_entries(collect_list(struct(cluster_id, struct(n, mean, variance)))) AS shapes"
            )
        )
    )
    mean_squared_distances = """transform_values(shapes, (id, shape) -> aggregate(
        zip_with(vector, shape.mean, (x, m) -> x - m), shape.variance, (total, gap) -> total + gap * gap))"""
    distances = (
        Lookup.of(cluster_stats, MONTH_KEY)
        .attach(members)
        .selectExpr(
            *CLUSTER_KEY,
            "shapes[cluster_id].n AS n",
            f"{mean_squared_distances} AS away",
        )
        .selectExpr(
            *CLUSTER_KEY,
            "try_divide(away[cluster_id] * n, n - 1) AS own",
            "array_min(map_values(map_filter(away, (id, squared) -> id != cluster_id))) AS rival",
        )
    )
    silhouette = "if(rival IS NULL, NULL, coalesce(try_divide(rival - own, greatest(rival, own)), 0D))"
    return distances.groupBy(*CLUSTER_KEY).agg(
        count("*").alias("n_stations"), avg(expr(silhouette)).alias("mean_silhouette")
    )


def find_extreme_members(assignments: DataFrame, n: int) -> DataFrame:
    """Return the `n` members nearest to each centroid (`kind` is `typical`) and the `n` farthest (`unusual`)."""
    candidates = assignments.withColumn("kind", explode(lit(["typical", "unusual"])))
    with_sort_key = candidates.withColumn(
        "place", expr("squared_distance * if(kind = 'typical', 1, -1)")
    )
    ranked = top_n_per_group(
        with_sort_key, (*CLUSTER_KEY, "kind"), ["place", "station_id"], n, "member_rank"
    )
    return ranked.select(*CLUSTER_KEY, "kind", "member_rank", "station_id", "distance")
