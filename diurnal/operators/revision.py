"""Compare stored clusters with current profiles to measure drift and find stations that a new run would reassign."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, desc, expr, lit

from diurnal.frames import top_n_per_group
from diurnal.functions.vectors import (
    euclidean_distance,
    from_vector,
    squared_distance,
    to_vector,
)
from diurnal.lookup import Lookup
from diurnal.operators.assignment import Centroids, assign_nearest
from diurnal.operators.kmeans import (
    ClusteringResult,
    KMeansOptions,
    fit_grouped_kmeans,
    update_centroids,
)
from diurnal.operators.points import with_vector
from diurnal.sources.reports import REPORT_CLUSTER_KEY, REPORT_MONTH_KEY, StoredReports
from diurnal.weather import PROFILE_KEY, PROFILE_WIDTH


def audit_reports(reports: StoredReports, profiles: DataFrame) -> DataFrame:
    """Count each stored cluster's stations (`n_assigned`) and those found in the complete `profiles` (`n_profiled`).

    `n_misplaced` counts the profiled stations that are strictly closer to another centroid of the same report and
    month. `current_centroid` is the floored mean of all the cluster's profiled stations and `drift` is its distance
    from the stored centroid; both are null if the cluster has no profiles.
    """
    clusters = reports.clusters()
    assignments = reports.assignments()
    model = Centroids.from_table(clusters, REPORT_MONTH_KEY)
    members = model.with_cluster(_join_profiles(assignments, profiles)).select(
        *REPORT_MONTH_KEY,
        "vector",
        col("cluster_id").alias("stored_id"),
        squared_distance("vector", "cluster.vector", PROFILE_WIDTH).alias("to_stored"),
    )
    scored = assign_nearest(members, model).withColumn("cluster_id", col("stored_id"))
    current_centroids = update_centroids(
        scored,
        REPORT_MONTH_KEY,
        n_misplaced=expr("count_if(squared_distance < to_stored)"),
    )
    sizes = assignments.groupBy(*REPORT_CLUSTER_KEY).agg(count("*").alias("n_assigned"))

    joined = clusters.withColumn("stored", to_vector("centroid")).join(
        sizes, REPORT_CLUSTER_KEY, "left"
    )
    joined = joined.join(
        current_centroids.withColumnRenamed("n_members", "n_profiled"),
        REPORT_CLUSTER_KEY,
        "left",
    )
    return joined.select(
        *REPORT_CLUSTER_KEY,
        *(
            coalesce(name, lit(0)).alias(name)
            for name in ("n_assigned", "n_profiled", "n_misplaced")
        ),
        from_vector("vector").alias("current_centroid"),
        euclidean_distance("stored", "vector").alias("drift"),
    )


def recluster(
    reports: StoredReports, profiles: DataFrame, options: KMeansOptions
) -> ClusteringResult:
    """Recluster the assigned stations of each report and month. Assignments keep their `old_cluster_id`."""
    members = _join_profiles(reports.assignments(), profiles).withColumnRenamed(
        "cluster_id", "old_cluster_id"
    )
    return fit_grouped_kmeans(
        members, options, REPORT_MONTH_KEY, keep=["old_cluster_id"]
    )


def compare_runs(clustering: ClusteringResult) -> DataFrame:
    """Return the old and new cluster ids, `matched_cluster_id` and a `moved` flag for each `recluster` assignment.

    Cluster ids are not stable across runs, so new and old clusters are greedily matched one-to-one by the number of
    stations they share. Ties are broken by lowest new id, then lowest old id. A station has moved unless its new
    cluster is matched to its old one.
    """
    cluster_id_exprs = "old_cluster_id", "cluster_id AS new_cluster_id"
    assignments = clustering.assignments.selectExpr(
        *REPORT_MONTH_KEY, "station_id", *cluster_id_exprs
    )
    new_cluster_key = [*REPORT_MONTH_KEY, "new_cluster_id"]
    overlaps = assignments.groupBy(*new_cluster_key, "old_cluster_id").count()
    # The other new clusters match at most k - 1 old clusters, so each cluster only needs its top k candidates.
    candidates = top_n_per_group(
        overlaps,
        new_cluster_key,
        [desc("count"), "old_cluster_id"],
        clustering.centroids.k,
        "rank",
    )
    matches = candidates.groupBy(*REPORT_MONTH_KEY).agg(expr("""inline(aggregate(
                   sort_array(collect_list(struct(-count AS order, new_cluster_id AS new, old_cluster_id AS old))),
                   cast(array() AS array<struct<order bigint, new int, old int>>),
                   (paired, offer) -> if(exists(paired, pair -> pair.new = offer.new OR pair.old = offer.old),
                                         paired, array_append(paired, offer))))"""))
    match_lookup = Lookup.of(
        matches.drop("order").toDF(*new_cluster_key, "matched_cluster_id"),
        new_cluster_key,
    )
    moved = ~col("matched_cluster_id").eqNullSafe(col("old_cluster_id"))
    return match_lookup.attach(assignments, "left").select(
        *assignments.columns, "matched_cluster_id", moved.alias("moved")
    )


def _join_profiles(assignments: DataFrame, profiles: DataFrame) -> DataFrame:
    return assignments.join(
        with_vector(profiles).select(*PROFILE_KEY, "vector"), list(PROFILE_KEY)
    )
