"""The centroid model, and cluster assignment without shuffling the input rows."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    bool_or,
    col,
    expr,
    get,
    inline,
    posexplode,
    sort_array,
)

from diurnal.functions.vectors import (
    distances_to_clusters,
    euclidean_distance,
    from_vector,
    to_unscaled_distance,
    to_vector,
)
from diurnal.lookup import Lookup
from diurnal.operators.points import with_vector
from diurnal.weather import MONTH_KEY


@dataclass(frozen=True)
class Centroids:
    """An independent set of centroids for each group, such as each month.

    The model is stored as one *packed* row per group. Its `clusters` array holds `cluster_id`, `vector`, the
    `previous` vector from before the last update, and the member count (`n_members`) used in that update. A single
    lookup join therefore gives a row all of its candidate centroids.
    """

    lookup: Lookup

    @classmethod
    def from_table(
        cls, centroids: DataFrame, group_keys: Sequence[str] = MONTH_KEY
    ) -> "Centroids":
        """Build a model from rows of group keys, `cluster_id` and a `centroid` with four decimal places."""
        return cls.from_vectors(
            centroids.withColumn("vector", to_vector("centroid")), group_keys
        )

    @classmethod
    def from_vectors(
        cls, vectors: DataFrame, group_keys: Sequence[str], n_members: int = 0
    ) -> "Centroids":
        """Build a model from rows of group keys, `cluster_id` and a fixed-point `vector`."""
        cluster_struct = f"struct(cluster_id, vector, vector AS previous, {n_members:d}L AS n_members)"
        packed = vectors.groupBy(*group_keys).agg(
            expr(f"sort_array(collect_list({cluster_struct})) AS clusters")
        )
        return cls.from_packed(packed, group_keys)

    @classmethod
    def from_packed(cls, packed: DataFrame, group_keys: Sequence[str]) -> "Centroids":
        """Build a model from rows that already have the packed schema."""
        return cls(
            Lookup.of(
                packed,
                group_keys,
                k=expr("max(size(clusters))"),
                width=expr("max(size(clusters[0].vector))"),
                is_moving=bool_or(has_moved()),
            )
        )

    @property
    def groups(self) -> tuple[str, ...]:
        return self.lookup.keys

    @property
    def packed(self) -> DataFrame:
        return self.lookup.frame

    @property
    def k(self) -> int:
        """The maximum number of centroids in any group."""
        return self.lookup.stats["k"] or 1

    @property
    def width(self) -> int:
        return self.lookup.stats["width"] or 1

    @property
    def is_moving(self) -> bool:
        """Whether the last update changed any centroid."""
        return bool(self.lookup.stats["is_moving"])

    def where(self, condition: Column) -> "Centroids":
        """Filter the model to the groups whose packed row satisfies `condition`."""
        return Centroids(replace(self.lookup, frame=self.packed.where(condition)))

    def table(self) -> DataFrame:
        """Return one row per cluster; see `unpack_clusters`."""
        return unpack_clusters(self.packed)

    def occupied(self) -> DataFrame:
        """Return one row per non-empty cluster; see `unpack_non_empty_clusters`."""
        return unpack_non_empty_clusters(self.packed)

    def with_cluster(self, df: DataFrame) -> DataFrame:
        """Add the model entry matching each row's group keys and `cluster_id` as the `cluster` struct."""
        assigned_cluster = expr(
            "element_at(clusters, cast(array_position(clusters.cluster_id, cluster_id) AS int))"
        )
        return (
            self.lookup.attach(df)
            .withColumn("cluster", assigned_cluster)
            .drop("clusters")
        )

    def with_centroid(self, df: DataFrame) -> DataFrame:
        """Add the `centroid` matching each row's group keys and `cluster_id`."""
        return (
            self.with_cluster(df)
            .withColumn("centroid", from_vector("cluster.vector"))
            .drop("cluster")
        )


def unpack_clusters(packed: DataFrame) -> DataFrame:
    """Explode packed rows to one row per cluster: `cluster_id`, `n_members`, `centroid` and its latest `shift`."""
    other_columns = [name for name in packed.columns if name != "clusters"]
    return packed.select(*other_columns, inline("clusters")).select(
        *other_columns,
        "cluster_id",
        "n_members",
        from_vector("vector").alias("centroid"),
        euclidean_distance("previous", "vector").alias("shift"),
    )


def unpack_non_empty_clusters(packed: DataFrame) -> DataFrame:
    """Return `cluster_id, n_stations, centroid` for each cluster that had members in the last update."""
    return (
        unpack_clusters(packed)
        .where("n_members > 0")
        .withColumnRenamed("n_members", "n_stations")
        .drop("shift")
    )


def has_moved() -> Column:
    """Return a predicate on packed rows that is true if the last update changed any of the group's centroids."""
    return expr("clusters.vector != clusters.previous")


def assign_nearest(profiles: DataFrame, centroids: Centroids) -> DataFrame:
    """Add the `cluster_id`, `squared_distance` (exact, fixed-point) and `distance` of each row's nearest centroid.

    Ties go to the lowest id. Rows whose group has no centroids are dropped. Null features are excluded from the
    distance, so an incomplete profile is assigned using its non-null sections.
    """
    nearest = _attach_centroids(profiles, centroids).withColumn(
        "_nearest", array_min(_compute_centroid_distances(centroids))
    )
    return _with_match_columns(nearest.drop("clusters"), col("_nearest")).drop(
        "_nearest"
    )


def assign_with_runner_up(profiles: DataFrame, centroids: Centroids) -> DataFrame:
    """Like `assign_nearest`, but also add the second-nearest centroid as `runner_up_id` (null if there is none)."""
    ranked = _with_centroid_ranking(profiles, centroids)
    assigned = _with_match_columns(ranked, get("_ranking", 0)).withColumn(
        "runner_up_id", get("_ranking", 1)["cluster_id"]
    )
    return assigned.drop("_ranking")


def rank_candidate_centroids(profiles: DataFrame, centroids: Centroids) -> DataFrame:
    """Return one row per profile and centroid in its group, with the `distance` and 1-based `distance_rank`."""
    pairs = _with_centroid_ranking(profiles, centroids).select(
        "*", posexplode("_ranking").alias("_place", "_candidate")
    )
    ranked = _with_match_columns(pairs, col("_candidate")).withColumn(
        "distance_rank", col("_place") + 1
    )
    return ranked.drop("_ranking", "_place", "_candidate")


def _attach_centroids(profiles: DataFrame, centroids: Centroids) -> DataFrame:
    return centroids.lookup.attach(with_vector(profiles))


def _with_centroid_ranking(profiles: DataFrame, centroids: Centroids) -> DataFrame:
    return (
        _attach_centroids(profiles, centroids)
        .withColumn("_ranking", sort_array(_compute_centroid_distances(centroids)))
        .drop("clusters")
    )


def _compute_centroid_distances(centroids: Centroids) -> Column:
    return distances_to_clusters("vector", "clusters", centroids.k, centroids.width)


def _with_match_columns(df: DataFrame, match: Column) -> DataFrame:
    squared_distance = match["squared_distance"]
    return df.withColumns(
        {
            "cluster_id": match["cluster_id"],
            "squared_distance": squared_distance,
            "distance": to_unscaled_distance(squared_distance),
        }
    )
