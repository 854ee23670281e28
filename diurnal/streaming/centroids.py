"""Online centroid updates from the live feed, using per-month mini-batch k-means with exponential decay."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    get,
    lit,
    make_date,
    try_divide,
    when,
)

from diurnal.functions.times import year_month
from diurnal.functions.vectors import from_vector, to_vector
from diurnal.operators.assignment import Centroids, assign_nearest
from diurnal.operators.observations import filter_valid_dates
from diurnal.operators.points import with_vector
from diurnal.operators.profiles import build_profiles_from_totals
from diurnal.operators.totals import compute_measure_totals
from diurnal.sources.centroids import CENTROID_SCHEMA
from diurnal.sources.feed import extract_feed_observations
from diurnal.streaming.job import StreamJob, is_batch_pending, batch_markers
from diurnal.streaming.running import (
    SECTION_TOTALS_SCHEMA,
    accumulate_totals_idempotent,
)
from diurnal.weather import PROFILE_WIDTH

# Weight of each initial centroid, as an equivalent number of stations.
INITIAL_WEIGHT = 10.0

STATION_MONTH_KEY = ["year", "month", "station_id"]


class OnlineCentroids(StreamJob):
    """Updates the stored centroids with the readings of each micro-batch.

    A station is assigned to a cluster by its cumulative profile for the year and month, using the features available
    so far. Only its means within the batch contribute to the update, so each reading is counted once. Each centroid
    feature becomes the weighted mean of those batch means and its previous value, whose weight is stored in `weights`.
    Whenever a month receives new data, its weights are first multiplied by `decay`. Older readings therefore lose
    influence, while months without new data are unchanged.

    `centroids_df` is used only to initialize a new store. `load_centroids` can read the store's folder at any time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        centroids_df: DataFrame,
        decay: float = 0.8,
    ) -> None:
        if not 0 <= decay <= 1:
            raise ValueError(f"decay must be between 0 and 1, not {decay}")
        super().__init__(spark, path)
        self.decay = decay
        partition_expr = year_month(make_date("year", "month", lit(1)))
        self.totals = self._table(
            "totals", f"year int, {SECTION_TOTALS_SCHEMA}", partition_expr
        )
        self.store = self._table(
            "centroids", f"{CENTROID_SCHEMA}, weights array<double>, n_profiles bigint"
        )
        if not self.store.exists:
            initial_columns = {
                "weights": lit([INITIAL_WEIGHT] * PROFILE_WIDTH),
                "n_profiles": lit(0),
            }
            self.store.overwrite(centroids_df.withColumns(initial_columns))

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return filter_valid_dates(extract_feed_observations(stream_df))

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        keys = (*STATION_MONTH_KEY, "section")
        batch_totals_df, running_totals_df = accumulate_totals_idempotent(
            self.totals, compute_measure_totals(batch_df, keys), keys, batch_id
        )
        if not is_batch_pending(self.store, batch_id):
            return
        centroids_df = self.store.read()
        running_profiles_df = build_profiles_from_totals(
            running_totals_df.join(batch_totals_df, STATION_MONTH_KEY, "left_semi"),
            STATION_MONTH_KEY,
            "null",
        )
        assignments_df = assign_nearest(
            running_profiles_df, Centroids.from_table(centroids_df)
        ).select(*STATION_MONTH_KEY, "cluster_id")
        batch_profiles_df = with_vector(
            build_profiles_from_totals(batch_totals_df, STATION_MONTH_KEY, "null")
        ).where("array_max(vector) IS NOT NULL")
        self.store.overwrite(
            self._pulled(
                centroids_df, batch_profiles_df.join(assignments_df, STATION_MONTH_KEY)
            ),
            batch_markers(batch_id),
        )

    def result(self) -> DataFrame:
        """Return each centroid with its per-feature `weights` and count of contributing profiles (`n_profiles`)."""
        return self.store.read()

    def _pulled(
        self, centroids_df: DataFrame, batch_profiles_df: DataFrame
    ) -> DataFrame:
        features = [col("vector")[i].cast("double") for i in range(PROFILE_WIDTH)]
        batch_stats_df = batch_profiles_df.groupBy("month", "cluster_id").agg(
            count("*").alias("n_new"),
            array(*map(avg, features)).alias("means"),
            array(*map(count, features)).alias("counts"),
        )
        has_new_data = count("n_new").over(Window.partitionBy("month")) > 0
        clusters_df = centroids_df.join(batch_stats_df, ["month", "cluster_id"], "left")
        clusters_df = clusters_df.withColumn(
            "kept", when(has_new_data, self.decay).otherwise(1)
        )

        def update_weight(weight: Column, i: Column) -> Column:
            return weight * col("kept") + coalesce(get("counts", i), lit(0))

        def update_feature(value: Column, i: Column) -> Column:
            learning_rate = try_divide(get("counts", i), get("weights", i))
            return value + coalesce(
                F.round((get("means", i) - value) * learning_rate).cast("bigint"),
                lit(0),
            )

        updated_columns = {
            "centroid": from_vector(F.transform(to_vector("centroid"), update_feature)),
            "n_profiles": col("n_profiles") + coalesce("n_new", lit(0)),
        }
        return clusters_df.withColumn(
            "weights", F.transform("weights", update_weight)
        ).withColumns(updated_columns)
