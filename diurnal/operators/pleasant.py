"""Filtering, ranking and clustering of stations with pleasant weather."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    explode_outer,
    floor,
    greatest,
    lag,
    least,
    lit,
    sequence,
    size,
    sort_array,
    try_divide,
    when,
)

from diurnal.frames import top_n_per_group
from diurnal.functions.exact import exact_ratio
from diurnal.functions.times import shift_month
from diurnal.lookup import Lookup
from diurnal.operators.assignment import Centroids, assign_nearest
from diurnal.operators.climate import compute_monthly_climate
from diurnal.operators.kmeans import (
    DEFAULT_OPTIONS,
    ClusteringResult,
    KMeansOptions,
    fit_grouped_kmeans,
)
from diurnal.operators.observations import (
    PERIOD_YEARS,
    filter_valid_dates,
    select_period,
)
from diurnal.operators.profiles import build_profiles
from diurnal.operators.totals import merge_totals, compute_measure_totals, with_means
from diurnal.scratch import materialize_with_metrics
from diurnal.weather import MONTH_KEY, MEAN_NAMES, MEASURE_NAMES, MEASURES, MONTHS

Bound = Decimal | float | None

# Criteria are bucketed by temperature, in degrees Fahrenheit. Out-of-range values are clamped to the end buckets.
TEMPERATURE_BUCKET_DEGREES = 5
COLDEST_BAND, WARMEST_BAND = -40, 120


@dataclass(frozen=True)
class Comfort:
    """Thresholds that define pleasant weather. Bounds are inclusive, and `None` means unbounded."""

    min_temperature: Bound = None
    max_temperature: Bound = None
    min_dew_point: Bound = None
    max_dew_point: Bound = None
    min_wind_speed: Bound = None
    max_wind_speed: Bound = None

    def holds(self, columns: Sequence[str] = MEAN_NAMES) -> Column:
        """Build a predicate that checks three columns, in `MEASURES` order, against the bounds.

        Nulls fail the check, so a missing wind speed is not treated as calm.
        """
        conditions = []
        for measure, name in zip(MEASURES, columns, strict=True):
            conditions.append(col(name).isNotNull())
            for prefix, compare in (("min", operator.ge), ("max", operator.le)):
                if (bound := getattr(self, f"{prefix}_{measure.name}")) is not None:
                    conditions.append(compare(col(name), lit(Decimal(str(bound)))))
        return reduce(operator.and_, conditions)


def filter_pleasant_stations(climate: DataFrame, criteria: Comfort) -> DataFrame:
    """Keep the rows of `compute_monthly_climate` whose three means meet the criteria."""
    return climate.where(criteria.holds())


def match_criteria(climate: DataFrame, criteria_df: DataFrame) -> DataFrame:
    """Join each row of `compute_monthly_climate` to every row of `criteria_df` that it satisfies.

    `criteria_df` has a column for each `Comfort` field. Each row is exploded into the temperature
    buckets it overlaps, so an equi-join on the bucket limits each station-month to candidate matches.
    """
    first_bucket = _temperature_bucket(coalesce("min_temperature", lit(COLDEST_BAND)))
    last_bucket = _temperature_bucket(coalesce("max_temperature", lit(WARMEST_BAND)))
    criteria_lookup = Lookup.of(
        criteria_df.withColumn("band", explode(sequence(first_bucket, last_bucket))),
        ["band"],
    )
    bucketed_climate = climate.dropna(subset=list(MEAN_NAMES)).withColumn(
        "band", _temperature_bucket(col("avg_temp"))
    )
    within_bounds = " AND ".join(
        f"{m.mean} BETWEEN coalesce(min_{m.name}, {m.mean}) AND coalesce(max_{m.name}, {m.mean})"
        for m in MEASURES
    )
    return criteria_lookup.attach(bucketed_climate).where(within_bounds).drop("band")


def pleasant_years(
    observations: DataFrame,
    criteria: Comfort,
    first_year: int,
    years: int = PERIOD_YEARS,
) -> DataFrame:
    """For each station and month, count the period's years with all three means and list the pleasant ones."""
    yearly_means = compute_monthly_climate(
        filter_valid_dates(select_period(observations, first_year, years)),
        ("station_id", "month", "year"),
    )
    summary = yearly_means.groupBy("station_id", "month").agg(
        count_if(Comfort().holds()).cast("int").alias("n_years_judged"),
        sort_array(collect_list(when(criteria.holds(), col("year")))).alias(
            "pleasant_years"
        ),
    )
    return summary.withColumn("every_year", size("pleasant_years") == years)


def find_seasons(station_months: DataFrame) -> DataFrame:
    """Find each station's runs of consecutive months as `first_month, last_month, n_months`, wrapping at year end."""
    stations = station_months.groupBy("station_id").agg(
        collect_set("month").alias("months")
    )

    def contains_month(month: Column, offset: Column | int) -> Column:
        return array_contains("months", shift_month(month, offset))

    start_months = F.filter("months", lambda month: ~contains_month(month, -1))
    # A station with all twelve months has no start month, so its single run defaults to January.
    runs = stations.withColumn("first_month", explode_outer(start_months)).fillna(
        MONTHS[0], ["first_month"]
    )
    gap_offsets = F.filter(
        lit(list(MONTHS)), lambda offset: ~contains_month(col("first_month"), offset)
    )
    seasons = runs.withColumn(
        "n_months", coalesce(array_min(gap_offsets), lit(len(MONTHS)))
    )
    last_month = shift_month(col("first_month"), col("n_months") - 1)
    return seasons.select(
        "station_id", "first_month", last_month.alias("last_month"), "n_months"
    )


def find_pleasant_by_sliding_period(
    observations: DataFrame, criteria: Comfort, years: int = PERIOD_YEARS
) -> DataFrame:
    """Find the pleasant station-months in every sliding period of `years` years within the observed range.

    `is_new` flags those that were not pleasant in the previous period, and is null in the first period. Periods
    are aggregated from yearly totals, so the observations are scanned only once.
    """
    yearly_totals, year_bounds = materialize_with_metrics(
        compute_measure_totals(
            filter_valid_dates(observations), ("month", "station_id", "year")
        ),
        earliest=F.min("year"),
        latest=F.max("year") - years + 1,
    )
    earliest = lit(year_bounds["earliest"])
    latest = lit(year_bounds["latest"])
    first_year = col("first_year")
    exploded = yearly_totals.withColumn(
        "first_year", explode(sequence(col("year") - years + 1, "year"))
    )
    period_totals = merge_totals(
        exploded.where(first_year.between(earliest, latest)),
        ("first_year", "month", "station_id"),
    )
    previous_first_year = lag("first_year").over(
        Window.partitionBy("month", "station_id").orderBy("first_year")
    )
    is_new = when(
        first_year > earliest, ~previous_first_year.eqNullSafe(first_year - 1)
    )
    pleasant = filter_pleasant_stations(with_means(period_totals), criteria)
    return pleasant.select(
        "first_year", "month", "station_id", *MEAN_NAMES, is_new.alias("is_new")
    )


def rank_by_pleasant_share(
    observations: DataFrame, criteria: Comfort, n: int
) -> DataFrame:
    """Return the top `n` stations per month by `pleasant_share`, counting only readings with all measures.

    Ties are broken by the higher reading count, then the lower station ID.
    """
    by_station = observations.dropna(subset=list(MEASURE_NAMES)).groupBy(
        "month", "station_id"
    )
    counts = by_station.agg(
        count("*").alias("n_judged"),
        count_if(criteria.holds(MEASURE_NAMES)).alias("n_pleasant"),
    )
    n_pleasant = col("n_pleasant")
    n_complete = col("n_judged")
    order_by = [
        exact_ratio(n_pleasant, n_complete).desc(),
        n_complete.desc(),
        "station_id",
    ]
    ranked = top_n_per_group(
        counts.where(n_pleasant > 0), MONTH_KEY, order_by, n, "station_rank"
    )
    share = (n_pleasant / n_complete).alias("pleasant_share")
    return ranked.select(
        "month", "station_rank", "station_id", n_complete, n_pleasant, share
    )


def build_labelled_profiles(
    observations: DataFrame, criteria: Comfort, groups: Sequence[str] = MONTH_KEY
) -> DataFrame:
    """Build complete profiles per group and station, with `is_pleasant` based on the same observations' means."""
    profiles = with_means(
        build_profiles(observations, (*groups, "station_id")).where("is_complete")
    )
    return profiles.select(
        *groups, "station_id", "features", criteria.holds().alias("is_pleasant")
    )


def cluster_pleasant_stations(
    observations: DataFrame,
    criteria: Comfort,
    first_year: int,
    options: KMeansOptions = DEFAULT_OPTIONS,
    by_year: bool = False,
) -> ClusteringResult:
    """Cluster each month's pleasant stations, using their profiles from the same five-year period.

    With `by_year`, each of the 60 year-months is evaluated and clustered independently.
    """
    groups = ("year", "month") if by_year else MONTH_KEY
    profiles = build_labelled_profiles(
        filter_valid_dates(select_period(observations, first_year)), criteria, groups
    )
    return fit_grouped_kmeans(profiles.where("is_pleasant"), options, groups)


def compute_pleasant_share_by_cluster(
    observations: DataFrame, criteria: Comfort, centroids: Centroids
) -> DataFrame:
    """Compute `n_stations`, `n_pleasant` and `pleasant_share` per cluster. The share is null for empty clusters."""
    by_cluster = assign_nearest(
        build_labelled_profiles(observations, criteria), centroids
    ).groupBy("month", "cluster_id")
    counts = by_cluster.agg(
        count("*").alias("n_stations"), count_if("is_pleasant").alias("n_pleasant")
    )
    clusters = (
        centroids.table()
        .select("month", "cluster_id")
        .join(counts, ["month", "cluster_id"], "left")
    )
    return clusters.fillna(0).withColumn(
        "pleasant_share", try_divide("n_pleasant", "n_stations")
    )


def _temperature_bucket(temperature: Column) -> Column:
    clamped = least(greatest(temperature, lit(COLDEST_BAND)), lit(WARMEST_BAND))
    return floor(clamped / TEMPERATURE_BUCKET_DEGREES).cast("int")
