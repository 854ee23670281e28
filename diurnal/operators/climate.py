"""Climate aggregations over observations: means, medians, departures, rollups and sketches."""

from collections.abc import Iterator, Sequence
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    percentile_approx,
    struct,
    xxhash64,
)

from diurnal.functions.exact import floored_mean, from_units, to_units
from diurnal.lookup import Lookup
from diurnal.operators.observations import filter_valid_dates
from diurnal.operators.profiles import compute_section_totals
from diurnal.operators.totals import (
    build_merge_aggregates,
    build_total_aggregates,
    compute_measure_totals,
    with_means,
)
from diurnal.weather import (
    DEPARTURE_TYPE,
    MEAN_NAMES,
    MEASURE_NAMES,
    MEASURES,
    SECTION_KEY,
)

# 2^14 HyperLogLog registers give a standard error of 0.8% in about 8 kB.
SKETCH_BITS = 14
# Number of Arrow batches (10,000 rows each by default) processed together when counting values.
BATCHES_PER_CHUNK = 20


def compute_monthly_climate(
    observations: DataFrame, keys: Sequence[str] = ("station_id", "month")
) -> DataFrame:
    """Return `n_observations` and the mean of each measure per key. A mean is null if the measure has no values."""
    return with_means(compute_measure_totals(observations, keys)).select(
        *keys, "n_observations", *MEAN_NAMES
    )


def compute_yearly_summaries(observations: DataFrame) -> DataFrame:
    """Return `n_observations`, `first_date`, `last_date` and the mean of each measure per station and year."""
    by_year = filter_valid_dates(observations).groupBy("station_id", "year")
    totals = by_year.agg(
        *build_total_aggregates(),
        F.min("obs_date").alias("first_date"),
        F.max("obs_date").alias("last_date"),
    )
    return with_means(totals).select(
        "station_id", "year", "n_observations", "first_date", "last_date", *MEAN_NAMES
    )


def compute_yearly_departures(observations: DataFrame) -> DataFrame:
    """Compute the departure of each year's monthly means from the station's all-years baseline for that month."""
    yearly_means = with_means(
        compute_measure_totals(
            filter_valid_dates(observations), ("station_id", "year", "month")
        )
    )
    baseline_window = Window.partitionBy("station_id", "month")
    departures = []
    for measure in MEASURES:
        baseline = floored_mean(
            F.sum(measure.total).over(baseline_window),
            F.sum(measure.count).over(baseline_window),
        )
        departures.append(
            compute_departure(col(measure.mean), baseline).alias(
                f"{measure.short}_departure"
            )
        )
    return yearly_means.select(
        "station_id", "year", "month", "n_observations", *departures
    )


def compute_departure(value: Column, baseline: Column) -> Column:
    """Return the exact difference `value - baseline`."""
    return (value - baseline).cast(DEPARTURE_TYPE)


def compute_network_rollup(observations: DataFrame) -> DataFrame:
    """Compute network-wide counts and means by year, month and section, including all subtotals.

    Subtotal rows use 0 for year or month and `all` for section. The cube runs on pre-aggregated station
    totals, so raw observations are not replicated across its eight grouping sets.
    """
    dimensions = ("year", "month", "section")
    station_totals = compute_measure_totals(
        filter_valid_dates(observations), ("station_id", *dimensions)
    )
    subtotals = station_totals.cube(*dimensions).agg(
        *build_merge_aggregates(), count_distinct("station_id").alias("n_stations")
    )
    labelled = subtotals.fillna({"year": 0, "month": 0, "section": "all"})
    return with_means(labelled).select(
        *dimensions, "n_observations", "n_stations", *MEAN_NAMES
    )


def compute_section_medians(observations: DataFrame) -> DataFrame:
    """Compute the exact median of each measure per station, month and section.

    Medians are derived from a frequency table. Sensor values have low cardinality, so the table stays small
    even under heavy skew, such as one station with a third of all readings. Each task counts observations in
    bounded chunks and packs each group's counts into arrays.
    """
    scaled = observations.select(
        *SECTION_KEY, *(to_units(col(name)).alias(name) for name in MEASURE_NAMES)
    )
    schema = f"{scaled.select(*SECTION_KEY).schema.toDDL()}, measure string, value array<bigint>, n array<int>"
    aggregates = (
        expr(f"collect_list(if(measure = '{name}', struct(value, n), NULL)) {name}")
        for name in MEASURE_NAMES
    )
    counts = (
        scaled.mapInArrow(_count_values, schema).groupBy(*SECTION_KEY).agg(*aggregates)
    )
    return counts.select(
        *SECTION_KEY,
        *(
            from_units(_median_from_counts(m.name)).alias(f"median_{m.short}")
            for m in MEASURES
        ),
    )


def build_baseline_lookup(observations: DataFrame) -> Lookup:
    """Build a lookup of measure means keyed by station, month and section, for joining to other readings."""
    return Lookup.of(
        with_means(compute_section_totals(observations)).select(
            *SECTION_KEY, "n_observations", *MEAN_NAMES
        ),
        SECTION_KEY,
        demand="n_observations",
    )


def fill_missing(observations: DataFrame, baseline: Lookup) -> DataFrame:
    """Impute null measures from `build_baseline_lookup` means where available, and count them in `n_filled`."""
    n_filled_sql = " + ".join(
        f"int({m.name} IS NULL AND {m.mean} IS NOT NULL)" for m in MEASURES
    )
    columns = {m.name: coalesce(m.name, m.mean) for m in MEASURES} | {
        "n_filled": expr(n_filled_sql)
    }
    return (
        baseline.attach(observations, "left")
        .withColumns(columns)
        .select(*observations.columns, "n_filled")
    )


def estimate_quantiles(
    observations: DataFrame,
    percentiles: Sequence[int] = (5, 50, 95),
    rank_error: float = 0.001,
) -> DataFrame:
    """Return `n_values` and a column per approximate percentile (e.g. `p05`) for each month, section and measure.

    Each estimate is an observed value whose rank is off by at most `rank_error` times the count.
    """
    probabilities = [percentile / 100 for percentile in percentiles]
    accuracy = round(1 / rank_error)
    summaries = observations.groupBy("month", "section").agg(
        *(
            struct(
                count(name).alias("n"),
                percentile_approx(name, probabilities, accuracy).alias("found"),
            ).alias(name)
            for name in MEASURE_NAMES
        )
    )
    unpivoted = _unpivot_measures(summaries, ("month", "section")).where("value.n > 0")
    estimates = (
        get("value.found", i).alias(f"p{percentile:02d}")
        for i, percentile in enumerate(percentiles)
    )
    return unpivoted.select(
        "month", "section", "measure", col("value.n").alias("n_values"), *estimates
    )


def estimate_coverage(observations: DataFrame) -> DataFrame:
    """Return `n_observations` and approximate distinct stations and station-days per month, per year and overall.

    Subtotal rows use 0 for year or month. Only one pair of sketches per month and task is shuffled.
    """
    monthly_sketches = (
        filter_valid_dates(observations)
        .groupBy("year", "month")
        .agg(
            count("*").alias("n"),
            hll_sketch_agg(xxhash64("station_id"), SKETCH_BITS).alias("stations"),
            hll_sketch_agg(xxhash64("station_id", "obs_date"), SKETCH_BITS).alias(
                "station_days"
            ),
        )
    )
    coverage = monthly_sketches.rollup("year", "month").agg(
        F.sum("n").alias("n_observations"),
        _estimate_distinct_count(hll_union_agg("stations")).alias("approx_stations"),
        _estimate_distinct_count(hll_union_agg("station_days")).alias(
            "approx_station_days"
        ),
    )
    return coverage.fillna(0, ["year", "month"])


def _count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the distinct values (`value`) and their counts (`n`) per group and `measure`, one chunk at a time."""
    keys = list(SECTION_KEY)
    for chunk in map(pa.Table.from_batches, batched(batches, BATCHES_PER_CHUNK)):
        for name in MEASURE_NAMES:
            counts = chunk.group_by([*keys, name], use_threads=False).aggregate(
                [(name, "count")]
            )
            packed = counts.group_by(keys, use_threads=False).aggregate(
                [(name, "list"), (f"{name}_count", "list")]
            )
            columns = {
                **{key: packed[key] for key in keys},
                "measure": pa.repeat(name, packed.num_rows),
                "value": packed[f"{name}_list"],
                "n": packed[f"{name}_count_list"].cast(pa.list_(pa.int32())),
            }
            yield from pa.table(columns).to_batches()


def _median_from_counts(counts_column: str) -> Column:
    """Compute the floored median from an array of partial value counts. Nulls sort first and have a count of 0."""
    sorted_counts = f"sort_array(arrays_zip(flatten({counts_column}.value), flatten({counts_column}.n)))"
    n_values = f"aggregate(flatten({counts_column}.n), 0L, (total, n) -> total + n)"
    # `ahead` is the number of values remaining minus the number already consumed.
    initial_state = (
        f"struct({n_values} AS ahead, bigint(NULL) AS low, bigint(NULL) AS high)"
    )
    merge_sql = """struct(seen.ahead - 2L * next['1'] AS ahead, if(seen.ahead > 0, next['0'], seen.low) AS low,
        if(seen.ahead >= 0, next['0'], seen.high) AS high)"""
    midpoint = "shiftright(seen.low + seen.high, 1)"
    return expr(
        f"aggregate({sorted_counts}, {initial_state}, (seen, next) -> {merge_sql}, seen -> {midpoint})"
    )


def _estimate_distinct_count(sketch: Column) -> Column:
    """Estimate cardinality after a self-union, because an unmerged sketch's estimator depends on row order."""
    return hll_sketch_estimate(hll_union(sketch, sketch))


def _unpivot_measures(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot the three measure columns into `measure, value` rows."""
    return df.unpivot(list(keys), list(MEASURE_NAMES), "measure", "value")
