"""Data quality checks on the inputs to the means: unusable files, duplicates, gaps, implausible readings and source mismatches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    floor,
    lag,
    lit,
    struct,
    year,
)

from diurnal.functions.times import to_epoch_hour, from_epoch_hour
from diurnal.operators.hourly import HOUR_KEY
from diurnal.operators.observations import mask_missing, filter_valid_date_hours
from diurnal.weather import MEASURE_NAMES, MEASURES, MONTHS, SECTIONS

# An outage longer than one section of the day can leave a section without a reading.
SECTION_LENGTH_HOURS = 6
SLOTS_PER_BLOCK = 1000


def summarize_file_quality(parsed: DataFrame) -> DataFrame:
    """Summarize parsed lines per `source_file`: line counts, plus the stations, missing values and date range of valid lines."""
    is_valid = "reject_reason IS NULL"
    aggregates = [
        "count(*) AS n_lines",
        f"count_if({is_valid}) AS n_valid",
        f"count_if({is_valid} AND obs_date IS NULL) AS n_undated",
        "count(DISTINCT station_id) AS n_stations",
        *(
            f"count_if({is_valid} AND {m.name} IS NULL) AS n_missing_{m.short}"
            for m in MEASURES
        ),
        "min(obs_date) AS first_date",
        "max(obs_date) AS last_date",
    ]
    return mask_missing(parsed).groupBy("source_file").agg(*map(expr, aggregates))


def find_implausible_readings(observations: DataFrame) -> DataFrame:
    """Return one row per observation and failed plausibility check (`issue`). These readings still count toward the means."""
    sentinels = ", ".join(sorted({str(measure.marker) for measure in MEASURES}))
    checks = {
        "undated": "obs_date IS NULL",
        "hour_out_of_range": "hour NOT BETWEEN 0 AND 23",
        # A measure's own missing-value sentinel is already null, so any remaining sentinel belongs to another measure.
        "wrong_marker": " OR ".join(
            f"{name} IN ({sentinels})" for name in MEASURE_NAMES
        ),
        "dew_above_temperature": "dew_point > temperature",
        "negative_wind": "wind_speed < 0",
    }
    issue_exprs = ", ".join(
        f"if({condition}, '{issue}', NULL)" for issue, condition in checks.items()
    )
    return observations.withColumn(
        "issue", expr(f"explode(array({issue_exprs}))")
    ).where("issue IS NOT NULL")


def find_duplicate_hours(observations: DataFrame) -> DataFrame:
    """Return station-hours with multiple dated lines. `n_versions` is 1 for exact duplicates and higher for conflicts."""
    versions = (
        observations.where("obs_date IS NOT NULL")
        .groupBy(*HOUR_KEY, *MEASURE_NAMES)
        .agg(
            count("*").alias("n"),
            F.min("line_id").alias("first"),
            F.max("line_id").alias("last"),
        )
    )
    hourly_counts = versions.groupBy(*HOUR_KEY).agg(
        F.sum("n").alias("n_lines"),
        count("*").alias("n_versions"),
        F.min("first").alias("first_line_id"),
        F.max("last").alias("last_line_id"),
    )
    return hourly_counts.where("n_lines > 1")


def compute_month_coverage(observations: DataFrame) -> DataFrame:
    """Compute the data coverage of each monthly profile, returning twelve rows per station.

    `absent_sections` lists the sections with no observations. `n_empty_features` counts the measures of present
    sections that have no value, which a profile would show as 0.
    """
    # Encode sets of sections as bitmasks to keep every aggregation buffer fixed-size.
    section_bits = {section: 1 << position for position, section in enumerate(SECTIONS)}
    bit_expr = (
        "CASE section "
        + " ".join(
            f"WHEN '{section}' THEN {bit}" for section, bit in section_bits.items()
        )
        + " END"
    )
    mask_exprs = {"present": bit_expr} | {
        f"with_{name}": f"if({name} IS NULL, 0, {bit_expr})" for name in MEASURE_NAMES
    }
    yearly_coverage = observations.groupBy(
        "station_id", "month", year("obs_date").alias("year")
    ).agg(
        count("*").alias("n"),
        expr("bit_or(shiftleft(1L, day(obs_date))) AS days"),
        *(
            expr(f"bit_or({mask_expr}) AS {name}")
            for name, mask_expr in mask_exprs.items()
        ),
    )
    n_empty_expr = " + ".join(
        f"bit_count(bit_or(present) ^ bit_or(with_{name}))" for name in MEASURE_NAMES
    )
    monthly_coverage = yearly_coverage.groupBy("station_id", "month").agg(
        expr(
            f"""struct(sum(n) AS n_observations, count(year) AS n_years, sum(bit_count(days)) AS n_days,
                       bit_or(present) AS present, {n_empty_expr} AS n_empty_features) AS found"""
        )
    )
    stations = monthly_coverage.groupBy("station_id").agg(
        expr("map_from_entries(collect_list(struct(month, found))) AS found")
    )
    station_months = stations.withColumn("month", explode(lit(list(MONTHS))))
    absent_exprs = ", ".join(
        f"if(coalesce(found[month].present, 0) & {bit} = 0, '{section}', NULL)"
        for section, bit in section_bits.items()
    )
    return station_months.selectExpr(
        "station_id",
        "month",
        *(
            f"coalesce(found[month].{name}, 0) AS {name}"
            for name in ("n_observations", "n_years", "n_days")
        ),
        f"array_compact(array({absent_exprs})) AS absent_sections",
        "coalesce(found[month].n_empty_features, 0) AS n_empty_features",
    )


def find_reporting_gaps(
    observations: DataFrame, threshold_hours: int = SECTION_LENGTH_HOURS
) -> DataFrame:
    """Find gaps of more than `threshold_hours` between a station's consecutive reports.

    No such gap fits inside a slot of `threshold_hours + 1` hours, so only each slot's first and last report matter.
    Slots are sorted within blocks, and blocks within stations, so no task sorts a station's full history.
    """

    def compute_gaps(spans: DataFrame, *partition_cols: str) -> DataFrame:
        previous_end = lag("last").over(
            Window.partitionBy("station_id", *partition_cols).orderBy("first")
        )
        return spans.select(
            "station_id", previous_end.alias("start"), col("first").alias("end")
        )

    report_times = filter_valid_date_hours(observations).select(
        "station_id", to_epoch_hour(col("obs_date"), col("hour")).alias("at")
    )
    slots = (
        report_times.groupBy(
            "station_id", floor(col("at") / (threshold_hours + 1)).alias("slot")
        )
        .agg(F.min("at").alias("first"), F.max("at").alias("last"))
        .withColumn("block", floor(col("slot") / SLOTS_PER_BLOCK))
    )
    blocks = slots.groupBy("station_id", "block").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )
    gaps = compute_gaps(slots, "block").union(compute_gaps(blocks))
    return gaps.where(col("end") - col("start") > threshold_hours).select(
        "station_id",
        from_epoch_hour(col("start")).alias("gap_start"),
        from_epoch_hour(col("end")).alias("gap_end"),
        (col("end") - col("start")).alias("gap_hours"),
    )


def reconcile(archive_hours: DataFrame, feed_hours: DataFrame) -> DataFrame:
    """Count each station's hours that match, differ or appear in only one of two deduplicated hourly tables."""

    def pack_measures(readings: DataFrame, alias: str) -> DataFrame:
        return readings.select(*HOUR_KEY, struct(*MEASURE_NAMES).alias(alias))

    joined = pack_measures(archive_hours, "archive").join(
        pack_measures(feed_hours, "feed"), list(HOUR_KEY), "full"
    )
    return joined.groupBy("station_id").agg(
        expr("count_if(archive = feed) AS n_same"),
        expr("count_if(archive != feed) AS n_different"),
        expr("count_if(feed IS NULL) AS n_archive_only"),
        expr("count_if(archive IS NULL) AS n_feed_only"),
    )
