"""Parsing of stage 3 reports from previous runs into clusters and assignments.

A report record is `record_id, report_id, key, text`: one line of a run's report, in the format defined in `records`.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    posexplode,
    split,
    substring_index,
    when,
)

from diurnal.frames import with_columns_evaluated_once
from diurnal.functions.numbers import parse_numbers
from diurnal.lookup import Lookup
from diurnal.scratch import materialize, spill
from diurnal.sources.records import parse_cluster_key
from diurnal.sources.stage_tables import scan_records
from diurnal.weather import PROFILE_WIDTH

REPORT_MONTH_KEY = ["report_id", "month"]
REPORT_CLUSTER_KEY = [*REPORT_MONTH_KEY, "cluster_id"]


@dataclass(frozen=True)
class StoredReports:
    """Validated report records. The `status` of each is `ok` or the first of these errors that applies.

    | Status | Meaning |
    | --- | --- |
    | `bad_key` | the key does not parse as a month, a cluster id and a size |
    | `bad_centroid` | the text does not start with twelve numbers |
    | `bad_members` | the text contains a tab, or does not contain exactly one underscore |
    | `bad_size` | the size does not match the number of listed members |
    | `repeated_cluster` | an earlier valid record has the same report, month and cluster |
    """

    records: DataFrame

    @classmethod
    def of(cls, records: DataFrame) -> "StoredReports":
        """Parse the records once and write them to Parquet, so column pruning can skip the long member lists."""
        parsed_df = spill(_parse_report_records(records))
        valid_df = parsed_df.where("defect IS NULL").select(
            "record_id", *REPORT_CLUSTER_KEY
        )
        first_ids_df = valid_df.groupBy(*REPORT_CLUSTER_KEY).agg(
            F.min("record_id").alias("first_id"), count("*").alias("n")
        )
        duplicate_lookup = Lookup.of(
            first_ids_df.where("n > 1"), REPORT_CLUSTER_KEY, demand="n"
        )
        status = expr(
            "coalesce(defect, if(record_id > first_id, 'repeated_cluster', 'ok'))"
        )
        return cls(
            duplicate_lookup.attach(parsed_df, "left")
            .withColumn("status", status)
            .drop("defect", "first_id", "n")
        )

    def clusters(self) -> DataFrame:
        """`report_id, month, cluster_id, centroid` of the valid records."""
        return self.records.where("status = 'ok'").select(
            *REPORT_CLUSTER_KEY, "centroid"
        )

    def invalid(self) -> DataFrame:
        return self.records.where("status != 'ok'").select(
            "record_id", "report_id", "status", "key", "text"
        )

    def members(self) -> DataFrame:
        """Explode each valid record into its distinct `station_id`s, each with its first 1-based `member_position`.

        `status` is `conflict` if another cluster in the same report and month also lists the station, otherwise `ok`.
        """
        exploded_stations = posexplode(
            split(substring_index("text", "_", -1), ",")
        ).alias("place", "station_id")
        exploded_df = self.records.where("status = 'ok'").select(
            "record_id", *REPORT_CLUSTER_KEY, exploded_stations
        )
        members_df = exploded_df.groupBy(
            "record_id", *REPORT_CLUSTER_KEY, "station_id"
        ).agg((F.min("place") + 1).alias("member_position"))
        n_clusters = count("*").over(
            Window.partitionBy(*REPORT_MONTH_KEY, "station_id")
        )
        return members_df.withColumn(
            "status", when(n_clusters > 1, "conflict").otherwise("ok")
        )

    def assignments(self) -> DataFrame:
        """`report_id, month, cluster_id, station_id` of the stations that are in exactly one cluster there."""
        return (
            self.members()
            .where("status = 'ok'")
            .select(*REPORT_CLUSTER_KEY, "station_id")
        )


def scan_report(spark: SparkSession, path: str, report_id: int) -> DataFrame:
    """Read a stage 3 text directory as the records of one report, numbered from 1 in file and line order."""
    lines_df = scan_records(spark, path).select(
        "key", "text", "_metadata.file_path", "_metadata.file_block_start"
    )
    lines_df = materialize(lines_df.withColumn("number", monotonically_increasing_id()))
    # Each file block is read sequentially by a single task, so the generated ids within a block are consecutive.
    block_key = ["file_path", "file_block_start"]
    block_stats_df = lines_df.groupBy(*block_key).agg(
        F.max("number").alias("last"), count("*").alias("n_lines")
    )
    id_offset = F.sum("n_lines").over(Window.orderBy(*block_key)) - col("last")
    with_offset_df = Lookup.of(
        block_stats_df.withColumn("shift", id_offset), block_key, demand="n_lines"
    ).attach(lines_df)
    return with_offset_df.selectExpr(
        "number + shift AS record_id", f"{report_id:d}L AS report_id", "key", "text"
    )


def _parse_report_records(records: DataFrame) -> DataFrame:
    parsed_df = with_columns_evaluated_once(
        records.select("record_id", "report_id", "key", "text"),
        _key=parse_cluster_key().try_cast("array<int>"),
        centroid=parse_numbers(substring_index("text", "_", 1), PROFILE_WIDTH),
    )

    def count_occurrences(character: str) -> str:
        return f"octet_length(text) - octet_length(replace(text, '{character}'))"

    error_expr = f"""CASE WHEN _key[1] IS NULL OR _key[2] IS NULL THEN 'bad_key'
                      WHEN centroid IS NULL THEN 'bad_centroid'
                      WHEN {count_occurrences("_")} != 1 OR contains(text, chr(9)) THEN 'bad_members'
                      WHEN {count_occurrences(",")} + 1 != _key[2] THEN 'bad_size' END AS defect"""
    return parsed_df.selectExpr(
        "* EXCEPT (_key)", "_key[0] AS month", "_key[1] AS cluster_id", error_expr
    )
