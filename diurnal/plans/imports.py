"""Jobs that ingest text into typed tables. Unparseable records are quarantined rather than silently dropped."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from diurnal.frames import conform_to_schema
from diurnal.scratch import cached
from diurnal.sources.centroids import (
    audit_centroid_files,
    load_centroids,
    save_centroids,
    decode_valid_centroids,
)
from diurnal.sources.lines import (
    OBSERVATION_SCHEMA,
    to_valid_observations,
    select_malformed,
    parse_for_quarantine,
    scan_lines,
)
from diurnal.sources.records import decode_profiles, is_bad_record
from diurnal.sources.stage_tables import PROFILES, scan_records

LINE_QUARANTINE_SCHEMA = "source_file string, raw_line string, reject_reason string"
PROFILE_QUARANTINE_SCHEMA = (
    "key string, text string, status string, month int, station_id string"
)


class IngestCounts(NamedTuple):
    n_lines: int
    n_stored: int
    n_quarantined: int


def ingest_observations(
    spark: SparkSession, lines_path: str, table_path: str, quarantine_path: str
) -> IngestCounts:
    """Parse the text once and overwrite the Parquet tables of observations and quarantined lines.

    Raises `RuntimeError` if the row counts read back from the two outputs do not sum to the input line count.
    """
    with cached(parse_for_quarantine(scan_lines(spark, lines_path))) as parsed:
        conform_to_schema(to_valid_observations(parsed), OBSERVATION_SCHEMA).write.mode(
            "overwrite"
        ).parquet(table_path)
        conform_to_schema(select_malformed(parsed), LINE_QUARANTINE_SCHEMA).write.mode(
            "overwrite"
        ).parquet(quarantine_path)
        n_lines = parsed.count()
    quarantined = spark.read.schema(LINE_QUARANTINE_SCHEMA).parquet(quarantine_path)
    counts = IngestCounts(
        n_lines, read_observations(spark, table_path).count(), quarantined.count()
    )
    if counts.n_stored + counts.n_quarantined != counts.n_lines:
        raise RuntimeError(f"the outputs do not add up to the input: {counts}")
    return counts


def read_observations(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the table written by `ingest_observations`. Every observation operator accepts it without further parsing."""
    return spark.read.schema(OBSERVATION_SCHEMA).parquet(table_path)


def import_profiles(
    spark: SparkSession, profiles_path: str, table_path: str, quarantine_path: str
) -> DataFrame:
    """Decode a directory of text records and overwrite the Parquet tables of profiles and quarantined records.

    Returns each record's import result, read back from the outputs: `key, status, month, station_id, features`.
    """
    decoded = decode_profiles(scan_records(spark, profiles_path)).withColumn(
        "text", when(is_bad_record(), col("text"))
    )
    with cached(decoded):
        conform_to_schema(decoded.where(~is_bad_record()), PROFILES.schema).write.mode(
            "overwrite"
        ).parquet(table_path)
        conform_to_schema(
            decoded.where(is_bad_record()), PROFILE_QUARANTINE_SCHEMA
        ).write.mode("overwrite").parquet(quarantine_path)
    stored = spark.read.schema(PROFILES.schema).parquet(table_path)
    imported = stored.selectExpr(
        "concat_ws('_', month, station_id) AS key",
        "if(is_complete, 'complete', 'incomplete') AS status",
        *("month", "station_id", "features"),
    )
    quarantined = (
        spark.read.schema(PROFILE_QUARANTINE_SCHEMA)
        .parquet(quarantine_path)
        .drop("text")
    )
    return imported.unionByName(quarantined, allowMissingColumns=True)


def import_centroids(files: DataFrame, store_path: str, k: int = 3) -> DataFrame:
    """Overwrite a centroid store with the valid centroids decoded from `file_name, centroid_text` rows.

    Returns the `audit_centroid_files` result, with each `centroid` read back from the store.
    """
    save_centroids(decode_valid_centroids(files), store_path)
    loaded = load_centroids(files.sparkSession, store_path)
    audit = audit_centroid_files(files, k)
    return (
        audit.drop("centroid")
        .join(loaded, ["month", "cluster_id"], "left")
        .select(*audit.columns)
    )
