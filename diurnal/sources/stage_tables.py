"""Text and Parquet I/O for the three stage output directories, `PREFIX_Stage1` to `PREFIX_Stage3`."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, get, split
from pyspark.sql.types import StructType

from diurnal.sources import records
from diurnal.weather import MEANS_SCHEMA

FileFormat = Literal["text", "parquet"]


@dataclass(frozen=True)
class Stage:
    """The output schema of a stage, with the encoder and decoder for its text records."""

    number: int
    title: str
    schema: str
    encode: Callable[[DataFrame], DataFrame]
    decode: Callable[[DataFrame], DataFrame]

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def folder(self, prefix: str) -> str:
        return f"{prefix}_Stage{self.number}"


SECTION_MEANS = Stage(
    1,
    "section means",
    f"station_id string, month int, section string, {MEANS_SCHEMA}",
    records.encode_section_means,
    records.decode_section_means,
)
PROFILES = Stage(
    2,
    "monthly profiles",
    "month int, station_id string, features array<decimal(12,4)>, is_complete boolean",
    records.encode_profiles,
    records.decode_profiles,
)
CLUSTERS = Stage(
    3,
    "clusters",
    "month int, cluster_id int, n_stations bigint, centroid array<decimal(12,4)>, stations array<string>",
    records.encode_clusters,
    records.decode_clusters,
)


def scan_records(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as `key, text`, splitting each line on its first tab. `text` is null if there is no tab."""
    split_df = spark.read.text(path).select(split("value", "\t", 2).alias("halves"))
    return split_df.select(
        get("halves", 0).alias("key"), get("halves", 1).alias("text")
    )


def format_record_line() -> Column:
    """Format `key` and `text` as the tab-separated line stored in the file."""
    return concat_ws("\t", "key", "text")


def write_records(df: DataFrame, path: str) -> None:
    """Write `key, text` rows as text files, overwriting the directory at `path`."""
    df.select(format_record_line()).write.mode("overwrite").text(path)


def write_stage_table(
    df: DataFrame, prefix: str, stage: Stage, file_format: FileFormat = "text"
) -> str:
    """Overwrite the stage's output directory with `df` and return its path.

    Parquet supports any station id and null means. Text output fails on values its format cannot represent.
    """
    path = stage.folder(prefix)
    if _is_text(file_format):
        write_records(stage.encode(df), path)
    else:
        df.select(*stage.columns).write.mode("overwrite").parquet(path)
    return path


def read_stage_table(
    spark: SparkSession, path: str, stage: Stage, file_format: FileFormat = "text"
) -> DataFrame:
    """Read the valid rows of a stage's output directory. Rows read from text also include their raw `line`."""
    if not _is_text(file_format):
        return spark.read.schema(stage.schema).parquet(path)
    return select_valid_rows(stage.decode(scan_records(spark, path)), stage)


def select_valid_rows(decoded_df: DataFrame, stage: Stage) -> DataFrame:
    """Drop malformed records and select the stage's columns plus the raw `line`."""
    return decoded_df.where(~records.is_bad_record()).select(
        *stage.columns, format_record_line().alias("line")
    )


def _is_text(file_format: str) -> bool:
    if file_format not in ("text", "parquet"):
        raise ValueError(
            f"file_format must be 'text' or 'parquet', not {file_format!r}"
        )
    return file_format == "text"
