"""Centroid storage: a typed table for jobs, and an interchange format with one small text file per centroid.

A centroid file is named `month_cluster` and contains a single line of twelve `|`-delimited numbers.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, regexp_extract, substring_index, when

from diurnal.frames import with_columns_evaluated_once
from diurnal.functions.numbers import matches_fully, parse_numbers, format_decimals
from diurnal.sources.files import HadoopFolder
from diurnal.sources.records import MONTH_PATTERN, POSITIVE_PATTERN
from diurnal.sources.versioned import VersionedTable
from diurnal.weather import MONTHS, PROFILE_WIDTH

CENTROID_SCHEMA = "month int, cluster_id int, centroid array<decimal(12,4)>"
PASS_METADATA_KEY = "pass"


def get_centroid_store(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table holding the latest centroid per month and cluster. A failed save leaves it unchanged."""
    return VersionedTable(spark, path, CENTROID_SCHEMA)


def save_centroids(centroids: DataFrame, path: str, finished_pass: int = 1) -> None:
    """Overwrite the store and record which pass produced the centroids. Pass 1 is the initialization."""
    get_centroid_store(centroids.sparkSession, path).overwrite(
        centroids, {PASS_METADATA_KEY: finished_pass}
    )


def load_centroids(spark: SparkSession, path: str) -> DataFrame:
    """The centroids of the last finished save, as `month, cluster_id, centroid`."""
    return _require_non_empty_store(spark, path).read()


def get_last_finished_pass(spark: SparkSession, path: str) -> int:
    """Return the number of the pass that produced the stored centroids."""
    return _require_non_empty_store(spark, path).marks[PASS_METADATA_KEY]


def scan_centroid_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory as one `file_name, centroid_text` row per file. The text is null for an empty file."""
    # Spark's readers skip empty files, so take the file names from a directory listing.
    names_df = spark.createDataFrame(
        [(name,) for name in HadoopFolder(spark, path).names()], "file_name string"
    )
    contents_df = (
        spark.read.format("binaryFile")
        .load(path)
        .select(
            substring_index("path", "/", -1).alias("file_name"),
            regexp_extract(col("content").cast("string"), r"\A[^\r\n]*", 0).alias(
                "centroid_text"
            ),
        )
    )
    return names_df.join(contents_df, "file_name", "left")


def write_centroid_folder(centroids: DataFrame, path: str) -> None:
    """Write one file per centroid, overwriting any file of the same name. Files are written sequentially."""
    files_df = centroids.select(
        concat_ws("_", "month", "cluster_id"), format_decimals(col("centroid"))
    )
    folder = HadoopFolder(centroids.sparkSession, path)
    folder.create()
    for name, text in files_df.toLocalIterator():
        folder.write_text(name, text)


def decode_centroid_files(files: DataFrame) -> DataFrame:
    """`file_name, status, month, cluster_id, centroid` per file; the status is `ok`, `bad_name` or `bad_value`."""
    file_name = col("file_name")
    is_valid_name = matches_fully(file_name, f"{MONTH_PATTERN}_{POSITIVE_PATTERN}")
    decoded_df = with_columns_evaluated_once(
        files,
        cluster_id=when(
            is_valid_name, substring_index(file_name, "_", -1).try_cast("int")
        ),
        _values=parse_numbers(col("centroid_text"), PROFILE_WIDTH),
    )
    return decoded_df.selectExpr(
        "file_name",
        "CASE WHEN cluster_id IS NULL THEN 'bad_name' WHEN _values IS NULL THEN 'bad_value' ELSE 'ok' END AS status",
        "if(cluster_id IS NULL, NULL, try_cast(substring_index(file_name, '_', 1) AS int)) AS month",
        "cluster_id",
        "if(cluster_id IS NULL, NULL, _values) AS centroid",
    )


def decode_valid_centroids(files: DataFrame) -> DataFrame:
    """Return the centroids from valid files, ignoring backups, truncated files and out-of-range months."""
    return (
        decode_centroid_files(files)
        .where("status = 'ok'")
        .select("month", "cluster_id", "centroid")
    )


def audit_centroid_files(files: DataFrame, k: int) -> DataFrame:
    """Run `decode_centroid_files` and add an `absent` row for each missing file, expecting `k` clusters per month."""
    expected_df = files.sparkSession.range(len(MONTHS) * k, numPartitions=1).selectExpr(
        f"cast(id div {k} + 1 AS int) AS month",
        f"cast(id % {k} + 1 AS int) AS cluster_id",
        "concat_ws('_', month, cluster_id) AS file_name",
        "'absent' AS status",
    )
    missing_df = expected_df.join(files, "file_name", "left_anti")
    return decode_centroid_files(files).unionByName(
        missing_df, allowMissingColumns=True
    )


def _require_non_empty_store(spark: SparkSession, path: str) -> VersionedTable:
    store = get_centroid_store(spark, path)
    if not store.exists:
        raise FileNotFoundError(f"no centroids have been saved at {path}")
    return store
