"""Input tables of a data directory, and settings shared by the predefined queries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from diurnal.operators.assignment import Centroids, assign_nearest
from diurnal.operators.observations import select_period
from diurnal.operators.pleasant import Comfort
from diurnal.scratch import new_scratch_path
from diurnal.sources.centroids import decode_valid_centroids
from diurnal.sources.feed import FEED_SCHEMA
from diurnal.sources.lines import NUMBERED_LINE_SCHEMA, parse_valid_observations
from diurnal.sources.records import decode_profiles
from diurnal.sources.stage_tables import PROFILES, select_valid_rows, write_records
from diurnal.weather import MEASURE_NAMES, VALUE_TYPE

FIRST_YEAR = 2015
MILD_CRITERIA = Comfort(
    min_temperature=60, max_temperature=80, max_dew_point=60, max_wind_speed=12
)

SCHEMAS = {
    "obs_lines": NUMBERED_LINE_SCHEMA,
    "obs_feed": FEED_SCHEMA,
    "section_records": "section_key string, section_text string",
    "profile_records": "profile_key string, profile_text string",
    "report_records": "record_id bigint, report_id bigint, report_key string, report_text string",
    "centroid_files": "file_name string, centroid_text string",
    "comfort_criteria": "criteria_id bigint, criteria_name string, "
    + ", ".join(
        f"{bound}_{name} {VALUE_TYPE}"
        for name in MEASURE_NAMES
        for bound in ("min", "max")
    ),
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


@dataclass(frozen=True)
class Tables:
    """Reader for a directory that contains `<name>.parquet` for each table in `SCHEMAS`."""

    spark: SparkSession
    data_dir: str

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.data_dir}/{name}.parquet"
        )

    def observations(self) -> DataFrame:
        """Return the observations parsed from valid archive lines."""
        return parse_valid_observations(self.read("obs_lines"))

    def period(self) -> DataFrame:
        """Return archive observations for the five-year period starting at `FIRST_YEAR`."""
        return select_period(self.observations(), FIRST_YEAR)

    def records(self, name: str) -> DataFrame:
        """Read a table of stage records as `key, text`."""
        return self.read(name).toDF("key", "text")

    def report_records(self) -> DataFrame:
        """Read the records of previous reports as `record_id, report_id, key, text`."""
        return self.read("report_records").toDF("record_id", "report_id", "key", "text")

    def profiles(self) -> DataFrame:
        """Return the valid profiles, including incomplete ones."""
        return select_valid_rows(
            decode_profiles(self.records("profile_records")), PROFILES
        ).drop("line")

    def complete_profiles(self) -> DataFrame:
        return self.profiles().where("is_complete")

    def centroids(self) -> DataFrame:
        """Return the centroids decoded from valid centroid files."""
        return decode_valid_centroids(self.read("centroid_files"))

    def model(self) -> Centroids:
        return Centroids.from_table(self.centroids())

    def assignments(self) -> DataFrame:
        """Assign each complete profile to its nearest stored centroid."""
        return assign_nearest(self.complete_profiles(), self.model())

    def export_lines(self) -> str:
        """Export the archive as text files for job input and return the output directory."""
        path = new_scratch_path(self.spark, "lines")
        self.read("obs_lines").select("raw_line").write.text(path)
        return path

    def export_records(self, name: str) -> str:
        """Export a table of stage records as text files for job input and return the output directory."""
        path = new_scratch_path(self.spark, name)
        write_records(self.records(name), path)
        return path
