"""Jobs that process stored reports from earlier runs. Each run overwrites the job's tables under an output folder."""

from pyspark.sql import DataFrame, SparkSession

from diurnal.operators.kmeans import KMeansOptions
from diurnal.operators.report import build_cluster_report
from diurnal.operators.revision import compare_runs, recluster
from diurnal.scratch import cached
from diurnal.sources.centroids import CENTROID_SCHEMA
from diurnal.sources.records import encode_clusters
from diurnal.sources.reports import StoredReports
from diurnal.sources.stage_tables import format_record_line
from diurnal.sources.versioned import VersionedTable

MEMBER_SCHEMA = """record_id bigint, member_position int, report_id bigint, status string,
    month int, cluster_id int, station_id string"""
REPORT_CENTROID_SCHEMA = f"report_id bigint, {CENTROID_SCHEMA}"


class ReportImport:
    """Imports report records into typed `assignments` and `centroids` tables.

    The `quarantine` table holds invalid records with their raw text, and stations assigned to more than one cluster.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.assignments = VersionedTable(spark, f"{folder}/assignments", MEMBER_SCHEMA)
        self.centroids = VersionedTable(
            spark, f"{folder}/centroids", REPORT_CENTROID_SCHEMA
        )
        self.quarantine = VersionedTable(
            spark, f"{folder}/quarantine", f"{MEMBER_SCHEMA}, key string, text string"
        )

    def run(self, records: DataFrame) -> DataFrame:
        """Import the records and read back one row per member of each valid record, plus one at position 0 per invalid record."""
        reports = StoredReports.of(records)
        self.centroids.overwrite(reports.clusters())
        invalid = reports.invalid().selectExpr("*", "0 AS member_position")
        with cached(reports.members()) as members:
            self.assignments.overwrite(members.where("status = 'ok'"))
            self.quarantine.overwrite(
                members.where("status != 'ok'").unionByName(
                    invalid, allowMissingColumns=True
                )
            )
        return self.assignments.read().unionByName(
            self.quarantine.read().drop("key", "text")
        )


class ReportRerun:
    """Reclusters each report's stations with bucket initialization and stores the new `centroids` and report `lines`."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.centroids = VersionedTable(
            spark, f"{folder}/new_centroids", REPORT_CENTROID_SCHEMA
        )
        self.lines = VersionedTable(
            spark, f"{folder}/new_lines", "report_id bigint, line string"
        )

    def run(
        self, records: DataFrame, profiles: DataFrame, passes: int = 5
    ) -> DataFrame:
        """Recluster the stations found in the complete `profiles` and return the `compare_runs` result."""
        clustering = recluster(
            StoredReports.of(records),
            profiles,
            KMeansOptions(passes=passes, init="bucket"),
        )
        self.centroids.overwrite(clustering.centroids.table())
        report = encode_clusters(build_cluster_report(clustering), keep=["report_id"])
        self.lines.overwrite(report.withColumn("line", format_record_line()))
        return compare_runs(clustering)
