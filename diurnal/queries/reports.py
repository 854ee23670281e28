"""Queries over the stage 3 reports stored by earlier runs."""

from pyspark.sql import DataFrame, SparkSession

from diurnal.operators.revision import audit_reports
from diurnal.plans.reports import ReportImport, ReportRerun
from diurnal.queries.tables import Tables
from diurnal.scratch import new_scratch_path
from diurnal.sources.reports import StoredReports


def import_cluster_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the reports as one assignment per report, month and station, flagging invalid or conflicting records."""
    return ReportImport(spark, new_scratch_path(spark, "reports")).run(
        Tables(spark, data_dir).report_records()
    )


def audit_cluster_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the reports against the current profiles for misassigned members and centroid drift."""
    tables = Tables(spark, data_dir)
    return audit_reports(
        StoredReports.of(tables.report_records()), tables.complete_profiles()
    )


def rerun_stored_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recluster each report's stations on the current profiles and flag cluster changes, ignoring relabelling."""
    tables = Tables(spark, data_dir)
    return ReportRerun(spark, new_scratch_path(spark, "rerun")).run(
        tables.report_records(), tables.complete_profiles()
    )
