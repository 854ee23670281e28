"""Check every built-in query that can be expressed in SQL against its reference SQL, using edge-case data."""

import pytest

from diurnal.queries import (
    clustering,
    clustering_sql,
    jobs,
    jobs_sql,
    models,
    neighbours,
    neighbours_sql,
    pleasant,
    pleasant_sql,
    readings,
    readings_sql,
    reports,
    reports_sql,
    steps,
    steps_sql,
    stored_model,
    stored_model_sql,
    streams,
    streams_sql,
)
from tests.comparison import assert_same_table, run_sql

REFERENCE_SQL = {
    jobs.station_clusters_job: jobs_sql.STORED_STATION_CLUSTERS,
    jobs.section_means_job: jobs_sql.STORED_SECTION_MEANS,
    jobs.monthly_profiles_job: jobs_sql.STORED_PROFILES,
    jobs.cluster_profiles_job: jobs_sql.STORED_REPORT,
    jobs.seeding_pass_job: jobs_sql.BUCKET_SEEDS,
    jobs.clustering_pass_job: jobs_sql.CENTROIDS_AFTER_PASS,
    jobs.resume_clustering_job: jobs_sql.RESUMED_ASSIGNMENTS,
    jobs.pleasant_stations_job: jobs_sql.PLEASANT_STATIONS,
    jobs.pleasant_clusters_job: jobs_sql.PLEASANT_CLUSTERS,
    jobs.ingest_observations_job: jobs_sql.INGESTED_OBSERVATIONS,
    jobs.import_profile_records: jobs_sql.IMPORTED_PROFILES,
    jobs.import_centroid_files: jobs_sql.IMPORTED_CENTROIDS,
    jobs.assign_archive_stations: jobs_sql.ARCHIVE_ASSIGNMENTS,
    jobs.merge_section_totals: jobs_sql.MERGED_TOTALS,
    jobs.upsert_hourly_readings: jobs_sql.CURRENT_HOURLY_READINGS,
    jobs.roll_period_table: jobs_sql.ROLLED_PERIOD_SUMMARIES,
    jobs.refresh_assignments: jobs_sql.REFRESHED_ASSIGNMENTS,
    reports.import_cluster_report: reports_sql.IMPORTED_MEMBERS,
    reports.audit_cluster_report: reports_sql.AUDITED_CLUSTERS,
    reports.rerun_stored_reports_job: reports_sql.MOVES_BETWEEN_RUNS,
    readings.rejected_lines: readings_sql.REJECTED_LINES,
    readings.file_quality_report: readings_sql.FILE_QUALITY,
    readings.label_feed_readings: readings_sql.LABELLED_MESSAGES,
    readings.reconcile_feed_with_archive: readings_sql.FEED_AGREEMENT,
    readings.repeated_station_hours: readings_sql.REPEATED_HOURS,
    readings.station_month_coverage: readings_sql.MONTH_COVERAGE,
    readings.reporting_gaps: readings_sql.REPORTING_GAPS,
    readings.implausible_readings: readings_sql.IMPLAUSIBLE_READINGS,
    readings.monthly_climate: readings_sql.MONTHLY_CLIMATE,
    readings.station_profiles: readings_sql.PROFILES_WITH_NULLS,
    readings.fill_missing_readings: readings_sql.FILLED_READINGS,
    readings.climate_rollup: readings_sql.NETWORK_ROLLUP,
    readings.section_medians: readings_sql.SECTION_MEDIANS,
    readings.yearly_departures: readings_sql.YEARLY_DEPARTURES,
    pleasant.pleasant_by_criteria: pleasant_sql.CRITERIA_MATCHES,
    pleasant.pleasant_year_counts: pleasant_sql.PLEASANT_YEARS,
    pleasant.pleasant_seasons: pleasant_sql.PLEASANT_SEASONS,
    pleasant.pleasant_sliding_periods: pleasant_sql.SLIDING_PERIODS,
    pleasant.top_pleasant_stations: pleasant_sql.MOST_OFTEN_PLEASANT,
    pleasant.cluster_pleasant_share: pleasant_sql.PLEASANT_SHARE_BY_CLUSTER,
    pleasant.pleasant_clusters_by_year: pleasant_sql.YEARLY_PLEASANT_CLUSTERS,
    stored_model.centroid_distances: stored_model_sql.CENTROID_DISTANCES,
    stored_model.year_round_companions: stored_model_sql.YEAR_ROUND_GROUPS,
    stored_model.cluster_transitions: stored_model_sql.MONTH_TO_MONTH_FLOWS,
    stored_model.cluster_feature_spread: stored_model_sql.FEATURE_SPREAD,
    stored_model.cluster_silhouette: stored_model_sql.SILHOUETTES,
    stored_model.cluster_extreme_members: stored_model_sql.EXTREME_MEMBERS,
    stored_model.assign_incomplete_profiles: stored_model_sql.INCOMPLETE_ASSIGNMENTS,
    stored_model.cluster_changes_by_year: stored_model_sql.YEAR_TO_YEAR_CHANGES,
    clustering.cluster_feed_zero_filled: clustering_sql.ZERO_FILLED_CLUSTERS,
    clustering.kmeans_until_stable: clustering_sql.STABLE_CLUSTERS,
    clustering.kmeans_pass_history: clustering_sql.PASS_HISTORY,
    clustering.kmeans_choose_k: clustering_sql.COST_BY_CLUSTER_COUNT,
    clustering.kmeans_best_restart: clustering_sql.BEST_RESTART,
    clustering.kmeans_start_agreement: clustering_sql.START_AGREEMENT,
    clustering.kmeans_standardized: clustering_sql.STANDARDIZED_CLUSTERS,
    clustering.annual_profile_clusters: clustering_sql.WHOLE_YEAR_CLUSTERS,
    clustering.day_type_clusters: clustering_sql.DAY_TYPES,
    clustering.grouped_kmeans_vectors: clustering_sql.VECTOR_CLUSTERS,
    clustering.divisive_cluster_tree: clustering_sql.CLUSTER_TREE,
    neighbours.nearest_stations: neighbours_sql.NEAREST_STATIONS,
    neighbours.close_station_pairs: neighbours_sql.CLOSE_PAIRS,
    neighbours.density_clusters: neighbours_sql.DENSITY_GROUPS,
    streams.stream_ingest_lines: streams_sql.INGESTED_LINES,
    streams.stream_section_means: streams_sql.FEED_SECTION_MEANS,
    streams.stream_daily_summaries: streams_sql.DAILY_SUMMARIES,
    streams.stream_cluster_assignments: streams_sql.FEED_ASSIGNMENTS,
    streams.stream_pleasant_stations: streams_sql.CORRECTED_PLEASANT_MONTHS,
    streams.stream_latest_conditions: streams_sql.LATEST_CONDITIONS,
    streams.stream_pleasant_spells: streams_sql.PLEASANT_SPELLS,
    streams.stream_departure_alerts: streams_sql.DEPARTURE_ALERTS,
    steps.scan_lines: steps_sql.RAW_LINES,
    steps.parse_observations: steps_sql.PARSED_LINES,
    steps.read_stage_table: steps_sql.DECODED_SECTION_MEANS,
    steps.write_stage_table: steps_sql.ENCODED_PROFILES,
    steps.save_centroids: steps_sql.STARTING_CENTROIDS,
    steps.load_centroids: steps_sql.STARTING_CENTROIDS,
    steps.drop_malformed: steps_sql.VALID_LINES,
    steps.mask_missing: steps_sql.MASKED_MEASURES,
    steps.with_day_section: steps_sql.DAY_SECTIONS,
    steps.with_month: steps_sql.FEED_MONTHS,
    steps.candidate_centroids: steps_sql.RANKED_CANDIDATES,
    steps.carry_centroids: steps_sql.CARRIED_CENTROIDS,
    steps.section_totals: steps_sql.SECTION_TOTALS,
    steps.section_means: steps_sql.SECTION_MEANS,
    steps.monthly_profiles: steps_sql.LAID_OUT_PROFILES,
    steps.update_centroids: steps_sql.MEMBER_MEANS,
    steps.cluster_sizes: steps_sql.CLUSTER_SIZES,
    steps.cluster_members: steps_sql.CLUSTER_MEMBERS,
    steps.assign_nearest: steps_sql.NEAREST_CENTROIDS,
    steps.seed_centroids: steps_sql.SEEDS,
    steps.cluster_report: steps_sql.REPORT_AFTER_ONE_STEP,
    steps.floored_mean: steps_sql.STATION_MEANS,
    steps.euclidean_distance: steps_sql.MONTH_TO_MONTH_DISTANCES,
    steps.random_buckets: steps_sql.RANDOM_BUCKETS,
    steps.kmeans_step: steps_sql.FIRST_STEP,
    steps.grouped_kmeans: steps_sql.FINAL_ASSIGNMENTS,
    steps.station_clusters: steps_sql.STATION_CLUSTERS,
    steps.select_period: steps_sql.PERIOD_OBSERVATIONS,
    steps.pleasant_stations: jobs_sql.PLEASANT_STATIONS,
    steps.pleasant_clusters: jobs_sql.PLEASANT_CLUSTERS,
}


def parametrize_queries(*queries):
    return pytest.mark.parametrize("query", queries, ids=lambda query: query.__name__)


@parametrize_queries(*REFERENCE_SQL)
def test_result_matches_reference_sql(run_query, odd_dir, query):
    expected = run_sql(odd_dir, REFERENCE_SQL[query])
    assert expected.num_rows > 0
    assert_same_table(run_query(query, odd_dir), expected)


@parametrize_queries(
    steps.cluster_report,
    readings.fill_missing_readings,
    pleasant.pleasant_by_criteria,
    stored_model.year_round_companions,
    neighbours.close_station_pairs,
    jobs.upsert_hourly_readings,
    streams.stream_departure_alerts,
    streams.stream_cluster_assignments,
)
def test_result_matches_reference_sql_without_broadcast_joins(
    run_query, odd_dir, without_broadcasts, query
):
    assert_same_table(run_query(query, odd_dir), run_sql(odd_dir, REFERENCE_SQL[query]))


@parametrize_queries(
    steps.parse_observations,
    jobs.import_profile_records,
    stored_model.cluster_feature_spread,
    steps.kmeans_step,
)
def test_result_matches_reference_sql_without_ansi_mode(
    run_query, odd_dir, configure, query
):
    configure("spark.sql.ansi.enabled", False)
    assert_same_table(run_query(query, odd_dir), run_sql(odd_dir, REFERENCE_SQL[query]))


@parametrize_queries(
    jobs.station_clusters_job,
    jobs.merge_section_totals,
    reports.rerun_stored_reports_job,
    pleasant.pleasant_sliding_periods,
    clustering.kmeans_until_stable,
    neighbours.density_clusters,
    models.profile_principal_components,
    models.learn_cluster_rules,
    models.learn_absent_sections,
    streams.stream_daily_summaries,
)
def test_empty_input_returns_no_rows(run_query, empty_dir, query):
    assert run_query(query, empty_dir).num_rows == 0
