"""Tests for the query plan properties that let the jobs scale to large, skewed data."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import spark_partition_id

from diurnal.lookup import ROWS_PER_SALT_SETTING, Lookup
from diurnal.operators.observations import select_period
from diurnal.operators.points import MIN_ROWS_PER_TASK, Points
from diurnal.plans.maintained import HourlyReadings
from diurnal.queries import pleasant, readings, steps, stored_model
from diurnal.queries.tables import Tables
from diurnal.scratch import materialize, new_scratch_path, get_scratch_dir
from tests import rows
from tests.odd_tables import make_line

# The JVM does not JIT-compile methods above this bytecode size, so they run many times slower.
JIT_LIMIT_BYTES = 8000


@pytest.fixture
def plan_of(capsys, configure):
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.maxMetadataStringLength", 1000)

    def explain(df, mode="simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [steps.section_means, steps.pleasant_stations],
    ids=lambda query: query.__name__,
)
def test_lines_are_split_once_within_jit_limit_and_only_partial_sums_are_shuffled(
    spark, odd_dir, plan_of, query
):
    plan = plan_of(query(spark, odd_dir))
    assert plan.count("split(raw_line") == 1
    assert "ReadSchema: struct<raw_line:string>" in plan
    assert (
        plan.count("Exchange") == 1 and "partial_sum" in plan.partition("Exchange")[2]
    )
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", plan_of(query(spark, odd_dir), "codegen")
    )
    assert len(method_sizes) == 2 and max(map(int, method_sizes)) < JIT_LIMIT_BYTES


def test_assign_nearest_uses_broadcast_join_without_shuffle(spark, odd_dir, plan_of):
    plan = plan_of(steps.assign_nearest(spark, odd_dir))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


@pytest.mark.parametrize(
    "query",
    [
        steps.seed_centroids,
        stored_model.cluster_extreme_members,
        pleasant.top_pleasant_stations,
    ],
    ids=lambda query: query.__name__,
)
def test_top_n_limit_is_applied_before_shuffle(spark, odd_dir, plan_of, query):
    assert re.search(
        r"Exchange[^\n]*\n[^\n]*WindowGroupLimit[^\n]*Partial",
        plan_of(query(spark, odd_dir)),
    )


@pytest.mark.parametrize(
    "query",
    [readings.reporting_gaps, readings.section_medians],
    ids=lambda query: query.__name__,
)
def test_multi_stage_queries_scan_archive_once(spark, odd_dir, plan_of, query):
    assert plan_of(query(spark, odd_dir)).count("FileScan") == 1


def test_medians_aggregate_packed_counts_and_shuffle_one_row_per_group(
    spark, odd_dir, plan_of
):
    plan = plan_of(readings.section_medians(spark, odd_dir))
    assert (
        not re.search("Expand|Window", plan)
        and "MapInArrow" in plan.partition("partial_")[2]
    )
    assert plan.count("Exchange") == 1
    assert re.search(
        r"keys=\[station_id#\d+, month#\d+, section#\d+\], functions=\[partial_", plan
    )


def test_single_partition_points_are_repartitioned_across_cores(spark):
    input_df = spark.range(4 * MIN_ROWS_PER_TASK, numPartitions=1).selectExpr(
        "1 AS month", "array(id) AS vector"
    )
    repartitioned_df = Points.of(input_df).frame
    assert (
        repartitioned_df.rdd.getNumPartitions()
        > min(spark.sparkContext.defaultParallelism, 4) / 3
    )
    assert (
        repartitioned_df.columns == input_df.columns
        and repartitioned_df.distinct().count() == input_df.count()
    )


def test_criteria_matching_avoids_cross_join(spark, odd_dir, plan_of):
    assert not re.search(
        "NestedLoop|Cartesian", plan_of(pleasant.pleasant_by_criteria(spark, odd_dir))
    )


def test_period_filter_is_pushed_down_to_parquet_scan(
    spark, odd_dir, tmp_path, plan_of
):
    Tables(spark, odd_dir).observations().write.parquet(f"{tmp_path}/table")
    plan = plan_of(select_period(spark.read.parquet(f"{tmp_path}/table"), 2015))
    assert (
        "GreaterThanOrEqual(obs_date,2015-01-01), LessThan(obs_date,2020-01-01)" in plan
    )


def test_hourly_upsert_does_not_aggregate_or_shuffle_unaffected_rows(
    spark, tmp_path, plan_of
):
    hourly = HourlyReadings(spark, str(tmp_path))
    hourly.load(rows.observations(spark, [make_line("a"), make_line("b")]))
    stored_df = hourly.table.read()
    plan = plan_of(
        hourly.combine(stored_df, materialize(stored_df.where("station_id = 'a'")))
    )
    above_first_scan = plan.partition("FileScan")[0]
    assert "Union" in above_first_scan and "LeftAnti" in above_first_scan
    assert not re.search("Aggregate|Exchange|Sort", above_first_scan)


def test_member_lists_are_built_after_last_shuffle(spark, odd_dir, plan_of):
    plan = plan_of(steps.cluster_report(spark, odd_dir))
    assert (
        plan.count("partitioning(") == 1
        and "collect_list" not in plan.partition("rangepartitioning")[2]
    )


def test_large_lookup_salts_skewed_key_across_partitions(
    spark, without_broadcasts, configure
):
    configure("spark.sql.adaptive.enabled", False)
    configure(ROWS_PER_SALT_SETTING, 100)
    facts_df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    lookup = Lookup.of(
        spark.range(20_000).selectExpr("id AS key", "-id AS value"), ["key"]
    )
    joined_df = lookup.attach(facts_df, "left")
    partition_sizes = [
        size
        for _, size in rows.collect_tuples(
            joined_df.groupBy(spark_partition_id().alias("task")).count()
        )
    ]
    assert max(partition_sizes) < 1.5 * 30_000 / 8
    assert rows.collect_tuples(joined_df) == rows.collect_tuples(
        facts_df.join(lookup.frame, "key", "left")
    )


@pytest.mark.parametrize("demand", [None, "n_asking"])
@pytest.mark.parametrize(
    ("row_type", "table_type"), [("bigint", "int"), ("int", "bigint")]
)
def test_large_lookup_matches_join_keys_of_different_types(
    spark, without_broadcasts, row_type, table_type, demand
):
    facts_df = spark.range(600).selectExpr("id", f"cast(id % 6 AS {row_type}) AS month")
    lookup_df = spark.range(2, 8).selectExpr(
        f"cast(id AS {table_type}) AS month", "100 AS n_asking"
    )
    lookup = Lookup.of(lookup_df, ["month"], demand)
    for how in ("inner", "left", "left_semi", "left_anti"):
        assert set(lookup.attach(facts_df, how).collect()) == set(
            facts_df.join(lookup_df, "month", how).collect()
        )


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert new_scratch_path(spark, "x").startswith(
        spark.sparkContext.getCheckpointDir()
    )
    assert "ReliableCheckpointRDD" in materialized_df.rdd.toDebugString().decode()


def test_non_local_master_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
