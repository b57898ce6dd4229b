"""Tests for the query plan properties that performance at scale depends on."""

import re

import pytest

from gaugehouse.catalogue import discover_queries
from gaugehouse.operators.columns import aggregate
from gaugehouse.operators.merge import upsert_rows
from gaugehouse.operators.newest import get_latest_per_key
from gaugehouse.operators.skew import prepare_for_skew_join
from gaugehouse.sources.inputs import Inputs
from gaugehouse.sources.messages import (
    MEASUREMENT,
    MESSAGE_ORDER,
    READING_KEY,
    judged_messages,
    get_keyed_messages,
)
from gaugehouse.sources.scratch import materialize
from tests.support import at, landing, get_executed_plan, station

QUERIES = discover_queries()


@pytest.fixture(autouse=True)
def planned_as_if_large(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def test_decoding_does_not_shuffle_or_reparse_in_filters(spark, small_dir):
    messages_df = get_keyed_messages(Inputs(spark, small_dir).landing, MEASUREMENT)
    plan = get_executed_plan(messages_df.where("station_id = 'A' AND measurement > 0"))
    assert "Exchange" not in plan
    assert not [
        line for line in plan.splitlines() if "- Filter" in line and "data#" in line
    ]
    assert "Not(EqualTo(attributes" in plan and "subscription_name" not in plan


def test_latest_per_key_partially_aggregates_before_single_shuffle(spark, small_dir):
    messages_df = get_keyed_messages(Inputs(spark, small_dir).landing, MEASUREMENT)
    _, pre_shuffle_plan = get_executed_plan(
        get_latest_per_key(messages_df, READING_KEY, MESSAGE_ORDER)
    ).split("Exchange")
    assert "partial_max" in pre_shuffle_plan


def test_decoding_codegen_is_small_enough_for_jit_compilation(spark, small_dir, capsys):
    judged_messages(Inputs(spark, small_dir).landing).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert 0 < max(map(int, method_sizes)) < 4000


def test_self_join_to_aggregate_uses_skew_join(spark):
    skewed_df = spark.range(0, 100_000, 1, 8).selectExpr(
        "id", "IF(id % 20 = 0, id, -1) AS key"
    )
    joined_df = skewed_df.join(
        prepare_for_skew_join(aggregate(skewed_df, ["key"], least="min(id)")), "key"
    )
    count_df = joined_df.selectExpr("count_if(id = least)")
    assert count_df.collect()[0][0] == 5001
    assert "SortMergeJoin(skew=true)" in get_executed_plan(count_df)


def test_merge_shuffles_each_side_once_and_splits_hot_target_key(spark):
    target_df = spark.range(0, 100_000, 1, 8).selectExpr(
        "IF(id % 20 = 0, id, 1) AS k", "id AS v"
    )
    batch_df = materialize(spark.range(100).selectExpr("id AS k", "-1L AS v"))
    result_df = upsert_rows(target_df, batch_df, ["k"]).selectExpr(
        "count_if(v = -1)", "max(k)"
    )
    assert result_df.collect()[0][0] == 95_000 + 99
    assert re.search(
        r"ReusedExchange \[k#\d+L, (v|incoming)", get_executed_plan(result_df)
    )
    assert "SortMergeJoin(skew=true)" in get_executed_plan(result_df)
    assert (
        get_executed_plan(result_df)
        .partition("Initial Plan")[0]
        .count("Range (0, 100000")
        == 1
    )


@pytest.mark.parametrize(
    "name", ["daily_temperature_extremes", "elevation_chart_sample"]
)
def test_top_n_limit_is_applied_before_shuffle(spark, small_dir, name):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_executed_plan(QUERIES[name](spark, small_dir)),
    )


@pytest.mark.parametrize(
    "name",
    [
        "ingest_run_summary",
        "api_daily_usage",
        "landing_daily_profile",
        "merge_change_counts",
        "daily_merge_replay",
        "mart_dropped_facts",
        "temperature_by_elevation",
        "temperature_outliers",
        "approx_temperature_quantiles",
    ],
)
def test_plan_avoids_single_partition_unexpected_broadcasts_and_python_udfs(
    spark, small_dir, name
):
    plan = get_executed_plan(QUERIES[name](spark, small_dir))
    assert not re.search("SinglePartition|Cartesian|NestedLoop|Python|InPandas", plan)
    broadcast_keys = re.findall(r"BroadcastHashJoin \[(\w+)", plan)
    expected_keys = (
        ["measurement_type_id"] if name == "temperature_by_elevation" else []
    )
    assert broadcast_keys == expected_keys


def test_temperature_mart_is_not_shuffled_by_measurement_type(spark, small_dir):
    plan = get_executed_plan(QUERIES["temperature_mart_as_of"](spark, small_dir))
    assert "hashpartitioning(measurement_type_id" not in plan


def test_run_reconciliation_joins_on_salted_hour_key(spark, small_dir):
    plan = get_executed_plan(QUERIES["fetch_run_reconciliation"](spark, small_dir))
    [join_keys] = re.findall(r"Join \[(.*?)\].*LeftOuter", plan)
    assert re.fullmatch(r"hour#\d+L, lane#\d+L", join_keys)
