"""Tests for warehouse loads, failure recovery and table maintenance."""

import shutil
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from gaugehouse import cross_check
from gaugehouse.plans.audit.merges import find_ambiguous_daily_keys
from gaugehouse.plans.warehouse import maintenance, queries
from gaugehouse.plans.warehouse.delta import IncrementalTemperatureMart
from gaugehouse.sources.messages import STATION
from tests.support import (
    assert_same_table,
    datatype,
    frame,
    landing,
    run_sql,
    station,
    to_sorted_tuples,
)

MONDAY = datetime(2024, 4, 1, 7)
TUESDAY = datetime(2024, 4, 2, 7)
MINUTES_PER_DAY = 24 * 60


@pytest.fixture
def root(tmp_path):
    return f"{tmp_path}/warehouse"


def test_each_incremental_load_matches_full_rebuild(
    spark, odd_dir, tmp_path, root, stopping_before
):
    messages = pq.read_table(f"{odd_dir}/landing.parquet")
    data_dir = shutil.copytree(odd_dir, f"{tmp_path}/data")

    def run_incremental_load(day, hour):
        loaded_at = datetime(2024, 4, day, hour)
        return queries.temperature_mart_delta(
            spark, data_dir, work_dir=root, loaded_at=loaded_at
        )

    failure_points = "maintained_facts", "temperature_changes", "maintained_stations"
    for day, failure_point in enumerate(failure_points, start=1):
        pq.write_table(
            messages[: day * len(messages) // 3], f"{data_dir}/landing.parquet"
        )
        with stopping_before(failure_point):
            run_incremental_load(day, 7)
        run_incremental_load(day, 8)
        rebuilt = run_sql(
            data_dir, cross_check.load_statement("temperature_after_keyed_merge")
        )
        assert_same_table(IncrementalTemperatureMart(spark, root).table.read(), rebuilt)
    assert run_incremental_load(4, 7).isEmpty()


def test_retried_load_applies_changes_once_and_matches_full_rebuild(
    spark, odd_dir, root, stopping_before
):
    with stopping_before("temperature_changes"):
        queries.temperature_mart_delta(spark, odd_dir, work_dir=root)
    with stopping_before("maintained_temperature"):
        queries.temperature_mart_delta(spark, odd_dir, work_dir=root)
    for _ in range(2):
        queries.temperature_mart_delta(spark, odd_dir, work_dir=root)

    rebuilt = run_sql(
        odd_dir, cross_check.load_statement("temperature_after_keyed_merge")
    )
    assert_same_table(IncrementalTemperatureMart(spark, root).table.read(), rebuilt)


def test_station_surrogate_keys_are_stable_across_loads(spark, root, stopping_before):
    key_table = maintenance.get_station_key_table(spark, root)

    def assign_keys(*station_ids):
        maintenance.assign_station_keys(
            key_table,
            frame(spark, [(station_id,) for station_id in station_ids], "id string"),
        )

    assign_keys("M", "M", None, "Z")
    with stopping_before("warehouse"):
        assign_keys("A", "B")
    assign_keys("A", "Z")
    assign_keys("A", "Z")
    assert to_sorted_tuples(key_table.read()) == [("A", 3), ("M", 1), ("Z", 2)]
