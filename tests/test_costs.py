"""Tests for job costs: output files, shuffles and per-task data volume. All messages are synthetic."""

import pytest

from gaugehouse.operators import sizing
from gaugehouse.operators.key_tests import KeyTest, run_key_tests
from gaugehouse.operators.merge import unseen
from gaugehouse.plans.landing import file_load, screening
from gaugehouse.plans.landing.compaction import (
    compact_landing,
    get_latest_and_rejected_messages,
)
from gaugehouse.plans.landing.tables import get_landing_table
from gaugehouse.plans.quality.checks import report_duplicate_keys
from gaugehouse.sources import schemas
from gaugehouse.sources.files import Folder
from gaugehouse.sources.messages import MEASUREMENT
from gaugehouse.sources.scratch import staged
from gaugehouse.sources.table import MicroBatch, Table
from gaugehouse.streaming.landing import KindRouter, MessageDeduplicator
from gaugehouse.streaming.temperature import LiveTemperature
from tests.support import (
    frame,
    landing,
    march_date,
    page,
    get_executed_plan,
    make_reading_message,
    station,
    to_sorted_tuples,
)


@pytest.fixture
def readings():
    return [
        make_reading_message(n, n, station=f"S{n % 20}", day=1 + n // 20, value=n)
        for n in range(400)
    ]


def test_gzip_export_limits_lines_per_file_and_round_trips(
    spark, readings, tmp_path, monkeypatch
):
    monkeypatch.setattr(file_load, "LINES_PER_GZIP_FILE", 50)
    landing_df = landing(spark, *readings).coalesce(1)
    file_load.export_landing(landing_df, f"{tmp_path}/plain")
    file_load.export_landing(landing_df, f"{tmp_path}/packed", files=4, gzip=True)
    [json_file], gzip_files = tmp_path.glob("plain/*.json"), list(
        tmp_path.glob("packed/*.json.gz")
    )
    assert len(gzip_files) == 8
    assert (
        5 * sum(file.stat().st_size for file in gzip_files) < json_file.stat().st_size
    )

    loader = file_load.ExportLoader(spark, f"{tmp_path}/load")
    loader.load(f"{tmp_path}/packed")
    assert to_sorted_tuples(loader.result(), *landing_df.columns) == to_sorted_tuples(
        readings
    )


def test_staging_removes_only_its_own_directory(spark, tmp_path):
    with staged(spark.range(3)) as staged_df:
        staging_dir = Folder(spark, staged_df.inputFiles()[0].rpartition("/")[0])
        assert staged_df.count() == 3 and staging_dir.exists(".")
    assert not staging_dir.exists(".")
    Folder(spark, str(tmp_path)).remove_temporary()
    assert tmp_path.exists()


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 40)


def count_rows_per_file(table) -> list[int]:
    files_df = table.read().selectExpr("input_file_name() AS file")
    return [count for _, count in files_df.groupBy("file").count().collect()]


def test_live_temperature_splits_single_month_write_across_tasks(
    spark, readings, small_tasks, tmp_path
):
    job = LiveTemperature(spark, str(tmp_path))
    for batch_id, (name, batch_readings) in enumerate(
        [("Alder", readings), ("Birch", [])]
    ):
        stations = [station(f"{name}{n}", batch_id, f"S{n}", name) for n in range(20)]
        job.apply(
            landing(spark, *stations, *batch_readings), MicroBatch("stream", batch_id)
        )
        actual = to_sorted_tuples(job.result(), "station_name", "measurement_celcius")
        assert actual == [(name, n) for n in range(400)]
        assert max(count_rows_per_file(job.mart.table)) <= 80


def get_scan_stage_plan(df) -> str:
    return get_executed_plan(df).rpartition("Exchange")[2]


def test_large_compaction_avoids_map_side_sort(spark, readings, small_tasks, tmp_path):
    landing_df = landing(
        spark, *readings, *readings[:5], make_reading_message("old", -1, station="S0")
    )
    latest_df = get_latest_and_rejected_messages(landing_df, MEASUREMENT)
    assert "Sort" not in get_scan_stage_plan(latest_df)
    assert to_sorted_tuples(latest_df, "measurement") == [(n,) for n in range(400)]

    table = get_landing_table(spark, str(tmp_path))
    replaced_counts = to_sorted_tuples(
        compact_landing(landing_df, table), "rows_replaced"
    )
    assert replaced_counts == [(1,)] * 395 + [(2,)] * 4 + [(3,)]
    assert to_sorted_tuples(table.read()) == to_sorted_tuples(readings)
    assert all(file.endswith(".zstd.parquet") for file in table.read().inputFiles())


def test_skewed_key_still_uses_map_side_aggregation(spark, small_tasks):
    landing_df = landing(
        spark, *(make_reading_message(n, n, value=n) for n in range(100))
    )
    latest_df = get_latest_and_rejected_messages(landing_df, MEASUREMENT)
    assert "partial_max" in get_scan_stage_plan(latest_df)
    assert to_sorted_tuples(latest_df, "measurement", "deliveries") == [(99, 100)]


def test_key_tests_avoid_map_side_aggregation(spark, small_tasks):
    df = spark.range(410).selectExpr("IF(id < 403, id % 400, NULL) AS id")
    tests = [KeyTest("rows", "unique", "id"), KeyTest("rows", "not_null", "id")]
    results_df = run_key_tests({"rows": df}, tests)
    assert "Aggregate" not in get_scan_stage_plan(results_df)
    actual = to_sorted_tuples(results_df, "test", "row_count", "failures")
    assert actual == [("not_null", 410, 7), ("unique", 410, 3)]


def test_strict_validation_avoids_map_side_aggregation(spark, readings, small_tasks):
    invalid_messages = [
        make_reading_message("late", 9, value="x"),
        *[make_reading_message("early", 3, day="soon")] * 2,
    ]
    report_df = screening.report_blocking_messages(
        landing(spark, *readings, *readings, *invalid_messages), [MEASUREMENT]
    )
    assert "Aggregate" not in get_scan_stage_plan(report_df)
    assert to_sorted_tuples(report_df) == [("measurement", 402, 2, "early", True)]


def test_duplicate_key_report_uses_one_explicit_repartition_per_table(
    spark, small_tasks
):
    unique_rows = [(f"S{n}", "TMAX", march_date(1), 1.0) for n in range(400)]
    duplicate_rows = [
        unique_rows[0],
        ("S1", "TMAX", march_date(1), None),
        *[(None, "TMAX", march_date(1), 1.0)] * 2,
    ]
    facts_df = frame(spark, unique_rows + duplicate_rows, schemas.READING)
    station_rows = [(f"S{n % 400}", "Alder", 1.0, 1.0, 1.0) for n in range(401)]
    type_rows = [(f"T{n % 400}", str(n)) for n in range(401)]
    report_df = report_duplicate_keys(
        frame(spark, type_rows, schemas.MEASUREMENT_TYPE),
        frame(spark, station_rows, schemas.STATION),
        facts_df,
    )
    assert (
        get_executed_plan(report_df).count("Exchange")
        == get_executed_plan(report_df).count("REPARTITION_BY_NUM")
        == 3
    )
    assert to_sorted_tuples(report_df) == [
        ("measurement", "S0", "TMAX", march_date(1), 2, 1),
        ("measurement", "S1", "TMAX", march_date(1), 2, 2),
        ("measurement_type_dim", None, "T0", None, 2, 2),
        ("station_dim", "S0", None, None, 2, 1),
    ]


def test_landing_validation_avoids_partitioned_write(
    spark, readings, small_tasks, tmp_path
):
    invalid_messages = [
        make_reading_message(f"bad{n}", n, value="x") for n in range(50)
    ]
    result = screening.validate_landing(
        landing(spark, *readings, *invalid_messages, *invalid_messages), str(tmp_path)
    )
    assert {path.name.partition("=")[0] for path in tmp_path.rglob("*=*")} == {"write"}
    assert to_sorted_tuples(result.accepted.read()) == to_sorted_tuples(readings)
    assert to_sorted_tuples(result.quarantine.read(), "deliveries") == [(2,)] * 50
    assert result.rejected == {"bad_number": 50}


def test_large_batch_deduplication_avoids_map_side_sort(
    spark, readings, small_tasks, tmp_path
):
    job = MessageDeduplicator(spark, str(tmp_path))
    batch_df = landing(spark, *readings, *readings)
    job.apply(landing(spark, *readings[:100]), MicroBatch("stream", 0))
    plan = get_executed_plan(unseen(job.messages, batch_df, ["message_id"]))
    assert plan.index("partial_first") < plan.index("REPARTITION_BY_NUM")
    job.apply(batch_df, MicroBatch("stream", 1))
    assert to_sorted_tuples(job.result()) == to_sorted_tuples(readings)


def test_router_prunes_columns_per_destination(spark, readings, tmp_path, monkeypatch):
    job = KindRouter(spark, str(tmp_path))
    plans = {}
    original_append = Table.append

    def capture_plan_and_append(table, df, **options):
        plans[table.name] = get_executed_plan(df.select(table.schema.names))
        original_append(table, df, **options)

    monkeypatch.setattr(Table, "append", capture_plan_and_append)
    job.apply(landing(spark, *readings, station("listed", 0)), MicroBatch("stream", 0))
    scanned_columns = (
        plans["station"].partition("FileScan parquet")[2].partition("]")[0]
    )
    assert "elevation" in scanned_columns and "measurement_date" not in scanned_columns
    counts = to_sorted_tuples(job.result(), "destination", "deliveries")
    assert counts == [("measurement", 400), ("station", 1)]
