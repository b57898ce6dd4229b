"""Tests for the command-line interface."""

import json

import pytest

from gaugehouse.cli import main
from gaugehouse.plans.landing.file_load import ExportLoader, export_landing
from gaugehouse.sources.inputs import Inputs
from gaugehouse.streaming.landing import MessageDeduplicator
from gaugehouse.streaming.station_history import StationHistory
from tests.support import (
    page,
    make_reading_message,
    make_request_row,
    make_response_row,
    station,
    to_sorted_tuples,
    write_inputs,
)


@pytest.fixture
def folders(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path / "data",
        landing=[
            station(1, 0, None),
            make_reading_message(2, 0),
            make_reading_message(2, 0),
        ],
        api_requests=[make_request_row(1, "stations")],
        api_responses=[make_response_row(1, page([{"id": "B"}]))],
    )
    return ["--data", data_dir, "--root", f"{tmp_path}/root"]


def test_list_prints_query_descriptions(capsys):
    assert main(["list"]) == 0
    assert (
        "temperature_by_elevation: Average the temperatures" in capsys.readouterr().out
    )


def test_query_writes_result(spark, folders, tmp_path):
    output = f"{tmp_path}/out"
    assert (
        main(
            ["query", "landing_daily_profile", *folders[:2], "--output", output], spark
        )
        == 0
    )
    assert to_sorted_tuples(spark.read.parquet(output), "deliveries") == [(1,), (2,)]


def test_refresh_fails_on_key_test_failure(spark, folders, capsys):
    assert main(["refresh", *folders], spark) == 1
    report = json.loads(capsys.readouterr().out)
    assert report["failed_tests"] == ["station_dim.not_null: 1 failures"]


def test_stream_processes_backlog(spark, folders):
    assert main(["stream", "dedup", *folders], spark) == 0
    assert MessageDeduplicator(spark, folders[-1]).result().count() == 2


def test_only_bucketed_streams_accept_buckets_option(spark, folders):
    with pytest.raises(ValueError, match="does not divide"):
        main(["stream", "dedup", *folders, "--buckets", "32"], spark)
    assert main(["stream", "station-history", *folders, "--buckets", "32"], spark) == 0
    assert StationHistory(spark, folders[-1]).buckets == 32


def test_exit_code_reflects_key_test_results(spark, odd_dir, empty_dir):
    assert main(["test", "--data", odd_dir], spark) == 1
    assert main(["test", "--data", empty_dir], spark) == 0


def test_publish_is_idempotent(spark, folders, capsys):
    for expected_count in (1, 0):
        assert main(["publish", *folders], spark) == 0
        assert json.loads(capsys.readouterr().out)["published"] == expected_count


def test_exported_files_are_loaded(spark, folders, tmp_path):
    export_landing(Inputs(spark, folders[1]).landing, f"{tmp_path}/files")
    assert (
        main(["load-files", "--files", f"{tmp_path}/files", *folders[2:]], spark) == 0
    )
    assert ExportLoader(spark, folders[-1]).result().count() == 3
