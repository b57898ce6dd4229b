"""Tests for versioned tables and the scratch directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from gaugehouse.sources.scratch import materialize, get_shared_folder
from gaugehouse.sources.table import MicroBatch, Table
from tests.support import SimulatedJobFailure, frame, march_date, to_sorted_tuples

SCHEMA = "id int, day date"


@pytest.fixture
def table(spark, tmp_path):
    by_month = {"month": "trunc(day, 'month')"}
    return Table(
        spark, f"{tmp_path}/a b/days", SCHEMA, "Some days", partition_by=by_month
    )


@pytest.fixture
def rows(spark):
    return lambda *values: frame(spark, values, SCHEMA)


def test_missing_table_reads_as_empty(table):
    assert not table.exists()
    assert table.read().schema == table.schema
    assert table.read().collect() == []


def test_append_and_replace(table, rows):
    table.append(rows((1, march_date(1)), (2, None)))
    table.append(rows((1, march_date(1))))
    snapshot_df = table.read()
    table.replace(table.read().where("id = 2"))

    assert to_sorted_tuples(table.read()) == [(2, None)]
    assert to_sorted_tuples(snapshot_df) == [
        (1, march_date(1)),
        (1, march_date(1)),
        (2, None),
    ]
    assert table.version().description == "Some days"
    assert len(table.unused_folders()) == 3


def test_finds_latest_of_many_versions(table, tmp_path):
    for version_number in range(1, 20):
        table.adopt(f"{tmp_path}/source-{version_number}")
        assert table.version().number == version_number


def test_failed_write_preserves_existing_rows(table, rows, stopping_before):
    table.replace(rows((1, march_date(1))))
    with pytest.raises(Exception, match="task died"):
        table.replace(
            table.read().selectExpr("int(raise_error('task died')) AS id", "day")
        )
    with stopping_before("days"):
        table.replace(rows((2, march_date(2))))
    assert to_sorted_tuples(table.read()) == [(1, march_date(1))]


def test_verify_callback_receives_new_rows_and_can_abort_commit(table, rows):
    def reject_write(staged_df):
        assert to_sorted_tuples(staged_df) == [(2, march_date(2))]
        raise SimulatedJobFailure

    table.replace(rows((1, march_date(1))))
    with pytest.raises(SimulatedJobFailure):
        table.replace(rows((2, march_date(2))), verify=reject_write)
    assert to_sorted_tuples(table.read()) == [(1, march_date(1))]


def test_append_is_idempotent_per_step(table, rows):
    for step in ("first", "second", "first"):
        table.append(rows((1, march_date(1))), step=step)
    assert table.read().count() == 2


def test_old_steps_stay_idempotent_and_version_file_stays_small(table, rows):
    table.append(rows((1, march_date(1))), step="first")
    table.append(rows((2, march_date(1))), step=MicroBatch("stream", 0))
    for batch_id in range(1, 76):
        table._commit(table.version(), f"load {batch_id}")
        table._commit(table.version(), MicroBatch("stream", batch_id))
    for step in "first", MicroBatch("stream", 0), MicroBatch("other", 0):
        table.append(rows((3, march_date(1))), step=step)

    assert to_sorted_tuples(table.read(), "id") == [(1,), (2,), (3,)]
    assert (table.version().steps, table.version().batches) == (
        [],
        {"stream": 75, "other": 0},
    )


def test_compacts_only_small_appends_and_records_no_empty_writes(spark, rows, tmp_path):
    table = Table(spark, f"{tmp_path}/plain", SCHEMA)
    table.append(
        spark.range(200_000).selectExpr("int(id) AS id", "current_date() AS day")
    )
    table.append(rows())
    [large_write] = table.version().writes[""]
    for row_id in range(8):
        table.append(rows((row_id, None)), max_writes=3)
        assert (
            large_write in table.version().writes[""]
            and len(table.version().writes[""]) <= 3
        )
    assert table.read().count() == 200_008


def test_rewrite_modifies_only_selected_partitions(table, rows):
    table.replace(rows((1, march_date(1)), (2, march_date(40)), (3, None)))
    april_files = table.read(["month=2024-04-01"]).inputFiles()

    affected_partitions = table.partitions_of(rows((9, march_date(5)), (9, None)))
    table.rewrite(affected_partitions, lambda df: df.selectExpr("id * 10 AS id", "day"))

    assert to_sorted_tuples(table.read(), "id") == [(2,), (10,), (30,)]
    assert set(april_files) < set(table.read().inputFiles())


def test_compaction_merges_writes_in_fragmented_partitions(table, rows):
    table.append(rows((1, march_date(1)), (2, march_date(40))))
    table.append(rows((1, march_date(1))))
    table.fold(1)
    assert [len(writes) for writes in table.version().writes.values()] == [1, 1]
    assert to_sorted_tuples(table.read(), "id") == [(1,), (1,), (2,)]


def test_external_data_is_read_in_place_and_never_modified(table, rows, tmp_path):
    source_dir = tmp_path / "source"
    rows((1, march_date(1)), (2, march_date(40))).write.parquet(str(source_dir))
    original_files = sorted(source_dir.iterdir())
    table.adopt(str(source_dir))
    table.append(rows((3, march_date(41))))
    table.rewrite([], lambda df: df.where("id <> 1"))

    assert to_sorted_tuples(table.read(), "id") == [(2,), (3,)]
    assert sorted(source_dir.iterdir()) == original_files


def test_write_fails_on_concurrent_commit(table, rows):
    with pytest.raises(FileExistsError):
        table.replace(rows((1, None)), verify=lambda _: table.append(rows((2, None))))
    assert to_sorted_tuples(table.read()) == [(2, None)]


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        file.startswith(checkpoint_uri)
        for file in materialize(spark.range(3)).inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    session = SimpleNamespace(conf={}, sparkContext=SimpleNamespace(master=master))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(session)
