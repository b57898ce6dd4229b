"""Tests for landing views, file loads, validation and compaction. Corrupted data is synthetic."""

import pytest
from pyspark.errors import AnalysisException

from gaugehouse.plans.landing import queries, refresh
from gaugehouse.plans.landing.compaction import (
    compact_landing,
    get_latest_and_rejected_messages,
)
from gaugehouse.plans.landing.file_load import ExportLoader, export_landing
from gaugehouse.plans.landing.screening import (
    report_blocking_messages,
    validate_landing,
)
from gaugehouse.plans.landing.tables import get_landing_table
from gaugehouse.plans.landing.views import register_message_view
from gaugehouse.sources.inputs import Inputs
from gaugehouse.sources.messages import DATATYPE, KINDS, get_valid_messages
from gaugehouse.sources.topic import from_kafka, to_kafka
from tests.support import (
    at,
    datatype,
    landing,
    message,
    get_executed_plan,
    make_reading_message,
    station,
    to_sorted_tuples,
)


def test_view_is_replaced_only_when_replace_is_true(spark):
    first_df, second_df = (
        landing(spark, datatype(1, 0, "PRCP", name)) for name in ("Rain", "Snow")
    )
    register_message_view(first_df, DATATYPE, "types_seen")
    with pytest.raises(AnalysisException, match="ALREADY_EXISTS"):
        register_message_view(second_df, DATATYPE, "types_seen")
    assert to_sorted_tuples(spark.sql("SELECT name FROM types_seen")) == [("Rain",)]

    register_message_view(second_df, DATATYPE, "types_seen", replace=True)
    assert to_sorted_tuples(spark.sql("SELECT name FROM types_seen")) == [("Snow",)]


@pytest.mark.parametrize("name", [f"{kind.name}_messages_view" for kind in KINDS])
def test_view_query_does_not_replace_existing_view_by_default(spark, empty_dir, name):
    for _ in range(2):
        getattr(refresh, name)(spark, empty_dir)
    with pytest.raises(AnalysisException, match="ALREADY_EXISTS"):
        getattr(queries, name)(spark, empty_dir)


def test_export_writes_requested_number_of_files(spark, odd_dir, tmp_path):
    export_landing(
        Inputs(spark, odd_dir).landing.coalesce(1), f"{tmp_path}/files", files=3
    )
    assert len(list(tmp_path.glob("files/*.json"))) == 3


def test_loading_exported_files_is_lossless_and_idempotent(
    spark, odd_dir, tmp_path, stopping_before
):
    original_df = Inputs(spark, odd_dir).landing
    export_dir = tmp_path / "files"
    export_landing(original_df, str(export_dir))
    envelope = (
        '"subscription_name":"s","message_id":"1","publish_time":"2024-03-01T00:00:00Z"'
    )
    invalid_base64 = f'{{{envelope},"data":"%%%"}}'
    concatenated_objects = f"{{{envelope}}}" * 2
    malformed_lines = [
        "not JSON",
        '{"message_id":"1"}',
        invalid_base64,
        concatenated_objects,
    ]
    (export_dir / "broken.json").write_text("\n".join(malformed_lines))
    loader = ExportLoader(spark, f"{tmp_path}/load")

    with stopping_before("rejected_lines"):
        loader.load(str(export_dir))
    loader.load(str(export_dir))
    loader.load(str(export_dir))

    assert to_sorted_tuples(loader.result(), *original_df.columns) == to_sorted_tuples(
        original_df
    )
    actual_df, expected_df = (
        get_valid_messages(df, DATATYPE) for df in (loader.result(), original_df)
    )
    assert to_sorted_tuples(actual_df) == to_sorted_tuples(expected_df)
    reasons = [
        "unreadable_line",
        "incomplete_envelope",
        "wrong_type",
        "unreadable_line",
    ]
    rejected = to_sorted_tuples(loader.rejected_lines.read(), "line", "reason")
    assert rejected == sorted(zip(malformed_lines, reasons, strict=True))
    partition_df = loader.result().where(
        "record_type = 'station' AND publish_date = DATE '2024-03-01'"
    )
    assert "PartitionFilters: [isnotnull(record_type" in get_executed_plan(partition_df)


def test_validation_accepts_or_quarantines_every_delivery(spark, tmp_path):
    valid_rows = [
        make_reading_message(1, 0),
        make_reading_message(1, 0),
        make_reading_message(2, 0, station=None, value=None),
    ]
    invalid_rows = [
        *[make_reading_message(3, 0, day="2024-02-30", value="abc")] * 2,
        station(4, 0, elevation="high"),
        message(5, 0, "station", b"{"),
        message(6, 0, "heartbeat", {}),
    ]
    result = validate_landing(landing(spark, *valid_rows, *invalid_rows), str(tmp_path))

    assert to_sorted_tuples(result.accepted.read()) == valid_rows
    assert to_sorted_tuples(
        result.quarantine.read(), "message_id", "reason", "bad_field", "deliveries"
    ) == [
        ("3", "bad_date", "date", 2),
        ("4", "bad_number", "elevation", 1),
        ("5", "unreadable_payload", None, 1),
        ("6", "unknown_kind", None, 1),
    ]
    assert result.rejected["bad_date"] == 1
    assert (
        validate_landing(landing(spark, *invalid_rows), str(tmp_path))
        .accepted.read()
        .isEmpty()
    )


def test_only_failed_conversions_block_a_strict_load(spark):
    rows = [
        message(1, 0, "datatype", b"cut off {"),
        message(2, 0, "datatype", None),
        message(3, 0, "station", b"\xff"),
        make_reading_message(9, 5, value="1f"),
        make_reading_message(10, 5, day="soon"),
    ]
    assert to_sorted_tuples(report_blocking_messages(landing(spark, *rows))) == [
        ("measurement", 2, 2, "10", True),
        ("measurement_type_dim", 2, 0, None, False),
        ("station_dim", 1, 1, "3", True),
    ]


def test_in_place_compaction_preserves_latest_and_rejected_messages(
    spark, odd_dir, tmp_path, stopping_before
):
    inputs = Inputs(spark, odd_dir)
    table = get_landing_table(spark, f"{tmp_path}/landing")
    table.adopt(inputs.path("landing"))
    with stopping_before("landing"):
        compact_landing(table.read(), table)
    assert table.read().count() == inputs.landing.count()

    compact_landing(table.read(), table)

    before_df, after_df = (
        get_latest_and_rejected_messages(df, *KINDS)
        for df in (inputs.landing, table.read())
    )
    assert to_sorted_tuples(after_df.drop("deliveries")) == to_sorted_tuples(
        before_df.drop("deliveries")
    )
    assert set(
        to_sorted_tuples(compact_landing(table.read(), table), "rows_replaced")
    ) == {(1,)}


def test_message_round_trips_through_kafka_record_format(spark):
    sent = make_reading_message(1, 0)
    # Dummy values for the metadata a broker would add.
    metadata_exprs = "'obs' AS topic", "2 AS partition", "7L AS offset"
    timestamp_expr = "TIMESTAMP '2024-03-01 00:05:00Z' AS timestamp"
    received_df = from_kafka(
        to_kafka(landing(spark, sent)).selectExpr("*", *metadata_exprs, timestamp_expr),
        "lander",
    )
    assert to_sorted_tuples(received_df) == [
        ("lander", f"obs:2:{7:019}", at(5), *sent[3:])
    ]
