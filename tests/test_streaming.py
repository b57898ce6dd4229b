"""Tests for streaming jobs with out-of-order data, small micro-batches and restarts."""

import re
from datetime import UTC, datetime, timedelta
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from gaugehouse.sources import schemas
from gaugehouse.sources.messages import MEASUREMENT, STATION
from gaugehouse.streaming.bursts import PublishBursts
from gaugehouse.streaming.gaps import GapTracker
from gaugehouse.streaming.job import read_stream
from gaugehouse.streaming.station_history import StationHistory
from gaugehouse.streaming.temperature import LiveElevationChart, LiveTemperature
from gaugehouse.streaming.upserts import KindUpsert
from tests.support import (
    make_arrow_table,
    at,
    datatype,
    frame,
    march_date,
    make_reading_message,
    station,
    to_sorted_tuples,
)


class FileBackedTopic:
    """A fake topic that writes each batch of messages to a directory as a Parquet file."""

    def __init__(self, spark, base_dir, schema=schemas.LANDING):
        self.spark = spark
        self.folder = base_dir / "topic"
        self.schema = schema
        self.folder.mkdir()

    def deliver(self, rows):
        table = make_arrow_table(rows, self.schema) if isinstance(rows, list) else rows
        pq.write_table(
            table, self.folder / f"{len(list(self.folder.iterdir()))}.parquet"
        )
        return self.stream()

    def stream(self):
        return read_stream(self.spark, str(self.folder), self.schema, max_batch_bytes=1)


def corrupt_table_files(table, *, keep: str) -> None:
    """Corrupt the table's data files, except in partitions matching the `keep` regex."""
    urls_to_corrupt = [
        url for url in table.read().inputFiles() if not re.search(keep, url)
    ]
    assert urls_to_corrupt
    for url in urls_to_corrupt:
        Path(urlparse(url).path).write_text("deliberately corrupted for the test")


def test_running_job_upserts_valid_messages_and_quarantines_invalid_ones(
    spark, tmp_path
):
    topic = FileBackedTopic(spark, tmp_path)
    job = KindUpsert(spark, f"{tmp_path}/job", MEASUREMENT)
    topic.deliver(
        [make_reading_message(2, 10, value=2), make_reading_message(3, 0, station=None)]
    )
    topic.deliver(
        [make_reading_message(1, 0, value=1), make_reading_message(4, 20, value="abc")]
    )
    query = job.start(topic.stream(), every="50 milliseconds")
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()

    assert to_sorted_tuples(job.result()) == [
        ("A", "TMAX", march_date(1), 2.0, at(10), "2")
    ]
    rejected = to_sorted_tuples(job.quarantine.read(), "message_id", "reason")
    assert rejected == [("3", "missing_key"), ("4", "bad_number")]


def test_existing_temperature_rows_reflect_late_stations_and_renames(spark, tmp_path):
    topic = FileBackedTopic(spark, tmp_path)
    job = LiveTemperature(spark, f"{tmp_path}/job")

    def process_batch(*rows):
        result_df = job.catch_up(topic.deliver(list(rows)))
        return to_sorted_tuples(
            result_df, "station_name", "measurement_type_name", "measurement_celcius"
        )

    default_name = "Maximum Temperature"
    assert process_batch(make_reading_message(1, 5, day=-60)) == []
    assert process_batch(station(2, 5)) == [("Alder", default_name, 1.0)]
    assert process_batch(
        station(3, 6, name="Birch"), make_reading_message(4, 0, day=-60, value=9)
    ) == [("Birch", default_name, 1.0)]
    assert process_batch(
        station(5, 0, name="Stale"), make_reading_message(6, 9, day=-60, value=None)
    ) == [("Birch", default_name, None)]
    assert process_batch(datatype(7, 1, "TMAX", "Top")) == [
        ("Birch", default_name, None),
        ("Birch", "Top", None),
    ]
    assert process_batch(datatype(8, 2, "TMAX", default_name)) == [
        ("Birch", default_name, None)
    ]


def test_correction_fully_replaces_original_reading_in_aggregate(spark, tmp_path):
    stations_df = frame(spark, [("A", "Alder", 260.0, 1.0, 1.0)], schemas.STATION)
    topic = FileBackedTopic(spark, tmp_path)
    job = LiveElevationChart(spark, f"{tmp_path}/job", stations_df)
    topic.deliver(
        [
            make_reading_message(1, 0, value=1e300),
            make_reading_message(2, 0, datatype="TMIN"),
        ]
    )
    topic.deliver(
        [
            make_reading_message(3, 1, value=0.25),
            make_reading_message(4, 1, datatype="TMIN", value=None),
        ]
    )
    assert to_sorted_tuples(job.catch_up(topic.stream())) == [(250.0, "TMAX", 1, 0.25)]


def test_gap_tracker_defaults_to_current_date(spark, tmp_path):
    reading_date = datetime.now(UTC).date() - timedelta(days=3)
    stream = FileBackedTopic(spark, tmp_path).deliver(
        [station(1, 0), make_reading_message(2, 0, day=str(reading_date))]
    )
    [(missing_days,)] = to_sorted_tuples(
        GapTracker(spark, f"{tmp_path}/job").catch_up(stream), "missing_days"
    )
    assert len(missing_days) == 7 and reading_date not in missing_days


def test_late_message_merges_bursts_across_month_boundary(spark, tmp_path):
    topic = FileBackedTopic(spark, tmp_path)
    job = PublishBursts(spark, f"{tmp_path}/job")
    initial_messages = [
        make_reading_message(1, -45),
        make_reading_message(2, -20),
        make_reading_message(3, 40, day=2),
        make_reading_message(4, 70.001),
    ]
    assert job.catch_up(topic.deliver(initial_messages)).count() == 3
    assert to_sorted_tuples(
        job.catch_up(
            topic.deliver([make_reading_message(5, 10), make_reading_message(5, 10)])
        )
    ) == [
        ("A", at(-45), at(40), 4, 2),
        ("A", at(70.001), at(70.001), 1, 1),
    ]


def test_extending_ten_day_burst_does_not_reread_old_partitions(spark, tmp_path):
    topic = FileBackedTopic(spark, tmp_path)
    job = PublishBursts(spark, f"{tmp_path}/job")
    job.catch_up(
        topic.deliver(
            [make_reading_message(n, 30 * n, day=n % 2 * 40) for n in range(481)]
        )
    )
    corrupt_table_files(job.messages, keep="publish_date=2024-03-11")
    corrupt_table_files(job.sightings, keep="month=2024-04")
    new_messages = [
        make_reading_message(480, 14_400, day=0),
        make_reading_message(500, 14_410, day=40),
        make_reading_message(501, 14_410, day=41),
    ]
    assert to_sorted_tuples(job.catch_up(topic.deliver(new_messages))) == [
        ("A", at(0), at(14_410), 483, 3)
    ]


@pytest.mark.parametrize("make_job", [LiveTemperature, LiveElevationChart])
def test_single_station_update_rereads_only_its_bucket(spark, tmp_path, make_job):
    stations_df = frame(
        spark, [(name, name, 0.0, 1.0, 1.0) for name in "ABCD"], schemas.STATION
    )
    is_chart = make_job is LiveElevationChart
    topic = FileBackedTopic(spark, tmp_path)
    job_args = [spark, f"{tmp_path}/job", *[stations_df] * is_chart]
    message_pairs = [
        (station(name, 0, name), make_reading_message(name * 2, 0, name))
        for name in "ABCD"
    ]
    first_batch = topic.deliver([row for pair in message_pairs for row in pair])
    make_job(*job_args, buckets=1000).catch_up(first_batch)

    job = make_job(*job_args)
    station_bucket = spark.sql(f"SELECT {job.bucket_of(repr('A'))}").first()[0]
    readings = job.readings if is_chart else job.newest[MEASUREMENT]
    corrupt_table_files(readings.table, keep=f"bucket={station_bucket}")
    result_df = job.catch_up(
        topic.deliver(
            [station(1, 1, name="Birch"), make_reading_message(2, 1, value=5)]
        )
    )
    assert sum(row[-1] for row in result_df.collect()) == (2 if is_chart else 8)


@pytest.mark.parametrize("make_job", [GapTracker, LiveTemperature, StationHistory])
def test_bucket_count_cannot_change_after_first_initialization(
    spark, tmp_path, make_job
):
    with pytest.raises(ValueError, match="at least one"):
        make_job(spark, str(tmp_path), buckets=0)
    make_job(spark, str(tmp_path), buckets=64)
    assert make_job(spark, str(tmp_path)).buckets == 64
    with pytest.raises(ValueError, match="64 buckets, not 8"):
        make_job(spark, str(tmp_path), buckets=8)


def test_existing_stream_without_stored_bucket_count_keeps_default(spark, tmp_path):
    (tmp_path / "checkpoint").mkdir()
    with pytest.raises(ValueError, match="8 buckets, not 64"):
        StationHistory(spark, str(tmp_path), buckets=64)


def test_late_messages_split_and_backdate_station_versions(spark, tmp_path):
    topic = FileBackedTopic(spark, tmp_path)
    job = StationHistory(spark, f"{tmp_path}/job")
    minutes_per_day = 24 * 60

    def process_batch(*updates):
        rows = [
            station(day_offset, day_offset * minutes_per_day, name=name)
            for day_offset, name in updates
        ]
        history_df = job.catch_up(topic.deliver(rows))
        return [
            row[1:]
            for row in to_sorted_tuples(
                history_df, "version_no", "name", "valid_from", "messages"
            )
        ]

    assert process_batch((1, "Alder"), (2, "Alder"), (4, "Alder"), (6, "Cedar")) == [
        ("Alder", at(minutes_per_day), 3),
        ("Cedar", at(6 * minutes_per_day), 1),
    ]
    corrupt_table_files(job.messages, keep="publish_date=2024-03-0[5-9]")
    assert process_batch((3, "Birch"), (5, "Cedar"), (6, "Cedar")) == [
        ("Alder", at(minutes_per_day), 2),
        ("Birch", at(3 * minutes_per_day), 1),
        ("Alder", at(4 * minutes_per_day), 1),
        ("Cedar", at(5 * minutes_per_day), 2),
    ]
