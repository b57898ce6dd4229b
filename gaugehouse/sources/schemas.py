"""Explicit schemas for the input and warehouse tables. Schema inference is never used."""

LANDING = (
    "subscription_name string, message_id string, publish_time timestamp, data binary, "
    "attributes string"
)
API_REQUESTS = (
    "request_id bigint, run_id bigint, endpoint string, location_id string, station_id string, "
    "start_date date, end_date date, requested_at timestamp"
)
API_RESPONSES = (
    "request_id bigint, attempt int, page_offset int, received_at timestamp, status int, "
    "body string"
)
FETCH_RUNS = (
    "run_id bigint, started_at timestamp, finished_at timestamp, started_by string"
)

MEASUREMENT_TYPE = "id string, name string"
STATION = "id string, name string, elevation double, latitude double, longitude double"
READING = "station_id string, measurement_type_id string, measurement_date date, measurement double"
TEMPERATURE = (
    "station_id string, station_name string, station_elevation_meters double, "
    "station_latitude double, station_longitude double, measurement_type_id string, "
    "measurement_type_name string, measurement_date date, measurement_celcius double"
)

LOAD_TIMESTAMP = "loaded_at timestamp_ntz"
VERSION = "version_ts timestamp, version_message_id string"
QUARANTINE = f"{LANDING}, record_type string, reason string, bad_field string"


def column_names(schema: str) -> list[str]:
    """Return the column names of a flat DDL schema string such as those above."""
    return [column.split()[0] for column in schema.split(",")]
