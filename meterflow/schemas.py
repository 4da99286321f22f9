"""Schemas for each pipeline stage, as ordered mappings from column name to Spark SQL type."""

from collections.abc import Mapping

Schema = Mapping[str, str]

AMOUNTS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
)
MEASURES = ("trip_distance", *AMOUNTS)

_AMOUNT_COLUMNS = dict.fromkeys(AMOUNTS, "double")

# The 19 fields of a trip CSV line, in file order.
TRIP = {
    "vendor_id": "int",
    "tpep_pickup_datetime": "timestamp_ntz",
    "tpep_dropoff_datetime": "timestamp_ntz",
    "passenger_count": "int",
    "trip_distance": "double",
    "pickup_longitude": "double",
    "pickup_latitude": "double",
    "rate_code": "int",
    "store_and_fwd_flag": "string",
    "dropoff_longitude": "double",
    "dropoff_latitude": "double",
    "payment_type": "int",
    **_AMOUNT_COLUMNS,
}

EVENT = {
    "event_type": "string",
    "trip_id": "string",
    "trip_fraction": "double",
    "trip_duration_minutes": "double",
    "vendor_id": "int",
    "event_ms": "bigint",
    "passenger_count": "int",
    "trip_distance": "double",
    "lat": "double",
    "lon": "double",
    "rate_code": "int",
    "store_and_fwd_flag": "string",
    "payment_type": "int",
    **_AMOUNT_COLUMNS,
}

# Columns with a different field name in recorded and posted JSON.
_JSON_NAMES = {
    "vendor_id": "VendorID",
    "event_ms": "timestamp",
    "rate_code": "RateCodeID",
    "original_ms": "original_timestamp",
}

LOG_RECORD = {
    "log_offset": "bigint",
    "arrival_ms": "bigint",
    "routing_key": "string",
    "payload": "binary",
}

# Document fields that the archive stores as typed columns.
ARCHIVED_FIELDS = {
    "event_type": "string",
    "trip_id": "string",
    "remote_addr": "string",
    "event_ms": "bigint",
    "original_ms": "bigint",
    "lat": "double",
    "lon": "double",
    "passenger_count": "tinyint",
    "total_amount": "float",
    "trip_distance": "float",
    "trip_duration_minutes": "float",
    "trip_fraction": "float",
}

ARCHIVE = {
    "log_offset": "bigint",
    "document": "string",
    **ARCHIVED_FIELDS,
    "event_date": "date",
}

STATISTICS = {
    "window_end_ms": "bigint",
    "events": "bigint",
    "tip_sum": "double",
    "total_sum": "double",
    "tip_percent": "double",
}

# Schemas of the tables captured at each pipeline stage, keyed by table name.
CAPTURES = {
    "trip_csv_lines": {
        "file_name": "string",
        "line_no": "bigint",
        "line_text": "string",
    },
    "trips": {"trip_key": "bigint", **TRIP},
    "recorded_lines": {
        "folder": "string",
        "file_name": "string",
        "line_no": "bigint",
        "line_text": "string",
    },
    "gateway_requests": {
        "request_id": "bigint",
        "received_ms": "bigint",
        "remote_addr": "string",
        "body": "string",
    },
    "event_log": LOG_RECORD,
    "trip_events": {
        "event_seq": "bigint",
        "arrival_ms": "bigint",
        "event_type": "string",
        "trip_id": "string",
        "trip_fraction": "double",
        "trip_duration_minutes": "double",
        "vendor_id": "int",
        "event_ms": "bigint",
        "passenger_count": "int",
        "trip_distance": "double",
        "geo": "struct<lat: double, lon: double>",
        "rate_code": "int",
        "store_and_fwd_flag": "string",
        "payment_type": "int",
        **_AMOUNT_COLUMNS,
        "original_ms": "bigint",
        "remote_addr": "string",
    },
    "dashboard_views": {
        "view_id": "bigint",
        "title": "string",
        "event_type": "string",
        "from_ms": "bigint",
        "to_ms": "bigint",
        "cell_length": "int",
        "viewport": "struct<south: double, west: double, north: double, east: double>",
    },
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def json_name(column: str) -> str:
    """Return the JSON field name for an event column."""
    return _JSON_NAMES.get(column, column)
