"""Helpers for building test DataFrames and comparing results."""

import json
import math
from contextlib import contextmanager
from pathlib import Path

import duckdb

from meterflow.schemas import CAPTURES, to_ddl

# 2015-03-01 00:00 local time, 05:00 UTC.
T0 = 1_425_186_000_000


def create_capture_df(spark, name, rows):
    """Create a DataFrame with the named capture's schema. Omitted columns default to null."""
    schema = CAPTURES[name]
    assert all(set(row) <= set(schema) for row in rows)
    return spark.createDataFrame(
        [tuple(map(row.get, schema)) for row in rows], to_ddl(schema)
    )


def events(spark, rows):
    """Create trip events sequenced in input order. Arrival time defaults to event time, or T0."""
    rows_with_defaults = [
        {"event_seq": seq, "arrival_ms": row.get("event_ms") or T0, **row}
        for seq, row in enumerate(rows, start=1)
    ]
    return create_capture_df(spark, "trip_events", rows_with_defaults)


def trips(spark, rows):
    keyed_rows = [{"trip_key": key, **row} for key, row in enumerate(rows, start=1)]
    return create_capture_df(spark, "trips", keyed_rows)


def ride(start, end, **columns):
    """Build a trip row from pickup and dropoff (lat, lon) points."""
    names = (
        "pickup_latitude",
        "pickup_longitude",
        "dropoff_latitude",
        "dropoff_longitude",
    )
    return {**dict(zip(names, (*start, *end))), **columns}


def log(spark, payloads, first_offset=1):
    """Create an event log DataFrame. Payloads that are not bytes are serialized as JSON."""
    rows = [
        {
            "log_offset": offset,
            "arrival_ms": T0 + offset,
            "routing_key": "null",
            "payload": (
                payload if isinstance(payload, bytes) else json.dumps(payload).encode()
            ),
        }
        for offset, payload in enumerate(payloads, start=first_offset)
    ]
    return create_capture_df(spark, "event_log", rows)


@contextmanager
def setting(spark, name, value):
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)


def collect_dicts(df):
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df, *columns):
    """Collect rows as a sorted list of tuples, nulls first."""
    rows = collect_dicts(df.select(*columns) if columns else df)
    return sorted((tuple(row.values()) for row in rows), key=_sort_key)


def run_duckdb_query(statement, data_dir):
    """Run DuckDB SQL over the captures in a directory."""
    with duckdb.connect() as connection:
        for name in CAPTURES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"create view {name} as from '{files}'")
        result = connection.execute(statement)
        columns = [column[0] for column in result.description]
        return [dict(zip(columns, row)) for row in result.fetchall()]


def assert_same_rows(actual, expected):
    """Assert that two lists of row dicts match within float tolerance, ignoring row order."""
    assert len(actual) == len(expected)
    if not expected:
        return
    assert list(actual[0]) == list(expected[0])
    float_columns = {
        name
        for row in expected
        for name, value in row.items()
        if isinstance(value, float)
    }
    sort_columns = sorted(expected[0], key=float_columns.__contains__)

    def sort_rows(rows):
        return sorted(
            rows, key=lambda row: _sort_key(row[name] for name in sort_columns)
        )

    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert all(
            _is_close(actual_row[name], expected_row[name]) for name in expected_row
        ), (actual_row, expected_row)


def read_part_lines(directory):
    """Read the lines of all part files under a directory, in file path order."""
    part_files = sorted(Path(directory).rglob("part-*"))
    return [
        line for part_file in part_files for line in part_file.read_text().splitlines()
    ]


def reference_geohash(lat, lon, length):
    """Encode a geohash by interval bisection, as a reference implementation."""
    intervals, coordinates, bits = [[-180.0, 180.0], [-90.0, 90.0]], (lon, lat), ""
    for bit in range(5 * length):
        interval = intervals[bit % 2]
        midpoint = sum(interval) / 2
        is_upper = coordinates[bit % 2] >= midpoint
        interval[0 if is_upper else 1] = midpoint
        bits += "1" if is_upper else "0"
    digits = (int(bits[start : start + 5], 2) for start in range(0, len(bits), 5))
    return "".join("0123456789bcdefghjkmnpqrstuvwxyz"[digit] for digit in digits)


def _sort_key(values):
    return [(value is not None, value) for value in values]


def _is_close(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
