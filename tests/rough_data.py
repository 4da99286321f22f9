"""Dirty copies of the captures, with nulls, duplicates, ties and a third of the rows on a hot key.

The data quality issues are synthetic.
"""

import random
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from meterflow.schemas import CAPTURES


def write_dirty_copy(source_dir, target_dir):
    for name in CAPTURES:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rng = random.Random(name)
        rows = _CORRUPTORS.get(name, lambda rows, _: rows)(table.to_pylist(), rng)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), f"{target_dir}/{name}.parquet"
        )


def write_empty_copy(source_dir, target_dir):
    for name in CAPTURES:
        schema = pq.read_table(f"{source_dir}/{name}.parquet").schema
        pq.write_table(schema.empty_table(), f"{target_dir}/{name}.parquet")


def _inject_nulls(row, dice, exclude):
    return row | {
        name: None for name in row if name not in exclude and dice.random() < 0.02
    }


def _corrupt_events(rows, dice):
    rows.sort(key=lambda row: row["event_seq"])
    delivery_columns = ("event_seq", "arrival_ms")
    corrupted = []
    for row in rows:
        if dice.random() < 0.3:
            row |= {
                "trip_id": "flood",
                "remote_addr": "192.0.2.1",
                "trip_distance": 1.0,
            }
            row["event_ms"] = row["arrival_ms"] // 60_000 * 60_000
        if corrupted and dice.random() < 0.05:
            row = corrupted[-1] | {name: row[name] for name in delivery_columns}
        row["arrival_ms"] -= row["arrival_ms"] % 60_000
        corrupted.append(_inject_nulls(row, dice, delivery_columns))
    return corrupted


def _corrupt_trips(rows, dice):
    corrupted = []
    for row in {row["trip_key"]: row for row in rows}.values():
        if dice.random() < 0.3:
            row = rows[0] | {
                "trip_key": row["trip_key"],
                "total_amount": dice.choice([9.5, -9.5]),
            }
        for column in ("tpep_pickup_datetime", "tpep_dropoff_datetime"):
            if row[column] and dice.random() < 0.2:
                truncated = row[column].replace(second=0)
                row = row | {
                    column: truncated
                    + timedelta(microseconds=dice.choice([0, 999_999]))
                }
        corrupted += [_inject_nulls(row, dice, ["trip_key"])] * dice.choice(
            [1, 1, 1, 3]
        )
    return corrupted


def _corrupt_requests(rows, dice):
    for row in rows[::3]:
        row |= {"remote_addr": "192.0.2.1", "body": '[{"trip_id":"flood"},7]'}
        row["received_ms"] = (
            rows[0]["received_ms"] + dice.randrange(len(rows)) * 100_000
        )
    return [
        _inject_nulls(row, dice, ("request_id", "received_ms", "remote_addr"))
        for row in rows
    ]


def _corrupt_views(rows, dice):
    return [_inject_nulls(row, dice, ["view_id"]) for row in rows]


_CORRUPTORS = {
    "trip_events": _corrupt_events,
    "trips": _corrupt_trips,
    "gateway_requests": _corrupt_requests,
    "dashboard_views": _corrupt_views,
}
