import json
import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from meterflow.plans import ingest as queries
from tests.support import collect_dicts, run_duckdb_query

CLIENT_IP = "192.0.2.9"


def parse_posted_events(data_dir):
    for request in run_duckdb_query("from gateway_requests", data_dir):
        try:
            parsed = json.loads(request["body"] or "")
        except ValueError:
            continue
        for element_no, element in enumerate(
            parsed if isinstance(parsed, list) else [parsed]
        ):
            if isinstance(element, dict):
                enriched_event = element | {"remote_addr": request["remote_addr"]}
                yield (request["request_id"], element_no), enriched_event


def test_logged_messages_match_posted_events(spark, data_dir):
    posted = dict(parse_posted_events(data_dir))
    logged = collect_dicts(queries.ingest_job(spark, data_dir))
    assert sorted((row["request_id"], row["element_no"]) for row in logged) == sorted(
        posted
    )
    for row in logged:
        event = posted[row["request_id"], row["element_no"]]
        timestamp = event.get("timestamp")
        assert json.loads(row["message"]) == event
        assert row["routing_key"] == json.dumps(
            event.get("trip_id"), ensure_ascii=False
        )
        assert (row["remote_addr"], row["field_count"]) == (
            event["remote_addr"],
            len(event),
        )
        assert row["event_ms"] == (timestamp if type(timestamp) is int else None)


def test_random_routing_balances_shards_overall_and_per_sender(spark, data_dir):
    rows = collect_dicts(queries.route_at_random(spark, data_dir))
    posted = dict(parse_posted_events(data_dir))
    assert sorted((row["request_id"], row["element_no"]) for row in rows) == sorted(
        posted
    )
    shard_counts_by_group = defaultdict(Counter)
    for row in rows:
        for group in (None, row["remote_addr"]):
            shard_counts_by_group[group][row["shard"]] += 1
    for counts in shard_counts_by_group.values():
        assert set(counts) <= set(range(12))
        tolerance = 5 + 2 * math.sqrt(counts.total())
        assert all(
            abs(counts[shard] - counts.total() / 12) <= tolerance for shard in range(12)
        )
