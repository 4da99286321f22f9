"""Queries on the gateway requests posted by senders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.json import get_field, fields, json_integer, json_string
from meterflow.jobs.live_system import audit_deliveries
from meterflow.operators.decode import with_record
from meterflow.operators.ingest import (
    REJECTS,
    SENDER_FIELD,
    find_retries,
    rejected,
    split_requests,
)
from meterflow.operators.ordered import add_row_numbers
from meterflow.sources.captures import read_capture, stream_capture
from meterflow.sources.keyed_log import KeyedLog
from meterflow.sources.scratch import scratch_folder
from meterflow.sources.tables import replace_table
from meterflow.streaming.ingest import REQUEST_ORDER, ingest
from meterflow.streaming.runner import CATCH_UP

_ELEMENT = ("request_id", "element_no")


def ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream requests into a log keyed by trip, and return the logged events.

    Keying by trip preserves the order of each meter's readings, which is required to compute
    deltas. Returns one row per event, including its sender address.
    """
    return with_record(_ingest_and_read_log(spark, data_dir, "trip_id")).select(
        *_ELEMENT,
        "routing_key",
        json_string(get_field("record", SENDER_FIELD)).alias("remote_addr"),
        F.size(fields("record")).alias("field_count"),
        json_integer(get_field("record", "timestamp")).alias("event_ms"),
        F.col("payload").cast("string").alias("message"),
    )


def route_by_sender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest events keyed by sender, and return each event's sequence number within its key.

    This is the default for senders whose events have no ID. Returns one row per event, flagging
    whether a sender field in its payload was overwritten.
    """
    log = _ingest_and_read_log(spark, data_dir, SENDER_FIELD)
    return add_row_numbers(log, ["routing_key"], ["log_offset"], "key_seq").select(
        *_ELEMENT, "routing_key", "key_seq", F.col("sender_replaced").alias("replaced")
    )


def route_at_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest events without a routing field, and return each event's shard.

    Trades per-key ordering for balanced shards, regardless of sender skew.
    """
    return _ingest_and_read_log(spark, data_dir, None).select(
        *_ELEMENT, "remote_addr", "shard"
    )


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request bodies and array elements rejected at ingest, with the reason for each.

    Helps identify faulty senders. ``element_no`` is -1 when the entire body is rejected.
    """
    rejects = rejected(
        split_requests(read_capture(spark, data_dir, "gateway_requests"))
    )
    stored_rejects = replace_table(
        rejects.select(*REJECTS), scratch_folder(spark, "rejects")
    )
    return stored_rejects.drop("refused_text")


def request_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests that a sender retried within five minutes.

    Each retry writes duplicate events to the log. Returns one row per retry, with the ID of the
    original request.
    """
    return find_retries(read_capture(spark, data_dir, "gateway_requests"))


def delivery_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest, archive and statistics jobs on the requests, and reconcile event counts.

    Shows which senders have rejected or late events, and the amounts affected. Returns one row
    per sender.
    """
    request_stream = stream_capture(spark, data_dir, "gateway_requests", REQUEST_ORDER)
    request_batch = read_capture(spark, data_dir, "gateway_requests")
    return audit_deliveries(
        request_stream, request_batch, scratch_folder(spark, "audit")
    )


def _ingest_and_read_log(
    spark: SparkSession, data_dir: str, routing_field: str | None
) -> DataFrame:
    requests = stream_capture(spark, data_dir, "gateway_requests", REQUEST_ORDER)
    log = KeyedLog(spark, scratch_folder(spark, "log"))
    return ingest(requests, log, routing_field, CATCH_UP).read()
