"""Event log health reports: payload field profiles, routing key checks and throughput."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.json import (
    get_field,
    fields,
    json_string,
    json_type,
    with_json,
)
from meterflow.functions.time import MINUTE_MS, SECOND_MS, floor_to
from meterflow.operators.decode import with_record
from meterflow.schemas import ARCHIVED_FIELDS, json_name
from meterflow.sources.scratch import IterationCheckpointer

DECLARED_FIELDS = sorted(
    {*map(json_name, ARCHIVED_FIELDS), "location"} - {"lat", "lon"}
)


def profile_fields(log: DataFrame) -> DataFrame:
    """Count top-level fields by JSON type and flag those declared in the archive schema."""
    # Count each payload once: at its first field, or at the single null row of an empty object.
    payload_count = F.count_if(F.zeroifnull("place") == 0).alias("payload_count")
    counts, metrics = IterationCheckpointer("fields").save(
        with_record(log)
        .filter(F.col("record").isNotNull())
        .select(
            "log_offset",
            F.posexplode_outer(fields("record")).alias("place", "name", "value"),
        )
        .groupBy(
            F.col("name").alias("field_name"), json_type("value").alias("json_type")
        )
        .agg(
            F.count("*").alias("payloads"),
            F.min("log_offset").alias("first_offset"),
            F.max("log_offset").alias("last_offset"),
            payload_count,
        ),
        total=F.sum("payload_count"),
    )
    return counts.filter(F.col("field_name").isNotNull()).select(
        "field_name",
        "json_type",
        "payloads",
        (F.col("payloads") / F.lit(metrics["total"])).alias("share"),
        "first_offset",
        "last_offset",
        F.col("field_name").isin(DECLARED_FIELDS).alias("declared"),
    )


def find_misrouted_trips(log: DataFrame) -> DataFrame:
    """Find trips with records not routed by trip ID, for which the log cannot guarantee order."""
    key_counts = (
        with_record(log)
        .groupBy(
            json_string(get_field("record", "trip_id")).alias("trip_id"), "routing_key"
        )
        .agg(F.count("*").alias("records"), F.min("log_offset").alias("first_offset"))
        .filter(F.col("trip_id").isNotNull())
    )
    is_misrouted = ~json_string(F.col("key")).eqNullSafe(F.col("trip_id"))
    return (
        with_json(key_counts, "key", "routing_key")
        .groupBy("trip_id")
        .agg(
            F.sum("records").alias("events"),
            F.sum(F.when(is_misrouted, F.col("records"))).alias("misrouted"),
            F.count("*").alias("routing_keys"),
            F.min(F.when(is_misrouted, F.col("first_offset"))).alias(
                "first_misrouted_offset"
            ),
        )
        .filter(F.col("misrouted") > 0)
    )


def profile_throughput(log: DataFrame, window_ms: int = 15 * MINUTE_MS) -> DataFrame:
    """Report record count, bytes, peak second and the hottest key's share per arrival window."""
    window_start = floor_to("arrival_ms", window_ms).alias("start_ms")
    record_count = F.count("*").alias("records")
    peak = F.max(F.struct("records", -F.col("second_ms"), "second_ms"))
    volume_stats = (
        log.groupBy(window_start, floor_to("arrival_ms", SECOND_MS).alias("second_ms"))
        .agg(record_count, F.sum(F.octet_length("payload")).alias("bytes"))
        .groupBy("start_ms")
        .agg(
            F.sum("records").alias("events"),
            F.sum("bytes").alias("bytes"),
            peak.alias("peak"),
        )
    )
    key_stats = (
        log.groupBy(window_start, "routing_key")
        .agg(record_count)
        .groupBy("start_ms")
        .agg(
            F.count("*").alias("routing_keys"),
            F.max("records").alias("top_key_records"),
        )
    )
    return volume_stats.join(key_stats, "start_ms").select(
        "start_ms",
        "events",
        F.col("bytes").alias("payload_bytes"),
        "routing_keys",
        (F.col("events") / (window_ms / SECOND_MS)).alias("mean_per_second"),
        F.col("peak.records").alias("peak_per_second"),
        F.col("peak.second_ms").alias("peak_ms"),
        (F.col("top_key_records") / F.col("events")).alias("top_key_share"),
    )
