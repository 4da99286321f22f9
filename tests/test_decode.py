from meterflow.operators.log_health import profile_fields, find_misrouted_trips
from tests.support import create_capture_df, log, collect_sorted_tuples

# The malformed payloads in this file are synthetic.
INVALID_UTF8_PAYLOAD = b'{"trip_id":"S\xfcd","total_amount":2}'


def test_field_profile_counts_empty_objects_and_keeps_last_duplicate_key(spark):
    profile_df = profile_fields(
        log(
            spark, [{}, b'{"trip_id":1,"trip_\\u0069d":"1"}', INVALID_UTF8_PAYLOAD, [1]]
        )
    )
    assert collect_sorted_tuples(profile_df) == [
        ("trip_id", "string", 1, 0.5, 2, 2, True)
    ]


def test_routing_keys_are_compared_after_unescaping(spark):
    keys = ['"7"', '"\\u0037"', "7", '"7', '"7 "']
    rows = [
        {"log_offset": offset, "routing_key": key, "payload": b'{"trip_id":"7"}'}
        for offset, key in enumerate(keys)
    ]
    assert collect_sorted_tuples(
        find_misrouted_trips(create_capture_df(spark, "event_log", rows))
    ) == [("7", 5, 3, 5, 2)]
