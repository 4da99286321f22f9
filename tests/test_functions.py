import math
import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from meterflow.functions import geo, time
from meterflow.functions.json import get_field, json_integer, json_type, with_json
from meterflow.functions.money import tip_metrics
from tests.support import T0, reference_geohash, collect_dicts


def evaluate_columns(spark, *columns):
    aliased = (column.alias(f"c{index}") for index, column in enumerate(columns))
    return list(collect_dicts(spark.range(1).select(*aliased))[0].values())


def make_point(lat, lon):
    return geo.point(F.lit(lat).cast("double"), F.lit(lon).cast("double"))


def test_geohash_matches_known_values(spark):
    cases = {
        (40.758, -73.9855): "dr5ru7v",
        (40.6413, -73.7781): "dr5x1ns",
        (57.64911, 10.40744): "u4pruyd",
        (0, 0): "s000000",
        (90, 180): "zzzzzzz",
        (-90, -180): "0000000",
        (None, 3): None,
    }
    assert evaluate_columns(
        spark, *(geo.geohash(make_point(*point), 7) for point in cases)
    ) == list(cases.values())


def test_geohash_matches_reference_at_and_near_cell_boundaries(spark):
    rng = random.Random(1)
    points = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(300)]
    for bits in range(1, 31):
        lat, lon = (
            span * (rng.randrange(1, 2**bits) / 2**bits - 0.5) for span in (180, 360)
        )
        points.append((lat, lon))
        points += [
            (math.nextafter(lat, toward), math.nextafter(lon, toward))
            for toward in (-999, 999)
        ]
    rows = [(lat, lon, length) for lat, lon in points for length in range(1, 13)]
    cell = geo.parent_cell(geo.cell_id(geo.point("lat", "lon")), F.col("length"))
    geohash_df = spark.createDataFrame(
        rows, "lat double, lon double, length int"
    ).withColumn("name", geo.cell_to_geohash(cell, F.col("length")))
    for lat, lon, length, geohash in geohash_df.collect():
        assert geohash == reference_geohash(lat, lon, length)


def test_distances(spark):
    metres_per_degree = math.pi * geo.EARTH_RADIUS_METRES / 180
    actual = evaluate_columns(
        spark,
        geo.distance_metres(make_point(0, 179.5), make_point(0, -179.5)),
        geo.distance_metres(make_point(8, 10), make_point(-8, -170)),
        geo.distance_metres(make_point(5, 5), make_point(5, 5)),
        geo.distance_metres(make_point(None, 5), make_point(5, 5)),
    )
    assert actual == [
        pytest.approx(metres_per_degree),
        pytest.approx(180 * metres_per_degree),
        0,
        None,
    ]


def test_local_times_ignore_session_time_zone(spark):
    dst_gap_time = time.local_time_literal("2015-03-08 02:30:00.9")
    assert evaluate_columns(
        spark,
        time.local_to_epoch_ms(
            time.local_time_literal("2015-03-01 00:00:00"), "-05:00"
        ),
        time.format_utc(time.local_to_epoch_ms(dst_gap_time, "UTC") + 999),
        time.hour_start(dst_gap_time).cast("string"),
        time.from_micros(time.to_micros(dst_gap_time)).cast("string"),
    ) == [T0, "2015-03-08 02:30:00", "2015-03-08 02:00:00", "2015-03-08 02:30:00.9"]


def test_time_zone_conversion_handles_dst_gap_and_overlap(spark):
    converted = (
        time.format_utc(
            time.local_to_epoch_ms(time.local_time_literal(text), "America/New_York")
        )
        for text in ("2015-03-08 02:30:00", "2015-11-01 01:30:00")
    )
    assert evaluate_columns(spark, *converted) == [
        "2015-03-08 07:30:00",
        "2015-11-01 05:30:00",
    ]


def test_time_buckets_handle_pre_epoch_timestamps(spark):
    window_ends = (
        time.window_end(F.lit(ms), 15_000) for ms in (-15_001, -1, 0, 14_999, 15_000)
    )
    assert evaluate_columns(spark, *window_ends) == [-15_000, 0, 15_000, 15_000, 30_000]
    dates = (time.utc_date(F.lit(ms)) for ms in (-1, 2**63 - 1))
    assert evaluate_columns(spark, *dates) == [date(1969, 12, 31), None]


def test_tip_percent_is_null_when_denominator_is_near_zero(spark):
    assert evaluate_columns(spark, *tip_metrics(F.lit(0.1) + 0.2, F.lit(0.3))) == [
        0.3,
        0.3,
        None,
    ]
    assert evaluate_columns(spark, *tip_metrics(F.lit(1.0), F.lit(11.0))) == [1, 11, 10]


def test_json_must_be_exactly_one_value(spark):
    # The malformed JSON strings are synthetic.
    malformed = ['{"a":1} x', "{}{}", "{}]", "1,2", "1] [2"]
    malformed += ["", "[1,]", "{'a':1}", "NaN", '"open', None]
    cases = {' {"a":1}\n': "object", "[]": "array", '"s"': "string", "1e3": "number"}
    cases |= {"null": "null", "true": "boolean", **dict.fromkeys(malformed)}
    parsed_df = with_json(
        spark.createDataFrame([(text,) for text in cases], "t string"), "v", "t"
    )
    assert dict(parsed_df.select("t", json_type("v")).collect()) == cases


def test_json_integer_accepts_only_in_range_integer_literals(spark):
    cases = {
        "7": 7,
        "7.0": None,
        "7e0": None,
        '"7"': None,
        "9" * 20: None,
        '1,"a":2': 2,
    }
    rows = [(case, f'{{"a":{case}}}') for case in cases]
    input_df = spark.createDataFrame(rows, "case string, t string")
    actual_df = with_json(input_df, "v", "t").select(
        "case", json_integer(get_field("v", "a"))
    )
    assert dict(actual_df.collect()) == cases
