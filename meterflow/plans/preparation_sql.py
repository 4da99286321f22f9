"""DuckDB SQL for the queries that transform trip records into events."""

from meterflow.plans.shared_sql import DURATION_US, UNIQUE_TRIPS, utc_ms
from meterflow.schemas import AMOUNTS, MEASURES, TRIP

_CUTOFF = "timestamp '2015-03-03 00:00:00'"
_TRIPS_WITH_UTC_TIMES = f"""(
    select *, {utc_ms("tpep_pickup_datetime")} as pickup_ms,
        {utc_ms("tpep_dropoff_datetime")} as dropoff_ms
    from {UNIQUE_TRIPS})"""


def _cast_csv_field(field: str, dtype: str) -> str:
    return {
        "string": field,
        "int": rf"if(regexp_full_match({field}, '\s*[+-]?\d+\s*'), try_cast({field} as int), null)",
        "double": f"if(isfinite(try_cast({field} as double)), try_cast({field} as double), null)",
        "timestamp_ntz": f"try_strptime({field}, '%Y-%m-%d %H:%M:%S')",
    }[dtype]


_CSV_FIELDS = {name: f"cells[{index}]" for index, name in enumerate(TRIP, start=1)}

TRIPS_CSV_LOAD = f"""
with split as (
    select file_name, line_no,
        [nullif(trim(cell, '"'), '')
            for cell in regexp_extract_all(line_text || ',', '("[^"]*"|[^,]*),', 1)] as cells
    from trip_csv_lines where line_no > 1 and line_text != ''),
typed as (
    select *, {", ".join(f"{_cast_csv_field(_CSV_FIELDS[name], dtype)} as {name}" for name, dtype in TRIP.items())}
    from split)
select * exclude (cells), len(cells) != 19
    or {" or ".join(f"({field} is not null and {name} is null)" for name, field in _CSV_FIELDS.items())}
    as malformed
from typed
"""

TRIP_COUNT = f"""
select count(*) filter (tpep_dropoff_datetime <= {_CUTOFF}) as kept,
    count(*) filter (tpep_dropoff_datetime > {_CUTOFF}) as after_cutoff,
    count(*) filter (tpep_dropoff_datetime is null) as no_dropoff
from {UNIQUE_TRIPS}
"""

TRIP_PREVIEW = f"""
select (row_number() over (order by tpep_pickup_datetime, trip_key))::int as row_no,
    trip_key, pickup_ms, dropoff_ms, passenger_count, trip_distance, total_amount
from {_TRIPS_WITH_UTC_TIMES}
where tpep_pickup_datetime is not null and tpep_dropoff_datetime <= {_CUTOFF}
qualify row_no <= 5
"""

TRIP_TIMES_UTC = f"""
select trip_key, pickup_ms, dropoff_ms,
    epoch_ms(timezone('America/New_York', date_trunc('second', tpep_pickup_datetime)))
        as zoned_pickup_ms,
    epoch_ms(timezone('America/New_York', date_trunc('second', tpep_dropoff_datetime)))
        as zoned_dropoff_ms,
    coalesce(pickup_ms != zoned_pickup_ms or dropoff_ms != zoned_dropoff_ms, false) as differs
from {_TRIPS_WITH_UTC_TIMES}
"""

TRIP_MINUTE_EVENTS = f"""
with timed as (select * from {_TRIPS_WITH_UTC_TIMES} where pickup_ms is not null and dropoff_ms is not null),
routes as (select *, unnest(range(pickup_ms + 60000, dropoff_ms, 60000)) as event_ms from timed),
steps as (
    select *, pickup_ms as event_ms, 'pickup' as event_type, 0::double as trip_fraction,
        pickup_latitude as lat, pickup_longitude as lon
    from timed
    union all
    select *, 'route', (event_ms - pickup_ms) / (dropoff_ms - pickup_ms) as share,
        pickup_latitude + (dropoff_latitude - pickup_latitude) * share,
        pickup_longitude + (dropoff_longitude - pickup_longitude) * share
    from routes
    union all
    select *, dropoff_ms, 'dropoff', 1, dropoff_latitude, dropoff_longitude from timed)
select trip_key, (row_number() over (partition by trip_key order by trip_fraction) - 1)::int as seq,
    event_type, event_ms, trip_fraction, (event_ms - pickup_ms) / 60000 as trip_duration_minutes,
    lat, lon,
    {", ".join(f"if(event_type = 'pickup', 0, {m} * trip_fraction) as {m}" for m in MEASURES)}
from steps
"""

TRIP_QUALITY_REPORT = f"""
select tpep_pickup_datetime::date as pickup_date, vendor_id, count(*) as trips,
    sum(loads - 1)::bigint as reloaded_rows,
    count(*) filter ({" or ".join(f"{name} is null" for name in TRIP)}) as with_nulls,
    count(*) filter ({DURATION_US} <= 0 or {DURATION_US} > 21600000000) as bad_duration,
    count(*) filter (abs(pickup_latitude) > 90 or abs(dropoff_latitude) > 90
        or abs(pickup_longitude) > 180 or abs(dropoff_longitude) > 180
        or (pickup_latitude = 0 and pickup_longitude = 0)
        or (dropoff_latitude = 0 and dropoff_longitude = 0)) as bad_position,
    count(*) filter (total_amount < 0) as negative_total,
    count(*) filter (abs(total_amount - ({" + ".join(AMOUNTS[:-1])})) > 0.005) as total_mismatch,
    count(*) filter (store_and_fwd_flag not in ('Y', 'N')) as bad_flag
from (select *, count(*) as loads from trips group by all)
group by 1, 2
"""

REFUND_MATCHING = f"""
with rides as (
    select trip_key, total_amount, dense_rank() over (
        order by vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, pickup_latitude,
            pickup_longitude, dropoff_latitude, dropoff_longitude, abs(total_amount)) as ride
    from {UNIQUE_TRIPS}),
turns as (
    select *, row_number() over (partition by ride, sign(total_amount) order by trip_key) as turn,
        max(total_amount) over (partition by ride) > 0 as was_charged
    from rides)
select refund.trip_key as refund_key, charge.trip_key as charge_key,
    -refund.total_amount as refunded,
    case when charge.trip_key is not null then 'matched'
        when refund.was_charged then 'excess' else 'orphan' end as outcome
from (from turns where total_amount < 0) refund
left join (from turns where total_amount > 0) charge using (ride, turn)
"""
