"""DuckDB reference SQL for the output tables of the streaming jobs."""

from meterflow.plans.shared_sql import (
    GEO,
    TIMED_EVENTS,
    floor_to,
    geohash,
    increments,
    on_globe,
    tariff,
    tip_sums,
)

_ARRIVAL_ORDER = "arrival_ms, event_seq"
_EVENTS_WITH_TRIP_ID = "(select * from trip_events where trip_id is not null)"
_EVENTS_WITHIN_SKEW = (
    f"(select * from {TIMED_EVENTS} where abs(event_ms - arrival_ms) <= 600000)"
)

STREAM_TRIP_DELTAS = f"""
select event_seq, trip_id, event_ms, tip_delta, total_delta
from {increments(_EVENTS_WITH_TRIP_ID, "event_seq")}
"""

STREAM_DELTAS_IDLE_EXPIRY = f"""
select event_seq, trip_id,
    coalesce(arrival_ms - lag(arrival_ms) over (partition by trip_id order by {_ARRIVAL_ORDER}) > 1800000,
        true) as from_zero,
    if(from_zero, coalesce(tip_amount, 0), tip_delta) as tip_delta,
    if(from_zero, coalesce(total_amount, 0), total_delta) as total_delta
from {increments(_EVENTS_WITH_TRIP_ID, _ARRIVAL_ORDER)}
"""

STREAM_SLIDING_TIP_PERCENT = f"""
select {floor_to("event_ms", 60000)} + 60000 * ahead as window_end_ms, vendor_id,
    count(*) as events, {tip_sums()}
from (select *, unnest(range(1, 6)) as ahead from {increments(_EVENTS_WITHIN_SKEW, _ARRIVAL_ORDER)}) group by 1, 2
"""

STREAM_DEDUP_EVENTS = f"""
select event_seq, arrival_ms, trip_id, event_type, event_ms, total_amount from {_EVENTS_WITHIN_SKEW}
qualify row_number() over (
    partition by trip_id, event_type, event_ms, total_amount order by {_ARRIVAL_ORDER}) = 1
"""

STREAM_COMPLETED_TRIPS = f"""
with firsts as (
    from {TIMED_EVENTS} where abs(event_ms - arrival_ms) <= 3600000
    qualify row_number() over (partition by trip_id, event_type order by {_ARRIVAL_ORDER}) = 1)
select trip_id, p.event_ms as pickup_ms, d.event_ms as dropoff_ms,
    p.geo.lat as pickup_lat, p.geo.lon as pickup_lon,
    d.geo.lat as dropoff_lat, d.geo.lon as dropoff_lon, d.tip_amount, d.total_amount
from firsts p join firsts d using (trip_id)
where p.event_type = 'pickup' and d.event_type = 'dropoff'
    and d.event_ms - p.event_ms between 0 and 21600000
"""

STREAM_TRIP_STATE_UPSERT = f"""
select trip_id, event_seq, event_ms, event_type, geo.lat as lat, geo.lon as lon,
    tip_amount, total_amount, count(*) over trip as events,
    count(*) filter (event_type = 'dropoff') over trip > 0 as finished
from {TIMED_EVENTS} window trip as (partition by trip_id)
qualify row_number() over (partition by trip_id order by event_ms desc, event_seq desc) = 1
"""

STREAM_LIVE_HEATMAP = f"""
select {floor_to("event_ms", 900000)} + 900000 as window_end_ms, {geohash(*GEO, 7)} as cell,
    count(*) as events, count(*) filter (event_type = 'pickup') as pickups,
    count(*) filter (event_type = 'dropoff') as dropoffs, avg(geo.lat) as lat, avg(geo.lon) as lon
from trip_events where abs(event_ms - arrival_ms) <= 600000 and {on_globe(*GEO)} group by 1, 2
"""

STREAM_FARE_SCORING = f"""
select event_seq, trip_id, fare_amount,
    base_fare + per_mile * trip_distance + per_minute * trip_duration_minutes as expected_fare,
    fare_amount > 1.25 * expected_fare + 2 as overcharged
from trip_events left join {tariff("rate_code", 3)} on fitted = rate_code
where event_type = 'dropoff' and rate_code = 1 and trip_distance is not null
    and trip_duration_minutes is not null and fare_amount is not null
"""

STREAM_SILENT_TRIPS = f"""
select event_seq, trip_id, arrival_ms as last_heard_ms, arrival_ms + 300000 as alert_ms,
    geo.lat as lat, geo.lon as lon
from {_EVENTS_WITH_TRIP_ID} window trip as (partition by trip_id order by {_ARRIVAL_ORDER})
qualify count(*) filter (event_type = 'dropoff') over trip = 0
    and coalesce(lead(arrival_ms) over trip, (select max(arrival_ms) from trip_events)) > alert_ms
"""

STREAM_SENDER_SESSIONS = f"""
with pauses as (
    select *,
        arrival_ms - lag(arrival_ms) over (partition by remote_addr order by {_ARRIVAL_ORDER}) as pause
    from trip_events where remote_addr is not null),
numbered as (
    select *, count(*) filter (pause > 300000) over (
        partition by remote_addr order by {_ARRIVAL_ORDER}) as session_no
    from pauses)
select remote_addr, min(arrival_ms) as start_ms, max(arrival_ms) as end_ms, count(*) as events,
    count(*) filter (event_type = 'dropoff') as dropoffs, max(arrival_ms - event_ms) as max_lag_ms
from numbered group by remote_addr, session_no
"""
