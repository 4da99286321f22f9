"""DuckDB SQL for the queries on per-trip event sequences."""

from meterflow.plans.shared_sql import (
    BY_EVENT_TIME,
    GEO,
    TIMED_EVENTS,
    floor_to,
    geohash,
    metres,
    usable,
)

_MOVES = f"""(
    select *, {metres("earlier.lat", "earlier.lon", *GEO)} as moved
    from (
        select *, lag(geo) over trip as earlier, lag(event_seq) over trip as previous_seq,
            event_ms - lag(event_ms) over trip as pause_ms
        from {TIMED_EVENTS} where {usable(*GEO)} window trip as ({BY_EVENT_TIME}))
    where previous_seq is not null)"""

_LEGS = f"""(
    select *, event_ms - lag(event_ms) over trip as leg_ms,
        trip_distance - lag(trip_distance) over trip as leg_miles
    from {TIMED_EVENTS} where trip_distance is not null window trip as ({BY_EVENT_TIME}))"""


def _last_non_null(name: str) -> str:
    return f"last({name} order by event_ms, event_seq) filter ({name} is not null) as {name}"


def _select_decreases(name: str, fault_type: str) -> str:
    return f"""
    select event_seq, '{fault_type}', trip_id, lag(event_seq) over trip,
        lag({name}) over trip - {name} as fall
    from {TIMED_EVENTS} where {name} is not null window trip as ({BY_EVENT_TIME})
    qualify fall > 0"""


TRIP_SUMMARIES = f"""
select trip_id, count(*) as events, min(event_ms) as first_ms, max(event_ms) as last_ms,
    {", ".join(map(_last_non_null, ("trip_distance", "tip_amount", "total_amount")))},
    coalesce(sum(moved), 0) as path_metres,
    count(distinct event_type) filter (event_type in ('pickup', 'dropoff')) = 2 as is_complete
from {TIMED_EVENTS} left join (select event_seq, moved from {_MOVES}) using (event_seq)
group by 1
"""

TRIP_LIFECYCLE_AUDIT = f"""
with bounded as (
    select *, event_ms - lag(event_ms) over ({BY_EVENT_TIME}) as pause_ms,
        min(event_ms) filter (event_type = 'pickup') over (partition by trip_id) as start_ms,
        max(event_ms) filter (event_type = 'dropoff') over (partition by trip_id) as end_ms
    from {TIMED_EVENTS})
select trip_id, count(*) filter (event_type = 'pickup') as pickups,
    count(*) filter (event_type = 'dropoff') as dropoffs,
    count(*) filter (coalesce(event_type, '') not in ('pickup', 'route', 'dropoff'))
        as unknown_types,
    count(*) filter (event_ms < start_ms or event_ms > end_ms) as out_of_bounds,
    count(*) filter (pause_ms > 120000) as long_gaps
from bounded group by 1
having pickups != 1 or dropoffs != 1 or unknown_types > 0 or out_of_bounds > 0 or long_gaps > 0
"""

METER_FAULTS = f"""
select event_seq, 'position_jumped' as fault, trip_id, previous_seq, moved as magnitude
from {_MOVES} where moved > 100 + 50 * pause_ms / 1000
union all {_select_decreases("total_amount", "total_fell")}
union all {_select_decreases("tip_amount", "tip_fell")}
union all {_select_decreases("trip_distance", "distance_fell")}
"""

TRIP_STANDSTILLS = f"""
select trip_id, min(event_ms) as start_ms, max(event_ms) as end_ms, count(*) as events,
    trip_distance, last(total_amount order by event_ms, event_seq)
        - first(total_amount order by event_ms, event_seq) as charged
from (
    select *, count(*) filter (leg_miles != 0 or leg_ms > 300000) over ({BY_EVENT_TIME}) as halt_no
    from {_LEGS})
group by trip_id, halt_no, trip_distance having end_ms - start_ms >= 120000
"""

AVERAGE_SPEED_MAP = f"""
select {geohash(*GEO, 6)} as cell, hour(epoch_ms(event_ms - 18000000))::int as hour_no,
    count(*) as legs, sum(leg_miles) as miles, sum(leg_ms) / 60000 as minutes,
    sum(leg_miles) / sum(leg_ms) * 3600000 as mph
from {_LEGS}
where leg_ms between 1 and 300000 and leg_miles * 3600000 / leg_ms between 0 and 100
    and {usable(*GEO)}
group by 1, 2
"""

FLEET_SNAPSHOTS = f"""
with latest as (
    select *, {floor_to("(event_ms + 299999)", 300000)} as snapshot_ms from {TIMED_EVENTS}
    qualify row_number() over (
        partition by trip_id, snapshot_ms order by event_ms desc, event_seq desc) = 1)
select snapshot_ms, trip_id, event_seq, snapshot_ms - event_ms as age_ms,
    geo.lat as lat, geo.lon as lon, total_amount
from latest
where age_ms <= 180000 and not exists (
    from trip_events e
    where e.trip_id = latest.trip_id and e.event_type = 'dropoff' and e.event_ms <= snapshot_ms)
"""
