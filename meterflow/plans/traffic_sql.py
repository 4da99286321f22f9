"""DuckDB SQL for the queries on demand and traffic."""

from meterflow.plans.shared_sql import (
    DROPOFF,
    DURATION_US,
    PICKUP,
    UNIQUE_TRIPS,
    geohash,
    grid_index,
    metres,
    tip_sums,
    usable,
)

_PICKUPS = f"(from {UNIQUE_TRIPS} where tpep_pickup_datetime is not null and {usable(*PICKUP)})"
_DROPOFFS = f"(from {UNIQUE_TRIPS} where tpep_dropoff_datetime is not null and {usable(*DROPOFF)})"

HOURLY_ACCRUED_REVENUE = f"""
with touched as (
    select *, {DURATION_US} as duration, unnest(generate_series(
        date_trunc('hour', tpep_pickup_datetime), tpep_dropoff_datetime, interval 1 hour))
        as hour_start
    from {UNIQUE_TRIPS} where {DURATION_US} >= 0),
shared as (
    select *, epoch_us(least(tpep_dropoff_datetime, hour_start + interval 1 hour))
            - epoch_us(greatest(tpep_pickup_datetime, hour_start)) as overlap,
        if(duration = 0, 1, overlap / duration) as share
    from touched)
select hour_start, count(*) as trips, sum(overlap) / 6e7 as occupied_minutes,
    {tip_sums("coalesce(tip_amount, 0) * share", "coalesce(total_amount, 0) * share")}
from shared where share > 0 group by 1
"""

HOURLY_TOP_PICKUP_CELLS = f"""
select day_no, hour_no,
    (row_number() over (partition by day_no, hour_no order by pickups desc, cell))::int as rank_no,
    cell, pickups, pickups / sum(pickups) over (partition by day_no, hour_no) as share
from (
    select isodow(tpep_pickup_datetime)::int as day_no, hour(tpep_pickup_datetime)::int as hour_no,
        {geohash(*PICKUP, 7)} as cell, count(*) as pickups
    from {_PICKUPS} group by 1, 2, 3)
qualify rank_no <= 10
"""

CELL_NET_FLOW = f"""
select cell, hour_start, count(*) filter (change < 0) as pickups,
    count(*) filter (change > 0) as dropoffs, sum(change)::bigint as net,
    (sum(sum(change)) over (partition by cell, hour_start::date order by hour_start))::bigint
        as day_balance
from (
    select {geohash(*PICKUP, 6)} as cell, date_trunc('hour', tpep_pickup_datetime) as hour_start,
        -1 as change
    from {_PICKUPS}
    union all
    select {geohash(*DROPOFF, 6)}, date_trunc('hour', tpep_dropoff_datetime), 1 from {_DROPOFFS})
group by 1, 2
"""

ORIGIN_DESTINATION_FLOWS = f"""
with rides as (
    select *, {geohash(*PICKUP, 6)} as origin_cell, {geohash(*DROPOFF, 6)} as destination_cell,
        {DURATION_US} // 1000000 as secs
    from {UNIQUE_TRIPS} where {usable(*PICKUP)} and {usable(*DROPOFF)} and secs > 0),
flows as (
    select origin_cell, destination_cell, count(*) as trips,
        list(secs order by secs)[(count(*) + 1) // 2] as median_seconds,
        list(secs order by secs)[(9 * count(*) + 9) // 10] as p90_seconds,
        {tip_sums("coalesce(tip_amount, 0)", "coalesce(total_amount, 0)")}
    from rides group by 1, 2)
select there.*, coalesce(back.trips, 0) as return_trips
from flows there left join flows back
    on back.origin_cell = there.destination_cell and back.destination_cell = there.origin_cell
"""

ACTIVE_TRIPS_TIMELINE = f"""
with ends as (
    select unnest([tpep_pickup_datetime, tpep_dropoff_datetime]) as instant,
        unnest([1, -1]) as change
    from {UNIQUE_TRIPS} where {DURATION_US} > 0),
levels as (
    select *, (sum(change) over (order by instant))::bigint as active
    from (from ends union all select date_trunc('minute', instant), 0 from ends))
select date_trunc('minute', instant) as minute_start, count(*) filter (change > 0) as started,
    count(*) filter (change < 0) as ended, max(active) as peak_active,
    arg_max(active, instant) as carried_over
from levels group by 1
"""

NEAREST_PRIOR_DROPOFF = f"""
with candidates as (
    select p.trip_key, d.trip_key as nearest_key,
        {metres(*(f"p.{name}" for name in PICKUP), *(f"d.{name}" for name in DROPOFF))} as metres,
        epoch_us(p.tpep_pickup_datetime) - epoch_us(d.tpep_dropoff_datetime) as idle_us
    from {_PICKUPS} p join {_DROPOFFS} d
        on d.tpep_dropoff_datetime <= p.tpep_pickup_datetime
        and d.tpep_dropoff_datetime >= p.tpep_pickup_datetime - interval 300 second),
nearest as (
    from candidates where metres <= 250 and nearest_key != trip_key
    qualify row_number() over (
        partition by trip_key order by round(metres, 3), idle_us, nearest_key) = 1)
select trip_key, nearest_key, metres, idle_us // 1000000 as idle_seconds
from {_PICKUPS} left join nearest using (trip_key)
"""

PICKUP_HOTSPOT_REGIONS = f"""
with recursive dense as (
    select {geohash(*PICKUP, 7)} as cell, {grid_index("pickup_longitude", 360, 18)} as x,
        {grid_index("pickup_latitude", 180, 17)} as y, count(*) as pickups
    from {UNIQUE_TRIPS} where {usable(*PICKUP)} group by 1, 2, 3
    qualify count(*) >= 2 and count(*) * 5000 >= sum(count(*)) over ()),
touching as (
    select a.cell, b.cell as beside
    from dense a join dense b on abs(a.x - b.x) <= 1 and abs(a.y - b.y) <= 1),
reached as (
    select cell as origin, cell from dense
    union
    select origin, beside from reached join touching using (cell))
select origin as cell, max(pickups) filter (cell = origin) as pickups, min(cell) as region_cell,
    count(*) as region_cells, sum(pickups)::bigint as region_pickups
from reached join dense using (cell) group by origin
"""
