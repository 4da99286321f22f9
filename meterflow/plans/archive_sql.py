"""DuckDB reference SQL for the queries on the archive of decoded events."""

from meterflow.plans.shared_sql import GEO, geohash, on_globe
from meterflow.schemas import CAPTURES

_DELIVERY_COLUMNS = ("event_seq", "arrival_ms", "remote_addr")
_CONTENT_COLUMNS = [
    name for name in CAPTURES["trip_events"] if name not in _DELIVERY_COLUMNS
]

SERVING_TABLE_RESET = """
select was_reset, event_type, count(*) as events,
    count(*) filter (passenger_count between -128 and 127) as with_passengers,
    min(event_seq) as first_seq, max(event_seq) as last_seq
from (
    select false as was_reset, * from trip_events
    union all
    select true, * from trip_events where arrival_ms >= 1704866400000)
group by 1, 2
"""

ARCHIVE_COMPACTION = f"""
select min(event_seq) as event_seq, arg_min(arrival_ms, event_seq) as arrival_ms,
    trip_id, event_type, event_ms, total_amount, epoch_ms(event_ms)::date as event_date,
    count(*) as copies, max(arrival_ms) as last_arrival_ms
from trip_events group by {", ".join(_CONTENT_COLUMNS)}
"""

ARCHIVE_RETENTION_JOB = f"""
select epoch_ms(event_ms)::date as event_date, event_type,
    if(geo is null, null, {geohash(*GEO, 7)}) as cell,
    coalesce(event_ms < 1704844800000, false) as expired,
    count(*) as events, avg(geo.lat) as lat, avg(geo.lon) as lon
from (select event_ms, event_type, if({on_globe(*GEO)}, geo, null) as geo from trip_events)
group by 1, 2, 3, 4
"""
