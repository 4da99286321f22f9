"""DuckDB reference SQL for the dashboard and saved view queries."""

from meterflow.plans import log_sql
from meterflow.plans.shared_sql import GEO, WINDOWS, floor_to, geohash, on_globe

_TIME_RANGE_FILTER = "between 1704844800000 and 1704931199999"
_GEOHASHED_EVENTS = (
    f"(select *, {geohash(*GEO, 12)} as finest from trip_events where {on_globe(*GEO)})"
)
_CENTROID = "avg(geo.lat) as lat, avg(geo.lon) as lon"
_MATCHES_VIEW = """
    e.event_ms between coalesce(v.from_ms, e.event_ms) and coalesce(v.to_ms, e.event_ms)
    and (v.event_type is null or v.event_type = e.event_type)"""

OVERVIEW_DASHBOARD_JOB = f"""
select 'heatmap' as panel, left(finest, 7) as bucket_key, count(*)::double as metric, {_CENTROID}
from {_GEOHASHED_EVENTS} where event_ms {_TIME_RANGE_FILTER} group by 2
union all (
    select 'counts', event_type, count(*), null, null
    from trip_events where event_ms {_TIME_RANGE_FILTER} and event_type is not null
    group by 2 order by 2 limit 5)
union all
select 'tips', {floor_to("window_end_ms", 900000)}::varchar, avg(tip_percent), null, null
from {WINDOWS} where window_end_ms {_TIME_RANGE_FILTER} and tip_percent is not null group by 2
"""

ARCHIVE_DASHBOARD_JOB = f"""
with shown as materialized (from ({log_sql.RAW_ARCHIVE_JOB}) where event_ms {_TIME_RANGE_FILTER}),
mapped as (
    select unnest(if(event_type in ('pickup', 'dropoff'), ['heatmap', event_type], ['heatmap']))
        as panel, {geohash("lat", "lon", 7)} as bucket_key, lat, lon
    from shown where {on_globe("lat", "lon")})
select panel, bucket_key, count(*)::double as metric, avg(lat) as lat, avg(lon) as lon
from mapped group by 1, 2
union all (
    select 'counts', event_type, count(*), null, null
    from shown where event_type is not null group by 2 order by 2 limit 5)
union all
select 'tips', {floor_to("window_end_ms", 900000)}::varchar, avg(tip_percent), null, null
from ({log_sql.STATISTICS_JOB}) where window_end_ms {_TIME_RANGE_FILTER} and tip_percent is not null group by 2
"""

ARCHIVE_LATEST_EVENTS = f"""
select (row_number() over (order by event_ms desc, log_offset desc))::int as row_no,
    log_offset, event_ms, event_type, trip_id, lat, lon, document
from ({log_sql.RAW_ARCHIVE_JOB}) where event_ms is not null qualify row_no <= 500
"""

PICKUP_DROPOFF_DASHBOARD_JOB = f"""
select event_type, left(finest, 7) as cell, count(*) as events, {_CENTROID}
from {_GEOHASHED_EVENTS} where event_ms {_TIME_RANGE_FILTER} and event_type in ('pickup', 'dropoff') group by 1, 2
"""

_HEATMAP = f"select left(finest, 7) as cell, count(*) as events, {_CENTROID} from {_GEOHASHED_EVENTS}"

GEO_HEATMAP = f"{_HEATMAP} group by 1"
PICKUP_HEATMAP = (
    f"{_HEATMAP} where event_ms is not null and event_type = 'pickup' group by 1"
)
DROPOFF_HEATMAP = (
    f"{_HEATMAP} where event_ms is not null and event_type = 'dropoff' group by 1"
)

TIP_PERCENT_SERIES = f"""
select {floor_to("window_end_ms", 900000)} as bucket_ms, 900000::bigint as width_ms,
    count(*) as windows, avg(tip_percent) as mean_percent
from {WINDOWS} where window_end_ms {_TIME_RANGE_FILTER} and tip_percent is not null group by 1
"""

EVENT_COUNTS = """
select event_type, count(*) as events from trip_events where event_type is not null
group by 1 order by 1 limit 5
"""

HEATMAP_PYRAMID = f"""
select left(finest, cell_length) as cell, cell_length, count(*) as events,
    count(distinct trip_id) as trips, {_CENTROID}
from (select *, unnest(range(1, 8))::int as cell_length from {_GEOHASHED_EVENTS}) group by 1, 2
"""

RECENT_EVENTS = """
select (row_number() over (order by event_ms desc, event_seq desc))::int as row_no,
    event_seq, event_ms, event_type, trip_id, geo.lat as lat, geo.lon as lon
from trip_events where event_ms is not null qualify row_no <= 500
"""

VIEW_EVENT_COUNTS = f"""
select view_id, e.event_type,
    (row_number() over (partition by view_id order by e.event_type))::int as row_no,
    count(*) as events
from trip_events e join dashboard_views v on {_MATCHES_VIEW}
where e.event_type is not null group by 1, 2 qualify row_no <= 5
"""

VIEW_HEATMAPS = f"""
select view_id, left(finest, if(cell_length between 1 and 12, cell_length, 7)) as cell,
    count(*) as events, {_CENTROID}
from {_GEOHASHED_EVENTS} e join dashboard_views v on {_MATCHES_VIEW}
where not coalesce(geo.lat < viewport.south or geo.lat > viewport.north
    or geo.lon < viewport.west or geo.lon > viewport.east, false)
group by 1, 2
"""

VIEW_TIP_SERIES = f"""
with shown as (select * from {WINDOWS} where tip_percent is not null),
ranges as (
    select view_id, coalesce(from_ms, (select min(window_end_ms) from shown)) as low,
        coalesce(to_ms, (select max(window_end_ms) from shown)) as high
    from dashboard_views),
sized as (
    select *, 1000 * coalesce(list_min([
        step for step in [15, 60, 300, 900, 1800, 3600, 10800, 43200]::bigint[]
        if step * 100000 >= high - low]), 86400) as width_ms
    from ranges)
select view_id, {floor_to("window_end_ms", "width_ms")} as bucket_ms, width_ms, count(*) as windows,
    avg(tip_percent) as mean_percent
from shown join sized on window_end_ms between low and high group by 1, 2, 3
"""
