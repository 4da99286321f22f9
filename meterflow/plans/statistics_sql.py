"""DuckDB SQL for the queries on increments and tip statistics."""

from meterflow.plans.shared_sql import (
    GEO,
    TIMED_EVENTS,
    WINDOW_END,
    WINDOWS,
    with_max_prior_event_time,
    floor_to,
    geohash,
    increments,
    live_windows,
    tip_sums,
    usable,
    windows,
)


def _windows_where(condition: str) -> str:
    return windows(increments(f"(select * from {TIMED_EVENTS} where {condition})"))


TIP_PERCENT = f"select * from {WINDOWS}"
TIP_PERCENT_BACKFILL = TIP_PERCENT

TRIP_DELTAS = f"""
select event_seq, trip_id, event_ms, step_no, tip_delta, total_delta from {increments()}
"""

STATISTICS_RERUN_JOB = f"""
select * from (
    select window_end_ms, 100 * tip_sum / nullif(total_sum, 0) as tip_percent, 1 as run_no
    from {_windows_where("arrival_ms < 1704909600000")}
    union all
    select window_end_ms, tip_percent, 2 from {WINDOWS} where window_end_ms > 1704866400000)
qualify run_no = max(run_no) over (partition by window_end_ms)
"""

TIP_PERCENT_FILTERED = f"""
select 'over_ten_minutes' as variant, * from {_windows_where("trip_duration_minutes > 10")}
union all
select 'tipped_dropoffs', * from {_windows_where("event_type = 'dropoff' and tip_amount > 0")}
"""

TIP_PERCENT_BREAKDOWN = f"""
select {floor_to("event_ms", 3600000)} as hour_ms,
    ['both', 'vendor', 'payment', 'all'][grouping(vendor_id, payment_type) + 1] as breakdown,
    vendor_id, payment_type, count(distinct trip_id) as trips, {tip_sums()}
from {increments()} group by hour_ms, cube (vendor_id, payment_type)
"""

TIP_PERCENT_HEATMAP = f"""
select {geohash(*GEO, 6)} as cell, count(*) as events, count(distinct trip_id) as trips,
    {tip_sums()}
from {increments()} where {usable(*GEO)} group by 1
"""

TIP_PERCENT_ROLLUP = f"""
select width_ms, {floor_to("window_end_ms", "width_ms")} as bucket_ms, count(*) as windows,
    avg(tip_percent) as mean_percent, min(tip_percent) as min_percent,
    max(tip_percent) as max_percent,
    100 * round(sum(tip_sum), 6) / nullif(round(sum(total_sum), 6) - round(sum(tip_sum), 6), 0)
        as weighted_percent
from (select *, unnest([60000, 3600000, 86400000])::bigint as width_ms from {WINDOWS})
group by 1, 2
"""

TIP_PERCENT_ANOMALIES = f"""
select window_end_ms, tip_percent, count(*) over baseline as baseline_windows,
    avg(tip_percent) over baseline as baseline_mean,
    baseline_windows >= 10 and abs(tip_percent - baseline_mean)
        > greatest(1, 3 * stddev_samp(tip_percent) over baseline) as is_anomaly
from {WINDOWS} where total_sum > tip_sum
window baseline as (order by window_end_ms range between 3600000 preceding and 1 preceding)
"""

LATE_EVENTS = f"""
select event_seq, trip_id, event_ms, {WINDOW_END} as window_end_ms, newest_ms,
    tip_delta, total_delta
from {with_max_prior_event_time(TIMED_EVENTS, "event_seq")} where newest_ms >= window_end_ms + 1000
"""

LATENESS_TOLERANCE_CURVE = f"""
select tolerance_ms, count(trip_id) as late_events,
    count(trip_id) / nullif((select count(*) from {TIMED_EVENTS}), 0) as late_share,
    count(distinct {WINDOW_END}) as windows_affected, count(distinct trip_id) as trips_affected
from (select unnest([0, 1000, 5000, 15000, 60000, 600000, 3600000])::bigint as tolerance_ms)
left join {with_max_prior_event_time(TIMED_EVENTS, "event_seq")} on newest_ms - {WINDOW_END} >= tolerance_ms
group by 1
"""

LIVE_BACKFILL_RECONCILIATION = f"""
select window_end_ms, if(live.events is null, 'missing', 'different') as verdict,
    live.tip_sum as live_tip, live.total_sum as live_total,
    backfill.tip_sum as backfill_tip, backfill.total_sum as backfill_total
from {WINDOWS} backfill
left join {live_windows(TIMED_EVENTS, "event_seq")} live using (window_end_ms)
where live.events is null or abs(live.tip_sum - backfill.tip_sum) > 0.0001
    or abs(live.total_sum - backfill.total_sum) > 0.0001
"""
