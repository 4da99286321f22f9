"""DuckDB reference SQL for the gateway request queries."""

from meterflow.plans.log_sql import select_valid_readings
from meterflow.plans.shared_sql import WINDOW_END, with_max_prior_event_time

_PARSED_BODIES = "(select *, try_cast(body as json) as parsed from gateway_requests)"
_ELEMENTS = f"""(
    select request_id, received_ms, remote_addr, unnest(listed) as element,
        (generate_subscripts(listed, 1) - 1)::int as element_no
    from (
        select *, case json_type(parsed) when 'OBJECT' then [parsed]
            when 'ARRAY' then json_extract(parsed, '$[*]') end as listed
        from {_PARSED_BODIES}))"""

INGEST_REJECTS = rf"""
select request_id, -1 as element_no, remote_addr,
    case when regexp_full_match(coalesce(body, ''), '[ \t\r\n]*') then 'empty'
        when parsed is null then 'malformed' else 'scalar' end as reason
from {_PARSED_BODIES} where parsed is null or json_type(parsed) not in ('OBJECT', 'ARRAY')
union all
select request_id, element_no, remote_addr, 'not_object'
from {_ELEMENTS} where json_type(element) is distinct from 'OBJECT'
"""

ROUTE_BY_SENDER = f"""
select request_id, element_no, to_json(remote_addr)::varchar as routing_key,
    row_number() over (partition by remote_addr order by received_ms, request_id, element_no)
        as key_seq,
    list_contains(json_keys(element), 'remote_addr') as replaced
from {_ELEMENTS} where json_type(element) = 'OBJECT'
"""

REQUEST_RETRIES = """
with pauses as (
    select *, received_ms - lag(received_ms) over (
        partition by remote_addr, body order by received_ms, request_id) as pause
    from gateway_requests where body is not null),
chains as (
    select *, count(*) filter (pause > 300000) over (
        partition by remote_addr, body order by received_ms, request_id) as chain_no
    from pauses)
select request_id, remote_addr, first(request_id) over chained as first_request_id,
    row_number() over chained as attempt, received_ms - first(received_ms) over chained as delay_ms
from chains
window chained as (partition by remote_addr, body, chain_no order by received_ms, request_id)
qualify attempt > 1
"""

DELIVERY_AUDIT_JOB = f"""
with logged as materialized (
    select row_number() over (order by received_ms, request_id, element_no) as log_offset,
        remote_addr, element as record
    from {_ELEMENTS} where json_type(element) = 'OBJECT'),
accepted as (
    select log_offset, total_delta,
        case when newest_ms >= {WINDOW_END} + 1000 then 'late'
            when max(event_ms) over () >= {WINDOW_END} + 1000 then 'counted'
            else 'pending' end as fate
    from {with_max_prior_event_time(select_valid_readings("logged"), "log_offset")}),
entries as (
    select remote_addr, coalesce(fate, 'quarantined') as fate, total_delta
    from logged left join accepted using (log_offset)
    union all select remote_addr, 'posted', 0 from gateway_requests
    union all select remote_addr, 'rejected', 0 from ({INGEST_REJECTS}))
select remote_addr, count(*) filter (fate = 'posted') as requests,
    count(*) filter (fate = 'rejected') as rejected,
    count(*) filter (fate not in ('posted', 'rejected')) as archived,
    count(*) filter (fate = 'quarantined') as quarantined, count(*) filter (fate = 'late') as late,
    count(*) filter (fate = 'counted') as counted, count(*) filter (fate = 'pending') as pending,
    round(sum(if(fate = 'counted', total_delta, 0)), 6) as counted_total,
    round(sum(if(fate = 'late', total_delta, 0)), 6) as late_total
from entries group by 1
"""
