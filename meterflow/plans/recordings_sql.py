"""DuckDB SQL for the queries on recordings."""

from meterflow.plans.shared_sql import PRECEDING_ROWS

_START_MS = 1704866400000
_REPLAY_ORDER = "partition by folder order by file_name, line_no"

_LINES = """(
    select *, if(json_type(record, '$.timestamp') in ('BIGINT', 'UBIGINT'),
        try_cast(record ->> '$.timestamp' as bigint), null) as event_ms
    from (select *, try_cast(line_text as json) as record from recorded_lines))"""
_EVENTS = f"(select * from {_LINES} where event_ms is not null)"


def _extract_string(name: str) -> str:
    return f"if(json_type(record, '$.{name}') = 'VARCHAR', record ->> '$.{name}', null) as {name}"


def _extract_number(name: str) -> str:
    is_number = f"json_type(record, '$.{name}') in ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"if({is_number}, try_cast(record ->> '$.{name}' as double), null) as {name}"


def _build_rebase_query(offset_expr: str, *columns: str) -> str:
    return f"""
    with recorded as (select *, first(event_ms) over ({_REPLAY_ORDER}) as first_ms from {_EVENTS}),
    shifted as (select *, event_ms + {offset_expr} as new_ms from recorded)
    select folder, file_name, line_no, event_ms as original_ms, new_ms as event_ms,
        {", ".join(columns)}
    from shifted qualify max(new_ms) over ({_REPLAY_ORDER}) >= {_START_MS}
    """


REBASE_JOB = _build_rebase_query(
    f"({_START_MS} // 86400000 - first_ms // 86400000 - 1) * 86400000",
    *map(_extract_string, ("event_type", "trip_id")),
    *map(_extract_number, ("lat", "lon", "total_amount")),
)

REBASE_WEEKLY = _build_rebase_query(
    f"(({_START_MS} // 86400000 + 3) // 7 - (first_ms // 86400000 + 3) // 7 - 1) * 604800000"
    " + 1800000",
    _extract_string("trip_id"),
)

REBASE_FIRST_EVENT = _build_rebase_query(
    f"{_START_MS} - first_ms", _extract_string("trip_id")
)

VALIDATE_RECORDINGS_JOB = f"""
select folder, file_name, line_no, 'out_of_order' as problem, event_ms,
    lag(event_ms) over ({_REPLAY_ORDER}) as previous_ms,
    lag(file_name) over ({_REPLAY_ORDER}) != file_name as crosses_files
from {_EVENTS} qualify event_ms < previous_ms
union all
select folder, file_name, line_no, 'unreadable', null, null, null
from {_LINES} where event_ms is null
"""

FIRST_N_EVENTS = f"""
select folder, row_number() over ({_REPLAY_ORDER}) as event_no,
    file_name, line_no, event_ms, line_text
from {_EVENTS} qualify event_no <= 1000
"""

FILE_MANIFEST = f"""
with files as (
    select folder, file_name,
        (row_number() over (partition by folder order by file_name) - 1)::int as file_index,
        count(*) as line_count, count(event_ms) as events, arg_min(event_ms, line_no) as first_ms,
        min(event_ms) as min_ms, max(event_ms) as max_ms
    from {_LINES} group by 1, 2),
beyond as (
    select folder, min(file_index) filter (first_ms > 1425276000000) as first_beyond,
        max(file_index) as last_index
    from files group by 1)
select files.*,
    coalesce(first_ms >= last_value(first_ms ignore nulls) over (
        partition by folder order by file_name {PRECEDING_ROWS}), true) as in_order,
    file_index = case when first_beyond is null then last_index
        when first_beyond = 0 then 0 else first_beyond - 1 end as is_start
from files join beyond using (folder)
"""

MERGE_RECORDINGS = f"""
select row_number() over (order by event_ms, folder, file_name, line_no) as event_no,
    event_ms, folder, file_name, line_no, line_text
from {_EVENTS}
"""
