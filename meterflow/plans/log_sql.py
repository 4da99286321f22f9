"""DuckDB reference SQL for the event log queries."""

from collections.abc import Iterable

from meterflow.plans.shared_sql import floor_to, live_windows
from meterflow.schemas import ARCHIVED_FIELDS, EVENT, json_name

_COORDINATES = ("lat", "lon")

_RECORDS = """(
    from (select *, try_cast(try(decode(payload)) as json) as record from event_log)
    where json_type(record) = 'OBJECT')"""


def _text(name: str) -> str:
    return f"(record ->> '$.{'location.' if name in _COORDINATES else ''}{json_name(name)}')"


def _cast_field(name: str, dtype: str) -> str:
    if dtype == "string":
        return _text(name)
    as_double = f"try_cast({_text(name)} as double)"
    return f"try_cast({as_double if dtype in ('double', 'float') else f'trunc({as_double})'} as {dtype})"


def _field_with_default(name: str) -> str:
    value = _cast_field(name, EVENT[name])
    if name in _COORDINATES:
        return f"if((record ->> '$.location') is null, null, coalesce({value}, 0))"
    return value if EVENT[name] == "string" else f"coalesce({value}, 0)"


def _decode_records(field_names: Iterable[str], records: str = _RECORDS) -> str:
    cast_checks = (
        f"({_text(n)} is null or {_cast_field(n, EVENT[n])} is not null)"
        for n in field_names
    )
    return f"""
    select log_offset, {", ".join(f"{_field_with_default(name)} as {name}" for name in field_names)}
    from {records} where {" and ".join(cast_checks)}
    """


def select_valid_readings(records: str) -> str:
    """Build a subquery that selects the readings accepted by the statistics job.

    ``records`` must have a ``log_offset`` column and a ``record`` column holding a JSON object.
    """
    field_names = ("trip_id", "event_ms", "tip_amount", "total_amount")
    return f"(from ({_decode_records(field_names, records)}) where trip_id is not null)"


TYPED_EVENT_DECODE = _decode_records(EVENT)

_READINGS = select_valid_readings(_RECORDS)

STATISTICS_JOB = f"""
select * from {live_windows(_READINGS, "log_offset")}
where window_end_ms + 1000 <= (select max(event_ms) from {_READINGS})
"""

# Matches one hex-encoded UTF-8 character, falling back to a single byte.
_UTF8_HEX_PATTERN = "[0-7].|[CD].[89AB].|E.(?:[89AB].){2}|F[0-4](?:[89AB].){3}|.."

RAW_ARCHIVE_JOB = f"""
with documents as (
    select log_offset, coalesce(try(decode(payload)), array_to_string(
        [if(len(code) = 2 and code >= '80', chr(65533), decode(unhex(code)))
            for code in regexp_extract_all(hex(payload), '{_UTF8_HEX_PATTERN}')], '')) as document
    from event_log)
select log_offset, document,
    {", ".join(f"{_cast_field(name, dtype)} as {name}" for name, dtype in ARCHIVED_FIELDS.items())},
    epoch_ms(event_ms)::date as event_date
from (select *, try_cast(document as json) as record from documents)
"""

PAYLOAD_FIELD_PROFILE = f"""
with members as (
    select log_offset, unnest(json_keys(record)) as field_name,
        unnest(json_type(record, '$.*')) as kind
    from {_RECORDS})
select field_name,
    case when kind = 'VARCHAR' then 'string'
        when kind in ('BIGINT', 'UBIGINT', 'DOUBLE') then 'number'
        else lower(kind) end as json_type,
    count(*) as payloads, count(*) / (select count(*) from {_RECORDS}) as share,
    min(log_offset) as first_offset, max(log_offset) as last_offset,
    field_name in ('event_type', 'location', 'original_timestamp', 'passenger_count', 'remote_addr',
        'timestamp', 'total_amount', 'trip_distance', 'trip_duration_minutes', 'trip_fraction',
        'trip_id') as declared
from members group by 1, 2
"""

ROUTING_KEY_AUDIT = f"""
with keyed as (
    select log_offset, routing_key, record ->> '$.trip_id' as trip_id,
        try_cast(routing_key as json) as parsed_key,
        not coalesce(json_type(parsed_key) = 'VARCHAR' and (parsed_key ->> '$') = trip_id, false)
            as is_wrong
    from {_RECORDS} where json_type(record, '$.trip_id') = 'VARCHAR')
select trip_id, count(*) as events, count(*) filter (is_wrong) as misrouted,
    count(distinct routing_key) as routing_keys,
    min(log_offset) filter (is_wrong) as first_misrouted_offset
from keyed group by 1 having misrouted > 0
"""

EVENT_RATE_PROFILE = f"""
with timed as (
    select *, {floor_to("arrival_ms", 900000)} as start_ms,
        {floor_to("arrival_ms", 1000)} as second_ms
    from event_log),
counted as (
    select *, count(*) over (partition by second_ms) as of_second,
        count(*) over (partition by start_ms, routing_key) as of_key
    from timed)
select start_ms, count(*) as events, sum(octet_length(payload))::bigint as payload_bytes,
    count(distinct routing_key) as routing_keys, count(*) / 900 as mean_per_second,
    max(of_second) as peak_per_second,
    first(second_ms order by of_second desc, second_ms) as peak_ms,
    max(of_key) / count(*) as top_key_share
from counted group by 1
"""
