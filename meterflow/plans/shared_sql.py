"""DuckDB SQL fragments shared across queries."""

UNIQUE_TRIPS = "(select distinct * from trips)"
TIMED_EVENTS = (
    "(select * from trip_events where trip_id is not null and event_ms is not null)"
)
BY_EVENT_TIME = "partition by trip_id order by event_ms, event_seq"
PRECEDING_ROWS = "rows between unbounded preceding and 1 preceding"

PICKUP = ("pickup_latitude", "pickup_longitude")
DROPOFF = ("dropoff_latitude", "dropoff_longitude")
GEO = ("geo.lat", "geo.lon")

DURATION_US = "(epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime))"


def floor_to(value: str, width: int | str) -> str:
    return f"({value} - (({value} % {width}) + {width}) % {width})"


WINDOW_END = f"({floor_to('event_ms', 15000)} + 15000)"


def utc_ms(local_time: str) -> str:
    return f"(epoch_ms(date_trunc('second', {local_time})) + 18000000)"


def on_globe(lat: str, lon: str) -> str:
    return f"({lat} between -90 and 90 and {lon} between -180 and 180)"


def usable(lat: str, lon: str) -> str:
    return f"({on_globe(lat, lon)} and not ({lat} = 0 and {lon} = 0))"


def grid_index(degrees: str, span: int, bits: int) -> str:
    return f"least(floor(({degrees} + {span // 2}) / {span} * {2**bits})::bigint, {2**bits - 1})"


def geohash(lat: str, lon: str, precision: int) -> str:
    axes = (grid_index(lon, 360, 30), grid_index(lat, 180, 30))
    digits = (
        " + ".join(
            f"(({axes[bit % 2]} >> {29 - bit // 2}) & 1) * {16 >> bit % 5}"
            for bit in range(first_bit, first_bit + 5)
        )
        for first_bit in range(0, 5 * precision, 5)
    )
    return " || ".join(
        f"substr('0123456789bcdefghjkmnpqrstuvwxyz', 1 + {d}, 1)" for d in digits
    )


def metres(lat: str, lon: str, other_lat: str, other_lon: str) -> str:
    return f"""(2 * 6371000 * asin(sqrt(least(1,
        pow(sin(radians({other_lat} - {lat}) / 2), 2) + cos(radians({lat}))
        * cos(radians({other_lat})) * pow(sin(radians({other_lon} - {lon}) / 2), 2)))))"""


def increments(events: str = TIMED_EVENTS, order: str = "event_ms, event_seq") -> str:
    return f"""(
        select *, row_number() over trip as step_no,
            coalesce(tip_amount, 0) - coalesce(lag(tip_amount) over trip, 0) as tip_delta,
            coalesce(total_amount, 0) - coalesce(lag(total_amount) over trip, 0) as total_delta
        from {events} window trip as (partition by trip_id order by {order}))"""


def tip_sums(tip: str = "tip_delta", total: str = "total_delta") -> str:
    tip = f"round(sum({tip}), 6)"
    total = f"round(sum({total}), 6)"
    percent = f"100 * {tip} / nullif({total} - {tip}, 0)"
    return f"{tip} as tip_sum, {total} as total_sum, {percent} as tip_percent"


def windows(deltas: str) -> str:
    return f"""(
        select {WINDOW_END} as window_end_ms, count(*) as events, {tip_sums()}
        from {deltas} group by 1)"""


def with_max_prior_event_time(events: str, order: str) -> str:
    """Build SQL for increments in arrival order, with the max event time of earlier arrivals."""
    return f"""(
        select *, max(event_ms) over (order by {order} {PRECEDING_ROWS}) as newest_ms
        from {increments(events, order)})"""


def live_windows(events: str, order: str) -> str:
    on_time = f"newest_ms is null or newest_ms < {WINDOW_END} + 1000"
    return windows(
        f"(select * from {with_max_prior_event_time(events, order)} where {on_time})"
    )


WINDOWS = windows(increments())


def tariff(group_key: str, min_trips: int) -> str:
    """Build SQL for a least-squares fit of fare on miles and minutes for each group.

    The per-mile rate is fitted first, by partialling minutes out of both fare and miles.
    """
    return f"""(
        with used as (
            select {group_key} as fitted, fare_amount as fare, trip_distance as miles,
                {DURATION_US} / 6e7 as mins
            from {UNIQUE_TRIPS}
            where rate_code = 1 and fare > 0 and fare <= 500 and miles > 0 and miles <= 100
                and mins between 1 and 90 and fitted is not null),
        rests as (
            select *, fare - regr_slope(fare, mins) over g * mins as fare_rest,
                miles - regr_slope(miles, mins) over g * mins as miles_rest
            from used window g as (partition by fitted)),
        by_mile as (
            select *, if(count(*) over g >= {min_trips}, regr_slope(fare_rest, miles_rest) over g,
                null) as per_mile
            from rests window g as (partition by fitted)),
        by_minute as (
            select *, regr_slope(fare - per_mile * miles, mins) over g as per_minute,
                regr_intercept(fare - per_mile * miles, mins) over g as base_fare
            from by_mile window g as (partition by fitted))
        select fitted, count(*) as trips, min(base_fare) as base_fare, min(per_mile) as per_mile,
            min(per_minute) as per_minute,
            sqrt(avg(pow(fare - base_fare - per_mile * miles - per_minute * mins, 2))) as rmse
        from by_minute group by fitted)"""
