"""Run the jobs from the command line: ``python -m meterflow <command> --help``."""

import time
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from meterflow.functions.time import MINUTE_MS
from meterflow.jobs import playback, prepare, serving
from meterflow.jobs.live_system import audit_deliveries
from meterflow.jobs.replay import replay_trips
from meterflow.jobs.retention import expire_archive
from meterflow.operators.dashboard import RECENT_EVENTS_LIMIT
from meterflow.operators.ingest import SENDER_FIELD
from meterflow.operators.rebase import LOCAL_SENDER, PERIODS_MS, Timeline, as_requests
from meterflow.operators.trips import DROPOFF_CUTOFF, FIXED_ZONE
from meterflow.plans.catalog import all_queries
from meterflow.schemas import CAPTURES, to_ddl
from meterflow.session import build_session
from meterflow.sources.captures import stream_folder, write_in_order
from meterflow.sources.folders import Folder
from meterflow.sources.keyed_log import SHARDS, KeyedLog
from meterflow.sources.lines import read_lines
from meterflow.sources.scratch import scratch_scope
from meterflow.sources.tables import SERVING_LAYOUTS, replace_table, serving_table
from meterflow.sources.trips_csv import read_trip_lines
from meterflow.streaming.ingest import REQUEST_ORDER, ingest
from meterflow.streaming.log_jobs import RUN_MODES, process_log
from meterflow.streaming.runner import CONTINUOUS, StreamOptions


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    spark = build_session()
    with scratch_scope(spark):
        return args.run(spark, args) or 0


def _load(spark: SparkSession, args: Namespace) -> None:
    """Load trip CSV files into a typed table."""
    prepare.load_trips(
        read_trip_lines(spark, args.inputs), args.output, _quarantine(args)
    )


def _prepare(spark: SparkSession, args: Namespace) -> None:
    """Turn trip CSV files into a time-ordered recording of events."""
    settings = {"cutoff": args.cutoff, "zone": args.zone, "seed": args.seed}
    places = (args.inputs, args.output, _quarantine(args))
    prepare.prepare_files(spark, *places, args.compress, **settings)


def _rebase(spark: SparkSession, args: Namespace) -> int:
    """Shift recordings onto the present timeline, or only validate them."""
    if args.validate:
        verdicts = playback.validate_recordings(
            read_lines(spark, args.inputs), args.output
        )
        verdicts.recordings.orderBy("passed", "folder").show(truncate=False)
        return 0 if verdicts.recordings.filter("not passed").isEmpty() else 1
    period = None if args.from_first_event else args.period
    timeline = Timeline(
        args.now_ms, period, args.offset_minutes, args.fast_forward_minutes
    )
    playback.rebase_files(
        spark, args.inputs, args.output, _quarantine(args), timeline, args.limit
    )
    return 0


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Merge recordings into one that is in time order."""
    playback.merge_into_one(
        read_lines(spark, args.inputs), args.output, _quarantine(args)
    )


def _post(spark: SparkSession, args: Namespace) -> None:
    """Land wire events as posts, one event each, for ingest to pick up."""
    posts = as_requests(read_lines(spark, args.inputs), args.sender)
    write = partial(write_in_order, posts.repartitionByRange(*REQUEST_ORDER))
    Folder(spark, args.output).publish(write, replace=True)


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Follow a folder of landed posts and append their events to the log."""
    requests = stream_folder(spark, args.source, CAPTURES["gateway_requests"])
    ingest(
        requests,
        KeyedLog(spark, args.log, args.shards),
        args.routing_field,
        _options(args),
    )


def _process(spark: SparkSession, args: Namespace) -> None:
    """Follow the log and keep a serving table up to date."""
    log = KeyedLog(spark, args.log).stream()
    settings = {}
    if args.where:
        settings["keep"] = F.expr(args.where)
    if args.idle_minutes is not None:
        settings["idle_ms"] = round(args.idle_minutes * MINUTE_MS)
    process_log(log, args.target, args.run_mode, _options(args), **settings)


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Recompute statistics from the log in event-time order, late events included."""
    log = KeyedLog(spark, args.log).read()
    serving.backfill_from_log(log, args.target, args.from_ms, args.to_ms, args.strict)


def _audit(spark: SparkSession, args: Namespace) -> None:
    """Catch up from landed posts to the serving tables, and account for each sender's events."""
    schema = CAPTURES["gateway_requests"]
    posts = spark.read.schema(to_ddl(schema)).parquet(
        args.source, recursiveFileLookup=True
    )
    account = audit_deliveries(
        stream_folder(spark, args.source, schema), posts, args.output
    )
    replace_table(account, f"{args.output}/audit").show()


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Fold each day of a serving table into few files, and list the folders it no longer uses."""
    table = serving_table(spark, args.target, args.schema)
    table.compact()
    for path in table.obsolete():
        print(path)


def _expire(spark: SparkSession, args: Namespace) -> None:
    """Move the archive's old days into daily heatmaps, and list the folders it no longer uses."""
    archive = serving_table(spark, args.archive, "archive")
    expire_archive(archive, args.summary, args.first_day)
    for path in archive.obsolete():
        print(path)


def _dashboards(spark: SparkSession, args: Namespace) -> None:
    """Refresh the panel tables of both dashboards for a time range."""
    archive = serving_table(spark, args.archive, "archive")
    statistics = serving_table(spark, args.statistics, "statistics")
    serving.refresh_dashboards(
        archive, statistics, args.output, args.from_ms, args.to_ms
    )


def _latest(spark: SparkSession, args: Namespace) -> None:
    """Show the newest events of the archive."""
    archive = serving_table(spark, args.archive, "archive")
    newest = serving.get_latest_events(archive, args.limit, args.from_ms, args.to_ms)
    newest.show(args.limit, truncate=False)


def _replay(spark: SparkSession, args: Namespace) -> None:
    """Run every stage, from trip CSV files to a table of hourly figures."""
    lines = read_trip_lines(spark, args.inputs)
    hourly = replay_trips(lines, args.output, args.now_ms, args.cutoff)
    replace_table(hourly, f"{args.output}/hourly")


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query over a folder of captured tables."""
    rows = args.query(spark, args.data_dir)
    (replace_table(rows, args.output) if args.output else rows).show()


def _quarantine(args: Namespace) -> str:
    return f"{args.output.rstrip('/')}-quarantine"


def _options(args: Namespace) -> StreamOptions:
    return StreamOptions(**{name: getattr(args, name) for name in vars(CONTINUOUS)})


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="meterflow", description="Analytics for cab trips and meters."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable, *shared: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        name = run.__name__.lstrip("_")
        purpose = run.__doc__
        sub = commands.add_parser(name, help=purpose, description=purpose)
        sub.set_defaults(run=run)
        for add_arguments in shared:
            add_arguments(sub)
        return sub

    command(_load, _file_arguments)

    sub = command(_prepare, _file_arguments, _cutoff_argument)
    sub.add_argument(
        "--zone", default=FIXED_ZONE, help="time zone or offset of the trip times"
    )
    sub.add_argument(
        "--seed", type=int, default=0, help="varies trip ids and report gaps"
    )
    sub.add_argument(
        "--compress", action="store_true", help="gzip the recording's files"
    )

    sub = command(_rebase, _file_arguments, _now_argument)
    sub.add_argument(
        "--period", choices=PERIODS_MS, default="day", help="shift by whole periods"
    )
    sub.add_argument(
        "--from-first-event", action="store_true", help="start at the first event"
    )
    sub.add_argument(
        "--offset-minutes", type=float, default=0, help="added to the shift"
    )
    sub.add_argument(
        "--fast-forward-minutes", type=float, default=0, help="start this long ago"
    )
    sub.add_argument(
        "--limit", type=int, default=0, help="events per recording; 0 for all"
    )
    sub.add_argument(
        "--validate", action="store_true", help="write reports instead of events"
    )

    command(_merge, _file_arguments)

    sub = command(_post, _file_arguments)
    sub.add_argument(
        "--sender", default=LOCAL_SENDER, help="address that the posts come from"
    )

    sub = command(_ingest, _log_argument, _stream_arguments)
    sub.add_argument(
        "--source", required=True, help="folder in which posts land as Parquet"
    )
    sub.add_argument(
        "--routing-field", default=SENDER_FIELD, help="empty to route at random"
    )
    sub.add_argument(
        "--shards", type=int, default=SHARDS, help="number of shards of the log"
    )

    sub = command(_process, _log_argument, _stream_arguments)
    sub.add_argument("--target", required=True, help="folder of the serving table")
    sub.add_argument(
        "--run-mode", choices=RUN_MODES, default=RUN_MODES[0], help="the job to run"
    )
    sub.add_argument(
        "--where", help="SQL condition on the events that the statistics take"
    )
    sub.add_argument(
        "--idle-minutes", type=float, help="forget meters that are silent this long"
    )

    sub = command(_backfill, _log_argument)
    sub.add_argument("--target", required=True, help="folder of the statistics table")
    sub.add_argument("--from-ms", type=int, help="earliest window end")
    sub.add_argument("--to-ms", type=int, help="latest window end")
    sub.add_argument(
        "--strict", action="store_true", help="fail on records that are refused"
    )

    sub = command(_audit)
    sub.add_argument(
        "--source", required=True, help="folder in which posts land as Parquet"
    )
    sub.add_argument("--output", required=True, help="folder of the log and all tables")

    sub = command(_compact)
    sub.add_argument("--target", required=True, help="folder of the serving table")
    sub.add_argument(
        "--schema", choices=SERVING_LAYOUTS, required=True, help="kind of table"
    )

    sub = command(_expire, _archive_argument)
    sub.add_argument(
        "--summary", required=True, help="folder of the table of daily heatmaps"
    )
    sub.add_argument(
        "--first-day", type=date.fromisoformat, required=True, help="first to keep"
    )

    sub = command(_latest, _archive_argument)
    sub.add_argument(
        "--limit", type=int, default=RECENT_EVENTS_LIMIT, help="number of events"
    )
    sub.add_argument("--from-ms", type=int, help="start of the range, inclusive")
    sub.add_argument("--to-ms", type=int, help="end of the range, inclusive")

    sub = command(_dashboards, _archive_argument)
    sub.add_argument(
        "--statistics", required=True, help="folder of the statistics table"
    )
    sub.add_argument("--output", required=True, help="folder of the panel tables")
    sub.add_argument(
        "--from-ms", type=int, required=True, help="start of the range, inclusive"
    )
    sub.add_argument(
        "--to-ms", type=int, required=True, help="end of the range, inclusive"
    )

    command(_replay, _file_arguments, _cutoff_argument, _now_argument)
    command(_query, _query_arguments)
    return parser


def _query_arguments(sub: ArgumentParser) -> None:
    names = sub.add_subparsers(required=True, metavar="name")
    for name, query in all_queries().items():
        summary = query.__doc__.splitlines()[0]
        named = names.add_parser(name, help=summary, description=query.__doc__)
        named.set_defaults(query=query)
        named.add_argument("data_dir", help="folder of the captured tables")
        named.add_argument(
            "--output", help="folder of a table that takes the whole result"
        )


def _file_arguments(sub: ArgumentParser) -> None:
    sub.add_argument("inputs", nargs="+", help="files, folders or glob patterns")
    sub.add_argument(
        "--output", required=True, help="folder to write; a rerun replaces it"
    )


def _cutoff_argument(sub: ArgumentParser) -> None:
    sub.add_argument(
        "--cutoff",
        type=lambda given: given or None,
        default=DROPOFF_CUTOFF,
        help="latest local dropoff time to keep; empty to keep all",
    )


def _now_argument(sub: ArgumentParser) -> None:
    now_ms = time.time_ns() // 1_000_000
    sub.add_argument(
        "--now-ms", type=int, default=now_ms, help="the present, in epoch ms"
    )


def _archive_argument(sub: ArgumentParser) -> None:
    sub.add_argument("--archive", required=True, help="folder of the archive table")


def _log_argument(sub: ArgumentParser) -> None:
    sub.add_argument("--log", required=True, help="folder of the keyed log")


def _stream_arguments(sub: ArgumentParser) -> None:
    interval = CONTINUOUS.interval_seconds
    sub.add_argument(
        "--interval-seconds", type=float, default=interval, help="between batches"
    )
    sub.add_argument(
        "--until-caught-up", action="store_true", help="stop at the end of the input"
    )
    sub.add_argument(
        "--no-resume", dest="resume", action="store_false", help="read from the start"
    )
    sub.add_argument(
        "--no-store", dest="store", action="store_false", help="write no table"
    )
    sub.add_argument(
        "--reset", action="store_true", help="empty the target and start over"
    )
    sub.add_argument(
        "--print-rows", action="store_true", help="print results on the executors"
    )
    sub.add_argument(
        "--strict", action="store_true", help="fail on input that is refused"
    )
    sub.add_argument(
        "--rebalance", action="store_true", help="spread input evenly over workers"
    )
    sub.add_argument(
        "--parallelism", type=int, help="tasks after each shuffle of this job"
    )
