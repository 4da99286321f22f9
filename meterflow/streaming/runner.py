"""Run a stream into a table with exactly-once semantics across restarts.

Spark replays a micro-batch if the query stopped before committing it. Every write is therefore
idempotent: it is keyed by the batch's token or ID and skipped if already committed.
"""

import sys
import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from meterflow.session import set_defaults, shuffle_partitions
from meterflow.sources.folders import Folder
from meterflow.sources.journal import Journal
from meterflow.sources.keyed_log import KeyedLog
from meterflow.sources.scratch import held, scratch_folder
from meterflow.sources.tables import Table
from meterflow.streaming.thinning import keep_min_max_rows

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Merge a hot key's events into sessions before the shuffle.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamOptions:
    """Runtime options for a streaming job.

    interval_seconds: trigger interval. Progress is checkpointed with every micro-batch.
    until_caught_up: stop once all currently available input has been processed.
    resume: resume from the checkpoint. If False, reprocess the input from the beginning.
    reset: truncate the target table first and start over.
    store: write the results to the target table.
    print_rows: print each output row as JSON to its executor's stderr.
    strict: fail after quarantining rejected input instead of continuing.
    rebalance: repartition the input evenly across workers before decoding it.
    parallelism: number of shuffle partitions for this job, overriding the session setting. A
        resumed job keeps the value it first started with.
    """

    interval_seconds: float = 10
    until_caught_up: bool = False
    resume: bool = True
    reset: bool = False
    store: bool = True
    print_rows: bool = False
    strict: bool = False
    rebalance: bool = False
    parallelism: int | None = None

    def spread(self, stream: DataFrame) -> DataFrame:
        if not self.rebalance:
            return stream
        return stream.repartition(
            self.parallelism or shuffle_partitions(stream.sparkSession)
        )


CONTINUOUS = StreamOptions()
CATCH_UP = StreamOptions(until_caught_up=True)


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch and its metadata. If ``size`` is set, ``rows`` is cached."""

    rows: DataFrame
    number: int
    token: str
    size: int | None = None
    checkpoint: str | None = None

    def state_before(self) -> DataFrame:
        """Read the state of the query's only stateful operator as of the previous batch.

        Not valid for the first batch.
        """
        reader = self.rows.sparkSession.read.format("statestore")
        return reader.option("batchId", self.number - 1).load(self.checkpoint)


class StreamJob[Target: (Table, KeyedLog)]:
    """Manages a target table and the checkpoint of the stream that writes to it.

    Rows that the decoders flag with a ``refusal`` are quarantined and not processed further.
    """

    def __init__(self, table: Target, options: StreamOptions):
        self._table, self._options = table, options
        if options.store:
            table.setup(options.reset)
        is_resumable = options.store and options.resume
        path = (
            table.companion("progress")
            if is_resumable
            else scratch_folder(table.spark, "progress")
        )
        self._progress = Folder(table.spark, path)
        self._positions = Journal(self.state_folder("position"), keep=2)
        self._order: Sequence[str] = ()
        self._is_input: Column | None = None
        self._bypasses: list[DataFrame] = []
        self._sides: dict[str, Table] = {}

    def state_folder(self, name: str) -> Folder:
        return self._progress / "carried" / name

    def take_in(self, stream: DataFrame, order: Sequence[str] = ()) -> DataFrame:
        """Return the valid rows. Rejected rows bypass the job's logic and are handled in ``run``."""
        self.expect_order(stream, order)
        if "refusal" not in stream.columns:
            return stream
        self._bypasses.append(stream.select("refusal").dropna())
        return stream.filter(F.col("refusal").isNull()).drop("refusal")

    def expect_order(
        self, stream: DataFrame, order: Sequence[str], is_input: Column | None = None
    ) -> None:
        """Make the job fail, before writing, on a batch that regresses in every ``order`` column.

        This requires an extra read of ``stream``, unless all of its rows reach ``run`` with these
        columns and the ``is_input`` predicate identifies them there.
        """
        self._order = order
        if order and is_input is not None:
            self._is_input = is_input
        elif order:
            self._bypasses.append(self._bounds(stream))

    def run(
        self,
        stream: DataFrame,
        batch_handler: Callable[[MicroBatch], None] | None = None,
        output_mode: str = "append",
    ) -> Target:
        """Pass each micro-batch to ``batch_handler`` (default: ``emit``) until the query ends."""
        spark = stream.sparkSession
        batch_handler = batch_handler or (
            lambda batch: self.emit(batch.rows, batch.token)
        )
        for bypass_df in self._bypasses:
            stream = stream.unionByName(bypass_df, allowMissingColumns=True)

        def process_batch(df: DataFrame, batch_id: int) -> None:
            query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            batch = MicroBatch(
                df, batch_id, f"{query_id}-{batch_id}", checkpoint=self._progress.path
            )
            self._screen(batch, batch_handler)

        writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
        self._start(spark, writer).awaitTermination()
        return self._table

    def emit(self, df: DataFrame, token: str | None = None) -> None:
        """Print and write the results according to the job options."""
        if not self._options.print_rows:
            self._store(df, token)
            return
        with held(df):
            _print_rows(df)
            self._store(df, token)

    def quarantine(self, rejected_df: DataFrame, token: str | None) -> None:
        """Append rejected rows, each with a ``reason``, to the ``quarantine`` companion table."""
        self.set_aside("quarantine", rejected_df, token)
        sample_row = (
            rejected_df.select("reason").first() if self._options.strict else None
        )
        if sample_row:
            raise ValueError(f"input was refused: {sample_row['reason']}")

    def set_aside(self, name: str, df: DataFrame, token: str | None) -> None:
        """Append a cached DataFrame, if non-empty, to the named companion table."""
        if self._options.store and not df.isEmpty():
            side_table = Table(
                self._table.spark, self._table.companion(name), dict(df.dtypes)
            )
            self._sides.setdefault(name, side_table).deliver(df, token)

    def _start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        """Start the streaming query.

        A query copies the session config at startup, so the shuffle partition override is temporary.
        """
        set_defaults(spark, _STATE_SETTINGS)
        if self._options.until_caught_up:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=f"{self._options.interval_seconds} seconds"
            )
        with _START_LOCK:
            original_partitions = spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)
            spark.conf.set(
                _SHUFFLE_PARTITIONS_SETTING,
                self._options.parallelism or original_partitions,
            )
            try:
                return writer.option("checkpointLocation", self._progress.path).start()
            finally:
                spark.conf.set(_SHUFFLE_PARTITIONS_SETTING, original_partitions)

    def _screen(
        self, batch: MicroBatch, batch_handler: Callable[[MicroBatch], None]
    ) -> None:
        """Validate ordering, quarantine rejected rows and pass data rows to ``batch_handler``."""
        control_cols = [
            name for name in ("refusal", "_bound") if name in batch.rows.columns
        ]
        if not control_cols and self._is_input is None:
            batch_handler(batch)
            return
        with held(batch.rows) as df:
            row_count, control_counts, bounds = self._measure(df, control_cols)
            if self._is_input is not None:
                *_, bounds = self._measure(
                    self._bounds(df.filter(self._is_input)), ["_bound"]
                )
            if bounds:
                self._advance(batch.number, bounds)
            if control_counts.get("refusal"):
                self.quarantine(
                    df.dropna(subset="refusal").select("refusal.*"), batch.token
                )
            if row_count := row_count - sum(control_counts.values()):
                data_df = df.filter(
                    " and ".join(f"{name} is null" for name in control_cols) or "true"
                )
                batch_handler(
                    replace(batch, rows=data_df.drop(*control_cols), size=row_count)
                )

    def _bounds(self, df: DataFrame) -> DataFrame:
        return keep_min_max_rows(df.select(*self._order)).select(
            F.struct(*self._order).alias("_bound")
        )

    def _measure(
        self, df: DataFrame, control_cols: Sequence[str]
    ) -> tuple[int, dict[str, int], dict[str, Sequence[int]]]:
        """Return the row count, non-null counts per control column and any order column bounds."""
        order_cols = self._order if "_bound" in control_cols else ()
        bound_exprs = (
            F.array(F.min(f"_bound.{c}"), F.max(f"_bound.{c}")) for c in order_cols
        )
        row_count, *stats = df.agg(
            F.count("*"), *map(F.count, control_cols), *bound_exprs
        ).first()
        counts = dict(zip(control_cols, stats))
        return (
            row_count,
            counts,
            (
                dict(zip(order_cols, stats[len(control_cols) :]))
                if counts.get("_bound")
                else {}
            ),
        )

    def _advance(self, batch_id: int, bounds: Mapping[str, Sequence[int]]) -> None:
        """Validate and record the input's high-water marks from each order column's min and max."""
        version, last_entry = self._positions.last()
        if last_entry.get("batch") == batch_id:
            return
        if last_entry and all(
            low < last_entry["reached"][name] for name, (low, _) in bounds.items()
        ):
            raise ValueError(
                f"the input goes backwards: {bounds} follows {last_entry['reached']}"
            )
        high_water_marks = {name: high for name, (_, high) in bounds.items()}
        self._positions.append(
            version + 1, lambda _: {"batch": batch_id, "reached": high_water_marks}
        )

    def _store(self, df: DataFrame, token: str | None) -> None:
        if self._options.store and not (token and self._table.holds(token)):
            self._table.deliver(df, token)
        else:
            # Spark commits operator state only if the batch is fully consumed.
            _write_to_noop_sink(df)


def _print_rows(df: DataFrame) -> None:
    def write_to_stderr(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sys.stderr.writelines(batch[0].to_pylist())
            yield batch[:0]

    lines_df = df.select(F.concat(F.to_json(F.struct("*")), F.lit("\n")).alias("line"))
    _write_to_noop_sink(lines_df.mapInArrow(write_to_stderr, lines_df.schema))


def _write_to_noop_sink(df: DataFrame) -> None:
    df.write.format("noop").mode("append").save()
