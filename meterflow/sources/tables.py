"""Parquet serving tables whose writes are safe to retry after a failure.

Every write adds a directory ``<path>/data/delivery=<version>-<id>/`` with one segment per affected
partition. It becomes visible once a commit in ``<path>/commits`` lists its segments, so interrupted
writes have no effect, and a writer that loses a commit race retries on top of the winning commit.
Small segments are compacted within their partition, so maintenance cost scales with the new data
rather than the table's history.
"""

from __future__ import annotations

import re
import time
import uuid
from collections import deque
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.functions.time import DAY_MS, utc_date
from meterflow.schemas import ARCHIVE, STATISTICS, Schema, to_ddl
from meterflow.session import create_empty_df
from meterflow.sources.folders import Folder
from meterflow.sources.journal import Journal

FOLD_SEGMENTS = 16
# How long superseded segments are retained for in-flight readers.
GRACE_SECONDS = 3600
# Partition column for windowed tables, derived from ``window_end_ms`` rather than stored.
WINDOW_DATE = "window_date"

SERVING_LAYOUTS = {
    "archive": {"schema": ARCHIVE, "partition_by": "event_date"},
    "statistics": {
        "schema": STATISTICS,
        "key": ["window_end_ms"],
        "partition_by": WINDOW_DATE,
    },
}

_KEPT_COMMITS = 100

# Partition directory -> delivery directory -> segment size in bytes.
_Segments = dict[str, dict[str, int]]


@dataclass
class _CommitState:
    """Table state at a commit. ``leaving`` lists segments expiring under ``leaving_token``."""

    resets: int = 0
    tokens: dict[str, str] = field(default_factory=dict)
    segments: _Segments = field(default_factory=dict)
    leaving: _Segments = field(default_factory=dict)
    leaving_token: str | None = None

    def in_use(self) -> set[tuple[str, str]]:
        return _pairs(self.segments) | _pairs(self.leaving)


class Table:
    """A table that is append-only by default, or upserts on ``key`` if one is given.

    If the table is partitioned, the key must determine the partition column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        key: Sequence[str] = (),
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.schema = schema
        self.key = list(key)
        self._partition_by = [partition_by] if partition_by else []
        self._root = Folder(spark, path)
        self._data = self._root / "data"
        self._commits = Journal(self._root / "commits", _KEPT_COMMITS)
        self._own: dict[tuple[str, str], Folder] = {}
        self._retired: deque[tuple[float, Folder]] = deque()

    def setup(self, reset: bool = False) -> Table:
        """Create the table if it does not exist. With ``reset``, start a new, empty generation."""
        if reset:
            self._commit(lambda state, _: _CommitState(state.resets + 1))
        elif not self._commits.last()[0]:
            self._commit(lambda state, _: state)
        return self

    def companion(self, name: str) -> str:
        """Return the path of a companion directory, such as a checkpoint or quarantine.

        The path changes with each reset, so a stream writing to the table also starts over.
        """
        return (self._root / f"{name}-{self._state()[1].resets:06d}").path

    def holds(self, token: str) -> bool:
        """Return whether ``token`` is the latest committed in its series (``get_token_series``)."""
        return self._state()[1].tokens.get(get_token_series(token)) == token

    def deliver(self, rows: DataFrame, token: str | None = None) -> None:
        """Append the rows, or upsert them if the table has a key. ``token`` makes this idempotent.

        An upsert writes only the new rows, one per key; ``read`` returns the latest row per key.
        """
        if token and self.holds(token):
            return
        add_segments = self._stage(rows)

        def apply_write(state: _CommitState, version: int) -> _CommitState:
            if token in state.tokens.values():
                return state
            state.tokens |= {get_token_series(token): token} if token else {}
            return add_segments(state, version)

        self._commit(apply_write)
        self._fold(_select_segments_to_compact)

    def replace(self, rows: DataFrame) -> Table:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        add_segments = self._stage(rows)
        self._commit(
            lambda state, version: add_segments(
                _CommitState(state.resets, state.tokens), version
            )
        )
        return self

    def read(self, days: Iterable[int] | None = None) -> DataFrame:
        """Read the table. If ``days`` is given, list and scan only those date partitions."""
        version, state = self._state()
        if not version:
            raise FileNotFoundError(f"there is no table at {self._root.path}")
        if days is None:
            return self._rows(state.segments)
        selected_days = set(days)
        return self._rows(
            {
                p: sizes
                for p, sizes in state.segments.items()
                if _parse_partition_day(p) in selected_days
            }
        )

    def days(self, from_ms: int | None = None, to_ms: int | None = None) -> list[int]:
        """Return the partition dates overlapping an inclusive time range, as sorted epoch days."""
        min_day = -np.inf if from_ms is None else from_ms // DAY_MS
        max_day = np.inf if to_ms is None else to_ms // DAY_MS
        stored_days = map(_parse_partition_day, self._state()[1].segments)
        return sorted(
            day for day in stored_days if day is not None and min_day <= day <= max_day
        )

    def compact(self) -> None:
        """Compact each multi-segment partition into a single segment of evenly sized files."""
        self._fold(lambda sizes: sizes)

    def expire(
        self, first_day: int, on_expire: Callable[[DataFrame, list[int], str], None]
    ) -> None:
        """Drop partitions before ``first_day`` after passing their rows and days to ``on_expire``.

        If interrupted, the next call first replays the same rows with the same token.
        """

        def mark_expired(state: _CommitState, _: int) -> _CommitState:
            if not state.leaving:
                expired = [
                    p
                    for p in state.segments
                    if _parse_partition_day(p) is not None
                    and _parse_partition_day(p) < first_day
                ]
                state.leaving = {
                    partition: state.segments.pop(partition) for partition in expired
                }
                state.leaving_token = f"expiry-{uuid.uuid4().hex}"
            return state

        def clear_expired(state: _CommitState, _: int) -> _CommitState:
            if state.leaving_token == pending.leaving_token:
                state.leaving = {}
            return state

        while (pending := self._commit(mark_expired)).leaving:
            on_expire(
                self._rows(pending.leaving),
                [*map(_parse_partition_day, pending.leaving)],
                pending.leaving_token,
            )
            self._commit(clear_expired, grace_seconds=0)

    def obsolete(self) -> list[str]:
        """Return the paths of segments superseded by earlier runs, for their owner to delete."""
        stored_segments = [
            (partition, delivery)
            for delivery in self._data.names("delivery=*")
            for partition in (self._data / delivery).names("*=*") or [""]
        ]
        version, state = self._state()
        return [
            (self._data / delivery / partition).path
            for partition, delivery in sorted(set(stored_segments) - state.in_use())
            if delivery < _delivery_prefix(version)
        ]

    def _state(self) -> tuple[int, _CommitState]:
        version, entry = self._commits.last()
        return version, _CommitState(**entry)

    def _commit(
        self,
        change: Callable[[_CommitState, int], _CommitState],
        grace_seconds: float | None = None,
    ) -> _CommitState:
        """Apply ``change`` to the latest state and commit a new version, retrying on conflict."""
        while True:
            version, state = self._state()
            state = change(state, version + 1)
            if self._commits.append(version + 1, lambda _, entry=vars(state): entry):
                self._retire(
                    state, GRACE_SECONDS if grace_seconds is None else grace_seconds
                )
                return state

    def _stage(self, rows: DataFrame) -> Callable[[_CommitState, int], _CommitState]:
        """Write the rows to a staging directory and return a function that adds them to a commit."""
        typed_df = rows.select(
            [F.col(name).cast(dtype) for name, dtype in self.schema.items()]
        )
        folder = self._data / f"_staging-{uuid.uuid4().hex}"
        writer = self._partitioned(typed_df).write.option("compression", "zstd")
        folder.fill(writer.partitionBy(self._partition_by).parquet)
        partitions = folder.names("*=*") if self._partition_by else [""]
        sizes = {partition: (folder / partition).size() for partition in partitions}

        def add_segments(state: _CommitState, version: int) -> _CommitState:
            nonlocal folder
            delivery = _delivery_prefix(version) + uuid.uuid4().hex
            folder = folder.move_to(self._data / delivery)
            for partition, size in sizes.items():
                state.segments.setdefault(partition, {})[delivery] = size
            self._own |= {(partition, delivery): folder for partition in sizes or [""]}
            return state

        return add_segments

    def _fold(self, select_fn: Callable[[dict[str, int]], dict[str, int]]) -> None:
        """Compact each partition's newest segments, as chosen by ``select_fn``, into one.

        The result keeps the version it was read at, so later upserts still take precedence.
        """
        read_version, state = self._state()
        to_compact = {
            p: selected
            for p, sizes in state.segments.items()
            if len(selected := select_fn(sizes)) > 1
        }
        if not to_compact:
            return
        stored_cols = self.spark.read.parquet(self._paths(to_compact)[0]).columns
        if set(stored_cols) != self.schema.keys() - self._partition_by:
            raise ValueError(
                f"{self._root.path} holds other columns than {list(self.schema)}"
            )
        df = self._partitioned(self._rows(to_compact))
        add_segments = self._stage(df.hint("rebalance", *self._partition_by))

        def replace_segments(state: _CommitState, _: int) -> _CommitState:
            if not _pairs(to_compact) <= _pairs(state.segments):
                return state
            for partition, delivery in _pairs(to_compact):
                del state.segments[partition][delivery]
            return add_segments(state, read_version)

        self._commit(replace_segments)

    def _retire(self, state: _CommitState, grace_seconds: float) -> None:
        """Delete unreferenced segments written by this instance once their grace period ends."""
        for partition, delivery in self._own.keys() - state.in_use():
            folder = self._own.pop((partition, delivery))
            unused_dir = folder / partition if folder in self._own.values() else folder
            if grace_seconds:
                self._retired.append((time.monotonic() + grace_seconds, unused_dir))
            else:
                unused_dir.discard()
        while self._retired and self._retired[0][0] < time.monotonic():
            self._retired.popleft()[1].discard()

    def _rows(self, segments: _Segments) -> DataFrame:
        """Read the segments. Only multi-segment partitions need deduplication by key."""
        to_merge = {
            p: sizes for p, sizes in segments.items() if self.key and len(sizes) > 1
        }
        df = self._scan(
            {p: sizes for p, sizes in segments.items() if p not in to_merge}
        )
        if to_merge:
            newest_first = Window.partitionBy(*self.key).orderBy(F.desc("delivery"))
            ranked_df = self._scan(to_merge).withColumn(
                "_age", F.row_number().over(newest_first)
            )
            df = df.unionByName(ranked_df.filter("_age = 1"), allowMissingColumns=True)
        return df.select(*self.schema)

    def _scan(self, segments: _Segments) -> DataFrame:
        schema = {**self.schema, "delivery": "string"}
        if not segments:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(to_ddl(schema)).option(
            "basePath", self._data.path
        )
        return reader.parquet(*self._paths(segments))

    def _paths(self, segments: _Segments) -> list[str]:
        return [
            (self._data / delivery / p).path for p, delivery in sorted(_pairs(segments))
        ]

    def _partitioned(self, rows: DataFrame) -> DataFrame:
        is_derived = WINDOW_DATE in self._partition_by
        return (
            rows.withColumn(WINDOW_DATE, utc_date("window_end_ms"))
            if is_derived
            else rows
        )


def serving_table(spark: SparkSession, path: str, layout: str) -> Table:
    """Return the table at ``path``, configured with the named layout from ``SERVING_LAYOUTS``."""
    if layout not in SERVING_LAYOUTS:
        raise ValueError(
            f"unknown schema {layout!r}; choose from {sorted(SERVING_LAYOUTS)}"
        )
    return Table(spark, path, **SERVING_LAYOUTS[layout])


def companion_table(table: Table, name: str, schema: Schema) -> Table:
    """Return the named companion table of ``table``, creating it empty if it does not exist."""
    return Table(table.spark, table.companion(name), schema).setup()


def replace_table(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and read it back."""
    table = Table(rows.sparkSession, path, dict(rows.dtypes), partition_by=partition_by)
    return table.replace(rows).read()


def get_token_series(token: str) -> str:
    """Return the prefix before the last dash. Writers only retry the latest token in a series."""
    if not re.fullmatch(r"[\w-]+", token, re.ASCII):
        raise ValueError(f"a token holds only letters, digits, '_' and '-': {token!r}")
    return token.rpartition("-")[0]


def _select_segments_to_compact(sizes: dict[str, int]) -> dict[str, int]:
    """Select all segments starting at the first that is no larger than the later ones combined.

    Nothing is selected if there are fewer than ``FOLD_SEGMENTS`` candidates. A row is rewritten
    only when its segment at least doubles in size, which limits write amplification.
    """
    candidates = dict(sorted(sizes.items()))
    for delivery, size in list(candidates.items()):
        if 2 * size <= sum(candidates.values()):
            break
        del candidates[delivery]
    return candidates if len(candidates) >= FOLD_SEGMENTS else {}


def _pairs(segments: _Segments) -> set[tuple[str, str]]:
    return {
        (partition, delivery)
        for partition, sizes in segments.items()
        for delivery in sizes
    }


def _delivery_prefix(version: int) -> str:
    return f"delivery={version:010d}-"


def _parse_partition_day(partition: str) -> int | None:
    match = re.search(r"=\+?(-?\d+-\d\d-\d\d)$", partition)
    return int(np.datetime64(match[1], "D").astype(np.int64)) if match else None
