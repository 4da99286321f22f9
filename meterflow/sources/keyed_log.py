"""The append-only event log.

Each append writes one directory of Parquet files. Each file covers an offset range, so readers can
consume the log in order and in bounded batches. Within a file, records are sorted by shard, routing
key and offset. A hot key is therefore written to many files in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.schemas import LOG_RECORD, to_ddl
from meterflow.session import shuffle_partitions
from meterflow.sources.captures import stream_folder, write_in_order
from meterflow.sources.folders import Folder
from meterflow.sources.journal import Journal
from meterflow.sources.tables import get_token_series

SHARDS = 12

_ARRIVAL_ORDER = ("arrival_ms", "request_id", "element_no")
_LOG_SCHEMA = {
    **LOG_RECORD,
    "request_id": "bigint",
    "element_no": "int",
    "remote_addr": "string",
    "sender_replaced": "boolean",
    "shard": "int",
}


class KeyedLog:
    """An event log sharded by routing key, with ``log_offset`` increasing in arrival order."""

    def __init__(self, spark: SparkSession, path: str, shards: int = SHARDS):
        self.spark = spark
        self._root = Folder(spark, path)
        self._shards = shards

    def setup(self, reset: bool = False) -> KeyedLog:
        """Create the log if it does not exist. With ``reset``, start a new, empty generation."""
        (self._root / f"records-{self._resets() + reset:06d}").create()
        return self

    def companion(self, name: str) -> str:
        """Return the path of a companion directory. The path changes with each reset."""
        return (self._root / f"{name}-{self._resets():06d}").path

    def holds(self, token: str) -> bool:
        """Return whether this idempotency token is the latest one committed in its series."""
        return token in self._appends().last()[1].get("tokens", {}).values()

    def deliver(self, records: DataFrame, token: str | None = None) -> None:
        """Append cached records. Fails without modifying the log on a concurrent append."""
        journal = self._appends()
        record_count = records.count()
        version, last_entry = journal.last()
        tokens = last_entry.get("tokens", {})
        first_offset = last_entry.get("next_offset", 1)
        if not record_count or token in tokens.values():
            return

        def write_records(path: str) -> dict:
            log_df = self.place(records, first_offset, record_count)
            return {
                "modified_ms": write_in_order(
                    log_df, path, last_entry.get("modified_ms", 0)
                ),
                "next_offset": first_offset
                + record_count * shuffle_partitions(records.sparkSession),
                "tokens": tokens | ({get_token_series(token): token} if token else {}),
            }

        if not journal.append(version + 1, write_records):
            raise OSError(
                f"another writer has appended to {self._root.path}; run again"
            )

    def place(
        self, records: DataFrame, first_offset: int, record_count: int
    ) -> DataFrame:
        """Range-partition the records by arrival order and assign offsets and shards.

        Each partition reserves ``record_count`` offsets, so it can number its rows without knowing
        the other partitions' sizes. This leaves offset gaps but shuffles the payloads only once.
        """
        row_index = F.monotonically_increasing_id() % 2**33
        offset = (
            F.spark_partition_id().cast("bigint") * record_count
            + row_index
            + first_offset
        )
        shard = F.pmod(F.xxhash64("routing_key"), F.lit(self._shards)).cast("int")
        return (
            records.repartitionByRange(*_ARRIVAL_ORDER)
            .sortWithinPartitions(*_ARRIVAL_ORDER)
            .withColumns({"log_offset": offset, "shard": shard})
            .select(*_LOG_SCHEMA)
            .sortWithinPartitions("shard", "routing_key", "log_offset")
        )

    def read(self) -> DataFrame:
        reader = self.spark.read.schema(to_ddl(_LOG_SCHEMA))
        return reader.parquet(self.companion("records"), recursiveFileLookup=True)

    def stream(self) -> DataFrame:
        """Stream the log from the beginning, in offset order."""
        schema = {**LOG_RECORD, "remote_addr": "string"}
        return stream_folder(self.spark, self.setup().companion("records"), schema)

    def _appends(self) -> Journal:
        return Journal(Folder(self.spark, self.companion("records")))

    def _resets(self) -> int:
        return int((self._root.last("records-*") or "-0").rpartition("-")[2])
