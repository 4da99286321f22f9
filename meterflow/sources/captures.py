"""Batch and streaming readers for the Parquet tables captured at each pipeline stage."""

import math
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from meterflow.schemas import CAPTURES, Schema, to_ddl
from meterflow.session import shuffle_partitions
from meterflow.sources.folders import Folder
from meterflow.sources.scratch import scratch_folder

# Session config key for the maximum Parquet bytes per micro-batch.
BATCH_BYTES_SETTING = "meterflow.stream.batchBytes"

_BYTES_PER_TASK = 32 * 2**20
_TEXT_CAPTURES = ("trip_csv_lines", "recorded_lines")


def read_capture(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a folder, with its declared schema.

    Text lines compress well and are expensive to parse, so a file too small to split can bottleneck
    on one core. Text captures are repartitioned if the scan alone would leave cores idle.
    """
    path = f"{data_dir}/{name}.parquet"
    parallelism = spark.sparkContext.defaultParallelism
    df = spark.read.schema(to_ddl(CAPTURES[name])).parquet(path)
    needs_repartition = (
        name in _TEXT_CAPTURES
        and Folder(spark, path).size() < parallelism * _BYTES_PER_TASK
    )
    return df.repartition(parallelism) if needs_repartition else df


def stream_capture(
    spark: SparkSession, data_dir: str, name: str, order: Sequence[str] = ()
) -> DataFrame:
    """Stream a captured table from the beginning, ordering micro-batches by ``order`` if given.

    Capture files overlap in time, so ordering a capture larger than one batch requires a
    range-partitioned copy. Each call writes a new copy; for a resumable stream, use
    ``write_in_order`` and ``stream_folder``.
    """
    num_batches = math.ceil(
        Folder(spark, f"{data_dir}/{name}.parquet").size() / _batch_bytes(spark)
    )
    # The braces make the path a glob, which the file source requires to read a single file.
    path = f"{data_dir}/{{{name}.parquet}}"
    if order and num_batches > 1:
        path = scratch_folder(spark, name)
        num_files = num_batches * shuffle_partitions(spark)
        write_in_order(
            read_capture(spark, data_dir, name).repartitionByRange(num_files, *order),
            path,
        )
    return stream_folder(spark, path, CAPTURES[name])


def stream_folder(
    spark: SparkSession, path: str, schema: Schema, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a folder in modification-time order.

    Micro-batches are limited by size, or by ``files_per_batch`` if given. The file age limit is
    effectively disabled so that files restored or copied with an old timestamp are not skipped.
    """
    reader = spark.readStream.schema(to_ddl(schema))
    reader = reader.options(recursiveFileLookup=True, maxFileAge="1000000d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(str(path))
    return reader.option("maxBytesPerTrigger", _batch_bytes(spark)).parquet(str(path))


def write_in_order(ranges: DataFrame, path: str, after_ms: int = 0) -> int:
    """Write one file per partition, timestamped so ``stream_folder`` reads them in partition order.

    All modification times are later than ``after_ms``. Returns the last one in epoch milliseconds.
    """
    ranges.write.parquet(path, compression="zstd")
    folder = Folder(ranges.sparkSession, path)
    modified_ms = max(after_ms, time.time_ns() // 10**6)
    for name in sorted(
        folder.names("part-*"), key=lambda name: int(name.split("-")[1])
    ):
        modified_ms += 1
        folder.date_file(name, modified_ms)
    return modified_ms


def _batch_bytes(spark: SparkSession) -> int:
    configured_bytes = spark.conf.get(BATCH_BYTES_SETTING, None)
    return int(configured_bytes or _BYTES_PER_TASK * shuffle_partitions(spark))
