"""Helpers for running NumPy code in Spark tasks on Arrow batches of bounded size."""

import ctypes
import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterflow.llm.arrays import iter_batch_slices
from meterflow.session import set_defaults
from meterflow.sources.folders import Folder
from meterflow.sources.scratch import application_folder

CHUNK_BYTES = 2**20

Columns = Mapping[str, Any]
Batches = Iterable[pa.RecordBatch]

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_PACKAGE_ZIP_NAME = f"{_PACKAGE_DIR.name}.zip"


def iter_chunks(
    batches: Batches, column: str = "text", size: int = CHUNK_BYTES
) -> Batches:
    """Split batches into chunks of at most ``size`` bytes of ``column``, plus one extra row."""
    for batch in batches:
        for row_slice in iter_batch_slices(
            pc.binary_length(batch[column]).to_numpy(), size
        ):
            yield batch[row_slice]


def map_chunks(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], Columns],
    schema: str,
    column: str = "text",
    size: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``function`` to each chunk from ``iter_chunks``. Its output must match ``schema``."""
    return map_partitions(
        rows, lambda batches: map(function, iter_chunks(batches, column, size)), schema
    )


def map_partitions(
    rows: DataFrame, function: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``function`` to each partition's Arrow batches. Its output must match ``schema``."""
    arrow_schema = _prepare_arrow_task(rows.sparkSession, schema)

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        with _release_unused_memory():
            for columns in function(batches):
                yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return rows.mapInArrow(process_partition, schema)


def map_groups(
    rows: DataFrame,
    key: str,
    function: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Map each ``key`` group to the columns of ``schema``. The caller must bound group sizes."""
    arrow_schema = _prepare_arrow_task(rows.sparkSession, schema)

    def process_group(group: pa.Table) -> pa.Table:
        with _release_unused_memory():
            return pa.Table.from_pydict(
                function(pa.concat_batches(group.to_batches())), arrow_schema
            )

    return rows.groupBy(key).applyInArrow(process_group, schema)


def collect_batch(rows: DataFrame) -> pa.RecordBatch:
    """Collect rows to the driver as one Arrow batch. The caller must bound the row count."""
    table = rows.toArrow()
    return pa.record_batch(
        [column.combine_chunks() for column in table.columns], table.schema
    )


@contextmanager
def _release_unused_memory() -> Iterator[None]:
    """Release freed memory to the OS before and after the wrapped block.

    Spark reuses its Python workers, and the Arrow and glibc allocators do not share free memory.
    A worker would otherwise grow to the sum of the peak usage of every stage it has run.
    """
    malloc_trim = getattr(ctypes.pythonapi, "malloc_trim", lambda _: None)

    def release() -> None:
        pa.default_memory_pool().release_unused()
        malloc_trim(0)

    release()
    yield
    release()


def _prepare_arrow_task(spark: SparkSession, schema: str) -> pa.Schema:
    _ship_package(spark)
    set_defaults(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 * CHUNK_BYTES)}
    )
    return to_arrow_schema(StructType.fromDDL(schema))


def _ship_package(spark: SparkSession) -> None:
    """Ship the package source to the executors once, so they do not need it installed."""
    sc = spark.sparkContext
    if not _PACKAGE_DIR.is_dir() or any(
        path.endswith(_PACKAGE_ZIP_NAME) for path in sc.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for source in _PACKAGE_DIR.rglob("*.py"):
            archive.write(source, source.relative_to(_PACKAGE_DIR.parent))
    app_folder = Folder(spark, application_folder(spark))
    sc.addPyFile(app_folder.write_file(_PACKAGE_ZIP_NAME, buffer.getvalue()))
