"""Stateless map-side pre-aggregation of a stream, without a shuffle.

Spark passes all rows for a key to a single state function call, with no partial aggregation.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType


def keep_latest_per_key(
    stream: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    batch_id_col: str | None = None,
) -> DataFrame:
    """Keep the latest row per key in each Arrow batch, reducing hot keys such as a stuck meter.

    If ``batch_id_col`` is set, add a column of that name containing the micro-batch ID.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.sort_by([(name, "descending") for name in order])
            rows = rows.filter(
                ~rows.select(list(keys)).to_pandas().duplicated().to_numpy()
            )
            if batch_id_col:
                batch_id = int(
                    TaskContext.get().getLocalProperty("streaming.sql.batchId")
                )
                rows = rows.append_column(batch_id_col, pa.repeat(batch_id, len(rows)))
            yield rows

    extra_fields = [StructField(batch_id_col, LongType())] if batch_id_col else []
    return stream.mapInArrow(deduplicate, StructType([*stream.schema, *extra_fields]))


def keep_min_max_rows(stream: DataFrame) -> DataFrame:
    """Reduce each Arrow batch to two rows: the per-column minimums and the per-column maximums."""

    def compute_min_max(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                [[pc.min(c), pc.max(c)] for c in batch.columns], batch.schema
            )

    return stream.mapInArrow(compute_min_max, stream.schema)
