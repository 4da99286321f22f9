"""Skew-tolerant window functions over the preceding rows of each key.

``Window.partitionBy(key)`` sends all rows of a key to one task. This module uses a bounded sample
to detect hot keys and choose boundaries that split them into evenly sized slices. The window then
runs per slice. State carries over through a copy of the boundary row, or through one summary row
per preceding slice, so the full rows are still shuffled only once. Without hot keys, the plan is a
plain window.

Boundaries affect only partitioning, never the result. They are literals in the plan, so a retried
task sees the same rows. The input is read more than once: materialize it first if it is expensive
to compute.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from meterflow.functions.columns import ColumnOrName, to_column
from meterflow.session import shuffle_partitions

MIN_SLICE_ROWS = 200
MAX_SLICES = 20_000
SLICES_PER_PARTITION = 4
SAMPLES_PER_SLICE = 32

_SLICING_COLUMNS = ("_position", "_slice", "_is_at_cut")


@dataclass(frozen=True)
class PrecedingAggregate:
    """An aggregate of ``value`` over the rows preceding the current row.

    ``accumulate`` computes the aggregate over an ordered window, and ``summarize`` computes it over
    the unordered rows of a slice. ``resume`` merges a row's result within its slice with the state
    carried over from preceding slices.
    """

    value: Column
    accumulate: Callable[[Column], Column]
    summarize: Callable[[Column], Column]
    resume: Callable[[Column, Column], Column]

    def alone(self, window: WindowSpec) -> Column:
        """Evaluate the aggregate over an unsliced window, with no carried-over state."""
        return self.resume(self.accumulate(self.value).over(window), F.lit(None))


def last_before(value: ColumnOrName) -> PrecedingAggregate:
    """Return the last non-null preceding value."""
    return PrecedingAggregate(
        to_column(value),
        accumulate=lambda v: F.last(v, ignorenulls=True),
        summarize=lambda v: F.max_by(v, F.when(v.isNotNull(), F.col("_position"))),
        resume=F.coalesce,
    )


def lag_before(value: ColumnOrName) -> PrecedingAggregate:
    """Like ``last_before``, but carry over the boundary row's value, which must never be null."""
    return replace(
        last_before(value), summarize=lambda v: F.max(F.when(F.col("_is_at_cut"), v))
    )


def max_before(value: ColumnOrName) -> PrecedingAggregate:
    """Return the maximum preceding value, or null if there is none."""
    return PrecedingAggregate(to_column(value), F.max, F.max, F.greatest)


def min_before(value: ColumnOrName) -> PrecedingAggregate:
    """Return the minimum preceding value, or null if there is none."""
    return PrecedingAggregate(to_column(value), F.min, F.min, F.least)


def sum_before(value: ColumnOrName) -> PrecedingAggregate:
    """Return the sum of the preceding values, or 0 if there are none."""
    return PrecedingAggregate(
        to_column(value), F.sum, F.sum, lambda a, b: F.zeroifnull(a) + F.zeroifnull(b)
    )


def count_before() -> PrecedingAggregate:
    """Return the number of preceding rows."""
    return sum_before(F.lit(1))


def with_previous(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **values: ColumnOrName
) -> DataFrame:
    """Add lagged values from the previous row with the same key."""
    return SlicedOrdering(rows, keys, order).with_previous(rows, **values)


def look_back(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **aggregates: PrecedingAggregate,
) -> DataFrame:
    """Add aggregates over all preceding rows with the same key."""
    return SlicedOrdering(rows, keys, order).look_back(rows, aggregates)


def add_row_numbers(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number per key. If ``keys`` is empty, rows are numbered globally."""
    numbered = look_back(rows, keys, order, **{output_col: count_before()})
    return numbered.withColumn(output_col, F.col(output_col) + 1)


@dataclass(frozen=True)
class _SliceBoundaries:
    positions: Column
    count: int
    key_hashes: list[int]


class SlicedOrdering:
    """A per-key row ordering, with boundaries that split hot keys into small slices.

    ``order`` names integer, boolean or string columns that together are unique within a key.
    Methods expect the same rows the ordering was built from, optionally with extra columns. Pass
    the row count as ``size`` to avoid an extra scan.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        size: int | None = None,
    ):
        self._rows = rows
        self._keys = list(keys)
        self._order = list(order)
        self._key_hash = F.xxhash64(*keys) if keys else F.lit(0)
        self._position = F.struct(self._key_hash.alias("_key_hash"), *order)
        self._cuts = self._find_cuts(rows, rows.count() if size is None else size)

    def with_previous(self, rows: DataFrame, **values: ColumnOrName) -> DataFrame:
        """Add lagged values from the previous row, or nulls for the first row of each key."""

        def build_lag_columns(keys: Sequence[str]) -> dict[str, Column]:
            window = Window.partitionBy(*keys).orderBy(*self._order)
            return {name: F.lag(value).over(window) for name, value in values.items()}

        if self._cuts is None:
            return rows.withColumns(build_lag_columns(self._keys))
        slice_offsets = F.when(F.col("_is_at_cut"), F.lit([0, 1])).otherwise(F.lit([0]))
        return (
            self._sliced(rows)
            .withColumn("_copy", F.explode(slice_offsets))
            .withColumn("_slice", F.col("_slice") + F.col("_copy"))
            .withColumns(build_lag_columns([*self._keys, "_slice"]))
            .filter("_copy = 0")
            .drop(*_SLICING_COLUMNS, "_copy")
        )

    def look_back(
        self, rows: DataFrame, *passes: Mapping[str, PrecedingAggregate]
    ) -> DataFrame:
        """Add the aggregate columns of each pass, shuffling the full rows only once.

        The first pass uses the ordering's source columns; later passes may also use earlier output.
        """
        if self._cuts is None:
            window = _preceding_rows_window(self._keys, self._order)
            for aggregates in passes:
                rows = rows.withColumns(
                    {n: agg.alone(window) for n, agg in aggregates.items()}
                )
            return rows
        summary_input = self._sliced(self._rows)
        # Repartition first to keep derived columns out of the shuffle.
        rows = self._sliced(rows).repartition(*self._keys, "_slice")
        for aggregates in passes:
            rows = summary_input = self._look_back_in_slices(
                rows, summary_input, aggregates
            )
        return rows.drop(*_SLICING_COLUMNS)

    def with_slice(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add each row's slice index, or null if its key is too small to need slicing."""
        if self._cuts is None:
            return rows.withColumn(output_col, F.lit(None).cast("int"))
        return (
            self._sliced(rows)
            .withColumn(output_col, F.col("_slice"))
            .drop(*_SLICING_COLUMNS)
        )

    def _is_cut(self) -> Column:
        return self._key_hash.isin(self._cuts.key_hashes)

    def _sliced(self, rows: DataFrame) -> DataFrame:
        """Add ``_slice`` to hot-key rows: the number of boundaries before their ``_position``.

        Uses a binary search with one projection per step, which keeps it in generated code.
        """
        is_hot_key = self._is_cut()
        slice_index = F.col("_slice")
        rows = rows.withColumn("_position", F.when(is_hot_key, self._position))
        rows = rows.withColumn("_slice", F.when(is_hot_key, 0))
        for power in reversed(range(self._cuts.count.bit_length())):
            is_past_boundary = F.col("_position") > F.get(
                self._cuts.positions, slice_index + (2**power - 1)
            )
            rows = rows.withColumn(
                "_slice", slice_index + F.when(is_past_boundary, 2**power).otherwise(0)
            )
        next_boundary = F.get(self._cuts.positions, slice_index)
        return rows.withColumn("_is_at_cut", F.col("_position") == next_boundary)

    def _look_back_in_slices(
        self,
        rows: DataFrame,
        summary_input: DataFrame,
        aggregates: Mapping[str, PrecedingAggregate],
    ) -> DataFrame:
        slice_key = [*self._keys, "_slice"]
        summaries = (
            summary_input.filter(self._is_cut())
            .groupBy(*slice_key)
            .agg(
                *(
                    agg.summarize(agg.value).alias(name)
                    for name, agg in aggregates.items()
                )
            )
        )
        preceding_slices = _preceding_rows_window(self._keys, ["_slice"])
        # At most two rows per boundary, so MAX_SLICES bounds both this window and the broadcast.
        carryover = summaries.select(
            F.struct(*slice_key).alias("_heir"),
            F.struct(
                *(
                    agg.accumulate(F.col(n)).over(preceding_slices).alias(n)
                    for n, agg in aggregates.items()
                )
            ).alias("_inherited"),
        )
        window = _preceding_rows_window(slice_key, self._order)
        partial_aggs = {
            name: agg.accumulate(agg.value).over(window)
            for name, agg in aggregates.items()
        }
        merged_aggs = {
            n: agg.resume(F.col(n), F.col("_inherited")[n])
            for n, agg in aggregates.items()
        }
        join_conditions = [
            F.col(name).eqNullSafe(F.col("_heir")[name]) for name in self._keys
        ]
        join_conditions.append(F.col("_slice") == F.col("_heir._slice"))
        return (
            rows.withColumns(partial_aggs)
            .join(F.broadcast(carryover), join_conditions, "left")
            .withColumns(merged_aggs)
            .drop("_heir", "_inherited")
        )

    def _find_cuts(self, rows: DataFrame, size: int) -> _SliceBoundaries | None:
        """Sort a sample and place a boundary wherever a single key fills an entire slice."""
        num_slices = min(
            SLICES_PER_PARTITION * shuffle_partitions(rows.sparkSession),
            size // MIN_SLICE_ROWS,
            MAX_SLICES,
        )
        if num_slices < 2:
            return None
        step = min(SAMPLES_PER_SLICE, size // num_slices)
        positions = rows.select(self._position.alias("position"))
        is_boundary = (
            f"i % {step} = 0 and p._key_hash = get(sample, i - {step})._key_hash"
        )
        result = (
            positions.sample(num_slices * step / size, seed=0)
            .agg(F.sort_array(F.collect_list("position")).alias("sample"))
            .selectExpr(f"filter(sample, (p, i) -> {is_boundary}) as cuts")
            .selectExpr(
                "to_json(cuts) text",
                "size(cuts) n",
                "array_distinct(cuts._key_hash) keys",
            )
            .first()
        )
        if not result["n"]:
            return None
        schema = ArrayType(positions.schema["position"].dataType)
        return _SliceBoundaries(
            F.from_json(F.lit(result["text"]), schema), result["n"], result["keys"]
        )


def _preceding_rows_window(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
