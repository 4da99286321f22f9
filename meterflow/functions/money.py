"""Monetary aggregates and tip percentage."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterflow.functions.columns import ColumnOrName, to_column

SUM_DECIMALS = 6


def round_amount(amount: ColumnOrName) -> Column:
    """Round off floating-point error so that offsetting amounts sum to exactly zero."""
    return F.round(amount, SUM_DECIMALS)


def tip_percent(tip: ColumnOrName, total: ColumnOrName) -> Column:
    """Return the tip as a percentage of the pre-tip total, or null if that total is zero."""
    return F.try_divide(100 * to_column(tip), to_column(total) - to_column(tip))


def tip_metrics(tip: Column, total: Column) -> list[Column]:
    """Build the ``tip_sum``, ``total_sum`` and ``tip_percent`` columns from tip and total sums."""
    tip = round_amount(tip)
    total = round_amount(total)
    return [
        tip.alias("tip_sum"),
        total.alias("total_sum"),
        tip_percent(tip, total).alias("tip_percent"),
    ]


def sum_tips(
    tip: ColumnOrName = "tip_delta", total: ColumnOrName = "total_delta"
) -> list[Column]:
    """Return aggregate expressions for ``tip_sum``, ``total_sum`` and ``tip_percent``."""
    return tip_metrics(F.sum(tip), F.sum(total))
