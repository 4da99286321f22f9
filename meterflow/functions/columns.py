"""Small helpers for working with columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def to_column(col: ColumnOrName) -> Column:
    return F.col(col) if isinstance(col, str) else col


def evaluate_once(expr: Column) -> Column:
    """Prevent the optimizer from inlining and re-evaluating an expensive expression in filters.

    The result must be selected directly, for example by ``withColumn``.
    """
    return F.explode(F.array(expr))


def is_true(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return condition.eqNullSafe(True)


def select_and_rename(df: DataFrame, **aliases: str) -> DataFrame:
    """Select and rename columns, given as ``old_name="new_name"``."""
    return df.select(*(F.col(old).alias(new) for old, new in aliases.items()))
