"""Helpers for composing column expressions."""

from collections.abc import Callable

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Spark does not eliminate common subexpressions in lambdas."""
    return F.get(F.transform(F.array(value), lambda x: func(x)), 0)


def percent_of_group(count_col: str, *group_cols: str) -> Column:
    """Return a count as a percentage of its group total. Intended for aggregated data, where groups are small."""
    return (
        F.col(count_col)
        * 100.0
        / F.sum(count_col).over(Window.partitionBy(*group_cols))
    )
