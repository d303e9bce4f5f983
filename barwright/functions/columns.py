"""General helpers for combining columns and defining window frames."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import col, concat_ws, explode, lit, sequence, when


def as_column(value: Column | str) -> Column:
    """Convert a column name to a ``Column``, or return an existing ``Column`` unchanged."""
    return col(value) if isinstance(value, str) else value


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its mapping key, for use in ``select`` or ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with SQL ``OR``."""
    return reduce(operator.or_, conditions)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with SQL ``AND``."""
    return reduce(operator.and_, conditions)


def sum_of(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns."""
    return reduce(operator.add, columns)


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the conditions that are true."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )


def explode_part_indices(num_parts: Column | str) -> Column:
    """Explode each row into one row per index from 0 to ``num_parts - 1``."""
    return explode(sequence(lit(0), as_column(num_parts) - 1))


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return a window frame covering all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_frame(window: WindowSpec) -> WindowSpec:
    """Return a window frame covering all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def unbounded_frame(window: WindowSpec) -> WindowSpec:
    """Return a window frame covering the entire partition."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
