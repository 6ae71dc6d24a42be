"""General-purpose column expressions."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    lit,
    map_from_arrays,
    max_by,
    nullif,
    translate,
    when,
)

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def is_true(flag: ColumnOrName) -> Column:
    """Return the flag with null treated as false, so that it can be negated safely."""
    return as_column(flag).eqNullSafe(True)


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def matching_labels(conditions: dict[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, in input order."""
    labels = [when(condition, label) for label, condition in conditions.items()]
    return array_compact(array(*labels).cast("array<string>"))


def map_from_dict(columns_by_key: dict[str, Column]) -> Column:
    return map_from_arrays(lit(list(columns_by_key)), array(*columns_by_key.values()))


def last_non_null(value: ColumnOrName, order_by: ColumnOrName) -> Column:
    """Aggregate function: return the last non-null value, ordered by `order_by`.

    Wrap the value in a struct if an explicit null should overwrite earlier values.
    """
    value = as_column(value)
    return max_by(value, when(value.isNotNull(), as_column(order_by)))
