"""General-purpose DataFrame helpers."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, count, count_if, desc, explode, row_number


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def with_column_evaluated_once(
    df: DataFrame, name: str, expression: Column
) -> DataFrame:
    """Add a column that is evaluated once per row, regardless of how many downstream filters reference it.

    Catalyst inlines a regular column's expression into every filter that references it, which would
    parse the same JSON several times. Generator output is not inlined.
    """
    return df.select("*", explode(array(expression)).alias(name))


def count_by_condition(
    df: DataFrame, conditions: dict[str, Column | None]
) -> DataFrame:
    """Count rows matching each condition in a single pass, as `metric`, `total` rows. None matches all rows."""
    count_exprs = [
        (count("*") if condition is None else count_if(condition)).alias(metric)
        for metric, condition in conditions.items()
    ]
    return df.agg(*count_exprs).unpivot([], None, "metric", "total")


def newest(df: DataFrame, limit: int) -> DataFrame:
    """Return the latest `limit` rows by `created_at` and then `id`, with a 1-based rank in `position`."""
    sort_order = (desc("created_at"), desc("id"))
    # The limit runs as a per-partition top-N, so the unpartitioned window processes at most `limit` rows.
    return (
        df.orderBy(*sort_order)
        .limit(limit)
        .withColumn("position", row_number().over(Window.orderBy(*sort_order)))
    )
