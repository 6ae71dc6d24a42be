"""Skew-tolerant running aggregates per key.

Each hot key is split into consecutive chunks so that its rows do not all go to one task. A running
aggregate over the per-chunk partial aggregates gives each chunk its initial values, and then all
chunks are scanned in parallel.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    desc_nulls_first,
    isnotnull,
    last,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from quotabook.functions.columns import ColumnOrName, as_column
from quotabook.scaling.hot_keys import HotKeys, find_hot_keys

_POSITION = "_position"
_PIECE = "_piece"


@dataclass(frozen=True)
class RunningAggregate:
    """A per-row expression and its aggregate function, which defaults to the nearest non-null value."""

    value: Column
    aggregate: Callable[[str], Column] | None = None

    def along_window(self, name: str) -> Column:
        return self.aggregate(name) if self.aggregate else last(name, ignorenulls=True)

    def within_piece(self, name: str, backwards: bool) -> Column:
        if self.aggregate:
            return self.aggregate(name)
        return (min_by if backwards else max_by)(
            name, when(isnotnull(name), col(_POSITION))
        )


def total(value: ColumnOrName) -> RunningAggregate:
    return RunningAggregate(as_column(value).cast("bigint"), F.sum)


def least(value: ColumnOrName) -> RunningAggregate:
    return RunningAggregate(as_column(value), F.min)


def greatest(value: ColumnOrName) -> RunningAggregate:
    return RunningAggregate(as_column(value), F.max)


def nearest(value: ColumnOrName) -> RunningAggregate:
    """Return an aggregate that takes the nearest non-null value."""
    return RunningAggregate(as_column(value))


def initial_value(data_type: str) -> RunningAggregate:
    """Return an aggregate that propagates each key's value in `start` to all of its rows."""
    return nearest(lit(None).cast(data_type))


def with_preceding(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
    start: DataFrame | None = None,
) -> DataFrame:
    """Add a column for each entry in `aggregates`, computed over the preceding rows with the same key.

    `order_by` must be unique within a key. An aggregate over no rows is null. `start` may hold one
    row per key with initial values under the same column names, treated as that key's first row.
    `rows` is read more than once, so it should be a scan or a materialized table.
    """
    return _Scan(aggregates, backwards=False).run(rows, keys, order_by, start)


def with_following(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Like `with_preceding`, but aggregate over the following rows with the same key."""
    return _Scan(aggregates, backwards=True).run(rows, keys, order_by, None)


@dataclass(frozen=True)
class _Scan:
    running: Mapping[str, RunningAggregate]
    backwards: bool

    def run(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        start: DataFrame | None,
    ) -> DataFrame:
        position = struct(*order_by)
        hot_keys = find_hot_keys(rows, keys, position)
        rows = rows.withColumns(
            {_POSITION: position}
            | {name: agg.value for name, agg in self.running.items()}
        )

        partition_by, initial_df = keys, start
        if hot_keys is not None:
            partition_by = [*keys, _PIECE]
            initial_df = self._piece_openings(rows, hot_keys, start)
            rows = hot_keys.with_piece(rows, _POSITION, _PIECE)
        if initial_df is not None:
            # Initial values have a null position, so they sort before the data rows.
            rows = rows.unionByName(initial_df, allowMissingColumns=True)
        return (
            self._window(rows, partition_by, _POSITION)
            .filter(isnotnull(_POSITION))
            .drop(_POSITION, _PIECE)
        )

    def _window(
        self, rows: DataFrame, partition_by: Sequence[str], order_by: str
    ) -> DataFrame:
        sort_fn = desc_nulls_first if self.backwards else asc_nulls_first
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(sort_fn(order_by))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return rows.withColumns(
            {
                name: agg.along_window(name).over(window)
                for name, agg in self.running.items()
            }
        )

    def _piece_openings(
        self, rows: DataFrame, hot_keys: HotKeys, start: DataFrame | None
    ) -> DataFrame:
        """Compute each chunk's initial values from `start` and the chunks before it in scan order."""
        partials_df = (
            hot_keys.with_piece(rows, _POSITION, _PIECE, "inner")
            .groupBy(*hot_keys.keys, _PIECE)
            .agg(
                *(
                    agg.within_piece(name, self.backwards).alias(name)
                    for name, agg in self.running.items()
                )
            )
        )
        if start is None:
            return self._window(partials_df, hot_keys.keys, _PIECE)
        hot_start_df = hot_keys.attach(start, "left_semi").withColumn(_PIECE, lit(-1))
        partials_df = partials_df.unionByName(hot_start_df, allowMissingColumns=True)
        later_chunks_df = self._window(partials_df, hot_keys.keys, _PIECE).filter(
            col(_PIECE) > 0
        )
        return later_chunks_df.unionByName(
            start.withColumn(_PIECE, lit(0)), allowMissingColumns=True
        )
