"""Join helpers for the few cases that Spark does not optimize well on its own.

Adaptive query execution (AQE) splits a skewed partition when both join sides come directly from a shuffle,
so this library uses plain joins for lookups into stored or materialized tables. AQE cannot do this when the
other side is an aggregate or a join on the same key, or when the skew is on the null-padded side of an outer join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from quotabook.scaling.hot_keys import SPLIT_POINTS_COLUMN, find_hot_keys
from quotabook.scaling.sizes import fits_broadcast_threshold
from quotabook.sources.scratch import materialize


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
) -> DataFrame:
    """Compute `left.join(right, on, how)`, salting each hot key of `left` to distribute it across tasks.

    Only `right` rows that match hot keys are replicated; without hot keys this is a plain join.
    `spread_by` must be a non-null column of `left` that distinguishes rows with the same key. `left`
    is read more than once, so it should be a scan or a materialized table.
    """
    keys = [on] if isinstance(on, str) else list(on)
    row_hash = xxhash64(spread_by)
    hot_keys = (
        None if fits_broadcast_threshold(left) else find_hot_keys(left, keys, row_hash)
    )
    if hot_keys is None:
        return left.join(right, keys, how)

    num_salts = when(
        isnotnull(SPLIT_POINTS_COLUMN), size(SPLIT_POINTS_COLUMN)
    ).otherwise(1)
    salted = (
        hot_keys.attach(left)
        .withColumn("_salt", pmod(row_hash, num_salts).cast("int"))
        .drop(SPLIT_POINTS_COLUMN)
    )
    # Null can be a hot key, but null join keys never match, so those rows need no replication.
    is_replicated = expr(
        " AND ".join(f"{column} IS NOT NULL" for column in (SPLIT_POINTS_COLUMN, *keys))
    )
    salts = sequence(lit(0), when(is_replicated, num_salts - 1).otherwise(0))
    replicas = (
        hot_keys.attach(right)
        .withColumns({"_copied": is_replicated, "_salt": explode(salts)})
        .drop(SPLIT_POINTS_COLUMN)
    )
    joined = salted.join(replicas, [*keys, "_salt"], how)
    if how in ("right", "full"):
        # A hot key always has matches in `left`, so unmatched replicas are salting artifacts and must be dropped.
        joined = joined.filter(col(spread_by).isNotNull() | ~col("_copied"))
    return joined.drop("_salt", "_copied")


def prefilter_by_keys(table: DataFrame, batch: DataFrame, join_key: str) -> DataFrame:
    """Filter `table` to the join keys in `batch` if the table is large and the batch small; else return it unchanged.

    Spark cannot broadcast the left side of a left or anti-join, and would shuffle the table for every
    micro-batch. A semi-join in the opposite direction needs only a scan.
    """
    batch_keys = batch.select(join_key)
    if fits_broadcast_threshold(table.select(join_key)) or not fits_broadcast_threshold(
        batch_keys
    ):
        return table
    return table.join(batch_keys, join_key, "left_semi")


def prefilter_and_materialize(
    table: DataFrame, batch: DataFrame, join_key: str
) -> DataFrame:
    """Apply `prefilter_by_keys` and materialize any filtered result so a large table is scanned only once."""
    filtered = prefilter_by_keys(table, batch, join_key)
    return table if filtered is table else materialize(filtered)
