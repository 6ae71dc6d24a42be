"""Detect hot keys with too many rows for one task and compute their split points.

Sampling affects only how the work is partitioned, never the results.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    lit,
    size,
    sort_array,
)

from quotabook.scaling.sizes import shuffle_partitions

MIN_SPLIT_ROWS_SETTING = "spark.quotabook.smallestPieceRows"
SPLIT_POINTS_COLUMN = "_cuts"

_DEFAULT_MIN_SPLIT_ROWS = 1000
_SPLITS_PER_PARTITION = 4
_SAMPLES_PER_SPLIT = 8


@dataclass(frozen=True)
class HotKeys:
    """The hot keys of a DataFrame, each with the sorted split points at which a new split begins."""

    keys: Sequence[str]
    cuts: DataFrame
    most_cuts: int

    def attach(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Broadcast-join split points to hot-key rows. The list size is bounded by the shuffle partition count."""
        join_condition = [
            col(key).eqNullSafe(col(_hot_key_alias(key))) for key in self.keys
        ]
        return df.join(broadcast(self.cuts), join_condition, how).drop(
            *map(_hot_key_alias, self.keys)
        )

    def with_piece(
        self, df: DataFrame, position: str, split_col: str, how: str = "left"
    ) -> DataFrame:
        """Add the count of split points at or before each row's position, using a codegen-friendly binary search."""
        df = self.attach(df, how).withColumn(split_col, lit(0))
        for bit in reversed(range(self.most_cuts.bit_length())):
            can_advance = f"try_element_at({SPLIT_POINTS_COLUMN}, {split_col} + {2**bit}) <= {position}"
            df = df.withColumn(
                split_col, expr(f"{split_col} + if({can_advance}, {2**bit}, 0)")
            )
        return df.drop(SPLIT_POINTS_COLUMN)


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], position: Column
) -> HotKeys | None:
    """Find keys large enough for two or more splits, where a split is a fraction of a shuffle partition.

    This counts and samples `df`, so it should be cheap to read: a scan or a materialized table.
    """
    spark = df.sparkSession
    max_splits = _SPLITS_PER_PARTITION * shuffle_partitions(spark)
    min_split_rows = int(
        spark.conf.get(MIN_SPLIT_ROWS_SETTING, str(_DEFAULT_MIN_SPLIT_ROWS))
    )
    row_count = df.count()
    rows_per_split = max(row_count // max_splits, min_split_rows)
    if row_count < 2 * rows_per_split:
        return None

    stride = min(_SAMPLES_PER_SPLIT, rows_per_split)
    key_positions = df.select(
        *(col(key).alias(_hot_key_alias(key)) for key in keys),
        position.alias("position"),
    )
    split_points = (
        key_positions.sample(stride / rows_per_split, seed=0)
        .groupBy(*map(_hot_key_alias, keys))
        .agg(sort_array(collect_list("position")).alias(SPLIT_POINTS_COLUMN))
        .filter(size(SPLIT_POINTS_COLUMN) >= 2 * stride)
        .withColumn(
            SPLIT_POINTS_COLUMN,
            F.filter(SPLIT_POINTS_COLUMN, lambda _, index: (index + 1) % stride == 0),
        )
    )
    # Collect to the driver once so that every consumer and every retried task sees the same split points.
    collected = split_points.limit(max_splits).toArrow()
    if not collected.num_rows:
        return None
    max_split_points = max(len(points) for points in collected[SPLIT_POINTS_COLUMN])
    return HotKeys(
        keys, spark.createDataFrame(collected, split_points.schema), max_split_points
    )


def _hot_key_alias(key: str) -> str:
    return f"_hot_{key}"
