"""Assign unique row ids without moving all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    xxhash64,
)

from quotabook.scaling.sizes import shuffle_partitions
from quotabook.sources.scratch import materialize

# monotonically_increasing_id() stores the row index in this many low bits and the partition id above them.
_ROW_BITS = 33
_BUCKETS_PER_PARTITION = 16


def with_ids(
    df: DataFrame, key_columns: Sequence[str], after: int, name: str = "id"
) -> DataFrame:
    """Add unique, deterministic ids greater than `after`, using a single shuffle.

    Rows are hashed into buckets that are numbered independently, with ids interleaved across buckets.
    `key_columns` must uniquely identify a row. The first column determines the bucket, so only a few
    rows may share a value in it; among those rows, ids increase with the remaining key columns.
    """
    num_buckets = _BUCKETS_PER_PARTITION * shuffle_partitions(df.sparkSession)
    row_index = (
        F.row_number()
        .over(Window.partitionBy("_lane").orderBy(*key_columns))
        .cast("bigint")
        - 1
    )
    bucketed_df = df.withColumn("_lane", pmod(xxhash64(key_columns[0]), num_buckets))
    return bucketed_df.withColumn(
        name, row_index * num_buckets + col("_lane") + (after + 1)
    ).drop("_lane")


def with_ordered_ids(
    df: DataFrame, order_by: Sequence[str], after: int = 0, name: str = "id"
) -> DataFrame:
    """Add unique ids greater than `after` that increase with `order_by`, which must uniquely identify a row.

    Each range partition gets an id range the size of the largest partition, so there are few gaps.
    A retried task produces the same row order, and the rows are materialized immediately, so all
    readers of the result see the same ids.
    """
    partition_id = shiftright("_slot", _ROW_BITS)
    row_number = col("_slot").bitwiseAND(2**_ROW_BITS - 1) + 1
    observation = Observation()
    indexed_df = df.orderBy(*order_by).withColumn(
        "_slot", monotonically_increasing_id()
    )
    indexed_df = materialize(
        indexed_df.observe(
            observation, coalesce(F.max(row_number), lit(0)).alias("rows")
        )
    )
    return indexed_df.withColumn(
        name, partition_id * observation.get["rows"] + row_number + after
    ).drop("_slot")
