"""Broadcast and partitioning decisions based on session config and Catalyst size estimates (file size for a scan)."""

from pyspark.sql import DataFrame, SparkSession

_MAX_BROADCAST_BYTES = 1024 * 1024
_MIN_BYTES_PER_CORE = 256 * 1024
# Typical maximum size of a Parquet row group, which a scan cannot split across tasks.
_ROW_GROUP_BYTES = 128 * 1024 * 1024


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before adaptive execution coalesces small ones."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def _estimated_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast_threshold(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within the session's auto-broadcast threshold."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return _estimated_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def broadcast_if_tiny(lookup_df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the lookup table is tiny; otherwise let Spark choose the join strategy.

    Intended for low-cardinality join keys, which a shuffle could not distribute across the cluster.
    """
    return (
        lookup_df.hint("broadcast")
        if _estimated_bytes(lookup_df) <= _MAX_BROADCAST_BYTES
        else lookup_df
    )


def broadcast_if_within_limit(lookup_df: DataFrame, max_bytes: int) -> DataFrame:
    """Add a broadcast hint to a materialized table of at most `max_bytes`, unless auto-broadcast is disabled."""
    broadcast_enabled = (
        lookup_df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
        >= 0
    )
    return (
        lookup_df.hint("broadcast")
        if broadcast_enabled and _estimated_bytes(lookup_df) <= max_bytes
        else lookup_df
    )


def repartition_small_scan(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small scan before expensive per-row work; a large scan already has enough tasks."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = _estimated_bytes(df)
    num_partitions = min(num_cores, size_bytes // _MIN_BYTES_PER_CORE)
    return (
        df.repartition(num_partitions, key)
        if num_partitions > 2 * max(size_bytes // _ROW_GROUP_BYTES, 1)
        else df
    )
