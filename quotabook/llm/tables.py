"""Helpers that isolate an operator's intermediate tables and columns from its caller."""

import uuid
from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, xxhash64

from quotabook.scaling.sizes import broadcast_if_within_limit
from quotabook.sources.scratch import new_scratch_path, scratch_scope

# Measured as Parquet size. Avoiding a shuffle of the whole corpus justifies a higher threshold than most joins use.
_BROADCAST_THRESHOLD_BYTES = 8 * 2**20


def settled[**Arguments](
    operator: Callable[Arguments, DataFrame],
) -> Callable[Arguments, DataFrame]:
    """Run the operator eagerly, materialize its result in the shared directory and delete its intermediate tables."""

    @wraps(operator)
    def wrapper(docs: DataFrame, *args, **kwargs) -> DataFrame:
        spark = docs.sparkSession
        result_path = new_scratch_path(spark, "result")
        with scratch_scope(spark):
            result = operator(docs, *args, **kwargs)
            result.write.parquet(result_path)
        return spark.read.schema(result.schema).parquet(result_path)

    return wrapper


def temp_column_name() -> str:
    """Return a unique column name that does not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def text_key() -> Column:
    """Return a hash of `text` that distinguishes documents with a duplicate or null `doc_id`."""
    return xxhash64("text").alias("text_key")


def broadcast_if_small(results: DataFrame) -> DataFrame:
    """Mark a materialized results table for broadcast if it is small. Otherwise the join shuffles both sides."""
    return broadcast_if_within_limit(results, _BROADCAST_THRESHOLD_BYTES)


def join_document_results(
    docs: DataFrame, results: DataFrame, output_col: str
) -> DataFrame:
    """Left join `results` to `docs` as the struct column `output_col`, which is null for unmatched documents.

    `results` must be a table written to storage, with at most one row per `doc_id` and `text_key`.
    """
    result = col(output_col)
    key = temp_column_name()
    condition = col("doc_id").eqNullSafe(result["doc_id"]) & (
        col(key) == result["text_key"]
    )
    # Compute the join key as a separate column so that `text` is shuffled only if it is used downstream.
    keyed = docs.withColumn(key, text_key())
    return keyed.join(
        broadcast_if_small(results).select(struct("*").alias(output_col)),
        condition,
        "left",
    ).drop(key)
