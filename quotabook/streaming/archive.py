"""Replay an archived log through a streaming job, to backfill a new output or test the job on real traffic."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from quotabook.sources.scratch import new_scratch_path, scratch_scope
from quotabook.streaming.runner import FileStreamSource


def replay_archive(
    log_df: DataFrame,
    arrival_col: str,
    start_query: Callable[[FileStreamSource, str], StreamingQuery],
    num_batches: int = 3,
) -> None:
    """Replay the log through a stream in roughly equal batches, ordered by `arrival_col`.

    `start_query` takes the source and checkpoint location, and is called once per batch to resume the stream.
    """
    spark = log_df.sparkSession
    percentiles = [
        (batch_index + 1) / num_batches for batch_index in range(num_batches)
    ]
    upper_bounds = (
        log_df.select(percentile_approx(arrival_col, percentiles))
        .toArrow()[0][0]
        .as_py()
        or []
    )
    cutoffs = sorted(set(upper_bounds[:-1]))
    with scratch_scope(spark):
        input_dir = new_scratch_path(spark, "inbox")
        checkpoint = new_scratch_path(spark, "checkpoint")
        remaining_df = log_df
        for cutoff in [*cutoffs, None]:
            in_batch = lit(True) if cutoff is None else col(arrival_col) <= lit(cutoff)
            remaining_df.filter(in_batch).write.mode("append").parquet(input_dir)
            remaining_df = remaining_df.filter(~in_batch)
            start_query(FileStreamSource(input_dir), checkpoint).awaitTermination()
