"""A streaming job that reports callers who exceed a request quota."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotabook.operators.rate_limits import (
    RULES,
    RateLimitRule,
    find_quota_breaches,
    count_requests_per_window,
)
from quotabook.sources.outputs import QUOTA_BREACHES, REQUEST_COUNTS
from quotabook.sources.schemas import REQUESTS
from quotabook.sources.scratch import materialize
from quotabook.sources.store import Store
from quotabook.streaming.runner import Progress, FileStreamSource, start_publishing


def start_quota_watch(
    source: FileStreamSource,
    output: Store,
    checkpoint: str,
    rules: Sequence[RateLimitRule] = RULES,
) -> StreamingQuery:
    """Maintain quota_breaches. Counts only increase, so a breach may be updated but is never deleted.

    Each batch appends its counts to request_counts and re-aggregates only the affected windows, reading
    only their date partitions. Late requests are therefore always counted, and the stream itself is stateless.
    """
    window_keys = list(QUOTA_BREACHES.key)

    def handle_batch(requests_df: DataFrame, progress: Progress) -> None:
        counts_df = materialize(count_requests_per_window(requests_df, rules))
        previous_df = output.read_around(REQUEST_COUNTS, counts_df).join(
            counts_df, window_keys, "left_semi"
        )
        totals_df = (
            counts_df.unionByName(previous_df)
            .groupBy(window_keys)
            .agg(F.sum("requests").alias("requests"))
        )
        breaches_df = find_quota_breaches(totals_df, rules)
        output.publish(
            append={REQUEST_COUNTS: counts_df},
            upsert={QUOTA_BREACHES: breaches_df},
            progress=progress,
        )

    return start_publishing(
        source.read(output.spark, REQUESTS), source, output, checkpoint, handle_batch
    )
