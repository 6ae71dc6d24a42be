"""Ingestion of verified, deduplicated billing events, shared by the other webhook delivery streams.

Deduplication state is kept in the output store's tables. Spark's streaming deduplication would keep an
arbitrary copy of an event rather than the first, and shuffle all duplicates of a hot key to one task.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros
from pyspark.sql.streaming import StreamingQuery

from quotabook.functions.times import EPOCH, timestamp_literal
from quotabook.operators import deliveries
from quotabook.sources.outputs import BILLING_EVENTS, REFUSED_DELIVERIES, SEEN_EVENTS
from quotabook.sources.schemas import DELIVERIES, Tables
from quotabook.sources.scratch import materialize
from quotabook.sources.store import Store
from quotabook.streaming.runner import Progress, FileStreamSource, start_publishing

# Lookback window for detecting redeliveries in the intake stream. Matches the event log's retention period.
EVENT_DEDUP_WINDOW = timedelta(days=90)


@dataclass(frozen=True)
class IngestedBatch:
    """The new events, rejected deliveries and arrival time range of one micro-batch."""

    events: DataFrame
    refused: DataFrame
    first_arrival: datetime
    last_arrival: datetime

    @property
    def appends(self) -> Tables:
        """The rows that must be published so later batches can deduplicate against these events."""
        return {SEEN_EVENTS: self.events, REFUSED_DELIVERIES: self.refused}


def ingest_batch(batch_df: DataFrame, output: Store, secret: str) -> IngestedBatch:
    """Validate a batch and deduplicate it against all events seen by `output`, with no time limit."""
    ingested = _ingest_batch(
        batch_df,
        secret,
        lambda events_df, _: output.read_around(SEEN_EVENTS, events_df),
    )
    return replace(ingested, events=materialize(ingested.events))


def start_event_intake(
    source: FileStreamSource,
    output: Store,
    checkpoint: str,
    secret: str,
    memory: timedelta = EVENT_DEDUP_WINDOW,
) -> StreamingQuery:
    """Append each event's first accepted delivery to billing_events, and rejections to refused_deliveries.

    Deduplication reads billing_events only for the `memory` lookback window, so batch cost does not grow over time.
    """

    def read_recent_events(_: DataFrame, first_arrival: datetime) -> DataFrame:
        cutoff = first_arrival - memory
        recent_df = output.read(
            BILLING_EVENTS, lambda day: day >= cutoff.date().isoformat()
        )
        return recent_df.filter(col("received_at") >= timestamp_literal(cutoff))

    def handle_batch(batch_df: DataFrame, progress: Progress) -> None:
        ingested = _ingest_batch(batch_df, secret, read_recent_events)
        output.publish(
            append={
                BILLING_EVENTS: ingested.events,
                REFUSED_DELIVERIES: ingested.refused,
            },
            progress=progress,
        )

    return start_publishing(
        source.read(output.spark, DELIVERIES), source, output, checkpoint, handle_batch
    )


def _ingest_batch(
    batch_df: DataFrame,
    secret: str,
    read_seen_events: Callable[[DataFrame, datetime], DataFrame],
) -> IngestedBatch:
    """Validate a batch and deduplicate it against the result of `read_seen_events(accepted_df, first_arrival)`."""
    validated_df = materialize(
        deliveries.validate_deliveries(batch_df, secret).drop("payload")
    )
    arrival_micros = unix_micros("received_at")
    first_arrival, last_arrival = (
        EPOCH + timedelta(microseconds=micros or 0)
        for micros in validated_df.agg(
            F.min(arrival_micros), F.max(arrival_micros)
        ).first()
    )
    accepted_df = deliveries.accepted(validated_df)
    unseen_df = deliveries.filter_unseen_events(
        accepted_df, read_seen_events(accepted_df, first_arrival).select("event_id")
    )
    events_df = unseen_df.drop("deliveries", "last_received_at")
    return IngestedBatch(
        events_df, deliveries.refused(validated_df), first_arrival, last_arrival
    )
