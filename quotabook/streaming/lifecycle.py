"""Streaming jobs that update subscription state from billing events."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quotabook.operators.replay import subscription_changes
from quotabook.plans.lifecycle import (
    LIFECYCLE_TABLES,
    EventReplay,
    EventRouting,
    apply_deliveries,
)
from quotabook.sources.ids import MaxIdTracker
from quotabook.sources.outputs import SUBSCRIPTION_CHANGES
from quotabook.sources.schemas import DELIVERIES, SUBSCRIPTIONS, USERS
from quotabook.sources.store import Store
from quotabook.streaming.intake import ingest_batch
from quotabook.streaming.runner import Progress, FileStreamSource, start_publishing


def start_lifecycle(
    source: FileStreamSource, store: Store, checkpoint: str, secret: str
) -> StreamingQuery:
    """Keep the store's accounts, subscriptions, history and event log up to date.

    Each micro-batch runs the batch job, so the result is independent of batch boundaries. Redeliveries are
    deduplicated against the stored event log; there is no watermark, so late events are never dropped.
    """
    id_tracker = MaxIdTracker(store, *LIFECYCLE_TABLES)

    def handle_batch(batch_df: DataFrame, progress: Progress) -> None:
        apply_deliveries(store, batch_df, secret, id_tracker, progress)

    return start_publishing(
        source.read(store.spark, DELIVERIES), source, store, checkpoint, handle_batch
    )


def start_change_feed(
    source: FileStreamSource, output: Store, checkpoint: str, secret: str
) -> StreamingQuery:
    """Append each event's effect on its account's primary subscription to subscription_changes.

    `output` is a fork of the billing store. Account state is kept there with no idle timeout, so the
    feed never writes to the billing store itself.
    """
    id_tracker = MaxIdTracker(output, USERS, SUBSCRIPTIONS)

    def handle_batch(batch_df: DataFrame, progress: Progress) -> None:
        ingested = ingest_batch(batch_df, output, secret)
        routing = EventRouting(output, ingested.events, id_tracker)
        replay = EventReplay(routing)
        changes_df = subscription_changes(replay.steps)
        output.publish(
            append={
                SUBSCRIPTION_CHANGES: changes_df,
                USERS: routing.new_users(),
                **ingested.appends,
            },
            upsert={SUBSCRIPTIONS: replay.changed_subscriptions()},
            progress={**id_tracker.marks(), **progress},
        )

    return start_publishing(
        source.read(output.spark, DELIVERIES), source, output, checkpoint, handle_batch
    )
