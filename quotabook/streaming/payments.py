"""Streaming jobs that monitor payments."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from quotabook.functions.times import timestamp_literal
from quotabook.operators import payments
from quotabook.sources.outputs import (
    BILLING_EVENTS,
    CHECKOUT_PAYMENTS,
    FAILURE_STREAKS,
    PAYMENT_ALERTS,
)
from quotabook.sources.schemas import DELIVERIES
from quotabook.sources.scratch import materialize
from quotabook.sources.store import Store
from quotabook.sources.tables import conform_to_schema
from quotabook.streaming.intake import ingest_batch
from quotabook.streaming.runner import Progress, FileStreamSource, start_publishing


def start_failure_alerts(
    source: FileStreamSource, output: Store, checkpoint: str, secret: str
) -> StreamingQuery:
    """Append every failed payment to payment_alerts, with the customer's consecutive failure count."""

    def handle_batch(batch_df: DataFrame, progress: Progress) -> None:
        ingested = ingest_batch(batch_df, output, secret)
        customers_df = ingested.events.select("customer_id").distinct()
        streaks_df = output.read(FAILURE_STREAKS).join(
            customers_df, "customer_id", "left_semi"
        )
        alerts_df = materialize(payments.failure_alerts(ingested.events, streaks_df))
        output.publish(
            append={PAYMENT_ALERTS: alerts_df, **ingested.appends},
            upsert={
                FAILURE_STREAKS: payments.current_failure_streaks(
                    ingested.events, alerts_df
                )
            },
            progress=progress,
        )

    return start_publishing(
        source.read(output.spark, DELIVERIES), source, output, checkpoint, handle_batch
    )


def start_checkout_payments(
    source: FileStreamSource,
    output: Store,
    checkpoint: str,
    secret: str,
    tolerance: timedelta = timedelta(hours=1),
) -> StreamingQuery:
    """Maintain checkout_payments: insert each checkout immediately and update it when its payment arrives.

    Each batch rematches only the checkouts within `tolerance` of its time range. A stream-stream join
    would instead pair every checkout of a high-volume subscription with every one of its payments.
    """

    def handle_batch(batch_df: DataFrame, progress: Progress) -> None:
        ingested = ingest_batch(batch_df, output, secret)

        def in_batch_range(time_col: str, margin: timedelta) -> Column:
            return col(time_col).between(
                timestamp_literal(ingested.first_arrival - margin),
                timestamp_literal(ingested.last_arrival + margin),
            )

        first_day = (ingested.first_arrival - 2 * tolerance).date().isoformat()
        recent_df = output.read(BILLING_EVENTS, lambda day: day >= first_day)
        previous_df = recent_df.filter(in_batch_range("received_at", 2 * tolerance))
        matches_df = payments.match_payments(
            previous_df.unionByName(conform_to_schema(ingested.events, BILLING_EVENTS)),
            tolerance,
        )
        output.publish(
            append={BILLING_EVENTS: ingested.events, **ingested.appends},
            upsert={
                CHECKOUT_PAYMENTS: matches_df.filter(
                    in_batch_range("checkout_at", tolerance)
                )
            },
            progress=progress,
        )

    return start_publishing(
        source.read(output.spark, DELIVERIES), source, output, checkpoint, handle_batch
    )
