"""Queries that replay an archived log through each streaming job in micro-batches and return its output."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quotabook.queries.common import (
    SAMPLE_SECRET,
    get_account_outcomes,
    create_output_store,
    rehearsal,
    stable_key,
)
from quotabook.sources import outputs
from quotabook.sources.schemas import DELIVERIES, REQUESTS
from quotabook.sources.store import Store
from quotabook.streaming.archive import replay_archive
from quotabook.streaming.intake import start_event_intake
from quotabook.streaming.lifecycle import start_change_feed, start_lifecycle
from quotabook.streaming.payments import start_checkout_payments, start_failure_alerts
from quotabook.streaming.quotas import start_quota_watch
from quotabook.streaming.runner import FileStreamSource


def _run_delivery_stream(
    folder: str,
    start: Callable[..., StreamingQuery],
    output: Store,
    secret: str,
    batches: int,
) -> Store:
    def start_query(source: FileStreamSource, checkpoint: str) -> StreamingQuery:
        return start(source, output, checkpoint, secret)

    replay_archive(
        Store(output.spark, folder).read(DELIVERIES),
        "received_at",
        start_query,
        batches,
    )
    return output


def webhook_lifecycle_stream(
    spark: SparkSession, folder: str, secret: str = SAMPLE_SECRET, batches: int = 3
) -> DataFrame:
    """Return the final state of each account after streaming all deliveries."""
    store = _run_delivery_stream(
        folder, start_lifecycle, rehearsal(spark, folder), secret, batches
    )
    return get_account_outcomes(store, Store(spark, folder))


def subscription_change_stream(
    spark: SparkSession, folder: str, secret: str = SAMPLE_SECRET, batches: int = 3
) -> DataFrame:
    """Return the subscription change feed, with the previous and new state in each row."""
    output = _run_delivery_stream(
        folder, start_change_feed, rehearsal(spark, folder), secret, batches
    )
    return output.read(outputs.SUBSCRIPTION_CHANGES).select(
        "event_id",
        stable_key("userid", Store(spark, folder).users, "email").alias("account_key"),
        "received_at",
        "old_plan_id",
        "old_status",
        "plan_id",
        "status",
        "device_limit",
        "current_period_end",
    )


def event_intake_stream(
    spark: SparkSession, folder: str, secret: str = SAMPLE_SECRET, batches: int = 3
) -> DataFrame:
    """Return the feed of verified, deduplicated events."""
    output = _run_delivery_stream(
        folder, start_event_intake, create_output_store(spark), secret, batches
    )
    return output.read(outputs.BILLING_EVENTS).select(
        "seq",
        "event_id",
        "received_at",
        "event_type",
        "customer_id",
        "provider_subscription_id",
    )


def payment_failure_alert_stream(
    spark: SparkSession, folder: str, secret: str = SAMPLE_SECRET, batches: int = 3
) -> DataFrame:
    """Return the alerts raised for failed payments."""
    output = _run_delivery_stream(
        folder, start_failure_alerts, create_output_store(spark), secret, batches
    )
    return output.read(outputs.PAYMENT_ALERTS)


def checkout_payment_stream(
    spark: SparkSession, folder: str, secret: str = SAMPLE_SECRET, batches: int = 3
) -> DataFrame:
    """Return completed checkouts joined to their first payment, if any."""
    output = _run_delivery_stream(
        folder, start_checkout_payments, create_output_store(spark), secret, batches
    )
    return output.read(outputs.CHECKOUT_PAYMENTS)


def request_quota_stream(
    spark: SparkSession, folder: str, batches: int = 3
) -> DataFrame:
    """Return the quota breaches found by replaying the request log in write order."""
    output = create_output_store(spark)
    request_log = Store(spark, folder).read(REQUESTS)
    replay_archive(
        request_log,
        "seq",
        lambda source, checkpoint: start_quota_watch(source, output, checkpoint),
        batches,
    )
    return output.read(outputs.QUOTA_BREACHES)
