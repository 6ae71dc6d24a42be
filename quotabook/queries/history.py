"""Queries for the audit history and the event log."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quotabook.operators import event_log, history
from quotabook.queries.common import SAMPLE_TIME, get_lookup_requests
from quotabook.sources.store import Store


def user_history(
    spark: SparkSession, folder: str, ids: Sequence[int] | None = None
) -> DataFrame:
    """Return the audit history of each account in `ids`, defaulting to the accounts in queued lookups."""
    store = Store(spark, folder)
    return history.user_history(store.history, get_lookup_requests(store, ids))


def recent_changes(
    spark: SparkSession, folder: str, as_of: datetime = SAMPLE_TIME, hours: int = 24
) -> DataFrame:
    """Return audit entries from the last `hours` hours, with each account's email."""
    store = Store(spark, folder)
    return history.recent_changes(store.history, store.users, as_of, hours)


def plan_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return plan changes with the user's email and the old and new plans."""
    store = Store(spark, folder)
    return history.plan_changes(store.history, store.users)


def latest_history(spark: SparkSession, folder: str, count: int = 10) -> DataFrame:
    """Return the latest `count` audit entries."""
    return history.latest_history(Store(spark, folder).history, count)


def subscription_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Build SCD Type 2 periods of plan and status from the history, for point-in-time queries."""
    return history.subscription_periods(Store(spark, folder).history)


def payment_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Return invoices with failed payments and when they were recovered, if at all."""
    return history.payment_recovery(Store(spark, folder).history)


def latest_events(spark: SparkSession, folder: str, count: int = 50) -> DataFrame:
    """Return the latest `count` logged billing events."""
    return event_log.latest_events(Store(spark, folder).event_log, count)


def failed_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return unprocessed or failed events with their payloads."""
    return event_log.failed_events(Store(spark, folder).event_log)


def customer_events(
    spark: SparkSession, folder: str, ids: Sequence[str] | None = None
) -> DataFrame:
    """Return logged events for each provider customer in `ids`, defaulting to the customers in queued lookups."""
    store = Store(spark, folder)
    return event_log.customer_events(
        store.event_log, get_lookup_requests(store, ids, "provider_customer_id")
    )


def webhook_success_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the daily success rate and average processing latency per event type."""
    return event_log.webhook_success_rate(Store(spark, folder).event_log)
