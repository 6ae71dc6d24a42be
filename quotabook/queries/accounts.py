"""Queries for accounts, subscriptions and device quotas."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quotabook.operators import accounts, groups, quotas
from quotabook.operators.commands import filter_by_kind
from quotabook.queries.common import SAMPLE_TIME, get_lookup_requests
from quotabook.sources.schemas import COMMANDS
from quotabook.sources.store import Store


def account_status(
    spark: SparkSession, folder: str, as_of: datetime = SAMPLE_TIME
) -> DataFrame:
    """Return all users with their current subscription, device counts and effective status."""
    store = Store(spark, folder)
    return accounts.account_status(
        store.users,
        store.subscriptions,
        store.plans,
        store.ownership,
        store.access,
        as_of,
    )


def account_lookup(
    spark: SparkSession,
    folder: str,
    as_of: datetime = SAMPLE_TIME,
    ids: Sequence[int] | None = None,
) -> DataFrame:
    """Return the status of each account in `ids`, defaulting to the accounts in queued lookups."""
    return accounts.account_lookup(
        account_status(spark, folder, as_of),
        get_lookup_requests(Store(spark, folder), ids),
    )


def account_search(
    spark: SparkSession, folder: str, as_of: datetime = SAMPLE_TIME, text: str = "test"
) -> DataFrame:
    """Return the status of accounts whose email contains `text`."""
    return accounts.search_accounts(account_status(spark, folder, as_of), text)


def active_subscribers(
    spark: SparkSession, folder: str, as_of: datetime = SAMPLE_TIME
) -> DataFrame:
    """Return active subscribers with their plan and quota usage."""
    return accounts.active_subscribers(account_status(spark, folder, as_of))


def accounts_at_limit(
    spark: SparkSession,
    folder: str,
    as_of: datetime = SAMPLE_TIME,
    only_over: bool = False,
) -> DataFrame:
    """Return accounts that have reached or exceeded their device limit."""
    return accounts.accounts_at_limit(account_status(spark, folder, as_of), only_over)


def accounts_needing_attention(
    spark: SparkSession, folder: str, as_of: datetime = SAMPLE_TIME
) -> DataFrame:
    """Return accounts that have expired, require payment or have reached their device limit."""
    return accounts.accounts_needing_attention(account_status(spark, folder, as_of))


def renewals_due(
    spark: SparkSession, folder: str, as_of: datetime = SAMPLE_TIME, days: int = 7
) -> DataFrame:
    """Return active subscriptions due for renewal within `days` days."""
    store = Store(spark, folder)
    return accounts.renewals_due(
        store.users, store.subscriptions, store.plans, as_of, days
    )


def expired_subscriptions(
    spark: SparkSession, folder: str, as_of: datetime = SAMPLE_TIME
) -> DataFrame:
    """Return subscriptions still marked active after their billing period has ended."""
    store = Store(spark, folder)
    return accounts.expired_subscriptions(
        store.users, store.subscriptions, store.plans, as_of
    )


def overdue_payments(
    spark: SparkSession, folder: str, as_of: datetime = SAMPLE_TIME
) -> DataFrame:
    """Return past-due and unpaid subscriptions with the number of days overdue."""
    store = Store(spark, folder)
    return accounts.overdue_payments(store.users, store.subscriptions, as_of)


def trial_subscriptions(
    spark: SparkSession, folder: str, as_of: datetime = SAMPLE_TIME
) -> DataFrame:
    """Return trial subscriptions with the number of days remaining."""
    store = Store(spark, folder)
    return accounts.trial_subscriptions(store.users, store.subscriptions, as_of)


def recent_signups(
    spark: SparkSession, folder: str, as_of: datetime = SAMPLE_TIME, days: int = 30
) -> DataFrame:
    """Return recently created subscriptions with their account details."""
    store = Store(spark, folder)
    return accounts.recent_signups(store.users, store.subscriptions, as_of, days)


def accounts_without_subscription(spark: SparkSession, folder: str) -> DataFrame:
    """Return non-admin accounts that never subscribed, with their owned device counts."""
    store = Store(spark, folder)
    return accounts.accounts_without_subscription(
        store.users, store.subscriptions, store.ownership
    )


def subscription_roster(
    spark: SparkSession, folder: str, subscribers_only: bool = False
) -> DataFrame:
    """Return non-admin accounts with all subscriptions, account and subscription limits, and a capacity label."""
    store = Store(spark, folder)
    return accounts.subscription_roster(
        store.users, store.subscriptions, store.ownership, subscribers_only
    )


def can_add_device(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each account can add another device, with the reason."""
    store = Store(spark, folder)
    return quotas.can_add_device(store.users, store.subscriptions, store.ownership)


def admit_new_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Check each queued `add_device` request against the user's quota."""
    store = Store(spark, folder)
    requests = filter_by_kind(store.read(COMMANDS), "add_device")
    return quotas.admit_new_devices(
        requests, store.users, store.subscriptions, store.ownership
    )


def quota_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check owned device counts against the limit of each entitled subscription."""
    store = Store(spark, folder)
    return quotas.quota_audit(store.users, store.subscriptions, store.ownership)


def upgrade_candidates(
    spark: SparkSession, folder: str, percent_full: int = 80
) -> DataFrame:
    """Return accounts using at least `percent_full` percent of their device limit, with a suggested plan."""
    store = Store(spark, folder)
    return quotas.upgrade_candidates(
        store.users, store.subscriptions, store.plans, store.ownership, percent_full
    )


def duplicate_account_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group accounts that share a payer. Webhooks only reach one account per group."""
    store = Store(spark, folder)
    return groups.duplicate_account_groups(store.users, store.subscriptions)
