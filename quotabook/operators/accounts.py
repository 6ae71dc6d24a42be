"""Reports on accounts and their subscription status.

The `status_view` parameters take the output of `account_status`. Catalyst pushes each report's
filter down into the view and prunes the joins whose columns the report does not use.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr, lit, when

from quotabook.functions.columns import ascii_lower
from quotabook.functions.times import days_between, to_utc, timestamp_literal
from quotabook.operators.catalogue import attach_plan
from quotabook.operators.devices import with_accessible_devices, with_owned_devices
from quotabook.operators.subscriptions import (
    has_status,
    join_users,
    find_users_without_subscription,
)
from quotabook.vocabulary import ACTIVE, CURRENT_STATUSES, PAST_DUE, TRIALING, UNPAID

_SUBSCRIBER_COLUMNS = ("subscription_id", "userid", "name", "email", "plan_name")
_REPORT_COLUMNS = (
    "userid",
    "subscription_id",
    "name",
    "email",
    "plan_name",
    "subscription_status",
    "effective_status",
    "owned_devices",
    "remaining_devices",
    "days_until_renewal",
)


def is_non_admin() -> Column:
    """Return a predicate for non-admin users. A null `administrator` flag does not match."""
    return col("administrator").eqNullSafe(False)


def account_status(
    users: DataFrame,
    subscriptions: DataFrame,
    plans: DataFrame,
    ownership: DataFrame,
    access: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Build the account view: one row per user and current subscription, or one with nulls if there is none.

    `effective_status` is the subscription's actual state at `as_of`. It can differ from the stored
    status because periods expire and quotas are reached without emitting an event.
    """
    accounts = with_accessible_devices(with_owned_devices(users, ownership), access)
    user_subscriptions = join_users(
        subscriptions.filter(has_status(*CURRENT_STATUSES)),
        accounts,
        keep_all_users=True,
    )
    as_of_ts = timestamp_literal(as_of)
    status = col("status")
    effective_status = (
        when((status == ACTIVE) & (col("current_period_end") < as_of_ts), "expired")
        .when(status == PAST_DUE, "payment_required")
        .when((status == TRIALING) & (col("trial_end") < as_of_ts), "trial_expired")
        .when(expr("owned_devices >= device_limit"), "limit_reached")
        .otherwise(status)
    )
    derived_columns = {
        "effective_status": effective_status,
        "days_until_renewal": days_between(as_of_ts, "current_period_end"),
    }
    return (
        attach_plan(user_subscriptions, plans, "plan_name")
        .withColumns(derived_columns)
        .selectExpr(
            "userid",
            "subscription_id",
            "name",
            "email",
            "devicelimit AS account_device_limit",
            "plan_id",
            "plan_name",
            "status AS subscription_status",
            "device_limit AS subscription_device_limit",
            "current_period_end",
            "cancel_at_period_end",
            "owned_devices",
            "accessible_devices",
            "device_limit - owned_devices AS remaining_devices",
            "effective_status",
            "days_until_renewal",
            "provider_customer_id",
            "provider_subscription_id",
        )
    )


def account_lookup(status_view: DataFrame, lookup_requests: DataFrame) -> DataFrame:
    """Return the account status of each `userid` in `lookup_requests`, ordered by user."""
    user_ids = lookup_requests.select("userid").distinct()
    return (
        status_view.join(user_ids, "userid", "left_semi")
        .select(*_REPORT_COLUMNS)
        .orderBy("userid", "subscription_id")
    )


def search_accounts(status_view: DataFrame, search_term: str) -> DataFrame:
    """Return the account status of users whose email contains `search_term`, ignoring ASCII case."""
    return status_view.filter(
        ascii_lower("email").contains(ascii_lower(lit(search_term)))
    ).select(*_REPORT_COLUMNS)


def active_subscribers(status_view: DataFrame) -> DataFrame:
    """Return subscriptions whose stored status is active, with quota usage, ordered by subscriber name."""
    return (
        status_view.filter(col("subscription_status") == ACTIVE)
        .selectExpr(
            *_SUBSCRIBER_COLUMNS,
            "owned_devices",
            "subscription_device_limit AS device_limit",
            "remaining_devices",
        )
        .orderBy("name", "subscription_id")
    )


def accounts_at_limit(status_view: DataFrame, only_over: bool = False) -> DataFrame:
    """Return current subscriptions at or over their device limit (strictly over if `only_over`), most devices first."""
    return (
        status_view.filter(
            "remaining_devices < 0" if only_over else "remaining_devices <= 0"
        )
        .selectExpr(
            *_SUBSCRIBER_COLUMNS,
            "owned_devices",
            "subscription_device_limit AS device_limit",
            "remaining_devices < 0 AS over_limit",
        )
        .orderBy(desc("owned_devices"), "subscription_id")
    )


def accounts_needing_attention(status_view: DataFrame) -> DataFrame:
    """Return subscriptions that are expired, past due or at their device limit. Expired trials need no action."""
    needs_attention = col("effective_status").isin(
        "expired", "payment_required", "limit_reached"
    )
    return status_view.filter(
        col("subscription_id").isNotNull() & needs_attention
    ).selectExpr(
        "subscription_id",
        "userid",
        "email",
        "effective_status",
        "owned_devices",
        "subscription_device_limit AS device_limit",
        "current_period_end",
    )


def renewals_due(
    users: DataFrame,
    subscriptions: DataFrame,
    plans: DataFrame,
    as_of: datetime,
    days: int = 7,
) -> DataFrame:
    """Return active subscriptions whose period ends on the `as_of` date or within `days` days after, soonest first."""
    today = to_utc(as_of).replace(hour=0, minute=0, second=0, microsecond=0)
    period_end = col("current_period_end")
    due = subscriptions.filter(
        (period_end >= timestamp_literal(today))
        & (period_end < timestamp_literal(today + timedelta(days=days + 1)))
    )
    return _active_periods(users, due, plans, as_of).orderBy(
        "current_period_end", "subscription_id"
    )


def expired_subscriptions(
    users: DataFrame, subscriptions: DataFrame, plans: DataFrame, as_of: datetime
) -> DataFrame:
    """Return subscriptions still marked active after their period has ended, most recently expired first."""
    expired = subscriptions.filter(col("current_period_end") < timestamp_literal(as_of))
    return _active_periods(users, expired, plans, as_of).orderBy(
        desc("current_period_end"), "subscription_id"
    )


def _active_periods(
    users: DataFrame, subscriptions: DataFrame, plans: DataFrame, as_of: datetime
) -> DataFrame:
    active_subscriptions = attach_plan(
        join_users(subscriptions.filter(has_status(ACTIVE)), users), plans, "plan_name"
    )
    days_until_renewal = days_between(
        timestamp_literal(as_of), "current_period_end"
    ).alias("days_until_renewal")
    return active_subscriptions.select(
        *_SUBSCRIBER_COLUMNS, "current_period_end", days_until_renewal
    )


def overdue_payments(
    users: DataFrame,
    subscriptions: DataFrame,
    as_of: datetime,
    statuses: Sequence[str] = (PAST_DUE, UNPAID),
) -> DataFrame:
    """Return subscriptions with an outstanding payment, most overdue first."""
    return (
        join_users(subscriptions.filter(has_status(*statuses)), users)
        .select(
            "subscription_id",
            "userid",
            "email",
            "name",
            "plan_id",
            "status",
            "current_period_end",
        )
        .withColumn(
            "days_overdue", days_between("current_period_end", timestamp_literal(as_of))
        )
        .orderBy(desc("days_overdue"), "subscription_id")
    )


def trial_subscriptions(
    users: DataFrame, subscriptions: DataFrame, as_of: datetime
) -> DataFrame:
    """Return trialing subscriptions with their days remaining, ordered by trial end."""
    return (
        join_users(subscriptions.filter(has_status(TRIALING)), users)
        .select("subscription_id", "userid", "email", "plan_id", "trial_end")
        .withColumn(
            "days_remaining", days_between(timestamp_literal(as_of), "trial_end")
        )
        .orderBy("trial_end", "subscription_id")
    )


def recent_signups(
    users: DataFrame, subscriptions: DataFrame, as_of: datetime, days: int = 30
) -> DataFrame:
    """Return subscriptions of any status created since `days` days before `as_of`, newest first."""
    recent = subscriptions.filter(
        col("created_at") >= timestamp_literal(to_utc(as_of) - timedelta(days=days))
    )
    return (
        join_users(recent, users)
        .select(
            "subscription_id",
            "userid",
            "email",
            "name",
            "plan_id",
            "status",
            "created_at",
        )
        .orderBy(desc("created_at"), "subscription_id")
    )


def accounts_without_subscription(
    users: DataFrame, subscriptions: DataFrame, ownership: DataFrame
) -> DataFrame:
    """Return non-admin accounts that never had a subscription, with their owned device counts."""
    return (
        with_owned_devices(
            find_users_without_subscription(
                users.filter(is_non_admin()), subscriptions
            ),
            ownership,
        )
        .selectExpr("id AS userid", "email", "name", "devicelimit", "owned_devices")
        .orderBy("userid")
    )


def subscription_roster(
    users: DataFrame,
    subscriptions: DataFrame,
    ownership: DataFrame,
    subscribers_only: bool = False,
) -> DataFrame:
    """List non-admin accounts with each of their subscriptions, both device limits and a capacity label.

    If `subscribers_only` is set, list users with a subscription instead, including administrators.
    """
    selected_users = users if subscribers_only else users.filter(is_non_admin())
    return (
        join_users(
            subscriptions,
            with_owned_devices(selected_users, ownership),
            keep_all_users=not subscribers_only,
        )
        .selectExpr(
            "userid",
            "subscription_id",
            "email",
            "name",
            "devicelimit AS account_limit",
            "plan_id",
            "status",
            "device_limit AS subscription_limit",
            "current_period_end",
            "owned_devices",
            "if(provider_subscription_id IS NULL, 'No', 'Yes') AS has_provider",
            """CASE WHEN subscription_id IS NULL THEN 'No subscription'
                    WHEN owned_devices >= device_limit THEN 'At limit'
                    ELSE 'OK' END AS capacity""",
        )
        .orderBy("userid", "subscription_id")
    )
