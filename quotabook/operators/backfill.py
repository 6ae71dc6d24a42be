"""Backfill the subscription tables from legacy account billing data and validate the migration."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    isnotnull,
    isnull,
    lit,
    lower,
    when,
)

from quotabook.functions.columns import is_true, null_if_empty
from quotabook.functions.frames import count_by_condition, union_all
from quotabook.functions.times import to_utc, timestamp_literal, shift_months
from quotabook.operators import audit
from quotabook.operators.accounts import is_non_admin
from quotabook.operators.attributes import with_billing_keys
from quotabook.operators.catalogue import attach_plan
from quotabook.operators.devices import with_owned_devices
from quotabook.operators.subscriptions import (
    entitled,
    has_status,
    normalize_plan_and_status,
    get_primary_subscriptions,
    join_users,
    find_users_without_subscription,
)
from quotabook.sources.scratch import materialize
from quotabook.vocabulary import ACTIVE, ENTITLED_STATUSES, ENTRY_MIGRATED

# Defaults for legacy accounts with no plan attribute. The limit applies only if the account has none of its own.
DEFAULT_PLAN = "basic"
DEFAULT_LIMIT = 30

# Accounts with only a device limit get the first tier whose upper bound covers it, or else the top tier.
TIERS = {"test": 5, "basic": 30, "moderate": 80}
TOP_TIER = "advance"

# Audit entry descriptions for migrations with and without a provider subscription.
_MIGRATED_WITH_PROVIDER = "Subscription migrated from user attributes (Stripe data)"
_MIGRATED_WITHOUT_PROVIDER = "Subscription created from devicelimit (no Stripe data)"


def backfill_from_attributes(
    users: DataFrame, subscriptions: DataFrame, plans: DataFrame, as_of: datetime
) -> DataFrame:
    """Return one row per user who has a provider subscription id in their attributes but no subscription.

    `outcome` is either inserted, with the subscription columns populated, or a rejection reason:
    unknown_plan, bad_date, or duplicate_id if an existing subscription or a candidate with a lower
    user id has the same provider subscription id.
    """
    provider_id_col = "provider_subscription_id"
    candidates = materialize(
        with_billing_keys(find_users_without_subscription(users, subscriptions))
        .filter(col(provider_id_col) != "")
        .drop("attributes", "name", "email")
    )
    deduped_candidates = (
        candidates.groupBy(provider_id_col)
        .agg(F.min("id").alias("id"))
        .join(
            subscriptions.select(provider_id_col).distinct(),
            provider_id_col,
            "left_anti",
        )
        .selectExpr("id", "true AS first_claim")
    )
    candidates_with_plan = candidates.withColumns(
        {
            "names_plan": isnotnull("plan_id"),
            "plan_id": coalesce("plan_id", lit(DEFAULT_PLAN)),
        }
    )
    outcome = expr("""CASE WHEN plan_limit IS NULL THEN 'unknown_plan'
                WHEN raw_date IS NOT NULL AND start_date IS NULL THEN 'bad_date'
                WHEN first_claim IS NULL THEN 'duplicate_id'
                ELSE 'inserted' END""")
    values = {
        "plan_id": col("plan_id"),
        "status": coalesce(lower("status"), lit(ACTIVE)),
        "device_limit": when(col("names_plan"), col("plan_limit"))
        .when(col("devicelimit") > 0, col("devicelimit"))
        .otherwise(DEFAULT_LIMIT),
        "provider_customer_id": col("provider_customer_id"),
        provider_id_col: col(provider_id_col),
        "provider_payment_method_id": col("provider_payment_method_id"),
        "start_date": coalesce("start_date", timestamp_literal(as_of)),
        "current_period_end": col("expirationtime"),
        "cancel_at_period_end": is_true(col("cancel_flag").isin("true", "1")),
    }
    is_inserted = col("outcome") == "inserted"
    return (
        attach_plan(candidates_with_plan, plans, "plan_limit")
        .join(deduped_candidates, "id", "left")
        .withColumns({"userid": col("id"), "outcome": outcome})
        .select(
            "userid",
            "outcome",
            *(when(is_inserted, value).alias(name) for name, value in values.items()),
        )
    )


def backfill_from_limits(
    users: DataFrame,
    subscriptions: DataFrame,
    as_of: datetime,
    skip_linked: bool = True,
    keep_expiry: bool = True,
    term_months: int | None = 12,
) -> DataFrame:
    """Build a subscription for each unsubscribed non-admin user with a device limit, preserving that limit.

    `skip_linked` excludes users with a provider subscription id in their attributes. The period lasts
    `term_months` (open-ended if None). With `keep_expiry`, an existing account expiry takes precedence.
    """
    candidates = find_users_without_subscription(
        users.filter(is_non_admin() & (col("devicelimit") > 0)), subscriptions
    )
    if skip_linked:
        candidates = with_billing_keys(candidates).filter(
            null_if_empty("provider_subscription_id").isNull()
        )
    tier_cases = [
        when(col("devicelimit") <= max_devices, plan_id)
        for plan_id, max_devices in TIERS.items()
    ]
    term_end = (
        lit(None).cast("timestamp")
        if term_months is None
        else timestamp_literal(shift_months(as_of, term_months))
    )
    return candidates.select(
        col("id").alias("userid"),
        coalesce(*tier_cases, lit(TOP_TIER)).alias("plan_id"),
        lit(ACTIVE).alias("status"),
        col("devicelimit").alias("device_limit"),
        timestamp_literal(as_of).alias("start_date"),
        (coalesce("expirationtime", term_end) if keep_expiry else term_end).alias(
            "current_period_end"
        ),
    )


def infer_owners(
    access: DataFrame,
    ownership: DataFrame,
    users: DataFrame,
    devices: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Assign each unowned device to the lowest-id existing user with access to it, if there is one."""
    unowned_devices = devices.selectExpr("id AS deviceid").join(
        ownership, "deviceid", "left_anti"
    )
    return (
        access.join(users.selectExpr("id AS userid"), "userid", "left_semi")
        .groupBy("deviceid")
        .agg(F.min("userid").alias("ownerid"))
        .join(unowned_devices, "deviceid", "left_semi")
        .withColumn("created_at", timestamp_literal(as_of))
    )


def backfill_history(
    subscriptions: DataFrame, history: DataFrame, as_of: datetime
) -> DataFrame:
    """Build a migration audit entry for each subscription that is missing one."""
    migrated_ids = (
        history.filter(col("event_type") == ENTRY_MIGRATED)
        .selectExpr("subscription_id AS id")
        .distinct()
    )
    has_provider = isnotnull("provider_subscription_id")
    entry = audit.entry(
        ENTRY_MIGRATED,
        when(has_provider, _MIGRATED_WITH_PROVIDER).otherwise(
            _MIGRATED_WITHOUT_PROVIDER
        ),
        plan_id="plan_id",
        status="status",
        device_limit="device_limit",
        has_stripe_data=has_provider,
        migration_date=lit(f"{to_utc(as_of):%Y-%m-%d %H:%M:%S}"),
    )
    return (
        normalize_plan_and_status(subscriptions)
        .join(migrated_ids, "id", "left_anti")
        .withColumns({"entry": entry, "created_at": timestamp_literal(as_of)})
        .selectExpr(
            "id AS subscription_id",
            "userid",
            "plan_id",
            "status",
            "entry.*",
            "created_at",
        )
    )


def unmigrated_accounts(users: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Return unsubscribed users whose attributes contain a provider subscription id, even an empty one."""
    return (
        with_billing_keys(find_users_without_subscription(users, subscriptions))
        .filter("provider_subscription_id IS NOT NULL")
        .selectExpr("id AS userid", "email", "name", "provider_subscription_id")
    )


def migration_dry_run(
    users: DataFrame, subscriptions: DataFrame, devices: DataFrame, ownership: DataFrame
) -> DataFrame:
    """Return current row counts and the number of candidate accounts for each backfill."""
    subscribers = subscriptions.selectExpr(
        "userid AS id", "true AS subscribed"
    ).distinct()
    accounts = with_billing_keys(users).join(subscribers, "id", "left")
    is_non_admin_with_limit = is_non_admin() & (col("devicelimit") > 0)
    is_linked = null_if_empty("provider_subscription_id").isNotNull()
    is_unsubscribed = isnull("subscribed")
    account_conditions = {
        "users": is_non_admin(),
        "users_with_limit": is_non_admin_with_limit,
        "users_with_provider_key": is_non_admin()
        & isnotnull("provider_subscription_id"),
        "attribute_candidates": is_linked & is_unsubscribed,
        "limit_candidates": is_non_admin_with_limit & ~is_linked & is_unsubscribed,
    }
    return union_all(
        [
            count_by_condition(accounts, account_conditions),
            count_by_condition(devices, {"devices": None}),
            count_by_condition(ownership, {"owned_devices": None}),
            count_by_condition(subscriptions, {"subscriptions": None}),
        ]
    )


def migration_summary(
    users: DataFrame,
    subscriptions: DataFrame,
    ownership: DataFrame,
    history: DataFrame,
    include_administrators: bool = False,
) -> DataFrame:
    """Return row counts for users and the migration's target tables."""
    subscription_conditions = {
        "subscriptions": None,
        "entitled": has_status(*ENTITLED_STATUSES),
        "with_provider_id": isnotnull("provider_subscription_id"),
        "without_provider_id": isnull("provider_subscription_id"),
    }
    return union_all(
        [
            count_by_condition(
                users, {"users": None if include_administrators else is_non_admin()}
            ),
            count_by_condition(subscriptions, subscription_conditions),
            count_by_condition(ownership, {"owned_devices": None}),
            count_by_condition(history, {"history_entries": None}),
        ]
    )


def migration_issues(
    users: DataFrame, subscriptions: DataFrame, ownership: DataFrame
) -> DataFrame:
    """Return entitled subscriptions over their device limit and users with no entitled subscription.

    `issue_compat` is the legacy report's label, which does not distinguish inactive from missing subscriptions.
    """
    primary_subscriptions = get_primary_subscriptions(
        normalize_plan_and_status(subscriptions), "id", "device_limit", "status"
    ).selectExpr("userid AS id", "struct(id, device_limit, status) AS first")
    accounts = with_owned_devices(users, ownership).join(
        primary_subscriptions, "id", "left"
    )
    is_entitled = isnotnull("subscription_id")
    missing_label = lit("No subscription found")
    over_limit_label = when(is_entitled, "Over limit")
    return (
        join_users(entitled(subscriptions), accounts, keep_all_users=True)
        .filter(~is_entitled | expr("owned_devices > device_limit"))
        .select(
            "userid",
            coalesce("subscription_id", "first.id").alias("subscription_id"),
            "email",
            coalesce("device_limit", "first.device_limit").alias("device_limit"),
            "owned_devices",
            coalesce(
                over_limit_label,
                concat(lit("Inactive: "), "first.status"),
                missing_label,
            ).alias("issue"),
            coalesce(over_limit_label, missing_label).alias("issue_compat"),
        )
    )
