"""Legacy billing migration and table audit queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from quotabook.functions import json_text
from quotabook.operators import attributes, backfill, entitlements, integrity, provider
from quotabook.plans import migration
from quotabook.queries.accounts import account_status
from quotabook.queries.common import (
    SAMPLE_TIME,
    get_account_totals,
    with_written_flag,
    create_output_store,
    rehearsal,
)
from quotabook.sources.outputs import REJECTED_USERS
from quotabook.sources.schemas import (
    BILLING_TABLES,
    HISTORY,
    PLANS,
    PROVIDER_OBJECTS,
    SUBSCRIPTIONS,
)
from quotabook.sources.store import Store


def migration_dry_run(spark: SparkSession, folder: str) -> DataFrame:
    """Return pre-migration row counts and the number of candidate accounts for each backfill."""
    store = Store(spark, folder)
    return backfill.migration_dry_run(
        store.users, store.subscriptions, store.devices, store.ownership
    )


def extract_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each account's legacy billing attributes and parse its start date."""
    return attributes.extract_attributes(Store(spark, folder).users)


def legacy_migration(
    spark: SparkSession, folder: str, as_of: datetime = SAMPLE_TIME
) -> DataFrame:
    """Return the per-step and final row counts of the full migration."""
    return migration.legacy_migration(rehearsal(spark, folder), as_of)


def first_migration(
    spark: SparkSession, folder: str, as_of: datetime = SAMPLE_TIME
) -> DataFrame:
    """Return each account's outcome after bootstrapping billing from only users, devices and access grants."""
    store = create_output_store(spark)
    migration.first_migration(
        Store(spark, folder), f"{folder}/{PLANS.name}.parquet", store, as_of
    )
    status_df = account_status(spark, store.location, as_of)
    origin = expr(
        "if(provider_subscription_id IS NULL, 'from_limits', 'from_attributes')"
    )
    return (
        get_account_totals(store)
        .withColumnRenamed("id", "userid")
        .join(store.subscriptions.withColumn("origin", origin), "userid", "left")
        .join(store.read(REJECTED_USERS), "userid", "left")
        .join(status_df.select("userid", "effective_status"), "userid")
        .selectExpr(
            "userid",
            "coalesce(origin, reason, 'not_eligible') AS outcome",
            "lower(plan_id) AS plan_id",
            "lower(status) AS status",
            "device_limit",
            "current_period_end",
            "devicelimit",
            "expirationtime",
            "owned_devices",
            "history_entries",
            "effective_status",
        )
    )


def quick_migration(
    spark: SparkSession, folder: str, as_of: datetime = SAMPLE_TIME
) -> DataFrame:
    """Return the per-account results of a migration based only on device limits."""
    store = rehearsal(spark, folder)
    written_by_table = migration.quick_migration(store, as_of)
    return (
        store.users.withColumnRenamed("id", "userid")
        .join(
            written_by_table[SUBSCRIPTIONS].selectExpr(
                "userid", "plan_id AS new_plan_id"
            ),
            "userid",
            "left",
        )
        .join(written_by_table[HISTORY].groupBy("userid").count(), "userid", "left")
        .selectExpr(
            "userid",
            "new_plan_id",
            "devicelimit",
            "expirationtime",
            "coalesce(count, 0) AS entries_added",
        )
    )


def backfill_from_attributes(
    spark: SparkSession, folder: str, as_of: datetime = SAMPLE_TIME
) -> DataFrame:
    """Return subscriptions backfilled from legacy attributes, plus accounts rejected for invalid attributes."""
    written_by_table = migration.backfill_from_attributes(
        rehearsal(spark, folder), as_of
    )
    inserted_df = written_by_table[SUBSCRIPTIONS].selectExpr(
        "userid",
        "'inserted' AS outcome",
        "plan_id",
        "status",
        "device_limit",
        "provider_customer_id",
        "provider_subscription_id",
        "provider_payment_method_id",
        "start_date",
        "current_period_end",
        "cancel_at_period_end",
    )
    rejected_df = written_by_table[REJECTED_USERS].withColumnRenamed(
        "reason", "outcome"
    )
    return inserted_df.unionByName(rejected_df, allowMissingColumns=True)


def backfill_from_limits(
    spark: SparkSession, folder: str, as_of: datetime = SAMPLE_TIME
) -> DataFrame:
    """Return subscriptions backfilled for accounts that have only a device limit."""
    return migration.backfill_from_limits(rehearsal(spark, folder), as_of).select(
        "userid",
        "plan_id",
        "status",
        "device_limit",
        "start_date",
        "current_period_end",
    )


def infer_owners(
    spark: SparkSession, folder: str, as_of: datetime = SAMPLE_TIME
) -> DataFrame:
    """Return the inferred owners of unowned devices."""
    return migration.infer_owners(rehearsal(spark, folder), as_of).select(
        "deviceid", "ownerid", "created_at"
    )


def backfill_history(
    spark: SparkSession, folder: str, as_of: datetime = SAMPLE_TIME
) -> DataFrame:
    """Return the migration entries appended to the audit history."""
    return migration.backfill_history(rehearsal(spark, folder), as_of).select(
        "subscription_id",
        "userid",
        "plan_id",
        "status",
        "event_type",
        "description",
        "metadata",
        "created_at",
    )


def strip_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Return every account's attributes after stripping the legacy billing keys."""
    store = rehearsal(spark, folder)
    stripped_df = migration.strip_attributes(store)
    return with_written_flag(store.users, stripped_df, "stripped").select(
        col("id").alias("userid"),
        "stripped",
        "attributes",
        json_text.sorted_keys("attributes").alias("attribute_keys"),
    )


def migration_summary(
    spark: SparkSession, folder: str, include_administrators: bool = False
) -> DataFrame:
    """Return row counts to compare before and after a migration."""
    store = Store(spark, folder)
    return backfill.migration_summary(
        store.users,
        store.subscriptions,
        store.ownership,
        store.history,
        include_administrators,
    )


def unmigrated_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return accounts that reference a provider subscription but have no subscription row."""
    store = Store(spark, folder)
    return backfill.unmigrated_accounts(store.users, store.subscriptions)


def migration_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Return accounts that exceed their device limit or have no entitlement, for post-migration review."""
    store = Store(spark, folder)
    return backfill.migration_issues(store.users, store.subscriptions, store.ownership)


def sync_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report device limit and expiry mismatches between accounts and their subscriptions."""
    store = Store(spark, folder)
    return entitlements.sync_drift(store.users, store.subscriptions)


def check_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Return all constraint violations in the billing tables."""
    store = Store(spark, folder)
    return integrity.check_constraints(
        {table: store.read(table) for table in BILLING_TABLES if table.key}
    )


def provider_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile stored subscriptions with the provider's to find mismatches, such as those from missed webhooks."""
    store = Store(spark, folder)
    return provider.reconcile_with_provider(
        store.subscriptions, store.read(PROVIDER_OBJECTS), store.plans
    )
