"""Dry-run queries for queued commands and scheduled maintenance."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quotabook.functions import json_text
from quotabook.operators.audit import old_value
from quotabook.operators.deliveries import PROVIDER_TIMESTAMP_FIELDS
from quotabook.operators.subscriptions import normalize_plan_and_status, join_users
from quotabook.plans import commands, loading, queue, upkeep
from quotabook.queries.common import (
    SAMPLE_TIME,
    get_account_totals,
    with_written_flag,
    create_output_store,
    rehearsal,
    stable_key,
)
from quotabook.scaling.joins import salted_join
from quotabook.sources.outputs import (
    COMMAND_ENTRIES,
    ERASED_ROWS,
    HANDLED_COMMANDS,
    REJECTED_COMMANDS,
)
from quotabook.sources.schemas import (
    COMMANDS,
    HISTORY,
    OWNERSHIP,
    PROVIDER_OBJECTS,
    SUBSCRIPTIONS,
    USERS,
    Table,
    Tables,
)
from quotabook.sources.store import Store
from quotabook.vocabulary import BILLING_KEYS


def import_provider_and_commands(spark: SparkSession, folder: str) -> DataFrame:
    """Import provider objects and commands into an empty store and return the counts by kind."""
    provider_path, commands_path = (
        f"{folder}/{table.name}.parquet" for table in (PROVIDER_OBJECTS, COMMANDS)
    )
    return loading.import_inputs(
        create_output_store(spark), provider_path, commands_path
    )


def apply_command_queue(
    spark: SparkSession, folder: str, as_of: datetime = SAMPLE_TIME
) -> DataFrame:
    """Return all accounts and their subscriptions after applying every queued command in order."""
    store = rehearsal(spark, folder)
    key = stable_key("subscription_id", store.subscriptions, "command_id")
    start_version = store.version
    queue.work_off_queue(store, as_of)
    created_row_ids = store.appended_since(HANDLED_COMMANDS, start_version).selectExpr(
        "row_id AS id", "id AS command_id"
    )
    subscriptions = store.subscriptions.join(created_row_ids.dropna(), "id", "left")
    return join_users(
        subscriptions, get_account_totals(store), keep_all_users=True
    ).select(
        "userid",
        key.alias("subscription_key"),
        "plan_id",
        "status",
        "device_limit",
        "cancel_at_period_end",
        "devicelimit",
        "expirationtime",
        "disabled",
        "owned_devices",
        "history_entries",
    )


def command_history(
    spark: SparkSession, folder: str, as_of: datetime = SAMPLE_TIME
) -> DataFrame:
    """Return the audit entries written by queued plan changes, cancellations and terminations."""
    written_tables = commands.edit_subscriptions(rehearsal(spark, folder), as_of)
    return (
        written_tables[HISTORY]
        .join(written_tables[COMMAND_ENTRIES], "id")
        .select(
            "command_id",
            "subscription_id",
            "event_type",
            "userid",
            "plan_id",
            "status",
            old_value().alias("old_value"),
            "description",
            "created_at",
        )
    )


def upsert_subscriptions(
    spark: SparkSession, folder: str, as_of: datetime = SAMPLE_TIME
) -> DataFrame:
    """Return the subscriptions table after upserting the queued subscription snapshots."""
    store = rehearsal(spark, folder)
    key = stable_key("id", store.subscriptions, "userid")
    commands.upsert_subscriptions(store, as_of)
    return normalize_plan_and_status(store.subscriptions).select(
        key.alias("subscription_key"),
        "userid",
        "plan_id",
        "status",
        "device_limit",
        "provider_customer_id",
        "provider_subscription_id",
        "provider_payment_method_id",
        "start_date",
        *PROVIDER_TIMESTAMP_FIELDS,
        "ended_at",
        "cancel_at_period_end",
        "updated_at",
    )


def derive_history(
    spark: SparkSession, folder: str, as_of: datetime = SAMPLE_TIME
) -> DataFrame:
    """Return the audit entries for the net changes made by queued subscription upserts."""
    store = rehearsal(spark, folder)
    key = stable_key("subscription_id", store.subscriptions, "userid")
    return commands.upsert_subscriptions(store, as_of)[HISTORY].select(
        key.alias("subscription_key"),
        "event_type",
        "userid",
        "plan_id",
        "status",
        old_value().alias("old_value"),
        "description",
        "created_at",
    )


def _get_command_outcomes(
    store: Store, written_tables: Tables, target_table: Table
) -> DataFrame:
    """Return each processed command with its rejection `reason` or the row it created (the `made` struct)."""
    created_rows = written_tables[target_table].selectExpr(
        "id AS row_id", "struct(*) AS made"
    )
    return (
        store.read(COMMANDS)
        .join(written_tables[HANDLED_COMMANDS], "id")
        .join(written_tables[REJECTED_COMMANDS].select("id", "reason"), "id", "left")
        .join(created_rows, "row_id", "left")
    )


def create_subscriptions(
    spark: SparkSession, folder: str, as_of: datetime = SAMPLE_TIME
) -> DataFrame:
    """Return the outcome of each subscription creation request and the user's resulting subscription count."""
    store = rehearsal(spark, folder)
    written_tables = commands.create_subscriptions(store, as_of)
    subscription_counts = store.subscriptions.groupBy("userid").count()
    new_subscriptions = salted_join(
        written_tables[SUBSCRIPTIONS], subscription_counts, "userid", spread_by="id"
    )
    return _get_command_outcomes(
        store, {**written_tables, SUBSCRIPTIONS: new_subscriptions}, SUBSCRIPTIONS
    ).selectExpr(
        "id AS command_id",
        "userid",
        "lower(plan_id) AS plan_id",
        "coalesce(reason, 'created') AS outcome",
        "made.device_limit",
        "made.status",
        "made.start_date",
        "made.count AS user_subscriptions",
    )


def apply_subscription_commands(
    spark: SparkSession, folder: str, as_of: datetime = SAMPLE_TIME
) -> DataFrame:
    """Return the subscriptions table after queued plan changes, cancellations, reactivations and terminations."""
    store = rehearsal(spark, folder)
    commands.edit_subscriptions(store, as_of)
    return normalize_plan_and_status(store.subscriptions).select(
        "id",
        "userid",
        "plan_id",
        "status",
        "device_limit",
        "cancel_at_period_end",
        "canceled_at",
        "ended_at",
        "updated_at",
    )


def _get_account_limits(store: Store, synced_users: DataFrame) -> DataFrame:
    return with_written_flag(store.users, synced_users, "changed").selectExpr(
        "id AS userid", "devicelimit", "expirationtime", "changed"
    )


def sync_entitlements(spark: SparkSession, folder: str) -> DataFrame:
    """Return every account's device limit and expiry after syncing the queued accounts."""
    store = rehearsal(spark, folder)
    return _get_account_limits(store, commands.sync_entitlements(store)[USERS])


def bulk_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Return every account's device limit and expiry after syncing all entitled accounts."""
    store = rehearsal(spark, folder)
    return _get_account_limits(store, upkeep.bulk_sync(store))


def append_history(
    spark: SparkSession, folder: str, as_of: datetime = SAMPLE_TIME
) -> DataFrame:
    """Return the outcome of each queued audit entry: appended, skipped or rejected."""
    store = rehearsal(spark, folder)
    return _get_command_outcomes(
        store, commands.append_history(store, as_of), HISTORY
    ).selectExpr(
        "id AS command_id",
        "userid",
        "event_type",
        "CASE WHEN reason IS NOT NULL THEN 'rejected' WHEN made IS NULL THEN 'skipped' ELSE 'appended' END AS outcome",
        *(
            f"made.{name}"
            for name in (
                "subscription_id",
                "plan_id",
                "status",
                "description",
                "metadata",
                "created_at",
            )
        ),
    )


def apply_ownership_changes(
    spark: SparkSession, folder: str, as_of: datetime = SAMPLE_TIME
) -> DataFrame:
    """Return the ownership table after applying the queued assignments and removals."""
    return commands.change_ownership(rehearsal(spark, folder), as_of)[OWNERSHIP]


def patch_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return all accounts after applying the queued patches."""
    store = rehearsal(spark, folder)
    commands.patch_accounts(store)
    return store.users.select(
        col("id").alias("userid"),
        "devicelimit",
        "disabled",
        "attributes",
        json_text.sorted_keys("attributes").alias("attribute_keys"),
        json_text.get_string_member("attributes", BILLING_KEYS["status"]).alias(
            "status_attribute"
        ),
    )


def cascade_delete(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows deleted or unlinked by the queued erasure requests."""
    return commands.erase(rehearsal(spark, folder))[ERASED_ROWS]


def expire_past_due(
    spark: SparkSession,
    folder: str,
    as_of: datetime = SAMPLE_TIME,
    grace_days: int = 30,
) -> DataFrame:
    """Return the subscriptions table after canceling subscriptions past their grace period."""
    store = rehearsal(spark, folder)
    expired = upkeep.expire_past_due(store, as_of, grace_days)
    return with_written_flag(
        normalize_plan_and_status(store.subscriptions), expired, "expired"
    ).select("id", "userid", "status", "ended_at", "updated_at", "expired")


def monthly_cleanup(
    spark: SparkSession,
    folder: str,
    as_of: datetime = SAMPLE_TIME,
    keep_errors: bool = True,
) -> DataFrame:
    """Return the events and audit entries removed by the retention job."""
    return upkeep.monthly_cleanup(
        rehearsal(spark, folder), as_of, keep_errors=keep_errors
    )
