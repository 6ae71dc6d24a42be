"""Batch webhook processing queries, both end to end and per stage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json

from quotabook.functions import json_text
from quotabook.operators import audit, deliveries
from quotabook.operators.subscriptions import normalize_plan_and_status
from quotabook.plans.lifecycle import (
    EventReplay,
    EventRouting,
    process_archive,
    split_deliveries,
)
from quotabook.queries.common import (
    SAMPLE_SECRET,
    accepted_deliveries,
    get_account_outcomes,
    create_output_store,
    rehearsal,
    stable_key,
)
from quotabook.sources.ids import MaxIdTracker
from quotabook.sources.outputs import (
    ACCEPTED_DELIVERIES,
    BILLING_EVENTS,
    REFUSED_DELIVERIES,
)
from quotabook.sources.schemas import (
    DELIVERIES,
    EVENT_LOG,
    HISTORY,
    SUBSCRIPTIONS,
    USERS,
    Table,
)
from quotabook.sources.scratch import materialize
from quotabook.sources.store import Store
from quotabook.vocabulary import BILLING_KEYS


def verify_deliveries(
    spark: SparkSession, folder: str, secret: str = SAMPLE_SECRET
) -> DataFrame:
    """Return the result of validating each delivery's signature, age and payload structure."""
    output = create_output_store(spark)
    split_deliveries(Store(spark, folder).read(DELIVERIES), output, secret)
    accepted = output.read(ACCEPTED_DELIVERIES).selectExpr(
        "seq", "'accepted' AS verdict", "event_id"
    )
    return accepted.unionByName(
        output.read(REFUSED_DELIVERIES), allowMissingColumns=True
    ).selectExpr(
        "seq",
        "verdict",
        "verdict IN ('bad_event', 'accepted') AS authentic",
        "event_id",
    )


def normalize_events(
    spark: SparkSession, folder: str, secret: str = SAMPLE_SECRET
) -> DataFrame:
    """Flatten accepted deliveries of all event types into one typed table."""
    return accepted_deliveries(Store(spark, folder), secret).select(
        *BILLING_EVENTS.columns
    )


def dedupe_events(
    spark: SparkSession, folder: str, secret: str = SAMPLE_SECRET
) -> DataFrame:
    """Return deduplicated, unprocessed events with their delivery counts."""
    store = Store(spark, folder)
    accepted = accepted_deliveries(store, secret).select(
        "event_id", "seq", "received_at", "event_type"
    )
    return deliveries.dedupe_events(accepted, store.event_log)


def out_of_order_events(
    spark: SparkSession, folder: str, secret: str = SAMPLE_SECRET
) -> DataFrame:
    """Return subscription events that arrived after a newer event and therefore overwrite newer state."""
    return deliveries.out_of_order_events(
        accepted_deliveries(Store(spark, folder), secret)
    )


def _routing(store: Store, secret: str, *target_tables: Table) -> EventRouting:
    return EventRouting(
        store,
        accepted_deliveries(store, secret),
        MaxIdTracker(store, USERS, *target_tables),
    )


def provision_accounts(
    spark: SparkSession, folder: str, secret: str = SAMPLE_SECRET
) -> DataFrame:
    """Return the accounts created for buyers whose email matches no existing user."""
    store = rehearsal(spark, folder)
    new_users = _routing(store, secret).new_users()
    store.publish(append={USERS: new_users})
    return new_users.selectExpr(
        "email",
        "id AS userid",
        "event_id",
        "name",
        "devicelimit",
        "administrator",
        "disabled",
    )


def route_events(
    spark: SparkSession, folder: str, secret: str = SAMPLE_SECRET
) -> DataFrame:
    """Return each event's existing account, plan and routing outcome (applied, or the reason it was not)."""
    return _routing(Store(spark, folder), secret).routed.selectExpr(
        "event_id",
        "seq",
        "event_type",
        "email",
        "if(provisioned, NULL, userid) AS userid",
        "plan_id",
        "outcome",
    )


def event_effects(
    spark: SparkSession, folder: str, secret: str = SAMPLE_SECRET
) -> DataFrame:
    """Return the subscription state before and after each applied event, for debugging incorrect state."""
    store = Store(spark, folder)
    return EventReplay(_routing(store, secret, SUBSCRIPTIONS)).steps.select(
        "event_id",
        "event_type",
        stable_key("userid", store.users, "email").alias("account_key"),
        "received_at",
        "old_plan_id",
        "old_status",
        "plan_id",
        "status",
        "device_limit",
        "current_period_end",
    )


def replay_subscriptions(
    spark: SparkSession, folder: str, secret: str = SAMPLE_SECRET
) -> DataFrame:
    """Return the subscriptions table after replaying all events."""
    store = rehearsal(spark, folder)
    subscription_key = stable_key("id", store.subscriptions, "email")
    routing = _routing(store, secret, SUBSCRIPTIONS)
    store.publish(upsert={SUBSCRIPTIONS: EventReplay(routing).changed_subscriptions()})
    return normalize_plan_and_status(
        store.subscriptions.join(routing.accounts, "userid", "left")
    ).select(
        subscription_key.alias("subscription_key"),
        "plan_id",
        "status",
        "device_limit",
        "provider_customer_id",
        "provider_subscription_id",
        "start_date",
        *deliveries.PROVIDER_TIMESTAMP_FIELDS,
        "ended_at",
        "cancel_at_period_end",
    )


def replay_accounts(
    spark: SparkSession, folder: str, secret: str = SAMPLE_SECRET
) -> DataFrame:
    """Return each account's device limit, expiry, disabled flag and billing attributes after all events."""
    store = rehearsal(spark, folder)
    account_key = stable_key("id", store.users, "email")
    store.publish(
        upsert={
            USERS: EventReplay(_routing(store, secret, SUBSCRIPTIONS)).changed_users()
        }
    )
    plan = BILLING_KEYS["plan_id"]
    status = BILLING_KEYS["status"]
    return store.users.withColumn(
        "billing", json_text.fields("attributes", f"{plan} string, {status} string")
    ).select(
        account_key.alias("account_key"),
        "devicelimit",
        "expirationtime",
        "disabled",
        col("billing")[plan].alias("plan_attribute"),
        col("billing")[status].alias("status_attribute"),
    )


def replay_history(
    spark: SparkSession, folder: str, secret: str = SAMPLE_SECRET
) -> DataFrame:
    """Return the audit entries generated by the events, including intermediate states."""
    store = rehearsal(spark, folder)
    entries = EventReplay(
        _routing(store, secret, SUBSCRIPTIONS, HISTORY)
    ).history_entries()
    store.publish(append={HISTORY: entries})
    return entries.select(
        "event_id",
        stable_key("subscription_id", store.subscriptions, "email").alias(
            "subscription_key"
        ),
        "event_type",
        "plan_id",
        "status",
        audit.old_value().alias("old_value"),
        from_json("metadata", "amount bigint")["amount"].alias("amount"),
        "created_at",
    )


def upsert_event_log(
    spark: SparkSession, folder: str, secret: str = SAMPLE_SECRET
) -> DataFrame:
    """Return the event log after upserting all events, with outcomes for those processed in this run."""
    store = rehearsal(spark, folder)
    accepted = materialize(accepted_deliveries(store, secret))
    routing = EventRouting(store, accepted, MaxIdTracker(store, USERS, EVENT_LOG))
    new_entries, retried_entries = routing.log_rows(accepted)
    store.publish(append={EVENT_LOG: new_entries}, upsert={EVENT_LOG: retried_entries})
    outcomes = routing.routed.selectExpr("event_id AS provider_event_id", "outcome")
    return store.event_log.join(outcomes, "provider_event_id", "left").selectExpr(
        "provider_event_id",
        "event_type",
        "provider_customer_id",
        "provider_subscription_id",
        "outcome",
        "processed",
        "error_message IS NOT NULL AS has_error",
        "created_at",
        "processed_at",
    )


def webhook_lifecycle_batch(
    spark: SparkSession, folder: str, secret: str = SAMPLE_SECRET
) -> DataFrame:
    """Return the final state of each account after processing the full delivery archive."""
    store = rehearsal(spark, folder)
    (archive,) = store.folders(DELIVERIES)
    process_archive(archive, store, secret)
    return get_account_outcomes(store, Store(spark, folder))
