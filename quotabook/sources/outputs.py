"""Output tables that jobs write alongside the billing tables: feeds, rejected records, reports and job state."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql.functions import pmod, xxhash64

from quotabook.sources.schemas import (
    COMMANDS,
    HISTORY,
    Table,
    partition_by_day,
    partition_by_month,
)


def _output_table(name: str, columns: Mapping[str, str], **options) -> Table:
    return Table(name, columns, starts_empty=True, **options)


QUARANTINED_ROWS = _output_table(
    "quarantined_rows", {"table_name": "string", "reason": "string", "line": "string"}
)

HISTORY_ARCHIVE = replace(
    HISTORY, name="history_archive", partition=None, starts_empty=True
)

RETIRED_ROWS = _output_table(
    "retired_rows", {"table_name": "string", "id": "bigint", "created_at": "timestamp"}
)

ERASED_ROWS = _output_table(
    "erased_rows", {"table_name": "string", "row_id": "bigint", "effect": "string"}
)

# `row_id` is the subscription or audit entry that a command created, if it created exactly one.
HANDLED_COMMANDS = _output_table(
    "handled_commands", {"id": "bigint", "row_id": "bigint"}
)

# The history rows that each edit command wrote.
COMMAND_ENTRIES = _output_table(
    "command_entries", {"id": "bigint", "command_id": "bigint"}
)

REJECTED_COMMANDS = _output_table(
    "rejected_commands", {**COMMANDS.columns, "reason": "string"}
)

REJECTED_USERS = _output_table(
    "rejected_users", {"userid": "bigint", "reason": "string"}
)

REFUSED_DELIVERIES = _output_table(
    "refused_deliveries",
    {
        "seq": "bigint",
        "received_at": "timestamp",
        "verdict": "string",
        "signature": "string",
        "body_bytes": "int",
    },
    key=("seq",),
)

BILLING_EVENTS = _output_table(
    "billing_events",
    {
        "seq": "bigint",
        "received_at": "timestamp",
        "event_id": "string",
        "event_type": "string",
        "object_id": "string",
        "customer_id": "string",
        "provider_subscription_id": "string",
        "email": "string",
        "price_id": "string",
        "status": "string",
        "current_period_start": "timestamp",
        "current_period_end": "timestamp",
        "trial_start": "timestamp",
        "trial_end": "timestamp",
        "canceled_at": "timestamp",
        "cancel_at_period_end": "boolean",
        "amount_due": "bigint",
        "amount_paid": "bigint",
    },
    key=("seq",),
    partition=partition_by_day("received_at"),
    cluster_by="received_at",
)

# The id of every event that a stream has ingested.
SEEN_EVENTS = _output_table(
    "seen_events",
    {"event_id": "string"},
    partition=lambda: pmod(xxhash64("event_id"), 8).cast("string"),
    cluster_by="event_id",
)

ACCEPTED_DELIVERIES = _output_table(
    "accepted_deliveries",
    {
        **BILLING_EVENTS.columns,
        "event_time": "timestamp",
        "buyer_name": "string",
        "requested_plan": "string",
        "requested_limit": "string",
        "payload": "string",
    },
    key=("seq",),
    cluster_by="received_at",
)

FAILED_DELIVERIES = _output_table(
    "failed_deliveries", ACCEPTED_DELIVERIES.columns, key=("event_id",)
)

SUBSCRIPTION_CHANGES = _output_table(
    "subscription_changes",
    {
        "event_id": "string",
        "seq": "bigint",
        "received_at": "timestamp",
        "userid": "bigint",
        "email": "string",
        "old_plan_id": "string",
        "old_status": "string",
        "plan_id": "string",
        "status": "string",
        "device_limit": "int",
        "current_period_end": "timestamp",
    },
    key=("event_id",),
    cluster_by="received_at",
)

PAYMENT_ALERTS = _output_table(
    "payment_alerts",
    {
        "event_id": "string",
        "customer_id": "string",
        "received_at": "timestamp",
        "amount_due": "bigint",
        "streak": "bigint",
        "streak_started_at": "timestamp",
    },
    key=("event_id",),
    cluster_by="received_at",
)

FAILURE_STREAKS = _output_table(
    "failure_streaks",
    {"customer_id": "string", "streak": "bigint", "streak_started_at": "timestamp"},
    key=("customer_id",),
)

CHECKOUT_PAYMENTS = _output_table(
    "checkout_payments",
    {
        "event_id": "string",
        "provider_subscription_id": "string",
        "checkout_at": "timestamp",
        "payment_event_id": "string",
        "paid_at": "timestamp",
        "amount_paid": "bigint",
    },
    key=("event_id",),
    partition=partition_by_month("checkout_at"),
    cluster_by="checkout_at",
)

# Partial counts per micro-batch; sum a window's rows to get its total.
REQUEST_COUNTS = _output_table(
    "request_counts",
    {
        "rule": "string",
        "client": "string",
        "window_start": "timestamp",
        "requests": "bigint",
    },
    partition=partition_by_day("window_start"),
    cluster_by="window_start",
)

QUOTA_BREACHES = _output_table(
    "quota_breaches",
    {
        "rule": "string",
        "client": "string",
        "window_start": "timestamp",
        "requests": "bigint",
        "excess": "bigint",
    },
    key=("rule", "client", "window_start"),
    partition=partition_by_month("window_start"),
)

CHECKOUT_INTENTS = _output_table(
    "checkout_intents",
    {
        "seq": "bigint",
        "ts": "timestamp",
        "email": "string",
        "plan_id": "string",
        "price": "decimal(10,2)",
        "provider_price_id": "string",
        "device_limit": "int",
        "subscription_metadata": "string",
        "session_metadata": "string",
        "overrides_plan": "boolean",
    },
    key=("seq",),
)

REFUSED_CHECKOUTS = _output_table(
    "refused_checkouts",
    {
        "seq": "bigint",
        "ts": "timestamp",
        "client": "string",
        "outcome": "string",
        "reasons": "array<string>",
    },
    key=("seq",),
)

# Human-readable job reports. They have no fixed schema.
LOAD_REPORT = Table("load_report")
SYNC_REPORT = Table("sync_report")
MIGRATION_SUMMARY = Table("migration_summary")
SUBSCRIBERS_BY_PLAN = Table("subscribers_by_plan")
SUBSCRIPTION_ROSTER = Table("subscription_roster")
ACCOUNTS_WITHOUT_SUBSCRIPTION = Table("accounts_without_subscription")

# Tables that streams append to for downstream consumers.
FEEDS = (BILLING_EVENTS, REFUSED_DELIVERIES, SUBSCRIPTION_CHANGES, PAYMENT_ALERTS)

OUTPUT_TABLES = (
    QUARANTINED_ROWS,
    HISTORY_ARCHIVE,
    RETIRED_ROWS,
    ERASED_ROWS,
    HANDLED_COMMANDS,
    COMMAND_ENTRIES,
    REJECTED_COMMANDS,
    REJECTED_USERS,
    REFUSED_DELIVERIES,
    BILLING_EVENTS,
    SEEN_EVENTS,
    ACCEPTED_DELIVERIES,
    FAILED_DELIVERIES,
    SUBSCRIPTION_CHANGES,
    PAYMENT_ALERTS,
    FAILURE_STREAKS,
    CHECKOUT_PAYMENTS,
    REQUEST_COUNTS,
    QUOTA_BREACHES,
    CHECKOUT_INTENTS,
    REFUSED_CHECKOUTS,
    LOAD_REPORT,
    SYNC_REPORT,
    MIGRATION_SUMMARY,
    SUBSCRIBERS_BY_PLAN,
    SUBSCRIPTION_ROSTER,
    ACCOUNTS_WITHOUT_SUBSCRIPTION,
)
