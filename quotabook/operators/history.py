"""Reports on the audit history."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    isnotnull,
    max_by,
    min_by,
    struct,
)

from quotabook.functions import json_text
from quotabook.functions.columns import null_if_empty
from quotabook.functions.frames import newest, with_column_evaluated_once
from quotabook.functions.times import days_between, to_utc, timestamp_literal
from quotabook.operators.subscriptions import normalize_plan_and_status
from quotabook.scaling import scans
from quotabook.scaling.joins import salted_join
from quotabook.scaling.sizes import repartition_small_scan
from quotabook.sources.scratch import materialize
from quotabook.vocabulary import (
    ENTRY_PAYMENT_FAILED,
    ENTRY_PAYMENT_SUCCEEDED,
    ENTRY_PLAN_CHANGED,
)

_CONTENT_COLUMNS = ("event_type", "plan_id", "status", "description")


def _with_email(entries: DataFrame, users: DataFrame) -> DataFrame:
    return entries.join(users.selectExpr("id AS userid", "email"), "userid")


def user_history(history: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return the full history of each `userid` in `lookups`, newest first."""
    user_ids = lookups.select("userid").distinct()
    return (
        normalize_plan_and_status(
            salted_join(history, user_ids, "userid", "left_semi", spread_by="id")
        )
        .select("id", "userid", "created_at", *_CONTENT_COLUMNS)
        .orderBy("userid", desc("created_at"), desc("id"))
    )


def recent_changes(
    history: DataFrame, users: DataFrame, as_of: datetime, hours: int = 24
) -> DataFrame:
    """Return entries created at or after `as_of` minus `hours`, newest first."""
    recent_entries = history.filter(
        col("created_at") >= timestamp_literal(to_utc(as_of) - timedelta(hours=hours))
    )
    return (
        _with_email(normalize_plan_and_status(recent_entries), users)
        .select("id", "email", *_CONTENT_COLUMNS, "created_at")
        .orderBy(desc("created_at"), desc("id"))
    )


def plan_changes(history: DataFrame, users: DataFrame) -> DataFrame:
    """Return all plan changes with the old and new plans parsed from their metadata, newest first."""
    changes = history.filter(col("event_type") == ENTRY_PLAN_CHANGED).select(
        "id",
        "userid",
        "created_at",
        json_text.fields("metadata", "old_plan string, new_plan string").alias("move"),
    )
    return (
        _with_email(changes, users)
        .selectExpr(
            "id",
            "email",
            "move.old_plan AS from_plan",
            "move.new_plan AS to_plan",
            "created_at",
        )
        .orderBy(desc("created_at"), desc("id"))
    )


def latest_history(history: DataFrame, limit: int = 10) -> DataFrame:
    """Return the latest `limit` entries across all users, numbered from 1."""
    return newest(normalize_plan_and_status(history), limit).select(
        "id", "position", "userid", "subscription_id", *_CONTENT_COLUMNS, "created_at"
    )


def recorded_states(history: DataFrame) -> DataFrame:
    """Return entries with a non-null subscription id, plan, status and timestamp."""
    state_cols = ["subscription_id", "plan_id", "status", "created_at"]
    not_null_filter = " AND ".join(f"{column} IS NOT NULL" for column in state_cols)
    return normalize_plan_and_status(
        history.filter(not_null_filter).select("id", *state_cols)
    )


def subscription_periods(history: DataFrame) -> DataFrame:
    """Build SCD Type 2 periods of each subscription's plan and status. The latest has a null `valid_to`.

    If several entries share a timestamp, the one with the highest id takes precedence.
    """
    key_cols = ["subscription_id"]
    states = recorded_states(history).withColumn("state", struct("plan_id", "status"))
    # Most entries repeat the previous state. Filter again after grouping, as same-timestamp changes may cancel out.
    transitions = materialize(
        scans.with_preceding(
            states, key_cols, ["created_at", "id"], {"before": scans.nearest("state")}
        )
        .filter("before IS DISTINCT FROM state")
        .groupBy(*key_cols, col("created_at").alias("valid_from"))
        .agg(
            min_by("before", "id").alias("before"), max_by("state", "id").alias("state")
        )
        .filter("before IS DISTINCT FROM state")
        .select(*key_cols, "valid_from", "state.*")
    )
    periods = scans.with_following(
        transitions, key_cols, ["valid_from"], {"valid_to": scans.least("valid_from")}
    )
    return periods.select(
        "subscription_id", "valid_from", "valid_to", "plan_id", "status"
    )


def payment_entries(history: DataFrame, *event_types: str) -> DataFrame:
    """Return timestamped entries of the given types with `invoice_id` and `amount` from metadata (null if missing)."""
    payments = history.filter(
        col("event_type").isin(*event_types) & isnotnull("created_at")
    )
    details = json_text.fields("metadata", "invoice_id variant, amount variant")
    return with_column_evaluated_once(
        repartition_small_scan(payments, "id"), "details", details
    ).select(
        "id",
        "userid",
        "plan_id",
        "event_type",
        "created_at",
        null_if_empty(json_text.string_value(col("details.invoice_id"))).alias(
            "invoice_id"
        ),
        json_text.variant_to_integer(col("details.amount")).alias("amount"),
    )


def payment_recovery(history: DataFrame) -> DataFrame:
    """Summarize failed payments per user and invoice, with the first subsequent successful payment, if any."""
    invoice_keys = ["userid", "invoice_id"]
    attempts = materialize(
        payment_entries(history, ENTRY_PAYMENT_FAILED, ENTRY_PAYMENT_SUCCEEDED)
        .filter("invoice_id IS NOT NULL")
        .withColumn("failed", col("event_type") == ENTRY_PAYMENT_FAILED)
        .drop("plan_id", "event_type")
    )
    failures = attempts.filter("failed").groupBy(*invoice_keys)
    first_failed_at = F.min("created_at").alias("first_failed_at")
    recoveries = (
        salted_join(
            attempts.filter("NOT failed"),
            failures.agg(first_failed_at),
            invoice_keys,
            spread_by="id",
        )
        .filter("created_at >= first_failed_at")
        .groupBy(*invoice_keys)
        .agg(F.min("created_at").alias("recovered_at"))
    )
    return (
        failures.agg(
            first_failed_at,
            count_distinct("created_at").alias("failures"),
            min_by("amount", struct("created_at", "id")).alias("amount"),
        )
        .join(recoveries, invoice_keys, "left")
        .withColumn("days_to_recover", days_between("first_failed_at", "recovered_at"))
    )
