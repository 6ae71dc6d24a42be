"""Replay billing events in arrival order to derive subscriptions, accounts and audit entries.

Only the state of the account's primary (lowest-id) subscription before each event needs ordered
processing. `build_subscription_transitions` computes it in a single ordered scan. Everything else is
a last-write-wins aggregation over the transitions, with partial aggregation before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    create_map,
    expr,
    isnotnull,
    isnull,
    lit,
    map_concat,
    map_filter,
    max_by,
    struct,
    when,
)

from quotabook import vocabulary as words
from quotabook.functions import json_text
from quotabook.functions.columns import as_column, last_non_null, map_from_dict
from quotabook.functions.times import format_iso_timestamp
from quotabook.operators import audit
from quotabook.operators.subscription_changes import write_images
from quotabook.operators.subscriptions import (
    entitled,
    has_status,
    normalize_plan_and_status,
    get_primary_subscriptions,
)
from quotabook.scaling import scans
from quotabook.scaling.joins import salted_join

_PERIOD_COLUMNS = (
    "current_period_start",
    "current_period_end",
    "trial_start",
    "trial_end",
)


def _has_event_type(*event_types: str) -> Column:
    return col("event_type").isin(*event_types)


def build_subscription_transitions(
    routed_events: DataFrame, subscriptions: DataFrame, max_id: int
) -> DataFrame:
    """Return one row per applied event with the before and after state of the account's primary subscription.

    `old_plan_id` and `old_status` are from before the event; `subscription_id`, `plan_id`, `status`,
    `device_limit` and `current_period_end` are from after it. They are null while the account has no
    subscription. `image` is the full row image written by a checkout, create or update event.
    """
    is_upsert = _has_event_type(*words.PLAN_EVENTS)
    is_update = _has_event_type(words.SUBSCRIPTION_UPDATED)
    row_image = struct(
        "plan_id",
        "status",
        col("plan_limit").alias("device_limit"),
        col("customer_id").alias("provider_customer_id"),
        "provider_subscription_id",
        *_PERIOD_COLUMNS,
        when(is_update, col("canceled_at")).alias("canceled_at"),
        (is_update & col("cancel_at_period_end")).alias("cancel_at_period_end"),
    )
    applied_events = routed_events.filter("outcome = 'applied'").select(
        "event_id",
        "event_type",
        "turn",
        "seq",
        "received_at",
        "userid",
        "email",
        "object_id",
        when(_has_event_type(words.INVOICE_FAILED), col("amount_due"))
        .otherwise(col("amount_paid"))
        .alias("amount"),
        when(is_upsert, row_image).alias("image"),
    )

    # Subscription values set by the event itself. Candidate ids exceed all stored ids and increase
    # with `turn`, so the running minimum is the primary subscription's id.
    candidate_id = when(is_upsert, col("turn") + max_id)
    event_terms = when(
        is_upsert,
        struct("image.plan_id", "image.device_limit", "image.current_period_end"),
    )
    event_status = when(
        _has_event_type(words.SUBSCRIPTION_DELETED), words.CANCELED
    ).otherwise(col("image.status"))
    initial_state = normalize_plan_and_status(subscriptions).selectExpr(
        "id",
        "userid",
        "id AS old_id",
        "struct(plan_id, device_limit, current_period_end) AS old_terms",
        "status AS old_status",
    )
    running_aggs = {
        "old_id": scans.least(candidate_id),
        "old_terms": scans.nearest(event_terms),
        "old_status": scans.nearest(event_status),
    }
    events_with_state = scans.with_preceding(
        applied_events,
        ["userid"],
        ["turn"],
        running_aggs,
        start=get_primary_subscriptions(initial_state, *running_aggs),
    )
    terms = coalesce(event_terms, "old_terms")
    return events_with_state.select(
        *applied_events.columns,
        coalesce("old_id", candidate_id).alias("subscription_id"),
        col("old_terms.plan_id").alias("old_plan_id"),
        when(isnotnull("old_id"), col("old_status")).alias("old_status"),
        when(terms.isNotNull(), coalesce(event_status, "old_status")).alias("status"),
        *(
            terms[name].alias(name)
            for name in ("plan_id", "device_limit", "current_period_end")
        ),
    )


def _cancel_secondary_subscriptions(
    subscriptions: DataFrame, transitions: DataFrame
) -> DataFrame:
    """Return the secondary subscriptions canceled by each account's first deletion event, added as `deletion`.

    No other event modifies a secondary subscription.
    """
    first_deletions = (
        transitions.filter(_has_event_type(words.SUBSCRIPTION_DELETED))
        .groupBy("userid")
        .agg(
            F.min(
                struct("turn", "event_id", "received_at", "email", "subscription_id")
            ).alias("deletion")
        )
    )
    not_canceled = subscriptions.filter(~has_status(words.CANCELED))
    return salted_join(not_canceled, first_deletions, "userid", spread_by="id").filter(
        "id <> deletion.subscription_id"
    )


def replay_subscriptions(subscriptions: DataFrame, transitions: DataFrame) -> DataFrame:
    """Return the subscription rows inserted or updated by the events."""
    is_insert = isnull("old_status")
    is_cancellation = _has_event_type(words.SUBSCRIPTION_DELETED) & (
        col("old_status") != words.CANCELED
    )
    row_image = col("image").withField(
        "canceled_at", when(~is_insert, col("image.canceled_at"))
    )
    final_states = (
        transitions.filter(
            _has_event_type(*words.STATE_EVENTS) & isnotnull("subscription_id")
        )
        .groupBy(col("subscription_id").alias("id"))
        .agg(
            F.max("userid").alias("userid"),
            last_non_null(row_image, "turn").alias("image"),
            F.min("received_at").alias("first_written_at"),
            F.max("received_at").alias("last_written_at"),
            max_by("status", "turn").alias("final_status"),
            F.max(when(is_cancellation, col("received_at"))).alias("last_ended_at"),
        )
    )
    primary = write_images(subscriptions, final_states).withColumns(
        {
            "status": col("final_status"),
            "ended_at": coalesce("last_ended_at", "ended_at"),
        }
    )
    deleted_at = col("deletion.received_at")
    secondary = _cancel_secondary_subscriptions(subscriptions, transitions).withColumns(
        {
            "status": lit(words.CANCELED),
            "ended_at": deleted_at,
            "updated_at": deleted_at,
        }
    )
    return primary.select(subscriptions.columns).unionByName(
        secondary.select(subscriptions.columns)
    )


def replay_history(subscriptions: DataFrame, transitions: DataFrame) -> DataFrame:
    """Return the audit entries generated by the events, each with its `event_id`, `turn` and `entry_order`."""
    payment_fields = {"invoice_id": "object_id", "amount": "amount"}
    failed_entry = audit.entry(
        words.ENTRY_PAYMENT_FAILED,
        expr("concat_ws(' ', 'Payment failed for invoice', object_id)"),
        **payment_fields,
    )
    paid_entry = audit.entry(
        words.ENTRY_PAYMENT_SUCCEEDED,
        expr("concat_ws(' ', 'Payment succeeded for invoice', object_id)"),
        **payment_fields,
    )
    event_entry = (
        when(_has_event_type(words.SUBSCRIPTION_DELETED), audit.ended_entry())
        .when(_has_event_type(words.INVOICE_FAILED), failed_entry)
        .when(_has_event_type(words.INVOICE_PAID), paid_entry)
    )
    secondary_changes = normalize_plan_and_status(
        _cancel_secondary_subscriptions(subscriptions, transitions)
    ).selectExpr(
        "deletion.event_id",
        "deletion.turn",
        "deletion.received_at",
        "deletion.email",
        "userid",
        "id AS subscription_id",
        "plan_id",
        "status AS old_status",
        f"'{words.CANCELED}' AS status",
    )
    changes = transitions.filter("subscription_id IS NOT NULL").unionByName(
        secondary_changes, allowMissingColumns=True
    )
    return audit.explode_entries(
        changes, *audit.change_entries(), event_entry
    ).selectExpr(
        "event_id",
        "turn",
        audit.ENTRY_ORDER,
        "email",
        "userid",
        "subscription_id",
        "plan_id",
        "status",
        "event_type",
        "description",
        "metadata",
        "received_at AS created_at",
    )


def replay_accounts(
    users: DataFrame,
    new_users: DataFrame,
    subscriptions: DataFrame,
    transitions: DataFrame,
) -> DataFrame:
    """Return all `new_users` and affected `users` with their final limit, expiry, disabled flag and attributes."""
    is_deletion = _has_event_type(words.SUBSCRIPTION_DELETED)
    enables_account = _has_event_type(
        words.SUBSCRIPTION_CREATED, words.INVOICE_PAID
    ) | (_has_event_type(words.SUBSCRIPTION_UPDATED) & (col("status") == words.ACTIVE))
    subscription_state = struct(
        "event_type", "status", "device_limit", "current_period_end"
    )
    final_states = transitions.groupBy("userid").agg(
        last_non_null(
            when(_has_event_type(*words.STATE_EVENTS), subscription_state), "turn"
        ).alias("sync"),
        bool_or(is_deletion).alias("ever_deleted"),
        last_non_null(
            when(is_deletion, True).when(enables_account, False), "turn"
        ).alias("now_disabled"),
        json_text.as_members(_aggregate_attribute_patch()).alias("patch"),
    )

    # The latest subscription change determines the entitlement. If the primary subscription is not
    # entitled, fall back to a secondary one, unless a deletion has canceled them all.
    entitlement = when(
        col("sync.status").isin(*words.ENTITLED_STATUSES),
        struct("sync.device_limit", "sync.current_period_end"),
    ).when(~col("ever_deleted"), col("fallback"))
    last_event = col("sync.event_type")
    device_limit = (
        when(last_event.isNull(), col("devicelimit"))
        .when(last_event == words.SUBSCRIPTION_DELETED, 0)
        .when(
            last_event == words.CHECKOUT_COMPLETED,
            coalesce(entitlement["device_limit"], lit(words.NO_LIMIT_SET)),
        )
        .otherwise(col("sync.device_limit"))
    )
    expiry = when(last_event.isNull(), col("expirationtime")).otherwise(
        entitlement["current_period_end"]
    )
    accounts = users.withColumn("is_new", lit(False)).unionByName(
        new_users.withColumn("is_new", lit(True))
    )
    return (
        final_states.join(_get_fallback_entitlements(subscriptions), "userid", "left")
        .withColumnRenamed("userid", "id")
        .join(accounts, "id", "right")
        .filter("is_new OR patch IS NOT NULL")
        .withColumns(
            {
                "devicelimit": device_limit,
                "expirationtime": expiry,
                "disabled": coalesce("now_disabled", "disabled"),
                "attributes": coalesce(
                    json_text.merged("attributes", col("patch")), "attributes"
                ),
            }
        )
        .select(users.columns)
    )


def _aggregate_attribute_patch() -> Column:
    """Build an aggregate expression mapping each attribute written by an account's events to its latest value."""

    def get_latest_value(value: Column | str, *event_types: str) -> Column:
        return last_non_null(
            when(_has_event_type(*event_types), as_column(value)), "turn"
        )

    def get_latest_timestamp(event_type: str) -> Column:
        return format_iso_timestamp(
            F.max(when(_has_event_type(event_type), col("received_at")))
        )

    status = (
        when(
            _has_event_type(words.CHECKOUT_COMPLETED, words.INVOICE_PAID), words.ACTIVE
        )
        .when(_has_event_type(words.SUBSCRIPTION_UPDATED), col("status"))
        .when(_has_event_type(words.SUBSCRIPTION_DELETED), words.CANCELED)
        .when(_has_event_type(words.INVOICE_FAILED), "payment_failed")
    )
    keys = words.BILLING_KEYS
    attributes = {
        keys["plan_id"]: get_latest_value("plan_id", *words.PLAN_EVENTS),
        keys["status"]: last_non_null(status, "turn"),
        keys["raw_date"]: get_latest_timestamp(words.CHECKOUT_COMPLETED),
        words.LAST_ATTEMPT_KEY: get_latest_timestamp(words.INVOICE_FAILED),
        words.LAST_PAYMENT_KEY: get_latest_timestamp(words.INVOICE_PAID),
    }
    # A checkout overwrites both provider ids, even with null.
    provider_ids = {
        keys[name]: col("image")[name]
        for name in ("provider_customer_id", "provider_subscription_id")
    }
    return map_concat(
        map_filter(map_from_dict(attributes), lambda _, value: value.isNotNull()),
        coalesce(
            get_latest_value(map_from_dict(provider_ids), words.CHECKOUT_COMPLETED),
            create_map(),
        ),
    )


def _get_fallback_entitlements(subscriptions: DataFrame) -> DataFrame:
    """Return the device limit and period end of the first entitled secondary subscription per `userid`."""
    primary_ids = (
        subscriptions.groupBy("userid").agg(F.min("id").alias("id")).select("id")
    )
    secondary = entitled(subscriptions).join(primary_ids, "id", "left_anti")
    entitlements = secondary.withColumn(
        "fallback", struct("device_limit", "current_period_end")
    )
    return get_primary_subscriptions(entitlements, "fallback")


def subscription_changes(transitions: DataFrame) -> DataFrame:
    """Return the transitions that upsert or end a subscription, whether or not a value changed."""
    return transitions.filter(
        _has_event_type(*words.STATE_EVENTS) & isnotnull("subscription_id")
    )
